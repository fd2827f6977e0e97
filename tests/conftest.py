from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from touchline.session import build_session
    extra = {}
    try:
        from pyspark import SparkConf
        if not SparkConf().get("spark.checkpoint.dir", None):
            extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="touchline-tests-")
    except Exception:
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="touchline-tests-")
    session = build_session("local[4]", app_name="touchline-tests", shuffle_partitions=4, extra=extra)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]
