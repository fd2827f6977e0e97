"""Exports read back to what was written, on the tables with odd rows."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

from touchline import jobs
from touchline.sources import staging


def test_staging_csv_round_trip_is_lossless(spark, data_dir):
    got = jobs.staging_csv_roundtrip(spark, os.path.join(data_dir, "odd")).collect()
    assert len(got) == 7
    assert all(r.identical and r.rows_written == r.rows_read for r in got), got


def test_missing_staging_folder_reads_as_empty_table(spark):
    df = staging.read_csv(spark, os.path.join(tempfile.mkdtemp(), "absent"), "fact_match")
    assert df.count() == 0 and "full_date" in df.columns
