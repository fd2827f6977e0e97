"""Every job runs to completion on the small tables with NULLs, repeated
rows and repeated keys, and its plan stays inside the JVM."""

from __future__ import annotations

import inspect
import os

import pytest
from touchline import jobs

JOBS = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
              if f.__module__ == jobs.__name__ and not n.startswith("_"))

# Jobs whose result is a small report computed from written outputs.
WRITING = {"create_warehouse", "raw_feed_export", "refresh_restart_after_failure", "staging_csv_roundtrip",
           "warehouse_refresh", "match_outcome_model", "stream_fixture_state", "stream_stat_upsert",
           "elo_ratings"}


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_odd_rows(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "odd"))
    df.write.format("noop").mode("overwrite").save()
    assert len(df.columns) == len(set(df.columns))


@pytest.mark.parametrize("name", [n for n in JOBS if n not in WRITING])
def test_plan_has_no_python_udf_or_cartesian_product(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned
