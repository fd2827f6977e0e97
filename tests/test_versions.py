"""Questions to earlier versions of the warehouse."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from touchline import jobs
from touchline.plans import versions, warehouse
from touchline.sources.landed import load_landed


@pytest.fixture(scope="module")
def landed(spark, data_dir):
    return load_landed(spark, os.path.join(data_dir, "odd"))


def test_versions_equal_warehouses_loaded_until_then(spark, landed, tmp_path):
    folder = str(tmp_path / "store")
    weeks = versions.store_versions(spark, landed, folder, jobs.FOCUS_TEAM)
    week = weeks[len(weeks) // 2]
    end = F.lit(dt.datetime.combine(week + dt.timedelta(weeks=1), dt.time(), dt.timezone.utc))
    until = replace(landed, api=landed.api.where(F.col("called_at") < end), fixtures=landed.fixtures.where(F.col("fetched_at") < end),
                    stats=landed.stats.where(F.col("fetched_at") < end))
    expected = warehouse.replay_history(until, jobs.FOCUS_TEAM)
    same = warehouse.compare_tables(expected, versions.tables_as_of(spark, folder, week)).collect()
    assert len(same) == 7 and all(row.identical for row in same) and any(row.rows_read for row in same)
    with pytest.raises(ValueError, match="no version"):
        versions.tables_as_of(spark, folder, week + dt.timedelta(days=1))

    ends = versions.last_of_each_year(weeks)
    assert [w.year for w in ends] == sorted({w.year for w in weeks})
    question = "WITH n AS (SELECT count(*) AS matches FROM fact_match) SELECT matches, (SELECT count(*) FROM dim_player) AS players FROM n"
    grown = [tuple(row) for row in versions.answers(spark, folder, ends, question).orderBy("version").collect()]
    assert [g[0] for g in grown] == ends and [g[1] for g in grown] == sorted(g[1] for g in grown)
    listed = versions.answers(spark, folder, ends)
    last = warehouse.replay_history(landed, jobs.FOCUS_TEAM)
    assert listed.where(F.col("version") == ends[-1]).count() == versions.ask(spark, versions.MATCH_LIST, last).count() > 0
