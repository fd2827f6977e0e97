"""Match and player ids that together don't fit into one BIGINT. The ids are made up for the tests."""

from __future__ import annotations

import golden
import pytest
from pyspark.sql import functions as F
from touchline import jobs
from touchline.plans.warehouse import with_stat_id

LONG = 10 ** 14


@pytest.fixture(scope="module")
def long_ids(spark, tmp_path_factory):
    """The golden feed with long match ids, as landed tables."""
    folder, landed = str(tmp_path_factory.mktemp("long-ids")), golden.landed(spark)
    match_id = F.col("fixture.id") + LONG
    landed.api.write.parquet(f"{folder}/api_responses.parquet")
    landed.fixtures.withColumn("fixture", F.col("fixture").withField("id", match_id)).write.parquet(f"{folder}/fixture_feed.parquet")
    landed.stats.withColumn("fixture_id", F.col("fixture_id") + LONG).write.parquet(f"{folder}/player_stat_feed.parquet")
    return folder


def test_statistics_keys_are_unique_and_packed_where_ids_fit(spark):
    ids = [7, 2 ** 31 - 1, 2 ** 31, 10 ** 11, 10 ** 11 + 2 ** 31, 2 ** 63 - 1]
    keys = spark.createDataFrame([(m, p) for m in ids for p in [*ids, 32]], "match_id long, player_id long")
    found = {(r.match_id, r.player_id): r.stat_id for r in with_stat_id(keys).collect()}
    assert len(set(found.values())) == len(found) and None not in found.values()
    assert found[7, 32] == 7 * 2 ** 32 + 32


# Rows that each job returns for the golden feed.
@pytest.mark.parametrize("name, rows", [
    ("create_warehouse", 7),
    ("incremental_fact_load", 5),
    ("refresh_restart_after_failure", 7),
    ("archive_replay", 7),
    ("season_dashboard", 33),
    ("staging_csv_roundtrip", 7),
    ("upsert_fact_player_stat", 4),
    ("upsert_fact_gk_stat", 3),
    ("warehouse_refresh", 7),
    ("warehouse_drift", 0),
])
def test_job_takes_long_match_ids(spark, long_ids, name, rows):
    assert getattr(jobs, name)(spark, long_ids, team_id=golden.FOCUS).count() == rows
