"""The streamed warehouse equals the batch builders, however the feeds arrive."""

from __future__ import annotations

import os

import golden
from pyspark.sql import functions as F

from touchline import jobs
from touchline.plans import star
from touchline.sources.landed import load_landed
from touchline.streaming import warehouse_stream


def _land(df, folder, part, parts):
    df.where(F.pmod(F.xxhash64("request_seq"), F.lit(parts)) == part).coalesce(1).write.mode("append").parquet(folder)


def test_any_order_restart_and_repeated_batch(spark, data_dir, tmp_path):
    landed = load_landed(spark, os.path.join(data_dir, "odd"))
    feeds = {"api": landed.api, "fixtures": landed.fixtures, "stats": landed.stats}
    folder, checkpoint = str(tmp_path / "warehouse"), str(tmp_path / "checkpoint")

    def run():
        streams = {name: spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / name))
                   for name, df in feeds.items()}
        return warehouse_stream.stream_warehouse(**streams, folder=folder, checkpoint=checkpoint, team_id=jobs.FOCUS_TEAM)

    for part in (2, 0, 1):  # newer and older calls mixed; the feeds don't keep step
        for name, df in feeds.items():
            if name != "stats" or part:
                _land(df, str(tmp_path / name), part, 3)
        if part == 0:
            before = warehouse_stream.table_values(run()).collect()
    _land(landed.stats, str(tmp_path / "stats"), 0, 3)
    stored = run()
    built = star.build_star(landed.api, landed.fixtures, landed.stats, jobs.FOCUS_TEAM).tables()
    expected = sorted(warehouse_stream.table_values(built).collect(), key=str)
    assert sorted(warehouse_stream.table_values(stored).collect(), key=str) == expected
    assert before and len(before) < len(expected)

    # Forget the last commit of the stream's checkpoint: its batch is delivered again.
    commits = tmp_path / "checkpoint" / "commits"
    last = max((f for f in commits.iterdir() if f.name.isdigit()), key=lambda f: int(f.name))
    versions = sorted((tmp_path / "warehouse" / "_commits").glob("v*.json"))
    for made in (last, commits / f".{last.name}.crc"):
        made.unlink(missing_ok=True)
    again = run()
    assert sorted((tmp_path / "warehouse" / "_commits").glob("v*.json")) == versions
    assert sorted(warehouse_stream.table_values(again).collect(), key=str) == expected


def test_streams_read_tables_that_are_folders(spark, tmp_path):
    landed, folder = golden.landed(spark), str(tmp_path)
    for name, df in (("api_responses", landed.api), ("fixture_feed", landed.fixtures), ("player_stat_feed", landed.stats)):
        df.repartition(2).write.parquet(f"{folder}/{name}.parquet")
    built = star.build_star(landed.api, landed.fixtures, landed.stats, golden.FOCUS).tables()
    stored = jobs.stream_warehouse_refresh(spark, folder, team_id=golden.FOCUS)
    assert sorted(stored.collect(), key=str) == sorted(warehouse_stream.table_values(built).collect(), key=str)
    assert jobs.stream_fixture_state(spark, folder).count() == landed.fixtures.count()
    assert jobs.stream_stat_upsert(spark, folder, team_id=golden.FOCUS).count() == built["fact_player_stat"].count()
