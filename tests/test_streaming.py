"""Streams over the landed tables split into many files: any batching and
a stop and restart give the batch result."""

from __future__ import annotations

import os
import tempfile

import golden
from pyspark.sql import functions as F
from touchline.plans import audit, snapshots, star
from touchline.streaming.fixture_state import run_fixture_state
from touchline.streaming.stat_upsert import run_stat_upsert


def _split(df, folder, column, pieces):
    """Write ``df`` as one Parquet file per bucket of ``column``."""
    bucketed = df.withColumn("_b", F.abs(F.xxhash64(column)) % pieces)
    paths = []
    for b in range(pieces):
        path = os.path.join(folder, f"part{b:03d}")
        bucketed.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_in(paths, source):
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(source, f"{os.path.basename(p)}-{f}"))


def test_fixture_state_survives_restart_and_batching(spark, data_dir):
    feed = spark.read.parquet(os.path.join(data_dir, "odd", "fixture_feed.parquet"))
    work = tempfile.mkdtemp(prefix="stream-")
    parts = _split(feed, os.path.join(work, "parts"), "request_seq", 6)
    source = os.path.join(work, "source")
    os.makedirs(source)
    _move_in(parts[:2], source)
    run_fixture_state(spark, source, f"{work}/state", f"{work}/ck", files_per_batch=1)
    _move_in(parts[2:], source)
    got = run_fixture_state(spark, source, f"{work}/state", f"{work}/ck", files_per_batch=2)

    cur = snapshots.current_fixtures(feed).select("fixture_id", "status", "home_goals", "away_goals")
    hist = audit.fixture_snapshot_history(feed).select("fixture_id", "snapshots", "last_fetched")
    expected = cur.join(hist, "fixture_id").select(
        "fixture_id", "status", "home_goals", "away_goals", F.col("last_fetched").alias("fetched_at"),
        "snapshots")
    assert sorted(got.collect()) == sorted(expected.collect())


def test_stat_upsert_ignores_late_older_responses(spark):
    g = golden.landed(spark)
    work = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(work, "source")
    newer = g.stats.where(F.col("fixture_id") == 102)
    older = newer.withColumn("request_seq", F.lit(1).cast("long")).withColumn(
        "fetched_at", F.col("fetched_at") - F.expr("INTERVAL 1 DAY")).withColumn(
        "stats", F.slice("stats", 1, 1))
    newer.unionByName(g.stats.where(F.col("fixture_id") == 101)).coalesce(1).write.parquet(source)
    first = run_stat_upsert(spark, g.fixtures, source, f"{work}/fact", f"{work}/ck", golden.FOCUS)
    older.coalesce(1).write.mode("append").parquet(source)
    got = run_stat_upsert(spark, g.fixtures, source, f"{work}/fact", f"{work}/ck", golden.FOCUS)
    expected = star.build_fact_player_stat(g.fixtures, g.stats, golden.FOCUS)
    assert sorted(got.collect()) == sorted(expected.collect()) == sorted(first.collect())


def test_stat_upsert_equals_batch_fact(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    fixtures = spark.read.parquet(os.path.join(folder, "fixture_feed.parquet"))
    stats = spark.read.parquet(os.path.join(folder, "player_stat_feed.parquet"))
    work = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(work, "source")
    os.makedirs(source)
    _move_in(_split(stats, os.path.join(work, "parts"), "request_seq", 5), source)
    got = run_stat_upsert(spark, fixtures, source, f"{work}/fact", f"{work}/ck", 77, files_per_batch=1)
    expected = star.build_fact_player_stat(fixtures, stats, 77)
    assert sorted(got.collect()) == sorted(expected.select(*got.columns).collect())
    assert got.count() > 0
