"""Operators against brute-force versions on small inputs with odd rows."""

from __future__ import annotations

import os
import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from touchline.operators.latest import first_per_key
from touchline.operators.lookback import trailing_window


def _series(spark):
    rnd = random.Random(7)
    rows = []
    # Key 1 is hot: most rows, spread over many buckets; key 3 has NULL times.
    for i in range(400):
        rows.append((1, i, rnd.randrange(0, 5000), rnd.randrange(0, 5)))
    for i in range(30):
        rows.append((2, 1000 + i, rnd.randrange(0, 5000), rnd.randrange(0, 5)))
    rows += [(3, 2000, None, 1), (3, 2001, None, 2), (3, 2002, 10, None), (4, 3000, 50, 3)]
    return spark.createDataFrame(rows, "k int, id int, t long, v int")


def test_trailing_window_equals_plain_window(spark):
    df = _series(spark)
    plain = df.select("k", "id", *[
        f(c).over(Window.partitionBy("k").orderBy(F.col("t").asc_nulls_first(), "id").rowsBetween(-4, 0))
        .alias(n) for n, f, c in (("n", F.count, "id"), ("avg_v", F.avg, "v"))])
    for bucket in (7, 100, 10 ** 9):
        split = trailing_window(df, key="k", order=["t", "id"], time_col="t", size=5,
                                aggregates={"n": ("count", "id"), "avg_v": ("avg", "v")},
                                bucket_seconds=bucket).select("k", "id", "n", "avg_v")
        assert sorted(split.collect()) == sorted(plain.collect())


def test_trailing_window_of_one_row(spark):
    df = _series(spark)
    got = trailing_window(df, "k", ["t", "id"], "t", 1, {"s": ("sum", "v")}, bucket_seconds=50)
    assert sorted((r.id, r.s) for r in got.collect()) == sorted((r.id, r.v) for r in df.collect())


def _nested(spark):
    # Made-up nested rows with exact copies, NULLs and near copies.
    rows = [(1, [("a", 1)], None), (1, [("a", 1)], None), (1, [("a", 2)], None),
            (2, None, "x"), (2, None, "x"), (2, [], "x"), (3, [("b", None)], "y")]
    return spark.createDataFrame(rows, "id int, items array<struct<n:string,v:int>>, tag string")


def test_first_per_key_is_deterministic_with_ties_broken(spark):
    df = spark.createDataFrame([(1, 2, "b"), (1, 1, "a"), (1, 1, "c"), (2, None, "z")], "k int, o int, v string")
    got = first_per_key(df, ["k"], [F.col("o").asc_nulls_last(), F.col("v")])
    assert sorted((r.k, r.v) for r in got.collect()) == [(1, "a"), (2, "z")]


def test_preceding_sum_equals_one_window(spark):
    from touchline.operators.lookback import preceding_sum
    df = _series(spark).withColumn("v", F.coalesce(F.col("v"), F.lit(0)).cast("double"))
    whole = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_first(), "id").rowsBetween(Window.unboundedPreceding, -1)
    plain = df.select("id", F.coalesce(F.sum("v").over(whole), F.lit(0.0)).alias("before"))
    for bucket in (7, 300):
        split = preceding_sum(df, "k", ["t", "id"], "t", "v", "before", bucket_seconds=bucket).select("id", "before")
        assert sorted(split.collect()) == sorted(plain.collect())


def test_utc_days_and_weeks_do_not_depend_on_the_session_time_zone(spark):
    from touchline.functions.expressions import utc_date, utc_week_start
    df = spark.createDataFrame([(1724022000,), (1724111999,), (1724112000,)], "s long").select(
        F.timestamp_seconds("s").alias("t"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    got = {}
    try:
        for tz in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            got[tz] = [(str(r.d), r.w_epoch) for r in df.select(
                utc_date("t").alias("d"), F.unix_seconds(utc_week_start("t")).alias("w_epoch")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    # 2024-08-18 23:00 UTC is a Sunday; its week starts Monday 2024-08-12; 2024-08-20 00:00 starts the next.
    assert got["UTC"] == got["America/Los_Angeles"] == got["Asia/Tokyo"] == [
        ("2024-08-18", 1723420800), ("2024-08-19", 1724025600), ("2024-08-20", 1724025600)]
