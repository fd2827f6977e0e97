"""Trailing windows (the current row and a fixed number before it) that
stay parallel when one key holds a large share of all rows.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task.
Here each key's rows are cut into time buckets and the window runs per
(key, bucket). The rows a bucket needs from before its start are the last
``size - 1`` rows of the buckets before it; those tails are small (at most
``size - 1`` per bucket, picked with a group limit before the shuffle),
so they are resolved on a side table and unioned in as context rows that
are dropped after the window. The result equals the plain window exactly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.latest import top_per_key

# Thirty days: a team plays a handful of matches in a bucket, and a key's
# bucket count stays bounded by the calendar.
DEFAULT_BUCKET_SECONDS = 30 * 24 * 3600
_NULL_BUCKET = -(2 ** 62)


def time_bucket(time_col: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """Number of the bucket that holds a time; rows without one come first."""
    return F.coalesce(F.floor(F.col(time_col) / bucket_seconds), F.lit(_NULL_BUCKET)).cast("long")


def trailing_window(df: DataFrame, key: str, order: Sequence[str], time_col: str, size: int,
                    aggregates: Mapping[str, tuple[str, str]],
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Aggregates over each row and the ``size - 1`` rows before it within
    ``key``, ordered by ``order`` (a total order whose first column is the
    numeric ``time_col``). ``aggregates`` maps an output name to a
    (function name in ``pyspark.sql.functions``, column) pair."""
    back = size - 1
    asc = [F.col(c).asc_nulls_first() for c in order]
    desc = [F.col(c).desc_nulls_last() for c in order]
    rows = df.withColumn("_bucket", time_bucket(time_col, bucket_seconds))
    if back > 0:
        buckets = (rows.select(key, "_bucket").distinct()
                   .withColumn("_bi", F.dense_rank().over(Window.partitionBy(key).orderBy("_bucket"))))
        tails = top_per_key(rows, [key, "_bucket"], desc, back, rank_col="_tail").drop("_tail")
        tails = tails.join(buckets, [key, "_bucket"])
        served = (tails.withColumn("_target_bi", F.explode(F.sequence(F.col("_bi") + 1, F.col("_bi") + back)))
                  .drop("_bucket", "_bi")
                  .join(buckets.withColumnRenamed("_bi", "_target_bi"), [key, "_target_bi"])
                  .drop("_target_bi"))
        context = top_per_key(served, [key, "_bucket"], desc, back, rank_col="_ctx_rank").drop("_ctx_rank")
        rows = (rows.withColumn("_context", F.lit(False))
                .unionByName(context.withColumn("_context", F.lit(True))))
    else:
        rows = rows.withColumn("_context", F.lit(False))
    frame = Window.partitionBy(key, "_bucket").orderBy(*asc).rowsBetween(-back, 0)
    out = rows
    for name, (func, column) in aggregates.items():
        out = out.withColumn(name, getattr(F, func)(F.col(column)).over(frame))
    return out.where(~F.col("_context")).drop("_bucket", "_context")


def preceding_sum(df: DataFrame, key: str, order: Sequence[str], time_col: str, value: str,
                  out: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Sum of ``value`` over the rows of the same ``key`` strictly before
    each row in ``order`` (0 for a key's first row).

    A running sum per (key, time bucket), plus, per bucket, the total of the
    key's earlier buckets: the per-bucket totals are a small table, so a key
    with a huge share of the rows is still spread over its buckets."""
    asc = [F.col(c).asc_nulls_first() for c in order]
    rows = df.withColumn("_bucket", time_bucket(time_col, bucket_seconds))
    within = Window.partitionBy(key, "_bucket").orderBy(*asc).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_local", F.coalesce(F.sum(value).over(within), F.lit(0.0)))
    totals = rows.groupBy(key, "_bucket").agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, "_bucket", F.coalesce(F.sum("_total").over(earlier), F.lit(0.0)).alias("_offset"))
    return (rows.join(offsets, [key, "_bucket"])
            .withColumn(out, F.col("_offset") + F.col("_local"))
            .drop("_bucket", "_local", "_offset"))
