"""Pick one row per key by an explicit order.

Snapshots of a fixture, versions of a team profile and repeated player
lines are all resolved the same way: rank the rows of a key by a total
order and keep the first. ``row_number() == 1`` lets Spark add a partial
group limit before the shuffle, so a key with many versions costs one row
per map partition on the wire, not all of its versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of every key under ``order`` (which must be total for
    the result to be deterministic)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of every key, numbered from 1 in ``rank_col``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def number_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], out: str) -> DataFrame:
    """Every row, numbered from 1 within its key in ``order``."""
    return df.withColumn(out, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("int"))
