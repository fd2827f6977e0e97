"""Join rows with the version of a key that was valid at a given time.

Time is cut into buckets, and a version is listed in every bucket that it covers.
Rows then meet only the few versions of their own key and bucket, as one array, so
the join is an equi-join that neither multiplies rows nor gathers all rows of a
key in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_SECONDS = 90 * 24 * 3600


def _bucket(time: F.Column, seconds: int) -> F.Column:
    return F.floor(F.unix_timestamp(time) / seconds)


def as_of_join(rows: DataFrame, versions: DataFrame, key: str, at: str, since: str, until: str, version: str,
               columns: Sequence[str], horizon: object, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """``rows`` with ``version`` and ``columns`` of the version valid at time ``at``.

    A version is valid from ``since`` on and before ``until``, or for good when that is NULL; of
    several, the greatest ``version`` counts. Rows without a valid version, key or time keep
    NULLs. ``horizon`` is a time that no row lies beyond, where open versions end."""
    end = F.coalesce(F.least(until, F.lit(horizon)), F.lit(horizon))
    lasting = versions.where((F.col(since) <= end) & (F.col(until).isNull() | (F.col(since) < F.col(until))))
    listed = lasting.select(
        F.col(key).alias("of"), F.explode(F.sequence(_bucket(F.col(since), bucket_seconds), _bucket(end, bucket_seconds))).alias("in"),
        F.struct(version, since, until, *columns).alias("version")).groupBy("of", "in").agg(F.collect_list("version").alias("listed"))
    valid = F.filter("listed", lambda v: (v[since] <= F.col(at)) & (v[until].isNull() | (F.col(at) < v[until])))
    found = rows.join(listed, (F.col(key) == F.col("of")) & (_bucket(F.col(at), bucket_seconds) == F.col("in")), "left").withColumn(
        "found", F.array_max(valid))
    return found.select(*rows.columns, f"found.{version}", *(f"found.{c}" for c in columns))
