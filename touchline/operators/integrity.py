"""Integrity rules of the warehouse as a violations table.

The warehouse is plain files, so its keys, NOT NULL columns, VARCHAR
limits and foreign keys are checked by a plan: one row per (table, check,
column, offending value) with the number of offending rows. No violations
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.schemas import FOREIGN_KEYS, LENGTH_LIMITS, MERGE_KEYS, NOT_NULL


def _as_text(cols) -> F.Column:
    if len(cols) == 1:
        return F.col(cols[0]).cast("string")
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols])


def _shape(df: DataFrame, table: str, check: str, column: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                     F.lit(column).alias("column_name"), F.col("bad_value"),
                     F.col("rows").cast("bigint"))


def violations(tables: Mapping[str, DataFrame], keys: Mapping[str, tuple[str, ...]] = MERGE_KEYS,
               not_null=NOT_NULL, lengths=LENGTH_LIMITS, foreign_keys=FOREIGN_KEYS) -> DataFrame:
    """Key, not-null, length and foreign-key violations across ``tables``."""
    parts: list[DataFrame] = []
    for name, df in tables.items():
        key = keys.get(name)
        if key:
            dup = (df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
                   .select(_as_text(list(key)).alias("bad_value"), "rows"))
            parts.append(_shape(dup, name, "primary_key", ",".join(key)))
        for c in not_null.get(name, ()):
            nulls = (df.where(F.col(c).isNull()).agg(F.count(F.lit(1)).alias("rows"))
                     .where(F.col("rows") > 0).select(F.lit(None).cast("string").alias("bad_value"), "rows"))
            parts.append(_shape(nulls, name, "not_null", c))
        for c, limit in lengths.get(name, {}).items():
            long_ = (df.where(F.char_length(c) > limit).groupBy(F.col(c).alias("bad_value"))
                     .agg(F.count(F.lit(1)).alias("rows")))
            parts.append(_shape(long_, name, "length", c))
    for child, column, parent, parent_column in foreign_keys:
        if child not in tables or parent not in tables:
            continue
        # Distinct references first: the anti join then sees each value once.
        refs = (tables[child].where(F.col(column).isNotNull())
                .groupBy(F.col(column).alias("_ref")).agg(F.count(F.lit(1)).alias("rows")))
        known = tables[parent].select(F.col(parent_column).alias("_ref"))
        missing = (refs.join(known, "_ref", "left_anti")
                   .select(F.col("_ref").cast("string").alias("bad_value"), "rows"))
        parts.append(_shape(missing, child, "foreign_key", column))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
