"""A key-value state table kept as the changes of each micro-batch.

A batch writes only the keys that it changed, each with all rows that the key
now has. Reading takes every key's newest entry. Now and then the current
state is written as a whole, so that readers need few files and few folders
have to be looked at.

``foreachBatch`` may run a micro-batch again after a failure. It then writes
the same changes again as a new attempt of the same version, and the table ends
as if every batch ran exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from touchline.operators.latest import first_per_key
from touchline.sources.files import complete_attempt, list_children, new_attempt

#: Changes after which the whole state is written.
COMPACT_AFTER = 50


class ChangeLog:
    """``schema`` describes the rows; ``key`` is the BIGINT column whose rows
    are replaced together."""

    def __init__(self, spark: SparkSession, folder: str, key: str, schema: StructType):
        self.spark, self.folder, self.key, self.schema = spark, folder, key, schema
        self._entry = StructType([StructField("key", LongType()), StructField("rows", ArrayType(schema))])

    def _complete(self, kind: str, after: int = -1) -> dict[int, str]:
        """Versions of ``kind`` later than ``after`` with a complete write."""
        out = {}
        for name in list_children(self.spark, os.path.join(self.folder, kind)):
            if int(name) > after:
                done = complete_attempt(self.spark, os.path.join(self.folder, kind, name))
                if done:
                    out[int(name)] = done
        return out

    def _entries(self, before: int | None) -> tuple[DataFrame | None, int]:
        """The newest entry of every key, and how many changes it took."""
        def until(found: dict[int, str]) -> dict[int, str]:
            return {v: p for v, p in found.items() if before is None or v < before}

        whole = until(self._complete("whole"))
        start = max(whole, default=-1)
        changes = until(self._complete("changes", start))
        paths = [*([whole[start]] if whole else []), *changes.values()]
        if not paths:
            return None, 0
        version = F.regexp_extract(F.col("_metadata.file_path"), r"/(\d{12})/attempt=", 1)
        entries = self.spark.read.schema(self._entry).parquet(*paths).select("key", "rows", version.alias("version"))
        return first_per_key(entries, ["key"], [F.col("version").desc()]).select("key", "rows"), len(changes)

    def read(self, before: int | None = None) -> DataFrame:
        """Current rows (as of the versions older than ``before`` when given)."""
        entries, _ = self._entries(before)
        if entries is None:
            return self.spark.createDataFrame([], self.schema)
        return entries.select(F.inline("rows"))

    def write(self, version: int, keys: DataFrame, rows: DataFrame) -> None:
        """Record that ``keys`` (one column) now have exactly ``rows``."""
        names = self.schema.fieldNames()
        grouped = rows.groupBy(F.col(self.key).alias("key")).agg(F.collect_list(F.struct(*names)).alias("rows"))
        changed = keys.select(F.col(keys.columns[0]).alias("key")).distinct().join(grouped, "key", "left")
        changed.write.parquet(new_attempt(os.path.join(self.folder, "changes", f"{version:012d}")))
        entries, changes = self._entries(version + 1)
        if changes >= COMPACT_AFTER:
            entries.where(F.size("rows") > 0).write.parquet(new_attempt(os.path.join(self.folder, "whole", f"{version:012d}")))
