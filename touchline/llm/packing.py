"""Sending many small values through a shuffle as a few packed rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession


def squeeze(values: np.ndarray | bytes) -> bytes:
    return zstandard.compress(values if isinstance(values, bytes) else np.ascontiguousarray(values).tobytes(), 1)


def expand(packed: bytes, kind: type | str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), kind)


def bucket_count(spark: SparkSession) -> int:
    """Buckets to deal values into: a few for each shuffle partition, so that
    they grow with the input as the partitions do."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def dealt(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that occurs, with the places of its values, in order."""
    if not len(buckets):
        return
    order = np.argsort(buckets, kind="stable")
    found, starts = np.unique(buckets[order], return_index=True)
    for bucket, rows in zip(found.tolist(), np.split(order, starts[1:]), strict=True):
        yield bucket, rows


def by_bucket(packed: DataFrame) -> DataFrame:
    """Rows of a bucket next to each other in one partition."""
    return packed.repartition("bucket").sortWithinPartitions("bucket")


def gathered(batches: Iterator[pa.RecordBatch], key: str = "bucket") -> Iterator[tuple[object, list[dict]]]:
    """From partitions made by ``by_bucket``, the rows of one bucket at a time."""
    at, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and row[key] != at:
                yield at, rows
                rows = []
            at = row[key]
            rows.append(row)
    if rows:
        yield at, rows
