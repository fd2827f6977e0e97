"""Reading input tables and keeping intermediate ones."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import new_run_folder

#: A word is a run of characters other than space, tab, line feed, vertical
#: tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back, so later
    steps neither recompute it nor depend on the executors that made it."""
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def likely(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` (a long) is in ``wanted``, and at most about an
    eighth of the others. Before a join, this keeps long rows that find no
    partner out of its shuffle. Tasks get one byte for each row of ``wanted``."""
    size = max(1, wanted.count())
    place = F.pmod(F.xxhash64(key), F.lit(8 * size))
    marked = wanted.select(place.alias("place")).groupBy(F.expr("place div 8").alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1, cast(place % 8 as int))")).cast("short").alias("bits")).toArrow()
    bits = np.zeros(size, np.uint8)
    bits[marked.column("at").to_numpy()] = marked.column("bits").to_numpy()
    shared, names = df.sparkSession.sparkContext.broadcast(bits), df.columns

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("_place").to_numpy()
            found = (shared.value[at // 8] >> (at % 8).astype(np.uint8)) & 1
            yield batch.filter(pa.array(found.astype(bool))).select(names)

    return df.withColumn("_place", place).mapInArrow(keep, df.schema)


def slices(batches: Iterable[pa.RecordBatch], text: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of each hold about ``most_bytes``.
    A single longer text stays whole, in a batch of its own."""
    for batch in batches:
        sizes = batch.column(text).cast(pa.large_binary())
        start = held = 0
        for i, size in enumerate(pa.compute.binary_length(sizes).to_pylist()):
            size = size or 0
            if held and held + size > most_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)
