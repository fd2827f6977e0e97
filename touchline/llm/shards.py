"""Cutting a table into shards along a Hilbert curve over several columns.

Every column is reduced to a few bits by cut points that split its values into
runs of similar size. The bits of all columns give a cell of a grid, and the
Hilbert curve visits the cells so that neighbours on it are neighbours in every
column. Rows sorted by their place on the curve and cut into runs make files
with narrow ranges in all columns at once, so a filter on any of them skips
most files.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from touchline.llm.tables import stored, table

#: Columns of documents that filters on a corpus name most.
DIMENSIONS = ("lang", "source", "size")

#: Bits per column: its values fall into at most 64 runs.
BITS = 6

#: ``monotonically_increasing_id`` numbers the rows of a partition in this many low bits.
_ROW_BITS = 33


def curve_steps(dimensions: int) -> list[int]:
    """The Hilbert curve as a table.

    Entry ``state << dimensions | corner`` holds the state for the next bit and,
    in its low ``dimensions`` bits, the place of this corner on the curve. A state
    is the corner where the curve enters a cube and the direction in which it
    leaves; state 0 begins at the origin.
    """
    n, full = dimensions, (1 << dimensions) - 1

    def turned(bits: int, by: int) -> int:
        by %= n
        return (bits << by | bits >> (n - by)) & full

    def gray(i: int) -> int:
        return i ^ i >> 1

    def trailing_ones(i: int) -> int:
        return (~i & (i + 1)).bit_length() - 1

    place = {gray(i): i for i in range(1 << n)}
    steps = []
    for state in range(n << n):
        enter, leave = divmod(state, n)
        for corner in range(1 << n):
            w = place[turned(corner ^ enter, -(leave + 1))]
            first = gray((w - 1) // 2 * 2) if w else 0
            along = trailing_ones(w - 1 if w % 2 == 0 else w) % n if w else 0
            following = (enter ^ turned(first, leave + 1)) * n + (leave + along + 1) % n
            steps.append(following << n | w)
    return steps


def curve_place(codes: Sequence[Column], bits: int = BITS) -> Column:
    """The place on the curve of the cell that ``codes`` (each below
    ``2 ** bits``) name."""
    n = len(codes)
    steps = F.array(*map(F.lit, curve_steps(n)))
    start = F.struct(F.lit(0).alias("state"), F.lit(0).cast("long").alias("place"))

    def follow(at: Column, bit: Column) -> Column:
        corner = F.lit(0)
        for i, code in enumerate(codes):
            corner = corner + F.call_function("shiftright", code, bit).bitwiseAND(F.lit(1)) * (1 << i)
        step = F.get(steps, (at["state"] * (1 << n) + corner).cast("int"))
        return F.struct(F.shiftright(step, n).alias("state"),
                        (at["place"] * (1 << n) + step.bitwiseAND(F.lit((1 << n) - 1))).alias("place"))

    return F.aggregate(F.array(*map(F.lit, reversed(range(bits)))), start, follow, lambda at: at["place"])


def cut_points(rows: DataFrame, column: str, runs: int) -> list[tuple]:
    """Cut the values of ``column`` into runs of similar size, counted over all
    rows: the first value of each run and its number (from 1; below ``runs``).
    Equal values stay together, so a frequent one takes the place of several runs.
    Null ones are left out."""
    counts = stored(rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count("*").alias("n")).repartitionByRange("value").withColumn("part", F.spark_partition_id()), "shard-values")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.groupBy("part").agg(F.sum("n").alias("rows")).select(
        "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"), F.sum("rows").over(Window.partitionBy()).alias("total"))
    smaller = F.sum("n").over(Window.partitionBy("part").orderBy("value")) - F.col("n") + F.col("first")
    cuts = counts.join(F.broadcast(parts), "part").select(
        "value", F.floor(smaller * runs / F.col("total")).alias("run")).groupBy("run").agg(F.min("value").alias("value"))
    return sorted((row["value"], row["run"]) for row in cuts.where("run > 0").collect())


def _run_of(value: Column, cuts: list[tuple]) -> Column:
    if not cuts:
        return F.lit(0)
    before = F.size(F.filter(F.array(*(F.lit(cut) for cut, _ in cuts)), lambda cut: cut <= value))
    return F.get(F.array(F.lit(0), *(F.lit(run) for _, run in cuts)), before)


def curve_shards(rows: DataFrame, shards: int, dimensions: Sequence[str], then: Sequence[str] = (),
                 bits: int = BITS) -> DataFrame:
    """Deal ``rows`` to ``shards`` runs along the curve over ``dimensions``.

    Returns ``row`` (the input row as a struct, so its column names can't
    clash), ``curve`` (its place on the curve), ``shard`` (from 0; sizes differ
    by one row at most) and ``slot`` (the place within the shard, from 0). Rows
    of one cell are ordered by ``then``; a cell with any share of all rows is
    spread over as many tasks and shards as it needs, provided that ``then``
    tells its rows apart. A null counts as smaller than any value. Repeated
    rows each get a slot. No rows give no rows.
    """
    codes = [_run_of(F.col(name), cut_points(rows, name, 1 << bits)) for name in dimensions]
    order = ["curve", *(f"row.{name}" for name in then)]
    placed = rows.select(F.struct("*").alias("row"), curve_place(codes, bits).alias("curve"))
    # Written once: the range boundaries come from a sample and must not be drawn again.
    ordered = stored(placed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "at", F.monotonically_increasing_id()), "shard-order")
    part = F.shiftright("at", _ROW_BITS)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("rows")).select(
        "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"), F.sum("rows").over(Window.partitionBy()).alias("total"))
    place = F.col("at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)) + F.col("first")
    numbered = ordered.join(F.broadcast(parts), part == F.col("part")).select("row", "curve", "total", place.alias("place"))
    shard = F.expr(f"place * {shards} div total")
    return numbered.withColumn("shard", shard).select(
        "row", "curve", F.col("shard").cast("int").alias("shard"),
        (F.col("place") - F.expr(f"(shard * total + {shards - 1}) div {shards}")).alias("slot"))


def with_size(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``size``: the UTF-8 bytes of the text, and one more. A
    column of that name is replaced; a null text has no bytes."""
    return docs.withColumn("size", F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1)


def write_shards(docs: DataFrame, folder: str, shards: int, dimensions: Sequence[str] = DIMENSIONS,
                 files: int = 16, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write whole ``docs`` as Parquet under ``folder``, which must not exist:
    a folder for each shard with ``files`` files, each one run of the curve."""
    placed = curve_shards(with_size(docs, text_col), shards, dimensions, (id_col,))
    longest = placed.groupBy("shard").agg((F.max("slot") + 1).alias("slots"))
    run = F.floor(F.col("slot") * files / F.col("slots"))
    columns = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")]
    placed.join(F.broadcast(longest), "shard").withColumn("run", run).repartitionByRange(
        shards * files, "shard", "run").sortWithinPartitions("shard", "slot").select(
        *columns, "slot", "shard").write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """The shard and slot of every document, with shards of equal row counts.
    Documents with equal texts, languages and sources are neighbours."""
    docs = with_size(table(spark, folder, "documents")).select(
        "doc_id", "lang", "source", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = curve_shards(stored(docs, "shard-documents"), shards, DIMENSIONS, ("text_crc32", "doc_id"))
    return placed.select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "row.lang", "row.source", "curve")
