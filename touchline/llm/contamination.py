"""Finding benchmark items inside documents.

An item is looked for as windows of consecutive words. A window can only occur
where all its shingles (three words in a row) do, so one of them is enough to
find candidates: the rarest, by how often the corpus holds it. Every document
position whose shingle is such a prefix is aligned by the shingle's place in
the window, and the words there are compared with the window's.

Windows are the query side. They are broadcast in blocks of a fixed number, so
a benchmark of any size needs bounded memory and documents are never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import stored, table

#: What parts words: anything but letters, digits and characters beyond ASCII.
#: Capitals are lower-cased before.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

WINDOW = 13
SHINGLE = 3

#: Windows broadcast at once, about 100 MB.
BLOCK = 400_000


def _words(text: Column) -> Column:
    """The words of ``text``. Splitting between them costs a small part of extracting each."""
    whole = F.coalesce(text, F.lit(""))
    # ``lower`` is fast, but changes letters beyond ASCII too.
    lowered = F.when(F.octet_length(whole) == F.char_length(whole), F.lower(whole)).otherwise(F.translate(whole, _UPPER, _LOWER))
    return F.array_remove(F.split(lowered, _BETWEEN), "")


def _each_start(words: Column, length: Column | int) -> Column:
    """Places from 0 where ``length`` words start."""
    return F.slice(F.sequence(F.lit(0), F.size(words)), F.lit(1),
                   F.greatest(F.size(words) - length + 1, F.lit(0)))


def _shingles(words: Column, size: int) -> Column:
    return F.transform(_each_start(words, size), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(size))))


def item_windows(items: DataFrame, window: int = WINDOW, id_col: str = "item_id",
                 text_col: str = "text") -> DataFrame:
    """Distinct windows with the items that hold them. An item with fewer
    words than a window, but some, is one window."""
    words = items.select(F.col(id_col).cast("string").alias("item"), _words(F.col(text_col)).alias("words"))
    cut = F.least(F.size("words"), F.lit(window))
    return words.where(F.size("words") > 0).select("item", "words", cut.alias("length")).select(
        "item", "words", "length", F.explode(_each_start(F.col("words"), F.col("length"))).alias("start")).select(
        "item", F.slice("words", F.col("start") + 1, F.col("length")).alias("window")).groupBy("window").agg(
        F.sort_array(F.collect_set("item")).alias("items"))


def _occurrences(docs: DataFrame, windows: DataFrame, size: int) -> DataFrame:
    """Where each of a block of ``windows`` occurs, by shingles of ``size`` words."""
    places = docs.select("id", "hash", "words", F.posexplode(_shingles(F.col("words"), size)).alias("at", "shingle"))
    shingles = windows.select(
        "window", "items", F.posexplode(_shingles(F.col("window"), size)).alias("offset", "shingle"))
    counts = places.select("shingle").join(
        F.broadcast(shingles.select("shingle").distinct()), "shingle").groupBy("shingle").agg(F.count("*").alias("n"))
    rarest = shingles.join(F.broadcast(counts), "shingle", "left").groupBy("window", "items").agg(
        F.min_by(F.struct("shingle", "offset"), F.struct(F.coalesce("n", F.lit(0)), "shingle", "offset")).alias("first"),
        F.min(F.coalesce("n", F.lit(0))).alias("n")).where("n > 0")
    prefixes = stored(rarest.select(
        "items", F.array_join("window", " ").alias("said"), F.size("window").alias("length"),
        F.col("first.shingle").alias("shingle"), F.col("first.offset").alias("offset")), "contamination-prefixes")
    start = F.col("at") - F.col("offset")
    return places.join(F.broadcast(prefixes), "shingle").where(
        (start >= 0) & (start + F.col("length") <= F.size("words"))).where(
        F.array_join(F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("length")), " ") == F.col("said")).select(
        "id", "hash", start.alias("start"), "length", "items")


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that hold windows of ``items``: ``id_col``, ``hash`` (of id
    and text), ``spans`` (start and length in words, by start) and ``items``.

    Documents without a hit, with a null text or without words give no row;
    so do null or empty items. Rows that repeat both id and text give one row.
    Columns other than the named ones are not read.
    """
    windows = stored(item_windows(items, window).withColumn(
        "size", F.least(F.size("window"), F.lit(SHINGLE))), "contamination-windows")
    sizes = windows.groupBy("size").count().collect()  # at most SHINGLE rows
    read = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("hash"),
                       _words(F.col(text_col)).alias("words"))
    found = []
    for size, count in sizes:
        blocks = -(-count // BLOCK)
        for k in range(blocks):
            mine = windows.where((F.col("size") == size) & (F.pmod(F.xxhash64("window"), F.lit(blocks)) == k))
            found.append(_occurrences(read, mine, size))
    if not found:
        return _nothing_found(read, id_col)
    spans = reduce(DataFrame.unionAll, found)
    return spans.groupBy("id", "hash").agg(
        F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")).withColumnRenamed("id", id_col)


def _nothing_found(read: DataFrame, id_col: str) -> DataFrame:
    return read.where(F.lit(False)).select(
        F.col("id").alias(id_col), "hash",
        F.lit(None).cast("array<struct<start:int,length:int>>").alias("spans"),
        F.lit(None).cast("array<string>").alias("items"))


def covered(spans: Column) -> Column:
    """Words inside at least one of ``spans``, which are sorted by start."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def add(so_far: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        return F.struct(F.greatest(so_far["end"], end).alias("end"),
                        (so_far["n"] + F.greatest(end - F.greatest(so_far["end"], span["start"]), F.lit(0))).alias("n"))

    return F.aggregate(spans, zero, add, lambda total: total["n"])


def contamination(docs: DataFrame, items: DataFrame, least_percent: int = 5,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its number of words, those inside benchmark
    windows, the items found, and whether these words are at least
    ``least_percent`` percent of it.

    One row per row of ``docs``; null and empty texts have no words and are
    clean.
    """
    hits = find_items(docs, items, id_col=id_col, text_col=text_col).select(
        F.col(id_col).alias("of"), F.col("hash").alias("as"), covered(F.col("spans")).alias("n_hit"), "items")
    sizes = docs.select(
        F.col(id_col), F.xxhash64(F.col(id_col), F.col(text_col)).alias("hash"),
        F.size(_words(F.col(text_col))).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return sizes.join(hits, F.col(id_col).eqNullSafe(F.col("of")) & (F.col("hash") == F.col("as")), "left").select(
        id_col, "hash", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (100 * n_hit >= least_percent * F.col("n_words"))).alias("contaminated"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items inside every document."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
