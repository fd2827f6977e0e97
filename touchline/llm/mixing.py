"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words. Among all ways to weight its
documents so that the weighted words meet the target, the one closest to equal
weights (in relative entropy, with no weight above a cap) gives a document of
``x`` times the mean size the rate ``min(cap, exp(lam * x))``. ``lam`` is the
solution of the convex dual, one number per source, found by Newton steps over
counts of documents per source and size. Rates are then rounded to copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.tables import WORD, stored, table

MOST_COPIES = 3
WEIGHTS = (5.0, 2.0, 1.0)

#: Newton stops once every source is this close to its target, relatively.
CLOSE = 1e-6

#: Rounding looks for each source's last document in this many parts of the
#: order at once, and in each of those again, ``_LEVELS`` times in all.
_PARTS, _LEVELS = 1024, 3

#: Single copies given or taken in each source after rounding.
_REPAIRS = 3


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   most: float = MOST_COPIES) -> DataFrame:
    """Add ``target`` to ``source`` and ``source_size``.

    Sources in code point order, null last, weigh ``weights`` in turn and
    share all words by weight. A target ends at ``most`` times the source's
    size; what that leaves is shared among the others by weight.
    """
    spread = stored(
        sources.repartitionByRange(F.col("source").asc_nulls_last()).withColumn("part", F.spark_partition_id()),
        "mixing-sources")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = spread.groupBy("part").agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(F.col("source").asc_nulls_last())) - 1
    turn = ((place + F.col("first")) % len(weights)).cast("int")
    weighted = stored(spread.join(parts, "part").select(
        "source", "source_size", F.get(F.array(*map(F.lit, weights)), turn).alias("weight")), "mixing-weights")
    # The words per unit of weight rise until the sources below their cap take what is left.
    level = 0.0
    while True:
        full = F.col("source_size") * most <= F.col("weight") * level
        total, fixed, free = weighted.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("source_size") * most).otherwise(0.0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        raised = (total - fixed) / free if free else level
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return weighted.select("source", "source_size", F.least(
        F.col("source_size") * float(most), F.col("weight") * level).alias("target"))


def _rate(lam: Column, x: Column, most: float) -> Column:
    return F.when(lam * x >= F.log(F.lit(float(most))), F.lit(float(most))).otherwise(F.exp(lam * x))


def tilts(counts: DataFrame, targets: DataFrame, most: float = MOST_COPIES, steps: int = 60) -> DataFrame:
    """Solve for ``lam`` of every source, given ``counts`` of documents by
    source and size. Each step is one aggregation; a step that would leave
    the interval known to hold the solution halves it instead."""
    state = targets.withColumns({
        "lam": F.lit(0.0), "low": F.lit(None).cast("double"), "high": F.lit(None).cast("double"),
        "off": F.lit(1.0)})
    x = F.col("size") / F.col("mean_size")
    for _ in range(steps):
        rate = _rate(F.col("lam"), x, most)
        words = F.col("n") * F.col("size") * rate
        sums = counts.join(state, counts["of"].eqNullSafe(state["source"])).groupBy(
            "source", "source_size", "mean_size", "target", "lam", "low", "high").agg(
            F.sum(words).alias("taken"), F.sum(F.when(rate < most, words * x).otherwise(0.0)).alias("slope"))
        gap = F.col("taken") - F.col("target")
        low = F.when(gap < 0, F.col("lam")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("lam")).otherwise(F.col("high"))
        newton = F.col("lam") - gap / F.nullif(F.col("slope"), F.lit(0.0))
        inside = (newton > F.coalesce(low, F.lit(float("-inf")))) & (newton < F.coalesce(high, F.lit(float("inf"))))
        middle = F.coalesce((low + high) / 2, low + F.greatest(F.abs(low), F.lit(1.0)),
                            high - F.greatest(F.abs(high), F.lit(1.0)))
        off = F.abs(gap) / F.greatest(F.col("target"), F.lit(1.0))
        state = stored(sums.select(
            "source", "source_size", "mean_size", "target",
            F.when(off <= CLOSE, F.col("lam")).when(inside, newton).otherwise(middle).alias("lam"),
            low.alias("low"), high.alias("high"), off.alias("off")), "mixing-tilts")
        if (state.agg(F.max("off")).first()[0] or 0.0) <= CLOSE:
            break
    return state


def _rounded(rated: DataFrame, most: int) -> DataFrame:
    """``copies`` of each row of ``rated``: its rate rounded down or up.

    Rows are rounded up in an order drawn from their hash, which favours
    those with a large remainder, until the source's words meet its target.
    How far the order has to go is read from sums over parts of it, so no
    source is ever sorted as a whole.
    """
    down = F.floor("rate")
    left = F.col("rate") - down
    chance = (F.pmod("hash", F.lit(1 << 30)) + 0.5) / (1 << 30)
    odds = chance / (1 - chance) * (1 - left) / left
    placed = stored(rated.select(
        "*", down.cast("long").alias("down"),
        F.when(left > 0, F.floor(odds / (1 + odds) * _PARTS ** _LEVELS).cast("long")).alias("place")), "mixing-rates")
    need = placed.groupBy(F.col("source").alias("of")).agg(
        (F.max("target") - F.sum(F.col("down") * F.col("size"))).alias("need"),
        F.lit(0).cast("long").alias("upto"))
    for level in reversed(range(_LEVELS)):
        width = _PARTS ** level
        part = F.floor((F.col("place") - F.col("upto")) / width).cast("long")
        sums = placed.join(need, placed["source"].eqNullSafe(need["of"])).where(
            (F.col("place") >= F.col("upto")) & (part < _PARTS)).groupBy(
            "of", part.alias("part")).agg(F.sum("size").alias("words"), F.max("need").alias("need"))
        running = sums.withColumn("running", F.sum("words").over(Window.partitionBy("of").orderBy("part")))
        fits = F.col("running") <= F.col("need")
        last = running.groupBy(F.col("of").alias("source")).agg(
            F.max(F.when(fits, F.col("running"))).alias("words"), F.min(F.when(~fits, F.col("part"))).alias("part"))
        need = stored(need.join(last, F.col("of").eqNullSafe(F.col("source")), "left").select(
            "of", (F.col("need") - F.coalesce("words", F.lit(0))).alias("need"),
            (F.col("upto") + F.coalesce("part", F.lit(_PARTS)) * width).alias("upto")), "mixing-rounding")
    up = F.coalesce(F.col("place") < F.col("upto"), F.lit(False)).cast("long")
    rounded = placed.join(need, placed["source"].eqNullSafe(need["of"]), "left").select(
        placed["*"], (F.col("down") + up).alias("copies"))
    for _ in range(_REPAIRS):
        rounded = _repaired(stored(rounded, "mixing-copies"), most)
    return rounded


def _repaired(rounded: DataFrame, most: int) -> DataFrame:
    """Give or take one copy in each source, of the document whose size comes
    nearest to what the source's words miss."""
    gap = rounded.groupBy(F.col("source").alias("of")).agg(
        (F.max("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
    able = F.when(F.col("gap") > 0, F.col("copies") < most).otherwise(F.col("copies") > 0)
    nearest = rounded.join(gap, rounded["source"].eqNullSafe(gap["of"])).where(
        able & (F.col("size") > 0) & (F.col("size") < 2 * F.abs("gap"))).groupBy("of").agg(
        F.min_by(F.struct("hash", F.signum("gap").cast("long").alias("change")),
                 F.struct(F.abs(F.abs("gap") - F.col("size")), "hash")).alias("best"))
    chosen = F.col("hash") == F.col("best.hash")
    return rounded.join(nearest, rounded["source"].eqNullSafe(nearest["of"]), "left").select(
        *[rounded[c] for c in rounded.columns if c != "copies"],
        (F.col("copies") + F.when(chosen, F.col("best.change")).otherwise(0)).alias("copies"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many ``copies`` of each row the mix takes.

    Returns one row for each row of ``docs``: the id, ``hash`` (of id and
    text, to find the row again), ``source``, ``size`` in words,
    ``source_size``, ``target`` (both the source's), ``rate`` and ``copies``.
    A null source is a source; a null or empty text has no words, and keeps
    one copy. Rows that repeat both id and text are treated alike. Reruns
    give the same copies. No rows give no rows.
    """
    sizes = stored(docs.select(
        F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("hash"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mixing-sizes")
    targets = stored(source_targets(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most), "mixing-targets")
    counts = stored(sizes.where("size > 0").groupBy(F.col("source").alias("of"), "size").agg(
        F.count("*").alias("n")), "mixing-counts")
    means = counts.groupBy("of").agg((F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean_size"))
    lams = tilts(counts, targets.join(means, F.col("source").eqNullSafe(F.col("of"))).drop("of"), most).select(
        F.col("source").alias("of"), "mean_size", "lam")
    of = targets.join(lams, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("of"), "source_size", "target", "mean_size", "lam")
    rate = F.when(F.col("size") > 0, _rate(F.col("lam"), F.col("size") / F.col("mean_size"), most)).otherwise(1.0)
    rated = sizes.join(of, F.col("source").eqNullSafe(F.col("of"))).select(
        "id", "hash", "source", "size", "source_size", "target", rate.alias("rate"))
    return _rounded(rated, most).drop("down", "place").withColumnRenamed("id", id_col)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document, repeats counted."""
    mixed = mix(table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "source", "rate", "copies")
