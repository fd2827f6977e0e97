"""Preparing a training corpus from raw documents, stage by stage.

Each stage takes (spark, documents, folder of tables) and returns what it
keeps. ``run`` writes every stage's result to the shared work folder and reads
it back for the next, so a lost executor costs at most the current stage.

Documents need the columns ``doc_id``, ``text``, ``lang`` and ``source``; all others
are carried along. Any of them can be null: a document without text has no words
and goes in the first stage, one without an id, language or source is treated
like any other. No documents give no documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import contamination, mixing, near_duplicates, passages, quality
from touchline.llm.tables import WORD, stored, table


def _row() -> Column:
    return F.xxhash64("doc_id", "text")


def _marked(docs: DataFrame, marks: DataFrame, how: str) -> DataFrame:
    """``docs``, each row in one column ``doc``, joined with ``marks`` by
    ``row``, the hash of id and text."""
    return docs.select(F.struct("*").alias("doc"), _row().alias("row")).join(marks.dropDuplicates(["row"]), "row", how)


def keep_prose(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    signals = quality.quality_signals(docs.withColumn("row", _row()), id_col="row")
    return _marked(docs, signals.where(quality.base_failed() | quality.outside_bands()).select("row"), "left_anti").select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, the one with the smallest
    id. Rows are told apart by a number of their own, since ids can be missing
    or stand for several texts."""
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("number")), "corpus-rows")
    groups = stored(near_duplicates.similar_documents(rows.select("number", "doc.text"), id_col="number"), "corpus-groups")
    first = groups.join(rows.select("number", "doc.doc_id"), "number").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "number")).alias("first")).select("first.number")
    others = groups.select("number").join(first, "number", "left_anti")
    return rows.join(others, "number", "left_anti").select("doc.*")


def cut_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take passages that occur more than once out of the texts. A document that
    this leaves shorter than the quality rules allow goes. ``n_chars``, where there is
    such a column, follows the text."""
    changed = passages.remove_repeated_passages(docs).select("row", "kept")
    doc = F.col("doc").withField("text", F.col("kept"))
    if "n_chars" in docs.columns:
        doc = doc.withField("n_chars", F.length("kept").cast(docs.schema["n_chars"].dataType))
    enough = F.regexp_count("kept", F.lit(WORD)) >= quality.LEAST_WORDS
    return _marked(docs, changed, "left").where(F.col("kept").isNull() | enough).select(
        F.when(F.col("kept").isNull(), F.col("doc")).otherwise(doc).alias("doc")).select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that benchmark items make up too much of."""
    judged = contamination.contamination(docs, table(spark, folder, "benchmark"))
    return _marked(docs, judged.where("contaminated").select(F.col("hash").alias("row")), "left_anti").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights. A
    document that the mix takes several times gives as many equal rows."""
    copies = mixing.mix(docs).where("copies > 0").select(F.col("hash").alias("row"), "copies")
    return _marked(docs, copies, "inner").select(
        "doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


STAGES = [
    ("quality rules", keep_prose),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_passages),
    ("benchmark contamination", drop_contaminated),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that all stages leave, mixed."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
