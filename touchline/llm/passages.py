"""Removing passages that occur in more than one place, word by word.

Consecutive windows of words that share a minimiser travel together as one
string (a super-k-mer) to the minimiser's bucket. There the windows are sorted
by their words, and those that equal a neighbour occur more than once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.hashing import rolled, word_hashes, word_spans
from touchline.llm.repeats import Rule, Units, covered, repeated_spans
from touchline.llm.tables import WORD, table

WINDOW = 35
_GRAM = 12


def _words(texts: list[str]) -> Units:
    # White space takes no part: words are one space apart.
    coded = [b" ".join(text.encode().split()) for text in texts]
    data = b"\n".join(coded)
    values = np.frombuffer(data, np.uint8)
    starts, ends = word_spans(values)
    stops = np.searchsorted(starts, np.cumsum([len(c) + 1 for c in coded], dtype=np.int64))
    return Units(rolled(word_hashes(values, starts, ends), _GRAM), stops, lambda a, b: data[starts[a]:ends[b - 1]])


def sorted_windows(texts: list[bytes], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """How many windows of words each text has, and for each window a number
    that only windows of the same words share, from sorting them."""
    index: dict[bytes, int] = {}
    codes = [[index.setdefault(word, len(index)) for word in text.split()] for text in texts]
    sizes = np.array([len(c) for c in codes], np.int64)
    held = np.maximum(sizes - window + 1, 0)
    if not held.any():
        return held, np.zeros(0, np.int64)
    first = np.repeat(np.cumsum(sizes) - sizes - np.cumsum(held) + held, held) + np.arange(held.sum())
    flat = np.fromiter((code for c in codes for code in c), np.int32, int(sizes.sum()))
    windows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(flat, window)[first])
    return held, np.unique(windows.view(f"V{4 * window}").ravel(), return_inverse=True)[1]


RULE = Rule(WINDOW, _GRAM, _words, sorted_windows, spare_first=False)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of each document without the words of any 35 consecutive
    words that also occur elsewhere, in the same document or another one. All
    occurrences go. Windows are judged on the texts as given.

    Returns ``row`` (``xxhash64`` of id and text), ``kept`` (the text without
    these words and the white space after each) and ``n_removed`` for documents
    that lose something; all others stay as they are. Null texts have no words.
    Rows that repeat both id and text are two places, and lose what they share.
    Other columns are not read.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                data = np.frombuffer(text.encode(), np.uint8)
                starts, _ = word_spans(data)
                gone = covered(spans, len(starts))
                reach = np.diff(np.append(starts, len(data)))
                stays = np.concatenate([np.ones(starts[0], bool), np.repeat(~gone, reach)])
                kept.append(data[stays].tobytes().decode())
                removed.append(int(gone.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(kept, pa.string()), pa.array(removed, pa.int64())], names=["row", "kept", "n_removed"])

    return repeated_spans(docs, RULE, id_col, text_col).mapInArrow(cut, "row long, kept string, n_removed long")


def _digest(words: Column) -> Column:
    return F.sha2(F.array_join(words, " "), 256)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated passages take from every document."""
    docs = table(spark, folder, "documents")

    def words(text: str) -> Column:
        return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))

    changed = remove_repeated_passages(docs).select("row", "n_removed", _digest(words("kept")).alias("changed_sha256"))
    whole = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), words("text").alias("words")).select(
        "doc_id", "row", F.size("words").cast("long").alias("n_words"), _digest(F.col("words")).alias("whole_sha256"))
    return whole.join(changed, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("changed_sha256", "whole_sha256").alias("kept_sha256"))
