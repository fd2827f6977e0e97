"""Removing long strings that the corpus already has, byte by byte.

Suffixes are ordered by their first ``WINDOW`` bytes only, most significant
digit first. The first digit is the window's minimiser: it deals suffixes into
buckets and drops those that no other suffix can equal. Further digits are
eight bytes each. A pass orders the groups that are still tied and drops
suffixes that are alone; what is tied after the last pass is exactly the
repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.hashing import byte_values, rolled
from touchline.llm.repeats import Rule, Units, covered, repeated_spans
from touchline.llm.tables import table

WINDOW = 100
_GRAM = 32
_DIGIT = 8


def _bytes(texts: list[str]) -> Units:
    coded = [text.encode() for text in texts]
    data = b"".join(coded)
    return Units(rolled(byte_values(np.frombuffer(data, np.uint8)), _GRAM),
                 np.cumsum([len(c) for c in coded], dtype=np.int64), lambda a, b: data[a:b])


def tied_suffixes(texts: list[bytes], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """How many suffixes of at least ``window`` bytes each text has, and for
    each of them a number that it shares with those that begin with the same
    ``window`` bytes."""
    sizes = np.array([len(text) for text in texts], np.int64)
    held = np.maximum(sizes - window + 1, 0)
    first = np.repeat(np.cumsum(sizes) - sizes - np.cumsum(held) + held, held) + np.arange(held.sum())
    data = b"".join(texts)
    digits = np.ndarray(max(len(data) - _DIGIT + 1, 0), ">u8", data, strides=(1,)) if len(data) >= _DIGIT else None
    number = np.arange(len(first)) + len(first)  # a number of its own, until tied to the end
    tied, group = np.arange(len(first)), np.zeros(len(first), np.int64)
    for depth in [*range(0, window - _DIGIT, _DIGIT), window - _DIGIT]:
        if not len(tied):
            break
        digit = digits[first[tied] + depth].astype(np.uint64)
        order = np.lexsort((digit, group))
        tied, digit, group = tied[order], digit[order], group[order]
        new = np.ones(len(tied), bool)
        new[1:] = (digit[1:] != digit[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(new) - 1
        several = np.bincount(group)[group] > 1
        tied, group = tied[several], group[several]
    number[tied] = group
    return held, np.unique(number, return_inverse=True)[1]


RULE = Rule(WINDOW, _GRAM, _bytes, tied_suffixes, spare_first=True)


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of each document without the bytes of strings of 100
    bytes that also start earlier: in a document with a smaller id, or further
    up in the same one. Strings are judged on the texts as given, overlapping
    ones included, and never reach from one document into the next.

    Returns ``row`` (``xxhash64`` of id and text), ``kept`` (bytes, since a cut
    can divide a character), ``n_removed`` and ``n_spans`` for documents that
    lose something; all others stay as they are. Null texts are empty. A null
    id comes after all others. Rows that share an id are the same document at
    the same places: neither is earlier. Other columns are not read.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                data = np.frombuffer(text.encode(), np.uint8)
                gone = covered(spans, len(data))
                rows.append((data[~gone].tobytes(), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())))
            kept, removed, runs = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                names=["row", "kept", "n_removed", "n_spans"])

    return repeated_spans(docs, RULE, id_col, text_col).mapInArrow(
        cut, "row long, kept binary, n_removed long, n_spans long")


def document_byte_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated strings take from every document."""
    docs = table(spark, folder, "documents")
    changed = remove_repeated_strings(docs).select(
        "row", "n_removed", "n_spans", F.sha2("kept", 256).alias("changed_sha256"))
    text = F.coalesce("text", F.lit(""))
    whole = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), F.octet_length(text).cast("long").alias("n_bytes"),
                        F.sha2(text, 256).alias("whole_sha256"))
    none = F.lit(0).cast("long")
    return whole.join(changed, "row", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", none).alias("n_removed"), F.coalesce("n_spans", none).alias("n_spans"),
        F.coalesce("changed_sha256", "whole_sha256").alias("kept_sha256"))
