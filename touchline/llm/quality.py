"""Quality rules on whole documents: word and line repetition, and how well
a public vocabulary fits the text.

A tokeniser that has seen a language cuts its prose into a few characters per
token. Text that is no prose falls outside: symbols and encoded data take a
token for every character or even byte, and padding or endless repetition
takes few distinct tokens. Each language has its own bands, since vocabularies
hold more words of some languages than of others.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import slices, table
from touchline.llm.tokens import PIECE_MODEL, Encoded, processor

SYMBOLS = "#*$%&|<>"
_BLANKS = " \t\n\x0b\x0c\r"


class Band(NamedTuple):
    """What accepted text keeps to. ``most_deficit``: bits that the entropy of
    its tokens may fall short of prose of the same length."""

    least_chars_per_token: float
    most_chars_per_token: float
    most_byte_share: float = 0.1
    most_deficit: float = 0.55


#: By language code; None holds for every other language.
BANDS = {
    "de": Band(2.0, 6.0),
    "en": Band(2.0, 6.5),
    "es": Band(1.8, 6.0),
    "fr": Band(1.8, 6.0),
    None: Band(1.0, 8.0, 0.5),
}

#: Token entropy of prose, in bits, as a polynomial in the binary logarithm of
#: its number of tokens; lowest power first. It holds up to its peak, and
#: longer texts are measured against that.
PROSE_ENTROPY = (2.063, 0.7638, -0.02975)
_PEAK = -PROSE_ENTROPY[1] / (2 * PROSE_ENTROPY[2])


class Repetition(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def repetition(text: str) -> Repetition:
    """Counts of one text; words are divided by ASCII white space."""
    words = text.encode().split()
    windows = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(windows)
    repeated = 0
    if len(counts) < len(windows):
        covered = 0  # words before this place are counted
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    lines = Counter(text.split("\n")) if "\n" in text else {}
    return Repetition(
        len(words), len(text) - sum(map(text.count, _BLANKS)), sum(map(text.count, SYMBOLS)),
        sum(n - 1 for line, n in lines.items() if n > 1 and line.strip(_BLANKS)), repeated)


def _fit(texts: list[str], model: str, folder: str | None) -> tuple[np.ndarray, ...]:
    """Tokens, byte tokens and token entropy of each text."""
    encoded = Encoded(texts, model, folder)
    pieces = processor(model, folder)
    is_byte = np.fromiter(map(pieces.is_byte, range(pieces.get_piece_size())), np.int64)
    flat = np.fromiter((t for ids in encoded.ids for t in ids), np.int64, int(encoded.lengths.sum()))
    starts = np.cumsum(encoded.lengths) - encoded.lengths
    tokens = encoded.per_text(encoded.lengths)
    byte_tokens = encoded.per_text(np.add.reduceat(np.append(is_byte[flat], 0), starts) if len(starts) else starts)
    # The tokens of all texts in a row, each marked with its text, sorted to count equal ones.
    lengths = encoded.lengths[encoded.parts]
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    ids = flat[np.repeat(starts[encoded.parts], lengths) + within]
    keys = np.sort(np.repeat(np.arange(len(texts)), tokens) * len(is_byte) + ids)
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    counts = np.diff(np.append(first, len(keys)))
    owner = keys[first] // len(is_byte)
    total = np.maximum(tokens, 1)
    share = counts / total[owner]
    return tokens, byte_tokens, np.bincount(owner, -share * np.log2(share), len(texts)).astype(float)


def quality_signals(docs: DataFrame, model: str = PIECE_MODEL, folder: str | None = None,
                    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    batch_bytes: int = 8 << 20) -> DataFrame:
    """One row per row of ``docs``: id, language and the signals of its text.

    Besides the counts of ``Repetition`` these are ``n_tokens``,
    ``chars_per_token``, ``byte_share`` (tokens that stand for a single byte)
    and ``token_entropy``. A null text counts as empty; an empty text has no
    words and zeros everywhere. Repeated rows and null ids are judged like
    any other. Other columns of ``docs`` are not read.
    """
    schema = docs.select(F.col(id_col), F.col(lang_col).alias("lang")).schema
    for name in Repetition._fields:
        schema = schema.add(name, "long")
    schema = schema.add("n_tokens", "long").add("chars_per_token", "double").add(
        "byte_share", "double").add("token_entropy", "double")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", batch_bytes):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            rows = np.array([repetition(text) for text in texts], np.int64).reshape(-1, len(Repetition._fields))
            tokens, byte_tokens, entropy = _fit(texts, model, folder)
            total = np.maximum(tokens, 1)
            chars = np.fromiter(map(len, texts), np.int64, len(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("lang"), *map(pa.array, rows.T.copy()), pa.array(tokens),
                 pa.array(chars / total), pa.array(byte_tokens / total), pa.array(entropy)], names=schema.names)

    return docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"),
                       F.col(text_col).alias("text")).mapInArrow(measure, schema)


#: Shorter documents are rejected.
LEAST_WORDS = 50


def base_failed(least_words: int = LEAST_WORDS, most_repeat_percent: int = 50) -> Column:
    """Too short, or too many words in repeated three-word windows."""
    return (F.col("n_words") < least_words) | (
        100 * F.col("n_repeat_words") > most_repeat_percent * F.col("n_words"))


def outside_bands(bands: Mapping[str | None, Band] = BANDS) -> Column:
    """Whether the vocabulary fits a text worse than its language allows."""
    size = F.least(F.log2(F.greatest(F.col("n_tokens"), F.lit(1))), F.lit(_PEAK))
    deficit = sum(c * F.pow(size, F.lit(i)) for i, c in enumerate(PROSE_ENTROPY)) - F.col("token_entropy")

    def outside(band: Band) -> Column:
        return ((F.col("chars_per_token") < band.least_chars_per_token)
                | (F.col("chars_per_token") > band.most_chars_per_token)
                | (F.col("byte_share") > band.most_byte_share) | (deficit > band.most_deficit))

    verdict = F.when(F.lit(False), F.lit(False))
    for lang, band in bands.items():
        if lang is not None:
            verdict = verdict.when(F.col("lang") == lang, outside(band))
    return verdict.otherwise(outside(bands[None]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The signals of every document, and whether it is kept."""
    signals = quality_signals(table(spark, folder, "documents"))
    return signals.withColumn("base_failed", base_failed()).withColumn(
        "kept", ~F.col("base_failed") & ~outside_bands()).select(
        "doc_id", *Repetition._fields, "base_failed", "kept", "lang", "n_tokens",
        "chars_per_token", "byte_share", "token_entropy")
