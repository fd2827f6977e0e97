"""Token counts of whole texts under a public SentencePiece vocabulary."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import slices, table

PIECE_MODEL = "piece_bpe_32k.model"

#: One space after a character that is no space and before any other
#: character. No piece of the vocabulary holds a space after another
#: character, so no merge crosses this place, and the space itself comes back
#: as the one that the library puts before every text.
_SAFE = re.compile("(?<=[^ ▁]) (?=.)", re.DOTALL)


@lru_cache(maxsize=4)
def processor(model: str, folder: str | None = None):
    """The vocabulary, loaded once in each Python worker.

    ``folder`` defaults to the one that TOKENIZER_DIR names. A vocabulary
    with a space inside a piece would make splitting at spaces unsafe, and is
    refused.
    """
    import sentencepiece

    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], model)
    loaded = sentencepiece.SentencePieceProcessor(model_file=path)
    if any("▁" in loaded.id_to_piece(i).lstrip("▁") for i in range(loaded.get_piece_size())):
        raise ValueError(f"{model} has pieces that reach over a space")
    return loaded


def safe_parts(text: str) -> list[str]:
    """Parts whose tokens, put in a row, are the tokens of ``text``."""
    if "  " in text or "▁" in text or text[:1] == " " or text[-1:] == " ":
        return _SAFE.split(text)
    return text.split(" ")


class Encoded:
    """Tokens of a batch of texts; each distinct part is encoded once."""

    def __init__(self, texts: list[str], model: str, folder: str | None):
        index: dict[str, int] = {}
        rows, self.ends = [], np.zeros(len(texts) + 1, np.int64)
        for i, text in enumerate(texts):
            parts = safe_parts(text) if text else []
            rows.append(np.fromiter((index.setdefault(p, len(index)) for p in parts), np.int64, len(parts)))
            self.ends[i + 1] = self.ends[i] + len(parts)
        #: For every part of every text, in order, which distinct part it is.
        self.parts = np.concatenate(rows) if rows else np.zeros(0, np.int64)
        self.ids = processor(model, folder).encode(list(index), num_threads=1) if index else []
        self.lengths = np.fromiter(map(len, self.ids), np.int64, len(self.ids))

    def per_text(self, of_part: np.ndarray) -> np.ndarray:
        """Sums over each text of a number known for each distinct part."""
        running = np.concatenate([[0], np.cumsum(of_part[self.parts])])
        return running[self.ends[1:]] - running[self.ends[:-1]]


def token_counts(docs: DataFrame, model: str = PIECE_MODEL, folder: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text",
                 batch_bytes: int = 8 << 20) -> DataFrame:
    """``id_col``, ``n_bytes`` and ``n_tokens`` of every row's whole text.

    Counts equal those of encoding each text at once, without begin, end or
    other added tokens. Batches hold about ``batch_bytes`` of text whatever
    the number of rows; long texts are encoded in parts cut at safe places.
    A null text counts as empty. Every row gives one row, repeated rows and
    null ids included; other columns of ``docs`` are not read.
    """
    schema = docs.select(F.col(id_col)).schema.add("n_bytes", "long").add("n_tokens", "long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", batch_bytes):
            encoded = Encoded(batch.column("text").to_pylist(), model, folder)
            size = pc.fill_null(pc.binary_length(batch.column("text").cast(pa.large_binary())), 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), size.cast(pa.int64()), pa.array(encoded.per_text(encoded.lengths))],
                names=[id_col, "n_bytes", "n_tokens"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, folder: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether the tokens exceed a
    context of ``limit``."""
    counts = token_counts(table(spark, folder, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
