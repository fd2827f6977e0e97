"""Scoring documents by pseudo-likelihood: how well each word is predicted
from the words on both sides of it.

A word is predicted in two steps: its class from the neighbours, then the word
within its class from how often each word occurs. The table of words has all
words of the corpus and grows with it.

Classes are a fixed number of tokens that words are hashed to, written as two
digits. A small network reads the digits of the neighbours and predicts the
first digit of the word in the middle, then the second given the first. It is
trained in numpy on every document once: documents are dealt at random to
tasks, each task trains on its share, and the weights are averaged after every
round.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from touchline.llm.hashing import word_hashes, word_spans
from touchline.llm.packing import expand, squeeze
from touchline.llm.tables import slices, stored, table

#: Values of a digit, a power of two; there are as many tokens as its square.
DIGIT = 32
#: Neighbours on each side.
REACH = 2
HIDDEN = 32
ROUNDS = 2

_STEP_TOKENS = 2048
_RATE = 0.005
_BATCH_BYTES = 4 << 20
_EXAMPLE_BYTES = 1 << 20
_AVERAGERS = 16
_PLACES = 4 * REACH  # two digits of each neighbour
_WIDE = DIGIT + 1  # one more value for places beyond the text
#: The token of places beyond the text.
OUTSIDE = DIGIT * DIGIT
#: Steps from a word to its neighbours.
_STEPS = (*range(-REACH, 0), *range(1, REACH + 1))
#: Parts that the logarithm of a count is rounded to, and bits that it then takes.
_LOG_PARTS, _LOG_BITS = 1 << 20, 26
_SUM_PARTS = 1 << 30


class Weights(NamedTuple):
    read: np.ndarray
    bias: np.ndarray
    first: np.ndarray
    first_bias: np.ndarray
    second: np.ndarray
    second_bias: np.ndarray

    def flat(self) -> np.ndarray:
        return np.concatenate([part.ravel() for part in self])


_SHAPES = Weights((_PLACES * _WIDE, HIDDEN), (HIDDEN,), (HIDDEN, DIGIT), (DIGIT,), (HIDDEN, DIGIT), (DIGIT, DIGIT))


def shaped(flat: np.ndarray) -> Weights:
    ends = np.cumsum([int(np.prod(shape)) for shape in _SHAPES])
    return Weights(*(part.reshape(shape) for part, shape in zip(np.split(flat, ends[:-1]), _SHAPES, strict=True)))


def untrained(counts: np.ndarray) -> Weights:
    """Weights that give each token its share of ``counts`` (one per token),
    whatever its neighbours."""
    share = (counts.reshape(DIGIT, DIGIT) + 0.5).astype(np.float64)
    start = np.random.default_rng(7)
    return Weights(
        (start.standard_normal(_SHAPES.read) * 0.1).astype(np.float32), np.zeros(HIDDEN, np.float32),
        np.zeros(_SHAPES.first, np.float32), np.log(share.sum(1) / share.sum()).astype(np.float32),
        np.zeros(_SHAPES.second, np.float32), np.log(share / share.sum(1, keepdims=True)).astype(np.float32))


def words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in a row, and where each text's end.
    Words are divided by ASCII white space; the case of A-Z makes no difference."""
    coded = [(text or "").encode().lower() for text in texts]
    data = np.frombuffer(b" ".join(coded), np.uint8)
    starts, ends = word_spans(data)
    return (word_hashes(data, starts, ends).view(np.int64),
            np.searchsorted(starts, np.cumsum([len(c) + 1 for c in coded], dtype=np.int64)))


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The token of each word, and where each text's end."""
    found, ends = words(texts)
    return found & (DIGIT * DIGIT - 1), ends


def neighbours(found: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The tokens beside each token, one column for each step; ``OUTSIDE`` beyond the text."""
    owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    at = np.arange(len(found)) + (owner + 1) * REACH
    spaced = np.full(len(found) + (len(ends) + 1) * REACH, OUTSIDE, np.int16)
    spaced[at] = found
    return np.stack([spaced[at + step] for step in _STEPS], 1)


def _by_token(read: np.ndarray) -> np.ndarray:
    """What the network reads from each token at each step: the rows of its two digits, added up."""
    digits = read.reshape(len(_STEPS), 2, _WIDE, HIDDEN)
    out = np.empty((len(_STEPS), OUTSIDE + 1, HIDDEN), read.dtype)
    out[:, :OUTSIDE] = (digits[:, 0, :DIGIT, None] + digits[:, 1, None, :DIGIT]).reshape(len(_STEPS), OUTSIDE, HIDDEN)
    out[:, OUTSIDE] = digits[:, 0, DIGIT] + digits[:, 1, DIGIT]
    return out


def _digits(near: np.ndarray) -> np.ndarray:
    """For each row of ``read``, which tokens it is read for: 1 there, 0 elsewhere."""
    out, row = np.zeros((_PLACES * _WIDE, len(near)), np.float32), np.arange(len(near))
    for k, token in enumerate(near.T.astype(np.int64)):
        out[2 * k * _WIDE + token // DIGIT, row] = 1
        out[(2 * k + 1) * _WIDE + np.where(token == OUTSIDE, DIGIT, token % DIGIT), row] = 1
    return out


def _hidden(weights: Weights, by_token: np.ndarray, near: np.ndarray) -> np.ndarray:
    total = by_token[0].take(near[:, 0], 0)
    for k in range(1, len(_STEPS)):
        total += by_token[k].take(near[:, k], 0)
    total += weights.bias
    return np.tanh(total, out=total)


def _raised(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exponentials of the logits, kept within the range of floats, and their sum in each row."""
    raised = np.exp(np.clip(logits, -80, 80, out=logits))
    return raised, raised @ np.ones(DIGIT, raised.dtype)


def _logits(weights: Weights, hidden: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    one, two = hidden @ weights.first, hidden @ weights.second
    one += weights.first_bias
    two += weights.second_bias.take(first, 0)
    return one, two


def log_probabilities(weights: Weights, found: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Natural logarithm of each token's probability given its neighbours."""
    near, by_token, out = neighbours(found, ends), _by_token(weights.read), np.zeros(len(found))
    for at in range(0, len(found), _STEP_TOKENS):
        part = slice(at, at + _STEP_TOKENS)
        first, second = found[part] // DIGIT, found[part] % DIGIT
        row = np.arange(len(first))
        for logits, digit in zip(_logits(weights, _hidden(weights, by_token, near[part]), first), (first, second), strict=True):
            total = _raised(logits)[1]
            out[part] += logits[row, digit] - np.log(total)
    return out


def _one_hot(values: np.ndarray, size: int) -> np.ndarray:
    out = np.zeros((len(values), size), np.float32)
    np.put_along_axis(out, values.reshape(len(values), -1), 1, 1)
    return out


class Trainer:
    """Adam steps on the log-loss of small groups of tokens."""

    def __init__(self, weights: Weights):
        self.flat = weights.flat().astype(np.float32)
        self.mean, self.square, self.steps = np.zeros_like(self.flat), np.zeros_like(self.flat), 0

    def learn(self, found: np.ndarray, ends: np.ndarray) -> None:
        near = neighbours(found, ends)
        order = np.random.default_rng(self.steps).permutation(len(found))
        for at in range(0, len(found), _STEP_TOKENS):
            mine = order[at:at + _STEP_TOKENS]
            self._step(near[mine], found[mine] // DIGIT, found[mine] % DIGIT)

    def slopes(self, near: np.ndarray, first: np.ndarray, second: np.ndarray) -> Weights:
        """How the mean log-loss of some tokens changes with each weight."""
        weights = shaped(self.flat)
        hidden = _hidden(weights, _by_token(weights.read), near)
        row, errors = np.arange(len(first)), []
        for logits, digit in zip(_logits(weights, hidden, first), (first, second), strict=True):
            error, total = _raised(logits)
            error /= total[:, None]
            error[row, digit] -= 1
            error /= len(first)
            errors.append(error)
        one, two = errors
        back = (one @ weights.first.T + two @ weights.second.T) * (1 - hidden * hidden)
        return Weights(_digits(near) @ back, back.sum(0), hidden.T @ one, one.sum(0), hidden.T @ two, _one_hot(first, DIGIT).T @ two)

    def _step(self, near: np.ndarray, first: np.ndarray, second: np.ndarray) -> None:
        slope = self.slopes(near, first, second).flat()
        self.steps += 1
        self.mean += 0.1 * (slope - self.mean)
        self.square += 0.001 * (slope * slope - self.square)
        self.flat -= _RATE * (self.mean / (1 - 0.9 ** self.steps)) / (
            np.sqrt(self.square / (1 - 0.999 ** self.steps)) + 1e-8)


def _examples(docs: DataFrame) -> DataFrame:
    """Every document's tokens, dealt at random."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _BATCH_BYTES):
            found, ends = tokens(batch.column("text").to_pylist())
            parts = np.split(found.astype(np.uint16), ends[:-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("draw"), pa.array([part.tobytes() for part in parts], pa.binary())], names=["draw", "tokens"])

    # By place, not by text, so that copies of one text spread as well.
    return stored(docs.select(F.xxhash64(F.monotonically_increasing_id()).alias("draw"), "text").mapInArrow(
        encode, "draw long, tokens binary").repartition("draw"), "language-model-examples")


def _read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    parts = batch.column("tokens").to_pylist()
    return np.frombuffer(b"".join(parts), np.uint16).astype(np.int64), np.cumsum([len(p) // 2 for p in parts], dtype=np.int64)


def _token_counts(examples: DataFrame) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(DIGIT * DIGIT, np.int64)
        for batch in batches:
            total += np.bincount(_read(batch)[0], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["token", "n"])

    counts = np.zeros(DIGIT * DIGIT, np.int64)
    for token, n in examples.select("tokens").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n")).collect():
        counts[token] = n
    return counts


def _averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The weights in all rows as one, by how many tokens each has learned from."""
    total, learned = 0.0, 0
    for batch in batches:
        for flat, n in zip(batch.column("weights").to_pylist(), batch.column("n").to_pylist(), strict=True):
            total, learned = total + np.frombuffer(flat, np.float64) * n, learned + n
    if learned:
        yield pa.RecordBatch.from_arrays([pa.array([(total / learned).tobytes()]), pa.array([learned])], names=["weights", "n"])


def train(docs: DataFrame, text_col: str = "text") -> Weights:
    """Weights learned from every text. Rows without text teach nothing."""
    examples = _examples(docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text")))
    weights = untrained(_token_counts(examples))

    for k in range(ROUNDS):
        def learn(batches: Iterator[pa.RecordBatch], start: Weights = weights) -> Iterator[pa.RecordBatch]:
            trainer, learned = Trainer(start), 0
            for batch in slices(batches, "tokens", _EXAMPLE_BYTES):
                found, ends = _read(batch)
                trainer.learn(found, ends)
                learned += len(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([trainer.flat.astype(np.float64).tobytes()]), pa.array([learned])], names=["weights", "n"])

        schema = "weights binary, n long"
        parts = examples.where(F.pmod("draw", F.lit(ROUNDS)) == k).select("tokens").mapInArrow(learn, schema)
        # A fixed number of tasks brings the average to a few rows.
        rows = parts.repartition(_AVERAGERS).mapInArrow(_averaged, schema).collect()
        if rows:
            total = sum(row.n for row in rows)
            weights = shaped(sum(np.frombuffer(row.weights, np.float64) * (row.n / total) for row in rows).astype(np.float32))
    return weights


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` (its hash) and ``n`` of every distinct word in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _BATCH_BYTES):
            found = np.unique(words(batch.column("text").to_pylist())[0], return_counts=True)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), names=["word", "n"])

    return stored(docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n")), "language-model-words")


def _blocks(docs: DataFrame) -> DataFrame:
    """Texts in blocks, each with its distinct words, so that a word's count
    is looked up once per block. ``places`` are those of the texts' words in
    ``words``, and ``tokens`` those of ``words``."""
    schema = docs.select(F.lit(0).cast("long").alias("block"), F.array("id").alias("ids")).schema.add(
        "sizes", "binary").add("places", "binary").add("tokens", "binary").add("words", ArrayType(LongType()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text", _BATCH_BYTES):
            found, ends = words(batch.column("text").to_pylist())
            distinct, places = np.unique(found, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.ListArray.from_arrays([0, batch.num_rows], batch.column("id")),
                 pa.array([squeeze(np.diff(ends, prepend=0))]), pa.array([squeeze(places.astype(np.int32))]),
                 pa.array([(distinct & (OUTSIDE - 1)).astype(np.uint16).tobytes()]), pa.ListArray.from_arrays([0, len(distinct)], pa.array(distinct))], names=schema.names)
            block += 1

    return stored(docs.mapInArrow(encode, schema), "language-model-blocks")


def score(docs: DataFrame, weights: Weights, counts: DataFrame | None = None, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_tokens``, ``log_likelihood`` (the sum over all words)
    and ``mean_log_likelihood`` of every row.

    ``counts`` are the ``word_counts`` that words are predicted by within their
    class, those of ``docs`` if not given. All words that are not among them
    share what a word seen once has. A null or empty text has no tokens, a sum
    of 0 and no mean. Repeated rows get equal scores. Other columns are not read.
    """
    schema = docs.select(F.col(id_col)).schema.add("n_tokens", "long").add("log_likelihood", "double")
    counts = word_counts(docs, text_col) if counts is None else counts
    per_token = np.ones(DIGIT * DIGIT)
    for token, n in counts.groupBy(F.col("word").bitwiseAND(DIGIT * DIGIT - 1)).agg(F.sum("n")).collect():
        per_token[token] += n

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, sizes, places, token, known in zip(*map(batch.column, range(5)), strict=True):
                sizes, places = expand(sizes.as_py(), np.int64), expand(places.as_py(), np.int32)
                token = np.frombuffer(token.as_py(), np.uint16).astype(np.int64)
                share = -np.log(per_token[token])
                if known.is_valid:
                    packed = known.values.to_numpy()
                    share[packed >> _LOG_BITS] += (packed & ((1 << _LOG_BITS) - 1)) / _LOG_PARTS
                ends = np.cumsum(sizes)
                each = log_probabilities(weights, token[places], ends) + share[places]
                # Whole numbers add up to the same sum wherever in its block a text stands.
                running = np.concatenate([[0], np.cumsum(np.rint(each * _SUM_PARTS).astype(np.int64))])
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(sizes), pa.array((running[ends] - running[ends - sizes]) / _SUM_PARTS)], names=schema.names)

    blocks = _blocks(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    # The place of a word in its block and the logarithm of its count travel as one number.
    found = F.col("at").cast("long") * (1 << _LOG_BITS) + F.round(F.ln("n") * _LOG_PARTS).cast("long")
    known = blocks.select("block", F.posexplode("words").alias("at", "word")).join(counts, "word").groupBy("block").agg(
        F.collect_list(found).alias("known"))
    scored = blocks.join(known, "block", "left").select("ids", "sizes", "places", "tokens", "known").mapInArrow(measure, schema)
    return scored.withColumn("mean_log_likelihood", F.col("log_likelihood") / F.nullif("n_tokens", F.lit(0)))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How predictable each document is to a model of all of them."""
    docs = table(spark, folder, "documents")
    return score(docs, train(docs))
