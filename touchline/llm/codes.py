"""Compressing vectors to short codes by product quantisation.

Vectors are cut into equal parts, and each part is replaced by the number of
the nearest entry in a codebook of its own. Codebooks are fitted over all
vectors in a few rounds of assigning parts and averaging them.

The nearest entry is found by a tree over the entries (a geometric
near-neighbour access tree): each node keeps, for every split point and
every subtree, the range of distances between the two. By the triangle
inequality, the distance from a query to a split point then rules out whole
subtrees. Distances are compared as integers; floating point is only used to rule
out, with a margin for its rounding, so ties and results are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import stored, table

PARTS, ENTRIES, ROUNDS = 8, 16, 6

#: Vector components are integers in units of this fraction.
SCALE = 4096

#: Larger components (in those units) would overflow squared distances.
_LARGEST = 1 << 26

#: Split points of a node; fewer entries than this make a leaf.
_SPLITS = 4

#: More than any relative rounding error of a square root and a sum.
_MARGIN = 1e-14


def squared_distances(vectors: np.ndarray, entry: np.ndarray) -> np.ndarray:
    apart = vectors - entry
    return np.einsum("ij,ij->i", apart, apart)


class EntryTree:
    """Finds the nearest of some integer ``entries`` for many vectors at once."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None):
        self.entries = entries
        self.numbers = np.arange(len(entries)) if numbers is None else numbers
        mine = entries[self.numbers]
        # The first split point is the lowest entry; each further one lies farthest from those before.
        splits, nearest = [0], squared_distances(mine, mine[0])
        while len(splits) < min(_SPLITS, len(mine)):
            splits.append(int(np.argmax(np.where(np.isin(np.arange(len(mine)), splits), -1, nearest))))
            nearest = np.minimum(nearest, squared_distances(mine, mine[splits[-1]]))
        self.splits = self.numbers[splits]
        rest = np.setdiff1d(np.arange(len(mine)), splits)
        apart = np.sqrt(np.array([squared_distances(mine, mine[s]) for s in splits], float))
        home = np.argmin(apart[:, rest], axis=0)
        self.children, ranges = [], []
        for child in range(len(splits)):
            below = rest[home == child]
            if len(below):
                self.children.append(EntryTree(entries, self.numbers[below]))
                ranges.append((apart[:, below].min(1) * (1 - _MARGIN), apart[:, below].max(1) * (1 + _MARGIN)))
        #: Per child and split point, the least and greatest distance between them.
        self.low, self.high = np.array(ranges).transpose(1, 0, 2) if ranges else (None, None)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest entry; the lower number on ties."""
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        number = np.full(len(vectors), len(self.entries))
        self._search(vectors, np.arange(len(vectors)), number, best)
        return number, best

    def _search(self, vectors: np.ndarray, rows: np.ndarray, number: np.ndarray, best: np.ndarray) -> None:
        mine = vectors[rows]
        to_split = np.empty((len(self.splits), len(rows)))
        for i, entry in enumerate(self.splits):
            squared = squared_distances(mine, self.entries[entry])
            closer = (squared < best[rows]) | (squared == best[rows]) & (entry < number[rows])
            best[rows[closer]], number[rows[closer]] = squared[closer], entry
            to_split[i] = np.sqrt(squared.astype(float))
        for child, low, high in zip(self.children, self.low if self.children else (), self.high if self.children else (), strict=True):
            # Every entry below is at least this far away, by the triangle inequality.
            least = np.maximum(low[:, None] - to_split * (1 + _MARGIN), to_split * (1 - _MARGIN) - high[:, None]).max(0)
            near = least <= np.sqrt(best[rows].astype(float)) * (1 + _MARGIN)
            if near.any():
                child._search(vectors, rows[near], number, best)


def integer_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    parts: int = PARTS) -> DataFrame:
    """``vectors`` with ``units``: the components in units of ``1 / SCALE``,
    rounded down. Rows whose vector is null or holds a null or non-finite component
    are left out. Shorter vectors are filled up with zeros to the length of the longest,
    and all to a multiple of ``parts``. Components whose squares could overflow raise an error."""
    def odd(x):
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    def unit(x):
        whole = F.floor(x.cast("double") * SCALE)
        return F.when(F.abs(whole) < _LARGEST, whole.cast("int")).otherwise(
            F.raise_error(F.lit(f"a component of a vector is beyond {_LARGEST // SCALE}")).cast("int"))

    whole = vectors.where(F.col(vector_col).isNotNull() & ~F.exists(vector_col, odd))
    longest = whole.agg(F.max(F.size(vector_col))).first()[0] or 0
    width = max(1, -(-longest // parts)) * parts
    units = F.transform(vector_col, unit)
    return whole.withColumn("units", F.concat(units, F.array_repeat(F.lit(0), F.lit(width) - F.size(vector_col))))


def first_vectors(vectors: DataFrame, id_col: str, most: int) -> np.ndarray:
    """The vectors of the ``most`` smallest ids, ascending; the least vector of a repeated id."""
    found: dict = {}
    rows = vectors.where(F.col(id_col).isNotNull())
    while len(found) < most:
        more = rows if not found else rows.where(F.col(id_col) > max(found))
        lowest = more.select(id_col, "units").orderBy(id_col, "units").limit(most - len(found)).collect()
        if not lowest:
            break
        for row in lowest:
            found.setdefault(row[0], row[1])
    width = len(next(iter(found.values()))) if found else PARTS
    return np.array([found[i] for i in sorted(found)], np.int64).reshape(len(found), width)


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    values = batch.column(column).flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.int64).reshape(batch.num_rows, -1)


def fit_codebooks(vectors: DataFrame, first: np.ndarray, parts: int = PARTS, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) after ``rounds`` of assigning every
    part of every vector to its nearest entry and moving the entry to their mean,
    rounded down. Entries without vectors stay. Each round is one pass that
    sends sums per entry, not vectors, through its shuffle."""
    books = first.reshape(len(first), parts, -1).swapaxes(0, 1).copy()
    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            trees = [EntryTree(book) for book in books]
            total, count = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                cut = _matrix(batch, "units").reshape(batch.num_rows, parts, -1)
                for part, tree in enumerate(trees):
                    number, _ = tree.nearest(np.ascontiguousarray(cut[:, part]))
                    np.add.at(total[part], number, cut[:, part])
                    count[part] += np.bincount(number, minlength=len(count[part]))
            used = np.flatnonzero(np.repeat(count.ravel() > 0, books.shape[2]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), pa.array(total.ravel()[used]), pa.array(np.repeat(count.ravel(), books.shape[2])[used])],
                names=["place", "total", "n"])

        means = vectors.select("units").mapInArrow(sums, "place long, total long, n long").groupBy("place").agg(
            F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas()  # one row per component of the codebooks
        books = books.copy()
        books.reshape(-1)[means["place"]] = means["total"] // means["n"]
    return books


def encode(vectors: DataFrame, books: np.ndarray, id_col: str = "vec_id", label_col: str = "label") -> DataFrame:
    """``id_col``, ``label_col``, ``code`` (the entry of each part, as two hex digits)
    and ``error`` (squared distance to the entries) of every vector."""
    parts = len(books)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(book) for book in books]
        for batch in batches:
            cut = _matrix(batch, "units").reshape(batch.num_rows, parts, -1)
            code, error = np.empty((batch.num_rows, parts), np.uint8), np.zeros(batch.num_rows, np.int64)
            for part, tree in enumerate(trees):
                code[:, part], squared = tree.nearest(np.ascontiguousarray(cut[:, part]))
                error += squared
            text = code.tobytes().hex()
            codes = [text[i:i + 2 * parts] for i in range(0, len(text), 2 * parts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(codes, pa.string()), pa.array(error)],
                names=[id_col, label_col, "code", "error"])

    schema = vectors.select(id_col, label_col).schema.add("code", "string").add("error", "long")
    return vectors.select(id_col, label_col, "units").mapInArrow(assign, schema)


def decoded(code: str, books: np.ndarray) -> np.ndarray:
    """The vector that ``code`` stands for."""
    return np.concatenate([book[entry] for book, entry in zip(books, bytes.fromhex(code), strict=True)]) / SCALE


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all ``vectors``, with the codebooks to decode them.

    A vector that is null or has a null or non-finite component has no code.
    Repeated rows have a code each, rows without an id or label too. Codebooks start from the vectors of the
    smallest ids; with fewer ids than ``entries`` they are smaller. No rows give no codes.
    """
    if not 0 < entries <= 256:
        raise ValueError("an entry has two hex digits, so a codebook has 1 to 256 of them")
    units = stored(integer_vectors(vectors, id_col, vector_col, parts).select(id_col, label_col, "units"), "vector-units")
    first = first_vectors(units, id_col, entries)
    if not len(first):
        first = np.zeros((1, len((units.select("units").first() or [[0] * parts])[0])), np.int64)
    books = fit_codebooks(units, first, parts, rounds)
    return encode(units, books, id_col, label_col), books


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding, with its error and that of all embeddings of its label."""
    found, books = compress(table(spark, folder, "embeddings"))
    codes = stored(found, "vector-codes")
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
