"""Ranked lexical search over a compressed index of documents.

``build_index`` cuts documents into shards and writes, for every shard and term,
a list of postings: which documents hold the term and how often. Lists are cut into
compressed blocks, each with its greatest term frequency and shortest document. The
best score that a list or a block can add follows from these two numbers.

``search`` finds the best documents for many queries by MaxScore with block maxima.
Lists are taken from the one that can add most. Once those left could not
lift a new document over the worst of the best so far, only documents seen already are
looked up in them, and of these only those that a block's maximum could still lift: the other blocks
are never decompressed. Each task keeps the best of all its shards, and these are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.hashing import word_hashes
from touchline.llm.packing import gathered
from touchline.llm.tables import slices, stored, table

TOP = 10

#: Text per shard, and text of queries answered in one pass over the index.
SHARD_BYTES, QUERY_BYTES = 16 << 20, 4 << 20

#: Shards that one task searches, one after the other.
SHARDS_PER_TASK = 4

#: Postings per block.
BLOCK = 64

#: A score grows with the frequency of a term, but by less and less, and
#: falls with the length of the document; this is the percentage of that fall.
_LENGTH_PERCENT = 75

INDEX = "shard long, term long, df int, postings binary, ids array<long>, lengths array<long>"

_TERM = np.zeros(256, bool)
_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: A block: first document, greatest frequency, shortest document, where its data
#: starts, bytes per document step and per frequency.
_HEAD = np.dtype([("first", "<u4"), ("most", "<u4"), ("shortest", "<u4"), ("at", "<u4"), ("step", "u1"), ("times", "u1")])


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in ``texts``, and the row of each. A term is a run of ASCII
    letters and digits and of any characters beyond ASCII; only A-Z are lower-cased."""
    joined = pa.compute.binary_join_element_wise(texts.cast(pa.large_binary()), pa.scalar(b"", pa.large_binary()),
                                                 pa.scalar(b" ", pa.large_binary()), null_handling="replace")
    ends = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:joined.offset + len(joined) + 1]
    data = _LOWER[np.frombuffer(joined.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], _TERM[data], [False]]).view(np.int8)))
    rows = np.searchsorted(ends[1:] - ends[0], edges[::2], side="right")
    return word_hashes(data, edges[::2], edges[1::2]).view(np.int64), rows


def _scattered(out: np.ndarray, places: np.ndarray, values: np.ndarray, widths: np.ndarray) -> None:
    """Write every value at its place, in its own number of bytes."""
    for byte in range(4):
        wide = widths > byte
        out[places[wide] + byte] = (values[wide] >> (8 * byte)).astype(np.uint8)


def _width(most: np.ndarray) -> np.ndarray:
    return np.select([most < 1 << 8, most < 1 << 16], [1, 2], 4)


def packed_postings(terms: np.ndarray, docs: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Distinct terms, the number of documents with each, and its packed postings.

    ``terms`` and ``docs`` have one entry for each occurrence; documents are
    numbered by length, which ``lengths`` holds, so the documents of a block are of similar length."""
    order = np.lexsort((docs, terms))
    terms, docs = terms[order], docs[order]
    first = np.flatnonzero(np.concatenate([[True], (terms[1:] != terms[:-1]) | (docs[1:] != docs[:-1])]))
    times = np.diff(np.concatenate([first, [len(terms)]]))
    terms, docs = terms[first], docs[first]
    lists = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]]))
    df = np.diff(np.concatenate([lists, [len(terms)]]))
    place = np.arange(len(terms)) - np.repeat(lists, df)
    opens = np.flatnonzero(place % BLOCK == 0)
    held = np.diff(np.concatenate([opens, [len(terms)]]))
    steps = np.diff(docs, prepend=docs[:1])
    steps[opens] = 0
    head = np.zeros(len(opens), _HEAD)
    head["first"], head["shortest"] = docs[opens], np.minimum(lengths[docs[opens]], (1 << 32) - 1)
    head["most"] = np.maximum.reduceat(times, opens)
    head["step"], head["times"] = _width(np.maximum.reduceat(steps, opens)), _width(head["most"])
    data = held * (head["step"].astype(int) + head["times"])
    blocks = -(-df // BLOCK)
    first_block = np.cumsum(blocks) - blocks
    sizes = np.add.reduceat(data, first_block) + blocks * _HEAD.itemsize
    starts = np.concatenate([[0], np.cumsum(sizes)])
    before = np.cumsum(data) - data
    at = before - np.repeat(before[first_block], blocks) + np.repeat(blocks * _HEAD.itemsize, blocks)
    head["at"] = at
    out = np.empty(starts[-1], np.uint8)
    heads = np.repeat(starts[:-1], blocks) + (np.arange(len(opens)) - np.repeat(first_block, blocks)) * _HEAD.itemsize
    out[heads[:, None] + np.arange(_HEAD.itemsize)] = head.view(np.uint8).reshape(-1, _HEAD.itemsize)
    at += np.repeat(starts[:-1], blocks)
    inside = np.arange(len(terms)) - np.repeat(opens, held)
    step, wide = np.repeat(head["step"].astype(int), held), np.repeat(head["times"].astype(int), held)
    _scattered(out, np.repeat(at, held) + inside * step, steps, step)
    _scattered(out, np.repeat(at + held * head["step"], held) + inside * wide, times, wide)
    return terms[lists], df, pa.Array.from_buffers(pa.large_binary(), len(df), [None, pa.py_buffer(starts), pa.py_buffer(out)])


class Postings:
    """One term's list in one shard; blocks are decompressed when asked for."""

    def __init__(self, df: int, packed: bytes):
        self.packed, self.df = packed, df
        self.head = np.frombuffer(packed, _HEAD, -(-df // BLOCK))
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and frequencies of one block."""
        if i not in self.blocks:
            _, _, _, at, step, times = self.head[i].item()
            held = min(BLOCK, self.df - i * BLOCK)
            docs = np.cumsum(np.frombuffer(self.packed, f"<u{step}", held, at), dtype=np.int64) + int(self.head["first"][i])
            self.blocks[i] = docs, np.frombuffer(self.packed, f"<u{times}", held, at + held * step).astype(np.int64)
        return self.blocks[i]

    def some(self, wanted: np.ndarray | range) -> tuple[np.ndarray, np.ndarray]:
        found = [self.block(int(i)) for i in wanted]
        return np.concatenate([docs for docs, _ in found]), np.concatenate([times for _, times in found])


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The stored index of ``docs``: per shard a row for each term, and one row
    without a term for its documents' ids and lengths. It holds whole texts, whatever
    their length; a null text has no terms. Ids are integers or null, and repeated rows are documents of
    their own."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        schema = pa.schema([("shard", pa.int64()), ("term", pa.int64()), ("df", pa.int32()), ("postings", pa.large_binary()),
                            ("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64()))])
        for batch in slices(batches, "text", shard_bytes):
            terms, rows = term_hashes(batch.column("text"))
            lengths = np.bincount(rows, minlength=batch.num_rows)
            order = np.argsort(lengths, kind="stable")
            number = np.empty_like(order)
            number[order] = np.arange(len(order))
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard]), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int32()), pa.nulls(1, pa.large_binary()),
                 pa.array([batch.column("id").take(pa.array(order)).to_pylist()], pa.list_(pa.int64())),
                 pa.array([lengths[order]], pa.list_(pa.int64()))], schema=schema)
            if len(terms):
                found, df, postings = packed_postings(terms, number[rows], lengths[order])
                n = len(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, shard)), pa.array(found), pa.array(df.astype(np.int32)), postings,
                     pa.nulls(n, pa.list_(pa.int64())), pa.nulls(n, pa.list_(pa.int64()))], schema=schema)
            shard += 1

    return stored(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(index, INDEX), "search-index")


class Scorer:
    """Scores by term frequency, document length and the corpus's mean length."""

    def __init__(self, documents: int, terms: int):
        self.documents, self.terms = documents, terms

    def weight(self, df: int) -> int:
        """Rare terms weigh more."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * df + 1)))

    def share(self, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What ``times`` occurrences add for each unit of weight. It never falls with
        ``times`` and never rises with ``lengths``."""
        longer = 100 - _LENGTH_PERCENT + _LENGTH_PERCENT * lengths * self.documents // self.terms
        return 1_000_000_000 * times // (1000 * times + 8 * longer)


class Best:
    """The best documents of one query so far: highest score, then lowest id."""

    def __init__(self, top: int):
        self.top, self.scores, self.ids = top, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """A document below this score can't enter."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[:self.top]
        self.scores, self.ids = scores[order], ids[order]


def _search_shard(query: dict[int, int], lists: dict[int, Postings], ids: np.ndarray, lengths: np.ndarray,
                  scorer: Scorer, best: Best) -> None:
    """Add the shard's best documents to ``best``. ``query`` maps terms to weights."""
    bounds, whole = {}, {}
    for term, weight in query.items():
        if weight and term in lists:
            head = lists[term].head
            bounds[term] = weight * scorer.share(head["most"].astype(np.int64), head["shortest"].astype(np.int64))
            whole[term] = int(bounds[term].max())
    terms = sorted(whole, key=lambda term: (-whole[term], term))
    left, least = sum(whole.values()), best.least
    scores = np.zeros(len(ids), np.int64)
    at = 0
    while at < len(terms) and left >= least:  # essential: a document may be in the best by these terms alone
        mine = lists[terms[at]]
        docs, times = mine.some(range(len(mine.head)))
        scores[docs] += query[terms[at]] * scorer.share(times, lengths[docs])
        left -= whole[terms[at]]
        at += 1
        if len(scores) >= best.top:
            least = max(least, int(np.partition(scores, -best.top)[-best.top]))
    seen = np.flatnonzero((scores > 0) & (scores + left >= least))
    for term in terms[at:]:
        left -= whole[term]
        block = np.searchsorted(lists[term].head["first"], seen, side="right") - 1
        reach = np.where(block >= 0, bounds[term][block], 0)
        keep = scores[seen] + reach + left >= least
        seen, block = seen[keep], block[keep]
        wanted = np.unique(block[block >= 0])
        if len(wanted):
            docs, times = lists[term].some(wanted)
            mine = np.isin(docs, seen, assume_unique=True)
            scores[docs[mine]] += query[term] * scorer.share(times[mine], lengths[docs[mine]])
    seen = seen[scores[seen] >= least]
    best.add(scores[seen], ids[seen])


def search(index: DataFrame, queries: DataFrame, top: int = TOP, id_col: str = "item_id", text_col: str = "text",
           query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``top`` documents for each row of ``queries``: ``id_col``, ``rank``, ``doc_id`` and ``score``.

    Only scores above 0 count, so a query has fewer rows if fewer documents hold its
    terms, and none if it is null or has no terms. Equal scores rank by id, null last. Queries
    are answered in blocks of about ``query_bytes`` of text, whatever their number.
    """
    totals = index.where("term IS NULL").select(F.explode("lengths").alias("n")).where("n > 0").agg(F.count("*"), F.sum("n")).first()
    scorer = Scorer(totals[0], totals[1] or 0)
    asked = stored(queries.select(F.col(id_col).alias("item"), F.col(text_col).alias("text")).where("text IS NOT NULL"), "search-queries")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // query_bytes)
    found = None
    for k in range(blocks):
        mine = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).toArrow()  # about query_bytes
        part = stored(_answers(index, mine, scorer, top).withColumnRenamed("item", id_col), "search-answers")
        found = part if found is None else found.unionAll(part)
    return found if found is not None else queries.select(
        id_col, F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)


def _answers(index: DataFrame, asked: pa.Table, scorer: Scorer, top: int) -> DataFrame:
    spark = index.sparkSession
    hashes, rows = term_hashes(asked.column("text").combine_chunks())
    terms = spark.createDataFrame(pa.table({"term": np.unique(hashes)}))
    lists = index.join(F.broadcast(terms), "term")
    df = {row["term"]: row["df"] for row in lists.groupBy("term").agg(F.sum("df").alias("df")).collect()}
    plans: list[dict[int, int]] = [{} for _ in range(asked.num_rows)]
    for term, row in zip(hashes.tolist(), rows.tolist(), strict=True):
        if term in df:
            plans[row][term] = plans[row].get(term, 0) + scorer.weight(df[term])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in plans]
        for _, mine in gathered(batches, "shard"):
            ids = next(np.array([last if i is None else i for i in row["ids"]], np.int64) for row in mine if row["term"] is None)
            lengths = next(np.array(row["lengths"], np.int64) for row in mine if row["term"] is None)
            postings = {row["term"]: Postings(row["df"], row["postings"]) for row in mine if row["term"] is not None}
            for plan, so_far in zip(plans, best, strict=True):
                _search_shard(plan, postings, ids, lengths, scorer, so_far)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(b.ids) for b in best])),
             pa.array(np.concatenate([b.ids for b in best] or [np.zeros(0, np.int64)])),
             pa.array(np.concatenate([b.scores for b in best] or [np.zeros(0, np.int64)]))], names=["query", "doc_id", "score"])

    last = np.iinfo(np.int64).max
    shards = index.where("term IS NULL")
    needed = lists.unionByName(shards).repartition(-(-shards.count() // SHARDS_PER_TASK) or 1, "shard").sortWithinPartitions("shard")
    heaps = needed.mapInArrow(answer, "query long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    names = spark.createDataFrame(pa.table({"query": np.arange(asked.num_rows), "item": asked.column("item")}))
    return heaps.withColumn("rank", rank).where(F.col("rank") <= top).join(F.broadcast(names), "query").select(
        "item", "rank", F.nullif("doc_id", F.lit(last)).alias("doc_id"), "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(build_index(table(spark, folder, "documents")), table(spark, folder, "benchmark"))
