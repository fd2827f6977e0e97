"""Windows of text that occur more than once, found without sending all text.

A window is a number of units (bytes or words) in a row. Of the short grams in
a window, the one with the smallest hash is its minimiser. It depends on the
window's content alone, so equal windows have the same one, and neighbouring
windows mostly share theirs: such a run travels as one piece of text.

First only the minimisers are counted. One that occurs once in all documents
rules its whole run out, and for most text that is the end. The other runs are
sent to a bucket by minimiser, where equal windows meet. What repeats inside a
batch is settled there, and one copy sent on for all, so a passage that a
third of all documents share does not gather in its bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.hashing import U64
from touchline.llm.packing import bucket_count, by_bucket, dealt, expand, gathered, squeeze
from touchline.llm.tables import slices, stored

_BATCH_BYTES = 2 << 20
_LOW = U64(0xFFFFFFFF)


class Units(NamedTuple):
    """Texts cut into units, in a row: a hash of the gram that starts at each
    unit, where each text's units end, and the bytes from one unit up to
    another."""

    grams: np.ndarray
    ends: np.ndarray
    between: Callable[[int, int], bytes]


class Rule(NamedTuple):
    """What counts as a repeated window, and what is done about it."""

    window: int
    gram: int
    #: Cut texts into units.
    units: Callable[[list[str]], Units]
    #: For pieces of text, the windows in each and a number that only equal
    #: windows share, for all windows in a row.
    equal: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
    #: Whether the earliest occurrence stays.
    spare_first: bool


class Runs(NamedTuple):
    """First and last window of each run, its minimiser and its text."""

    first: np.ndarray
    last: np.ndarray
    key: np.ndarray
    owner: np.ndarray


def runs(units: Units, window: int, gram: int) -> Runs:
    size = len(units.grams)
    lengths = np.diff(units.ends, prepend=0)
    change = np.zeros(size + 1, np.int64)
    whole = lengths >= window
    np.add.at(change, (units.ends - lengths)[whole], 1)
    np.add.at(change, (units.ends - window + 1)[whole], -1)
    starts = np.flatnonzero(np.cumsum(change[:-1]))
    if not len(starts):
        return Runs(starts, starts, np.zeros(0, U64), starts)
    # The smallest of the grams from each unit on; equal hashes go by place.
    least = (units.grams & ~_LOW) | np.arange(size, dtype=U64)
    reach, wanted = 1, window - gram + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least[:-step] = np.minimum(least[:-step], least[step:])
        reach += step
    place = (least[starts] & _LOW).astype(np.int64)
    new = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
    first = starts[new]
    last = starts[np.append(new[1:], len(starts)) - 1]
    return Runs(first, last, units.grams[place[new]] >> U64(16), np.searchsorted(units.ends, first, side="right"))


def _rows(columns: dict[str, list], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    types = [kinds[field.split()[1]] for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kind) for values, kind in zip(columns.values(), types, strict=True)], names=list(columns))


def _shared_minimisers(docs: DataFrame, rule: Rule, buckets: int) -> DataFrame:
    """``route`` and ``key`` of each minimiser that occurs more than once."""
    schema = "bucket long, keys binary, alone binary, routes binary, known_routes binary, known_keys binary"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _BATCH_BYTES):
            route = batch.column("route").to_numpy(zero_copy_only=False)
            found = runs(rule.units(batch.column("text").to_pylist()), rule.window, rule.gram)
            key, first, back, times = np.unique(found.key, return_index=True, return_inverse=True, return_counts=True)
            # A repeat within the batch is known without asking.
            known = np.unique(np.stack([found.owner, back])[:, times[back] > 1], axis=1)
            known_route, known_key = route[known[0]], key[known[1]]
            settled = dict(dealt(known_route % buckets))
            columns: dict[str, list] = {field.split()[0]: [] for field in schema.split(", ")}
            for bucket, at in dealt((key % U64(buckets)).astype(np.int64)):
                at = at[np.argsort(first[at])]
                done = settled.pop(bucket, np.zeros(0, np.int64))
                for name, value in (
                        ("bucket", bucket), ("keys", key[at].view(np.uint8).reshape(-1, 8)[:, :6].tobytes()),
                        ("alone", squeeze(times[at] == 1)), ("routes", squeeze(np.diff(route[found.owner[first[at]]], prepend=0))),
                        ("known_routes", squeeze(known_route[done])), ("known_keys", squeeze(known_key[done]))):
                    columns[name].append(value)
            for bucket, done in settled.items():
                for name, value in (("bucket", bucket), ("keys", b""), ("alone", squeeze(b"")), ("routes", squeeze(b"")),
                                    ("known_routes", squeeze(known_route[done])), ("known_keys", squeeze(known_key[done]))):
                    columns[name].append(value)
            yield _rows(columns, schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in gathered(batches):
            sizes = [len(row["keys"]) // 6 for row in rows]
            wide = np.zeros((sum(sizes), 8), np.uint8)
            wide[:, :6] = np.frombuffer(b"".join(row["keys"] for row in rows), np.uint8).reshape(-1, 6)
            key = wide.view(U64).ravel()
            alone = np.concatenate([expand(row["alone"], bool) for row in rows])
            route = np.concatenate([np.cumsum(expand(row["routes"], np.int64)) for row in rows])
            _, back, times = np.unique(key, return_inverse=True, return_counts=True)
            asked = alone & (times[back] > 1)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([route[asked], *(expand(row["known_routes"], np.int64) for row in rows)])),
                pa.array(np.concatenate([key[asked].view(np.int64), *(expand(row["known_keys"], np.int64) for row in rows)]))],
                names=["route", "key"])

    return by_bucket(docs.mapInArrow(pack, schema)).mapInArrow(count, "route long, key long")


class _Piece(NamedTuple):
    """An occurrence of a piece of text. ``copies`` of it are settled."""

    text: bytes
    order: int
    start: int
    row: int
    length: int
    copies: int


def _settled(pieces: list[_Piece], spare_first: bool) -> tuple[list[_Piece], list[tuple[int, int, int]]]:
    """One occurrence of each distinct text, and spans of the others (row,
    start, end) that repeat as a whole. ``pieces`` are in order."""
    kept: dict[bytes, _Piece] = {}
    rest, spans = [], []
    for piece in pieces:
        first = kept.setdefault(piece.text, piece)
        if first is piece:
            continue
        if spare_first and (piece.order, piece.start) == (first.order, first.start):
            rest.append(piece)  # rows that share an id: neither is earlier
            continue
        spans.append((piece.row, piece.start, piece.start + piece.length))
        if not spare_first and first.copies == 1:
            spans.append((first.row, first.start, first.start + first.length))
            kept[piece.text] = first._replace(copies=2)
    return [*kept.values(), *rest], spans


def _repeated(docs: DataFrame, rule: Rule, buckets: int) -> DataFrame:
    """Spans of units (``row``, ``start``, ``stop``) that repeated windows
    cover, from documents with their shared minimisers in ``keys``."""
    schema = ("bucket long, texts binary, bytes binary, numbers binary, spans binary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _BATCH_BYTES):
            batch = batch.take(pa.compute.sort_indices(batch.column("order")))
            order, row = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("order", "row"))
            units = rule.units(batch.column("text").to_pylist())
            found = runs(units, rule.window, rule.gram)
            begins = units.ends - np.diff(units.ends, prepend=0)
            bounds = np.searchsorted(found.owner, np.arange(len(row) + 1))
            shared = np.zeros(len(found.key), bool)
            for i, keys in enumerate(batch.column("keys")):
                mine = slice(bounds[i], bounds[i + 1])
                shared[mine] = np.isin(found.key[mine].view(np.int64), keys.values.to_numpy())
            chosen = np.flatnonzero(shared)
            owner, first, stop = found.owner[chosen], found.first[chosen], found.last[chosen] + rule.window
            key_of: dict[bytes, int] = {}
            pieces = []
            for key, a, b, o, r, start in zip(
                    found.key[chosen].tolist(), first.tolist(), stop.tolist(), order[owner].tolist(), row[owner].tolist(),
                    (first - begins[owner]).tolist(), strict=True):
                text = units.between(a, b)
                key_of[text] = key
                pieces.append(_Piece(text, o, start, r, b - a, 1))
            kept, spans = _settled(pieces, rule.spare_first)
            done = np.array(spans, np.int64).reshape(-1, 3)
            settled = dict(dealt(done[:, 0] % buckets))
            columns: dict[str, list] = {field.split()[0]: [] for field in schema.split(", ")}
            keys = np.array([key_of[piece.text] for piece in kept], np.int64)
            for bucket, at in dealt(keys % buckets):
                mine = [kept[i] for i in at.tolist()]
                for name, value in (
                        ("bucket", bucket), ("texts", squeeze(b"".join(piece.text for piece in mine))),
                        ("bytes", squeeze(np.array([len(piece.text) for piece in mine], np.int32))),
                        ("numbers", squeeze(np.array([piece[1:] for piece in mine], np.int64).T)),
                        ("spans", squeeze(done[settled.pop(bucket, np.zeros(0, np.int64))]))):
                    columns[name].append(value)
            for bucket, at in settled.items():
                for name, value in (("bucket", bucket), ("texts", squeeze(b"")), ("bytes", squeeze(b"")),
                                    ("numbers", squeeze(b"")), ("spans", squeeze(done[at]))):
                    columns[name].append(value)
            yield _rows(columns, schema)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in gathered(batches):
            pieces, done = [], []
            for packed in rows:
                ends = np.cumsum(expand(packed["bytes"], np.int32), dtype=np.int64).tolist()
                texts = expand(packed["texts"], np.uint8).tobytes()
                numbers = expand(packed["numbers"], np.int64).reshape(5, -1).T.tolist()
                pieces += [_Piece(texts[a:b], *n) for a, b, n in zip([0, *ends], ends, numbers, strict=False)]
                done.append(expand(packed["spans"], np.int64).reshape(-1, 3))
            pieces.sort(key=lambda piece: piece[1:3])
            kept, spans = _settled(pieces, rule.spare_first)
            done += [np.array(spans, np.int64).reshape(-1, 3), _repeated_windows(kept, rule)]
            spans = np.concatenate(done)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, spans.T.copy())), names=["row", "start", "stop"])

    return by_bucket(docs.mapInArrow(pack, schema)).mapInArrow(meet, "row long, start long, stop long")


def _repeated_windows(pieces: list[_Piece], rule: Rule) -> np.ndarray:
    """Spans of single windows that pieces with different texts share."""
    if len(pieces) < 2:
        return np.zeros((0, 3), np.int64)
    held, group = rule.equal([piece.text for piece in pieces])
    owner = np.repeat(np.arange(len(pieces)), held)
    numbers = np.array([piece[1:4] for piece in pieces], np.int64)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(held) - held, held)
    start = numbers[owner, 1] + offset
    times = np.bincount(group)
    flagged = times[group] > 1
    if rule.spare_first:
        tied = np.flatnonzero(flagged)
        tied = tied[np.lexsort((start[tied], numbers[owner[tied], 0], group[tied]))]
        new = np.diff(group[tied], prepend=-1) != 0
        lead = tied[np.flatnonzero(new)][np.cumsum(new) - 1] if len(tied) else tied
        flagged[tied] = (numbers[owner[tied], 0] != numbers[owner[lead], 0]) | (start[tied] != start[lead])
    found = np.flatnonzero(flagged)
    new = (np.diff(found, prepend=-2) != 1) | (np.diff(owner[found], prepend=-1) != 0)
    first = found[new]
    last = found[np.append(np.flatnonzero(new)[1:], len(found)) - 1] if len(found) else found
    return np.stack([numbers[owner[first], 2], start[first], start[last] + rule.window], 1)


def repeated_spans(docs: DataFrame, rule: Rule, id_col: str, text_col: str) -> DataFrame:
    """``row`` (hash of id and text), ``text`` and ``spans`` (start and stop in
    units, unsorted) of every document that repeated windows touch, once for
    rows that repeat both id and text."""
    row = F.xxhash64(F.col(id_col), F.col(text_col))
    # Rows without an id come last in the order, and are spread by their hash.
    read = docs.where(F.col(text_col).isNotNull()).select(
        F.coalesce(F.col(id_col), F.lit((1 << 63) - 1)).cast("long").alias("order"),
        F.coalesce(F.col(id_col), row).cast("long").alias("route"), row.alias("row"), F.col(text_col).alias("text"))
    buckets = bucket_count(docs.sparkSession)
    keys = _shared_minimisers(read.select("route", "text"), rule, buckets).groupBy("route").agg(
        F.collect_set("key").alias("keys"))
    candidates = stored(read.join(keys, "route"), "repeats-candidates")
    spans = _repeated(candidates.select("order", "row", "text", "keys"), rule, buckets).groupBy("row").agg(
        F.collect_list(F.struct("start", "stop")).alias("spans"))
    return candidates.select("row", "text").join(spans, "row").dropDuplicates(["row"])


def covered(spans: list[dict], size: int) -> np.ndarray:
    """Which of ``size`` units are inside at least one span."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, [span["start"] for span in spans], 1)
    np.add.at(change, [span["stop"] for span in spans], -1)
    return np.cumsum(change[:-1]) > 0
