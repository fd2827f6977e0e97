"""Vector codes equal those of an exhaustive search in plain numpy."""

from __future__ import annotations

import numpy as np
import pytest

from touchline.llm import codes

SCHEMA = "vec_id long, embedding array<float>, label int, units string, code string"


def _plain(vectors, entries, rounds, parts=codes.PARTS):
    """Codes, errors and codebooks, each vector compared with each entry."""
    cut = np.floor(np.array(vectors, np.float32).astype(float) * 4096).astype(int).reshape(len(vectors), parts, -1)
    books = cut[:entries].swapaxes(0, 1).copy()
    for left in reversed(range(rounds + 1)):
        squared = ((cut[:, :, None] - books[None]) ** 2).sum(-1)
        number = squared.argmin(-1)
        for part in range(parts if left else 0):
            for entry in set(number[:, part]):
                books[part, entry] = cut[number[:, part] == entry, part].sum(0) // (number[:, part] == entry).sum()
    return ["".join(f"{n:02x}" for n in row) for row in number], squared.min(-1).sum(-1).tolist(), books


@pytest.mark.parametrize("size", [1, 3, 16, 60])
def test_tree_finds_the_lowest_nearest_entry(size):
    draw = np.random.default_rng(size)
    entries = draw.integers(-3, 4, (size, 3))  # a small grid, so that many entries are equal or equally far
    vectors = draw.integers(-4, 5, (500, 3))
    squared = ((vectors[:, None] - entries[None]) ** 2).sum(-1)
    number, best = codes.EntryTree(entries).nearest(vectors)
    assert number.tolist() == squared.argmin(1).tolist() and best.tolist() == squared.min(1).tolist()


def test_tree_rules_out_subtrees(monkeypatch):
    """Entries in far groups: most are never compared."""
    draw = np.random.default_rng(1)
    centres = draw.integers(-10**6, 10**6, (4, 4))
    entries = np.repeat(centres, 50, 0) + draw.integers(-9, 9, (200, 4))
    tree, compared, plain = codes.EntryTree(entries), [], codes.squared_distances
    monkeypatch.setattr(codes, "squared_distances", lambda v, e: compared.append(len(v)) or plain(v, e))
    number, _ = tree.nearest(entries)
    assert ((entries[number] == entries).all(1)).all() and sum(compared) < 200 * 200 / 2


def test_equal_to_exhaustive_search(spark):
    draw = np.random.default_rng(7)
    vectors = (draw.integers(-3, 4, (300, 16)) / 4).tolist()  # coarse values, so that ties are common
    rows = [(i, v, i % 3 or None, "x", "y") for i, v in enumerate(vectors)]
    odd = [(-1, None, 1, "x", "y"), (-2, [None] + vectors[0][1:], 1, "x", "y"), (-3, [float("nan")] * 16, 1, "x", "y"),
           (-4, [float("-inf")] * 16, 1, "x", "y")]
    found, books = codes.compress(spark.createDataFrame(rows[::-1] + odd, SCHEMA))
    code, error, expected = _plain(vectors, codes.ENTRIES, codes.ROUNDS)
    assert (books == expected).all()
    got = sorted(map(tuple, found.select("vec_id", "code", "error").collect()))
    assert got == list(zip(range(300), code, error))
    near = np.mean([np.square(codes.decoded(c, books) - v).sum() for c, v in zip(code, vectors)])
    assert near < np.square(vectors).sum(1).mean() / 2


def test_few_repeated_and_short_vectors(spark):
    rows = [(1, [0.5] * 8, 1), (1, [0.5] * 8, 1), (2, [0.25, 0.5], 1), (None, [0.5] * 8, None)]
    found, books = codes.compress(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert books.shape == (8, 2, 1) and found.count() == 4
    assert {r.error for r in found.collect()} == {0}


def test_no_rows_and_too_large_components(spark):
    table = spark.createDataFrame([(1, [1e30] * 8, 1)], "vec_id long, embedding array<float>, label int")
    assert codes.compress(table.limit(0))[0].count() == 0
    with pytest.raises(Exception, match="component of a vector is beyond"):
        codes.compress(table)
