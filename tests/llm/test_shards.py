"""Shards are runs of a Hilbert curve, of equal size, with narrow ranges in every column."""

from __future__ import annotations

import itertools
import random

import pyarrow.parquet as pq
import pytest

from touchline.llm import shards


def _place(cell, bits):
    n, steps, state, place = len(cell), shards.curve_steps(len(cell)), 0, 0
    for bit in reversed(range(bits)):
        step = steps[state << n | sum((x >> bit & 1) << i for i, x in enumerate(cell))]
        state, place = step >> n, place << n | step & (1 << n) - 1
    return place


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_and_moves_by_one(spark, dimensions, bits):
    cells = sorted(itertools.product(range(1 << bits), repeat=dimensions), key=lambda cell: _place(cell, bits))
    assert [_place(cell, bits) for cell in cells] == list(range(len(cells)))
    assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for x, y in zip(cells, cells[1:]))
    names = [f"c{i}" for i in range(dimensions)]
    found = spark.createDataFrame(cells, ", ".join(f"{n} int" for n in names)).select(
        "*", shards.curve_place([shards.F.col(n) for n in names], bits).alias("place")).collect()
    assert all(row.place == _place(row[:dimensions], bits) for row in found)


@pytest.fixture(scope="module")
def rows():
    """A third of all rows are copies of one document; texts can be missing."""
    pick = random.Random(3)
    made = [(i, pick.choice(["de", "en", "es", "fr", None]), pick.choice("abcdefgh"), "w" * pick.randrange(900)) for i in range(400)]
    return made + [(400 + i, "en", "a", "copy") for i in range(200)] + [(600, None, None, None), (601, "en", "a", "")]


def _documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, lang string, source string, text string").selectExpr(
        "*", "1 AS shard", "2 AS slot", "3 AS curve", "'x' AS size")


def test_sizes_slots_and_order(spark, rows):
    docs = shards.with_size(_documents(spark, rows))
    found = shards.curve_shards(docs, 7, shards.DIMENSIONS, ("doc_id",)).collect()
    assert sorted(r.row.doc_id for r in found) == list(range(602))
    sizes = [sum(r.shard == s for r in found) for s in range(7)]
    assert max(sizes) - min(sizes) <= 1
    for shard, size in enumerate(sizes):
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(size))
    ordered = sorted(found, key=lambda r: (r.shard, r.slot))
    assert [(r.curve, r.row.doc_id) for r in ordered] == sorted((r.curve, r.row.doc_id) for r in found)
    assert all(r.row.slot == 2 for r in found)


def test_fewer_rows_than_shards_and_none(spark, rows):
    few = shards.curve_shards(shards.with_size(_documents(spark, rows[:3])), 8, shards.DIMENSIONS).collect()
    assert len({r.shard for r in few}) == 3 and {r.slot for r in few} == {0}
    assert shards.curve_shards(shards.with_size(_documents(spark, rows).limit(0)), 8, shards.DIMENSIONS).count() == 0


def test_files_can_be_skipped_by_every_column(spark, rows, tmp_path):
    docs = _documents(spark, rows)
    folder = str(tmp_path / "shards")
    shards.write_shards(docs, folder, 4, files=8)
    read = spark.read.parquet(folder)
    assert sorted(r.doc_id for r in read.collect()) == list(range(602))
    assert {r.text for r in read.where("doc_id = 5").collect()} == {rows[5][3]}
    files = [pq.read_table(f, partitioning=None).to_pylist() for f in (tmp_path / "shards").glob("*/*.parquet")]
    assert len(files) == 32

    def opened(column, value):
        held = [[row[column] for row in file if row[column] is not None] for file in files]
        return sum(bool(values) and min(values) <= value <= max(values) for values in held)

    assert opened("lang", "fr") < 16 and opened("source", "g") < 16 and opened("source", "b") < 16
