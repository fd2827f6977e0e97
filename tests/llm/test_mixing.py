"""Sources reach their targets, and the rates solve the balancing problem."""

from __future__ import annotations

import math
import random

import pytest

from touchline.llm import mixing


def _targets(sizes, weights, most):
    """Share by weight; what exceeds a cap goes to the others."""
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full = set()
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        free = sum(weight[s] for s in sizes if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / free for s in sizes}
        over = {s for s in sizes if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.fixture(scope="module")
def mixed(spark):
    pick = random.Random(4)
    rows = []
    for source, n in (("a", 40), ("b", 400), ("B", 150), (None, 60), ("é", 90), ("empty", 3)):
        for _ in range(n):
            words = 0 if source == "empty" else int(pick.paretovariate(1.2) * 20) % 900
            rows.append((len(rows), " ".join("w" * words) if words else pick.choice([None, "", " \n"]), source))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(docs)
    return docs, found.collect()


def test_targets_and_copies(mixed):
    _, rows = mixed
    sizes = {}
    for row in rows:
        sizes[row.source] = sizes.get(row.source, 0) + row.size
    expected = _targets(sizes, mixing.WEIGHTS, mixing.MOST_COPIES)
    for source, target in expected.items():
        mine = [row for row in rows if row.source == source]
        assert all(row.source_size == sizes[source] for row in mine)
        assert mine[0].target == pytest.approx(target)
        assert sum(row.copies * row.size for row in mine) == pytest.approx(target, rel=0.01, abs=1)
        assert all(0 <= row.copies <= mixing.MOST_COPIES for row in mine)


def test_rates_are_tilted_exponentially(mixed):
    """Rates meet the target, and their logarithm is in proportion to the size."""
    _, rows = mixed
    for source in ("a", "b", "B", None, "é"):
        mine = [row for row in rows if row.source == source and row.size]
        assert sum(row.rate * row.size for row in mine) == pytest.approx(mine[0].target, rel=1e-4)
        slopes = [math.log(row.rate) / row.size for row in mine if row.rate < mixing.MOST_COPIES]
        assert not slopes or max(slopes) - min(slopes) < 1e-9


def test_reruns_agree(mixed):
    docs, rows = mixed
    again = {row.doc_id: row.copies for row in mixing.mix(docs.repartition(3)).collect()}
    assert again == {row.doc_id: row.copies for row in rows}


def test_no_rows(spark, documents):
    assert mixing.mix(documents([])).count() == 0
    assert [row.copies for row in mixing.mix(documents([(1, None)])).collect()] == [1]
