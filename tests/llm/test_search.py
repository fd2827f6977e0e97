"""Search results equal those of scoring every document in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from touchline.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(docs, queries, top=search.TOP):
    held = {i: Counter(_terms(text)) for i, text in docs if _terms(text)}
    length, df = {i: sum(c.values()) for i, c in held.items()}, Counter(t for c in held.values() for t in c)
    n, total, out = len(held), sum(length.values()), []
    for item, text in queries:
        scores = {i: sum(
            math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
            * (10**9 * c[t] // (1000 * c[t] + 8 * (25 + 75 * length[i] * n // total))) for t in _terms(text) if t in c)
            for i, c in held.items()}
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:top]
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Words by Zipf's law, copies (whose scores tie), odd and very long texts."""
    pick = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Éa", "éa", "日本", "x-y", "a_b", "[z]"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [" ".join(pick.choices(words, weights, k=int(pick.paretovariate(0.9) * 8) % 3000)) for _ in range(500)]
    docs += docs[:5] * 30 + [None, "", " .,-", "w1 " * 70_000 + "w299", "W7 w299"]
    queries = [" ".join(pick.choices(words, k=pick.randrange(1, 30))) for _ in range(25)]
    return list(enumerate(docs)), list(enumerate([*queries, None, "", "unheard", "w0 w0 W0 w299", "w299"]))


@pytest.mark.parametrize(("shard_bytes", "query_bytes"), [(1 << 24, 1 << 22), (5_000, 1_000)])
def test_equal_to_scoring_every_document(spark, documents, rows, shard_bytes, query_bytes):
    docs, queries = rows
    index = search.build_index(documents(docs).repartition(3), shard_bytes=shard_bytes)
    found = search.search(index, spark.createDataFrame(queries, "item_id long, text string"), query_bytes=query_bytes)
    assert sorted(map(tuple, found.collect())) == _plain(docs, queries)


def test_most_blocks_stay_compressed():
    """After a rare term has filled the best, a frequent term's blocks are not all read."""
    n = 50_000
    docs = np.concatenate([np.arange(n), np.arange(0, n, 1000)])
    terms = np.concatenate([np.ones(n, int), np.full(n // 1000, 2)])
    lengths = np.full(n, 5)
    found, df, packed = search.packed_postings(terms, docs, lengths)
    lists = {t: search.Postings(d, p.as_py()) for t, d, p in zip(found.tolist(), df.tolist(), packed)}
    assert lists[1].some(range(len(lists[1].head)))[0].tolist() == list(range(n))
    lists[1].blocks.clear()
    best = search.Best(10)
    search._search_shard({1: 1, 2: 5000}, lists, np.arange(n), lengths, search.Scorer(n, 5 * n), best)
    assert best.ids.tolist() == list(range(0, 10_000, 1000)) and len(lists[1].blocks) <= 50


def test_repeated_rows_missing_ids_and_no_rows(spark, documents):
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    index = search.build_index(documents([(None, "a"), (3, "a"), (3, "a"), (2, "b")]))
    assert [r.doc_id for r in search.search(index, queries).orderBy("rank").collect()] == [3, 3, None]
    assert search.search(search.build_index(documents([])), queries).count() == 0
    assert search.search(index, queries.limit(0)).count() == 0
