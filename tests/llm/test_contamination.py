"""Benchmark items found in documents against a search of all windows."""

from __future__ import annotations

import hashlib
import random
import re

from touchline.llm import contamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
ITEM = "item_id long, text string, id string, words string"


def _words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def _search(rows, items):
    windows = {}
    for i, text in items:
        words = _words(text)
        size = min(contamination.WINDOW, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[k:k + size]), set()).add(str(i))
    out = []
    for i, text in rows:
        words, hit, found = _words(text), set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= owners
        out.append((i, len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)))
    return out


def test_hits(spark, documents):
    # Invented items and documents; common words make up most of both.
    pick = random.Random(2)
    names = ["the", "of", "a", "Über", "x1"] * 10 + [f"n{n}" for n in range(60)]

    def text(n):
        return " ".join(pick.choice(names) for _ in range(n))

    items = [(i, text(pick.choice([13, 14, 30]))) for i in range(12)] + [(20, "Two words"), (21, "alone"), (22, None), (23, "..")]
    items += [(30, items[0][1]), (30, items[0][1])]
    rows = [(i, text(40) + pick.choice([". ", "\n", " - "]) + pick.choice(items[:14])[1].upper() + "! " + text(pick.choice([5, 400])))
            if i % 3 else (i, text(50)) for i in range(40) if i != 7]
    rows += [(90, None), (91, ""), (92, "two, words"), (93, "ALONE"), (None, items[1][1]), (94, items[2][1]), (94, items[2][1])]
    found = contamination.contamination(documents(rows), spark.createDataFrame([(*i, "", "") for i in items], ITEM))
    got = [(r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in found.collect()]
    assert sorted(got, key=str) == sorted(_search(rows, items), key=str)


def test_windows_in_several_blocks(spark, documents, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK", 5)
    item = " ".join(f"n{n}" for n in range(40))
    row = contamination.contamination(
        documents([(1, "so " + item)]), spark.createDataFrame([(1, item, "", "")], ITEM)).first()
    assert (row.n_words, row.n_hit) == (41, 40)


def test_registered_result_and_a_very_long_text(spark, tmp_path):
    """Made-up texts: an item near the end of 300,000 words, and one that makes up a whole document."""
    item, other = " ".join(f"n{n}" for n in range(20)), " ".join(f"m{n}" for n in range(15))
    rows = [(1, "so it goes " * 100_000 + item), (2, f"{other}; {item}"), (3, "\u0130stanbul \u212a"), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(10, item), (9, other), (8, "i\u0307stanbul k")], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in contamination.document_contamination(spark, str(tmp_path)).collect()}

    def digest(*items):
        return hashlib.sha256(",".join(items).encode()).hexdigest()

    assert found == {1: (300_020, 20, 1, digest("10"), False), 2: (35, 35, 2, digest("10", "9"), True),
                     3: (2, 0, 0, digest(), False), 4: (0, 0, 0, digest(), False)}


def test_no_rows(spark, documents):
    none = spark.createDataFrame([], ITEM)
    assert contamination.contamination(documents([]), none).count() == 0
    row = contamination.contamination(documents([(1, "a b")]), none).first()
    assert (row.n_words, row.n_hit, row["items"], row.contaminated) == (2, 0, [], False)
