"""Removed bytes and words against a search of all windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from touchline.llm import byte_repeats, passages


def _removed_bytes(rows):
    """Left bytes and removed runs by id, one window after the other."""
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - byte_repeats.WINDOW + 1):
            window = data[k:k + byte_repeats.WINDOW]
            if window in seen:
                gone[k:k + len(window)] = b"\1" * len(window)
            seen.add(window)
        runs = sum(g and not before for before, g in zip(b"\0" + gone, gone, strict=False))
        if any(gone):
            out[i] = (bytes(c for c, g in zip(data, gone, strict=True) if not g), sum(gone), runs)
    return out


def _removed_words(rows):
    size = passages.WINDOW
    texts = {i: (text or "").encode().split() for i, text in rows}
    counts = Counter(tuple(words[k:k + size]) for words in texts.values() for k in range(len(words) - size + 1))
    out = {}
    for i, words in texts.items():
        gone = {k + j for k in range(len(words) - size + 1) if counts[tuple(words[k:k + size])] > 1 for j in range(size)}
        if gone:
            out[i] = ([word for k, word in enumerate(words) if k not in gone], len(gone))
    return out


@pytest.fixture(scope="module")
def rows():
    """Invented documents: copies, shared passages at different distances,
    repetition inside one text, and white space of all kinds."""
    pick = random.Random(11)
    names = [pick.choice("abcdefghijklmnopqrstuvwxyzéß") * pick.randint(1, 3) + str(n) for n in range(400)]

    def words(n):
        return [pick.choice(names) for _ in range(n)]

    shared = [words(n) for n in (20, 34, 35, 36, 60, 150)]
    out = [(0, None), (1, ""), (2, " \n\t "), (3, "ab " * 200), (4, "x" * 700), (5, "x" * 99), (6, "ab " * 40)]
    for i in range(7, 90):
        parts = [words(pick.randint(0, 60))]
        for _ in range(pick.randint(0, 3)):
            parts += [pick.choice(shared), words(pick.randint(0, 50))]
        text = pick.choice([" ", "\n", " \t"]).join(word for part in parts for word in part)
        out.append((i, text))
    out += [(i + 90, out[i][1]) for i in range(60, 75)]
    pick.shuffle(out)
    return out


def test_bytes(spark, documents, rows):
    found = byte_repeats.remove_repeated_strings(documents(rows))
    ids = documents(rows).selectExpr("doc_id", "xxhash64(doc_id, text) AS row")
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in found.join(ids, "row").collect()}
    assert got == _removed_bytes(rows)


def test_words(spark, documents, rows):
    found = passages.remove_repeated_passages(documents(rows))
    ids = documents(rows).selectExpr("doc_id", "xxhash64(doc_id, text) AS row")
    got = {r.doc_id: (r.kept.encode().split(), r.n_removed) for r in found.join(ids, "row").collect()}
    assert got == _removed_words(rows)


def test_repeated_rows_and_missing_ids(spark, documents):
    text = " ".join(f"w{i}" for i in range(60))
    table = documents([(1, text), (1, text), (None, text)])
    words = passages.remove_repeated_passages(table).collect()
    assert len(words) == 2 and all(row.kept == "" for row in words)
    # Rows that share an id are the same place; the row without an id comes later.
    assert [(row.kept, row.n_spans) for row in byte_repeats.remove_repeated_strings(table).collect()] == [(b"", 1)]


@pytest.mark.parametrize("remove", [byte_repeats.remove_repeated_strings, passages.remove_repeated_passages])
def test_no_rows(spark, documents, remove):
    assert remove(documents([])).count() == 0


def test_all_documents_are_reported(spark, data_dir):
    for job in (byte_repeats.document_byte_repeats, passages.document_passages):
        assert job(spark, f"{data_dir}/sf0.001").count() == 200
