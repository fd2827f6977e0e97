"""Each stage on a small corpus with one case for it."""

from __future__ import annotations

import builtins
import random
import re

import pytest

import corpus_pipeline
from touchline.llm import passages

#: English words, from the documentation of Python's own functions.
NAMES = sorted(set(re.findall(r"\b[a-z]{3,}\b", " ".join(value.__doc__ or "" for value in vars(builtins).values()))))


def _prose(n, seed):
    pick = random.Random(seed)
    return " ".join(pick.choice(NAMES) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Invented texts. Document 3 copies 2, 4 and 5 share a passage, 6 holds the benchmark item, 7 is too short.
    passage, item = _prose(passages.WINDOW + 5, 100), _prose(30, 101)
    texts = {1: _prose(200, 1), 2: _prose(200, 2), 3: _prose(200, 2), 4: f"{_prose(90, 4)} {passage} {_prose(90, 40)}",
             5: f"{_prose(95, 5)} {passage} {_prose(95, 50)}", 6: f"{_prose(100, 6)} {item}", 7: "short", 8: None}
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(i, text, "en", "s", len(text or ""), "x", 1, 2) for i, text in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long, kept string, row int, copy int"
                          ).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        assert docs.columns == columns
        left.append({row.doc_id: row for row in docs.collect()})
    assert [sorted(rows) for rows in left] == [[1, 2, 3, 4, 5, 6], [1, 2, 4, 5, 6], [1, 2, 4, 5, 6], [1, 2, 4, 5]]
    assert left[2][4].text == f"{_prose(90, 4)} {_prose(90, 40)}"
    assert left[2][4].n_chars == len(left[2][4].text)
    assert left[2][1].text == _prose(200, 1)


def test_one_row_of_each_text_stays_whole(spark, documents):
    # Invented texts. The second text of id 3 is a near copy of document 2; its first is like no other.
    twice, nameless, near, other = (_prose(200, seed) for seed in (10, 11, 12, 13))
    docs = documents([(1, twice), (1, twice), (None, nameless), (None, nameless), (3, other), (3, f"{near} end"), (2, near)])
    for stage in (corpus_pipeline.keep_one_of_each, corpus_pipeline.cut_passages):
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "test")
        assert sorted(((row.doc_id, row.text) for row in docs.collect()), key=str) == sorted(
            [(1, twice), (None, nameless), (2, near), (3, other)], key=str)


def test_run(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id for row in rows} <= {1, 2, 4, 5} and rows
    assert all(row.kept == "x" and row.row == 1 and row.copy == 2 for row in rows)


def test_what_cutting_leaves_too_short_goes(spark):
    """Made-up texts: one is all shared passage, one nearly so; the table has no ``n_chars``."""
    passage = _prose(80, 60)
    rows = [(1, passage), (2, f"{_prose(40, 61)} {passage}"), (3, f"{_prose(60, 62)} {passage}"), (4, _prose(60, 63))]
    left = corpus_pipeline.cut_passages(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {row.doc_id: row.text.strip() for row in left.collect()} == {3: _prose(60, 62), 4: _prose(60, 63)}


def test_no_documents(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
