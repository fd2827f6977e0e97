"""Quality signals of invented texts, and the verdicts they lead to."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from touchline.llm import quality, tokens

WORDS = [first + second for first in "over under out in up down back fore side half after sun moon fire water wood stone sea".split()
         for second in "line work man side ground light way land house hand time day board stand turn fall set mark".split()]
SMALL = "the of and to a in is that was for on with as it by at from".split()


def _prose(n, seed=0):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS if i % 3 else SMALL) for i in range(n)) + "."


@pytest.mark.parametrize(("text", "expected"), [
    ("", (0, 0, 0, 0, 0)),
    ("a b\u00a0c\td", (3, 5, 0, 0, 0)),
    ("a b c a b c", (6, 6, 0, 0, 6)),
    ("a b c d a b c", (7, 7, 0, 0, 6)),
    ("a a a a", (4, 4, 0, 0, 4)),
    ("x\n\nx\n \nx \nx", (4, 4, 0, 2, 4)),
    ("#1 <b> 5% é|", (4, 9, 5, 0, 0)),
])
def test_repetition(text, expected):
    assert quality.repetition(text) == expected


def test_signals(spark, documents):
    texts = [None, "", "one", _prose(80), "é ü " * 20, "\u16a0\u16a1 \u16a0"]
    rows = {r.doc_id: r for r in quality.quality_signals(documents(list(enumerate(texts))), batch_bytes=100).collect()}
    pieces = tokens.processor(tokens.PIECE_MODEL)
    for i, text in enumerate(texts):
        ids = pieces.encode(text or "")
        shares = [n / len(ids) for n in Counter(ids).values()]
        assert rows[i].n_tokens == len(ids)
        assert rows[i].token_entropy == pytest.approx(-sum(s * math.log2(s) for s in shares))
        assert rows[i].byte_share == pytest.approx(sum(map(pieces.is_byte, ids)) / max(1, len(ids)))
        assert rows[i].chars_per_token == pytest.approx(len(text or "") / max(1, len(ids)))


def test_verdicts(spark, documents):
    pick = random.Random(1)
    rows = {
        "prose": _prose(300), "long prose": _prose(4000), "short": _prose(20),
        "repetition": "all the same words " * 60,
        "encoded": "".join(pick.choice("ABCDEFghijkl0123456789+/") for _ in range(3000)).replace("A", " "),
        "runes": " ".join("".join(chr(pick.randrange(0x16a0, 0x16ea)) for _ in range(6)) for _ in range(90)),
    }
    signals = quality.quality_signals(documents(list(enumerate(rows.values()))))
    judged = signals.select("doc_id", quality.base_failed().alias("base"), quality.outside_bands().alias("outside")).collect()
    verdicts = {name: (row.base, row.outside) for name, row in zip(rows, sorted(judged), strict=True)}
    assert verdicts["prose"] == verdicts["long prose"] == (False, False)
    assert verdicts["short"][0] and verdicts["repetition"][0]
    assert verdicts["encoded"] == verdicts["runes"] == (False, True)


def test_monotonous_text_is_outside_at_any_length(spark):
    sizes = [7_300, 100_000, 1_000_000, 50_000_000]
    signals = spark.createDataFrame([("en", n, 4.0, 0.0, entropy) for n in sizes for entropy in (5.5, 8.0)],
                                    "lang string, n_tokens long, chars_per_token double, byte_share double, token_entropy double")
    judged = signals.select("token_entropy", quality.outside_bands().alias("outside")).collect()
    assert [row.outside for row in judged] == [row.token_entropy == 5.5 for row in judged]


def test_good_documents_are_kept(spark, data_dir):
    """Of the labelled documents that pass the rules on words, good ones stay."""
    judged = quality.document_quality(spark, f"{data_dir}/sf0.01").where("NOT base_failed")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    counts = {(r.quality, r.kept): r["count"] for r in judged.join(labels, "doc_id").groupBy("quality", "kept").count().collect()}
    assert (1, False) not in counts
    assert counts.get((0, False), 0) > counts.get((0, True), 0)


def test_no_rows(spark, documents):
    assert quality.quality_signals(documents([])).count() == 0
