"""Token counts equal those of encoding each whole text at once."""

from __future__ import annotations

from touchline.llm import tokens

# Made-up texts with white space, marks and alphabets that could break a split.
TEXTS = [None, "", " ", "  ", "a ", "a  ", " a", "a  b", "a\n b", "a \n", "▁a", "a▁ b", "a ▁b", "<s> a </s>",
         "<unk> <pad>x", "\t a\t", "日本 語 日本語", "é  ü", "x" * 3000 + " b", "one two three one two"]


def test_counts_equal_whole_encoding(spark, documents):
    rows = [(i, text) for i, text in enumerate(TEXTS)] + [(None, "no id"), (3, "again"), (3, "again")]
    found = tokens.token_counts(documents(rows), batch_bytes=40).collect()
    whole = tokens.processor(tokens.PIECE_MODEL)
    expected = [(i, len((text or "").encode()), len(whole.encode(text or ""))) for i, text in rows]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_no_rows(spark, documents):
    assert tokens.token_counts(documents([])).count() == 0


def test_documents(spark, data_dir):
    rows = tokens.document_token_counts(spark, f"{data_dir}/sf0.001", limit=500).collect()
    assert len(rows) == 200
    assert all(row.over_limit == (row.n_tokens > 500) for row in rows)
    assert {row.over_limit for row in rows} == {True, False}
