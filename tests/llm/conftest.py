from __future__ import annotations

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from (id, text) pairs. It has more columns, whose
    names are also used for intermediate ones."""
    def make(rows):
        full = [(i, text, "en", "s", len(text or ""), "x", 1, "y", [1]) for i, text in rows]
        return spark.createDataFrame(full, DOCUMENT + ", id string, row long, hash string, words array<int>")

    return make
