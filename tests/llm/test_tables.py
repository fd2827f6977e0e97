"""What is kept out of a join's shuffle."""

from __future__ import annotations

from touchline.llm.tables import likely


def test_likely_keeps_what_is_wanted_and_few_others(spark):
    rows = spark.range(-4000, 4000).selectExpr("id", "cast(id AS string) AS text")
    wanted = spark.range(-4000, 4000, 10)
    kept = {row.id for row in likely(rows, wanted, "id").collect()}
    assert kept >= set(range(-4000, 4000, 10))
    assert len(kept) < 800 + 7200 / 5
    assert likely(rows, wanted.where("id IS NULL"), "id").count() == 0
