"""Leaderboards kept by changes against boards built anew."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from touchline.plans import board_changes, reports, star
from touchline.sources.landed import Landed, load_landed

BOARDS = [(["full_name", "position"], reports.player_leaderboard), (["full_name"], reports.goalkeeper_leaderboard)]


@pytest.fixture(scope="module")
def kept(spark, data_dir, tmp_path_factory):
    landed, folder = load_landed(spark, f"{data_dir}/odd"), tmp_path_factory.mktemp("boards")

    def write(df, name):
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    logs = board_changes.board_changes(landed, 77, write)
    return landed, [write(log, f"log{i}") for i, log in enumerate(logs)]


@pytest.mark.parametrize("day", ["2021-09-06", "2022-07-18", "2023-01-02", "2023-10-09", "2024-12-30", "2099-01-05"])
def test_boards_equal_those_built_anew(kept, day):
    """``day`` is a Monday: the boards of the week before it know only what landed earlier."""
    landed, logs = kept
    end = F.lit(day).cast("timestamp")
    past = Landed(landed.api.where(F.col("called_at") < end), landed.fixtures.where(F.col("fetched_at") < end),
                  landed.stats.where(F.col("fetched_at") < end))
    anew = star.build_star(past.api, past.fixtures, past.stats, 77)
    for log, (keys, board) in zip(logs, BOARDS, strict=True):
        expected = board(anew)
        got = board_changes.current_board(log.where(F.col("week_start") < F.lit(day).cast("date")), keys).select(*expected.columns)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect()))


def test_every_row_is_a_change(kept):
    for log, (keys, _) in zip(kept[1], BOARDS, strict=True):
        figures = [c for c in log.columns if c not in ("week_start", "change", *keys)]
        histories = {}
        for row in sorted(log.collect(), key=lambda r: r.week_start):
            now = None if row.change == "gone" else tuple(row[c] for c in figures)
            before = histories.get(tuple(row[k] for k in keys))
            assert now != before
            assert row.change == ("new" if before is None else "gone" if now is None else "changed")
            assert now is not None or all(row[c] is None for c in figures)
            histories[tuple(row[k] for k in keys)] = now
        assert histories


def test_lines_that_leave_and_return(spark):
    """A match with two lines counts once, until the last of them leaves (made-up figures)."""
    weeks = ["2024-01-01", "2024-01-08", "2024-01-15", "2024-01-22"]
    lines = spark.createDataFrame([
        ("A", 1, weeks[0], weeks[2], 1, None), ("A", 1, weeks[0], weeks[1], 2, None), ("A", 1, weeks[3], None, 1, 5),
    ], "full_name string, match_id long, since string, until string, goals int, minutes int").withColumns(
        {c: F.col(c).cast("timestamp") for c in ("since", "until")})
    got = board_changes.weekly_changes(lines, ["full_name"], {"goals": "goals", "minutes": "minutes"})
    assert [(str(r.week_start), *r[2:]) for r in sorted(got.collect())] == [
        (weeks[0], "new", 1, 3, None), (weeks[1], "changed", 1, 1, None), (weeks[2], "gone", None, None, None), (weeks[3], "new", 1, 1, 5)]
