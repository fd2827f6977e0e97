"""Reports over the stored warehouse, and its differences from a rebuild."""

from __future__ import annotations

from collections import defaultdict

import golden
import pytest
from pyspark.sql import functions as F
from touchline import jobs
from touchline.plans import snapshots, star
from touchline.schemas import MERGE_KEYS

FOCUS = jobs.FOCUS_TEAM


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


def test_dashboard_adds_up_and_equals_the_reports(spark, folder):
    figures = defaultdict(dict)
    matches = defaultdict(list)
    for row in jobs.season_dashboard(spark, folder).collect():
        if row.match_id is None:
            figures[row.season][row.figure] = row.value
        else:
            matches[row.season, row.figure].append(row)
    seasons = [row.season for row in jobs.season_list(spark, folder).collect() if row.season is not None]
    assert set(figures) == {"Semua", *seasons}
    for season, figure in figures.items():
        assert figure["wins"] + figure["draws"] + figure["losses"] == figure["played"] == len(matches[season, "match_goals_for"])
        for side in ("goals_for", "goals_against"):
            assert sum(row.value for row in matches[season, f"match_{side}"]) == figure[side]
        trend = jobs.goal_trend(spark, folder, season=None if season == "Semua" else season).collect()
        assert {(r.match_id, r.full_date, r.goals_for) for r in trend} == {
            (r.match_id, r.full_date, r.value) for r in matches[season, "match_goals_for"]}
        results = jobs.result_distribution(spark, folder, season=None if season == "Semua" else season).collect()
        assert sum(row.matches for row in results) == figure["played"]


def test_drift_lists_every_difference(spark, folder):
    stored = jobs._replayed(spark, folder, FOCUS)
    rebuilt = jobs._star(spark, folder, FOCUS).tables()
    expected = set()
    for name, keys in MERGE_KEYS.items():
        left, right = ({tuple(row[k] for k in keys): row.asDict() for row in side[name].collect()} for side in (stored, rebuilt))
        for key in left.keys() | right.keys():
            text = ":".join(map(str, key))
            if key not in left or key not in right:
                expected.add((name, text, None, "stored only" if key in left else "rebuilt only"))
            else:
                expected |= {(name, text, column, "value") for column in left[key].keys() & right[key].keys() - set(keys)
                             if left[key][column] != right[key][column]}
    got = jobs.warehouse_drift(spark, folder).collect()
    assert {(r.table_name, r.row_key, r.column_name, r.difference) for r in got} == expected and expected
    assert len(got) == len(expected)


def test_current_lines_without_copies_older_and_emptied_responses(spark):
    stats = golden.landed(spark).stats
    once, twice = (sorted(map(repr, snapshots.stat_lines(rows).collect())) for rows in (stats, stats.unionAll(stats)))
    assert once and once == twice
    later = stats.withColumn("request_seq", F.col("request_seq") + 10 ** 9).withColumn(
        "fetched_at", F.timestamp_seconds(F.lit(4 * 10 ** 9))).withColumn("stats", F.slice("stats", 1, 0))
    assert snapshots.stat_lines(stats.unionAll(later)).collect() == []


def test_a_clubs_lines_are_picked_before_they_are_matched_with_its_fixtures(spark, capsys):
    stats = golden.landed(spark).stats
    lines = star.FocusInputs(None, None, stats, 1, fixture_ids=stats.select("fixture_id").distinct()).lines
    lines.explain()
    plan = capsys.readouterr().out
    # The plan is printed from its last step to its first.
    assert plan.index("LeftSemi") < plan.index("Generate")
    expected = snapshots.stat_lines(stats, fields=star.STAT_FIELDS).where("team_id = 1").collect()
    assert expected and sorted(map(repr, lines.collect())) == sorted(map(repr, expected))
