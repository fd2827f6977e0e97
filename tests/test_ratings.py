"""Elo ratings against the same updates applied one match at a time."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from touchline.plans import ratings
from touchline.plans.ratings import elo_ratings, rated_matches


def _sequential(rows):
    rated, played = {}, {}
    for _, _, home, away, s in sorted(rows, key=lambda r: (r[1] is not None, r[1], r[0])):
        h, a = rated.get(home, 1500.0), rated.get(away, 1500.0)
        change = 20 * (s - 1 / (1 + 10 ** ((a - h) / 400)))
        rated[home], rated[away] = h + change, a - change
        played[home] = played.get(home, 0) + 1
        played[away] = played.get(away, 0) + 1
    return rated, played


def test_elo_matches_sequential_updates(spark, data_dir):
    feed = spark.read.parquet(os.path.join(data_dir, "odd", "fixture_feed.parquet"))
    rows = [tuple(r) for r in rated_matches(feed).select(
        "fixture_id", "kickoff_epoch", "home_team_id", "away_team_id", "s").collect()]
    expected, played = _sequential(rows)
    got = {r.team_id: (r.rating, r.matches) for r in elo_ratings(spark, feed).collect()}
    assert set(got) == set(expected)
    for team, (rating, matches) in got.items():
        assert abs(rating - expected[team]) < 1e-6
        assert matches == played[team]


def test_elo_with_a_single_match(spark, data_dir):
    feed = spark.read.parquet(os.path.join(data_dir, "odd", "fixture_feed.parquet"))
    one = feed.where(F.col("fixture.id") == feed.agg(F.min("fixture.id")).first()[0])
    got = elo_ratings(spark, one).collect()
    assert len(got) in (0, 2)
    if got:
        assert abs(sum(r.rating for r in got) - 3000.0) < 1e-9


def test_match_ratings_add_up_to_final_ratings(spark, data_dir):
    from touchline.plans.ratings import elo_match_ratings
    feed = spark.read.parquet(os.path.join(data_dir, "odd", "fixture_feed.parquet"))
    per_match = elo_match_ratings(spark, feed).collect()
    rows = [tuple(r) for r in rated_matches(feed).select(
        "fixture_id", "kickoff_epoch", "home_team_id", "away_team_id", "s").collect()]
    expected, _ = _sequential(rows)
    totals = {}
    for r in per_match:
        totals[r.home_team_id] = totals.get(r.home_team_id, 1500.0) + r.home_change
        totals[r.away_team_id] = totals.get(r.away_team_id, 1500.0) - r.home_change
        assert 0.0 < r.home_expected < 1.0
    assert all(abs(totals[t] - expected[t]) < 1e-6 for t in expected)
    first = min(per_match, key=lambda r: (r.kickoff_epoch, r.fixture_id))
    assert first.home_before == first.away_before == 1500.0


def test_slices_carry_ratings_forward(spark):
    """Several slices against one match at a time (invented scores)."""
    pick = random.Random(8)
    rows = []
    for n in range(120):
        home, away = pick.sample(range(4), 2)
        rows.append((n, 1_600_000_000 + n // 2 * 800_000, home, away, pick.choice([0.0, 0.5, 1.0])))
    matches = spark.createDataFrame(rows, "fixture_id bigint, kickoff_epoch bigint, home_team_id bigint, away_team_id bigint, s double")
    folder = os.path.join(ratings.new_run_folder(spark, "elo-test"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ratings, "rated_matches", lambda feed: feed)
        solved = ratings.solve_elo(spark, matches, folder=folder, slice_matches=30)
    got = {r.team_id: (1500 + r.gain, r.matches) for r in ratings._final_ratings(solved).collect()}
    expected, played = _sequential(rows)
    assert {team: n for team, (_, n) in got.items()} == played
    assert all(abs(got[team][0] - expected[team]) < 1e-6 for team in expected)
    passes = [len([p for p in os.listdir(os.path.join(folder, d)) if p.startswith("step=")])
              for d in os.listdir(folder) if d.startswith("slice=")]
    assert len(passes) > 1 and max(passes) * 4 <= 30 + 4


def test_steps_do_not_grow_with_the_calendar(spark, tmp_path):
    """Teams that play twice a day: a slice covers days, not months, and each match is read by few steps (invented scores)."""
    pick = random.Random(3)
    rows = []
    for n in range(1200):
        home, away = pick.sample(range(8), 2)
        rows.append((n, 1_600_000_000 + n // 8 * 86_400, home, away, pick.choice([0.0, 0.5, 1.0])))
    matches = spark.createDataFrame(rows, "fixture_id bigint, kickoff_epoch bigint, home_team_id bigint, away_team_id bigint, s double")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ratings, "rated_matches", lambda feed: feed)
        solved = ratings.solve_elo(spark, matches, folder=str(tmp_path / "elo"), slice_matches=150)
        got = {r.team_id: 1500 + r.gain for r in ratings._final_ratings(solved).collect()}
    expected, _ = _sequential(rows)
    assert all(abs(got[team] - expected[team]) < 1e-6 for team in expected)
    slices = list((tmp_path / "elo").glob("slice=*"))
    assert len(slices) > 1
    assert max(len(list(part.glob("step=*"))) for part in slices) * 4 <= 24
