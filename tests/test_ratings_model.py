"""The outcome model on held-out matches."""

from __future__ import annotations

import math
import os

from touchline.plans.model import match_outcome_model


def test_outcome_model_beats_uniform_guessing_on_holdout(spark, data_dir):
    feed = spark.read.parquet(os.path.join(data_dir, "sf0.01", "fixture_feed.parquet"))
    rows = {r.split: r for r in match_outcome_model(spark, feed).collect()}
    hold = rows["holdout"]
    assert hold.matches > 100 and rows["train"].matches > hold.matches
    assert hold.log_loss < math.log(3)
    assert hold.accuracy > 1 / 3


def test_predictions_are_probabilities_and_agree_with_the_evaluation(spark, data_dir):
    from touchline.plans.model import match_outcome_predictions
    feed = spark.read.parquet(os.path.join(data_dir, "sf0.01", "fixture_feed.parquet"))
    rows = match_outcome_predictions(spark, feed).collect()
    hold = {r.split: r for r in match_outcome_model(spark, feed).collect()}["holdout"]
    assert len(rows) == hold.matches
    for r in rows:
        assert abs(r.p_home_win + r.p_draw + r.p_away_win - 1.0) < 1e-9
        assert r.predicted in ("home_win", "draw", "away_win") and r.actual in ("home_win", "draw", "away_win")
    accuracy = sum(r.predicted == r.actual for r in rows) / len(rows)
    assert abs(accuracy - hold.accuracy) < 1e-9


def test_without_matches_there_is_nothing_to_learn(spark, data_dir):
    from touchline.plans.model import match_outcome_predictions
    feed = spark.read.parquet(os.path.join(data_dir, "sf0.001", "fixture_feed.parquet")).limit(0)
    assert {r.matches for r in match_outcome_model(spark, feed).collect()} == {0}
    assert match_outcome_predictions(spark, feed).count() == 0
