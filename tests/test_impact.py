"""Player impact against solving the normal equations."""

from __future__ import annotations

import numpy as np
import pytest
from touchline.plans.impact import PENALTY, match_minutes, player_impact
from touchline.sources.landed import load_landed


def test_impacts_minimise_the_penalised_error(spark, data_dir):
    landed = load_landed(spark, f"{data_dir}/odd")
    minutes = match_minutes(landed.fixtures, landed.stats).toPandas()
    matches, players = sorted(set(minutes.fixture_id)), sorted(set(minutes.player_id))
    shares = np.zeros((len(matches), len(players) + 1))
    shares[:, -1] = 1
    goals = np.zeros(len(matches))
    at = {fixture: i for i, fixture in enumerate(matches)}, {player: i for i, player in enumerate(players)}
    for row in minutes.itertuples():
        shares[at[0][row.fixture_id], at[1][row.player_id]] += row.side * row.minutes / 90
        goals[at[0][row.fixture_id]] = row.difference
    penalty = np.diag([PENALTY] * len(players) + [0])
    exact = np.linalg.solve(shares.T @ shares + penalty, shares.T @ goals)[:-1]
    got = {r.player_id: (r.minutes, r.impact) for r in player_impact(spark, landed.fixtures, landed.stats).collect()}
    assert sorted(got) == players and len(players) > 100
    assert [got[player][1] for player in players] == pytest.approx(exact, rel=1e-3, abs=1e-5)
    assert {player: m for player, (m, _) in got.items()} == minutes.groupby("player_id").minutes.sum().to_dict()


def test_no_matches(spark, data_dir):
    landed = load_landed(spark, f"{data_dir}/odd")
    assert player_impact(spark, landed.fixtures.limit(0), landed.stats).count() == 0
