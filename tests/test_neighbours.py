"""Nearest neighbours and similar players against comparing all pairs."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest
from touchline import jobs


def _all_pairs(points, k):
    ids = sorted(points)
    places = np.array([points[i] for i in ids], float)
    out = []
    for i, place in zip(ids, places, strict=True):
        away = np.sqrt(((places - place) ** 2).sum(1))
        near = sorted((d, j) for d, j in zip(away.tolist(), ids, strict=True) if j != i)[:k]
        out += [(i, rank, j, pytest.approx(d, abs=1e-12)) for rank, (d, j) in enumerate(near, 1)]
    return out


REGULARS = """
WITH cur AS (SELECT DISTINCT fixture.id AS fixture_id FROM fixture_feed),
resp AS (SELECT * FROM player_stat_feed WHERE fixture_id IN (SELECT fixture_id FROM cur)
         QUALIFY row_number() OVER (PARTITION BY fixture_id ORDER BY fetched_at DESC, request_seq DESC) = 1),
blocks AS (SELECT fixture_id, generate_subscripts(stats, 1) AS bi, unnest(stats) AS b FROM resp),
lines AS (SELECT fixture_id, bi, generate_subscripts(b.players, 1) AS pi, unnest(b.players) AS p FROM blocks),
once AS (SELECT p.player.id AS id, p.statistics[1] AS s FROM lines WHERE len(p.statistics) > 0 AND p.player.id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY fixture_id, p.player.id ORDER BY bi, pi) = 1)
SELECT id, sum(s.games.minutes) AS minutes, sum(s.goals.total), sum(s.goals.assists), sum(s.shots.total), sum(s.shots.on),
       sum(s.passes.total), sum(s.tackles.total) FROM once GROUP BY id HAVING minutes >= 900"""


def test_similar_players(spark, data_dir):
    con = duckdb.connect()
    for name in ("fixture_feed", "player_stat_feed"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/sf0.1/{name}.parquet')")
    totals = np.array([[x or 0 for x in row] for row in con.sql(REGULARS).fetchall()], float)
    rates = totals[:, 2:] * 90 / totals[:, 1:2]
    figures = (rates / rates.std(0))[:, rates.std(0) > 0]
    expected = _all_pairs(dict(zip(totals[:, 0].astype(int).tolist(), figures, strict=True)), 10)
    got = sorted(map(tuple, jobs.similar_players(spark, f"{data_dir}/sf0.1").collect()))
    assert len(got) == len(expected) > 1000
    assert [(r[0], r[1], r[3]) for r in got] == [(r[0], r[1], r[3]) for r in expected]
