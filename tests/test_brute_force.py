"""Queries without a SQL statement, checked against brute-force versions."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F
from touchline import jobs
from touchline.functions.expressions import position_code
from touchline.plans.snapshots import flatten_player_lines
from touchline.sources.landed import load_landed


def test_rating_quantiles_within_one_percent_of_exact_ranks(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    stats = load_landed(spark, folder).stats
    got = {r.position: r for r in jobs.rating_quantiles(spark, folder).collect()}
    lines = flatten_player_lines(stats).select(
        position_code("position").alias("position"), F.col("rating").try_cast("double").alias("r")
    ).where(F.col("r").isNotNull()).collect()
    groups = {}
    for row in lines:
        groups.setdefault(row.position, []).append(row.r)
    assert set(groups) == set(got)
    for position, values in groups.items():
        values.sort()
        n = len(values)
        assert got[position].lines == n
        for q, value in ((0.5, got[position].p50), (0.9, got[position].p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (position, q, value)
            target = q * n
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_unwrapped_elements_equal_the_parsed_bodies(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    api = load_landed(spark, folder).api
    expected = {}
    for row in api.where((F.col("status_code") == 200) & F.col("body").isNotNull()).collect():
        try:
            body = json.loads(row.body)
        except ValueError:
            continue
        for i, element in enumerate(body.get("response") or []):
            expected[(row.request_seq, i)] = (row.endpoint, element)
    got = {(r.request_seq, r.position): (r.endpoint, json.loads(r.element))
           for r in jobs.unwrap_responses(spark, folder).collect()}
    assert got == expected and got


def test_catalog_tables_are_created_once_with_their_limits(spark, data_dir):
    counts = {r.table_name: r.rows for r in jobs.create_warehouse(spark, os.path.join(data_dir, "sf0.001")).collect()}
    built = {r.table_name: r.rows for r in jobs.load_row_counts(spark, os.path.join(data_dir, "sf0.001")).collect()}
    assert counts == built
    names = [t.name for t in spark.catalog.listTables(
        next(d.name for d in spark.catalog.listDatabases() if d.name.startswith("touchline_")))]
    assert sorted(names) == sorted(built)


def test_squad_churn_matches_set_differences_of_consecutive_rosters(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    api = load_landed(spark, folder).api
    rosters = {}
    for row in api.where((F.col("status_code") == 200) & (F.col("endpoint") == "players/squads")
                         & F.col("body").isNotNull()).collect():
        body = json.loads(row.body)
        if body.get("errors"):
            continue
        for element in body.get("response") or []:
            team = (element.get("team") or {}).get("id")
            if team is None or (team, row.request_seq) in rosters:
                continue
            rosters[(team, row.request_seq)] = {p["id"] for p in element.get("players") or [] if p.get("id") is not None}
    expected = {}
    for team in {t for t, _ in rosters}:
        seqs = sorted(s for t, s in rosters if t == team)
        for i, seq in enumerate(seqs):
            cur = rosters[(team, seq)]
            if i == 0:
                expected[(team, seq)] = (None, len(cur), None, None)
            else:
                prev = rosters[(team, seqs[i - 1])]
                expected[(team, seq)] = (seqs[i - 1], len(cur), len(cur - prev), len(prev - cur))
    got = {(r.team_id, r.request_seq): (r.previous_request_seq, r.players, r.added, r.removed)
           for r in jobs.squad_churn(spark, folder).collect()}
    assert got == expected and any(v[2] for v in got.values() if v[2] is not None)
