"""Loading the golden feed into the warehouse: reruns, corrections, missing
sources, rejected batches, integrity and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import golden
import pytest
from pyspark.sql import functions as F
from touchline import jobs
from touchline.operators.integrity import violations
from touchline.plans import warehouse
from touchline.plans.star import build_star

T1 = dt.datetime(2024, 9, 2, 6)
T2 = dt.datetime(2024, 9, 9, 6)


def _folder():
    return tempfile.mkdtemp(prefix="warehouse-test-")


def _refresh(spark, folder, landed, load_time, run_id):
    return warehouse.refresh(spark, landed, folder, golden.FOCUS, load_time, run_id=run_id,
                             fail_on_violation=False)


def _rows(df, key):
    return {tuple(getattr(r, k) for k in key): r.asDict() for r in df.collect()}


def test_loading_the_same_batch_twice_changes_nothing(spark):
    folder = _folder()
    g = golden.landed(spark)
    _refresh(spark, folder, g, T1, "a")
    first = {n: _rows(df, warehouse.MERGE_KEYS[n]) for n, df in warehouse.read_warehouse(spark, folder).items()}
    _refresh(spark, folder, g, T2, "b")
    second = {n: _rows(df, warehouse.MERGE_KEYS[n]) for n, df in warehouse.read_warehouse(spark, folder).items()}
    assert first == second
    again = _refresh(spark, folder, g, T2, "b")
    assert again.version == 2


def test_corrected_score_updates_result_and_keeps_insert_time(spark):
    folder = _folder()
    _refresh(spark, folder, golden.landed(spark), T1, "a")
    corrected = golden.fixture_rows({104: {7: 1, 8: 0, 10: "FT"}})
    _refresh(spark, folder, golden.landed(spark, fixtures=corrected), T2, "b")
    rows = _rows(warehouse.read_warehouse(spark, folder)["fact_match"], ["match_id"])
    assert rows[(104,)]["result"] == "W"
    assert rows[(104,)]["created_at"] == T1
    assert rows[(104,)]["date_id"] == 20250816


def test_stored_dates_keep_their_first_matchweek(spark):
    folder = _folder()
    _refresh(spark, folder, golden.landed(spark), T1, "a")
    moved = golden.fixture_rows({101: {4: "Regular Season - 9"}})
    _refresh(spark, folder, golden.landed(spark, fixtures=moved), T2, "b")
    rows = _rows(warehouse.read_warehouse(spark, folder)["dim_date"], ["full_date"])
    assert rows[(dt.date(2024, 8, 18),)]["matchweek"] == 1


def test_reload_without_profile_clears_profile_only_columns(spark):
    folder = _folder()
    _refresh(spark, folder, golden.landed(spark), T1, "a")
    _refresh(spark, folder, golden.landed(spark, api=golden.api_rows(with_profile=False)), T2, "b")
    tables = warehouse.read_warehouse(spark, folder)
    assert _rows(tables["dim_team"], ["team_id"])[(1,)]["founded_year"] is None
    assert _rows(tables["dim_venue"], ["venue_id"])[(10,)]["capacity"] is None


def test_empty_statistics_leave_stored_facts(spark):
    folder = _folder()
    _refresh(spark, folder, golden.landed(spark), T1, "a")
    before = warehouse.read_warehouse(spark, folder)["fact_player_stat"].count()
    _refresh(spark, folder, golden.landed(spark, stats=[]), T2, "b")
    assert warehouse.read_warehouse(spark, folder)["fact_player_stat"].count() == before == 4


def test_zero_venue_is_one_foreign_key_violation(spark):
    zero = golden.fixture_rows({103: {9: 0}})
    g = golden.landed(spark, fixtures=zero)
    s = build_star(g.api, g.fixtures, g.stats, golden.FOCUS)
    found = warehouse.integrity_report(s).collect()
    assert [(r.table_name, r.check_name, r.column_name, r.bad_value, r.rows) for r in found] == [
        ("fact_match", "foreign_key", "venue_id", "0", 1)]
    clean = build_star(*golden.landed(spark).__dict__.values(), golden.FOCUS)
    assert warehouse.integrity_report(clean).count() == 0


def test_integrity_failure_commits_nothing(spark):
    folder = _folder()
    zero = golden.landed(spark, fixtures=golden.fixture_rows({103: {9: 0}}))
    with pytest.raises(warehouse.IntegrityError):
        warehouse.refresh(spark, zero, folder, golden.FOCUS, T1, run_id="a")
    assert warehouse.current_version(spark, folder)[0] == 0


def test_corrected_data_passes_after_a_rejected_run(spark):
    folder = _folder()
    zero = golden.landed(spark, fixtures=golden.fixture_rows({103: {9: 0}}))
    for _ in range(2):
        with pytest.raises(warehouse.IntegrityError):
            warehouse.refresh(spark, zero, folder, golden.FOCUS, T1)
    assert warehouse.batch_id(zero) == warehouse.batch_id(golden.landed(spark))
    done = warehouse.refresh(spark, golden.landed(spark), folder, golden.FOCUS, T1)
    assert (done.version, done.violations.count()) == (1, 0)


def test_of_two_refreshes_at_once_one_fails(spark, monkeypatch):
    folder = _folder()
    g = golden.landed(spark)
    merge = warehouse.merge_into

    def overtaken(current, staged, load_time):
        monkeypatch.setattr(warehouse, "merge_into", merge)
        _refresh(spark, folder, g, T1, "faster")
        return merge(current, staged, load_time)

    monkeypatch.setattr(warehouse, "merge_into", overtaken)
    with pytest.raises(warehouse.RefreshConflict):
        _refresh(spark, folder, g, T1, "slower")
    assert warehouse.current_version(spark, folder) == (1, "faster")
    assert _refresh(spark, folder, g, T2, "slower").version == 2


def test_the_job_loads_every_batch(spark, data_dir):
    folder = _folder()

    def load(size):
        return {r.table_name: r.asDict() for r in jobs.warehouse_refresh(spark, f"{data_dir}/{size}", warehouse_dir=folder).collect()}

    def inserted():
        return {r.match_id: r.created_at for r in warehouse.read_warehouse(spark, folder)["fact_match"].collect()}

    first, stored = load("sf0.001"), inserted()
    assert load("sf0.001") == first
    second = load("sf0.01")
    assert {r["version"] for r in second.values()} == {2}
    assert second["fact_match"]["rows"] > first["fact_match"]["rows"]
    assert {match: inserted()[match] for match in stored} == stored
    assert load("sf0.01") == second
    assert sum(r["violations"] for r in second.values()) > 0


@pytest.mark.parametrize("stop_after", ["dim_team", "dim_player", "fact_gk_stat"])
def test_restart_after_stop_matches_uninterrupted_run(spark, stop_after):
    g = golden.landed(spark)
    resumed, clean = _folder(), _folder()
    with pytest.raises(warehouse.RefreshInterrupted):
        warehouse.refresh(spark, g, resumed, golden.FOCUS, T1, run_id="r", stop_after=stop_after,
                          fail_on_violation=False)
    assert warehouse.current_version(spark, resumed)[0] == 0
    _refresh(spark, resumed, g, T1, "r")
    _refresh(spark, clean, g, T1, "r")
    a = warehouse.table_summary(warehouse.read_warehouse(spark, resumed)).collect()
    b = warehouse.table_summary(warehouse.read_warehouse(spark, clean)).collect()
    assert sorted(a) == sorted(b)
    assert os.path.isdir(os.path.join(resumed, "_staging", "r", stop_after))


def test_violation_table_reports_length_key_and_null(spark):
    tables = {
        "dim_team": spark.createDataFrame([(1, None, "x" * 101, None, None), (1, "A", "L", None, None)],
                                          "team_id bigint, team_name string, league string, "
                                          "founded_year int, logo_url string"),
    }
    got = {(r.check_name, r.column_name, r.bad_value, r.rows) for r in violations(tables).collect()}
    assert got == {("primary_key", "team_id", "1", 2), ("not_null", "team_name", None, 1),
                   ("length", "league", "x" * 101, 1)}


def test_reports_over_the_committed_warehouse_equal_reports_over_the_build(spark):
    from touchline.plans import reports
    folder = _folder()
    g = golden.landed(spark)
    _refresh(spark, folder, g, T1, "a")
    stored = warehouse.warehouse_star(spark, folder)
    built = build_star(g.api, g.fixtures, g.stats, golden.FOCUS)
    for report in (reports.match_list, reports.team_record):
        assert sorted(report(stored, golden.FOCUS).collect(), key=repr) == sorted(report(built, golden.FOCUS).collect(), key=repr)
    assert reports.player_leaderboard(stored).collect() == reports.player_leaderboard(built).collect()
    warehouse.register_views(spark, folder, prefix="golden_")
    assert spark.sql("SELECT count(*) AS n FROM golden_fact_match").first().n == 4
    counts = warehouse.committed_versions(spark, folder).first()["rows"]
    assert counts["fact_match"] == 4 and counts["fact_gk_stat"] == 3
