"""The hand-built feed of ``golden.py`` from landed rows to reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import golden
from touchline.plans import reports, snapshots, star


def _star(spark, **kw):
    g = golden.landed(spark, **kw)
    return star.build_star(g.api, g.fixtures, g.stats, golden.FOCUS)


def test_latest_finished_matches_choose_ft_newest_first(spark):
    g = golden.landed(spark)
    got = snapshots.focus_latest_finished(g.fixtures, golden.FOCUS, golden.LEAGUE, 2024, 10)
    rows = got.orderBy("rank").select("fixture_id").collect()
    assert [r.fixture_id for r in rows] == [102, 101]


def test_team_dimension_prefers_profile(spark):
    rows = {r.team_id: r for r in _star(spark).dim_team.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1].founded_year == 1905 and rows[1].team_name == "Harbour FC"
    assert rows[2].founded_year is None and rows[3].founded_year is None
    assert {r.league for r in rows.values()} == {"Premier League"}


def test_venue_dimension(spark):
    rows = {r.venue_id: r for r in _star(spark).dim_venue.collect()}
    assert sorted(rows) == [10, 30]
    assert rows[10].capacity == 40000 and rows[30].capacity is None


def test_player_dimension_adds_statistics_only_players(spark):
    rows = {r.player_id: r for r in _star(spark).dim_player.collect()}
    assert sorted(rows) == [11, 12, 13, 14, 15]
    assert rows[14].position is None and rows[15].position is None
    assert rows[11].position == "Attacker"
    assert all(r.team_id == 1 and r.nationality is None for r in rows.values())


def test_date_dimension_uses_local_date_and_matchweek(spark):
    rows = {r.full_date: r for r in _star(spark).dim_date.collect()}
    assert sorted(rows) == [dt.date(2024, 8, 18), dt.date(2024, 8, 25), dt.date(2024, 9, 1),
                            dt.date(2025, 8, 16)]
    assert [rows[d].matchweek for d in sorted(rows)] == [1, 2, None, 1]
    assert rows[dt.date(2024, 8, 18)].day_of_week == "Sunday"
    assert rows[dt.date(2025, 8, 16)].day_of_week == "Saturday"
    assert rows[dt.date(2024, 8, 18)].date_id == 20240818
    assert rows[dt.date(2025, 8, 16)].season == "2025"


def test_match_results_from_focus_side(spark):
    rows = {r.match_id: r.result for r in _star(spark).fact_match.collect()}
    assert rows == {101: "W", 102: "L", 103: "D", 104: None}


def test_player_facts_split_outfield_and_goalkeepers(spark):
    s = _star(spark)
    outfield = {(r.match_id, r.player_id): r for r in s.fact_player_stat.collect()}
    keepers = {(r.match_id, r.player_id): r for r in s.fact_gk_stat.collect()}
    assert sorted(outfield) == [(101, 11), (101, 14), (102, 11), (102, 14)]
    assert sorted(keepers) == [(101, 12), (101, 13), (102, 12)]
    assert outfield[(101, 11)].rating == Decimal("7.3")
    assert outfield[(102, 14)].goals == 0 and outfield[(102, 14)].minutes_played is None
    assert keepers[(101, 12)].clean_sheet is True and keepers[(101, 13)].clean_sheet is False
    assert keepers[(101, 12)].goals_conceded is None


def test_team_record(spark):
    rows = {r.season: r for r in reports.team_record(_star(spark), golden.FOCUS).collect()}
    for key in ("2024", None):
        r = rows[key]
        assert (r.played, r.wins, r.draws, r.losses, r.goals_for, r.goals_against) == (3, 1, 1, 1, 4, 4)
        assert abs(r.win_rate - 100 / 3) < 1e-9
    r = rows["2025"]
    assert (r.played, r.wins, r.draws, r.losses, r.win_rate, r.goals_for, r.goals_against) == (0, 0, 0, 0, 0.0, 0, 0)


def test_player_leaderboard(spark):
    rows = {r.full_name: r for r in reports.player_leaderboard(_star(spark)).collect()}
    ada, dee = rows["Ada"], rows["Dee"]
    assert (ada.matches_played, ada.minutes, ada.goals, ada.assists, ada.avg_rating) == (2, 170, 3, 0, Decimal("7.10"))
    assert (dee.matches_played, dee.minutes, dee.goals, dee.assists, dee.avg_rating) == (2, 10, 0, 1, Decimal("6.50"))


def test_goalkeeper_leaderboard_and_totals(spark):
    s = _star(spark)
    rows = reports.goalkeeper_leaderboard(s).collect()
    assert [r.full_name for r in rows] == ["Bo", "Cy"]
    bo, cy = rows
    assert (bo.matches_played, bo.total_saves, bo.goals_conceded, bo.clean_sheets) == (2, 6, 3, 1)
    assert (cy.matches_played, cy.total_saves, cy.goals_conceded, cy.clean_sheets) == (1, None, None, 0)
    t = reports.goalkeeper_totals(s).collect()[0]
    assert (t.clean_sheets, t.saves, t.goals_conceded) == (1, 6, 3)


def test_null_saves_sort_first_among_equal_clean_sheets(spark):
    s = _star(spark, stats=golden.stats_rows(bo_conceded_101=1))
    assert [r.full_name for r in reports.goalkeeper_leaderboard(s).collect()] == ["Cy", "Bo"]


def test_namesakes_merge_on_the_leaderboard(spark):
    s = _star(spark, api=golden.api_rows(squad_names=("Ada", "Bo", "Bo")))
    rows = reports.goalkeeper_leaderboard(s).collect()
    assert len(rows) == 1 and rows[0].matches_played == 2


def test_seasons_and_history_labels(spark):
    s = _star(spark)
    assert [r.season for r in reports.season_list(s, golden.FOCUS).collect()] == ["2025", "2024"]
    labels = [r.score for r in reports.match_history(s, golden.FOCUS).collect()]
    assert labels == ["- - -", "1 - 1", "3 - 1", "2 - 0"]
    only = reports.match_history(s, golden.FOCUS, season="2025").collect()
    assert [r.match_id for r in only] == [104]


def test_result_distribution_and_trend(spark):
    s = _star(spark)
    dist = {r.label: r.matches for r in reports.result_distribution(s, golden.FOCUS).collect()}
    assert dist == {"Menang": 1, "Seri": 1, "Kalah": 1}
    trend = [(r.match_id, r.goals_for, r.goals_against) for r in reports.goal_trend(s, golden.FOCUS).collect()]
    assert trend == [(101, 2, 0), (102, 1, 3), (103, 1, 1)]
    long_rows = reports.goal_trend_long(s, golden.FOCUS).collect()
    assert len(long_rows) == 6 and {r.variable for r in long_rows} == {"goals_for", "goals_against"}


def test_top_scorers_ranks(spark):
    rows = reports.top_scorers(_star(spark)).collect()
    assert [(r.rank, r.full_name) for r in rows] == [(1, "Ada"), (2, "Dee")]
