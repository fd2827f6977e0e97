"""Runnable jobs: each takes a session and the folder of landed tables.

Every job reads ``api_responses``, ``fixture_feed`` and
``player_stat_feed`` from ``folder`` and returns a lazy DataFrame. The
focus club, league and season of the feed's extract are parameters with
the feed's defaults (team 77, league 100, season 2024).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.neighbours import nearest_neighbours
from touchline.plans import (
    archive, audit, board_changes, dashboard, drift, fact_months, history, impact, league, model, players, ratings, reports, snapshots, star,
    versions, warehouse)
from touchline.plans.warehouse import LOAD_HOUR
from touchline.schemas import LOAD_ORDER, STAT_LINES_READ
from touchline.session import new_run_folder
from touchline.sources import catalog, feeds, responses, staging
from touchline.sources.landed import Landed, load_landed, read_table, stream_source
from touchline.streaming import fixture_state, overdue, stat_upsert, warehouse_stream

FOCUS_TEAM = 77
FOCUS_LEAGUE = 100
FOCUS_SEASON = 2024
STATS_MATCHES = 10


def _star(spark: SparkSession, folder: str, team_id: int) -> star.Star:
    landed = load_landed(spark, folder)
    return star.build_star(landed.api, landed.fixtures, landed.stats, team_id)


def _shared_star(spark: SparkSession, folder: str, team_id: int) -> star.StarTables:
    """The star tables for jobs that read all of them: their common inputs are
    written once, and the raw feeds are not read again."""
    landed = load_landed(spark, folder)
    inputs = star.FocusInputs(landed.api, landed.fixtures, landed.stats, team_id).materialize(
        spark, new_run_folder(spark, "star-inputs"))
    return star.LazyStar(inputs)


# --- landed calls -----------------------------------------------------------

def unwrap_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every element of every successful call's response array, as JSON text with its call and position."""
    return responses.unwrap_responses(load_landed(spark, folder).api)


def api_error_log(spark: SparkSession, folder: str) -> DataFrame:
    """Failed or error-reporting calls with their error text, and whether a
    later call with the same parameters succeeded."""
    return responses.api_error_log(load_landed(spark, folder).api)


def api_quota_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Calls, rate-limited calls, error-reporting calls and the lowest reported quota per UTC day."""
    return responses.api_quota_usage(load_landed(spark, folder).api)


def payload_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Every field that ever landed in a JSON body, with its types, first and last
    call and frequency. Elements without a required member are written aside."""
    elements, values = drift.json_values(
        load_landed(spark, folder).api, lambda df, purpose: _write_new(spark, df, f"payload/{purpose}"))
    _write_new(spark, drift.set_aside(elements, values), "payload/set-aside")
    return drift.payload_drift(elements, values)


def team_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's profile and home ground from its latest successful teams call."""
    return snapshots.team_profiles(load_landed(spark, folder).api)


def squad_rosters(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's roster from its latest successful squad call."""
    return snapshots.squad_rosters(load_landed(spark, folder).api)


# --- fixture snapshots and extracts ------------------------------------------

def current_fixtures(spark: SparkSession, folder: str) -> DataFrame:
    """The newest snapshot of every fixture."""
    return snapshots.current_fixtures(load_landed(spark, folder).fixtures)


def focus_fixtures(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM,
                   league_id: int = FOCUS_LEAGUE, season: int = FOCUS_SEASON) -> DataFrame:
    """The focus team's current fixtures in one league and season, numbered in feed order."""
    return snapshots.focus_fixtures(load_landed(spark, folder).fixtures, team_id, league_id, season)


def latest_finished_matches(spark: SparkSession, folder: str, n: int = STATS_MATCHES) -> DataFrame:
    """Each team's latest finished matches per league and season, the ones whose statistics are fetched."""
    return snapshots.latest_finished_matches(load_landed(spark, folder).fixtures, n)


def focus_match_stats_extract(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM,
                              league_id: int = FOCUS_LEAGUE, season: int = FOCUS_SEASON,
                              n: int = STATS_MATCHES) -> DataFrame:
    """Current statistics responses of the focus team's latest finished league matches."""
    landed = load_landed(spark, folder)
    return snapshots.focus_match_stats_extract(landed.fixtures, landed.stats, team_id, league_id,
                                               season, n)


def flatten_player_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listed player of every statistics response, with the first statistics entry."""
    return snapshots.flatten_player_lines(load_landed(spark, folder).stats)


def team_match_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Both sides of every current fixture with goals and result from that side."""
    return snapshots.team_match_rows(load_landed(spark, folder).fixtures).select(
        "fixture_id", "side", "team_id", "opponent_id", "league_id", "season", "kickoff_text",
        "status", "goals_for", "goals_against", "result")


def kickoff_date_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Fixtures whose local match date differs from the UTC date of kick-off."""
    return snapshots.kickoff_date_shift(load_landed(spark, folder).fixtures)


# --- star tables ---------------------------------------------------------------

def build_dim_team(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM) -> DataFrame:
    """Team dimension of the focus team's star schema."""
    landed = load_landed(spark, folder)
    return star.build_dim_team(landed.api, landed.fixtures, team_id)


def build_dim_venue(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM) -> DataFrame:
    """Venue dimension of the focus team's star schema."""
    landed = load_landed(spark, folder)
    return star.build_dim_venue(landed.api, landed.fixtures, team_id)


def build_dim_player(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM) -> DataFrame:
    """Player dimension: the focus squad plus players seen only in match statistics."""
    landed = load_landed(spark, folder)
    return star.build_dim_player(landed.api, landed.fixtures, landed.stats, team_id)


def build_dim_date(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM) -> DataFrame:
    """Date dimension: one row per match date of the focus team."""
    return star.build_dim_date(load_landed(spark, folder).fixtures, team_id)


def build_fact_match(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM) -> DataFrame:
    """Match fact: every current fixture of the focus team with the result from its side."""
    return star.build_fact_match(load_landed(spark, folder).fixtures, team_id)


def build_fact_player_stat(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM) -> DataFrame:
    """Outfield fact: the focus team's non-goalkeeper lines from each match's current statistics."""
    landed = load_landed(spark, folder)
    return star.build_fact_player_stat(landed.fixtures, landed.stats, team_id)


def build_fact_gk_stat(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM) -> DataFrame:
    """Goalkeeper fact: the focus team's goalkeeper lines with saves, goals conceded and clean sheets."""
    landed = load_landed(spark, folder)
    return star.build_fact_gk_stat(landed.fixtures, landed.stats, team_id)


def squad_missing_players(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM) -> DataFrame:
    """Focus-team players in match statistics who are missing from its current squad."""
    landed = load_landed(spark, folder)
    return star.squad_missing_players(landed.api, landed.fixtures, landed.stats, team_id)


# --- dashboard reports -----------------------------------------------------------

def match_list(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM) -> DataFrame:
    """The focus team's matches with teams, score and result, newest first."""
    return reports.match_list(_star(spark, folder, team_id), team_id)


def match_history(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM,
                  season: str | None = None) -> DataFrame:
    """The match list with a printed score, optionally for one season."""
    return reports.match_history(_star(spark, folder, team_id), team_id, season)


def season_list(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM) -> DataFrame:
    """Seasons of the focus team's matches, newest first."""
    return reports.season_list(_star(spark, folder, team_id), team_id)


def team_record(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM) -> DataFrame:
    """The focus team's played, won, drawn, lost, win rate and goals per season and overall."""
    return reports.team_record(_star(spark, folder, team_id), team_id)


def result_distribution(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM,
                        season: str | None = None) -> DataFrame:
    """Played matches per outcome label, most frequent first, optionally of one season."""
    return reports.result_distribution(_star(spark, folder, team_id), team_id, season=season)


def goal_trend(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM, season: str | None = None) -> DataFrame:
    """Goals for and against per played match, oldest first, optionally of one season."""
    return reports.goal_trend(_star(spark, folder, team_id), team_id, season)


def goal_trend_long(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM,
                    season: str | None = None) -> DataFrame:
    """The goal trend in long form, one row per match and series."""
    return reports.goal_trend_long(_star(spark, folder, team_id), team_id, season)


def player_leaderboard(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM) -> DataFrame:
    """Outfield leaderboard by player name and position."""
    return reports.player_leaderboard(_star(spark, folder, team_id))


def goalkeeper_leaderboard(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM) -> DataFrame:
    """Goalkeeper leaderboard by name."""
    return reports.goalkeeper_leaderboard(_star(spark, folder, team_id))


def top_scorers(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM) -> DataFrame:
    """The ten leading scorers of the outfield leaderboard."""
    return reports.top_scorers(_star(spark, folder, team_id))


def top_assists(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM) -> DataFrame:
    """The ten leading providers of assists of the outfield leaderboard."""
    return reports.top_assists(_star(spark, folder, team_id))


def goalkeeper_totals(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM) -> DataFrame:
    """Clean sheets, saves and goals conceded over all goalkeepers."""
    return reports.goalkeeper_totals(_star(spark, folder, team_id))


def goalkeeper_comparison_long(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM) -> DataFrame:
    """Saves and clean sheets per goalkeeper in long form."""
    return reports.goalkeeper_comparison_long(_star(spark, folder, team_id))


# --- league tables ---------------------------------------------------------------

def all_team_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every team's record per competition and season."""
    return league.all_team_records(load_landed(spark, folder).fixtures)


def league_standings(spark: SparkSession, folder: str) -> DataFrame:
    """League tables with points, goal difference and rank."""
    return league.league_standings(load_landed(spark, folder).fixtures)


def league_form_table(spark: SparkSession, folder: str) -> DataFrame:
    """League tables over each team's latest five final matches per competition and season."""
    return league.league_form_table(load_landed(spark, folder).fixtures)


def home_away_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every team's record split into home and away matches per season."""
    return league.home_away_split(load_landed(spark, folder).fixtures)


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """All-time record of every pair of teams that met."""
    return league.head_to_head(load_landed(spark, folder).fixtures)


def team_form_last5(spark: SparkSession, folder: str) -> DataFrame:
    """Every team's latest five results as a form string."""
    return league.team_form_last5(load_landed(spark, folder).fixtures)


def rolling_goal_average(spark: SparkSession, folder: str) -> DataFrame:
    """Per team and played match, mean goals over that match and the four before it."""
    return league.rolling_goal_average(load_landed(spark, folder).fixtures)


def team_record_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Every team's record by competition, season and side, with all subtotals."""
    return league.team_record_subtotals(load_landed(spark, folder).fixtures)


def result_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Longest winning, unbeaten and winless run of every team."""
    return league.result_runs(load_landed(spark, folder).fixtures)


def referee_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Matches and goals per referee over finished matches."""
    return league.referee_summary(load_landed(spark, folder).fixtures)


def venue_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Matches and home teams per venue id, missing and zero ids included."""
    return league.venue_usage(load_landed(spark, folder).fixtures)


# --- players -----------------------------------------------------------------------

def player_season_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Every player's season totals per team from each match's current statistics."""
    landed = load_landed(spark, folder)
    return players.player_season_totals(landed.fixtures, landed.stats)


def player_per90(spark: SparkSession, folder: str) -> DataFrame:
    """Goals and assists per 90 minutes for players with enough minutes."""
    landed = load_landed(spark, folder)
    return players.player_per90(landed.fixtures, landed.stats)


def discipline_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cards per team and season."""
    landed = load_landed(spark, folder)
    return players.discipline_report(landed.fixtures, landed.stats)


def goalkeeper_save_pct(spark: SparkSession, folder: str) -> DataFrame:
    """Save percentage of every goalkeeper."""
    return players.goalkeeper_save_pct(load_landed(spark, folder).stats)


def rating_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of match ratings per position code."""
    return players.rating_quantiles(load_landed(spark, folder).stats)


def approx_distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct players per competition and season."""
    landed = load_landed(spark, folder)
    return players.approx_distinct_players(landed.fixtures, landed.stats)


def stats_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of finished matches per competition and season with player statistics."""
    landed = load_landed(spark, folder)
    return players.stats_coverage(landed.fixtures, landed.stats)


def score_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Finished matches whose score disagrees with the goals credited to players."""
    landed = load_landed(spark, folder)
    return players.score_consistency_check(landed.fixtures, landed.stats)


# --- data quality ----------------------------------------------------------------------

def fixture_snapshot_history(spark: SparkSession, folder: str) -> DataFrame:
    """How each fixture's snapshots evolved: count, first and last fetch and status, score changes."""
    return audit.fixture_snapshot_history(load_landed(spark, folder).fixtures)


def late_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Fixtures whose score or status changed after they were first reported finished."""
    return audit.late_corrections(load_landed(spark, folder).fixtures)


def duplicate_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Rows landed more than once in each landed table."""
    landed = load_landed(spark, folder, whole_rows=True)
    return audit.duplicate_landings({"api_responses": landed.api, "fixture_feed": landed.fixtures,
                                     "player_stat_feed": landed.stats})


def namesake_players(spark: SparkSession, folder: str) -> DataFrame:
    """Squad names shared by more than one player id."""
    return audit.namesake_players(load_landed(spark, folder).api)


def player_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Players listed in the squads of more than one team."""
    return audit.player_transfers(load_landed(spark, folder).api)


def squad_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Players added to and removed from each team's roster between consecutive squad calls."""
    return audit.squad_churn(load_landed(spark, folder).api)


def position_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics lines whose position code disagrees with the player's squad position."""
    landed = load_landed(spark, folder)
    return audit.position_mismatch(landed.api, landed.stats)


def player_impact(spark: SparkSession, folder: str) -> DataFrame:
    """What each player adds to the team's goal difference per 90 minutes."""
    landed = load_landed(spark, folder)
    return impact.player_impact(spark, landed.fixtures, landed.stats)


def similar_players(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """For every regular player, the ``n`` others with the most similar statistics."""
    landed = load_landed(spark, folder)
    styles = _write_new(spark, players.playing_styles(landed.fixtures, landed.stats), "playing-styles")
    near = nearest_neighbours(styles, "player_id", "figures", n)
    return near.select("player_id", "rank", F.col("neighbour").alias("similar_player_id"), "distance")


def player_dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """Club, name and position of every squad player over time, one row per version."""
    return history.player_dimension_history(load_landed(spark, folder).api)


def player_lines_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every player line with the player's club, name and position at kick-off."""
    landed = load_landed(spark, folder)
    return history.player_lines_as_of(landed.api, landed.fixtures, landed.stats)


def stats_fetch_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Finished matches whose statistics are missing, incomplete or older than the final score."""
    landed = load_landed(spark, folder)
    return audit.stats_fetch_backlog(landed.fixtures, landed.stats)


# --- warehouse loading -------------------------------------------------------------------

def _write_new(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a folder no earlier run used and read it back."""
    path = new_run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _replayed(spark: SparkSession, folder: str, team_id: int) -> dict[str, DataFrame]:
    return warehouse.replay_history(load_landed(spark, folder), team_id)


def upsert_dim_team(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM) -> DataFrame:
    """The team dimension after loading every weekly batch in order (upsert on team id)."""
    return _write_new(spark, _replayed(spark, folder, team_id)["dim_team"], "dim_team")


def upsert_dim_venue(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM) -> DataFrame:
    """The venue dimension after loading every weekly batch in order (upsert on venue id)."""
    return _write_new(spark, _replayed(spark, folder, team_id)["dim_venue"], "dim_venue")


def upsert_dim_player(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM) -> DataFrame:
    """The player dimension after loading every weekly batch in order (upsert on player id)."""
    return _write_new(spark, _replayed(spark, folder, team_id)["dim_player"], "dim_player")


def insert_dim_date(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM) -> DataFrame:
    """The date dimension after loading every weekly batch in order (stored dates never change)."""
    return _write_new(spark, _replayed(spark, folder, team_id)["dim_date"], "dim_date")


def upsert_fact_match(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM) -> DataFrame:
    """The match fact after loading every weekly batch in order, with date keys and insert times."""
    return _write_new(spark, _replayed(spark, folder, team_id)["fact_match"], "fact_match")


def upsert_fact_player_stat(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM) -> DataFrame:
    """The outfield fact after loading every weekly batch in order."""
    return _write_new(spark, _replayed(spark, folder, team_id)["fact_player_stat"], "fact_player_stat")


def upsert_fact_gk_stat(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM) -> DataFrame:
    """The goalkeeper fact after loading every weekly batch in order."""
    return _write_new(spark, _replayed(spark, folder, team_id)["fact_gk_stat"], "fact_gk_stat")


def warehouse_integrity_check(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM) -> DataFrame:
    """Key, not-null, length and foreign-key violations in the seven built tables."""
    return warehouse.integrity_report(_shared_star(spark, folder, team_id))


def load_row_counts(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM) -> DataFrame:
    """Rows of each table a refresh into an empty warehouse writes."""
    return warehouse.row_counts(_shared_star(spark, folder, team_id))


def create_warehouse(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM,
                     database: str | None = None) -> DataFrame:
    """Create the seven catalog tables (twice, to show creation is
    idempotent), fill them from a build over the landed tables, and return
    rows per table. Without ``database`` a new one is made for this run."""
    location = new_run_folder(spark, "catalog")
    database = database or f"touchline_{os.path.basename(location)}"
    names = catalog.create_warehouse(spark, database, location)
    catalog.create_warehouse(spark, database, location)
    built = warehouse.staged_tables(_shared_star(spark, folder, team_id))
    built["fact_match"] = warehouse.to_warehouse(
        "fact_match", warehouse.lookup_date_ids(built["fact_match"], built["dim_date"])
        .withColumn("created_at", F.current_timestamp()))
    for name in LOAD_ORDER:
        catalog.insert_into(spark, database, name, built[name])
    return warehouse.row_counts_of({n.split(".")[1]: spark.table(n) for n in names})


def staging_csv_roundtrip(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM) -> DataFrame:
    """Write the seven staged tables as CSV, read them back with warehouse
    types, and report per table the rows written and read and whether the
    read-back equals what was written."""
    built = {n: df.select(*staging.staged_schema(n).fieldNames())
             for n, df in warehouse.staged_tables(_shared_star(spark, folder, team_id)).items()}
    stage = new_run_folder(spark, "staging")
    # The written tables are materialised once so both sides of the
    # comparison read the same rows.
    written = {n: _write_new(spark, df, f"staging-source/{n}") for n, df in built.items()}
    paths = staging.write_staging(written, stage)
    return warehouse.compare_tables(written, {n: staging.read_csv(spark, p, n) for n, p in paths.items()})


def _stored(spark: SparkSession, folder: str, team_id: int) -> dict[str, DataFrame]:
    """The warehouse after all weekly loads, written and read back."""
    tables = _replayed(spark, folder, team_id)
    tables["dim_date"] = _write_new(spark, tables["dim_date"], "stored/dim_date")
    return {name: df if name == "dim_date" else _write_new(spark, df, f"stored/{name}") for name, df in tables.items()}


def archive_replay(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM) -> DataFrame:
    """Write the landed feeds as an archive of weekly JSON files, load every
    week from those files alone, store the final tables, and log what each week
    inserted, changed and left in each table."""
    landed = load_landed(spark, folder)
    target = new_run_folder(spark, "archive")
    archive.write_archive(landed, target)

    def ddl(df: DataFrame, *without: str) -> str:
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name not in without)

    replayed = archive.read_archive(spark, target, ddl(landed.fixtures, "request_seq", "fetched_at", "position"),
                                    ddl(landed.stats, "request_seq", "fetched_at"))
    read = Landed(**{name: _write_new(spark, df, f"archive-read/{name}") for name, df in vars(replayed).items()})
    for name, df in warehouse.replay_history(read, team_id).items():
        _write_new(spark, df, f"archive-warehouse/{name}")
    return archive.load_log(read, team_id)


def warehouse_sql_as_of(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM,
                        question: str = versions.MATCH_LIST) -> DataFrame:
    """Store the warehouse of every week, then ask it ``question`` as it was at the end of each year."""
    target = new_run_folder(spark, "versions")
    weeks = versions.store_versions(spark, load_landed(spark, folder), target, team_id)
    return versions.answers(spark, target, versions.last_of_each_year(weeks), question)


def all_clubs_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the seven star tables of every club at once, with both
    leaderboards; returns the outfield leaderboard of every club."""
    landed = load_landed(spark, folder)
    inputs = star.ClubInputs(landed.api, landed.fixtures, landed.stats).materialize(spark, new_run_folder(spark, "club-inputs"))
    built = star.LazyStar(inputs).tables()
    stored = star.Star(**{name: _write_new(spark, df, f"clubs/{name}") for name, df in built.items()})
    _write_new(spark, reports.goalkeeper_leaderboard(stored, ["club_id"]), "clubs/goalkeepers")
    return reports.player_leaderboard(stored, ["club_id"])


def incremental_fact_load(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM) -> DataFrame:
    """Load every weekly batch into facts stored by match month, and list the
    months that each week wrote with the rows they then held."""
    batches = warehouse.weekly_star(load_landed(spark, folder), team_id).tables()
    return fact_months.load_history(spark, new_run_folder(spark, "fact-months"), {
        name: _write_new(spark, batches[name], f"fact-batches/{name}") for name in fact_months.FACTS})


def leaderboard_changes(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM) -> DataFrame:
    """What each week's new and corrected statistics changed on the player
    leaderboard. Both boards and their changes are stored."""
    players_changed, keepers_changed = board_changes.board_changes(
        load_landed(spark, folder), team_id, lambda df, purpose: _write_new(spark, df, f"boards/{purpose}"))
    log = _write_new(spark, players_changed, "boards/player-changes")
    _write_new(spark, board_changes.current_board(log, ["full_name", "position"]), "boards/players")
    keeper_log = _write_new(spark, keepers_changed, "boards/goalkeeper-changes")
    _write_new(spark, board_changes.current_board(keeper_log, ["full_name"]), "boards/goalkeepers")
    return log


def warehouse_drift(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM) -> DataFrame:
    """Every difference between the warehouse after all weekly loads and a rebuild from the whole input."""
    return history.warehouse_drift(_stored(spark, folder, team_id), _star(spark, folder, team_id).tables())


def season_dashboard(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM) -> DataFrame:
    """Store the warehouse, then publish the dashboard from it: the match
    history per season choice and both leaderboards as files, and record,
    goals and goal trend of every choice as rows."""
    tables = warehouse.stored_star(_stored(spark, folder, team_id))
    return dashboard.publish(tables, team_id, new_run_folder(spark, "dashboard"))


def raw_feed_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four raw feeds as JSON Lines and return the lines written per feed."""
    out = new_run_folder(spark, "raw-feeds")
    paths = feeds.write_feeds(load_landed(spark, folder, whole_rows=True), out)
    return feeds.line_counts(spark, paths)


def warehouse_refresh(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM,
                      warehouse_dir: str | None = None, fail_on_violation: bool = False,
                      load_time: dt.datetime | None = None) -> DataFrame:
    """Merge what has landed in ``folder`` into the warehouse; returns rows
    and checksums of the committed tables and their integrity violations.

    Each newer batch makes a new version; a batch that is already loaded
    changes nothing. ``load_time``, the insert time of new matches, defaults
    to the time of the batch's last call."""
    landed = load_landed(spark, folder)
    warehouse_dir = warehouse_dir or new_run_folder(spark, "warehouse")
    load_time = load_time or warehouse.last_call(landed) or dt.datetime.now(dt.timezone.utc)
    done = warehouse.refresh(spark, landed, warehouse_dir, team_id, load_time,
                             fail_on_violation=fail_on_violation)
    counts = done.violations.groupBy("table_name").agg(F.sum("rows").alias("violations"))
    return (warehouse.table_summary(done.tables)
            .join(counts, "table_name", "left")
            .select("table_name", "rows", "checksum",
                    F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
                    F.lit(done.version).alias("version")))


def refresh_restart_after_failure(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM,
                                  stop_after: str = "dim_player") -> DataFrame:
    """Stop a refresh after staging ``stop_after``, check that nothing was
    committed, resume it, and compare with an uninterrupted refresh."""
    landed = load_landed(spark, folder)
    load_time = dt.datetime(2025, 7, 7, LOAD_HOUR, tzinfo=dt.timezone.utc)
    resumed_dir = new_run_folder(spark, "warehouse-resumed")
    try:
        warehouse.refresh(spark, landed, resumed_dir, team_id, load_time, fail_on_violation=False,
                          stop_after=stop_after)
    except warehouse.RefreshInterrupted:
        pass
    if warehouse.current_version(spark, resumed_dir)[0] != 0:
        raise RuntimeError("a stopped refresh must not commit")
    warehouse.refresh(spark, landed, resumed_dir, team_id, load_time, fail_on_violation=False)
    clean_dir = new_run_folder(spark, "warehouse-clean")
    warehouse.refresh(spark, landed, clean_dir, team_id, load_time, fail_on_violation=False)
    resumed = warehouse.table_summary(warehouse.read_warehouse(spark, resumed_dir))
    clean = warehouse.table_summary(warehouse.read_warehouse(spark, clean_dir)).select(
        "table_name", F.col("rows").alias("clean_rows"), F.col("checksum").alias("clean_checksum"))
    return resumed.join(clean, "table_name").select(
        "table_name", "rows", "checksum",
        ((F.col("rows") == F.col("clean_rows")) & (F.col("checksum") == F.col("clean_checksum")))
        .alias("same_as_uninterrupted"))


# --- streams ---------------------------------------------------------------------------------

def stream_fixture_state(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the fixture feed through the fixture-state job from a fresh
    checkpoint and return the resulting state table."""
    run = new_run_folder(spark, "stream-fixture-state")
    source, pattern = stream_source(spark, folder, "fixture_feed")
    return fixture_state.run_fixture_state(spark, source, f"{run}/state", f"{run}/checkpoint", file_pattern=pattern)


def stream_stat_upsert(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM) -> DataFrame:
    """Stream the statistics feed into the focus team's outfield fact from
    a fresh checkpoint and return the fact table."""
    run = new_run_folder(spark, "stream-stat-upsert")
    source, pattern = stream_source(spark, folder, "player_stat_feed")
    return stat_upsert.run_stat_upsert(spark, load_landed(spark, folder).fixtures, source, f"{run}/fact",
                                       f"{run}/checkpoint", team_id, file_pattern=pattern)


def _stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table as a stream, with the fields that the jobs use."""
    schema = STAT_LINES_READ if name == "player_stat_feed" else read_table(spark, folder, name).schema
    source, pattern = stream_source(spark, folder, name)
    reader = spark.readStream.schema(schema)
    return (reader.option("pathGlobFilter", pattern) if pattern else reader).parquet(source)


def overdue_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts on finished matches without player statistics a week later, from streams of both feeds."""
    run = new_run_folder(spark, "stream-overdue")
    return overdue.run_overdue_statistics(
        _stream(spark, folder, "fixture_feed"), _stream(spark, folder, "player_stat_feed"), f"{run}/alerts", f"{run}/checkpoint")


def stream_warehouse_refresh(spark: SparkSession, folder: str, team_id: int = FOCUS_TEAM) -> DataFrame:
    """Stream all three feeds into the club's seven tables from a fresh
    checkpoint, and list every stored value."""
    api, fixtures, stats = (_stream(spark, folder, name) for name in ("api_responses", "fixture_feed", "player_stat_feed"))
    run = new_run_folder(spark, "stream-warehouse")
    stored = warehouse_stream.stream_warehouse(api, fixtures, stats, f"{run}/warehouse", f"{run}/checkpoint", team_id)
    return warehouse_stream.table_values(stored)


# --- ratings and models -------------------------------------------------------------

def elo_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every team's Elo rating after its last finished match."""
    return ratings.elo_ratings(spark, load_landed(spark, folder).fixtures)


def elo_match_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Both sides' Elo ratings before every rated match, the expected score and the change."""
    return ratings.elo_match_ratings(spark, load_landed(spark, folder).fixtures)


def match_outcome_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out evaluation of a home-win, draw, away-win model on prior ratings and form."""
    return model.match_outcome_model(spark, load_landed(spark, folder).fixtures)


def match_outcome_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Per held-out match: predicted probabilities of home win, draw and away win, and the actual outcome."""
    return model.match_outcome_predictions(spark, load_landed(spark, folder).fixtures)
