"""Data-quality reports over the landed feeds: snapshot histories, late
corrections, landed copies, squad anomalies and position disagreements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.expressions import FINAL_STATUSES, FINISHED_STATUSES, SQUAD_POSITION_CODES, position_code
from touchline.operators.dedup import exact_distinct_count
from touchline.operators.latest import first_per_key
from touchline.plans.snapshots import (
    current_responses, current_snapshots, fixture_rows, flatten_player_lines, squad_players)
from touchline.sources.responses import squad_elements


def _feed_order() -> F.Column:
    return F.struct("fetched_at", "request_seq", "position")


def fixture_snapshot_history(feed: DataFrame) -> DataFrame:
    """Per fixture: distinct snapshots, first and last fetch and status, and
    whether two final rows carry different scores."""
    rows = fixture_rows(feed).select("fixture_id", "request_seq", "position", "fetched_at", "status",
                                     "home_goals", "away_goals")
    # Clustering by fixture once serves both the copy removal and the
    # per-fixture aggregate, so the rows cross one shuffle.
    unique = rows.repartition("fixture_id").dropDuplicates(["fixture_id", "request_seq", "position"])
    final_score = F.when(F.col("status").isin(*FINAL_STATUSES) & F.col("home_goals").isNotNull()
                         & F.col("away_goals").isNotNull(), F.struct("home_goals", "away_goals"))
    return unique.groupBy("fixture_id").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
        F.min_by("status", _feed_order()).alias("first_status"),
        F.max_by("status", _feed_order()).alias("last_status"),
        F.coalesce(F.min(final_score) != F.max(final_score), F.lit(False)).alias("score_changed"))


def late_corrections(feed: DataFrame) -> DataFrame:
    """Fixtures whose status or score changed after they were first
    reported finished, with the first final row and the last differing row."""
    rows = fixture_rows(feed).select("fixture_id", "request_seq", "position", "fetched_at", "status",
                                     "home_goals", "away_goals")
    state = F.struct("fetched_at", "request_seq", "position", "status", "home_goals", "away_goals")
    first_final = (rows.where(F.col("status").isin(*FINISHED_STATUSES))
                   .groupBy("fixture_id").agg(F.min_by(state, _feed_order()).alias("first")))
    later = rows.join(first_final, "fixture_id").where(
        (_feed_order() > F.struct(F.col("first.fetched_at"), F.col("first.request_seq"),
                                  F.col("first.position")))
        & ~(F.col("status").eqNullSafe(F.col("first.status"))
            & F.col("home_goals").eqNullSafe(F.col("first.home_goals"))
            & F.col("away_goals").eqNullSafe(F.col("first.away_goals"))))
    last = later.groupBy("fixture_id").agg(F.max_by(state, _feed_order()).alias("last"),
                                           F.first("first").alias("first"))
    return last.select(
        "fixture_id", F.col("first.fetched_at").alias("first_final_at"),
        F.col("last.fetched_at").alias("corrected_at"),
        F.col("first.status").alias("old_status"), F.col("last.status").alias("new_status"),
        F.col("first.home_goals").alias("old_home"), F.col("first.away_goals").alias("old_away"),
        F.col("last.home_goals").alias("new_home"), F.col("last.away_goals").alias("new_away"))


def duplicate_landings(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [exact_distinct_count(df).select(F.lit(name).alias("table_name"), "rows", "distinct_rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("extra", F.col("rows") - F.col("distinct_rows"))


def namesake_players(api: DataFrame) -> DataFrame:
    players = squad_players(api).select(
        F.regexp_replace(F.col("p.name"), r"^\s+|\s+$", "").alias("name"), F.col("p.id").alias("player_id"))
    return (players.where(F.col("name").isNotNull())
            .groupBy("name").agg(F.count_distinct("player_id").alias("player_ids"))
            .where(F.col("player_ids") >= 2))


def player_transfers(api: DataFrame) -> DataFrame:
    players = squad_players(api).select(
        F.col("p.id").alias("player_id"), "team_id",
        F.struct("request_seq", "element_position", "list_position").alias("_order"))
    players = players.where(F.col("player_id").isNotNull() & F.col("team_id").isNotNull())
    return (players.groupBy("player_id").agg(
                F.count_distinct("team_id").alias("teams"),
                F.min_by("team_id", "_order").alias("first_team"),
                F.max_by("team_id", "_order").alias("last_team"))
            .where(F.col("teams") >= 2))


def squad_positions(api: DataFrame) -> DataFrame:
    """Per player, the position of its entry in the latest squad listing it."""
    players = squad_players(api).select(
        F.col("p.id").alias("player_id"), F.col("p.position").alias("squad_position"),
        "request_seq", "element_position", "list_position").where(F.col("player_id").isNotNull())
    latest = first_per_key(players, ["player_id"], [F.col("request_seq").desc(),
                                                     F.col("element_position"), F.col("list_position")])
    pairs = [F.lit(x) for kv in SQUAD_POSITION_CODES.items() for x in kv]
    return latest.select("player_id", "squad_position",
                         F.try_element_at(F.create_map(*pairs), F.col("squad_position")).alias("code"))


def position_mismatch(api: DataFrame, stats: DataFrame) -> DataFrame:
    lines = flatten_player_lines(stats).where(F.col("has_stats")).select(
        "request_seq", "block_index", "player_index", "player_id",
        F.col("position").alias("line_position"))
    joined = lines.join(squad_positions(api).where(F.col("code").isNotNull()), "player_id")
    code = position_code("line_position")
    return joined.where(code.isNotNull() & (code != F.col("code"))).select(
        "request_seq", "block_index", "player_index", "player_id", "line_position", "squad_position")


def squad_churn(api: DataFrame) -> DataFrame:
    """Per team and successful squad call, how the roster changed since the
    team's previous squad call: players added and removed.

    The window runs over a team's squad calls, which are few per team
    (bounded by how often squads are fetched), and each roster is an array
    of at most a squad's size."""
    els = squad_elements(api).select(
        "request_seq", "position", F.col("element.team.id").alias("team_id"),
        F.array_sort(F.array_distinct(F.filter(F.col("element.players.id"), lambda i: i.isNotNull())))
        .alias("ids")).where(F.col("team_id").isNotNull())
    calls = first_per_key(els, ["team_id", "request_seq"], [F.col("position")])
    w = Window.partitionBy("team_id").orderBy("request_seq")
    prev = F.lag("ids").over(w)
    return calls.select(
        "team_id", "request_seq", F.lag("request_seq").over(w).alias("previous_request_seq"),
        F.size("ids").alias("players"),
        F.when(prev.isNotNull(), F.size(F.array_except("ids", prev))).alias("added"),
        F.when(prev.isNotNull(), F.size(F.array_except(prev, "ids"))).alias("removed"))


def stats_fetch_backlog(feed: DataFrame, stats: DataFrame) -> DataFrame:
    """Finished fixtures to fetch statistics for, with the first reason that
    applies: none were fetched, a side has no players in them, or they are
    older than the final score."""
    finished = current_snapshots(feed).where((F.col("status") == "FT") & F.col("fixture_id").isNotNull())
    final = fixture_rows(feed).where(F.col("status") == "FT").groupBy(
        F.col("fixture_id").alias("of"), F.col("home_goals").alias("h"), F.col("away_goals").alias("a")).agg(
        F.min("fetched_at").alias("final_since"))
    listed = F.transform(F.filter("stats", lambda block: F.size(block["players"]) > 0), lambda block: block["team"]["id"])
    fetched = current_responses(stats.select("fixture_id", "request_seq", "fetched_at", listed.alias("listed"))).select(
        "fixture_id", F.col("fetched_at").alias("stats_fetched_at"), "listed", F.lit(True).alias("has_stats"))
    judged = finished.join(final, (F.col("fixture_id") == F.col("of")) & F.col("home_goals").eqNullSafe(F.col("h"))
                           & F.col("away_goals").eqNullSafe(F.col("a"))).join(fetched, "fixture_id", "left")
    both = F.array_contains("listed", F.col("home_team_id")) & F.array_contains("listed", F.col("away_team_id"))
    reason = (F.when(F.col("has_stats").isNull(), "missing").when(~F.coalesce(both, F.lit(False)), "incomplete")
              .when(F.col("stats_fetched_at") < F.col("final_since"), "outdated"))
    return judged.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "fixture_id", "league_id", "season", "kickoff_text", "reason", "stats_fetched_at")
