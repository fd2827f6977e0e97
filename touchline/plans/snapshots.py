"""Current state of fixtures and statistics, and the extract selections.

A fixture is fetched many times; its current snapshot is the row with the
greatest fetched_at, then request_seq, then the lowest position. A match's
current statistics response is the one with the greatest fetched_at, then
request_seq. Every function takes an optional ``by`` list of grouping
columns so that the same logic runs per load batch (for example per UTC
week) in one job instead of one job per batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.expressions import match_date, outcome, utc_date_of_epoch
from touchline.operators.flatten import explode_player_lines, unpivot_sides
from touchline.operators.latest import first_per_key, number_within, top_per_key
from touchline.sources.responses import squad_elements, team_elements



def snapshot_order() -> list[F.Column]:
    """Newest snapshot first: greatest fetched_at, request_seq, lowest position."""
    return [F.col("fetched_at").desc(), F.col("request_seq").desc(), F.col("position").asc()]


def response_order() -> list[F.Column]:
    """Newest statistics response first: greatest fetched_at, then request_seq."""
    return [F.col("fetched_at").desc(), F.col("request_seq").desc()]


def fixture_rows(feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The fixture feed with its nested fields flattened to named columns."""
    return feed.select(
        *keep,
        F.col("fixture.id").alias("fixture_id"), "request_seq", "position", "fetched_at",
        F.col("fixture.date").alias("kickoff_text"),
        F.col("fixture.timestamp").alias("kickoff_epoch"),
        F.col("fixture.status.short").alias("status"),
        F.col("fixture.referee").alias("referee"),
        F.col("fixture.venue.id").alias("venue_id"),
        F.col("fixture.venue.name").alias("venue_name"),
        F.col("fixture.venue.city").alias("venue_city"),
        F.col("league.id").alias("league_id"),
        F.col("league.name").alias("league_name"),
        F.col("league.season").alias("season"),
        F.col("league.round").alias("round"),
        F.col("teams.home.id").alias("home_team_id"),
        F.col("teams.home.name").alias("home_team_name"),
        F.col("teams.home.logo").alias("home_team_logo"),
        F.col("teams.away.id").alias("away_team_id"),
        F.col("teams.away.name").alias("away_team_name"),
        F.col("teams.away.logo").alias("away_team_logo"),
        F.col("goals.home").alias("home_goals"),
        F.col("goals.away").alias("away_goals"))


def plays_in(team_id: int) -> F.Column:
    return (F.col("home_team_id") == team_id) | (F.col("away_team_id") == team_id)


def current_snapshots(feed: DataFrame, by: Sequence[str] = (), team_id: int | None = None) -> DataFrame:
    """Current snapshot of every fixture (within each ``by`` group).

    With ``team_id``, only fixtures whose current snapshot has that team on
    a side. Fixtures the team never appears in are removed before the
    shuffle: a semi join on the ids the team appears under, which adaptive
    execution broadcasts when that id set turns out small.
    """
    rows = fixture_rows(feed, by)
    keys = [*by, "fixture_id"]
    if team_id is not None:
        ids = rows.where(plays_in(team_id)).select(*keys).distinct()
        rows = rows.join(ids, keys, "left_semi")
    current = first_per_key(rows, keys, snapshot_order())
    if team_id is not None:
        current = current.where(plays_in(team_id))
    return current


def current_fixtures(feed: DataFrame) -> DataFrame:
    return current_snapshots(feed).select(
        "fixture_id", "request_seq", F.col("position").cast("int"), "kickoff_text", "status",
        "league_id", "league_name", "season", "round", "home_team_id", "home_team_name",
        "away_team_id", "away_team_name", "home_goals", "away_goals", "venue_id", "referee")


def focus_fixtures(feed: DataFrame, team_id: int, league_id: int, season: int) -> DataFrame:
    """Current fixtures of one team in one league and season, numbered in
    feed order (request_seq, position) from 1."""
    cur = (current_snapshots(feed, team_id=team_id)
           .where((F.col("league_id") == league_id) & (F.col("season") == season)))
    # One team's fixtures in one competition and season: a bounded set, numbered in one task.
    numbered = number_within(cur.withColumn("_all", F.lit(0)), ["_all"],
                             [F.col("request_seq"), F.col("position")], "ordinal")
    return numbered.select("fixture_id", "kickoff_text", "status", "round", "home_team_id",
                           "away_team_id", "home_goals", "away_goals",
                           F.col("ordinal").cast("int"))


def team_match_rows(feed: DataFrame) -> DataFrame:
    """Two rows per current fixture, one per side, with that side's goals
    and result (status ignored)."""
    cur = current_snapshots(feed)
    rows = unpivot_sides(cur, ["fixture_id", "league_id", "season", "kickoff_text",
                               "kickoff_epoch", "status"])
    return rows.withColumn("result", outcome("goals_for", "goals_against"))


def finished_team_rows(feed: DataFrame, by: Sequence[str] = (), team_id: int | None = None) -> DataFrame:
    """Both sides of every current fixture whose status is exactly FT."""
    cur = current_snapshots(feed, by, team_id).where(F.col("status") == "FT")
    return unpivot_sides(cur, [*by, "fixture_id", "league_id", "season", "kickoff_text",
                               "request_seq", "position"])


def latest_finished_matches(feed: DataFrame, n: int = 10) -> DataFrame:
    """For every team, league and season, its ``n`` most recent FT matches by
    kick-off text (descending, no time-zone conversion), ties by feed order."""
    rows = finished_team_rows(feed)
    top = top_per_key(rows, ["team_id", "league_id", "season"],
                      [F.col("kickoff_text").desc(), F.col("request_seq"), F.col("position")], n)
    return top.select("team_id", "league_id", "season", "fixture_id", "kickoff_text",
                      F.col("rank").cast("int"))


def focus_latest_finished(feed: DataFrame, team_id: int, league_id: int, season: int,
                          n: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """The ``n`` latest FT matches of one team in one league and season."""
    rows = (finished_team_rows(feed, by, team_id)
            .where((F.col("team_id") == team_id) & (F.col("league_id") == league_id)
                   & (F.col("season") == season)))
    return top_per_key(rows, list(by) or ["team_id"],
                       [F.col("kickoff_text").desc(), F.col("request_seq"), F.col("position")], n)


def current_responses(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The current statistics row of every fixture (copies collapse)."""
    return first_per_key(stats, [*by, "fixture_id"], response_order())


def focus_match_stats_extract(feed: DataFrame, stats: DataFrame, team_id: int, league_id: int,
                              season: int, n: int = 10) -> DataFrame:
    """Statistics responses of a team's ``n`` latest finished league matches.

    The limit is applied before the statistics lookup, so only ``n``
    fixture ids meet the statistics table."""
    chosen = focus_latest_finished(feed, team_id, league_id, season, n).select("fixture_id")
    picked = current_responses(stats.join(chosen, "fixture_id", "left_semi"))
    return picked.select(
        "fixture_id", "request_seq", "fetched_at",
        F.size("stats").cast("int").alias("n_teams"),
        F.coalesce(F.aggregate("stats", F.lit(0), lambda acc, b: acc + F.coalesce(F.size(b["players"]), F.lit(0))),
                   F.lit(0)).cast("int").alias("n_players"))


def of_current_response(rows: DataFrame, stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Those of ``rows``, taken from the responses in ``stats``, that belong to
    their fixture's current response. Only the call of that response is looked
    up, in memory, so the rows stream past and are never sorted."""
    keys = [*by, "fixture_id"]
    call = F.struct("fetched_at", "request_seq")
    newest = stats.groupBy(*keys).agg(F.max(call).alias("_newest"))
    # Not "==", which would make the call a join key and spread a fixture's rows over partitions.
    return rows.join(newest.hint("shuffle_hash"), keys).where(call >= F.col("_newest")).drop("_newest")


def landed_stat_lines(stats: DataFrame, by: Sequence[str] = (), fixture_ids: DataFrame | None = None,
                      fields: Sequence[str] | None = None, team_id: int | None = None) -> DataFrame:
    """As ``stat_lines``, but a response that landed twice gives its lines twice."""
    lines = explode_player_lines(stats, keep=by, fields=fields)
    if team_id is not None:
        lines = lines.where(F.col("team_id") == team_id)
    if fixture_ids is not None:
        lines = lines.join(fixture_ids, [*by, "fixture_id"], "left_semi")
    return of_current_response(lines, stats, by)


def stat_lines(stats: DataFrame, by: Sequence[str] = (), fixture_ids: DataFrame | None = None,
               fields: Sequence[str] | None = None, team_id: int | None = None) -> DataFrame:
    """Player lines of every fixture's current statistics response.

    Lines are flattened first and the current response is chosen over the
    narrow lines, so the wide nested rows never cross a shuffle. Empty
    responses still take part in the choice, so a later empty response
    means the fixture has no current lines. Landed copies of a response
    are collapsed. ``team_id`` restricts the lines to one team where the
    responses are read, and ``fixture_ids`` (with ``by`` columns) to some fixtures.
    """
    return landed_stat_lines(stats, by, fixture_ids, fields, team_id).dropDuplicates(
        [*by, "fixture_id", "request_seq", "block_index", "player_index"])


def flatten_player_lines(stats: DataFrame) -> DataFrame:
    """Every listed player of every statistics response, landed copies once.

    A response that landed twice has the same call number both times, so
    copies are dropped among the narrow lines, by their place in the call."""
    lines = explode_player_lines(stats, fields=[
        "position", "minutes", "rating", "goals", "assists", "saves", "conceded", "yellow", "red"])
    # Dealt out first, so that lines are not sorted before the shuffle as well.
    lines = lines.repartition("request_seq").dropDuplicates(["request_seq", "block_index", "player_index"])
    return lines.select(
        "request_seq", F.col("block_index").cast("int"), F.col("player_index").cast("int"),
        "fixture_id", "team_id", "player_id", "player_name", "has_stats", "position",
        "minutes", "rating", "goals", "assists", "saves", "conceded", "yellow", "red")


def latest_team_profiles(api: DataFrame, by: Sequence[str] = (), team_id: int | None = None) -> DataFrame:
    """Per team id, the element of its latest successful teams call (first
    position within it)."""
    els = team_elements(api, by).select(*by, "request_seq", "position",
                                    F.col("element.team").alias("team"),
                                    F.col("element.venue").alias("venue"))
    els = els.withColumn("team_id", F.col("team.id")).where(F.col("team_id").isNotNull())
    if team_id is not None:
        els = els.where(F.col("team_id") == team_id)
    return first_per_key(els, [*by, "team_id"], [F.col("request_seq").desc(), F.col("position")])


def team_profiles(api: DataFrame) -> DataFrame:
    prof = latest_team_profiles(api)
    valid = F.col("venue.id").isNotNull() & (F.col("venue.id") != 0)
    return prof.select(
        "team_id", F.col("team.name").alias("team_name"), F.col("team.founded").alias("founded"),
        F.col("team.logo").alias("logo"),
        F.when(valid, F.col("venue.id")).alias("venue_id"),
        F.when(valid, F.col("venue.name")).alias("venue_name"),
        F.when(valid, F.col("venue.city")).alias("city"),
        F.when(valid, F.col("venue.capacity")).alias("capacity"))


def squad_players(api: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every player entry of every successful squad element."""
    els = squad_elements(api, keep).select(*keep, "request_seq", "position",
                                     F.col("element.team.id").alias("team_id"),
                                     F.col("element.players").alias("players"))
    return els.select(*keep, "request_seq", F.col("position").alias("element_position"), "team_id",
                      F.posexplode("players").alias("list_position", "p"))


def current_squads(api: DataFrame, by: Sequence[str] = (), team_id: int | None = None) -> DataFrame:
    """Roster of every team from its latest squad call returning it.

    The latest call is chosen per team over the small element rows, and
    only then are its players exploded; a player listed twice keeps its
    first entry."""
    els = squad_elements(api, by).select(*by, "request_seq", "position",
                                     F.col("element.team.id").alias("team_id"),
                                     F.col("element.players").alias("players"))
    els = els.where(F.col("team_id").isNotNull())
    if team_id is not None:
        els = els.where(F.col("team_id") == team_id)
    latest = first_per_key(els, [*by, "team_id"], [F.col("request_seq").desc(), F.col("position")])
    return squad_members(latest, by)


def squad_members(elements: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The players that squad elements (one per team) list, each once."""
    players = elements.select(*by, "team_id", "request_seq",
                            F.posexplode("players").alias("list_position", "p"))
    players = players.select(
        *by, "team_id", "request_seq", F.col("p.id").alias("player_id"), F.col("p.name").alias("name"),
        F.col("p.position").alias("position"), F.col("p.number").alias("number"),
        F.col("p.age").alias("age"), F.col("list_position").cast("int"))
    players = players.where(F.col("player_id").isNotNull())
    return first_per_key(players, [*by, "team_id", "player_id"], [F.col("list_position")])


def squad_rosters(api: DataFrame) -> DataFrame:
    return current_squads(api).select("team_id", "player_id", "name", "position", "number", "age",
                                      "list_position")


def kickoff_date_shift(feed: DataFrame) -> DataFrame:
    """Current fixtures whose local match date differs from the UTC date of kick-off."""
    cur = current_snapshots(feed)
    shifted = cur.select(
        "fixture_id", "kickoff_text", match_date("kickoff_text").alias("local_date"),
        utc_date_of_epoch("kickoff_epoch").alias("utc_date"))
    return shifted.where(F.col("local_date") != F.col("utc_date"))
