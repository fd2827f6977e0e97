"""Leaderboards kept current by changes, and what each week changed on them.

Every player line of the club is valid for some weeks: from the one in which its
response landed to the one in which a correction replaced it. So are squads, and with
them each player's name and position. A line enters a board with its figures when
it becomes valid and leaves with the same figures negated, so a board is a running
sum over the few lines that each week changed, and no week is built from
the whole history. A match counts once however many lines it has, which takes a
count of its own for each match.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.expressions import utc_date
from touchline.operators.flatten import explode_player_lines
from touchline.operators.latest import first_per_key
from touchline.plans.snapshots import fixture_rows, plays_in, squad_members
from touchline.plans.star import STAT_FIELDS, FocusInputs, player_facts_of
from touchline.plans.warehouse import LOAD_WEEK, weekly
from touchline.sources.landed import Landed
from touchline.sources.responses import squad_elements

#: The first week in which something holds, and the first in which it no longer does (NULL: still holds).
VALID = ("since", "until")

OUTFIELD = {"minutes": "minutes_played", "goals": "goals", "assists": "assists", "shots": "shots_total",
            "yellow_cards": "yellow_cards", "red_cards": "red_cards"}
GOALKEEPERS = {"total_saves": "saves", "goals_conceded": "goals_conceded", "clean_sheets": "clean_sheet"}


def _versions(rows: DataFrame, key: str, newest: Column) -> DataFrame:
    """The row of each key with the greatest ``newest`` as of every week, with the weeks in which it is that."""
    last = first_per_key(rows.withColumn("_order", newest), [key, LOAD_WEEK], [F.col("_order").desc()])
    weeks = Window.partitionBy(key).orderBy(LOAD_WEEK)
    best = F.max("_order").over(weeks.rowsBetween(Window.unboundedPreceding, -1))
    # A week may bring only what is older than the row that is already there.
    better = last.withColumn("_best", best).where(F.col("_best").isNull() | (F.col("_order") > F.col("_best")))
    return better.withColumn("until", F.lead(LOAD_WEEK).over(weeks)).withColumnRenamed(LOAD_WEEK, "since").drop("_order", "_best")


def _while_both(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Pairs of rows with equal ``key``, for the weeks in which both are valid."""
    pairs = left.join(right.withColumnsRenamed({"since": "_since", "until": "_until"}), key).withColumns({
        "since": F.greatest("since", "_since"), "until": F.least("until", "_until")}).drop("_since", "_until")
    return pairs.where(F.col("until").isNull() | (F.col("since") < F.col("until")))


def club_lines(landed: Landed, team_id: int) -> DataFrame:
    """The club's player lines of every week's current responses, with the weeks in which they are valid."""
    fixtures = fixture_rows(landed.fixtures, [LOAD_WEEK]).select(
        LOAD_WEEK, "fixture_id", "fetched_at", "request_seq", "position", "home_team_id", "away_team_id")
    ids = fixtures.where(plays_in(team_id)).select("fixture_id").distinct()
    played = _versions(fixtures.join(ids, "fixture_id", "left_semi"), "fixture_id",
                       F.struct("fetched_at", "request_seq", -F.col("position"))).where(plays_in(team_id))
    responses = landed.stats.join(ids, "fixture_id", "left_semi").select(
        LOAD_WEEK, "fixture_id", "fetched_at", "request_seq",
        F.filter("stats", lambda block: block["team"]["id"] == team_id).alias("stats"))
    current = _versions(responses, "fixture_id", F.struct("fetched_at", "request_seq"))
    valid = _while_both(current, played.select("fixture_id", *VALID), "fixture_id")
    return explode_player_lines(valid, keep=VALID, fields=STAT_FIELDS).where(F.col("player_id").isNotNull())


def player_names(api: DataFrame, lines: DataFrame, team_id: int) -> DataFrame:
    """``full_name`` and ``position`` of every player of ``lines`` over the weeks: as the squad
    lists them, or else as in the first of the lines that are then valid.

    A player's own lines and squad entries are compared with each other, a few hundred at most."""
    squads = squad_elements(api, [LOAD_WEEK]).where(F.col("element.team.id") == team_id).select(
        LOAD_WEEK, "request_seq", "position", F.lit(team_id).alias("team_id"), F.col("element.players").alias("players"))
    members = squad_members(_versions(squads, "team_id", F.struct("request_seq", -F.col("position"))), VALID)
    known = members.select(
        "player_id", *VALID, F.struct(F.lit(0).alias("source"), F.lit(0).cast("long").alias("call"), F.lit(0).alias("block"),
                                      F.lit(0).alias("place")).alias("rank"),
        F.struct(F.col("name").alias("full_name"), "position").alias("as")).unionByName(lines.select(
            "player_id", *VALID, F.struct(F.lit(1).alias("source"), F.col("request_seq").alias("call"),
                                          F.col("block_index").alias("block"), F.col("player_index").alias("place")).alias("rank"),
            F.struct(F.col("player_name").alias("full_name"), "position").alias("as")))
    weeks = known.select("player_id", F.explode(F.array(*VALID)).alias("week")).where("week IS NOT NULL").distinct()
    named = known.join(weeks, "player_id").where("since <= week AND (until IS NULL OR week < until)").groupBy(
        "player_id", "week").agg(F.min_by("as", "rank").alias("as"))
    # Weeks in which nothing names a player hold no line of theirs either, so the version before may cover them.
    return named.select("player_id", "as.*", F.col("week").alias("since"),
                        F.lead("week").over(Window.partitionBy("player_id").orderBy("week")).alias("until"))


def weekly_changes(lines: DataFrame, keys: Sequence[str], sums: Mapping[str, str], mean: Mapping[str, str] | None = None) -> DataFrame:
    """What each week changed on the board of ``lines`` by ``keys``.

    ``lines`` have a ``match_id`` and the weeks in which they are valid. The board has
    ``matches_played``, the ``sums`` (NULL where all values are) and the ``mean`` to two places.
    One row per week and key whose board row is ``new``, ``gone`` or ``changed``."""
    mean = dict(mean or {})
    measures = {**sums, **mean}
    events = lines.select(*keys, "match_id", *{*measures.values()}, F.inline(F.array(
        F.struct(F.col("since").alias("week"), F.lit(1).alias("sign")),
        F.struct(F.col("until").alias("week"), F.lit(-1).alias("sign"))))).where("week IS NOT NULL")
    amounts = [F.sum("sign").alias("lines")]
    for name, source in measures.items():
        value = F.col(source) if name in mean else F.col(source).cast("bigint")
        amounts += [F.sum(value * F.col("sign")).alias(f"{name}_sum"), F.sum(F.when(value.isNotNull(), F.col("sign"))).alias(f"{name}_count")]
    by_match = events.groupBy(*keys, "match_id", "week").agg(*amounts)
    held = F.sum("lines").over(Window.partitionBy(*keys, "match_id").orderBy("week"))
    counted = by_match.withColumn("matches", (held > 0).cast("int") - (held - F.col("lines") > 0).cast("int"))
    parts = [c for c in counted.columns if c not in (*keys, "match_id", "week")]
    by_week = counted.groupBy(*keys, "week").agg(*(F.sum(c).alias(c) for c in parts))
    # At most one row per week and key from here on.
    weeks = Window.partitionBy(*keys).orderBy("week")
    totals = by_week.select(*keys, "week", *(F.sum(c).over(weeks).alias(c) for c in parts))
    board = [F.col("matches").cast("bigint").alias("matches_played")]
    board += [F.when(F.col(f"{name}_count") > 0, F.col(f"{name}_sum")).cast("bigint").alias(name) for name in sums]
    board += [F.round(F.try_divide(F.col(f"{name}_sum").cast("decimal(13,1)"), F.col(f"{name}_count")), 2).cast("decimal(5,2)").alias(name)
              for name in mean]
    rows = totals.select(*keys, "week", F.when(F.col("lines") > 0, F.struct(*board)).alias("now")).withColumn(
        "before", F.lag("now").over(weeks))
    change = F.when(F.col("before").isNull(), "new").when(F.col("now").isNull(), "gone").otherwise("changed")
    return rows.where(~F.col("now").eqNullSafe(F.col("before"))).select(
        utc_date("week").alias("week_start"), *keys, change.alias("change"), "now.*")


def current_board(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The board after all ``changes``."""
    last = first_per_key(changes, keys, [F.col("week_start").desc()])
    return last.where("change <> 'gone'").drop("week_start", "change")


def board_changes(landed: Landed, team_id: int, write: Callable[[DataFrame, str], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Weekly changes of the club's outfield and goalkeeper boards. ``write`` stores
    a table that several steps read, under a name, and gives it back."""
    by_week = weekly(landed)
    lines = write(club_lines(by_week, team_id), "lines")
    names = write(player_names(by_week.api, lines, team_id), "names")
    inputs = FocusInputs(None, by_week.fixtures, by_week.stats, team_id, VALID)
    vars(inputs).update(lines=lines)
    outfield, keepers = (_while_both(facts, names, "player_id") for facts in player_facts_of(inputs))
    return (weekly_changes(outfield, ["full_name", "position"], OUTFIELD, {"avg_rating": "rating"}),
            weekly_changes(keepers, ["full_name"], GOALKEEPERS))
