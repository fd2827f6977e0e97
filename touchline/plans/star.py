"""Build the star schema of one focus team from the landed feeds.

Four dimensions (team, venue, player, date) and three facts (match,
outfield player lines, goalkeeper lines). Where two sources describe the
same key, the preferred source wins and then the first appearance in feed
order, whole row: the union carries a priority and the feed ordinals, and
one ranked pick per key resolves it.

Every builder accepts ``by`` grouping columns, present on all input
frames, to build many load batches at once (see ``plans.warehouse``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.expressions import (
    DEFAULT_LEAGUE_NAME, clean_sheet, date_key, is_goalkeeper, match_date, matchweek, outcome,
    side_goals, weekday_name, zero_if_null)
from touchline.operators.latest import first_per_key
from touchline.plans.snapshots import current_snapshots, current_squads, latest_team_profiles, stat_lines
from touchline.schemas import DIM_PLAYER
from touchline.sources.files import complete_attempt, new_attempt

def first_appearance() -> list[F.Column]:
    """Preferred source first, then feed order: call, position, side."""
    return [F.col("_priority"), F.col("_seq"), F.col("_pos"), F.col("_side")]


def _ordinals(priority: int, seq="request_seq", pos="position", side=None):
    side = F.lit(0) if side is None else side
    return [F.lit(priority).alias("_priority"), F.col(seq).cast("long").alias("_seq")
            if isinstance(seq, str) else seq.alias("_seq"),
            F.col(pos).cast("long").alias("_pos") if isinstance(pos, str) else pos.alias("_pos"),
            side.alias("_side")]


def _fixture_sides(cur: DataFrame, by: Sequence[str]) -> DataFrame:
    """Both teams of each fixture row, home first, with name and logo."""
    sides = F.array(
        F.struct(F.lit(0).alias("_side"), F.col("home_team_id").alias("team_id"),
                 F.col("home_team_name").alias("team_name"), F.col("home_team_logo").alias("logo_url")),
        F.struct(F.lit(1).alias("_side"), F.col("away_team_id").alias("team_id"),
                 F.col("away_team_name").alias("team_name"), F.col("away_team_logo").alias("logo_url")))
    return cur.select(*by, "request_seq", "position", F.inline(sides))


class FocusInputs:
    """The landed tables of one focus team, with the pieces several star
    tables share (current snapshots of the team's fixtures, the team's
    current statistics lines, its latest profile and squad) built once."""

    def __init__(self, api: DataFrame | None, feed: DataFrame, stats: DataFrame | None, team_id: int | F.Column,
                 by: Sequence[str] = (), fixture_ids: DataFrame | None = None):
        self.api, self.feed, self.stats, self.team_id, self.by = api, feed, stats, team_id, list(by)
        self._fixture_ids = fixture_ids

    @cached_property
    def snapshots(self) -> DataFrame:
        return current_snapshots(self.feed, self.by, self.team_id)

    @cached_property
    def fixture_ids(self) -> DataFrame:
        if self._fixture_ids is not None:
            return self._fixture_ids
        return self.snapshots.select(*self.by, "fixture_id")

    @cached_property
    def lines(self) -> DataFrame:
        """The team's lines from the current statistics of its fixtures."""
        return stat_lines(self.stats, self.by, fixture_ids=self.fixture_ids, fields=STAT_FIELDS, team_id=self.team_id)

    @cached_property
    def profile(self) -> DataFrame:
        return latest_team_profiles(self.api, self.by, self.team_id)

    @cached_property
    def squad(self) -> DataFrame:
        return current_squads(self.api, self.by, self.team_id)

    SHARED = ("snapshots", "lines", "profile", "squad")

    def materialize(self, spark: SparkSession, folder: str) -> FocusInputs:
        """Write the shared pieces under ``folder`` once and read them back,
        so the tables built from them do not recompute them; pieces already
        written by an earlier, stopped run are reused."""
        for name in self.SHARED:
            base = os.path.join(folder, name)
            path = complete_attempt(spark, base)
            if path is None:
                path = new_attempt(base)
                getattr(self, name).write.parquet(path)
            self.__dict__[name] = spark.read.parquet(path)
        return self


class ClubInputs(FocusInputs):
    """The same pieces for every club at once, told apart by ``club_id``. A
    fixture belongs to both of its teams, each with its own view of it."""

    def __init__(self, api: DataFrame, feed: DataFrame, stats: DataFrame):
        super().__init__(api, feed, stats, F.col("club_id"), by=["club_id"])

    @cached_property
    def snapshots(self) -> DataFrame:
        clubs = F.array_distinct(F.array("home_team_id", "away_team_id"))
        return current_snapshots(self.feed).select("*", F.explode(clubs).alias("club_id")).where(F.col("club_id").isNotNull())

    @cached_property
    def lines(self) -> DataFrame:
        lines = stat_lines(self.stats, fields=STAT_FIELDS).withColumn("club_id", F.col("team_id"))
        return lines.join(self.fixture_ids, ["club_id", "fixture_id"], "left_semi")

    def _of_clubs(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("club_id", F.col("team_id")).join(self.snapshots.select("club_id").distinct(), "club_id", "left_semi")

    @cached_property
    def profile(self) -> DataFrame:
        return self._of_clubs(latest_team_profiles(self.api))

    @cached_property
    def squad(self) -> DataFrame:
        return self._of_clubs(current_squads(self.api))


def dim_team_of(src: FocusInputs, league: str = DEFAULT_LEAGUE_NAME) -> DataFrame:
    by = src.by
    profile = src.profile.select(
        *by, "team_id", F.col("team.name").alias("team_name"), F.col("team.logo").alias("logo_url"),
        F.col("team.founded").alias("founded_year"), *_ordinals(0, F.lit(0).cast("long"),
                                                                   F.lit(0).cast("long")))
    sides = _fixture_sides(src.snapshots, by)
    fixtures = sides.where(F.col("team_id").isNotNull()).select(
        *by, "team_id", "team_name", "logo_url", F.lit(None).cast("int").alias("founded_year"),
        *_ordinals(1, side=F.col("_side")))
    picked = first_per_key(profile.unionByName(fixtures), [*by, "team_id"], first_appearance())
    return picked.select(*by, "team_id", "team_name", F.lit(league).alias("league"),
                         "founded_year", "logo_url")


def dim_venue_of(src: FocusInputs) -> DataFrame:
    by = src.by
    valid = F.col("venue_id").isNotNull() & (F.col("venue_id") != 0)
    profile = src.profile.select(
        *by, F.col("venue.id").alias("venue_id"), F.col("venue.name").alias("venue_name"),
        F.col("venue.city").alias("city"), F.col("venue.capacity").alias("capacity"),
        *_ordinals(0, F.lit(0).cast("long"), F.lit(0).cast("long"))).where(valid)
    fixtures = src.snapshots.select(
        *by, "venue_id", "venue_name", F.col("venue_city").alias("city"),
        F.lit(None).cast("int").alias("capacity"), *_ordinals(1)).where(valid)
    picked = first_per_key(profile.unionByName(fixtures), [*by, "venue_id"], first_appearance())
    return picked.select(*by, "venue_id", "venue_name", "city", "capacity")


def dim_player_of(src: FocusInputs) -> DataFrame:
    by = src.by
    squad = src.squad.select(*by, "player_id", "team_id", F.col("name").alias("full_name"), "position")
    lines = src.lines.where(F.col("player_id").isNotNull())
    extra = lines.join(squad.select(*by, "player_id"), [*by, "player_id"], "left_anti")
    extra = first_per_key(extra, [*by, "player_id"],
                          [F.col("request_seq"), F.col("block_index"), F.col("player_index")])
    extra = extra.select(*by, "player_id", "team_id", F.col("player_name").alias("full_name"), "position")
    bio = [F.lit(None).cast(f.dataType).alias(f.name) for f in DIM_PLAYER.fields
           if f.name in ("nationality", "birth_date", "height_cm", "weight_kg")]
    return squad.unionByName(extra).select(*by, "player_id", "team_id", "full_name", "position", *bio)


def dim_date_of(src: FocusInputs) -> DataFrame:
    by = src.by
    cur = src.snapshots.withColumn("full_date", match_date("kickoff_text"))
    first = first_per_key(cur, [*by, "full_date"], [F.col("request_seq"), F.col("position")])
    return first.select(
        *by, date_key("full_date").alias("date_id"), "full_date",
        F.col("season").cast("string").alias("season"), matchweek("round").alias("matchweek"),
        weekday_name("full_date").alias("day_of_week"),
        F.month("full_date").cast("int").alias("month"), F.year("full_date").cast("int").alias("year"))


def fact_match_of(src: FocusInputs) -> DataFrame:
    goals_for, goals_against = side_goals(F.col("home_team_id") == src.team_id, "home_goals", "away_goals")
    return src.snapshots.select(
        *src.by, F.col("fixture_id").alias("match_id"), match_date("kickoff_text").alias("full_date"),
        "venue_id", "home_team_id", "away_team_id", F.col("league_name").alias("competition"),
        "home_goals", "away_goals", outcome(goals_for, goals_against).alias("result"),
        F.lit(None).cast("decimal(5,2)").alias("possession_pct"), "status")


STAT_FIELDS = ["position", "minutes", "rating", "goals", "assists", "saves", "conceded",
               "shots_total", "shots_on", "passes_total", "passes_accuracy", "tackles",
               "yellow", "red"]


def _first_line_per_player(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    return first_per_key(lines, [*by, "fixture_id", "player_id"],
                         [F.col("block_index"), F.col("player_index")])


def player_facts_of(src: FocusInputs) -> tuple[DataFrame, DataFrame]:
    """Outfield and goalkeeper facts from one pass over the focus lines."""
    by = src.by
    lines = src.lines.where(F.col("has_stats") & F.col("player_id").isNotNull())
    keeper = is_goalkeeper("position")
    outfield = _first_line_per_player(lines.where(~keeper), by).select(
        *by, F.col("fixture_id").alias("match_id"), "player_id", "team_id",
        F.col("minutes").alias("minutes_played"),
        zero_if_null("goals").alias("goals"), zero_if_null("assists").alias("assists"),
        zero_if_null("shots_total").alias("shots_total"),
        zero_if_null("shots_on").alias("shots_on_target"),
        zero_if_null("passes_total").alias("passes_total"),
        F.col("passes_accuracy").try_cast("decimal(5,2)").alias("passes_accuracy"),
        zero_if_null("tackles").alias("tackles"),
        zero_if_null("yellow").alias("yellow_cards"), zero_if_null("red").alias("red_cards"),
        F.col("rating").try_cast("decimal(3,1)").alias("rating"))
    goalkeepers = _first_line_per_player(lines.where(keeper), by).select(
        *by, F.col("fixture_id").alias("match_id"), "player_id",
        F.col("minutes").alias("minutes_played"), "saves",
        F.col("conceded").alias("goals_conceded"),
        clean_sheet("conceded", "minutes").alias("clean_sheet"))
    return outfield, goalkeepers


# --- the builders on landed tables ---------------------------------------------------

def build_dim_team(api: DataFrame, feed: DataFrame, team_id: int, by: Sequence[str] = (),
                   league: str = DEFAULT_LEAGUE_NAME) -> DataFrame:
    """Team dimension: the focus team's latest profile, then every team of
    its current fixtures in feed order, home before away."""
    return dim_team_of(FocusInputs(api, feed, None, team_id, by), league)


def build_dim_venue(api: DataFrame, feed: DataFrame, team_id: int, by: Sequence[str] = ()) -> DataFrame:
    """Venue dimension: the focus team's home ground from its latest
    profile, then the venues of its current fixtures in feed order."""
    return dim_venue_of(FocusInputs(api, feed, None, team_id, by))


def focus_fixture_ids(feed: DataFrame, team_id: int, by: Sequence[str] = ()) -> DataFrame:
    return FocusInputs(None, feed, None, team_id, by).fixture_ids


def build_dim_player(api: DataFrame, feed: DataFrame, stats: DataFrame, team_id: int,
                     by: Sequence[str] = ()) -> DataFrame:
    """Player dimension: the focus squad, plus the team's players seen only
    in match statistics (first line by feed order wins)."""
    return dim_player_of(FocusInputs(api, feed, stats, team_id, by))


def build_dim_date(feed: DataFrame, team_id: int, by: Sequence[str] = ()) -> DataFrame:
    """Date dimension: one row per match date of the focus team; season and
    matchweek come from the first fixture of that date in feed order."""
    return dim_date_of(FocusInputs(None, feed, None, team_id, by))


def build_fact_match(feed: DataFrame, team_id: int, by: Sequence[str] = ()) -> DataFrame:
    """Match fact: every current fixture of the focus team, played or not,
    with the result from the focus team's view whatever the status."""
    return fact_match_of(FocusInputs(None, feed, None, team_id, by))


def build_player_facts(feed: DataFrame, stats: DataFrame, team_id: int, by: Sequence[str] = (),
                       fixture_ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Outfield and goalkeeper facts (``fixture_ids`` when already known)."""
    return player_facts_of(FocusInputs(None, feed, stats, team_id, by, fixture_ids))


def build_fact_player_stat(feed: DataFrame, stats: DataFrame, team_id: int,
                           by: Sequence[str] = ()) -> DataFrame:
    return build_player_facts(feed, stats, team_id, by)[0]


def build_fact_gk_stat(feed: DataFrame, stats: DataFrame, team_id: int,
                       by: Sequence[str] = ()) -> DataFrame:
    return build_player_facts(feed, stats, team_id, by)[1]


TABLES = ("dim_team", "dim_venue", "dim_player", "dim_date", "fact_match", "fact_player_stat", "fact_gk_stat")


@dataclass(frozen=True)
class Star:
    """The seven staged star tables of one focus team."""

    dim_team: DataFrame
    dim_venue: DataFrame
    dim_player: DataFrame
    dim_date: DataFrame
    fact_match: DataFrame
    fact_player_stat: DataFrame
    fact_gk_stat: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLES}


class LazyStar:
    """The star tables of one focus team, each built on first use from
    shared inputs, so a report pays only for the tables it reads."""

    def __init__(self, src: FocusInputs):
        self.src = src

    @cached_property
    def dim_team(self) -> DataFrame:
        return dim_team_of(self.src)

    @cached_property
    def dim_venue(self) -> DataFrame:
        return dim_venue_of(self.src)

    @cached_property
    def dim_player(self) -> DataFrame:
        return dim_player_of(self.src)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dim_date_of(self.src)

    @cached_property
    def fact_match(self) -> DataFrame:
        return fact_match_of(self.src)

    @cached_property
    def _player_facts(self) -> tuple[DataFrame, DataFrame]:
        return player_facts_of(self.src)

    @property
    def fact_player_stat(self) -> DataFrame:
        return self._player_facts[0]

    @property
    def fact_gk_stat(self) -> DataFrame:
        return self._player_facts[1]

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLES}


StarTables = Star | LazyStar


def build_star(api: DataFrame, feed: DataFrame, stats: DataFrame, team_id: int,
               by: Sequence[str] = ()) -> LazyStar:
    return LazyStar(FocusInputs(api, feed, stats, team_id, by))


def squad_missing_players(api: DataFrame, feed: DataFrame, stats: DataFrame, team_id: int) -> DataFrame:
    """Players in the focus team's current match statistics who are not in
    its current squad, with the number of fixtures they are listed in."""
    src = FocusInputs(api, feed, stats, team_id)
    lines = src.lines.where(F.col("player_id").isNotNull())
    missing = lines.join(src.squad.select("player_id"), "player_id", "left_anti")
    ordered = F.struct("request_seq", "block_index", "player_index")
    return missing.groupBy("player_id").agg(
        F.min_by("player_name", ordered).alias("name"),
        F.count_distinct("fixture_id").alias("matches"))
