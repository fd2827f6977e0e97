"""Team tables over every competition: records, standings, head-to-head,
form and rolling goal averages, all from the current fixture states."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.expressions import FINAL_STATUSES, FINISHED_STATUSES, percentage
from touchline.operators.latest import number_within, top_per_key
from touchline.operators.lookback import time_bucket, trailing_window
from touchline.plans.snapshots import current_snapshots, team_match_rows


def _counts(played: F.Column):
    r = F.col("result")
    return [F.count_if(played).alias("played"),
            F.count_if(played & (r == "W")).alias("wins"),
            F.count_if(played & (r == "D")).alias("draws"),
            F.count_if(played & (r == "L")).alias("losses"),
            F.coalesce(F.sum(F.when(played, F.col("goals_for"))), F.lit(0)).cast("bigint").alias("goals_for"),
            F.coalesce(F.sum(F.when(played, F.col("goals_against"))), F.lit(0)).cast("bigint")
            .alias("goals_against")]


def all_team_records(feed: DataFrame) -> DataFrame:
    """Record of every team in every competition and season."""
    played = F.col("result").isNotNull()
    rows = team_match_rows(feed)
    return (rows.groupBy("team_id", "league_id", "season").agg(*_counts(played))
            .withColumn("win_rate", percentage("wins", "played")))


def league_standings(feed: DataFrame) -> DataFrame:
    """League table per competition and season over final results: points,
    goal difference and a tie-free rank."""
    rows = team_match_rows(feed).where(
        F.col("status").isin(*FINAL_STATUSES) & F.col("goals_for").isNotNull()
        & F.col("goals_against").isNotNull())
    table = (rows.groupBy("league_id", "season", "team_id").agg(*_counts(F.lit(True)))
             .withColumn("goal_diff", F.col("goals_for") - F.col("goals_against"))
             .withColumn("points", F.col("wins") * 3 + F.col("draws")))
    return number_within(table, ["league_id", "season"],
                         [F.col("points").desc(), F.col("goal_diff").desc(), F.col("goals_for").desc(),
                          F.col("team_id").asc()], "rank")


def home_away_split(feed: DataFrame) -> DataFrame:
    rows = team_match_rows(feed).where(F.col("result").isNotNull())
    return rows.groupBy("team_id", "season", "side").agg(*_counts(F.lit(True)))


def head_to_head(feed: DataFrame) -> DataFrame:
    """All-time record of every pair of teams that met, lower id first. A match
    with an unknown team belongs to no pair."""
    cur = current_snapshots(feed).where(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
                                        & F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull())
    a_home = F.col("home_team_id") <= F.col("away_team_id")
    pairs = cur.select(
        F.least("home_team_id", "away_team_id").alias("team_a"),
        F.greatest("home_team_id", "away_team_id").alias("team_b"),
        F.when(a_home, F.col("home_goals")).otherwise(F.col("away_goals")).alias("ga"),
        F.when(a_home, F.col("away_goals")).otherwise(F.col("home_goals")).alias("gb"))
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("ga") > F.col("gb")).alias("a_wins"),
        F.count_if(F.col("ga") < F.col("gb")).alias("b_wins"),
        F.count_if(F.col("ga") == F.col("gb")).alias("draws"),
        F.sum("ga").cast("bigint").alias("a_goals"),
        F.sum("gb").cast("bigint").alias("b_goals"))


def team_form_last5(feed: DataFrame, n: int = 5) -> DataFrame:
    """Each team's latest results as a form string, newest first.

    The top-n selection runs as a group limit before the shuffle, so a team
    with a huge history sends only n rows per map partition."""
    rows = team_match_rows(feed).where(F.col("result").isNotNull())
    latest = top_per_key(rows, ["team_id"], [F.col("kickoff_epoch").desc(), F.col("fixture_id").desc()], n)
    return latest.groupBy("team_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "result"))),
                                 lambda x: x["result"]), "").alias("form"),
        F.min_by("fixture_id", "rank").alias("last_fixture_id"))


def rolling_goal_average(feed: DataFrame, games: int = 5) -> DataFrame:
    """Per team and played match, mean goals for and against over that match
    and the ``games - 1`` before it, in kick-off order."""
    rows = team_match_rows(feed).where(F.col("result").isNotNull()).select(
        "team_id", "fixture_id", "kickoff_epoch", "goals_for", "goals_against")
    return trailing_window(
        rows, key="team_id", order=["kickoff_epoch", "fixture_id"], time_col="kickoff_epoch",
        size=games,
        aggregates={"games": ("count", "fixture_id"),
                    "avg_goals_for": ("avg", "goals_for"),
                    "avg_goals_against": ("avg", "goals_against")},
    ).select("team_id", "fixture_id", F.col("games").cast("int"),
             F.col("avg_goals_for").cast("double"), F.col("avg_goals_against").cast("double"))


def referee_summary(feed: DataFrame) -> DataFrame:
    cur = current_snapshots(feed).where(F.col("status").isin(*FINISHED_STATUSES)
                                        & F.col("referee").isNotNull())
    goals = F.coalesce(F.col("home_goals"), F.lit(0)) + F.coalesce(F.col("away_goals"), F.lit(0))
    return (cur.groupBy("referee")
            .agg(F.count(F.lit(1)).alias("matches"), F.sum(goals).cast("bigint").alias("goals"))
            .withColumn("avg_goals", F.col("goals") / F.col("matches")))


def venue_usage(feed: DataFrame) -> DataFrame:
    """Matches and distinct home teams per venue id; id 0 is its own row and
    missing venues share the NULL row."""
    return current_snapshots(feed).groupBy("venue_id").agg(
        F.count(F.lit(1)).alias("matches"), F.count_distinct("home_team_id").alias("home_teams"))


def league_form_table(feed: DataFrame, games: int = 5) -> DataFrame:
    """Standings over each team's latest ``games`` final matches in every
    competition and season, to compare current form with the full table.

    The latest matches per team are a group limit, which Spark applies
    before the shuffle, so a team with a long history sends few rows."""
    rows = team_match_rows(feed).where(
        F.col("status").isin(*FINAL_STATUSES) & F.col("goals_for").isNotNull()
        & F.col("goals_against").isNotNull())
    latest = top_per_key(rows, ["league_id", "season", "team_id"],
                         [F.col("kickoff_epoch").desc(), F.col("fixture_id").desc()], games, rank_col="_recent")
    table = (latest.groupBy("league_id", "season", "team_id").agg(*_counts(F.lit(True)))
             .withColumn("goal_diff", F.col("goals_for") - F.col("goals_against"))
             .withColumn("points", F.col("wins") * 3 + F.col("draws")))
    return number_within(table, ["league_id", "season"],
                         [F.col("points").desc(), F.col("goal_diff").desc(), F.col("goals_for").desc(),
                          F.col("team_id").asc()], "rank")


def team_record_subtotals(feed: DataFrame) -> DataFrame:
    """Every team's record by competition, season and side, with all subtotals.
    ``totalled`` adds 4, 2 and 1 for the columns that a row sums over, which tells
    a total from a missing competition or season."""
    cells = team_match_rows(feed).where(F.col("result").isNotNull()).groupBy("team_id", "league_id", "season", "side").agg(
        F.count(F.lit(1)).alias("played"), *(F.count_if(F.col("result") == r).alias(c) for r, c in (
            ("W", "wins"), ("D", "draws"), ("L", "losses"))),
        F.sum("goals_for").alias("goals_for"), F.sum("goals_against").alias("goals_against"))
    kept = ["league_id", "season", "side"]
    sets = [["team_id", *(c for i, c in enumerate(kept) if way >> i & 1)] for way in range(8)]
    sums = ["played", "wins", "draws", "losses", "goals_for", "goals_against"]
    return cells.groupingSets([[F.col(c) for c in s] for s in sets], "team_id", *kept).agg(
        F.grouping_id().cast("int").alias("totalled"), *(F.sum(c).cast("bigint").alias(c) for c in sums)).select(
        "team_id", *kept, "totalled", *sums)


#: Which results keep each kind of run going.
RUNS = {"winning": ("W",), "unbeaten": ("W", "D"), "winless": ("D", "L")}


def result_runs(feed: DataFrame) -> DataFrame:
    """Longest winning, unbeaten and winless run of every team.

    Runs are first found within time buckets. Of each bucket only three can matter
    beyond it: the one that reaches its start, the one that reaches its end, and the longest
    other one. These are joined over neighbouring buckets, so no team's matches
    are ever in one task as a whole."""
    place = F.struct("kickoff_epoch", "fixture_id", (F.col("side") == "away").alias("away"))
    kinds = F.array(*(F.struct(F.lit(run).alias("run"), F.col("result").isin(*going).alias("goes_on")) for run, going in RUNS.items()))
    rows = team_match_rows(feed).where(
        "team_id IS NOT NULL AND result IS NOT NULL AND kickoff_epoch IS NOT NULL").select(
        "team_id", time_bucket("kickoff_epoch").alias("bucket"), place.alias("place"), F.inline(kinds))
    bucket = Window.partitionBy("team_id", "run", "bucket")
    breaks = F.sum((~F.col("goes_on")).cast("int"))
    runs = rows.select("*", breaks.over(bucket.orderBy("place")).alias("after"), breaks.over(bucket).alias("breaks")).groupBy(
        "team_id", "run", "bucket", "after", "breaks").agg(
        F.count_if("goes_on").alias("matches"), F.min(F.when(F.col("goes_on"), F.col("place"))).alias("first"),
        F.max(F.when(F.col("goes_on"), F.col("place"))).alias("last")).withColumns({
        "from_start": F.col("after") == 0, "to_end": F.col("after") == F.col("breaks")})
    inner = ~F.col("from_start") & ~F.col("to_end")
    longest = F.row_number().over(Window.partitionBy("team_id", "run", "bucket", inner).orderBy(F.desc("matches"), F.desc("last")))
    # An empty run at a bucket's edge stays: it keeps the runs around it apart.
    kept = runs.withColumn("rank", longest).where(~inner | (F.col("rank") == 1))
    in_turn = Window.partitionBy("team_id", "run").orderBy("bucket", "after")
    before = F.lag("to_end").over(in_turn)
    parted = F.when(F.col("from_start") & before & (F.lag("bucket").over(in_turn) < F.col("bucket")), 0).otherwise(1)
    joined = kept.withColumn("parted", parted).withColumn("chain", F.sum("parted").over(in_turn)).groupBy("team_id", "run", "chain").agg(
        F.sum("matches").alias("matches"), F.min("first").alias("first"), F.max("last").alias("last")).where("matches > 0")
    best = joined.groupBy("team_id", "run").agg(F.max(F.struct("matches", "last", "first")).alias("best"))
    return best.select("team_id", "run", "best.matches", F.col("best.first.fixture_id").alias("first_fixture_id"),
                       F.col("best.last.fixture_id").alias("last_fixture_id"))
