"""Elo team ratings updated match by match in kick-off order.

Every team starts at 1500. For a match with home rating h and away rating
a, E = 1 / (1 + 10^((a - h) / 400)), S is 1, 0.5 or 0 for a home win,
draw or loss, and the home side gains K (S - E) while the away side loses
it. The update order makes this a chain across all teams, so instead of
one pass in order it is solved as a fixed point, which stays distributed:

* every match gives a row to each of its teams, with both sides' ratings as last known;
* a step sums up, team by team, the changes that these ratings lead to, and so gets
  the team's rating before each match. The rows then go to the opponents, who
  take that rating into account in the next step. That is the only shuffle of a step;
* ratings before matches with no earlier dependency are right at once, those one match
  further a step later, and so on; the steps stop when no rating moves by more than ``tolerance``.

The number of steps grows with the matches a team plays, so the calendar is
cut into slices in which no team plays many, and solved slice by slice: each
starts from the ratings that the ones before it end with, and its steps read
only its own matches. That also bounds the matches of a team that one task sorts.

A few steps make a pass. Each pass is written to the shared checkpoint folder, which cuts the plan
lineage and lets a lost executor recompute only the current pass.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.expressions import FINISHED_STATUSES
from touchline.operators.lookback import time_bucket
from touchline.plans.snapshots import current_snapshots
from touchline.session import new_run_folder

# Matches of one team after which a new calendar slice starts. All matches of a
# slice go through each of its steps. Up to about this length, a slice takes few
# more steps than its parts would; beyond it, steps grow with the length.
SLICE_MATCHES = 250
# Slices start on whole days, so that they stay short for teams with many matches.
SLICE_SECONDS = 24 * 3600
# How often a step goes over a team's matches: two settle the ratings at least
# one match further in each step, a third saves about a quarter of the steps.
SWEEPS = 3
START_RATING = 1500.0
K_FACTOR = 20.0
SCALE = 400.0


def rated_matches(feed: DataFrame) -> DataFrame:
    """Finished current fixtures with both goals, and the home side's score S."""
    cur = current_snapshots(feed).where(
        F.col("status").isin(*FINISHED_STATUSES) & F.col("home_goals").isNotNull()
        & F.col("away_goals").isNotNull())
    score = (F.when(F.col("home_goals") > F.col("away_goals"), 1.0)
             .when(F.col("home_goals") == F.col("away_goals"), 0.5).otherwise(0.0))
    return cur.select("fixture_id", "kickoff_epoch", "home_team_id", "away_team_id", score.alias("s"))


def _team_rows(matches: DataFrame, *keep: str) -> DataFrame:
    sides = F.array(F.struct(F.col("home_team_id").alias("team_id"), F.lit(1.0).alias("sign")),
                    F.struct(F.col("away_team_id").alias("team_id"), F.lit(-1.0).alias("sign")))
    return matches.select("fixture_id", "kickoff_epoch", *keep, F.inline(sides))


def _slice_starts(team_rows: DataFrame, most: int) -> list[int]:
    """First time bucket of every slice after the first: the busiest team of
    each bucket adds up to at most ``most`` matches per slice, or the slice is
    one bucket. There are as many buckets as the calendar has days."""
    per_team = team_rows.groupBy("team_id", time_bucket("kickoff_epoch", SLICE_SECONDS).alias("bucket")).count()
    starts, played = [], 0
    for bucket, busiest in per_team.groupBy("bucket").agg(F.max("count")).orderBy("bucket").collect():
        if played and played + busiest > most:
            starts.append(bucket)
            played = 0
        played += busiest
    return starts


def _expected(own: str, other: str) -> F.Column:
    """Score that a side rated ``own`` is expected to reach against one rated ``other``."""
    return 1.0 / (1.0 + F.pow(F.lit(10.0), (F.col(other) - F.col(own)) / SCALE))


def _sides(matches: DataFrame) -> DataFrame:
    """A row for each side of every match: its score, its rating and that of the other side."""
    def side(own: str, other: str, score: F.Column) -> F.Column:
        return F.struct(F.col(f"{own}_team_id").alias("team_id"), F.col(f"{other}_team_id").alias("opponent_id"),
                        F.lit(own == "home").alias("home"), score.alias("score"),
                        F.col(f"{own}_start").alias("rating"), F.col(f"{other}_start").alias("other"))

    return matches.select("fixture_id", "kickoff_epoch", F.inline(F.array(
        side("home", "away", F.col("s")), side("away", "home", 1.0 - F.col("s")))))


def _step(rows: DataFrame, k: float) -> DataFrame:
    """Each team's ratings before its matches, under the opponents' ratings in
    ``rows``, handed to the opponents; ``moved`` is how far a rating went."""
    order = Window.partitionBy("team_id").orderBy("kickoff_epoch", "fixture_id")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    # A team's first rating is the one it starts with, in every step.
    found = rows.withColumn("start", F.first("rating").over(order.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "now", F.col("rating"))
    # A team's own ratings follow from each other; going over them again needs no shuffle.
    for _ in range(SWEEPS):
        change = k * (F.col("score") - _expected("now", "other"))
        found = found.withColumn("change", change).withColumn(
            "now", F.col("start") + F.coalesce(F.sum("change").over(earlier), F.lit(0.0)))
    return found.select(
        "fixture_id", "kickoff_epoch", F.col("opponent_id").alias("team_id"), F.col("team_id").alias("opponent_id"),
        (~F.col("home")).alias("home"), (1.0 - F.col("score")).alias("score"), F.col("other").alias("rating"),
        F.col("now").alias("other"), F.abs(F.col("now") - F.col("rating")).alias("moved"))


def _final_ratings(solved: DataFrame) -> DataFrame:
    """Each team's gain over its matches in ``solved``, and their number."""
    return _team_rows(solved, "d").groupBy("team_id").agg(
        F.sum(F.col("sign") * F.col("d")).alias("gain"), F.count(F.lit(1)).alias("matches"))


def _solve_slice(spark: SparkSession, matches: DataFrame, ratings: DataFrame, k: float, tolerance: float,
                 folder: str, steps_per_pass: int) -> DataFrame:
    def start(side: str) -> DataFrame:
        return ratings.select(F.col("team_id").alias(f"{side}_team_id"), F.col("rating").alias(f"{side}_start"))

    rows = _sides(matches.join(start("home"), "home_team_id", "left").join(start("away"), "away_team_id", "left").fillna(
        START_RATING, ["home_start", "away_start"]))
    # Settled after at most two steps more than there are matches. Several steps
    # run in one written pass (fewer jobs); the check looks at the pass's last step.
    for step in range(0, matches.count() + 2, steps_per_pass):
        for _ in range(steps_per_pass):
            rows = _step(rows, k)
        moved = Observation(f"elo_step_{step}")
        path = os.path.join(folder, f"step={step:05d}")
        rows.observe(moved, F.coalesce(F.max("moved"), F.lit(0.0)).alias("moved")).drop("moved").write.parquet(path)
        rows = spark.read.parquet(path)
        if moved.get["moved"] <= tolerance:
            break
    return rows.where("home").select(
        "fixture_id", "kickoff_epoch", F.col("team_id").alias("home_team_id"), F.col("opponent_id").alias("away_team_id"),
        F.col("rating").alias("home_before"), F.col("other").alias("away_before"),
        (k * (F.col("score") - _expected("rating", "other"))).alias("d"))


def solve_elo(spark: SparkSession, feed: DataFrame, k: float = K_FACTOR, tolerance: float = 1e-10,
              folder: str | None = None, steps_per_pass: int = 4, slice_matches: int = SLICE_MATCHES) -> DataFrame:
    """The rated matches with the rating change ``d`` of the home side and
    both sides' ratings before the match."""
    folder = folder or new_run_folder(spark, "elo")
    matches_path = os.path.join(folder, "matches")
    rated_matches(feed).write.parquet(matches_path)
    matches = spark.read.parquet(matches_path)
    starts = _slice_starts(_team_rows(matches), slice_matches)
    bucket = time_bucket("kickoff_epoch", SLICE_SECONDS)
    ratings = spark.createDataFrame([], "team_id bigint, rating double")
    solved: DataFrame | None = None
    for n, (first, after) in enumerate(zip([None, *starts], [*starts, None], strict=True)):
        mine = matches if first is None else matches.where(bucket >= first)
        mine = mine if after is None else mine.where(bucket < after)
        part = os.path.join(folder, f"slice={n:05d}")
        done = _solve_slice(spark, mine, ratings, k, tolerance, part, steps_per_pass)
        solved = done if solved is None else solved.unionByName(done)
        if after is not None:
            gained = ratings.join(_final_ratings(done), "team_id", "full").select("team_id", (
                F.coalesce("rating", F.lit(START_RATING)) + F.coalesce("gain", F.lit(0.0))).alias("rating"))
            gained.write.parquet(os.path.join(part, "ratings"))
            ratings = spark.read.parquet(os.path.join(part, "ratings"))
    return solved


def elo_ratings(spark: SparkSession, feed: DataFrame, k: float = K_FACTOR,
                tolerance: float = 1e-10) -> DataFrame:
    """Rating of every team after its last rated match, and its match count."""
    return _final_ratings(solve_elo(spark, feed, k, tolerance)).select(
        "team_id", (START_RATING + F.col("gain")).alias("rating"), "matches")


def elo_match_ratings(spark: SparkSession, feed: DataFrame, k: float = K_FACTOR,
                      tolerance: float = 1e-10) -> DataFrame:
    """Per rated match: both sides' ratings before kick-off, the home side's
    expected score and the rating change it received."""
    return solve_elo(spark, feed, k, tolerance).select(
        "fixture_id", "kickoff_epoch", "home_team_id", "away_team_id", "home_before", "away_before",
        _expected("home_before", "away_before").alias("home_expected"), F.col("d").alias("home_change"))
