"""How much each player adds to the team's goal difference per 90 minutes.

Every finished match is one equation: its goal difference is a home advantage
plus what the home players add minus what the away players add, each by the
minutes played. A ridge regression solves for all players at once, so team
mates and opponents are allowed for.
"""

from __future__ import annotations

import math

from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.expressions import FINISHED_STATUSES
from touchline.plans.players import current_match_lines
from touchline.plans.snapshots import current_snapshots
from touchline.session import new_run_folder

#: Weight of the squared impacts against the squared errors.
PENALTY = 10.0


def match_minutes(feed: DataFrame, stats: DataFrame) -> DataFrame:
    """Minutes of each player in each finished match with lines on both
    sides; ``side`` is 1 for home and -1 for away."""
    matches = current_snapshots(feed).where(
        F.col("status").isin(*FINISHED_STATUSES) & F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull())
    lines = current_match_lines(stats).where(F.col("minutes") > 0).select("fixture_id", "player_id", "team_id", "minutes")
    side = F.when(F.col("team_id") == F.col("home_team_id"), 1).when(F.col("team_id") == F.col("away_team_id"), -1)
    played = lines.join(matches, "fixture_id").select(
        "fixture_id", "player_id", F.col("minutes").cast("bigint").alias("minutes"), side.alias("side"),
        (F.col("home_goals") - F.col("away_goals")).cast("double").alias("difference")).where(F.col("side").isNotNull())
    both = played.groupBy("fixture_id").agg(F.count_distinct("side").alias("sides")).where("sides = 2")
    return played.join(both, "fixture_id", "left_semi")


def player_impact(spark: SparkSession, feed: DataFrame, stats: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """``player_id``, ``minutes`` and ``impact`` of everyone in those matches.

    The driver holds one number per player, as the solver's coefficients."""
    folder = new_run_folder(spark, "player-impact")
    match_minutes(feed, stats).write.parquet(f"{folder}/minutes")
    minutes = spark.read.parquet(f"{folder}/minutes")
    totals = minutes.groupBy("player_id").agg(F.sum("minutes").alias("minutes"))
    totals.withColumn("place", F.row_number().over(Window.orderBy("player_id")) - 1).write.parquet(f"{folder}/players")
    players = spark.read.parquet(f"{folder}/players")
    size = players.count()
    if not size:
        return players.select("player_id", "minutes", F.lit(0.0).alias("impact"))
    equations = minutes.join(players.select("player_id", "place"), "player_id").groupBy("fixture_id", "difference").agg(
        F.sort_array(F.collect_list(F.struct("place", (F.col("side") * F.col("minutes") / 90).alias("share")))).alias("shares"))
    # The home advantage is one more unknown, in every match. The penalty is an
    # equation for each player that puts the impact at 0.
    home = F.array(F.struct(F.lit(size).alias("place"), F.lit(1.0).alias("share")))
    own = F.array(F.struct("place", F.lit(math.sqrt(penalty)).alias("share")))
    rows = equations.select("difference", F.concat("shares", home).alias("shares")).unionAll(
        players.select(F.lit(0.0), own))
    vector = F.udf(lambda shares: Vectors.sparse(size + 1, [s.place for s in shares], [s.share for s in shares]), VectorUDT())
    solver = LinearRegression(featuresCol="row", labelCol="difference", solver="l-bfgs", fitIntercept=False, tol=1e-10, maxIter=500)
    found = solver.fit(rows.select("difference", vector("shares").alias("row"))).coefficients.toArray()
    impacts = spark.createDataFrame(list(enumerate(found.tolist())), "place int, impact double")
    return players.join(impacts, "place").select("player_id", "minutes", "impact")
