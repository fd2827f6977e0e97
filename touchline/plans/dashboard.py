"""The dashboard's figures for every season choice, from stored tables alone."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.expressions import score_label
from touchline.plans import reports
from touchline.plans.star import StarTables

ALL_SEASONS = "Semua"


def chosen_matches(star: StarTables, team_id: int) -> DataFrame:
    """The focus team's matches once for all seasons and once for their own,
    with the choice in ``season``."""
    matches = reports.focus_matches(star, team_id)
    choices = F.array_compact(F.array(F.lit(ALL_SEASONS), F.col("season")))
    return matches.withColumn("choice", F.explode(choices)).drop("season").withColumnRenamed("choice", "season")


def season_figures(matches: DataFrame) -> DataFrame:
    """Record, goals and the goals of every played match, per season choice."""
    played = F.col("result").isNotNull()

    def goals(side: str):
        return F.coalesce(F.sum(F.when(played, F.col(side))), F.lit(0))

    record = matches.groupBy("season").agg(
        F.count_if(played).alias("played"), F.count_if(F.col("result") == "W").alias("wins"),
        F.count_if(F.col("result") == "D").alias("draws"), F.count_if(F.col("result") == "L").alias("losses"),
        goals("goals_for").alias("goals_for"), goals("goals_against").alias("goals_against"))
    rate = F.when(F.col("played") > 0, F.col("wins") / F.nullif("played", F.lit(0)) * 100).otherwise(0.0)
    figures = record.withColumn("win_rate", rate)
    names = ["played", "wins", "draws", "losses", "win_rate", "goals_for", "goals_against"]
    totals = figures.select("season", *(F.col(n).cast("double") for n in names)).unpivot("season", names, "figure", "value").select(
        "season", "figure", F.lit(None).cast("bigint").alias("match_id"), F.lit(None).cast("date").alias("full_date"), "value")
    each = matches.where(played).select(
        "season", "match_id", "full_date", F.col("goals_for").cast("double").alias("match_goals_for"),
        F.col("goals_against").cast("double").alias("match_goals_against")).unpivot(
        ["season", "match_id", "full_date"], ["match_goals_for", "match_goals_against"], "figure", "value")
    return totals.unionByName(each)


def publish(star: StarTables, team_id: int, folder: str) -> DataFrame:
    """Write the match history of every season choice and both leaderboards
    under ``folder``, and return the figures."""
    matches = chosen_matches(star, team_id)
    matches.select("season", "match_id", "full_date", "competition", "home_team",
                   score_label("home_goals", "away_goals").alias("score"), "away_team", "result").sort(
        "season", *reports.newest_first()).write.partitionBy("season").parquet(os.path.join(folder, "match_history"))
    reports.player_leaderboard(star).write.parquet(os.path.join(folder, "player_leaderboard"))
    reports.goalkeeper_leaderboard(star).write.parquet(os.path.join(folder, "goalkeeper_leaderboard"))
    return season_figures(matches)
