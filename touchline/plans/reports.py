"""Dashboard reports over the star tables of one focus team.

The match list joins the match fact to the date and team dimensions; the
team record, result distribution and goal trend are aggregates over its
played rows; the leaderboards join the player facts to the player
dimension. Every report is one lazy DataFrame, so the join and the
aggregate it feeds are optimised together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.expressions import decimal_mean, percentage, result_label, score_label, side_goals
from touchline.plans.star import StarTables


def focus_matches(star: StarTables, team_id: int) -> DataFrame:
    """Match fact rows whose date and both teams are in the dimensions,
    with team names, the season, and goals seen from the focus team."""
    dates = star.dim_date.select("full_date", "season")
    home = star.dim_team.select(F.col("team_id").alias("home_team_id"),
                                F.col("team_name").alias("home_team"))
    away = star.dim_team.select(F.col("team_id").alias("away_team_id"),
                                F.col("team_name").alias("away_team"))
    goals_for, goals_against = side_goals(F.col("home_team_id") == team_id, "home_goals", "away_goals")
    return (star.fact_match.join(dates, "full_date").join(home, "home_team_id").join(away, "away_team_id")
            .select("match_id", "full_date", "season", "competition", "home_team_id", "away_team_id",
                    "home_team", "away_team", "home_goals", "away_goals", "result",
                    goals_for.alias("goals_for"), goals_against.alias("goals_against")))


def newest_first() -> list[F.Column]:
    return [F.col("full_date").desc(), F.col("match_id").asc()]


def match_list(star: StarTables, team_id: int) -> DataFrame:
    return (focus_matches(star, team_id)
            .select("match_id", "full_date", "season", "competition", "home_team", "away_team",
                    "home_goals", "away_goals", "result")
            .orderBy(*newest_first()))


def _of_season(rows: DataFrame, season: str | None) -> DataFrame:
    return rows if season is None else rows.where(F.col("season") == season)


def match_history(star: StarTables, team_id: int, season: str | None = None) -> DataFrame:
    """Match list with a printed score, optionally for one season."""
    rows = _of_season(focus_matches(star, team_id), season)
    return (rows.select("match_id", "full_date", "competition", "home_team",
                        score_label("home_goals", "away_goals").alias("score"), "away_team", "result")
            .orderBy(*newest_first()))


def season_list(star: StarTables, team_id: int) -> DataFrame:
    return (focus_matches(star, team_id).select("season").where(F.col("season").isNotNull())
            .distinct().orderBy(F.col("season").desc()))


def _record_aggs(played: F.Column, result: str = "result", gf: str = "goals_for",
                 ga: str = "goals_against"):
    n = F.count_if(played)
    wins = F.count_if(played & (F.col(result) == "W"))
    return [n.alias("played"), wins.alias("wins"),
            F.count_if(played & (F.col(result) == "D")).alias("draws"),
            F.count_if(played & (F.col(result) == "L")).alias("losses"),
            percentage(wins, n).alias("win_rate"),
            F.coalesce(F.sum(F.when(played, F.col(gf))), F.lit(0)).cast("bigint").alias("goals_for"),
            F.coalesce(F.sum(F.when(played, F.col(ga))), F.lit(0)).cast("bigint").alias("goals_against")]


def team_record(star: StarTables, team_id: int) -> DataFrame:
    """Played, won, drawn, lost, win rate and goals per season, plus one
    row with season NULL over all matches (present even when there are no
    matches). A played match is one with a result, whatever its status."""
    rows = focus_matches(star, team_id)
    played = F.col("result").isNotNull()
    per_season = rows.where(F.col("season").isNotNull()).groupBy("season").agg(*_record_aggs(played))
    overall = rows.agg(*_record_aggs(played)).select(F.lit(None).cast("string").alias("season"), "*")
    return per_season.unionByName(overall)


def result_distribution(star: StarTables, team_id: int, labels: dict[str, str] | None = None,
                        season: str | None = None) -> DataFrame:
    played = _of_season(focus_matches(star, team_id), season).where(F.col("result").isNotNull())
    return (played.groupBy(result_label("result", labels).alias("label"))
            .agg(F.count(F.lit(1)).alias("matches"))
            .orderBy(F.col("matches").desc(), F.col("label")))


def goal_trend(star: StarTables, team_id: int, season: str | None = None) -> DataFrame:
    played = _of_season(focus_matches(star, team_id), season).where(F.col("result").isNotNull())
    return (played.select("match_id", "full_date", "goals_for", "goals_against")
            .orderBy("full_date", "match_id"))


def goal_trend_long(star: StarTables, team_id: int, season: str | None = None) -> DataFrame:
    trend = goal_trend(star, team_id, season)
    return trend.unpivot(["match_id", "full_date"], ["goals_for", "goals_against"], "variable", "value")


def player_leaderboard(star: StarTables, by: Sequence[str] = ()) -> DataFrame:
    """Outfield leaderboard by player name and position as stored; namesakes
    merge, so the match count is distinct."""
    lines = star.fact_player_stat.join(star.dim_player.select(*by, "player_id", "full_name", "position"),
                                       [*by, "player_id"])
    board = lines.groupBy(*by, "full_name", "position").agg(
        F.count_distinct("match_id").alias("matches_played"),
        F.sum("minutes_played").cast("bigint").alias("minutes"),
        F.sum("goals").cast("bigint").alias("goals"),
        F.sum("assists").cast("bigint").alias("assists"),
        F.sum("shots_total").cast("bigint").alias("shots"),
        F.sum("yellow_cards").cast("bigint").alias("yellow_cards"),
        F.sum("red_cards").cast("bigint").alias("red_cards"),
        decimal_mean("rating").alias("avg_rating"))
    return board.orderBy(F.col("goals").desc(), F.col("assists").desc(), "full_name",
                         F.col("position").asc_nulls_first())


def goalkeeper_leaderboard(star: StarTables, by: Sequence[str] = ()) -> DataFrame:
    lines = star.fact_gk_stat.join(star.dim_player.select(*by, "player_id", "full_name"), [*by, "player_id"])
    board = lines.groupBy(*by, "full_name").agg(
        F.count_distinct("match_id").alias("matches_played"),
        F.sum("saves").cast("bigint").alias("total_saves"),
        F.sum("goals_conceded").cast("bigint").alias("goals_conceded"),
        F.count_if("clean_sheet").alias("clean_sheets"))
    return board.orderBy(F.col("clean_sheets").desc(), F.col("total_saves").desc_nulls_first(),
                         "full_name")


def _top(board: DataFrame, first: str, second: str, n: int) -> DataFrame:
    order = [F.col(first).desc(), F.col(second).desc(), F.col("full_name").asc(),
             F.col("position").asc_nulls_first()]
    top = board.orderBy(*order).limit(n)
    # The window runs over the n rows left after the limit.
    ranked = top.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)))
    return ranked.select(F.col("rank").cast("int"), "full_name", "position", first, second).orderBy("rank")


def top_scorers(star: StarTables, n: int = 10) -> DataFrame:
    return _top(player_leaderboard(star), "goals", "assists", n)


def top_assists(star: StarTables, n: int = 10) -> DataFrame:
    return _top(player_leaderboard(star), "assists", "goals", n)


def goalkeeper_totals(star: StarTables) -> DataFrame:
    board = goalkeeper_leaderboard(star)
    return board.agg(
        F.coalesce(F.sum("clean_sheets"), F.lit(0)).cast("bigint").alias("clean_sheets"),
        F.coalesce(F.sum("total_saves"), F.lit(0)).cast("bigint").alias("saves"),
        F.coalesce(F.sum("goals_conceded"), F.lit(0)).cast("bigint").alias("goals_conceded"))


def goalkeeper_comparison_long(star: StarTables) -> DataFrame:
    board = goalkeeper_leaderboard(star).select("full_name", "total_saves", "clean_sheets")
    return board.unpivot(["full_name"], ["total_saves", "clean_sheets"], "variable", "value")
