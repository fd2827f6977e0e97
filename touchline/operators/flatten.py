"""Flatten the nested feeds.

A statistics response is three arrays deep: team blocks, their players,
and each player's statistics entries. ``posexplode`` keeps the 0-based
place of every block and player, which later decides first-wins ties.
Only the fields the callers use are referenced, so nested schema pruning
keeps the Parquet scan narrow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_FIELDS = {
    "position": "games.position",
    "minutes": "games.minutes",
    "rating": "games.rating",
    "goals": "goals.total",
    "assists": "goals.assists",
    "saves": "goals.saves",
    "conceded": "goals.conceded",
    "shots_total": "shots.total",
    "shots_on": "shots.on",
    "passes_total": "passes.total",
    "passes_accuracy": "passes.accuracy",
    "tackles": "tackles.total",
    "yellow": "cards.yellow",
    "red": "cards.red",
}


def explode_player_lines(stats: DataFrame, keep: Sequence[str] = (), outer: bool = False,
                         fields: Sequence[str] | None = None) -> DataFrame:
    """One row per listed player of every statistics response.

    Columns: ``keep``, request_seq, fetched_at, fixture_id, block_index,
    team_id, player_index, player_id, player_name, has_stats, and the
    fields of the first statistics entry (NULL when there is none).
    With ``outer`` a response with no blocks, or a block with no players,
    still yields one row whose player columns are NULL, so that the
    response can take part in choosing a fixture's current response.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    base = ["request_seq", "fetched_at", "fixture_id", *keep]
    blocks = stats.select(*base, explode("stats").alias("block_index", "block"))
    players = blocks.select(
        *base, "block_index", F.col("block.team.id").alias("team_id"),
        explode("block.players").alias("player_index", "entry"))
    first = F.get(F.col("entry.statistics"), 0)
    wanted = LINE_FIELDS if fields is None else {k: LINE_FIELDS[k] for k in fields}
    return players.select(
        *base, "block_index", "team_id", "player_index",
        F.col("entry.player.id").alias("player_id"),
        F.col("entry.player.name").alias("player_name"),
        (F.size(F.col("entry.statistics")) > 0).alias("has_stats"),
        *[first.getField(path.split(".")[0]).getField(path.split(".")[1]).alias(name)
          for name, path in wanted.items()])


def unpivot_sides(rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Two rows per fixture row, home first: side, team_id, opponent_id,
    goals_for and goals_against from that side's view."""
    sides = F.array(
        F.struct(F.lit("home").alias("side"), F.col("home_team_id").alias("team_id"),
                 F.col("away_team_id").alias("opponent_id"),
                 F.col("home_goals").alias("goals_for"), F.col("away_goals").alias("goals_against")),
        F.struct(F.lit("away").alias("side"), F.col("away_team_id").alias("team_id"),
                 F.col("home_team_id").alias("opponent_id"),
                 F.col("away_goals").alias("goals_for"), F.col("home_goals").alias("goals_against")))
    return rows.select(*keep, F.inline(sides))
