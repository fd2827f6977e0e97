"""How dimensions changed over time, and how far the stored warehouse has
drifted from a rebuild."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.as_of import as_of_join
from touchline.operators.latest import first_per_key
from touchline.plans.players import current_match_lines
from touchline.plans.snapshots import current_snapshots
from touchline.schemas import LOAD_ORDER, MERGE_KEYS
from touchline.sources.responses import squad_elements


def player_dimension_history(api: DataFrame) -> DataFrame:
    """One row per version of a squad player: as long as consecutive squad
    calls list the player with the same club, name and position, the version
    lasts. The last one stays open."""
    listed = squad_elements(api).select(
        "request_seq", "called_at", "position", F.col("element.team.id").alias("team_id"),
        F.posexplode("element.players").alias("place", "player")).select(
        "request_seq", "called_at", "position", "place", F.col("player.id").alias("player_id"),
        F.struct("team_id", F.col("player.name").alias("full_name"), F.col("player.position").alias("position")).alias("as"))
    listings = first_per_key(listed.where(F.col("player_id").isNotNull()), ["player_id", "request_seq"],
                             [F.col("position"), F.col("place")])
    calls = Window.partitionBy("player_id").orderBy("request_seq")
    before = F.lag(F.struct("as")).over(calls)  # NULL only at the first listing
    new = before.isNull() | ~before["as"].eqNullSafe(F.col("as"))
    versions = listings.withColumn("new", new.cast("int")).withColumn(
        "version", F.sum("new").over(calls).cast("int")).groupBy("player_id", "version").agg(
        F.min_by("as", "request_seq").alias("as"), F.min_by("called_at", "request_seq").alias("valid_from"),
        F.count(F.lit(1)).alias("listings"))
    return versions.select(
        "player_id", "version", "as.*", "valid_from",
        F.lead("valid_from").over(Window.partitionBy("player_id").orderBy("version")).alias("valid_to"), "listings")


def player_lines_as_of(api: DataFrame, feed: DataFrame, stats: DataFrame) -> DataFrame:
    """Every player line with the player's club, name and position at kick-off.
    They are NULL for players that no squad had listed by then."""
    kickoff = F.timestamp_seconds("kickoff_epoch")
    lines = current_match_lines(stats).select("fixture_id", "player_id", F.col("team_id").alias("line_team_id")).join(
        current_snapshots(feed).select("fixture_id", kickoff.alias("kickoff")).hint("shuffle_hash"), "fixture_id").select(
        "fixture_id", "player_id", "kickoff", "line_team_id")
    versions = player_dimension_history(api).withColumnRenamed("team_id", "club_id")
    last = feed.agg(F.max(F.timestamp_seconds("fixture.timestamp"))).first()[0]
    return as_of_join(lines, versions, "player_id", "kickoff", "valid_from", "valid_to", "version",
                      ["club_id", "full_name", "position"], last)


def _differences(name: str, stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    keys = list(MERGE_KEYS[name])
    common = [c for c in stored.columns if c in rebuilt.columns and c not in keys]

    def side(df: DataFrame, label: str) -> DataFrame:
        typed = [F.col(c).cast(stored.schema[c].dataType).cast("string").alias(c) for c in common]
        return df.select(*keys, F.struct(*typed).alias(label))

    both = side(stored, "stored").join(side(rebuilt, "rebuilt"), keys, "full")
    only = F.when(F.col("rebuilt").isNull(), "stored only").when(F.col("stored").isNull(), "rebuilt only")
    nothing = F.lit(None).cast("string")
    values = [F.struct(F.lit(c).alias("column_name"), F.lit("value").alias("difference"),
                       F.col("stored")[c].alias("stored_value"), F.col("rebuilt")[c].alias("rebuilt_value")) for c in common]
    whole = F.array(F.struct(nothing.alias("column_name"), only.alias("difference"),
                             nothing.alias("stored_value"), nothing.alias("rebuilt_value")))
    changed = F.filter(F.array(*values), lambda v: ~v["stored_value"].eqNullSafe(v["rebuilt_value"]))
    return both.select(
        F.lit(name).alias("table_name"), F.concat_ws(":", *(F.col(k).cast("string") for k in keys)).alias("row_key"),
        F.inline(F.when(only.isNotNull(), whole).otherwise(changed)))


def warehouse_drift(stored: Mapping[str, DataFrame], rebuilt: Mapping[str, DataFrame]) -> DataFrame:
    """Every difference between the stored tables and a rebuild: rows that one
    side lacks, and values that differ in columns that both have."""
    out: DataFrame | None = None
    for name in LOAD_ORDER:
        found = _differences(name, stored[name], rebuilt[name])
        out = found if out is None else out.unionByName(found)
    return out.select("table_name", "row_key", "column_name", "difference", "stored_value", "rebuilt_value")
