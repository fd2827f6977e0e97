"""Keep one club's whole warehouse current while all three feeds stream in.

One streaming query reads the three feeds. Its state holds the newest snapshot
of every fixture, the newest statistics response of every match (the club's part
only), and the club's newest profile and squad, so the order of arrival doesn't
matter. Every micro-batch adds what it changed for the club to a change
log, builds the seven tables from the log and commits them as one version. The version is the
number of the micro-batch: one that is delivered again finds its version committed
and changes nothing.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from touchline.plans.snapshots import fixture_rows, squad_members
from touchline.plans.star import TABLES, FocusInputs, LazyStar
from touchline.schemas import MERGE_KEYS
from touchline.sources.files import create_file, list_children, new_attempt, path_exists
from touchline.sources.responses import squad_elements, team_elements
from touchline.streaming.state_table import ChangeLog

#: What the state remembers, each under the id of a fixture or team.
_KINDS = ("snapshot", "response", "profile", "squad")


def _newest_last(*order: Column) -> Column:
    time, call, place = order
    return F.struct(time.cast("timestamp").alias("time"), call.alias("call"), (-place).alias("place"))


def _elements(elements: DataFrame, team_id: int, kind: str, *fields: str) -> DataFrame:
    mine = elements.where(F.col("element.team.id") == team_id)
    return mine.select(
        F.lit(team_id).cast("long").alias("id"), _newest_last(F.lit(None), F.col("request_seq"), F.col("position")).alias("order"),
        F.struct(F.col("element.team.id").alias("team_id"), "request_seq", "position", *(f"element.{f}" for f in fields)).alias(kind))


def club_entries(api: DataFrame, fixtures: DataFrame, stats: DataFrame, team_id: int) -> DataFrame:
    """The newest entry of every kind and id, from streams (or tables) of the three feeds."""
    rows = fixture_rows(fixtures)
    parts = {
        "snapshot": rows.select(
            F.col("fixture_id").alias("id"), _newest_last(F.col("fetched_at"), F.col("request_seq"), F.col("position")).alias("order"),
            F.struct(*rows.columns).alias("snapshot")),
        "response": stats.select(
            F.col("fixture_id").alias("id"), _newest_last(F.col("fetched_at"), F.col("request_seq"), F.lit(0)).alias("order"),
            F.struct("fixture_id", "fetched_at", "request_seq",
                     F.filter("stats", lambda block: block["team"]["id"] == team_id).alias("stats")).alias("response")),
        "profile": _elements(team_elements(api), team_id, "profile", "team", "venue"),
        "squad": _elements(squad_elements(api), team_id, "squad", "players"),
    }
    union: DataFrame | None = None
    for kind in _KINDS:
        part = parts[kind].withColumn("kind", F.lit(_KINDS.index(kind)))
        union = part if union is None else union.unionByName(part, allowMissingColumns=True)
    newest = union.groupBy("kind", "id").agg(F.max_by(F.struct(*_KINDS), "order").alias("now"))
    return newest.select((F.col("id") * len(_KINDS) + F.col("kind")).alias("entry"), "now.*")


def _inputs(state: DataFrame, team_id: int) -> FocusInputs:
    """The club's tables as the star builders take them."""
    held = {kind: state.where(F.col(kind).isNotNull()).select(f"{kind}.*") for kind in _KINDS}
    inputs = FocusInputs(None, None, held["response"], team_id)
    vars(inputs).update(snapshots=held["snapshot"], profile=held["profile"], squad=squad_members(held["squad"]))
    return inputs


def committed_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame] | None:
    """The seven tables of the newest committed version; None before the first."""
    names = list_children(spark, os.path.join(folder, "_commits"))
    if not names:
        return None
    marker = spark.read.schema("location string").json(os.path.join(folder, "_commits", names[-1])).first()
    return {name: spark.read.parquet(os.path.join(folder, marker["location"], name)) for name in TABLES}


def stream_warehouse(api: DataFrame, fixtures: DataFrame, stats: DataFrame, folder: str, checkpoint: str,
                     team_id: int) -> dict[str, DataFrame]:
    """Process what the three streams hold and haven't given yet; returns the stored tables.

    Running again with the same ``folder`` and ``checkpoint`` goes on where the last run stopped."""
    spark = api.sparkSession
    entries = club_entries(api, fixtures, stats, team_id)
    schema = StructType([StructField("entry", LongType()), *(entries.schema[kind] for kind in _KINDS)])
    log = ChangeLog(spark, os.path.join(folder, "_entries"), "entry", schema)

    def commit(changed: DataFrame, batch: int) -> None:
        # Written once: every use of ``changed`` would run the stateful plan again,
        # and none would leave the stream's state without this batch.
        path = new_attempt(os.path.join(folder, "_changed"))
        changed.write.parquet(path)
        marker = os.path.join(folder, "_commits", f"v{batch:012d}.json")
        if path_exists(spark, marker):
            return
        now = spark.read.schema(schema).parquet(path)
        # An entry that no longer concerns the club leaves the log.
        plays = F.array_contains(F.array("snapshot.home_team_id", "snapshot.away_team_id"), team_id)
        concerns = F.coalesce(plays, F.size("response.stats") > 0, F.col("profile").isNotNull() | F.col("squad").isNotNull())
        log.write(batch, now.select("entry"), now.where(concerns))
        state = new_attempt(os.path.join(folder, "_state"))
        log.read(batch + 1).write.parquet(state)
        star = LazyStar(_inputs(spark.read.schema(schema).parquet(state), team_id))
        location = new_attempt("versions")
        for name in TABLES:
            getattr(star, name).write.parquet(os.path.join(folder, location, name))
        create_file(spark, marker, json.dumps({
            "version": batch, "location": location, "committed_at": dt.datetime.now(dt.timezone.utc).isoformat()}))

    query = entries.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        commit).trigger(availableNow=True).start()
    query.awaitTermination()
    return committed_tables(spark, folder)


def table_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every value of ``tables`` as text: ``table_name``, ``row_key``, ``column_name``
    and ``value``. Rows with a NULL in their key are left out."""
    out: DataFrame | None = None
    for name, df in tables.items():
        keys = MERGE_KEYS[name]
        values = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                           for c in df.columns if c not in keys))
        key = F.concat_ws(":", *(F.col(k).cast("string") for k in keys))
        listed = df.dropna(subset=list(keys)).select(F.lit(name).alias("table_name"), key.alias("row_key"), F.inline(values))
        out = listed if out is None else out.unionByName(listed)
    return out
