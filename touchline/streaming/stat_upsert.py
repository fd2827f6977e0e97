"""Keep the focus team's outfield statistics fact current while statistics
responses stream in.

The fixture feed is read whole as a static table to find the focus team's
fixtures. The stream of responses is joined to them, the streaming state
keeps each fixture's newest response by (fetched_at, request_seq) (only
the focus team's blocks, so the state stays small), and every micro-batch
replaces the fact rows of the fixtures whose newest response changed. A
response older than the stored one leaves the state, and so the fact,
unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.plans.star import build_player_facts, focus_fixture_ids
from touchline.schemas import FACT_PLAYER_STAT, STAT_LINES_READ
from touchline.sources.files import new_attempt
from touchline.streaming.state_table import ChangeLog

FACT_SCHEMA = type(FACT_PLAYER_STAT)([f for f in FACT_PLAYER_STAT.fields if f.name != "stat_id"])


def newest_responses(responses: DataFrame, fixture_ids: DataFrame, team_id: int) -> DataFrame:
    """Streaming newest response per focus fixture, focus blocks only."""
    focus = responses.join(fixture_ids, "fixture_id", "left_semi").select(
        "fixture_id", "fetched_at", "request_seq",
        F.filter("stats", lambda b: b["team"]["id"] == team_id).alias("stats"))
    newest = focus.groupBy("fixture_id").agg(
        F.max_by(F.struct("fetched_at", "request_seq", "stats"), F.struct("fetched_at", "request_seq"))
        .alias("r"))
    return newest.select("fixture_id", "r.fetched_at", "r.request_seq", "r.stats")


def run_stat_upsert(spark: SparkSession, fixtures: DataFrame, source_dir: str, fact_dir: str,
                    checkpoint_dir: str, team_id: int, file_pattern: str | None = None,
                    files_per_batch: int | None = None) -> DataFrame:
    """Process every statistics file not yet seen under ``source_dir`` and
    return the fact table."""
    ids_path = new_attempt(f"{fact_dir}_fixtures")
    focus_fixture_ids(fixtures, team_id).write.parquet(ids_path)
    ids = spark.read.parquet(ids_path)
    reader = spark.readStream.schema(STAT_LINES_READ)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    table = ChangeLog(spark, fact_dir, "match_id", FACT_SCHEMA)

    def upsert_batch(updates: DataFrame, epoch: int) -> None:
        # Written once: every use of ``updates`` would run the stateful plan again.
        path = new_attempt(f"{fact_dir}_updates")
        updates.write.parquet(path)
        newest = spark.read.schema(updates.schema).parquet(path)
        outfield, _ = build_player_facts(fixtures, newest, team_id, fixture_ids=ids)
        # Fixtures whose newest response has no focus lines lose their rows.
        table.write(epoch, newest.select("fixture_id"), outfield)

    query = (newest_responses(reader.parquet(source_dir), ids, team_id).writeStream
             .outputMode("update").option("checkpointLocation", checkpoint_dir)
             .foreachBatch(upsert_batch).trigger(availableNow=True).start())
    query.awaitTermination()
    return table.read()
