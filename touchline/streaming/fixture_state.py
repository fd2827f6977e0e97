"""Latest state of every fixture while snapshots arrive as a stream.

Snapshots stream in from Parquet files in any split into micro-batches.
Structured Streaming keeps the per-fixture state exactly once across
restarts (checkpointed state store): landed copies are dropped by their
(request_seq, position) key, and the aggregation keeps the newest
snapshot by (fetched_at, request_seq, lowest position) and the number of
distinct snapshots. Each micro-batch records the fixtures that it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.sources.files import new_attempt
from touchline.streaming.state_table import ChangeLog

STATE_SCHEMA = T.StructType([
    T.StructField("fixture_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("home_goals", T.IntegerType()),
    T.StructField("away_goals", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("snapshots", T.LongType()),
])


def fixture_state_updates(snapshots: DataFrame) -> DataFrame:
    """Streaming per-fixture state from a stream of fixture feed rows."""
    rows = snapshots.select(
        F.col("fixture.id").alias("fixture_id"), "request_seq", "position", "fetched_at",
        F.col("fixture.status.short").alias("status"),
        F.col("goals.home").alias("home_goals"), F.col("goals.away").alias("away_goals"))
    unique = rows.dropDuplicates(["fixture_id", "request_seq", "position"])
    newest = F.struct("fetched_at", "request_seq", (-F.col("position")).alias("neg_position"))
    state = unique.groupBy("fixture_id").agg(
        F.max_by(F.struct("status", "home_goals", "away_goals", "fetched_at"), newest).alias("s"),
        F.count(F.lit(1)).alias("snapshots"))
    return state.select("fixture_id", "s.status", "s.home_goals", "s.away_goals", "s.fetched_at",
                        "snapshots")


def run_fixture_state(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str,
                      file_pattern: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Process every snapshot file not yet seen under ``source_dir`` and
    return the state table. Running again with the same checkpoint resumes
    where the last run stopped."""
    schema = spark.read.parquet(source_dir if file_pattern is None
                                else f"{source_dir}/{file_pattern}").schema
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    table = ChangeLog(spark, state_dir, "fixture_id", STATE_SCHEMA)

    def upsert_batch(updates: DataFrame, epoch: int) -> None:
        # Written once: every use of ``updates`` would run the stateful plan again.
        path = new_attempt(f"{state_dir}_updates")
        updates.write.parquet(path)
        changed = spark.read.schema(STATE_SCHEMA).parquet(path).where(F.col("fixture_id").isNotNull())
        table.write(epoch, changed.select("fixture_id"), changed)

    query = (fixture_state_updates(reader.parquet(source_dir)).writeStream
             .outputMode("update").option("checkpointLocation", checkpoint_dir)
             .foreachBatch(upsert_batch).trigger(availableNow=True).start())
    query.awaitTermination()
    return table.read()
