"""The three landed tables of the statistics feed.

``api_responses`` logs every HTTP call; ``fixture_feed`` holds one row per
fixture in a fixtures response and ``player_stat_feed`` one row per
statistics response. The readers take a folder and return lazy DataFrames,
so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from touchline.schemas import STAT_LINES_READ
from touchline.sources.files import is_folder


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))


def stream_source(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """The folder that a stream of a landed table watches, and which of its
    files: a table is a folder of files, or one file beside the other tables."""
    path = table_path(folder, name)
    return (path, None) if is_folder(spark, path) else (folder, os.path.basename(path))


@dataclass(frozen=True)
class Landed:
    """The landed feed tables of one run."""

    api: DataFrame
    fixtures: DataFrame
    stats: DataFrame


def load_landed(spark: SparkSession, folder: str, whole_rows: bool = False) -> Landed:
    """The landed tables of ``folder``. Unless ``whole_rows`` is set, the
    statistics table is read with only the fields the jobs use."""
    return Landed(
        api=read_table(spark, folder, "api_responses"),
        fixtures=read_table(spark, folder, "fixture_feed"),
        stats=read_table(spark, folder, "player_stat_feed", None if whole_rows else STAT_LINES_READ),
    )
