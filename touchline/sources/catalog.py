"""Create the star schema as catalog tables over Parquet folders.

``CREATE TABLE IF NOT EXISTS`` makes creation idempotent. Column types
follow the warehouse: VARCHAR(n) limits are enforced by Spark on insert,
NOT NULL columns are declared, insert defaults are column DEFAULTs, and
the keys (which Parquet tables cannot declare) are recorded as table
properties for readers and for the integrity check.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from touchline.schemas import LENGTH_LIMITS, LOAD_ORDER, MERGE_KEYS, NOT_NULL, WAREHOUSE

# Insert defaults of the warehouse: zero counters and no clean sheet.
COLUMN_DEFAULTS = {
    "fact_player_stat": {c: "0" for c in ("goals", "assists", "shots_total", "shots_on_target",
                                           "passes_total", "tackles", "yellow_cards", "red_cards")},
    "fact_gk_stat": {"saves": "0", "goals_conceded": "0", "clean_sheet": "false"},
    "fact_match": {"created_at": "current_timestamp()"},
}


def table_ddl(database: str, name: str, location: str) -> str:
    cols = []
    for f in WAREHOUSE[name].fields:
        limit = LENGTH_LIMITS.get(name, {}).get(f.name)
        sql_type = f"VARCHAR({limit})" if limit else f.dataType.simpleString().upper()
        col = f"{f.name} {sql_type}"
        if f.name in NOT_NULL.get(name, ()) or f.name in MERGE_KEYS[name]:
            col += " NOT NULL"
        default = COLUMN_DEFAULTS.get(name, {}).get(f.name)
        if default is not None:
            col += f" DEFAULT {default}"
        cols.append(col)
    keys = ",".join(MERGE_KEYS[name])
    return (f"CREATE TABLE IF NOT EXISTS {database}.{name} ({', '.join(cols)}) USING parquet "
            f"LOCATION '{location}' TBLPROPERTIES ('touchline.key' = '{keys}')")


def create_warehouse(spark: SparkSession, database: str, folder: str) -> list[str]:
    """Create the database and its seven tables if absent; returns the table names."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder}'")
    for name in LOAD_ORDER:
        spark.sql(table_ddl(database, name, os.path.join(folder, name)))
    return [f"{database}.{name}" for name in LOAD_ORDER]


def insert_into(spark: SparkSession, database: str, name: str, df: DataFrame) -> None:
    """Append rows with the catalog's type and length enforcement."""
    df.select(*WAREHOUSE[name].fieldNames()).write.insertInto(f"{database}.{name}")
