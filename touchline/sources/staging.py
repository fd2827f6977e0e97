"""Staged star tables as CSV files with a header.

CSV is an exchange format here: values are written as text and read back
with the warehouse schema, so the types come from the schema and never
from inference. Empty strings are written quoted, which keeps them apart
from NULL, and text such as ``NA`` stays text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from touchline.schemas import STAGED_FACT_MATCH, WAREHOUSE
from touchline.sources.files import path_exists

CSV_OPTIONS = {"header": "true", "emptyValue": '""', "nullValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "dateFormat": "yyyy-MM-dd"}


def staged_schema(name: str):
    return STAGED_FACT_MATCH if name == "fact_match" else WAREHOUSE[name]


def write_csv(df: DataFrame, path: str) -> None:
    """Write a staged table to a new folder (nothing already there is replaced)."""
    df.write.options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A staged table read back with its warehouse types; a missing folder
    is an empty table."""
    schema = staged_schema(name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)


def write_staging(tables: dict[str, DataFrame], folder: str) -> dict[str, str]:
    paths = {}
    for name, df in tables.items():
        path = os.path.join(folder, name)
        write_csv(df.select(*staged_schema(name).fieldNames()), path)
        paths[name] = path
    return paths
