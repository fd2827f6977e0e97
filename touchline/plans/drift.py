"""Notice changes in the source's JSON.

Readers with fixed schemas turn a renamed or retyped field into NULL without a word.
Here every value of every element is looked at as it is, level by level, and
listed by its path: member names joined by ``.``, with ``[]`` for an item of an array.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.sources.responses import unwrap_responses

_ELEMENT = ["endpoint", "request_seq", "position"]

#: Members without which an element can't be loaded: the path, and the items that must each have it.
REQUIRED = {
    "teams": (("team.id", None), ("team.name", None)),
    "players/squads": (("team.id", None), ("players[].id", "players[]")),
}


def _json_type(value: F.Column) -> F.Column:
    kind = F.schema_of_variant(value)
    named = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    out = F.lit("number")
    for start, name in named.items():
        out = F.when(kind.startswith(start), name).otherwise(out)
    return out


def json_values(api: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """All elements, and every value inside them with its ``path`` and JSON ``type``.

    ``keep`` writes a table and reads it back: one for the elements, and one for each level of nesting."""
    spark = api.sparkSession
    # The last of a repeated name counts; by default such an element couldn't be read at all.
    setting = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        level = keep(unwrap_responses(api).select(
            *_ELEMENT, F.lit("").alias("path"), F.try_parse_json("element").alias("value")), "elements")
    finally:
        spark.conf.set(setting, before)
    elements, values = level.select(*_ELEMENT), None
    while True:
        inside = level.lateralJoin(spark.tvf.variant_explode(F.col("value").outer()).select(
            F.col("key"), F.col("value").alias("inner")))
        name = F.when(F.col("key").isNull(), F.concat("path", F.lit("[]"))).when(F.col("path") == "", F.col("key")).otherwise(
            F.concat_ws(".", "path", "key"))
        kind = _json_type(F.col("inner"))
        level = keep(inside.select(*_ELEMENT, name.alias("path"), kind.alias("type"), F.when(
            kind.isin("object", "array"), F.col("inner")).alias("value")), "level")
        found = level.select(*_ELEMENT, "path", "type")
        values = found if values is None else values.unionByName(found)
        level = level.where(F.col("value").isNotNull())
        if not level.take(1):
            return elements, values


def payload_drift(elements: DataFrame, values: DataFrame) -> DataFrame:
    """Per endpoint and path: the types found, the first and last call, and the share of elements."""
    per_element = values.groupBy(*_ELEMENT, "path").agg(F.collect_set("type").alias("types"))
    paths = per_element.groupBy("endpoint", "path").agg(
        F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))), ",").alias("types"),
        F.min("request_seq").alias("first_call"), F.max("request_seq").alias("last_call"), F.count(F.lit(1)).alias("elements"))
    totals = elements.groupBy(F.col("endpoint").alias("of")).agg(F.count(F.lit(1)).alias("total"))
    return paths.join(F.broadcast(totals), F.col("endpoint") == F.col("of")).select(
        "endpoint", "path", "types", "first_call", "last_call", "elements", (F.col("elements") / F.col("total")).alias("share"))


def set_aside(elements: DataFrame, values: DataFrame) -> DataFrame:
    """Elements that can't be loaded, each with a required member that it lacks."""
    out: DataFrame | None = None
    for endpoint, members in REQUIRED.items():
        for member, items in members:
            has = values.where((F.col("endpoint") == endpoint) & F.col("path").isin(member, *([items] if items else []))).groupBy(*_ELEMENT).agg(
                F.count_if(F.col("path") == member).alias("has"), F.count_if(F.col("path") == items if items else F.lit(False)).alias("items"))
            wanted = F.coalesce("items", F.lit(0)) if items else F.lit(1)
            lacking = elements.where(F.col("endpoint") == endpoint).join(has, _ELEMENT, "left").where(
                F.coalesce("has", F.lit(0)) < wanted).select(*_ELEMENT, F.lit(member).alias("missing"))
            out = lacking if out is None else out.unionByName(lacking)
    return out
