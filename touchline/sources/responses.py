"""Unwrap landed response bodies.

Successful ``teams`` and ``players/squads`` calls keep their JSON body in
``api_responses.body``: an envelope with ``errors`` and a ``response``
array. Bodies are parsed with a fixed schema (no inference) by
``from_json``, and ``posexplode`` keeps each element's place in the array.
A body that is not valid JSON parses to NULL and yields nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.expressions import json_nonempty, utc_date
from touchline.schemas import ENVELOPE_DDL, SQUAD_ELEMENT_DDL, TEAM_ELEMENT_DDL


def _successful(api: DataFrame, endpoint: str | None) -> DataFrame:
    ok = api.where((F.col("status_code") == 200) & F.col("body").isNotNull())
    if endpoint is not None:
        ok = ok.where(F.col("endpoint") == endpoint)
    return ok


def response_elements(api: DataFrame, endpoint: str | None = None,
                      element_ddl: str | None = None,
                      skip_error_calls: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of the ``response`` array of successful calls.

    Columns: request_seq, called_at, endpoint, params, position (0-based),
    element (JSON text, or a struct when ``element_ddl`` is given).
    ``skip_error_calls`` drops calls whose ``errors`` member is non-empty.
    """
    element_type = f"struct<{element_ddl}>" if element_ddl else "string"
    envelope = f"errors string, response array<{element_type}>"
    parsed = _successful(api, endpoint).select(
        *keep, "request_seq", "called_at", "endpoint", "params",
        F.from_json("body", envelope).alias("env"))
    if skip_error_calls:
        parsed = parsed.where(~json_nonempty(F.col("env.errors")))
    return parsed.select(
        *keep, "request_seq", "called_at", "endpoint", "params",
        F.posexplode("env.response").alias("position", "element"))


def team_elements(api: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed elements of successful ``teams`` calls without errors."""
    return response_elements(api, "teams", TEAM_ELEMENT_DDL, skip_error_calls=True, keep=keep)


def squad_elements(api: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed elements of successful ``players/squads`` calls."""
    return response_elements(api, "players/squads", SQUAD_ELEMENT_DDL, keep=keep)


def unwrap_responses(api: DataFrame) -> DataFrame:
    """Every element of every successful call, as JSON text, with its call
    and its 0-based position in the response array."""
    return response_elements(api).select(
        "request_seq", "endpoint", F.col("position").cast("int"), "element")


def error_texts(api: DataFrame) -> DataFrame:
    """Calls that failed or whose body reports errors, with the error text."""
    errors = F.from_json("body", ENVELOPE_DDL).getField("errors")
    flagged = api.select(
        "request_seq", "called_at", "endpoint", "params", "status_code", "body",
        F.when(F.col("status_code") == 200, errors).alias("errors"))
    return (flagged
            .where((F.col("status_code") != 200) | json_nonempty(F.col("errors")))
            .select("request_seq", "called_at", "endpoint", "params", "status_code",
                    F.when(F.col("status_code") == 200, F.col("errors"))
                    .otherwise(F.col("body")).alias("error_text")))


def api_error_log(api: DataFrame) -> DataFrame:
    """Failed or error-reporting calls, and whether a later successful call
    with the same endpoint and parameters followed."""
    last_ok = (api.where(F.col("status_code") == 200)
               .groupBy("endpoint", "params")
               .agg(F.max("request_seq").alias("last_ok_seq")))
    return (error_texts(api)
            .join(last_ok, ["endpoint", "params"], "left")
            .select("request_seq", "called_at", "endpoint", "params", "status_code", "error_text",
                    F.coalesce(F.col("last_ok_seq") > F.col("request_seq"), F.lit(False))
                    .alias("retried")))


def api_quota_usage(api: DataFrame) -> DataFrame:
    """Calls, rate-limited calls, error-reporting calls and lowest quota per UTC day."""
    errors = F.from_json("body", ENVELOPE_DDL).getField("errors")
    return (api.select(
                utc_date("called_at").alias("day"), "status_code", "quota_left",
                ((F.col("status_code") == 200) & json_nonempty(errors)).alias("is_error"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count_if(F.col("status_code") == 429).alias("rate_limited"),
                 F.count_if("is_error").alias("errors"),
                 F.min("quota_left").alias("min_quota")))
