"""Facts stored by match month, so that a load writes only the months it touches.

Every version is a small marker that names the folder of each month of the
three facts. A load merges its batch into the months that hold one of its keys
before or after it, writes these anew, and commits a marker with their new
folders beside the old ones of all other months. Files are never changed or
removed, so earlier versions stay readable.

Player lines lie in their match's month. When a match moves to another month,
its lines move with it.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from touchline.functions.expressions import date_key
from touchline.operators.merge import reject_repeated_keys
from touchline.plans.warehouse import LOAD_HOUR, LOAD_WEEK, RefreshConflict, empty_table, to_warehouse, with_stat_id
from touchline.schemas import MERGE_KEYS, WAREHOUSE
from touchline.sources.files import create_file, list_children, new_attempt, path_exists

FACTS = ("fact_match", "fact_player_stat", "fact_gk_stat")
MARKER_DDL = "version int, week date, months array<struct<table_name string, month date, rows bigint, path string>>"
_NO_MONTH = "none"


def _month(day: str = "full_date") -> Column:
    return F.trunc(day, "month")


def _folder_of(month: Column) -> Column:
    return F.coalesce(month.cast("string"), F.lit(_NO_MONTH))


def _marker(spark: SparkSession, folder: str, version: int | None = None) -> Row | None:
    """The marker of ``version``, or the newest one; None if there is none."""
    names = list_children(spark, os.path.join(folder, "_commits"))
    name = names[-1] if version is None and names else f"v{version or 0:06d}.json"
    if name not in names:
        return None
    return spark.read.schema(MARKER_DDL).json(os.path.join(folder, "_commits", name)).first()


def _commit(spark: SparkSession, folder: str, version: int, week: dt.date, months: Mapping[tuple, tuple]) -> None:
    listed = [{"table_name": name, "month": month and month.isoformat(), "rows": rows, "path": path}
              for (name, month), (rows, path) in months.items() if rows]
    text = json.dumps({"version": version, "week": week.isoformat(), "months": listed})
    if not create_file(spark, os.path.join(folder, "_commits", f"v{version:06d}.json"), text):
        raise RefreshConflict(f"version {version} of {folder} was committed by another load")


def _months(marker: Row | None) -> dict[tuple, tuple]:
    """(table, month) to (rows, path) of one version."""
    return {(m.table_name, m.month): (m.rows, m.path) for m in marker.months} if marker else {}


def _read(spark: SparkSession, folder: str, name: str, paths: list[str]) -> DataFrame:
    """Stored rows of some months, with ``month``."""
    if not paths:
        return empty_table(spark, name).withColumn("month", F.lit(None).cast("date"))
    schema = StructType([*WAREHOUSE[name].fields, StructField("month", DateType())])
    return spark.read.schema(schema).parquet(*(os.path.join(folder, path) for path in paths))


def read_facts(spark: SparkSession, folder: str, version: int | None = None) -> dict[str, DataFrame]:
    """The three facts of ``version`` (the newest by default; empty before the first)."""
    marker = _marker(spark, folder, version)
    if marker is None and version is not None:
        raise ValueError(f"{folder} has no version {version}")
    months = _months(marker)
    return {name: _read(spark, folder, name, [path for (of, _), (_, path) in months.items() if of == name]).drop("month")
            for name in FACTS}


def _write(rows: DataFrame, folder: str, name: str, by: tuple[str, ...] = ()) -> str:
    """Write ``rows`` into one folder per month (and ``by``); returns where, relative to ``folder``."""
    place = new_attempt(name)
    rows.withColumn("in_month", _folder_of(F.col("month"))).repartition(*by, "in_month").write.partitionBy(
        *by, "in_month").parquet(os.path.join(folder, place))
    return place


# --- one load ---------------------------------------------------------------------

def load_week(spark: SparkSession, folder: str, week: dt.date, batch: Mapping[str, DataFrame]) -> int:
    """Merge one weekly batch of the three staged facts; returns the version.

    ``fact_match`` carries ``full_date``. Of months that the batch doesn't
    touch, only the key columns are read. The week that was loaded last changes nothing
    when it is loaded again."""
    last = _marker(spark, folder)
    if last and last.week == week:
        return last.version
    version = last.version + 1 if last else 1
    months = _months(last)

    def live(name: str, of: set | None = None) -> DataFrame:
        return _read(spark, folder, name, [path for (table, month), (_, path) in months.items()
                                           if table == name and (of is None or month in of)])

    loaded_at = F.lit(dt.datetime.combine(week, dt.time(LOAD_HOUR), dt.timezone.utc))
    matches = _stage(batch["fact_match"].select("*", _month().alias("month"), date_key("full_date").alias("date_id"),
                                                loaded_at.alias("created_at")), folder)
    # Where each match of the batch lay before, and where it lies now.
    held = live("fact_match").select("match_id", F.col("month").alias("before"), F.lit(True).alias("held"))
    moves = _stage(matches.select("match_id", F.col("month").alias("after")).join(held, "match_id", "left"), folder)
    moved = moves.where(F.col("held") & ~F.col("before").eqNullSafe(F.col("after")))
    after = dict(months)
    for name in FACTS:
        keys = list(MERGE_KEYS[name])
        if name == "fact_match":
            rows = matches
        else:
            rows = with_stat_id(batch[name]).join(moves.select("match_id", F.col("after").alias("month")), "match_id", "left")
        rows = reject_repeated_keys(to_month_rows(name, rows), keys)
        stored = live(name).select(*keys, "month")
        replaced = stored.join(rows.select(*keys), keys, "left_semi").unionByName(
            stored.join(moved.select("match_id"), "match_id", "left_semi")).unionByName(rows.select(*keys, "month"))
        arrived = stored.join(moved.select("match_id", "after"), "match_id").select(F.col("after").alias("month"))
        touched = {row.month for row in replaced.select("month").unionByName(arrived).distinct().collect()}
        if not touched:
            continue
        kept = live(name, touched).join(rows.select(*keys), keys, "left_anti").join(
            moved.select("match_id", "after", F.lit(True).alias("moves")), "match_id", "left").withColumn(
            "month", F.when(F.col("moves"), F.col("after")).otherwise(F.col("month")))
        if name == "fact_match":  # the insert time of a stored match stays
            first = live(name, touched).select("match_id", F.col("created_at").alias("first"))
            rows = rows.join(first, "match_id", "left").withColumn("created_at", F.coalesce("first", "created_at"))
        merged = _stage(to_month_rows(name, kept).unionByName(to_month_rows(name, rows)), folder)
        place = _write(merged, folder, name)
        counts = {row.month: row["count"] for row in merged.groupBy("month").count().collect()}
        for month in touched:
            after[name, month] = counts.get(month, 0), f"{place}/in_month={month or _NO_MONTH}"
    _commit(spark, folder, version, week, after)
    return version


def to_month_rows(name: str, rows: DataFrame) -> DataFrame:
    return rows.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in WAREHOUSE[name].fields), "month")


def _stage(rows: DataFrame, folder: str) -> DataFrame:
    path = new_attempt(os.path.join(folder, "_staged"))
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


# --- many loads at once --------------------------------------------------------------

def load_history(spark: SparkSession, folder: str, batches: Mapping[str, DataFrame]) -> DataFrame:
    """Fill a new store from many weekly batches (tagged with ``LOAD_WEEK``) at once.

    Leaves the same versions as loading the weeks one by one, but needs one pass for each
    table instead of a few jobs for each week: a row's stay in a month is an interval of weeks, and a
    month is written as of every week in which an interval starts or ends there.
    Returns the written months: ``week_start``, ``table_name``, ``match_month``, ``rows``."""
    if path_exists(spark, os.path.join(folder, "_commits")):
        raise ValueError(f"{folder} holds facts already; load further weeks one by one")
    matches = _stage(batches["fact_match"].select("*", _month().alias("month"), date_key("full_date").alias("date_id")), folder)
    weeks = Window.partitionBy("match_id").orderBy(LOAD_WEEK)
    before = F.lag(F.struct("month")).over(weeks)
    homes = matches.select("match_id", LOAD_WEEK, "month", before.alias("before")).where(
        F.col("before").isNull() | ~F.col("before.month").eqNullSafe(F.col("month"))).select(
        "match_id", "month", F.col(LOAD_WEEK).alias("since"), F.lead(LOAD_WEEK).over(weeks).alias("until"))
    homes = _stage(homes, folder)
    log, places = None, {}
    for name in FACTS:
        by_key = Window.partitionBy(*MERGE_KEYS[name]).orderBy(LOAD_WEEK)
        rows = matches if name == "fact_match" else with_stat_id(batches[name])
        rows = reject_repeated_keys(rows, [*MERGE_KEYS[name], LOAD_WEEK]).withColumn("next", F.lead(LOAD_WEEK).over(by_key))
        if name == "fact_match":
            first = F.min(LOAD_WEEK).over(Window.partitionBy("match_id")) + F.expr(f"INTERVAL {LOAD_HOUR} HOURS")
            stays = rows.withColumn("created_at", first).withColumnsRenamed({LOAD_WEEK: "since", "next": "until"})
        else:
            stays = rows.join(homes, "match_id").withColumns({
                "since": F.greatest(LOAD_WEEK, "since"), "until": F.least("next", "until")}).where("until IS NULL OR since < until")
        stays = _stage(stays.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in WAREHOUSE[name].fields),
                                    "month", "since", "until"), folder)
        touched = stays.select(F.explode(F.array("since", "until")).alias("week"), F.col("month").alias("of")).where(
            "week IS NOT NULL").distinct()
        as_of = _stage(touched.join(stays, touched["of"].eqNullSafe(stays["month"]) & (F.col("since") <= F.col("week"))
                             & (F.col("until").isNull() | (F.col("week") < F.col("until")))).select(
            F.col("week").cast("date").alias("in_week"), *WAREHOUSE[name].fieldNames(), "month"), folder)
        places[name] = _write(as_of, folder, name, ("in_week",))
        counts = as_of.groupBy("in_week", F.col("month").alias("stored")).count()
        found = touched.join(counts, (F.col("week").cast("date") == F.col("in_week")) & F.col("of").eqNullSafe(F.col("stored")), "left").select(
            F.col("week").cast("date").alias("week_start"), F.lit(name).alias("table_name"), F.col("of").alias("match_month"),
            F.coalesce("count", F.lit(0)).cast("bigint").alias("rows"))
        log = found if log is None else log.unionByName(found)
    log = _stage(log, folder)
    months: dict[tuple, tuple] = {}
    by_week: dict[dt.date, list[Row]] = {}
    for row in log.collect():  # one row per week and month written: calendar entries, not facts
        by_week.setdefault(row.week_start, []).append(row)
    for version, week in enumerate(sorted(by_week), 1):
        for row in by_week[week]:
            months[row.table_name, row.match_month] = row.rows, (
                f"{places[row.table_name]}/in_week={week}/in_month={row.match_month or _NO_MONTH}")
        _commit(spark, folder, version, week, months)
    return log
