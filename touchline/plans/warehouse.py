"""Load the star tables into the warehouse and keep it current.

Tables are Parquet folders. A merge never rewrites a folder it reads: each
refresh writes a new version of every table and then commits it with a
small marker, so readers see either the previous version or the new one,
never a mix. Integrity is checked on the merged tables before the commit.

The weekly history of the landed feed can also be replayed in one job:
every builder runs per UTC week (``by=[load_week]``) and the merge of the
weeks in order reduces, per key, to a windowed pick (see
``operators.merge.replay_batches``).
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from touchline.functions.expressions import date_key, utc_week_start
from touchline.operators.integrity import violations
from touchline.operators.merge import insert_absent, replay_batches, upsert
from touchline.plans.star import FocusInputs, LazyStar, Star, StarTables, build_star
from touchline.schemas import LOAD_ORDER, MERGE_KEYS, UPDATE_COLUMNS, WAREHOUSE
from touchline.sources.files import complete_attempt, create_file, new_attempt, path_exists
from touchline.sources.landed import Landed

LOAD_WEEK = "load_week"
# A weekly batch is loaded at 06:00 UTC on the Monday that starts its week.
LOAD_HOUR = 6
_STAT_ID_SHIFT = 2 ** 32
# For ids that are too long to be packed: a multiplier that spreads them, and the largest prime below 2 ** 63.
_STAT_ID_FACTOR = 618033988749894847
_STAT_ID_PRIME = 2 ** 63 - 25


# A commit marker: the version, the run that made it, when, the rows written
# per table, and the folder holding that version's tables.
COMMIT_DDL = ("version int, run_id string, committed_at timestamp, rows map<string, bigint>, "
              "location string")


class IntegrityError(RuntimeError):
    """Merged tables break a key, not-null, length or foreign-key rule."""


class RefreshConflict(RuntimeError):
    """Another refresh committed the same version first."""


class RefreshInterrupted(RuntimeError):
    """A refresh stopped before its commit (raised by ``stop_after``)."""


def with_stat_id(facts: DataFrame) -> DataFrame:
    """A BIGINT statistics key that is the same on every load. Match ids below
    2 ** 31 and player ids below 2 ** 32 are packed into it, the match id in
    the high bits. Longer ids don't fit and are mixed into a negative number;
    among a million such rows, the odds that two share one are about one in 18 million."""
    match_id, player_id = F.col("match_id"), F.col("player_id")
    fits = match_id.between(0, _STAT_ID_SHIFT // 2 - 1) & player_id.between(0, _STAT_ID_SHIFT - 1)
    mixed = match_id.cast("decimal(19,0)") * F.lit(_STAT_ID_FACTOR).cast("decimal(18,0)") + player_id
    return facts.withColumn("stat_id", F.when(fits, match_id * F.lit(_STAT_ID_SHIFT) + player_id).otherwise(
        F.lit(-1) - F.pmod(mixed, F.lit(_STAT_ID_PRIME)).cast("long")))


def lookup_date_ids(matches: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Date keys of the stored date dimension; a date it lacks gives NULL.
    The dimension holds one row per calendar day at most, so it is
    broadcast."""
    dates = F.broadcast(dim_date.select("full_date", "date_id"))
    return matches.join(dates, "full_date", "left")


def to_warehouse(name: str, df: DataFrame) -> DataFrame:
    """Columns of a warehouse table, in order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in WAREHOUSE[name].fields])


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], WAREHOUSE[name])


# --- weekly replay ---------------------------------------------------------------

def weekly(landed: Landed) -> Landed:
    """The landed tables tagged with the UTC week (Monday 00:00) they arrived in."""
    return Landed(api=landed.api.withColumn(LOAD_WEEK, utc_week_start("called_at")),
                  fixtures=landed.fixtures.withColumn(LOAD_WEEK, utc_week_start("fetched_at")),
                  stats=landed.stats.withColumn(LOAD_WEEK, utc_week_start("fetched_at")))


def weekly_star(landed: Landed, team_id: int) -> Star:
    wk = weekly(landed)
    return build_star(wk.api, wk.fixtures, wk.stats, team_id, by=[LOAD_WEEK])


def replay_dimension(batches: DataFrame, name: str) -> DataFrame:
    keep = "first" if name == "dim_date" else "last"
    return to_warehouse(name, replay_batches(batches, MERGE_KEYS[name], LOAD_WEEK, keep))


def replay_fact_match(batches: DataFrame, dim_date: DataFrame) -> DataFrame:
    merged = replay_batches(batches, MERGE_KEYS["fact_match"], LOAD_WEEK, "last", first_batch_col="_first")
    merged = merged.withColumn("created_at", F.col("_first") + F.expr(f"INTERVAL {LOAD_HOUR} HOURS"))
    return to_warehouse("fact_match", lookup_date_ids(merged, dim_date))


def replay_player_facts(batches: DataFrame, name: str) -> DataFrame:
    return to_warehouse(name, with_stat_id(replay_batches(batches, MERGE_KEYS[name], LOAD_WEEK, "last")))


def replay_history(landed: Landed, team_id: int) -> dict[str, DataFrame]:
    """The seven warehouse tables after loading every weekly batch in order."""
    return replay_tables(weekly_star(landed, team_id).tables().get)


def replay_tables(batches: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
    """The seven warehouse tables, from the weekly batches that ``batches`` gives for a table's name."""
    dim_date = replay_dimension(batches("dim_date"), "dim_date")
    return {
        **{name: replay_dimension(batches(name), name) for name in ("dim_team", "dim_venue", "dim_player")},
        "dim_date": dim_date,
        "fact_match": replay_fact_match(batches("fact_match"), dim_date),
        **{name: replay_player_facts(batches(name), name) for name in ("fact_player_stat", "fact_gk_stat")},
    }


# --- one refresh --------------------------------------------------------------------

def staged_tables(star: StarTables) -> dict[str, DataFrame]:
    """The star tables as staged for loading (the match fact keeps its date
    and status until the date keys are looked up)."""
    return {
        **{n: to_warehouse(n, df) for n, df in star.tables().items()
           if n not in ("fact_match", "fact_player_stat", "fact_gk_stat")},
        "fact_match": star.fact_match,
        "fact_player_stat": to_warehouse("fact_player_stat", with_stat_id(star.fact_player_stat)),
        "fact_gk_stat": to_warehouse("fact_gk_stat", with_stat_id(star.fact_gk_stat)),
    }


def merge_into(current: Mapping[str, DataFrame], staged: Mapping[str, DataFrame],
               load_time: dt.datetime) -> dict[str, DataFrame]:
    """Merge staged tables into the stored ones: dimensions and facts are
    upserted on their keys, dates are inserted only when new, and the
    match fact gets its date keys from the merged date dimension and keeps
    the insert time of rows already stored."""
    out: dict[str, DataFrame] = {}
    for name in LOAD_ORDER:
        keys, cols = MERGE_KEYS[name], UPDATE_COLUMNS[name]
        if name == "dim_date":
            out[name] = insert_absent(current[name], staged[name], keys)
        elif name == "fact_match":
            batch = lookup_date_ids(staged[name], out["dim_date"]).withColumn(
                "created_at", F.lit(load_time).cast("timestamp"))
            merged = upsert(current[name], batch, keys, cols, keep_on_update=["created_at"])
            out[name] = to_warehouse(name, merged)
        else:
            extra = ["stat_id"] if "stat_id" in WAREHOUSE[name].fieldNames() else []
            out[name] = to_warehouse(name, upsert(current[name], staged[name], keys, [*cols, *extra]))
    return out


def committed_versions(spark: SparkSession, warehouse_dir: str) -> DataFrame | None:
    commits = os.path.join(warehouse_dir, "_commits")
    if not path_exists(spark, commits):
        return None
    return (spark.read.schema(COMMIT_DDL)
            .option("recursiveFileLookup", "true").json(commits))


def _latest_commit(spark: SparkSession, warehouse_dir: str):
    commits = committed_versions(spark, warehouse_dir)
    if commits is None:
        return None
    last = commits.orderBy(F.col("version").desc(), "location").take(1)
    return last[0] if last else None


def current_version(spark: SparkSession, warehouse_dir: str) -> tuple[int, str | None]:
    last = _latest_commit(spark, warehouse_dir)
    return (last["version"], last["run_id"]) if last else (0, None)


def read_warehouse(spark: SparkSession, warehouse_dir: str) -> dict[str, DataFrame]:
    """The committed tables (empty typed tables before the first commit)."""
    last = _latest_commit(spark, warehouse_dir)
    if last is None:
        return {n: empty_table(spark, n) for n in LOAD_ORDER}
    return {n: spark.read.schema(WAREHOUSE[n]).parquet(os.path.join(warehouse_dir, last["location"], n))
            for n in LOAD_ORDER}


@dataclass(frozen=True)
class RefreshOutcome:
    version: int
    run_id: str
    tables: dict[str, DataFrame]
    violations: DataFrame


def batch_id(landed: Landed) -> str:
    """Names what has landed: the rows of each table and the last call in it."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.max("request_seq"), F.lit(0)).alias("last")).first()
             for df in (landed.api, landed.fixtures, landed.stats)]
    return "-".join(f"{part['rows']}.{part['last']}" for part in parts)


def last_call(landed: Landed) -> dt.datetime | None:
    """When the newest call of the batch was made, in UTC."""
    epoch = landed.api.agg(F.max(F.unix_timestamp("called_at"))).first()[0]
    return None if epoch is None else dt.datetime.fromtimestamp(epoch, dt.timezone.utc)


def _staging(spark: SparkSession, warehouse_dir: str, run_id: str) -> str:
    """Where a run stages its tables: a new folder after each rejection, so
    that corrected data is built again."""
    staging, tries = os.path.join(warehouse_dir, "_staging", run_id), 1
    while path_exists(spark, os.path.join(staging, "_rejected")):
        tries += 1
        staging = os.path.join(warehouse_dir, "_staging", f"{run_id}-{tries}")
    return staging


def refresh(spark: SparkSession, landed: Landed, warehouse_dir: str, team_id: int,
            load_time: dt.datetime, run_id: str | None = None, fail_on_violation: bool = True,
            stop_after: str | None = None) -> RefreshOutcome:
    """Build, check and merge one load into the warehouse; safe to rerun.

    1. Stage the seven star tables under ``_staging/<run_id>``; a table
       whose write already completed is reused, so a restarted run resumes
       where the stopped one left off.
    2. Merge them into the committed tables and write version N+1.
    3. Check integrity on the merged version; with violations and
       ``fail_on_violation`` the version stays uncommitted and
       ``IntegrityError`` is raised. The next run stages anew.
    4. Commit version N+1 with a marker naming ``run_id``. If another
       refresh has committed that version, ``RefreshConflict`` is raised
       and a rerun merges into what it wrote.

    ``run_id`` defaults to one derived from what has landed. A run whose
    ``run_id`` is already committed changes nothing and reports the
    violations of the committed tables.
    ``stop_after`` names a table after whose staging the run stops, to
    exercise restarts.
    """
    run_id = run_id or batch_id(landed)
    version, _ = current_version(spark, warehouse_dir)
    commits = committed_versions(spark, warehouse_dir)
    if commits is not None and commits.where(F.col("run_id") == run_id).take(1):
        tables = read_warehouse(spark, warehouse_dir)
        return RefreshOutcome(version, run_id, tables, violations(tables))

    staging = _staging(spark, warehouse_dir, run_id)
    staged: dict[str, DataFrame] = {}
    inputs = FocusInputs(landed.api, landed.fixtures, landed.stats, team_id).materialize(
        spark, os.path.join(staging, "_inputs"))
    built = staged_tables(LazyStar(inputs))
    for name in LOAD_ORDER:
        base = os.path.join(staging, name)
        path = complete_attempt(spark, base)
        if path is None:
            path = new_attempt(base)
            built[name].write.parquet(path)
        staged[name] = spark.read.parquet(path)
        if stop_after == name:
            raise RefreshInterrupted(f"stopped after staging {name}")

    merged = merge_into(read_warehouse(spark, warehouse_dir), staged, load_time)
    new_version = version + 1
    # A folder of its own per attempt: an uncommitted attempt is never replaced.
    location = f"v{new_version:06d}-{uuid.uuid4().hex}"
    written, counts = {}, {}
    for name in LOAD_ORDER:
        path = os.path.join(warehouse_dir, location, name)
        observed = Observation(f"rows_{name}_{location}")
        merged[name].observe(observed, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        counts[name] = observed.get["rows"]
        written[name] = spark.read.schema(WAREHOUSE[name]).parquet(path)

    found = violations(written)
    if fail_on_violation and found.take(1):
        create_file(spark, os.path.join(staging, "_rejected"), "")
        raise IntegrityError(f"version {new_version} of {warehouse_dir} breaks integrity rules")
    marker = {"version": new_version, "run_id": run_id, "committed_at": dt.datetime.now(dt.timezone.utc).isoformat(),
              "rows": counts, "location": location}
    if not create_file(spark, os.path.join(warehouse_dir, "_commits", f"v{new_version:06d}.json"), json.dumps(marker)):
        raise RefreshConflict(f"version {new_version} of {warehouse_dir} was committed by another refresh")
    return RefreshOutcome(new_version, run_id, written, found)


def table_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and an order-independent content checksum per table."""
    parts = []
    for name in LOAD_ORDER:
        df = tables[name]
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"),
                            F.coalesce(F.sum(F.xxhash64(*df.columns) % 1000000007), F.lit(0))
                            .cast("bigint").alias("checksum"))
                     .select(F.lit(name).alias("table_name"), "rows", "checksum"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_counts(star: StarTables) -> DataFrame:
    """Rows of each built table, which a refresh into empty tables writes."""
    return row_counts_of(star.tables())


def row_counts_of(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def integrity_report(star: StarTables) -> DataFrame:
    """Violations in the seven built tables, with date keys on the match fact."""
    tables = star.tables()
    tables["fact_match"] = tables["fact_match"].withColumn("date_id", date_key("full_date"))
    return violations(tables)


def compare_tables(left: Mapping[str, DataFrame], right: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows on each side and whether both hold the same rows
    (as multisets, NULL equal to NULL)."""
    parts = []
    for name in left:
        a, b = left[name], right[name].select(*left[name].columns)
        diff = a.exceptAll(b).unionByName(b.exceptAll(a))
        for measure, df in (("written", a), ("read", b), ("differing", diff)):
            parts.append(df.agg(F.count(F.lit(1)).alias("n"))
                         .select(F.lit(name).alias("table_name"), F.lit(measure).alias("measure"), "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("table_name").agg(
        F.sum(F.when(F.col("measure") == "written", F.col("n"))).alias("rows_written"),
        F.sum(F.when(F.col("measure") == "read", F.col("n"))).alias("rows_read"),
        (F.sum(F.when(F.col("measure") == "differing", F.col("n"))) == 0).alias("identical"))


def register_views(spark: SparkSession, warehouse_dir: str, prefix: str = "") -> list[str]:
    """Temporary views of the committed tables, for SQL over the warehouse."""
    names = []
    for name, df in read_warehouse(spark, warehouse_dir).items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


def warehouse_star(spark: SparkSession, warehouse_dir: str) -> Star:
    """The committed tables in the shape the reports take: the match fact
    gets its match date back from the date dimension."""
    return stored_star(read_warehouse(spark, warehouse_dir))


def stored_star(t: Mapping[str, DataFrame]) -> Star:
    """Stored warehouse tables as a star for the reports."""
    matches = t["fact_match"].join(F.broadcast(t["dim_date"].select("date_id", "full_date")), "date_id", "left")
    return Star(dim_team=t["dim_team"], dim_venue=t["dim_venue"], dim_player=t["dim_player"],
                dim_date=t["dim_date"], fact_match=matches,
                fact_player_stat=t["fact_player_stat"], fact_gk_stat=t["fact_gk_stat"])
