"""Ask the stored warehouse in SQL, as it was after any weekly load.

Every weekly batch is kept as it was loaded, and a week is committed with a marker
once all its tables are written. A version is the merge of the batches up to its
week, so later loads never change what an earlier version answers.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.plans.star import FocusInputs, LazyStar
from touchline.plans.warehouse import LOAD_WEEK, replay_tables, weekly
from touchline.sources.files import complete_attempt, create_file, list_children, new_attempt
from touchline.sources.landed import Landed

#: The match list: every match whose date and teams the warehouse knows.
MATCH_LIST = """
SELECT m.match_id, d.full_date, d.season, m.competition, h.team_name AS home_team, a.team_name AS away_team,
       m.home_goals, m.away_goals, m.result
FROM fact_match m
JOIN dim_date d ON m.date_id = d.date_id
JOIN dim_team h ON m.home_team_id = h.team_id
JOIN dim_team a ON m.away_team_id = a.team_id
"""


def store_versions(spark: SparkSession, landed: Landed, folder: str, team_id: int) -> list[dt.date]:
    """Load every week in which anything landed into a new store; returns the weeks."""
    batches = weekly(landed)
    inputs = FocusInputs(batches.api, batches.fixtures, batches.stats, team_id, by=[LOAD_WEEK]).materialize(
        spark, os.path.join(folder, "_inputs"))
    for name, df in LazyStar(inputs).tables().items():
        df.write.parquet(new_attempt(os.path.join(folder, name)))
    weeks = batches.api.select(LOAD_WEEK).union(batches.fixtures.select(LOAD_WEEK)).union(batches.stats.select(LOAD_WEEK))
    found = sorted(row[0] for row in weeks.select(F.col(LOAD_WEEK).cast("date")).distinct().collect())  # one per week
    for week in found:
        create_file(spark, os.path.join(folder, "_commits", f"{week}.json"), "")
    return found


def tables_as_of(spark: SparkSession, folder: str, week: dt.date) -> dict[str, DataFrame]:
    """The seven tables after the load of ``week`` (its Monday)."""
    if f"{week}.json" not in list_children(spark, os.path.join(folder, "_commits")):
        raise ValueError(f"{folder} has no version of {week}")

    def batches(name: str) -> DataFrame:
        return spark.read.parquet(complete_attempt(spark, os.path.join(folder, name))).where(F.col(LOAD_WEEK) <= F.lit(week))

    return replay_tables(batches)


def ask(spark: SparkSession, question: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The answer to ``question``, SQL text over the names of ``tables``.

    The names are bound in the text alone, so answers over several versions can be combined."""
    bound = []
    for name, df in tables.items():
        view = f"{name}_{uuid.uuid4().hex}"
        df.createOrReplaceTempView(view)
        bound.append(f"{name} AS (SELECT * FROM {view})")
    return spark.sql(f"WITH {', '.join(bound)} SELECT * FROM ({question}\n)")


def last_of_each_year(weeks: list[dt.date]) -> list[dt.date]:
    return sorted({week.year: week for week in sorted(weeks)}.values())


def answers(spark: SparkSession, folder: str, weeks: list[dt.date], question: str = MATCH_LIST) -> DataFrame:
    """``question`` asked at each of ``weeks``, told apart by ``version``."""
    out: DataFrame | None = None
    for week in weeks:
        part = ask(spark, question, tables_as_of(spark, folder, week))
        part = part.select(F.lit(week).alias("version"), "*")
        out = part if out is None else out.unionByName(part)
    return out
