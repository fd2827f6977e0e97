"""Loads touch only the months of their keys, and end with the facts of a full merge."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from touchline import jobs
from touchline.plans import fact_months, warehouse
from touchline.sources.landed import load_landed

MONTHS = ["week_start", "table_name", "match_month", "rows"]


@pytest.fixture(scope="module")
def batches(spark, data_dir, tmp_path_factory):
    star = warehouse.weekly_star(load_landed(spark, os.path.join(data_dir, "odd")), jobs.FOCUS_TEAM).tables()
    out = {}
    for name in fact_months.FACTS:
        path = str(tmp_path_factory.mktemp("batches") / name)
        star[name].write.parquet(path)
        out[name] = spark.read.parquet(path)
    return out


def _loop(batches):
    """The written months, by merging week after week in Python."""
    by_week = defaultdict(lambda: defaultdict(list))
    for name, df in batches.items():
        for row in df.collect():
            by_week[row.load_week][name].append(row)
    month_of, stored, out = {}, defaultdict(dict), []
    for week in sorted(by_week):
        now = by_week[week]
        moved = dict(month_of)
        for row in now["fact_match"]:
            month_of[row.match_id] = row.full_date and row.full_date.replace(day=1)
        for name in fact_months.FACTS:
            touched = set()
            for key in stored[name]:
                if moved[key[0]] != month_of[key[0]]:
                    touched |= {moved[key[0]], month_of[key[0]]}
            for row in now[name]:
                key = (row.match_id,) if name == "fact_match" else (row.match_id, row.player_id)
                if key in stored[name]:
                    touched.add(moved[key[0]])
                touched.add(month_of[key[0]])
                stored[name][key] = row
            out += [(week.date(), name, month, sum(month_of[k[0]] == month for k in stored[name])) for month in touched]
    return sorted(out, key=str)


def test_history_writes_the_months_that_a_loop_touches(spark, batches, data_dir, tmp_path):
    folder = str(tmp_path / "store")
    log = fact_months.load_history(spark, folder, batches)
    assert sorted(map(tuple, log.select(MONTHS).collect()), key=str) == _loop(batches)
    merged = warehouse.replay_history(load_landed(spark, os.path.join(data_dir, "odd")), jobs.FOCUS_TEAM)
    stored = fact_months.read_facts(spark, folder)
    same = warehouse.compare_tables(stored, {name: merged[name] for name in stored}).collect()
    assert all(row.identical and row.rows_read for row in same)
    with pytest.raises(ValueError, match="one by one"):
        fact_months.load_history(spark, folder, batches)
    with pytest.raises(ValueError, match="no version 9999"):
        fact_months.read_facts(spark, folder, 9999)


def test_weeks_one_by_one_equal_all_at_once(spark, batches, tmp_path):
    """Made-up weeks: a match is postponed to another month, one has no date, lines are corrected."""
    first, second, third = (dt.datetime(2024, 1, 1) + dt.timedelta(weeks=i) for i in range(3))
    schema = batches["fact_match"].schema
    blank = {f.name: None for f in schema}

    def match(week, match_id, day, goals):
        return {**blank, "load_week": week, "match_id": match_id, "full_date": day, "home_goals": goals}

    jan, feb, mar = dt.date(2024, 1, 9), dt.date(2024, 2, 3), dt.date(2024, 3, 3)
    rows = {"fact_match": [match(first, 1, jan, None), match(first, 2, feb, None), match(first, 4, mar, 1), match(second, 1, feb, 1),
                           match(second, 3, None, 0), match(third, 3, feb, 2)]}
    for name in fact_months.FACTS[1:]:
        lines = [(first, 1, 7), (first, 4, 7), (second, 3, 7), (second, 3, 8), (third, 3, 8)]
        rows[name] = [{**{f.name: None for f in batches[name].schema}, "load_week": w, "match_id": m, "player_id": p,
                       "minutes_played": w.day} for w, m, p in lines]
    made = {name: spark.createDataFrame([tuple(r[f.name] for f in batches[name].schema) for r in rows[name]], batches[name].schema)
            for name in rows}
    at_once, in_turn = str(tmp_path / "at-once"), str(tmp_path / "in-turn")
    log = fact_months.load_history(spark, at_once, made)
    assert sorted(map(tuple, log.select(MONTHS).collect()), key=str) == _loop(made)
    seen = {}
    for version, week in enumerate((first, second, third), 1):
        batch = {name: df.where(F.col("load_week") == week).drop("load_week") for name, df in made.items()}
        for _ in range(2):  # the second time changes nothing
            assert fact_months.load_week(spark, in_turn, week.date(), batch) == version
        marker = fact_months._months(fact_months._marker(spark, in_turn))
        written = {key for key, value in marker.items() if seen.get(key) != value}
        touched = {(row.table_name, row.match_month) for row in log.collect() if row.week_start == week.date() and row.rows}
        assert written == touched
        seen = marker
        same = warehouse.compare_tables(fact_months.read_facts(spark, in_turn, version), fact_months.read_facts(spark, at_once, version))
        assert all(row.identical for row in same.collect())
