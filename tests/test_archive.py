"""The archive's files give back what landed, and the log adds up."""

from __future__ import annotations

from collections import Counter, defaultdict

from touchline import jobs
from touchline.plans.warehouse import LOAD_WEEK, weekly_star
from touchline.schemas import MERGE_KEYS, UPDATE_COLUMNS
from touchline.sources.landed import load_landed


def test_log_equals_loading_week_by_week(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = {(r.week_start, r.table_name): (r.inserted, r.changed, r.unchanged) for r in jobs.archive_replay(spark, folder).collect()}
    expected = defaultdict(Counter)
    for name, batches in weekly_star(load_landed(spark, folder), jobs.FOCUS_TEAM).tables().items():
        stored = {}
        columns = [c for c in UPDATE_COLUMNS[name] if c in batches.columns] + (["full_date"] if name == "fact_match" else [])
        for row in sorted(batches.collect(), key=lambda r: r[LOAD_WEEK]):
            key, now = tuple(row[k] for k in MERGE_KEYS[name]), tuple(row[c] for c in columns)
            what = "new" if key not in stored else "same" if name == "dim_date" or stored[key] == now else "changed"
            stored[key] = now
            expected[row[LOAD_WEEK].date(), name][what] += 1
    assert got == {key: (n["new"], n["changed"], n["same"]) for key, n in expected.items()}
    assert sum(changed for _, changed, _ in got.values()) > 0
