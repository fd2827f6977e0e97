"""Jobs against their DuckDB statements on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest
from touchline import jobs
from touchline.plans import sql_statements

TABLES = ("api_responses", "fixture_feed", "player_stat_feed")


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (float, decimal.Decimal)):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _sorted(rows):
    """Rows sorted by their non-float values (floats are compared with a
    tolerance afterwards, so they stay out of the sort key)."""
    norm = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(norm, key=lambda r: repr(tuple(None if isinstance(v, float) else v for v in r)))


def _same(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None or not math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9):
                    if u != v:
                        return False
            elif u != v:
                return False
    return True


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(sql_statements()))
def test_job_matches_its_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    df = getattr(jobs, name)(spark, folder)
    rel = _duck(folder).sql(sql_statements()[name])
    assert [c.lower() for c in rel.columns] == df.columns
    got, expected = _sorted(df.collect()), _sorted(rel.fetchall())
    assert len(got) == len(expected)
    assert _same(got, expected), next((g, e) for g, e in zip(got, expected) if not _same([g], [e]))
