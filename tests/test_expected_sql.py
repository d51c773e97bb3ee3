"""Each job that has an expected-result SQL file against DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
import pytest

from hirebook import jobs
from hirebook.expected_sql import expected_sql

TABLES = ["departments", "jobs", "hired_employees", "load_manifest", "source_lines", "api_requests"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.mark.parametrize("name", sorted(expected_sql()))
def test_job_matches_expected_sql(spark, data_dir, name):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    expected = Counter(tuple(_norm(x) for x in r) for r in con.execute(expected_sql()[name]).fetchall())
    got = Counter(tuple(_norm(x) for x in r) for r in getattr(jobs, name)(spark, data_dir).collect())
    assert got == expected


def test_sorted_reports_keep_their_order(spark, data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    for name in ("hires_by_quarter", "departments_above_mean"):
        expected = [tuple(_norm(x) for x in r) for r in con.execute(expected_sql()[name]).fetchall()]
        got = [tuple(_norm(x) for x in r) for r in getattr(jobs, name)(spark, data_dir).collect()]
        assert got == expected, name
