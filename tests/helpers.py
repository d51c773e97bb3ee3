"""Small in-memory tables for scenario tests."""

from __future__ import annotations

import datetime as dt
import json

from hirebook.schemas import API_REQUESTS, DEPARTMENTS, HIRED_EMPLOYEES, JOBS

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def requests_df(spark, rows):
    """rows: (request_id, endpoint, body or a Python list to encode, minutes after T0)."""
    data = []
    for rid, endpoint, body, minutes in rows:
        text = body if isinstance(body, str) else json.dumps(body)
        data.append((rid, endpoint, T0 + dt.timedelta(minutes=minutes), text))
    return spark.createDataFrame(data, API_REQUESTS)


def departments_df(spark, rows):
    return spark.createDataFrame(rows, DEPARTMENTS.schema)


def jobs_df(spark, rows):
    return spark.createDataFrame(rows, JOBS.schema)


def hires_df(spark, rows):
    return spark.createDataFrame(rows, HIRED_EMPLOYEES.schema)


def employee(name="Ana", hire_date="2021-07-27", department_id=1, job_id=1, **extra):
    record = {"name": name, "hire_date": hire_date, "department_id": department_id, "job_id": job_id}
    record.update(extra)
    return record
