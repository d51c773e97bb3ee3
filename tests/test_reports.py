"""Reports on a small golden case, built through the history loader."""

from __future__ import annotations

import pytest

from helpers import departments_df, jobs_df
from hirebook.plans import history_load as hl
from hirebook.plans import reports
from hirebook.schemas import LOAD_MANIFEST, SOURCE_LINES

DEPARTMENTS = ["1,Sales", "2,Legal", "3,Support", "4,Training", "5,Sales"]
JOBS = ["1,Analyst", "2,Engineer"]
# Made-up hires with the edge cases the reports must handle.
HIRES = [
    "1,Ana,2021-01-01T00:00:00Z,1,1",
    "2,Bo,2021-03-31T23:59:59Z,1,1",
    "3,Cy,2021-04-01,1,2",
    "4,Di,2021-12-31T23:59:59,1,",
    "5,Ed,2021-07-15T10:00:00Z,2,1",
    "6,,2021-10-01T00:00:00Z,2,99",
    "7,Flo,2021-11-05T08:00:00Z,5,1",
    "8,Gus,2021-05-05T08:00:00Z,3,2",
    ",Hal,2021-08-08T08:00:00Z,3,2",
    "10,Io,2022-01-01T00:00:00Z,2,1",
    "11,Jo,,2,1",
    "12,Kit,2021-06-01T00:00:00Z,,1",
    "13,Lu,2021-12-31T23:30:00-02:00,2,1",
]


@pytest.fixture()
def golden(spark):
    manifest = spark.createDataFrame(
        [("d.csv", "departments", ["department_id", "department_name"]), ("j.csv", "jobs", ["job_id", "job_title"]),
         ("e.csv", "hired_employees", ["employee_id", "name", "hire_date", "department_id", "job_id"])],
        LOAD_MANIFEST)
    lines = spark.createDataFrame(
        [(f, i + 1, t) for f, rows in (("d.csv", DEPARTMENTS), ("j.csv", JOBS), ("e.csv", HIRES))
         for i, t in enumerate(rows)], SOURCE_LINES)
    tables = hl.history_tables(hl.scan_history(manifest, lines))
    return tables["hired_employees"], tables["departments"], tables["jobs"]


def test_hires_by_quarter_golden(golden):
    h, d, j = golden
    got = [tuple(r) for r in reports.hires_by_quarter(h, d, j, 2021).collect()]
    assert got == [("Legal", "Analyst", 0, 0, 1, 0), ("Sales", "Analyst", 2, 0, 0, 1),
                   ("Sales", "Engineer", 0, 1, 0, 0), ("Support", "Engineer", 0, 1, 1, 0)]


def test_departments_above_mean_golden(golden):
    h, d, _ = golden
    assert [tuple(r) for r in reports.departments_above_mean(h, d, 2021).collect()] == [(1, "Sales", 4)]
    counts = sorted(tuple(r) for r in reports.hires_per_department(h, d, 2021).collect())
    assert counts == [(1, "Sales", 4), (2, "Legal", 2), (3, "Support", 1), (5, "Sales", 1)]
    assert tuple(reports.mean_hires_per_department(h, d, 2021).first()) == (4, 2.0)


def test_equal_counts_give_no_rows(spark):
    from helpers import hires_df
    import datetime as dt
    d = departments_df(spark, [(1, "A"), (2, "B")])
    h = hires_df(spark, [(1, "x", dt.datetime(2021, 1, 1), 1, 1), (2, "y", dt.datetime(2021, 2, 1), 2, 1)])
    assert reports.departments_above_mean(h, d, 2021).count() == 0
    assert tuple(reports.mean_hires_per_department(h, d, 1999).first()) == (0, None)


def test_sort_is_by_code_point_with_nulls_first(spark):
    from helpers import hires_df
    import datetime as dt
    d = departments_df(spark, [(1, "b"), (2, "B"), (3, None), (4, "é")])
    j = jobs_df(spark, [(1, "x")])
    h = hires_df(spark, [(i, "n", dt.datetime(2021, 3, 1), i, 1) for i in (1, 2, 3, 4)])
    assert [r.department for r in reports.hires_by_quarter(h, d, j, 2021).collect()] == [None, "B", "b", "é"]


def test_moving_average_fills_gaps(spark):
    from helpers import hires_df
    import datetime as dt
    d = departments_df(spark, [(1, "A")])
    h = hires_df(spark, [(1, "x", dt.datetime(2020, 1, 1), 1, 1), (2, "y", dt.datetime(2020, 10, 1), 1, 1),
                         (None, "z", dt.datetime(2020, 10, 2), 1, 1)])
    got = [(r.year, r.quarter, r.hired, r.moving_avg) for r in
           reports.hires_moving_average(h, d, 2).orderBy("year", "quarter").collect()]
    assert got == [(2020, 1, 1, 1.0), (2020, 2, 0, 0.5), (2020, 3, 0, 0.0), (2020, 4, 1, 0.5)]


def _plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_report_plans_push_the_year_and_use_no_python(spark, data_root):
    path = str(data_root / "sf0.001")
    h = spark.read.parquet(f"{path}/hired_employees.parquet")
    d = spark.read.parquet(f"{path}/departments.parquet")
    j = spark.read.parquet(f"{path}/jobs.parquet")
    for df in (reports.hires_by_quarter(h, d, j, 2021), reports.departments_above_mean(h, d, 2021)):
        plan = _plan(df)
        assert "GreaterThanOrEqual(hire_date,2021-01-01" in plan
        assert "LessThan(hire_date,2022-01-01" in plan
        assert "Python" not in plan and "ArrowEval" not in plan
        schemas = [p.split(">")[0] for p in plan.split("ReadSchema: struct<")[1:]]
        hire_scans = [s for s in schemas if "hire_date" in s]
        assert hire_scans and all("name:string" not in s for s in hire_scans)
