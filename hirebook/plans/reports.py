"""Hiring reports.

Each report is a lazy DataFrame over the three tables.  The year filter is a
half-open timestamp range, so it reaches the Parquet scan as pushed filters;
the dimension joins are equi-joins that Catalyst broadcasts from the
dimensions' statistics, so the hires are never shuffled for them; the
counts are hash aggregates with a partial (map-side) step, so a department
holding a large share of all hires costs one combine per task, not one
overloaded task.

Semantics kept from the service:

* the quarterly report groups by department *name* and job *title*, so two
  departments sharing a name merge into one row, while the per-department
  counts group by id and name;
* a dimension id held by two rows doubles its hires;
* the quarterly report counts rows; the per-department report counts
  non-null employee ids and never consults jobs;
* the mean covers only departments that hired in the year, and the threshold
  is strict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirebook.functions.dates import in_year

QUARTER_VIEW = "vw_hiring_quarter_2021"
DEPARTMENTS_TOP_VIEW = "vw_departaments_top_2021"
ALL_YEARS_VIEW = "vw_hiring_quarter_all_years"


def _quarter_counts(quarter: Column) -> list[Column]:
    return [F.count_if(quarter == q).cast("bigint").alias(f"Q{q}") for q in (1, 2, 3, 4)]


def hires_enriched(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every hire joined to each department and job row of equal id."""
    return hires.join(departments, "department_id").join(jobs, "job_id").select(
        "employee_id", "name", "hire_date", "department_id", "department_name", "job_id", "job_title"
    )


def hires_by_quarter(hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = 2021,
                     sort: bool = True) -> DataFrame:
    """Hires of ``year`` per department name and job title, by quarter."""
    pairs = (
        hires.where(in_year(F.col("hire_date"), year))
        .select("hire_date", "department_id", "job_id")
        .join(departments.select("department_id", "department_name"), "department_id")
        .join(jobs.select("job_id", "job_title"), "job_id")
    )
    out = pairs.groupBy(
        F.col("department_name").alias("department"), F.col("job_title").alias("job")
    ).agg(*_quarter_counts(F.quarter("hire_date")))
    return out.orderBy(F.asc_nulls_first("department"), F.asc_nulls_first("job")) if sort else out


def hires_by_year_quarter(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """The quarterly report for every year that has hires, in one pass."""
    pairs = (
        hires.where(F.col("hire_date").isNotNull())
        .select("hire_date", "department_id", "job_id")
        .join(departments.select("department_id", "department_name"), "department_id")
        .join(jobs.select("job_id", "job_title"), "job_id")
    )
    return pairs.groupBy(
        F.year("hire_date").alias("year"), F.col("department_name").alias("department"), F.col("job_title").alias("job")
    ).agg(*_quarter_counts(F.quarter("hire_date")))


def hires_per_department(hires: DataFrame, departments: DataFrame, year: int = 2021) -> DataFrame:
    """Non-null employee ids hired in ``year`` per department id and name."""
    pairs = departments.select("department_id", "department_name").join(
        hires.where(in_year(F.col("hire_date"), year)).select("employee_id", "department_id"), "department_id"
    )
    return pairs.groupBy(F.col("department_id").alias("id"), F.col("department_name").alias("name")).agg(
        F.count("employee_id").alias("hired")
    )


def mean_hires_per_department(hires: DataFrame, departments: DataFrame, year: int = 2021) -> DataFrame:
    """The number of hiring departments and their mean hires (null if none)."""
    return hires_per_department(hires, departments, year).agg(
        F.count(F.lit(1)).alias("departments"), F.avg("hired").cast("double").alias("mean_hired")
    )


def departments_above_mean(hires: DataFrame, departments: DataFrame, year: int = 2021,
                           sort: bool = True) -> DataFrame:
    """Departments that hired strictly more than the mean in ``year``.

    The mean is an uncorrelated scalar subquery over the grouped counts, which
    hold one row per department, so it never moves hire rows.
    """
    counts = hires_per_department(hires, departments, year)
    out = counts.where(F.col("hired") > counts.agg(F.avg("hired")).scalar())
    return out.orderBy(F.desc("hired"), F.asc("id"), F.asc_nulls_first("name")) if sort else out


def hires_by_quarter_cumulative(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Year-to-date hires per department and job at the end of each quarter."""
    totals, so_far = [], F.lit(0).cast("bigint")
    for q in (1, 2, 3, 4):
        so_far = so_far + F.col(f"Q{q}")
        totals.append(F.struct(F.lit(q).alias("quarter"), so_far.alias("hired_to_date")))
    return hires_by_year_quarter(hires, departments, jobs).select(
        "year", "department", "job", F.inline(F.array(*totals)))


def departments_above_mean_all_years(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """The above-mean report for every year, each year against its own mean."""
    pairs = departments.select("department_id", "department_name").join(
        hires.where(F.col("hire_date").isNotNull()).select("employee_id", "department_id", "hire_date"),
        "department_id",
    )
    counts = pairs.groupBy(
        F.year("hire_date").alias("year"), F.col("department_id").alias("id"), F.col("department_name").alias("name")
    ).agg(F.count("employee_id").alias("hired"))
    means = counts.groupBy("year").agg(F.avg("hired").alias("_mean"))
    return counts.join(means, "year").where(F.col("hired") > F.col("_mean")).select("year", "id", "name", "hired")


def hires_moving_average(hires: DataFrame, departments: DataFrame, k: int = 4) -> DataFrame:
    """Quarterly hires per department with a trailing mean over ``k`` quarters.

    Quarters run without gaps from each department's first to its last
    quarter with a hire, so a window of ``k`` rows is ``k`` quarters.  The
    window is partitioned by department, whose rows number its quarters, not
    its hires.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    pairs = departments.select("department_id", "department_name").join(
        hires.where(F.col("hire_date").isNotNull()).select("employee_id", "department_id", "hire_date"),
        "department_id",
    )
    qi = F.year("hire_date") * 4 + F.quarter("hire_date") - 1
    counts = pairs.groupBy("department_id", "department_name", qi.alias("qi")).agg(
        F.count("employee_id").alias("hired")
    )
    spans = counts.groupBy("department_id", "department_name").agg(F.min("qi").alias("lo"), F.max("qi").alias("hi"))
    grid = spans.select(F.col("department_id").alias("g_id"), F.col("department_name").alias("g_name"),
                        F.explode(F.sequence("lo", "hi")).alias("g_qi"))
    keys = [F.col("g_id").eqNullSafe(F.col("department_id")), F.col("g_name").eqNullSafe(F.col("department_name")),
            F.col("g_qi") == F.col("qi")]
    filled = grid.join(counts, keys, "left").select(
        F.col("g_id").alias("department_id"), F.col("g_name").alias("department_name"), F.col("g_qi").alias("qi"),
        F.coalesce(F.col("hired"), F.lit(0)).alias("hired"),
    )
    w = Window.partitionBy("department_id", "department_name").orderBy("qi").rowsBetween(-(k - 1), 0)
    return filled.select(
        "department_id",
        "department_name",
        F.floor(F.col("qi") / 4).cast("int").alias("year"),
        (F.col("qi") % 4 + 1).cast("int").alias("quarter"),
        F.col("hired").cast("bigint").alias("hired"),
        F.avg("hired").over(w).cast("double").alias("moving_avg"),
    )


# The published views, as SQL text over each table's current files so that
# they see rows appended after they are created.
QUARTER_VIEW_SQL = """
SELECT d.department_name, j.job_title,
       CAST(count_if(quarter(e.hire_date) = 1) AS BIGINT) AS Q1,
       CAST(count_if(quarter(e.hire_date) = 2) AS BIGINT) AS Q2,
       CAST(count_if(quarter(e.hire_date) = 3) AS BIGINT) AS Q3,
       CAST(count_if(quarter(e.hire_date) = 4) AS BIGINT) AS Q4
FROM ({hires}) e
JOIN ({departments}) d ON e.department_id = d.department_id
JOIN ({jobs}) j ON e.job_id = j.job_id
WHERE e.hire_date >= TIMESTAMP'{year}-01-01 00:00:00 UTC' AND e.hire_date < TIMESTAMP'{next_year}-01-01 00:00:00 UTC'
GROUP BY d.department_name, j.job_title
"""

ALL_YEARS_VIEW_SQL = """
SELECT year(e.hire_date) AS year, d.department_name AS department, j.job_title AS job,
       CAST(count_if(quarter(e.hire_date) = 1) AS BIGINT) AS Q1,
       CAST(count_if(quarter(e.hire_date) = 2) AS BIGINT) AS Q2,
       CAST(count_if(quarter(e.hire_date) = 3) AS BIGINT) AS Q3,
       CAST(count_if(quarter(e.hire_date) = 4) AS BIGINT) AS Q4
FROM ({hires}) e
JOIN ({departments}) d ON e.department_id = d.department_id
JOIN ({jobs}) j ON e.job_id = j.job_id
WHERE e.hire_date IS NOT NULL
GROUP BY year(e.hire_date), d.department_name, j.job_title
"""

DEPARTMENTS_TOP_VIEW_SQL = """
WITH counts AS (
  SELECT d.department_id AS id, d.department_name AS name, count(e.employee_id) AS hired
  FROM ({departments}) d
  JOIN ({hires}) e ON e.department_id = d.department_id
  WHERE e.hire_date >= TIMESTAMP'{year}-01-01 00:00:00 UTC' AND e.hire_date < TIMESTAMP'{next_year}-01-01 00:00:00 UTC'
  GROUP BY d.department_id, d.department_name
)
SELECT id, name, hired FROM counts WHERE hired > (SELECT avg(hired) FROM counts)
"""


def create_report_views(spark, hires_sql: str, departments_sql: str, jobs_sql: str, year: int = 2021,
                        quarter_view: str = QUARTER_VIEW, top_view: str = DEPARTMENTS_TOP_VIEW,
                        in_catalog: bool = False) -> tuple[str, str]:
    """Create or replace both report views over the given table SQL sources.

    The views end with the session, or, with ``in_catalog``, stay in the
    session's catalog, where other sessions and dashboards can read them.
    """
    kind = "VIEW" if in_catalog else "TEMP VIEW"
    params = dict(hires=hires_sql, departments=departments_sql, jobs=jobs_sql, year=year, next_year=year + 1)
    spark.sql(f"CREATE OR REPLACE {kind} `{quarter_view}` AS {QUARTER_VIEW_SQL.format(**params)}")
    spark.sql(f"CREATE OR REPLACE {kind} `{top_view}` AS {DEPARTMENTS_TOP_VIEW_SQL.format(**params)}")
    return quarter_view, top_view


def create_all_years_view(spark, hires_sql: str, departments_sql: str, jobs_sql: str,
                          view: str = ALL_YEARS_VIEW) -> str:
    """Create or replace the quarterly report of every year as a catalog view."""
    text = ALL_YEARS_VIEW_SQL.format(hires=hires_sql, departments=departments_sql, jobs=jobs_sql)
    spark.sql(f"CREATE OR REPLACE VIEW `{view}` AS {text}")
    return view
