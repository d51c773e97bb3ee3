"""Data-quality checks over the hiring tables.

Each check is one aggregate or join.  Aggregates on keys such as
``employee_id`` combine map-side first, so a key repeated many times costs
one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIRE_COLUMNS = ["employee_id", "name", "hire_date", "department_id", "job_id"]


def orphan_hires(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Hires whose department or job id is null or matches no dimension row."""
    dept = departments.where(F.col("department_id").isNotNull()).select(
        F.col("department_id").alias("_d")).distinct().withColumn("_dept", F.lit(True))
    job = jobs.where(F.col("job_id").isNotNull()).select(F.col("job_id").alias("_j")).distinct().withColumn(
        "_job", F.lit(True))
    flagged = (
        hires.join(dept, F.col("department_id") == F.col("_d"), "left")
        .join(job, F.col("job_id") == F.col("_j"), "left")
        .select(*HIRE_COLUMNS, F.col("_dept").isNull().alias("missing_department"),
                F.col("_job").isNull().alias("missing_job"))
    )
    return flagged.where(F.col("missing_department") | F.col("missing_job"))


def duplicate_employee_ids(hires: DataFrame) -> DataFrame:
    """Employee ids held by more than one hire row, with distinct row counts.

    Rows are first folded to distinct rows with their counts, so the second
    aggregate sees at most one row per distinct hire.
    """
    distinct = hires.where(F.col("employee_id").isNotNull()).groupBy(*HIRE_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n"))
    return (
        distinct.groupBy("employee_id")
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") > 1)
    )


def repeated_hire_rows(hires: DataFrame) -> DataFrame:
    """Hire rows stored more than once (nulls compare equal), with copies."""
    return (
        hires.groupBy(*HIRE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def duplicate_dimension_ids(departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Dimension ids held by more than one row, with their distinct labels."""

    def dups(df: DataFrame, table: str, id_col: str, label: str) -> DataFrame:
        return (
            df.where(F.col(id_col).isNotNull())
            .groupBy(F.col(id_col).alias("id"))
            .agg(F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_set(label)).alias("labels"))
            .where(F.col("rows") > 1)
            .select(F.lit(table).alias("table_name"), "id", "rows", "labels")
        )

    return dups(departments, "departments", "department_id", "department_name").unionByName(
        dups(jobs, "jobs", "job_id", "job_title"))


def department_name_collisions(departments: DataFrame) -> DataFrame:
    """Department names shared by two or more distinct ids."""
    return (
        departments.where(F.col("department_name").isNotNull() & F.col("department_id").isNotNull())
        .groupBy("department_name")
        .agg(F.array_sort(F.collect_set("department_id")).alias("ids"))
        .where(F.size("ids") >= 2)
    )


def approx_distinct_employees_per_department(hires: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct employee ids per department id.

    ``relative_sd`` 0.01 keeps each estimate well inside a 5% error; the
    sketch is a fixed-size buffer per group, merged map-side.
    """
    return (
        hires.where(F.col("department_id").isNotNull())
        .groupBy("department_id")
        .agg(F.approx_count_distinct("employee_id", relative_sd).cast("bigint").alias("distinct_employees"))
    )
