"""The hiring report of all years, kept up to date from new hires alone.

Each refresh counts the hires that were committed since the last one, per
quarter, department id and job id, and stores the counts beside the table.
The report is the sum of these partial counts, joined to the current
departments and jobs when it is read, so hires are counted once however often
the report is refreshed.  A restored table starts a new generation and is
counted anew.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirebook.schemas import HIRED_EMPLOYEES, conform
from hirebook.session import use_utc
from hirebook.sources.warehouse import Warehouse, latest_version, write_once

REFRESHED_VIEW = "vw_hiring_report_refreshed"
_IDS = ["year", "quarter", "department_id", "job_id"]
_NAMES = ["year", "department", "job", "quarter"]
_BASE = "base"


class StoredReport:
    """The stored counts of one warehouse's hires.  One writer refreshes them at a time."""

    def __init__(self, warehouse: Warehouse, departments: DataFrame, jobs: DataFrame):
        self.warehouse, self.spark = warehouse, warehouse.spark
        self.departments, self.jobs = departments, jobs
        use_utc(self.spark)
        if warehouse.generation(HIRED_EMPLOYEES.name) is None:
            warehouse.create(HIRED_EMPLOYEES.name)

    def _folder(self) -> str:
        return f"{self.warehouse.root}/_hiring_report/gen={self.warehouse.generation(HIRED_EMPLOYEES.name)}"

    def _counts(self, below: int | None = None) -> DataFrame:
        """Stored partial counts, optionally only those of refreshes before one."""
        kept = f"{self._folder()}/refresh=*/counts"
        found = self.spark.read.option("basePath", self._folder()).parquet(kept)
        return found if below is None else found.where(F.col("refresh") < below)

    def _named(self, counts: DataFrame) -> DataFrame:
        """Counts by department name and job title; an id held by two rows counts for both."""
        return counts.join(self.departments, "department_id").join(self.jobs, "job_id").groupBy(
            "year", F.col("department_name").alias("department"), F.col("job_title").alias("job"), "quarter"
        ).agg(F.sum("hired").alias("hired"))

    def report(self) -> DataFrame:
        """``year, department, job, quarter, hired`` as of the last refresh."""
        return self._named(self._counts())

    def refresh(self) -> DataFrame:
        """Count the hires added since the last refresh, publish the report as a view and return what changed.

        One row for each figure that grew: ``year, department, job, quarter, hired_before, hired_after``.
        """
        wh, fs, folder = self.warehouse, self.warehouse.fs, self._folder()
        last = latest_version(fs, folder, "refresh")
        done = set() if last is None else {
            r["source"] for r in self.spark.read.parquet(f"{folder}/refresh={last}/sources").collect()}  # one row per commit
        table = wh.generation_dir(HIRED_EMPLOYEES.name)
        new = [d for d in fs.list_dirs(table) if d.startswith("commit=") and d not in done]
        parts = [self.spark.read.schema(HIRED_EMPLOYEES.schema).parquet(*[f"{table}/{d}" for d in new])] if new else []
        if _BASE not in done and HIRED_EMPLOYEES.name in wh.bases and wh.generation(HIRED_EMPLOYEES.name) == 0:
            parts.append(conform(self.spark.read.parquet(wh.bases[HIRED_EMPLOYEES.name]), HIRED_EMPLOYEES))
            new.append(_BASE)
        number = 0 if last is None else last + 1
        if parts:
            hires = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
            counts = hires.where("hire_date IS NOT NULL AND department_id IS NOT NULL AND job_id IS NOT NULL").groupBy(
                F.year("hire_date").alias("year"), F.quarter("hire_date").alias("quarter"), "department_id", "job_id"
            ).agg(F.count(F.lit(1)).alias("hired"))
            staging = f"{folder}/_staging-{uuid.uuid4().hex}"
            write_once(counts, f"{staging}/counts")
            write_once(self.spark.createDataFrame([(s,) for s in sorted(done | set(new))], "source string").coalesce(1), f"{staging}/sources")
            fs.rename(staging, f"{folder}/refresh={number}")
        self._named(self._counts()).createOrReplaceTempView(REFRESHED_VIEW)
        added = self._named(self._counts().where(F.col("refresh") == number))
        before = self._named(self._counts(below=number)).withColumnRenamed("hired", "stored")
        same = [added[c].eqNullSafe(before[c]) for c in _NAMES]
        was = F.coalesce("stored", F.lit(0))
        return added.join(before, same, "left").select(
            *[added[c] for c in _NAMES], was.alias("hired_before"), (was + F.col("hired")).alias("hired_after"))
