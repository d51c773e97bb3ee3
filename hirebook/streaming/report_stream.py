"""Hiring reports maintained while hire rows stream in.

Hires are read as a file stream of appended rows and joined to the static
dimensions (a stream-static join, so the dimensions are never state).  The
aggregate keeps one state row per report group, whose number is bounded by
the dimensions, not by the hires.  In complete mode each trigger emits the
whole report; ``foreachBatch`` writes it as that epoch's result, and the
newest epoch of a query is its current report.  No watermark is used: a late row with an
old hire date still counts in its quarter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirebook.functions.dates import in_year
from hirebook.schemas import HIRED_EMPLOYEES
from hirebook.sources.warehouse import FileSystem, latest_version, write_once
from hirebook.streaming.ingest_stream import checkpoint_query_id, start_stream


def hire_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                file_glob: str | None = None) -> DataFrame:
    """Hire rows as a stream of Parquet files arriving in ``source``."""
    reader = spark.readStream.schema(HIRED_EMPLOYEES.schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _result_dir(spark: SparkSession, checkpoint: str, out_dir: str) -> str:
    """Where the query of a checkpoint keeps its results; epochs restart at 0 with every new checkpoint."""
    return f"{out_dir}/query={checkpoint_query_id(spark, checkpoint)}"


def _run_complete(agg: DataFrame, finish, checkpoint: str, out_dir: str, available_now: bool, after_batch):
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        path = f"{_result_dir(batch.sparkSession, checkpoint, out_dir)}/epoch={batch_id}"
        if not write_once(finish(batch), path):
            # The result stands from before a stop, but Spark's state for this batch must still be built.
            batch.write.format("noop").mode("overwrite").save()
        if after_batch is not None:
            after_batch(batch_id)

    return start_stream(agg.writeStream.outputMode("complete").foreachBatch(each_batch), checkpoint, available_now)


def latest_result(spark: SparkSession, checkpoint: str, out_dir: str) -> DataFrame:
    """The current report of the query that owns ``checkpoint``."""
    results = _result_dir(spark, checkpoint, out_dir)
    epoch = latest_version(FileSystem(spark), results, "epoch")
    if epoch is None:
        raise LookupError(f"no result under {results}")
    return spark.read.parquet(f"{results}/epoch={epoch}")


def run_hires_by_quarter(spark: SparkSession, source: str, departments: DataFrame, jobs: DataFrame,
                         checkpoint: str, out_dir: str, year: int = 2021, max_files_per_trigger: int | None = None,
                         file_glob: str | None = None, available_now: bool = True, after_batch=None):
    """Keep the quarterly report current; ``after_batch(batch_id)`` is called once a result is written.

    With ``available_now`` the stream ends when the input is read, otherwise it keeps running.
    """
    hires = hire_stream(spark, source, max_files_per_trigger, file_glob).where(in_year(F.col("hire_date"), year))
    agg = (
        hires.join(departments.select("department_id", "department_name"), "department_id")
        .join(jobs.select("job_id", "job_title"), "job_id")
        .groupBy(F.col("department_name").alias("department"), F.col("job_title").alias("job"))
        .agg(*[F.count_if(F.quarter("hire_date") == q).cast("bigint").alias(f"Q{q}") for q in (1, 2, 3, 4)])
    )
    return _run_complete(agg, lambda b: b, checkpoint, out_dir, available_now, after_batch)


def run_departments_above_mean(spark: SparkSession, source: str, departments: DataFrame, checkpoint: str,
                               out_dir: str, year: int = 2021, max_files_per_trigger: int | None = None,
                               file_glob: str | None = None, available_now: bool = True, after_batch=None):
    """Keep the above-mean report current; the parameters are those of :func:`run_hires_by_quarter`."""
    hires = hire_stream(spark, source, max_files_per_trigger, file_glob).where(in_year(F.col("hire_date"), year))
    counts = (
        departments.select("department_id", "department_name")
        .join(hires.select("employee_id", "department_id"), "department_id")
        .groupBy(F.col("department_id").alias("id"), F.col("department_name").alias("name"))
        .agg(F.count("employee_id").alias("hired"))
    )

    def above_mean(batch: DataFrame) -> DataFrame:
        return batch.where(F.col("hired") > batch.agg(F.avg("hired")).scalar())

    return _run_complete(counts, above_mean, checkpoint, out_dir, available_now, after_batch)
