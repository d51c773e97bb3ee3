"""Continuous validated ingest with Structured Streaming.

Requests are read as a file stream and each micro-batch runs the batch
insert plan (:func:`apply_requests`) in ``foreachBatch``.  Commits are named
``<query id>-<batch id>``:

* a micro-batch replayed after a failure finds its finished commits and
  writes them no second time, and its base ids are read without that commit,
  so the replay numbers exactly as the first attempt did;
* the query id comes from the checkpoint, so a restart with the same
  checkpoint resumes where it stopped, while a new checkpoint gets a new id
  and can never overwrite commits of an earlier query (micro-batch ids
  restart at 0).

Nothing is overwritten or removed: every write goes to a new folder or is
skipped when an earlier attempt finished it.

Every request is gated on its own records, never on its micro-batch, and id
checks use the dimension tables as given.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirebook.operators.validation import validate
from hirebook.plans.ingest import INSERT_LOG, apply_requests
from hirebook.schemas import API_REQUESTS
from hirebook.sources.requests import decode_requests
from hirebook.sources.warehouse import FileSystem, Warehouse, write_once


def checkpoint_query_id(spark: SparkSession, checkpoint: str) -> str:
    """The streaming query id a checkpoint records in its ``metadata`` file."""
    text = "\n".join(r.value for r in spark.read.text(f"{checkpoint.rstrip('/')}/metadata").collect())
    return json.loads(text)["id"]


def start_stream(writer, checkpoint: str, available_now: bool):
    """Start a stream; with ``available_now``, return once it has read all its input."""
    writer = writer.option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def request_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                   file_glob: str | None = None) -> DataFrame:
    """Request rows as a stream of Parquet files arriving in ``source``.

    ``file_glob`` limits the files taken from the folder (for example one
    table's file in a folder of tables).
    """
    reader = spark.readStream.schema(API_REQUESTS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_validated_ingest(
    spark: SparkSession,
    warehouse: Warehouse,
    source: str,
    departments: DataFrame,
    jobs: DataFrame,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
    after_batch=None,
    endpoints: list[str] | None = None,
):
    """Start (and, with ``available_now``, finish) the ingest stream.

    ``after_batch(batch_id, run)``, when given, is called after each
    micro-batch has written its commits and before Spark marks the batch
    done (for metrics or alerts); if it raises, the stream stops and the
    batch is replayed on restart.  ``endpoints`` limits the requests taken.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        qid = checkpoint_query_id(batch.sparkSession, checkpoint)
        run = apply_requests(batch.sparkSession, warehouse, batch, departments, jobs, endpoints,
                             token=f"{qid}-{batch_id}")
        if after_batch is not None:
            after_batch(batch_id, run)

    requests = request_stream(spark, source, max_files_per_trigger, file_glob)
    return start_stream(requests.writeStream.foreachBatch(each_batch), checkpoint, available_now)


def insert_log(spark: SparkSession, warehouse: Warehouse, log_table: str = "insert_log") -> DataFrame:
    """Every record the stream inserted (all commits of the log); no rows before the first request arrives."""
    return committed(spark, f"{warehouse.root}/{log_table}", INSERT_LOG)


def run_reject_counts(
    spark: SparkSession,
    source: str,
    departments: DataFrame,
    jobs: DataFrame,
    checkpoint: str,
    counts_dir: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
    available_now: bool = True,
):
    """Count rejected requests per endpoint and reported rule, as they arrive.

    Each micro-batch writes its counts (at most one row per endpoint and
    rule) as its own commit; the running count is the sum over commits.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        qid = checkpoint_query_id(batch.sparkSession, checkpoint)
        decoded = decode_requests(batch)
        first = validate(decoded, departments, jobs).first_failures
        counts = first.groupBy("endpoint", "rule").agg(F.count(F.lit(1)).alias("requests"))
        write_once(counts, f"{counts_dir}/commit={qid}-{batch_id}")

    requests = request_stream(spark, source, max_files_per_trigger, file_glob)
    return start_stream(requests.writeStream.foreachBatch(each_batch), checkpoint, available_now)


def committed(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    if not FileSystem(spark).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(folder).drop("commit")


def reject_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """Requests rejected so far per endpoint and rule; no rows before the first request arrives."""
    return (
        committed(spark, counts_dir, "endpoint string, rule string, requests bigint")
        .groupBy("endpoint", "rule")
        .agg(F.sum("requests").cast("bigint").alias("requests"))
    )

