"""Insert requests as they arrive, each one once however often its client sends it.

Rows with one ``request_id`` are copies of one request.  Each micro-batch
commits a row per request it holds: how many copies came, and in which commit
the request was first taken.  A request that an earlier commit took is only
counted; its records are not inserted again, and the first receipt answers
all copies.  What is compared with earlier commits are request ids, never
bodies.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirebook.plans.ingest import apply_requests
from hirebook.sources.warehouse import FileSystem, Warehouse, write_once
from hirebook.streaming.ingest_stream import checkpoint_query_id, request_stream, start_stream

SUBMISSIONS = "request_id bigint, copy bigint, submissions bigint, received_at timestamp, taken_in string, commit string"
RECEIPTS = "request_id bigint, endpoint string, status string, rows int, first_id bigint, commit string"


def _commits(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    if not FileSystem(spark).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def _taken_before(submissions: DataFrame, token: str, forget_after: timedelta | None) -> DataFrame:
    """The requests that commits other than ``token`` took, without those forgotten since."""
    earlier = submissions.where(F.col("commit") != token)
    taken = earlier.where("taken_in = commit")
    if forget_after is not None:
        latest = earlier.agg(F.max("received_at")).first()[0]
        if latest is not None:
            taken = taken.where(F.col("received_at") >= F.lit(latest - forget_after))
    return taken.select("request_id", F.col("taken_in").alias("before"))


def run_insert_once(
    spark: SparkSession,
    warehouse: Warehouse,
    source: str,
    departments: DataFrame,
    jobs: DataFrame,
    checkpoint: str,
    forget_after: timedelta | None = None,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
    available_now: bool = True,
    after_batch=None,
):
    """Start (and, with ``available_now``, finish) the stream; receipts are read with :func:`request_receipts`.

    With ``forget_after``, a request is forgotten once another one was
    received that much later, in an earlier micro-batch; a copy that comes
    after that is a new request with a receipt of its own.  A restart with the
    same checkpoint inserts and counts nothing twice.  ``after_batch(batch_id)``,
    when given, is called after a micro-batch wrote its commits; if it raises,
    the stream stops and the batch is replayed on restart.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        token = f"{checkpoint_query_id(session, checkpoint)}-{batch_id}"
        folder = f"{warehouse.root}/_submissions"

        def first_copies(checked: DataFrame) -> DataFrame:
            sent = checked.where(F.coalesce("pos", F.lit(0)) == 0).groupBy("request_id").agg(
                F.min("copy").alias("copy"), F.count(F.lit(1)).alias("submissions"), F.max("received_at").alias("received_at"))
            before = _taken_before(_commits(session, folder, SUBMISSIONS), token, forget_after)
            write_once(sent.join(before, "request_id", "left").withColumn("taken_in", F.coalesce("before", F.lit(token))).drop("before"),
                       f"{folder}/commit={token}")
            new = _commits(session, folder, SUBMISSIONS).where((F.col("commit") == token) & (F.col("taken_in") == token))
            return checked.join(new.select("request_id", "copy"), ["request_id", "copy"], "left_semi")

        run = apply_requests(session, warehouse, batch, departments, jobs, token=token, chosen=first_copies)
        first_ids = run.log.groupBy("request_id").agg(F.min("new_id").alias("first_id"))
        receipts = run.receipts.select("request_id", "endpoint", "status", "rows").join(first_ids, "request_id", "left")
        write_once(receipts, f"{warehouse.root}/_receipts/commit={token}")
        if after_batch is not None:
            after_batch(batch_id)

    requests = request_stream(spark, source, max_files_per_trigger, file_glob)
    return start_stream(requests.writeStream.foreachBatch(each_batch), checkpoint, available_now)


def request_receipts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """One row per request taken, with the copies it answers; no rows before the first request arrives.

    ``first_id`` is the id of the request's first record, null if none was inserted.
    """
    sent = _commits(spark, f"{warehouse.root}/_submissions", SUBMISSIONS).groupBy("request_id", F.col("taken_in").alias("commit")).agg(
        F.sum("submissions").alias("submissions"))
    return _commits(spark, f"{warehouse.root}/_receipts", RECEIPTS).join(sent, ["request_id", "commit"]).select(
        "request_id", "endpoint", "submissions", "status", "rows", "first_id")
