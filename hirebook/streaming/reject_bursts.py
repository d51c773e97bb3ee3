"""Bursts of rejected requests: times when a client sent one bad request after another.

Each micro-batch writes its rejected requests, without their bodies, as its
own commit.  The bursts are put together from the commits on read.  Requests
of one client in the same stretch of time as long as the allowed gap always
belong to one burst, so they are counted together first; what is then ordered
by client grows with time only, even for a client that sends most requests.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirebook.operators.validation import validate
from hirebook.sources.requests import decode_requests
from hirebook.sources.warehouse import write_once
from hirebook.streaming.ingest_stream import checkpoint_query_id, committed, request_stream, start_stream

REJECTED = "request_id bigint, client_id string, received_at timestamp, rule string"
DEFAULT_GAP = timedelta(hours=6)


def run_rejected_requests(
    spark: SparkSession,
    source: str,
    senders: DataFrame,
    departments: DataFrame,
    jobs: DataFrame,
    checkpoint: str,
    folder: str,
    max_delay: timedelta | None = None,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
    available_now: bool = True,
):
    """Collect the rejected requests of known clients in ``folder`` as they arrive.

    With ``max_delay``, a request received longer than that before the latest
    one of earlier micro-batches is left out.  A restart with the same
    checkpoint neither loses nor repeats requests.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        token = f"{checkpoint_query_id(batch.sparkSession, checkpoint)}-{batch_id}"
        if max_delay is not None:
            write_once(batch.agg(F.max("received_at").alias("latest")), f"{folder}/latest/commit={token}")
            seen = spark.read.parquet(f"{folder}/latest").where(F.col("commit") != token).agg(F.max("latest")).first()[0]
            if seen is not None:
                batch = batch.where(F.col("received_at") >= F.lit(seen - max_delay))
        rejected = validate(decode_requests(batch), departments, jobs).first_failures
        known = senders.where("client_id IS NOT NULL").select("request_id", "client_id")
        rows = rejected.join(known, "request_id").select("request_id", "client_id", "received_at", "rule").distinct()
        write_once(rows, f"{folder}/rejected/commit={token}")

    requests = request_stream(spark, source, max_files_per_trigger, file_glob)
    return start_stream(requests.writeStream.foreachBatch(each_batch), checkpoint, available_now)


def rejected_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The rejected requests so far, copies of a retried one once; no rows before the first request arrives."""
    return committed(spark, f"{folder}/rejected", REJECTED).distinct()


def bursts(rejected: DataFrame, gap: timedelta = DEFAULT_GAP) -> DataFrame:
    """Series of two or more requests of a client, each less than ``gap`` after the one before.

    ``rejected`` has the columns of ``REJECTED``; rows without a client or a time are left out.
    """
    width = gap // timedelta(microseconds=1)
    at = F.unix_micros("received_at")
    stretches = rejected.where("client_id IS NOT NULL AND received_at IS NOT NULL").groupBy(
        "client_id", (at - F.pmod(at, F.lit(width))).alias("stretch")
    ).agg(F.min("received_at").alias("started_at"), F.max("received_at").alias("ended_at"),
          F.count(F.lit(1)).alias("requests"), F.collect_set("rule").alias("rules"))
    in_order = Window.partitionBy("client_id").orderBy("stretch")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    numbered = stretches.withColumn("starts", (pause >= width).cast("int")).withColumn(
        "burst", F.sum(F.coalesce("starts", F.lit(0))).over(in_order))
    return numbered.groupBy("client_id", "burst").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("requests").alias("requests"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("rules")))).alias("rules"),
    ).where("requests > 1").drop("burst")
