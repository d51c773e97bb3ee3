"""Repairs of inserted data: shared employee ids, blocked records, double loads."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirebook.functions.dates import iso_text
from hirebook.operators.numbering import number_rows
from hirebook.operators.validation import DEFAULT_MAX_RECORDS, Validation, integer_type_ok, integer_value
from hirebook.schemas import HIRED_EMPLOYEES
from hirebook.sources.warehouse import Warehouse, write_once


def repair_employee_ids(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Drop repeated hire rows and give every remaining row an id of its own.

    One row of each id keeps it; the others, and rows without an id, get new
    ones from the table's next id on.  The repaired rows replace the table
    once they are complete, so a failed repair leaves it as it was.  Returns
    them with the id they had before as ``old_employee_id``.

    An inserted batch may have given one id to a large part of the table.
    Each id's keeper is therefore the minimum of a row number, a partial
    aggregate, and no task holds all rows of an id.
    """
    folder = f"{warehouse.root}/_repair/{uuid.uuid4().hex}"
    first_new = warehouse.next_id(HIRED_EMPLOYEES.name)
    distinct = warehouse.read(HIRED_EMPLOYEES.name).distinct()
    write_once(distinct.withColumn("row_key", F.monotonically_increasing_id()), f"{folder}/distinct")
    rows = spark.read.parquet(f"{folder}/distinct")
    keepers = rows.where(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(
        F.min("row_key").alias("row_key")).select("row_key")
    kept = rows.join(keepers, "row_key", "left_semi").withColumn("new_id", F.col("employee_id"))
    others = number_rows(rows.join(keepers, "row_key", "left_anti"), ["row_key"], start=first_new, out="new_id")
    repaired = kept.unionByName(others).select(
        F.col("new_id").alias("employee_id"), F.col("employee_id").alias("old_employee_id"),
        "name", "hire_date", "department_id", "job_id")
    write_once(repaired, f"{folder}/repaired")
    repaired = spark.read.parquet(f"{folder}/repaired")
    expected = rows.count()

    def verify(staged: DataFrame) -> None:
        if staged.count() != expected:
            raise ValueError("the repaired table lacks rows")

    warehouse.replace(HIRED_EMPLOYEES.name, repaired.drop("old_employee_id"), verify)
    return repaired


@dataclass
class Recovery:
    """What a recovery of rejected employee requests wrote."""

    records: DataFrame     # valid records and the new request each went to
    bodies: DataFrame      # request_id, batch_no, body: JSON ready to submit
    quarantine: DataFrame  # request_id, pos, field, rule: failing elements


def recover_rejected_employees(spark: SparkSession, v: Validation, out_dir: str,
                               max_records: int = DEFAULT_MAX_RECORDS) -> Recovery:
    """Turn the valid records of rejected employee requests into new requests.

    One failing record blocks its whole request.  Records without a failure of
    their own go, in order, into new requests of at most ``max_records``; the
    failing ones go to a quarantine table with their reasons.  Copies of a
    retried request count once.
    """
    is_array = (F.col("endpoint") == "employees") & (F.col("body_kind") == "array")
    rejected = v.per_request.where(is_array & F.col("first").isNotNull()).groupBy("request_id").agg(F.min("copy").alias("copy"))
    write_once(rejected, f"{out_dir}/rejected")
    rejected = spark.read.parquet(f"{out_dir}/rejected")
    failing = v.failures.where((F.col("endpoint") == "employees") & F.col("pos").isNotNull()).join(
        rejected, ["request_id", "copy"], "left_semi")
    write_once(failing.select("request_id", "pos", "field", "rule"), f"{out_dir}/quarantine")
    quarantine = spark.read.parquet(f"{out_dir}/quarantine")

    valid = v.checked.where(is_array & F.col("pos").isNotNull()).join(rejected, ["request_id", "copy"], "left_semi").join(
        quarantine, ["request_id", "pos"], "left_anti")
    # A request's records came out of one body, which bounds this window.
    place = F.row_number().over(Window.partitionBy("request_id").orderBy("pos")) - 1
    records = valid.select(
        "request_id", "pos", (F.floor(place / max_records) + 1).cast("int").alias("batch_no"),
        F.col("label").alias("name"), F.col("hire_ts").alias("hire_date"),
        F.col("department_value").alias("department_id"), F.col("job_value").alias("job_id"))
    write_once(records, f"{out_dir}/records")
    records = spark.read.parquet(f"{out_dir}/records")

    record = F.to_json(F.struct("name", iso_text(F.col("hire_date")).alias("hire_date"), "department_id", "job_id"))
    bodies = records.groupBy("request_id", "batch_no").agg(
        F.sort_array(F.collect_list(F.struct("pos", record.alias("json")))).alias("records")
    ).select("request_id", "batch_no",
             F.concat(F.lit("["), F.array_join(F.col("records.json"), ","), F.lit("]")).alias("body"))
    write_once(bodies, f"{out_dir}/bodies")
    return Recovery(records, spark.read.parquet(f"{out_dir}/bodies"), quarantine)


def history_vs_inserted_overlap(history: DataFrame, decoded: DataFrame, senders: DataFrame, v: Validation) -> DataFrame:
    """Employee ids found both in history files and in employee requests.

    ``history`` has the typed rows of the history files.  A request names ids
    in ``senders.employee_ids`` and in ``employee_id`` fields of its records.
    ``inserted`` tells that at least one of these requests was accepted, so
    the employee was loaded twice.
    """
    seen = history.where(F.col("employee_id").isNotNull()).groupBy("employee_id", "file_name").agg(
        F.count(F.lit(1)).alias("n"))
    files = seen.groupBy("employee_id").agg(
        F.sort_array(F.collect_list("file_name")).alias("files"), F.sum("n").alias("history_rows"))

    requests = v.per_request.where(F.col("endpoint") == "employees").groupBy("request_id").agg(
        F.max(F.col("first").isNull()).alias("accepted"))
    listed = senders.select("request_id", F.explode("employee_ids").alias("employee_id"))
    slot = F.array_position("keys", F.lit("employee_id")).cast("int") - 1
    fields = decoded.where((F.col("endpoint") == "employees") & (F.col("elem_type") == "object") & (slot >= 0)).select(
        "request_id", F.get("types", slot).alias("type"), F.get("values", slot).alias("value"))
    submitted = fields.where(integer_type_ok(F.col("type"), F.col("value"))).select(
        "request_id", integer_value(F.col("type"), F.col("value")).alias("employee_id"))
    named = listed.unionByName(submitted).where(F.col("employee_id").isNotNull()).distinct().join(requests, "request_id")
    loads = named.join(files.select("employee_id"), "employee_id", "left_semi").groupBy("employee_id").agg(
        F.sort_array(F.collect_list("request_id")).alias("request_ids"), F.max("accepted").alias("inserted"))
    return files.join(loads, "employee_id").select("employee_id", "files", "history_rows", "request_ids", "inserted")
