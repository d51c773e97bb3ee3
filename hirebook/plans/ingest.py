"""Validated inserts: requests into the three tables with gapless new ids.

The service read ``MAX(id) + 1`` once per row and gave every row of a batch
the same id.  Here ids are consecutive: all accepted records of a run are
ordered by ``(received_at, request_id, copy, pos)`` and numbered per target
table with :func:`number_rows`, starting at each table's next id.  The next
id is read once per table, before anything is written, so a lazy receipt can
never see the new maximum.  Assume one writer per table.

Work per run is a fixed number of Spark jobs whatever the number of
requests or records: one decode, one validation plan, one numbering, one
write per table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirebook.operators.numbering import number_rows
from hirebook.operators.validation import Validation, first_failures, receipts, rule_failures, validate
from hirebook.schemas import DEPARTMENTS, ENDPOINT_TABLES, HIRED_EMPLOYEES, JOBS
from hirebook.sources.requests import decode_requests
from hirebook.sources.warehouse import Warehouse, write_once

# The insert log: one row per inserted record of any table.
INSERT_LOG = ("table_name string, request_id bigint, pos int, new_id bigint, label string, hire_date timestamp, "
              "department_id bigint, job_id bigint")

# What verdicts, inserts and rejects need of a checked record.
CHECKED_COLUMNS = ["request_id", "endpoint", "received_at", "copy", "body_kind", "n_elements", "pos", "label",
                   "hire_ts", "department_value", "job_value", "failures", "ranks"]

ARRIVAL_ORDER = ["received_at", "request_id", "copy", "pos"]


def accepted_inserts(v: Validation, next_ids: dict[str, int], endpoints: list[str] | None = None) -> DataFrame:
    """Number the accepted records of each target table.

    Returns insert-log rows (``INSERT_LOG``).  ``next_ids`` maps a
    table name to its first new id.
    """
    records = v.accepted_records
    if endpoints is not None:
        records = records.where(F.col("endpoint").isin(endpoints))
    table = F.coalesce(*[F.when(F.col("endpoint") == ep, F.lit(spec.name)) for ep, spec in ENDPOINT_TABLES.items()])
    records = records.withColumn("table_name", table).where(F.col("table_name").isNotNull())
    start = F.coalesce(*[F.when(F.col("table_name") == t, F.lit(n)) for t, n in next_ids.items()])
    numbered = number_rows(records, ARRIVAL_ORDER, groups=["table_name"], start=start, out="new_id")
    emp = F.col("table_name") == HIRED_EMPLOYEES.name
    return numbered.select(
        "table_name",
        "request_id",
        "pos",
        "new_id",
        "label",
        F.when(emp, F.col("hire_ts")).alias("hire_date"),
        F.when(emp, F.col("department_value")).alias("department_id"),
        F.when(emp, F.col("job_value")).alias("job_id"),
    )


def table_rows(log: DataFrame, table: str) -> DataFrame:
    """The rows a table receives from an insert log."""
    rows = log.where(F.col("table_name") == table)
    if table == DEPARTMENTS.name:
        return rows.select(F.col("new_id").alias("department_id"), F.col("label").alias("department_name"))
    if table == JOBS.name:
        return rows.select(F.col("new_id").alias("job_id"), F.col("label").alias("job_title"))
    return rows.select(F.col("new_id").alias("employee_id"), F.col("label").alias("name"), "hire_date",
                       "department_id", "job_id")


@dataclass
class InsertRun:
    """What an insert run produced."""

    log: DataFrame          # inserted records, as written
    receipts: DataFrame     # one receipt per request row
    rejects: DataFrame      # every failure
    first_failures: DataFrame


def apply_requests(
    spark: SparkSession,
    warehouse: Warehouse,
    requests: DataFrame,
    departments: DataFrame,
    jobs: DataFrame,
    endpoints: list[str] | None = None,
    token: str | None = None,
    log_table: str = "insert_log",
    rejects_table: str = "rejects",
    chosen: Callable[[DataFrame], DataFrame] | None = None,
) -> InsertRun:
    """Validate request rows, then append accepted records to the warehouse.

    ``departments`` and ``jobs`` are the dimensions the id checks use.  The
    checked records are written once to the warehouse's ``_checked`` area, so
    that verdicts, inserts and rejects never decode or check a body again.
    ``token`` names the commits (a stream passes one per micro-batch, so a
    replay finds its own finished commits and writes nothing twice); the next
    ids then ignore that token's earlier commit.  Every failure is written to the warehouse's
    ``rejects`` area under the same token.  ``chosen``, when given, gets the
    stored checked rows and returns those of the requests to apply.
    """
    if endpoints is not None:
        requests = requests.where(F.col("endpoint").isin(endpoints))
    import uuid

    token = token or uuid.uuid4().hex
    checked_path = f"{warehouse.root}/_checked/commit={token}"
    checked = validate(decode_requests(requests), departments, jobs).checked
    write_once(checked.select(*CHECKED_COLUMNS), checked_path)
    checked = spark.read.parquet(checked_path)
    v = Validation(checked if chosen is None else chosen(checked))
    targets = [ENDPOINT_TABLES[ep].name for ep in (endpoints or list(ENDPOINT_TABLES))]
    next_ids = {t: warehouse.next_id(t, exclude_commit=token) for t in targets}
    log = accepted_inserts(v, next_ids, endpoints)
    log_path = f"{warehouse.root}/{log_table}/commit={token}"
    write_once(log, log_path)
    written = spark.read.parquet(log_path)
    for t in targets:
        warehouse.append(t, table_rows(written, t), token)
    rejects_path = f"{warehouse.root}/{rejects_table}/commit={token}"
    write_once(rule_failures(v), rejects_path)
    return InsertRun(written, receipts(v), spark.read.parquet(rejects_path), first_failures(v))


def generated_employees(spark: SparkSession, first_id: int, n: int = 1000) -> DataFrame:
    """``n`` deterministic made-up hires numbered from ``first_id``.

    Row i (1 to n) is named ``Empleado_<i>``, hired 2026-06-01 09:00:00 UTC
    plus i minutes, in department ``i mod 10 + 1`` and job ``i mod 5 + 1``.
    """
    i = F.col("id")
    base = F.make_timestamp(F.lit(2026), F.lit(6), F.lit(1), F.lit(9), F.lit(0), F.lit(0), F.lit("UTC"))
    return spark.range(1, n + 1).select(
        (F.lit(first_id) + i - 1).cast("bigint").alias("employee_id"),
        F.concat(F.lit("Empleado_"), i.cast("string")).alias("name"),
        F.timestamp_add("MINUTE", i, base).alias("hire_date"),
        (F.pmod(i, F.lit(10)) + 1).cast("bigint").alias("department_id"),
        (F.pmod(i, F.lit(5)) + 1).cast("bigint").alias("job_id"),
    )


def generate_employees(spark: SparkSession, warehouse: Warehouse, n: int = 1000) -> tuple[DataFrame, dict]:
    """Append ``n`` generated hires after the current highest employee id."""
    first = warehouse.next_id(HIRED_EMPLOYEES.name)
    rows = generated_employees(spark, first, n)
    token = warehouse.append(HIRED_EMPLOYEES.name, rows)
    written = spark.read.parquet(f"{warehouse.generation_dir(HIRED_EMPLOYEES.name)}/commit={token}")
    return written, {"status": "ok", "rows": n}


def department_names_without_ids(decoded: DataFrame) -> DataFrame:
    """Name-only department rows from department request bodies (per copy).

    Every element of an array body whose ``department_name`` is a JSON string
    gives one row; nothing else is checked.
    """
    idx = F.array_position(F.col("keys"), F.lit("department_name")).cast("int")
    return decoded.where(
        (F.col("endpoint") == "departments") & (F.col("elem_type") == "object")
        & (F.get(F.col("types"), idx - 1) == "string")
    ).select(F.lit(None).cast("bigint").alias("department_id"), F.get(F.col("values"), idx - 1).alias("department_name"))
