"""Recovery of a table from its snapshot and the inserts logged since.

A snapshot notes which commits of the insert log its rows already include.
Recovery restores the rows, then appends the records of all other commits,
with the ids they were given at first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirebook.plans.ingest import table_rows
from hirebook.sources import snapshots
from hirebook.sources.warehouse import Warehouse, write_once

INSERT_LOG_TABLE = "insert_log"


def _noted(snapshot_root: str, table: str) -> str:
    return f"{snapshots.snapshot_dir(snapshot_root, table)}/_inserted"


def backup_with_log(spark: SparkSession, warehouse: Warehouse, table: str, snapshot_root: str) -> str:
    """Back the table up and note the logged inserts it includes; returns the snapshot's folder."""
    logged = warehouse.fs.list_dirs(f"{warehouse.root}/{INSERT_LOG_TABLE}")
    folder = snapshots.backup_table(spark, warehouse, table, snapshot_root)
    write_once(spark.createDataFrame([(c,) for c in logged], "log_commit string").coalesce(1), _noted(snapshot_root, table))
    return folder


def restore_and_replay(spark: SparkSession, warehouse: Warehouse, table: str, snapshot_root: str) -> DataFrame:
    """Bring a lost or damaged table back to its last state; returns it.

    Without a readable snapshot, or without its note of included inserts, this raises before the table is touched.
    A second recovery gives the same rows.
    """
    snapshots.read_snapshot(spark, snapshot_root, table)
    if not warehouse.fs.exists(_noted(snapshot_root, table)):
        raise snapshots.SnapshotError(f"the snapshot of {table!r} doesn't tell which inserts it includes")
    included = {r["log_commit"] for r in spark.read.parquet(_noted(snapshot_root, table)).collect()}  # one row per commit
    log = f"{warehouse.root}/{INSERT_LOG_TABLE}"
    since = [f"{log}/{c}" for c in warehouse.fs.list_dirs(log) if c.startswith("commit=") and c not in included]
    snapshots.restore_table(spark, warehouse, table, snapshot_root)
    if since:
        warehouse.append(table, table_rows(spark.read.parquet(*since), table), "replayed")
    return warehouse.read(table)
