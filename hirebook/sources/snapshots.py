"""Avro snapshots of whole tables.

Each table has one snapshot, the folder ``<snapshot_root>/<table>``.  A backup
writes beside it and takes its place by a folder rename, so a failed backup
leaves the previous snapshot as it was.  The replaced snapshot moves to
``<snapshot_root>/_replaced``: deleting it is for the owner of the folder.
Avro files carry their schema; timestamps are written as microsecond
instants, so rows and types survive the round trip.

A restore reads and checks the snapshot first (schema and a full count,
which reads every block), then replaces the table through
:meth:`Warehouse.replace`; a missing or unreadable snapshot raises before
the table is touched, and a missing table is created from the snapshot.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hirebook.sources.warehouse import FileSystem, Warehouse

# The built-in short name needs the spark-avro package on the class path; the
# data source's class name works wherever its classes are present.
AVRO_FORMATS = ["avro", "org.apache.spark.sql.avro.AvroFileFormat"]


class SnapshotError(RuntimeError):
    """A snapshot is missing or cannot be read."""


def _avro_format(spark: SparkSession) -> str:
    jvm = spark.sparkContext._jvm
    try:
        jvm.java.lang.Class.forName("org.apache.spark.sql.avro.AvroFileFormat")
        return AVRO_FORMATS[1]
    except Exception:
        return AVRO_FORMATS[0]


def snapshot_dir(snapshot_root: str, table: str) -> str:
    return f"{snapshot_root.rstrip('/')}/{table}"


def backup_table(spark: SparkSession, warehouse: Warehouse, table: str, snapshot_root: str) -> str:
    """Export the whole table to its Avro snapshot, replacing the earlier one; returns its folder.

    A table that does not exist raises :class:`LookupError` and writes nothing.
    """
    if not warehouse.exists(table):
        raise LookupError(f"table {table!r} does not exist")
    fs = warehouse.fs
    target = snapshot_dir(snapshot_root, table)
    attempt = uuid.uuid4().hex
    staging = f"{snapshot_root.rstrip('/')}/_staging-{table}-{attempt}"
    warehouse.read(table).write.format(_avro_format(spark)).save(staging)
    if fs.exists(target):
        replaced = f"{snapshot_root.rstrip('/')}/_replaced"
        fs.mkdirs(replaced)
        fs.rename(target, f"{replaced}/{table}-{attempt}")
    fs.rename(staging, target)
    return target


def read_snapshot(spark: SparkSession, snapshot_root: str, table: str) -> DataFrame:
    """The snapshot of a table, checked to be complete and readable."""
    return _counted_snapshot(spark, snapshot_root, table)[0]


def _counted_snapshot(spark: SparkSession, snapshot_root: str, table: str) -> tuple[DataFrame, int]:
    path = snapshot_dir(snapshot_root, table)
    if not FileSystem(spark).exists(path):
        raise SnapshotError(f"no snapshot of {table!r} under {snapshot_root}")
    try:
        df = spark.read.format(_avro_format(spark)).load(path)
        return df, df.count()
    except Exception as exc:
        raise SnapshotError(f"snapshot of {table!r} at {path} cannot be read: {exc}") from exc


def restore_table(spark: SparkSession, warehouse: Warehouse, table: str, snapshot_root: str) -> DataFrame:
    """Replace a table with its snapshot's rows; returns the restored table."""
    snap, expected = _counted_snapshot(spark, snapshot_root, table)

    def verify(staged: DataFrame) -> None:
        if staged.count() != expected:
            raise SnapshotError(f"staged restore of {table!r} does not match its snapshot")

    warehouse.replace(table, snap, verify)
    return warehouse.read(table)
