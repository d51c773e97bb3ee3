"""Session settings and scratch locations shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Read and write instants in UTC.

    Years and quarters of hire dates are calendar parts in UTC, so every job
    pins the session zone before it builds a plan.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep their working tables and stream checkpoints below it, so that
    every executor can reach them.  Only when the session names no folder (a
    laptop or a test) is a private temporary folder created and registered.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that every executor reaches")
    if not root:
        root = tempfile.mkdtemp(prefix="hirebook-")
        spark.conf.set(CHECKPOINT_CONF, root)
    jsc_dir = spark.sparkContext.getCheckpointDir()
    if not jsc_dir:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the scratch root, unique to this call."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder and return the written copy.

    Readers of the copy don't repeat the work behind it, and plans over it
    know its real size.
    """
    path = f"{new_workspace(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of finished steps.

    It does so when the driver's JVM collects their plans.  Such a collection can be half an hour away, so jobs of
    many steps ask for one after each; the files of all steps then don't add up on the executors' disks.
    """
    spark.sparkContext._jvm.System.gc()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
