"""Stored steps leave nothing of the work behind them on disk."""

import time
from pathlib import Path

from pyspark.sql import functions as F

from hirebook.llm import steps


def test_shuffle_files_are_gone_when_a_step_is_stored(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(steps, "release_shuffles", lambda spark: None)  # garbage may be collected too late
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def files():
        return {f for folder in disk.localDirs() for f in Path(str(folder)).rglob("shuffle_*.data")}

    before = files()
    rows = spark.range(50_000).groupBy(F.xxhash64("id").alias("h")).count()
    stored = steps.store_step(rows, f"{tmp_dir}/step")
    until = time.monotonic() + 10  # Spark deletes in the background
    while files() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not files() - before
    assert stored.count() == 50_000
    before = files()
    rows.write.parquet(f"{tmp_dir}/plain")
    assert files() - before  # any other write keeps them, and the setting is as it was
