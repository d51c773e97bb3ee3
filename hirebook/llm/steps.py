"""Intermediate tables of the operators that need several steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirebook.session import release_shuffles

_DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store_step(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder, release the shuffles behind it and return the written copy.

    Spark deletes the shuffle files as the write ends, so they never lie beside those of the next step.
    """
    spark = df.sparkSession
    before = spark.conf.get(_DELETE_SHUFFLES, None)
    spark.conf.set(_DELETE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_DELETE_SHUFFLES)
        else:
            spark.conf.set(_DELETE_SHUFFLES, before)
    release_shuffles(spark)
    return spark.read.parquet(path)


def drop_step(spark: SparkSession, path: str) -> None:
    """Delete a table that ``store_step`` wrote in the same run and that nothing reads any more."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
