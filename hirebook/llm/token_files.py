"""Document boundaries and token counts of flat token files without an index.

A flat token file holds nothing but fixed-width ids, document after document,
each closed by a separator id.  Files are read as blocks.  Every block is
searched for separators on its own, vectorised; a prefix scan over one small
row a block then tells how many documents and tokens came before it, and
where its first document began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirebook.llm.textscan import small_batches
from hirebook.session import new_workspace

RUN = 4096
#: Blocks that one task reads.
TASK_BLOCKS = 16


def open_file(path: str) -> pa.NativeFile:
    """Open a file, named as Spark names it, for reads at any position."""
    scheme, colon, rest = path.partition(":")
    if not colon or scheme == "file":
        return fs.LocalFileSystem().open_input_file("/" + (rest or path).lstrip("/"))
    host, _, name = rest.removeprefix("//").partition("/")
    store, root = fs.FileSystem.from_uri(f"{scheme}://{host}/")
    return store.open_input_file(f"{root.rstrip('/')}/{name}")


def read_blocks(spark: SparkSession, path: str, width: int = 2, block_tokens: int = 1 << 20) -> DataFrame:
    """Files of ``width``-byte ids under ``path`` as rows ``file``, ``block`` (from 0) and ``tokens`` (raw bytes).

    Each task opens the files and reads only its own blocks, so a file may have any length.
    In a store that only Spark can open, files are read whole and must each stay under 2 GB.
    """
    size = width * block_tokens
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    number = F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("length") - 1) / size))).alias("block")
    first = files.select("path").first()
    try:
        if first:
            open_file(first.path).close()
    except (OSError, ValueError):
        return files.select(F.col("path").alias("file"), "content", number).select(
            "file", "block", F.expr(f"substring(content, int(block * {size} + 1), {size})").alias("tokens"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["file"]) as f:
                    f.seek(row["block"] * size)
                    yield pa.RecordBatch.from_pydict({"file": [row["file"]], "block": pa.array([row["block"]], pa.int64()), "tokens": pa.array([f.read(size)], pa.binary())})

    blocks = files.select(F.col("path").alias("file"), number)
    return blocks.repartition(1 + blocks.count() // TASK_BLOCKS).mapInArrow(read, "file string, block bigint, tokens binary")


def prefix(rows: DataFrame, total: Column, combine, out: str) -> DataFrame:
    """Add ``out``: ``combine`` (sum or max) of ``total`` over the earlier blocks of the file, or null.

    Works in runs of ``RUN`` blocks, so that no task holds all blocks of one file.
    """
    rows = rows.withColumn("_run", F.floor(F.col("block") / RUN))
    in_run = Window.partitionBy("file", "_run").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    of_runs = Window.partitionBy("file").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = rows.groupBy("file", "_run").agg(combine(total).alias("_t")).withColumn("_before", combine("_t").over(of_runs))
    both = F.array_compact(F.array("_before", "_own"))
    folded = F.when(F.size(both) == 2, (F.col("_before") + F.col("_own")) if combine is F.sum else F.greatest("_before", "_own"))
    return rows.withColumn("_own", combine(total).over(in_run)).join(runs.drop("_t"), ["file", "_run"]).withColumn(
        out, F.coalesce(folded, "_own", "_before")).drop("_run", "_own", "_before")


def documents(blocks: DataFrame, separator: int, dtype: str = "uint16") -> DataFrame:
    """``file``, ``document`` (from 0), ``first_token``, ``n_tokens`` and ``closed`` of every document.

    ``n_tokens`` leaves the separator out, so two separators in a row enclose
    a document of 0 tokens.  Tokens after a file's last separator are a document that is not closed.
    Null and empty blocks hold no tokens; spare bytes at a block's end are ignored.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = np.dtype(dtype).itemsize
        for batch in batches:
            found = []
            for tokens in batch.column(2):
                raw = tokens.as_buffer() if tokens.is_valid else b""
                ids = np.frombuffer(raw, dtype, len(raw) // width) if len(raw) >= width else np.zeros(0, dtype)
                found.append((len(ids), np.flatnonzero(ids == separator)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([n for n, _ in found], pa.int64()), pa.array([a for _, a in found], pa.list_(pa.int64()))],
                ["file", "block", "n", "ends"])

    spark = blocks.sparkSession
    path = f"{new_workspace(spark, 'separators')}/blocks"
    rows = small_batches(blocks).select(F.col("file").cast("string"), F.col("block").cast("bigint"), "tokens")
    rows.mapInArrow(search, "file string, block bigint, n bigint, ends array<bigint>").write.parquet(path)
    stats = spark.read.parquet(path)

    stats = prefix(stats, F.col("n"), F.sum, "start").withColumn("start", F.coalesce("start", F.lit(0).cast("bigint")))
    stats = prefix(stats, F.size("ends").cast("bigint"), F.sum, "before").withColumn("before", F.coalesce("before", F.lit(0).cast("bigint")))
    last = F.when(F.size("ends") > 0, F.col("start") + F.element_at("ends", -1) + 1)
    stats = prefix(stats, last, F.max, "carried").withColumn("carried", F.coalesce("carried", F.lit(0).cast("bigint")))
    closed = stats.select("file", "before", "start", "carried", "ends", F.posexplode("ends").alias("i", "end")).select(
        "file", (F.col("before") + F.col("i")).alias("document"),
        F.when(F.col("i") == 0, F.col("carried")).otherwise(F.col("start") + F.expr("ends[i - 1]") + 1).alias("first_token"),
        (F.col("start") + F.col("end")).alias("_end"))
    closed = closed.select("file", "document", "first_token", (F.col("_end") - F.col("first_token")).alias("n_tokens"), F.lit(True).alias("closed"))
    tail = stats.groupBy("file").agg(F.sum(F.size("ends").cast("bigint")).alias("document"), F.coalesce(F.max(last), F.lit(0)).cast("bigint").alias("first_token"),
                                     F.sum("n").alias("_n"))
    tail = tail.where("_n > first_token").select("file", "document", "first_token", (F.col("_n") - F.col("first_token")).alias("n_tokens"), F.lit(False).alias("closed"))
    return closed.unionAll(tail)
