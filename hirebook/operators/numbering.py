"""Consecutive row numbers without a single-partition window.

``row_number()`` over a window with no partition key moves every row into
one task.  Here the rows are range-partitioned on the numbering order and
sorted inside each partition; each row's position inside its partition comes
from ``monotonically_increasing_id`` (partition index in the high bits, row
index in the low bits), and a tiny table of per-partition counts, one row per
partition and group, gives each partition its starting offset.  Only that
table, whose size is bounded by the number of partitions and groups, is
aggregated by a window.

The order columns must be unique within a group.  Given that, the numbering
is a function of the data alone.  The range-partitioned, sorted rows are
checkpointed (a reliable checkpoint in the session's checkpoint folder)
before they are counted: the counts and the rows then come from one
materialised copy, so the partition a row lands in cannot differ between the
two reads (range bounds come from a sample, which a re-planned branch could
draw differently), and a lost executor re-reads the copy instead of
recomputing it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirebook.session import scratch_root, shuffle_partitions


def number_rows(
    df: DataFrame,
    order: Sequence[str | Column],
    groups: Sequence[str] = (),
    start: int | Column = 1,
    out: str = "row_no",
    partitions: int | None = None,
    broadcast_offsets: bool = True,
) -> DataFrame:
    """Add ``out``: ``start``, ``start + 1``, ... in ``order`` within each group.

    ``start`` may be a column of the rows (for example a per-group base id).
    The offsets table has one row per partition and group present in it;
    pass ``broadcast_offsets=False`` when the groups are unbounded, and the
    join falls back to Spark's own choice.
    """
    groups = list(groups)
    keys = [*(F.col(g) for g in groups), *(F.col(o) if isinstance(o, str) else o for o in order)]
    n = partitions or shuffle_partitions(df.sparkSession)
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    scratch_root(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_pid", *groups).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).select(
        F.col("_pid").alias("_o_pid"), *(F.col(g).alias(f"_o_{g}") for g in groups), "_first", "_before"
    )
    cond = [F.col("_pid") == F.col("_o_pid")] + [F.col(g).eqNullSafe(F.col(f"_o_{g}")) for g in groups]
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        ranged.join(F.broadcast(offsets) if broadcast_offsets else offsets, cond, "inner")
        .withColumn(out, (F.col("_mid") - F.col("_first") + F.col("_before")).cast("bigint") + start_col.cast("bigint"))
        .drop("_pid", "_mid", "_o_pid", *(f"_o_{g}" for g in groups), "_first", "_before")
    )
