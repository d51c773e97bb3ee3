"""Connected components of a graph too large for one machine.

Alternates two star contractions until the edges stop changing: first every
larger neighbour of a vertex is hung on the vertex's smallest neighbour, then
every smaller one.  Each step is a grouped minimum and a join, so a vertex
with very many edges is pre-aggregated and its join partition can be split.
The edges of each step are written to the shared scratch folder, which cuts
the lineage and survives a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirebook.session import release_shuffles


def components(edges: DataFrame, workspace: str) -> DataFrame:
    """``edges`` has columns ``u`` and ``v``; returns ``vertex`` and ``root``, the smallest vertex it reaches.

    Vertices without an edge to another vertex are left out.  Repeated edges,
    self-loops, edges in both directions and an empty graph are allowed; an edge
    with a null end is ignored.
    """
    spark = edges.sparkSession

    def stored(df: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        df.write.parquet(f"{workspace}/{name}")
        release_shuffles(spark)
        df = spark.read.parquet(f"{workspace}/{name}")
        return df, tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    def star(e: DataFrame, larger: bool) -> DataFrame:
        near = e.unionAll(e.select(F.col("v").alias("u"), F.col("u").alias("v"))) if larger else e
        least = near.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("c"), F.least("c", "m").alias("m"))
        hung = near.join(least, near.u == least.c)
        if larger:
            return hung.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        hung = hung.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        return hung.unionAll(least.select(F.col("c").alias("u"), F.col("m").alias("v"))).where("u <> v").distinct()

    start = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    now, seen = stored(start, "edges-0")
    step = 0
    while True:
        step += 1
        now, state = stored(star(star(now, True), False), f"edges-{step}")
        if state == seen:
            break
        seen = state
    roots = now.select(F.col("v").alias("vertex"), F.col("v").alias("root")).distinct()
    return now.select(F.col("u").alias("vertex"), F.col("v").alias("root")).unionAll(roots)
