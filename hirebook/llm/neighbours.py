"""Approximate nearest neighbours by inner product with multiprobe p-stable hashing.

Vectors are dealt into bands of similar length.  Those of a band are scaled by
its longest and given one more component, so that the largest inner product is
the smallest Euclidean distance; a few very long vectors thus don't press the
others together.  In every band, each of several hash tables cuts
Gaussian projections into intervals; a query visits its own bucket and then
perturbed ones in the order of their estimated chance of success, by a
template computed once.  Candidates of all tables are merged and ranked by
their exact inner product on the original vectors.

Candidates are dealt into blocks of bounded size by a hash of their id, so
equal vectors spread over all blocks; every block of queries meets every
block of candidates, and a task holds one of each.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirebook.llm.textscan import ragged

BLOCK = 4096
#: Bands of fewer rows are compared with every query instead of hashed.
SMALL_BAND = 128


def probe_template(m: int, probes: int) -> list[tuple[int, ...]]:
    """The first ``probes`` perturbation sets over the ``2 m`` interval borders, nearest first.

    A set holds ranks of borders ordered by distance; its expected score is
    the sum of the expected squared distances.  A set never crosses both
    borders of one interval (ranks ``r`` and ``2 m - 1 - r``).
    """
    rank = np.arange(1, m + 1)
    near = rank * (rank + 1) / (4.0 * (m + 1) * (m + 2))
    far = 1 - (m + 1 - rank) / (m + 1.0) + (m + 1 - rank) * (m + 2 - rank) / (4.0 * (m + 1) * (m + 2))
    cost = np.concatenate((near, far))
    out, heap = [()], [(cost[0], (0,))]
    while heap and len(out) < probes:
        score, s = heapq.heappop(heap)
        if all(2 * m - 1 - r not in s for r in s):
            out.append(s)
        last = s[-1]
        if last + 1 < 2 * m:
            heapq.heappush(heap, (score - cost[last] + cost[last + 1], (*s[:-1], last + 1)))
            heapq.heappush(heap, (score + cost[last + 1], (*s, last + 1)))
    return out


def _probe(queries: np.ndarray, rows: np.ndarray, norms: np.ndarray, tables: int, m: int, width: float, probes: int) -> np.ndarray:
    """Which rows share a visited bucket with which query in any table."""
    largest = norms.max()
    placed = np.c_[rows / largest, np.sqrt(np.maximum(0, 1 - (norms / largest) ** 2))]
    asked = np.c_[queries / np.linalg.norm(queries, axis=1)[:, None], np.zeros(len(queries))]
    template = probe_template(m, probes)
    rng = np.random.default_rng(20)
    found = np.zeros((len(queries), len(rows)), bool)
    for _ in range(tables):
        lines, shift = rng.normal(size=(placed.shape[1], m)), rng.random(m) * width
        step = rng.integers(1, 2**62, m, dtype=np.int64) * 2 + 1
        with np.errstate(over="ignore"):
            code = (np.floor((placed @ lines + shift) / width).astype(np.int64) * step).sum(1)
            at = (asked @ lines + shift) / width
            cell = np.floor(at)
            down = at - cell
            border = np.argsort(np.c_[down, 1 - down], axis=1, kind="stable")
            move = np.take_along_axis(np.broadcast_to(np.r_[-step, step], (len(queries), 2 * m)), border, 1)
            own = (cell.astype(np.int64) * step).sum(1)
            visits = np.stack([own + move[:, list(s)].sum(1) for s in template], 1).ravel()
        order = np.argsort(code, kind="stable")
        ordered = code[order]
        first = np.searchsorted(ordered, visits, "left")
        many = np.searchsorted(ordered, visits, "right") - first
        found[np.repeat(np.repeat(np.arange(len(queries)), len(template)), many), order[ragged(first, many)]] = True
    return found


def _search(group: pa.Table, k: int, tables: int, m: int, width: float, probes: int) -> pa.Table:
    """The ``k`` best found candidates of every query in one pair of blocks."""
    is_query = group.column("is_query").to_numpy(zero_copy_only=False)
    ids = group.column("id").to_numpy()
    flat = group.column("vector").combine_chunks()
    vectors = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)
    queries, rows, query_ids, row_ids = vectors[is_query], vectors[~is_query], ids[is_query], ids[~is_query]
    empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    if not len(queries) or not len(rows):
        return empty
    norms = np.linalg.norm(rows, axis=1)
    band = np.floor(np.log2(norms.max()) - np.log2(norms) + 1e-6)
    found = np.zeros((len(queries), len(rows)), bool)
    for b in np.unique(band):
        own = np.flatnonzero(band == b)
        found[:, own] = True if len(own) < SMALL_BAND else _probe(queries, rows[own], norms[own], tables, m, width, probes)
    others = query_ids[:, None] != row_ids[None, :]
    found &= others
    few = found.sum(1) < k
    found[few] = others[few]  # probes widened to every bucket
    scores = np.where(found, queries @ rows.T, -np.inf)
    out = []
    for i, score in enumerate(scores):
        best = np.flatnonzero(found[i])
        if len(best) > k:
            cut = np.partition(score[best], len(best) - k)[len(best) - k]
            best = best[score[best] >= cut - 1e-9 * max(1.0, abs(cut))]
        exact = (rows[best] * queries[i]).sum(1)
        order = np.lexsort((row_ids[best], -exact))[:k]
        out.append((np.full(len(order), query_ids[i]), row_ids[best][order], exact[order]))
    return pa.table({n: pa.array(np.concatenate([o[c] for o in out])) for c, n in enumerate(("query_id", "vec_id", "score"))})


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, tables: int = 14, projections: int = 8, width: float = 2.0, probes: int = 80,
    id_column: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest found for every query.

    Nearness is the inner product in double precision; ties go to the smaller
    id.  A query never finds rows of its own id.  Vectors that are null, zero, hold a null or
    non-finite component, or differ in length from most others take no part.
    Rows that repeat a query's id ask once, with the smallest vector.
    """
    v = F.col("vector")
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks"))
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(F.col("id").isNotNull() & v.isNotNull() & ~bad & F.exists(v, lambda x: x != 0))
    sizes = rows.groupBy(F.size(v).alias("size")).agg(F.count(F.lit(1)).alias("n"))
    common = sizes.orderBy(F.desc("n"), "size").limit(1).collect()
    size, n = common[0] if common else (0, 0)
    rows = rows.where(F.size(v) == size)
    asking = rows.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    row_blocks, query_blocks = 1 + n // BLOCK, 1 + asking.count() // BLOCK

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int, asks: bool) -> DataFrame:
        return df.select(
            "id", "vector", F.lit(asks).alias("is_query"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    met = dealt(rows, "row_block", row_blocks, "query_block", query_blocks, False).unionByName(
        dealt(asking, "query_block", query_blocks, "row_block", row_blocks, True))
    best = met.groupBy("row_block", "query_block").applyInArrow(
        lambda t: _search(t, k, tables, projections, width, probes), "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
