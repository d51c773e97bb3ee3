"""Packing token sequences into length buckets with the least padding.

Documents longer than ``max_length`` tokens are cut into sequences of at most
that length.  The histogram of sequence lengths over all documents, at most
``max_length`` rows, decides the buckets: dynamic programming finds the
boundaries that minimise padding for a given number of buckets.  Each batch
takes as many sequences of one bucket as fit the token budget when padded to
the bucket's boundary.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirebook.operators.numbering import number_rows


def bucket_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> tuple[list[int], int]:
    """Boundaries (upper lengths, ascending) that minimise padding, and that padding.

    ``lengths`` are the distinct lengths in ascending order.  The best last
    cut never moves left as more lengths are covered, so each layer is solved
    by divide and conquer.
    """
    n = len(lengths)
    if not n:
        return [], 0
    rows = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))
    tokens = np.concatenate(([0], np.cumsum(lengths * counts, dtype=np.int64)))

    def padding(first: np.ndarray, last: int) -> np.ndarray:
        return lengths[last - 1] * (rows[last] - rows[first]) - (tokens[last] - tokens[first])

    best = np.array([0] + [int(padding(np.int64(0), j)) for j in range(1, n + 1)])
    cuts = []
    for _ in range(1, min(buckets, n)):
        new, cut = best.copy(), np.zeros(n + 1, np.int64)
        todo = [(1, n, 0, n - 1)]
        while todo:
            low, high, left, right = todo.pop()
            if low > high:
                continue
            mid = (low + high) // 2
            first = np.arange(left, min(right, mid - 1) + 1)
            cost = best[first] + padding(first, mid)
            at = int(cost.argmin())
            new[mid], cut[mid] = cost[at], first[at]
            todo += [(low, mid - 1, left, int(first[at])), (mid + 1, high, int(first[at]), right)]
        best = new
        cuts.append(cut)
    ends, last = [], n
    for cut in reversed(cuts):
        ends.append(int(lengths[last - 1]))
        last = int(cut[last])
        if not last:
            break
    if last:
        ends.append(int(lengths[last - 1]))
    return ends[::-1], int(best[n])


def pack(
    docs: DataFrame, length: Column, max_length: int = 8192, buckets: int = 16, budget: int = 1 << 19, key: str = "doc_id"
) -> DataFrame:
    """One row per sequence: its document, token range, bucket, batch and place in the batch.

    ``length`` gives a document's number of tokens; null or below 1 counts as
    no tokens and yields no sequence.  Repeated keys are packed as documents
    of their own.  ``budget`` must hold at least one sequence of ``max_length``.
    """
    if budget < max_length:
        raise ValueError("the token budget must hold a sequence of max_length tokens")
    total = docs.select(F.col(key), length.cast("bigint").alias("total")).where("total > 0")
    parts = F.sequence(F.lit(0).cast("bigint"), F.col("total") - 1, F.lit(max_length).cast("bigint"))
    sequences = total.select(key, "total", F.explode(parts).alias("first_token")).select(
        key, "first_token", F.least(F.lit(max_length), F.col("total") - F.col("first_token")).cast("int").alias("n_tokens")
    )
    histogram = sequences.groupBy("n_tokens").count().orderBy("n_tokens").collect()  # max_length rows at most
    ends, _ = bucket_boundaries(
        np.array([r.n_tokens for r in histogram], np.int64), np.array([r["count"] for r in histogram], np.int64), buckets
    )
    bucket = F.lit(None).cast("int")
    for end in reversed(ends):
        bucket = F.when(F.col("n_tokens") <= end, F.lit(end)).otherwise(bucket)
    placed = sequences.withColumn("bucket_length", bucket).withColumn("_mixed", F.xxhash64(key, "first_token"))
    order = ["_mixed", key, "first_token", "n_tokens"]
    numbered = number_rows(placed, order, groups=["bucket_length"], start=0, out="_place")
    size = F.floor(F.lit(budget) / F.col("bucket_length"))
    return numbered.select(
        key, "first_token", "n_tokens", "bucket_length",
        F.floor(F.col("_place") / size).alias("batch"), (F.col("_place") % size).cast("int").alias("slot"),
    )
