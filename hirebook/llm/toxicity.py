"""Toxicity scores from a naive-Bayes-scaled linear classifier of character n-grams.

Training: every labelled text is a set of hashed byte n-grams of its
lower-cased form.  The smoothed log-ratio of an n-gram's frequency in the two
classes scales its feature, and a logistic regression is fitted on the scaled
presence features.  Document frequencies are summed by Spark; the regression
is fitted in one task on a sample of at most ``max_rows`` labelled rows.

Scoring reads each text once, whole, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirebook.llm.textscan import Scanner, kept_and, owner, text_chunks, text_rows

SLOTS = 1 << 20
SIZES = (4, 5)


def gram_slots(scanner: Scanner, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, the hash slot at every byte position and the positions where an n-gram fits its text."""
    low = scanner.lower[data].astype(np.uint32)
    for size in SIZES:
        n = len(low) - size + 1
        if n <= 0:
            continue
        code = np.full(n, size, np.uint32)
        for k in range(size):
            code = code * np.uint32(0x01000193) + low[k : k + n]
        code *= np.uint32(0x9E3779B1)
        fits = np.ones(n, bool)
        for k in range(1, size):
            edges = offsets[1:-1] - k
            fits[edges[(edges >= 0) & (edges < n)]] = False
        yield (code >> np.uint32(12)).astype(np.int32), fits


@dataclass
class ToxicityModel:
    """``slot_of[h]`` is the feature of hash slot ``h`` or -1; a score is ``sigmoid(bias + sum of weights)``."""

    slot_of: np.ndarray
    weights: np.ndarray
    bias: float


def present(scanner: Scanner, slot_of: np.ndarray, n_features: int, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Distinct (text, feature) pairs of a chunk, coded as ``text * n_features + feature``."""
    found = [np.zeros(0, np.int64)]
    for slots, fits in gram_slots(scanner, data, offsets):
        feature = slot_of[slots]
        at = np.flatnonzero((feature >= 0) & fits)
        found.append(owner(offsets, at) * n_features + feature[at])
    return np.unique(np.concatenate(found))


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per class seen: how many of its texts hold each slot."""
    scanner, counts, texts = Scanner(), {}, {}
    for rows, data, offsets in text_chunks(batches, "text"):
        labels = rows.column(rows.schema.get_field_index("label")).to_numpy(zero_copy_only=False)
        identity = np.arange(SLOTS, dtype=np.int64)
        pairs = present(scanner, identity, SLOTS, data, offsets)
        of = labels[pairs // SLOTS]
        for label in (0, 1):
            counts[label] = counts.get(label, 0) + np.bincount(pairs[of == label] % SLOTS, minlength=SLOTS)
            texts[label] = texts.get(label, 0) + int((labels == label).sum())
    for label in counts:
        at = np.flatnonzero(counts[label])
        yield pa.RecordBatch.from_pydict({
            "label": pa.array(np.full(len(at) + 1, label, np.int32)),
            "slot": pa.array(np.append(at, -1).astype(np.int32)),
            "n": pa.array(np.append(counts[label][at], texts[label])),
        })


def train(labelled: DataFrame, max_rows: int = 20_000, n_features: int = 4096, ridge: float = 10.0) -> ToxicityModel:
    """Fit the classifier on rows of ``text`` and ``label`` (0 or 1).

    Null texts and labels other than 0 and 1 are left out.  At most
    ``max_rows`` rows are used, the ones with the smallest hash of their
    text.  Without rows of both classes the model scores every text by the
    share of label 1 (0 without any row).
    """
    rows = (
        labelled.where("text IS NOT NULL AND label IN (0, 1)")
        .select("text", F.col("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("text"), "label").limit(max_rows)
    )
    spark = labelled.sparkSession
    spread = rows.repartition(spark.sparkContext.defaultParallelism)
    totals = spread.mapInArrow(_class_counts, "label int, slot int, n bigint").groupBy("slot").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("ones"),
        F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("zeros"),
    )
    head = totals.where("slot = -1").collect()
    n1, n0 = (head[0].ones, head[0].zeros) if head else (0, 0)
    prior = float(np.clip(n1 / max(1, n1 + n0), 1e-6, 1 - 1e-6))
    if not n1 or not n0:
        return ToxicityModel(np.full(SLOTS, -1, np.int32), np.zeros(1), float(np.log(prior / (1 - prior))))
    ratio = F.log((F.col("ones") + 1) / F.lit(n1 + 2.0)) - F.log((F.col("zeros") + 1) / F.lit(n0 + 2.0))
    best = (
        totals.where("slot >= 0 AND ones + zeros >= 8")
        .select("slot", ratio.alias("ratio"), (F.abs(ratio) * F.sqrt(F.col("ones") + F.col("zeros"))).alias("gain"))
        .orderBy(F.desc("gain"), "slot").limit(n_features).toPandas()
    )
    slot_of = np.full(SLOTS, -1, np.int32)
    slot_of[best.slot.to_numpy()] = np.arange(len(best))
    scale = best.ratio.to_numpy()

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, x, y = Scanner(), [], []
        for part, data, offsets in text_chunks(batches, "text"):
            pairs = present(scanner, slot_of, len(scale), data, offsets)
            block = np.zeros((len(offsets) - 1, len(scale)), np.float32)
            block.reshape(-1)[pairs] = 1
            x.append(block * scale.astype(np.float32))
            y.append(part.column(part.schema.get_field_index("label")).to_numpy(zero_copy_only=False))
        if x:
            weights, bias = logistic(np.concatenate(x), np.concatenate(y).astype(np.float32), ridge)
            yield pa.RecordBatch.from_pydict({"weights": [(weights * scale).tolist()], "bias": [bias]})

    fitted = rows.coalesce(1).mapInArrow(fit, "weights array<double>, bias double").collect()[0]
    return ToxicityModel(slot_of, np.array(fitted.weights), fitted.bias)


def logistic(x: np.ndarray, y: np.ndarray, ridge: float, steps: int = 300) -> tuple[np.ndarray, float]:
    """Ridge-penalised logistic regression by accelerated gradient descent."""
    n, d = x.shape
    v = np.ones(d, np.float32)
    for _ in range(12):  # largest eigenvalue, for the step length
        v = x.T @ (x @ v)
        v /= max(float(np.linalg.norm(v)), 1e-12)
    step = 1.0 / (0.25 * (float(np.linalg.norm(x @ v)) ** 2 + n) / n + ridge / n)
    w, b = np.zeros(d), float(np.log(y.mean() / (1 - y.mean())))
    ahead, ahead_b, pace = w, b, 1.0
    for _ in range(steps):
        miss = 1 / (1 + np.exp(-np.clip(x @ ahead.astype(np.float32) + ahead_b, -30, 30))) - y
        w_new = ahead - step * (x.T @ miss / n + ridge / n * ahead)
        b_new = ahead_b - step * float(miss.mean())
        pace_new = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead, ahead_b = w_new + (pace - 1) / pace_new * (w_new - w), b_new + (pace - 1) / pace_new * (b_new - b)
        w, b, pace = w_new, b_new, pace_new
    return w, b


def score(docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The columns ``keep`` and ``score`` (0 to 1) of every document.

    A null or empty text has no n-grams and gets the score of the model's
    bias alone.  Only ``text`` decides the score, so equal texts score alike.
    """
    rows, text = text_rows(docs, keep, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, k = Scanner(), len(model.weights)
        for part, data, offsets in text_chunks(batches, text):
            pairs = present(scanner, model.slot_of, k, data, offsets)
            logit = model.bias + np.bincount(pairs // k, model.weights[pairs % k], len(offsets) - 1)
            out = pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30))))
            yield pa.RecordBatch.from_arrays([part.column(i) for i in range(len(keep))] + [out], [*keep, "score"])

    return rows.mapInArrow(run, kept_and(rows, keep, "score double"))
