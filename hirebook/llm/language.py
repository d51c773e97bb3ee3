"""Language identification with error-correcting output codes.

Every language gets a codeword of ``2 ** (k - 1) - 1`` bits (the exhaustive
code) or, with many languages, of ``max_bits`` bits that keep the codewords
apart, so any two codewords differ in about half their bits.  One linear classifier of hashed byte n-grams
learns each bit.  A text gets the language whose codeword loses least, each
bit weighted by how well its classifier did in training, and is flagged as
ambiguous when the runner-up comes close.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirebook.llm.textscan import Scanner, distinct_sample, kept_and, owner, text_chunks, text_rows

SLOTS = 1 << 13
SIZES = (1, 2, 3)


def profile(scanner: Scanner, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hashed counts of byte n-grams of each text, scaled to length one.

    Digits and ASCII punctuation are left out, so that numbers, markup and
    symbols inside a text do not speak for any language.
    """
    low = scanner.lower[data]
    telling = (low >= 128) | ((low >= 97) & (low <= 122)) | scanner.space[low]
    at = np.flatnonzero(telling)
    text_of = owner(offsets, at)
    low = np.where(scanner.space[low[at]], 32, low[at]).astype(np.uint32)
    n = len(offsets) - 1
    out = np.zeros(n * SLOTS, np.float32)
    for size in SIZES:
        m = len(low) - size + 1
        if m <= 0:
            continue
        code = np.full(m, size, np.uint32)
        for k in range(size):
            code = code * np.uint32(0x01000193) + low[k : k + m]
        slot = ((code * np.uint32(0x9E3779B1)) >> np.uint32(19)).astype(np.int64)
        same = text_of[:m] == text_of[size - 1 :]
        out += np.bincount((text_of[:m] * SLOTS + slot)[same], minlength=n * SLOTS).astype(np.float32)
    out = np.sqrt(out.reshape(n, SLOTS))
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def codewords(k: int, max_bits: int = 63) -> np.ndarray:
    """``k`` rows of +-1: every split of the languages into two groups if there are at most ``max_bits``.

    Otherwise rows 1 to ``k`` of the smallest Hadamard matrix with more than ``k`` rows and at least
    ``max_bits`` columns besides the first, which is constant: any two differ in half their bits.
    """
    if k < 2:
        return np.ones((k, 1))
    if (1 << (k - 1)) - 1 <= max_bits:
        return np.array([[1 if (s >> i) & 1 else -1 for s in range(1, 1 << (k - 1))] for i in range(k)], float)
    code = np.ones((1, 1))
    while len(code) <= max(k, max_bits):
        code = np.block([[code, code], [code, -code]])
    return code[1 : k + 1, 1:]


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def decode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest language, its probability, and whether the runner-up is close, for each profile."""
        margin = x @ self.weights + self.bias
        loss = np.stack([np.log1p(np.exp(-np.clip(4 * margin * word, -30, 30))) @ self.trust for word in self.code], 1)
        near = np.exp(-(loss - loss.min(1, keepdims=True)) / max(1e-9, self.trust.mean()))
        near /= near.sum(1, keepdims=True)
        top = np.sort(near, 1)
        second = top[:, -2] if top.shape[1] > 1 else np.zeros(len(top))
        return near.argmax(1), top[:, -1], top[:, -1] - second < 0.2


def train(labelled: DataFrame, max_rows_per_language: int = 1000, ridge: float = 1e-3) -> LanguageModel:
    """Fit the bit classifiers on rows of ``text`` and ``lang``.

    Rows with a null or empty text or no language are left out.  Each
    language gives at most ``max_rows_per_language`` different texts, those
    with the smallest hash.  The ridge regressions are solved in one task from
    that bounded sample.
    """
    rows = labelled.where("lang IS NOT NULL AND length(text) > 0").select("text", "lang")
    texts = {r.lang: r.n for r in rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n")).collect()}
    languages = sorted(texts)
    if not languages:
        return LanguageModel([], np.ones((0, 1)), np.zeros((SLOTS, 1)), np.zeros(1), np.ones(1))
    code = codewords(len(languages))
    sample = None
    for name in languages:
        part = distinct_sample(rows.where(F.col("lang") == name), ["text"], max_rows_per_language, texts[name]).select("text", F.lit(name).alias("lang"))
        sample = part if sample is None else sample.unionAll(part)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, x, y = Scanner(), [], []
        for part, data, offsets in text_chunks(batches, "text", 1 << 19):
            x.append(profile(scanner, data, offsets))
            y.extend(languages.index(v) for v in part.column(part.schema.get_field_index("lang")).to_pylist())
        if not x:
            return
        x, target = np.concatenate(x), code[np.array(y)]
        balance = (1 / np.bincount(y, minlength=len(languages)))[np.array(y)]
        balance = np.sqrt(balance / balance.mean())[:, None]
        mean, goal = x.mean(0), target.mean(0)
        xb, tb = (x - mean) * balance, (target - goal) * balance
        # As many unknowns as rows: the ridge solution lies in the span of the texts.
        w = xb.T @ np.linalg.solve(xb @ xb.T + ridge * len(x) * np.eye(len(x)), tb)
        bias = goal - mean @ w
        right = ((x @ w + bias) * target > 0).mean(0)
        yield pa.RecordBatch.from_pydict({"w": [w.ravel().tolist()], "b": [bias.tolist()], "t": [np.maximum(right - 0.5, 0.01).tolist()]})

    r = sample.coalesce(1).mapInArrow(fit, "w array<double>, b array<double>, t array<double>").collect()[0]
    return LanguageModel(languages, code, np.array(r.w, np.float32).reshape(SLOTS, -1), np.array(r.b), np.array(r.t))


def identify(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """``keep``, ``lang_pred``, ``score`` and ``ambiguous`` of every document.

    A text that is null or holds no letter of any script gets ``und`` with
    score 0, and so does every text when the model has learned no language.
    """
    rows, text = text_rows(docs, keep, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner()
        names = np.array([*model.languages, "und"], object)
        for part, data, offsets in text_chunks(batches, text, 1 << 19):
            n = len(offsets) - 1
            best, sure, close = np.full(n, -1), np.zeros(n), np.zeros(n, bool)
            if model.languages:
                for a in range(0, n, 1024):  # many short texts: bound the dense profiles
                    b = min(n, a + 1024)
                    own = data[offsets[a] : offsets[b]]
                    best[a:b], sure[a:b], close[a:b] = model.decode(profile(scanner, own, offsets[a : b + 1] - offsets[a]))
            low = scanner.lower[data]
            has = np.zeros(n, bool)
            has[np.unique(owner(offsets, np.flatnonzero((low >= 97) & (low <= 122))))] = True
            for i in np.flatnonzero(~has):
                has[i] = any(c.isalpha() for c in data[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8", "replace"))
            best, sure, close = np.where(has, best, -1), np.where(has & (best >= 0), sure, 0.0), close & has
            yield pa.RecordBatch.from_arrays(
                [part.column(i) for i in range(len(keep))] + [pa.array(names[best].tolist(), pa.string()), pa.array(sure), pa.array(close)],
                [*keep, "lang_pred", "score", "ambiguous"],
            )

    return rows.mapInArrow(run, kept_and(rows, keep, "lang_pred string, score double, ambiguous boolean"))
