"""Vectorised scans of whole text columns, a few megabytes at a time.

The text operators share this kernel.  ``text_chunks`` cuts the Arrow batches
of a partition into chunks bounded in bytes (a longer text is a chunk of its
own), and ``Scanner`` finds words, lines and shingles in a chunk's UTF-8
bytes with numpy, without a Python loop over words.

A span of bytes is identified by a 64-bit hash: a polynomial in an odd base
modulo 2**64, read off one running sum, then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_chunks(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, bytes, offsets): text ``i`` is ``bytes[offsets[i]:offsets[i + 1]]``; null reads as empty."""
    name, *inner = column.split(".")
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(name))
        texts = (pc.struct_field(texts, inner) if inner else texts).cast(pa.large_string()).fill_null("")
        _, at, data = texts.buffers()
        ends = np.frombuffer(at, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
            last = min(last, len(texts))
            yield batch.slice(first, last - first), data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
            first = last


def small_batches(df: DataFrame) -> DataFrame:
    """Have Spark hand rows to Python in batches of 500 at most, so that long texts fit a worker's memory."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    return df


def text_rows(docs: DataFrame, keep: tuple[str, ...], text: str) -> tuple[DataFrame, str]:
    """The columns that a scan reads, and the name of the text among them.

    ``text`` may lie inside a kept struct (``row.text``); it is then not read twice.
    """
    small_batches(docs)
    if text.split(".")[0] in keep:
        return docs.select(*keep), text
    return docs.select(*keep, F.col(text).alias("_text")), "_text"


def distinct_sample(rows: DataFrame, key: list[str], n: int, distinct: int | None = None) -> DataFrame:
    """At most ``n`` rows that differ in ``key``: those with the smallest hash of it.

    A threshold on the hash lets about ``2 * n`` of them through before they are brought together, so
    neither the size of the input nor a key with very many copies adds to what one task reads.
    ``distinct`` is about how many keys there are, counted here if it is None.
    """
    name = F.xxhash64(*key)
    if distinct is None:
        distinct = rows.agg(F.approx_count_distinct(name)).first()[0]
    highest = min((1 << 63) - 1, (1 << 65) * n // max(1, distinct) - (1 << 63))
    return rows.where(name <= highest).dropDuplicates(key).orderBy(name, *key).limit(n)


def kept_and(rows: DataFrame, keep: tuple[str, ...], more: str) -> StructType:
    """The schema of the kept columns followed by ``more`` (DDL)."""
    return StructType([rows.schema[c] for c in keep] + StructType.fromDDL(more).fields)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of every span, one span after the other."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)


class Scanner:
    """Word, line and shingle scans; one instance serves all chunks of a task."""

    def __init__(self):
        self.space = np.zeros(256, bool)
        self.space[[0x20, *range(0x09, 0x0E)]] = True
        self.lower = np.arange(256, dtype=np.uint8)
        self.lower[65:91] += 32
        self._powers = self._inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self._powers) <= n:
            size = 1 << int(n).bit_length()
            for name, base in (("_powers", _BASE), ("_inverses", _BASE_INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Running sums from which ``spans`` reads the hash of any span."""
        self._grow(len(data))
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._powers[: len(data)], out=out[1:])
        return out

    def spans(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((sums[ends] - sums[starts]) * self._inverses[starts])

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the runs of other than white space, and the text that each lies in."""
        solid = ~self.space[data]
        first = np.ones(len(data) + 1, bool)
        first[1:-1] = ~solid[:-1]
        first[offsets] = True
        starts = np.flatnonzero(solid & first[:-1])
        last = np.ones(len(data) + 1, bool)
        last[1:-1] = ~solid[1:]
        last[offsets] = True
        ends = np.flatnonzero(solid & last[1:]) + 1
        return starts, ends, owner(offsets, starts)


def owner(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The text that each byte position lies in."""
    return np.searchsorted(offsets, positions, "right") - 1


def windows(hashes: np.ndarray, text_of: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words inside one text, and the first word of each."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + hashes[k : k + n]
    at = np.flatnonzero(text_of[:n] == text_of[width - 1 :])
    return mix(total[at]), at


def shingle_sets(scanner: Scanner, data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each text its sorted distinct shingles of lower-cased words, as 64-bit hashes.

    A text with fewer words than ``width`` has one shingle, its whole
    sequence of words; a text without words has none.
    """
    data = scanner.lower[data]
    starts, ends, text_of = scanner.words(data, offsets)
    hashes = scanner.spans(scanner.sums(data), starts, ends)
    grams, at = windows(hashes, text_of, width)
    n = len(offsets) - 1
    words_to = np.searchsorted(text_of, np.arange(n + 1))
    grams_to = np.searchsorted(text_of[at], np.arange(n + 1))
    for i in range(n):
        a, b = grams_to[i], grams_to[i + 1]
        if a < b:
            own = np.sort(grams[a:b])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        else:
            rest = hashes[words_to[i] : words_to[i + 1]]
            short = np.zeros(min(1, len(rest)), np.uint64)
            for k, h in enumerate(rest):
                short = mix(short + h + np.uint64(k + 1))
            yield short
