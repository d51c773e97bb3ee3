"""Byte-level BPE over whole text columns.

A chunk of texts is cut into words by the pattern below, and only its distinct
words are encoded: the lowest-ranked merge of every word is folded in at
once, over flat arrays, until no word has one.  The ids of the words are then
laid out text by text.  Decoding concatenates the bytes of the ids.

The words are the matches of
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``,
found from the kinds of neighbouring characters.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirebook.llm.textscan import Scanner, kept_and, owner, ragged, small_batches, text_chunks, text_rows

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_NONE = np.int64(2**31 - 1)
_LONG = 2048


class Vocabulary:
    """Ranks of byte strings, as arrays that tasks share; an id is a rank."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = sorted(ranks, key=ranks.get)
        self.ids = np.array([ranks[t] for t in tokens], np.int32)
        lengths = np.array([len(t) for t in tokens], np.int64)
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.start = np.zeros(int(self.ids.max()) + 1, np.int64)
        self.length = np.zeros(len(self.start), np.int64)
        self.start[self.ids], self.length[self.ids] = np.cumsum(lengths) - lengths, lengths
        self.of_byte = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int64)
        scanner, at = Scanner(), self.start[self.ids]
        names = scanner.spans(scanner.sums(self.bytes), at, at + lengths)
        order = np.argsort(names)
        self.names, self.name_ids = names[order], self.ids[order]
        pairs = {(ranks[t[:i]] << 32) | ranks[t[i:]]: r for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys, self.merged = np.full(1 << self.bits, -1, np.int64), np.full(1 << self.bits, _NONE, np.int64)
        keys, values = np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int64)
        slot = self._slot(keys)
        while len(keys):  # every round places at most one key in each free slot; the others try the next
            free = np.flatnonzero(self.keys[slot] == -1)
            winner = free[np.unique(slot[free], return_index=True)[1]]
            self.keys[slot[winner]], self.merged[slot[winner]] = keys[winner], values[winner]
            left = np.ones(len(keys), bool)
            left[winner] = False
            keys, values, slot = keys[left], values[left], (slot[left] + 1) & ((1 << self.bits) - 1)
        self.kinds = np.full(0x110000, _OTHER, np.uint8)
        for c in range(0x110000):
            kind = unicodedata.category(chr(c))[0]
            if kind in "LN":
                self.kinds[c] = _LETTER if kind == "L" else _NUMBER
        self.kinds[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = _SPACE

    @classmethod
    def of(cls, arrays: dict) -> Vocabulary:
        """The vocabulary with the attributes given; a broadcast carries only these."""
        out = cls.__new__(cls)
        out.__dict__.update(arrays)
        return out

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of neighbours joined, or ``_NONE``."""
        keys = (left << 32) | right
        slot, out, todo = self._slot(keys), np.full(len(keys), _NONE, np.int64), np.arange(len(keys))
        while len(todo):
            there = self.keys[slot]
            hit = there == keys[todo]
            out[todo[hit]] = self.merged[slot[hit]]
            on = ~hit & (there != -1)
            todo, slot = todo[on], (slot[on] + 1) & ((1 << self.bits) - 1)
        return out


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a rank file (a base64 byte string and its rank in each line) from wherever Spark can read, or a local path."""
    if "://" in path:
        lines = [r.value.encode() for r in spark.read.text(path).collect()]
    else:
        with open(path, "rb") as f:
            lines = f.read().splitlines()
    return Vocabulary({base64.b64decode(a): int(b) for a, b in (line.split() for line in lines if line.strip())})


def word_starts(kinds: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The byte positions at which the words of a chunk start; every byte belongs to a word."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    n = len(at)
    if not n:
        return at
    chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    kind = np.append(kinds[chars], _SPACE)
    text_start = np.zeros(n + 3, bool)
    text_start[np.searchsorted(at, offsets)] = True
    text_start[n:] = True
    new = np.ones(n + 3, bool)
    new[1:n] = (kind[1:n] != kind[: n - 1]) | text_start[1:n]
    # The last of some white space before a word: a blank joins the word, anything else stands alone.
    last = np.flatnonzero((kind[:n] == _SPACE) & (kind[1 : n + 1] != _SPACE) & ~text_start[1 : n + 1])
    new[last] = True
    new[last[chars[last] == 32] + 1] = False
    # Contractions: an apostrophe that starts a word takes the letters after it.
    mark = np.flatnonzero((chars == 39) & new[:n] & (kind[1 : n + 1] == _LETTER) & ~text_start[1 : n + 1])
    if len(mark):
        padded = np.append(chars, [0, 0, 0])
        one, two = padded[mark + 1], np.where(text_start[mark + 2], 0, padded[mark + 2])
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(mark), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        new[mark[short | long] + 1] = False
        new[mark[short] + 2] = True
        new[mark[long] + 3] = True
    return at[new[:n]]


def _merge_long(vocabulary: Vocabulary, tokens: list[int]) -> list[int]:
    """Merge one very long word with a heap of its pairs."""
    n, after, before = len(tokens), list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
    ranks = vocabulary.merge(np.array(tokens[:-1], np.int64), np.array(tokens[1:], np.int64)).tolist()
    heap = [(r, i, tokens[i], tokens[i + 1]) for i, r in enumerate(ranks) if r != _NONE]
    heapq.heapify(heap)
    known: dict[tuple[int, int], int] = {}

    def push(i: int, j: int) -> None:
        pair = (tokens[i], tokens[j])
        if pair not in known:
            known[pair] = int(vocabulary.merge(np.array([pair[0]], np.int64), np.array([pair[1]], np.int64))[0])
        if known[pair] != _NONE:
            heapq.heappush(heap, (known[pair], i, *pair))

    while heap:
        rank, i, a, b = heapq.heappop(heap)
        j = after[i]
        if tokens[i] != a or j >= n or tokens[j] != b:
            continue
        tokens[i], tokens[j], after[i] = rank, -1, after[j]
        if after[i] < n:
            before[after[i]] = i
            push(i, after[i])
        if before[i] >= 0:
            push(before[i], i)
    return [t for t in tokens if t >= 0]


def encode_words(vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the given distinct words, one after the other, and how many each has."""
    count = np.ones(len(starts), np.int64)
    at = np.minimum(np.searchsorted(vocabulary.names, names), len(vocabulary.names) - 1)
    whole = vocabulary.names[at] == names
    done_word, done_ids = [np.flatnonzero(whole)], [vocabulary.name_ids[at[whole]].astype(np.int64)]
    for w in np.flatnonzero(~whole & (ends - starts > _LONG)):
        ids = _merge_long(vocabulary, vocabulary.of_byte[data[starts[w] : ends[w]]].tolist())
        done_word.append(np.full(len(ids), w))
        done_ids.append(np.array(ids, np.int64))
        count[w] = len(ids)
    word = np.flatnonzero(~whole & (ends - starts <= _LONG))
    length = (ends - starts)[word]
    tokens = vocabulary.of_byte[data[ragged(starts[word], length)]]
    first = np.cumsum(length) - length
    if len(word):
        rank = np.append(vocabulary.merge(tokens[:-1], tokens[1:]), _NONE)
        rank[first + length - 1] = _NONE
    while len(word):
        best = np.minimum.reduceat((rank << 32) | np.arange(len(rank)), first)
        open_ = (best >> 32) != _NONE
        if not open_.all():
            over = np.repeat(~open_, length)
            done_word.append(np.repeat(word[~open_], length[~open_]))
            done_ids.append(tokens[over])
            count[word[~open_]] = length[~open_]
            shift = np.cumsum(over)
            tokens, rank, word, length, best = tokens[~over], rank[~over], word[open_], length[open_], best[open_]
            if not len(word):
                break
            spot = (best & 0xFFFFFFFF) - shift[best & 0xFFFFFFFF]
            first = np.cumsum(length) - length
        else:
            spot = best & 0xFFFFFFFF
        tokens[spot] = best >> 32
        keep = np.ones(len(tokens), bool)
        keep[spot + 1] = False
        rank[spot] = rank[spot + 1]  # _NONE if the pair ended its word
        tokens, rank = tokens[keep], rank[keep]
        spot = spot - np.arange(len(spot))
        length = length - 1
        first = np.cumsum(length) - length
        has_next = spot < first + length - 1
        at = spot[has_next]
        rank[at] = vocabulary.merge(tokens[at], tokens[at + 1])
        at = spot[spot > first] - 1
        rank[at] = vocabulary.merge(tokens[at], tokens[at + 1])
    done_word = np.concatenate(done_word)
    return np.concatenate(done_ids)[np.argsort(done_word, kind="stable")], count


def encode_chunk(vocabulary: Vocabulary, scanner: Scanner, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts of a chunk, one after the other, and how many each has."""
    starts = word_starts(vocabulary.kinds, data, offsets)
    if not len(starts):
        return np.zeros(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
    ends = np.append(starts[1:], len(data))
    names, at, word = np.unique(scanner.spans(scanner.sums(data), starts, ends), return_index=True, return_inverse=True)
    ids, count = encode_words(vocabulary, data, starts[at], ends[at], names)
    first = np.cumsum(count) - count
    per_text = np.bincount(owner(offsets, starts), count[word], len(offsets) - 1).astype(np.int64)
    return ids[ragged(first[word], count[word])].astype(np.int32), per_text


def encode(docs: DataFrame, vocabulary: Vocabulary, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The columns ``keep`` and ``ids``, the token ids of the whole text; a null or empty text has none.

    Strings that look like special tokens are ordinary text.
    """
    rows, text = text_rows(docs, keep, text)
    shared = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, known = Scanner(), Vocabulary.of(shared.value)
        for part, data, offsets in text_chunks(batches, text):
            ids, count = encode_chunk(known, scanner, data, offsets)
            ids = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(count)), pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column(i) for i in range(len(keep))] + [ids], [*keep, "ids"])

    return rows.mapInArrow(run, kept_and(rows, keep, "ids array<int>"))


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes of the ids; an empty list gives no bytes, and null stays null."""
    shared = encoded.sparkSession.sparkContext.broadcast(vars(vocabulary))
    place = encoded.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Vocabulary.of(shared.value)
        for whole in batches:
            for a in range(0, max(1, whole.num_rows), 64):
                batch = whole.slice(a, 64)
                lists = batch.column(place)
                flat = lists.flatten().to_numpy(zero_copy_only=False)
                count = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                length = known.length[flat]
                text = known.bytes[ragged(known.start[flat], length)].tobytes()
                cut = np.append(0, np.cumsum(length))[np.append(0, np.cumsum(count))]
                out = [text[i:j] if ok else None for i, j, ok in zip(cut[:-1], cut[1:], lists.is_valid().to_pylist())]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], [*batch.schema.names, "decoded"])

    return small_batches(encoded).mapInArrow(run, kept_and(encoded, tuple(encoded.columns), "decoded binary"))
