"""Katz back-off language model over words, trained and applied as Spark jobs.

A text is a sequence of words (runs of characters other than ASCII white
space, A-Z lower-cased) and one token that ends it.  The model gives every
token a probability after the token before it:

* a pair seen in training has its Good-Turing discounted share of the pairs
  that begin alike;
* any other pair falls back to the token's own discounted probability, times
  the back-off weight of the first word.  The weight is exactly what the
  seen pairs leave over, divided by what their second words leave over, so
  that all probabilities after a word add up to one;
* a word never seen has what the discounted words leave over.

The model is three tables in the shared scratch folder: ``words`` with their
counts, ``pairs`` partitioned by hash, and ``contexts`` with the back-off
weight of every first word.  All of them grow with the corpus.

Words travel as codes.  The most frequent ones, at most ``FREQUENT``, are
broadcast with their counts and coded by their place in that list; any other
word is coded by its hash, and its counts are joined from the tables.  The
list only saves space and lookups, it doesn't change a result.  A frequent
first word is spread over partitions in proportion to its count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirebook.llm.steps import drop_step, store_step
from hirebook.llm.textscan import Scanner, mix, small_batches, text_chunks
from hirebook.session import new_workspace, shuffle_partitions

FREQUENT = 1 << 19
DISCOUNTED = 5
TOKENS_A_BUCKET = 1 << 20
_TOKENS = 1 << 18
_END, _START = np.uint64(0x1D8E4E27C47D124F), np.uint64(0x2545F4914F6CDD1D)
_RARE = np.uint64(1 << 63)
_ESCAPE = 0xFFFFFF


def discounts(seen: list[int]) -> np.ndarray:
    """Factors for the counts 0 to ``DISCOUNTED`` from how many items occur once, twice, and so on.

    Larger counts are trusted.  Where too few items were counted for a
    Good-Turing estimate between 0 and 1, half an occurrence is taken off instead.
    """
    r = np.arange(1, DISCOUNTED + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        n = np.array(seen, float)
        last = (DISCOUNTED + 1) * n[DISCOUNTED] / n[0]
        d = ((r + 1) * n[1:] / (r * n[:-1]) - last) / (1 - last)
    good = np.isfinite(d).all() and (d > 0).all() and (d < 1).all()
    return np.concatenate(([1.0], d if good else (r - 0.5) / r))


def discounted(n: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Counts after the discount."""
    return n * np.where(n <= DISCOUNTED, factors[np.minimum(n, DISCOUNTED)], 1.0)


def _find(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted key would be among the known ones, which are sorted and not empty; in order, so that
    neighbouring lookups read neighbouring memory."""
    order = np.argsort(wanted)
    at = np.empty(len(wanted), np.int64)
    at[order] = np.searchsorted(known, wanted[order])
    return np.minimum(at, len(known) - 1)


@dataclass
class Facts:
    """What every task needs to know; its size is bounded."""

    hashes: np.ndarray  # frequent words, ascending
    counts: np.ndarray  # of the frequent words
    tokens: int
    distinct: int
    buckets: int
    factors: np.ndarray
    unknown: float  # probability of a word never seen
    base: int  # what word counts are divided by
    pair_factors: np.ndarray | None = None
    totals: np.ndarray | None = None  # of the frequent words as first words
    weights: np.ndarray | None = None

    def code(self, hashes: np.ndarray) -> np.ndarray:
        at = _find(self.hashes, hashes)
        return np.where(self.hashes[at] == hashes, at.astype(np.uint64), hashes | _RARE)

    def bucket(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The partition of a pair: by its first word, a frequent one over as many as its count asks for."""
        known = first < _RARE
        share = np.ones(len(first), np.uint64)
        share[known] += (self.counts[first[known].astype(np.int64)] * self.buckets // max(1, self.tokens)).astype(np.uint64)
        return ((mix(first) + mix(second) % share) % np.uint64(self.buckets)).astype(np.int64)


@dataclass
class KatzModel:
    words: DataFrame
    pairs: DataFrame
    contexts: DataFrame
    facts: Broadcast  # the fields of Facts, as tasks may lack this package


def _pack(codes: np.ndarray) -> bytes:
    """Three bytes a code, like bytes together; codes of rare words follow in full."""
    short = np.minimum(codes, np.uint64(_ESCAPE)).astype(np.uint32)
    planes = short.view(np.uint8).reshape(-1, 4)[:, :3].T.tobytes()
    return len(codes).to_bytes(8, "little") + planes + codes[codes >= _RARE].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    short = np.zeros((n, 4), np.uint8)
    short[:, :3] = np.frombuffer(packed, np.uint8, 3 * n, 8).reshape(3, n).T
    codes = short.view(np.uint32).reshape(-1).astype(np.uint64)
    codes[codes == _ESCAPE] = np.frombuffer(packed, np.uint64, -1, 8 + 3 * n)
    return codes


def _pack_counts(n: np.ndarray) -> bytes:
    """As many bytes for each count as the largest one needs, like bytes together, after that number."""
    width = (int(n.max(initial=0)).bit_length() + 7) // 8 or 1
    return bytes([width]) + np.ascontiguousarray(n, np.uint64).view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpack_counts(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8, -1, 1).reshape(packed[0], -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, : packed[0]] = planes.T
    return out.view(np.int64).reshape(-1)


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int | None]]:
    """Hashes of about ``_TOKENS`` tokens of consecutive texts, the text that each belongs to, where each text
    starts, and the first text's row number."""
    scanner = Scanner()
    held, size, texts, row = [], 0, 0, None

    def block() -> tuple[np.ndarray, np.ndarray, np.ndarray, int | None]:
        hashes, text_of = (np.concatenate(x) for x in zip(*held))
        return hashes, text_of, np.searchsorted(text_of, np.arange(texts)), row

    for rows, data, offsets in text_chunks(batches):
        if not held and "_row" in rows.schema.names:
            row = rows.column(rows.schema.get_field_index("_row"))[0].as_py()
        data = scanner.lower[data]
        starts, ends, text_of = scanner.words(data, offsets)
        last = np.searchsorted(text_of, np.arange(1, len(offsets)))
        hashes = np.insert(scanner.spans(scanner.sums(data), starts, ends), last, _END)
        held.append((hashes, np.insert(text_of, last, np.arange(len(offsets) - 1)) + texts))
        size, texts = size + len(hashes), texts + len(offsets) - 1
        if size >= _TOKENS:
            yield block()
            held, size, texts = [], 0, 0
    if held:
        yield block()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for hashes, *_ in _tokens(batches):
        words, n = np.unique(hashes, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])


def _add_equal(keys: tuple[np.ndarray, ...], *sums: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sort rows by their keys, the first one most significant, and add up the other columns of equal ones."""
    order = np.lexsort(keys[::-1])
    keys = tuple(k[order] for k in keys)
    new = np.zeros(len(order), bool)
    new[:1] = True
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    first = np.flatnonzero(new)
    return *(k[first] for k in keys), *(np.add.reduceat(x[order], first) if len(first) else x[:0] for x in sums)


def _emit_pairs(batches: Iterator[pa.RecordBatch], facts: Facts, sums: list[pa.Table] | None = None) -> Iterator[pa.RecordBatch]:
    """Counted pairs of neighbouring tokens, by partition.

    Where texts are to be scored, pairs are kept apart by text, and ``sums`` receives what one scan tells of each text.
    """
    by_text = sums is not None
    for hashes, text_of, starts, row in _tokens(batches):
        second = facts.code(hashes)
        first = np.roll(second, 1)
        first[starts] = facts.code(np.array([_START]))[0]
        text = text_of if by_text else np.zeros(len(first), np.int64)
        if by_text:
            listed, n = second < _RARE, len(starts)
            base = np.log10(facts.counts[second[listed].astype(np.int64)] + 1.0)
            sums.append(pa.table({"row": np.arange(row, row + n), "tokens": np.bincount(text, minlength=n) * 1.0,
                                  "known": np.bincount(text[listed], minlength=n) * 1.0, "base": np.bincount(text[listed], base, n)}))
        part = facts.bucket(first, second)
        # One key brings equal rows together and like first words next to each other, which packs well.  Where it
        # doesn't tell two rows apart, an equal row may stay on its own; the reader adds them up.
        like = np.where(first < _RARE, first, first >> np.uint64(34)) & np.uint64((1 << 30) - 1)
        rest = mix(second + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)
        order = np.argsort((part.astype(np.uint64) << np.uint64(50)) | (like << np.uint64(20)) | rest)
        part, first, second, text = (x[order] for x in (part, first, second, text))
        new = np.ones(len(order), bool)
        new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1]) | (text[1:] != text[:-1])
        at = np.flatnonzero(new)
        part, first, second, text, n = part[at], first[at], second[at], text[at], np.diff(at, append=len(order))
        cut = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
        packed = [(int(part[a]), _pack(first[a:b]), _pack(second[a:b]), _pack_counts(n[a:b]),
                   _pack_counts(text[a:b]) if by_text else None, row) for a, b in zip(cut[:-1], cut[1:])]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*packed), [pa.int32()] + [pa.binary()] * 4 + [pa.int64()])],
            ["bucket", "first", "second", "n", "text", "from_row"])


_PAIRS = "bucket int, first binary, second binary, n binary, text binary, from_row bigint"


def _add_up(group: pa.Table) -> pa.Table:
    """All pairs of a partition with their counts, and how many occur once, twice, and so on."""
    first, second, n = (np.concatenate([read(x.as_py()) for x in group.column(c)])
                        for c, read in (("first", _unpack), ("second", _unpack), ("n", _unpack_counts)))
    first, second, n = _add_equal((first, second), n)
    seen = np.bincount(np.minimum(n, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1 : DISCOUNTED + 2]
    return pa.table({"bucket": group.column("bucket")[:1], "first": [_pack(first)], "second": [_pack(second)],
                     "n": [_pack_counts(n)], "seen": pa.array([seen.tolist()], pa.list_(pa.int64()))})


def _first_words(batches: Iterator[pa.RecordBatch], facts: Facts) -> Iterator[pa.RecordBatch]:
    """For every first word of a partition: its pairs, what their discount leaves over and the probability
    of their frequent second words; then one row for each pair whose second word is rare."""
    for batch in batches:
        for f, s, c in zip(*(batch.column(k) for k in ("first", "second", "n"))):
            first, second, n = _unpack(f.as_py()), _unpack(s.as_py()), _unpack_counts(c.as_py())
            rare = second >= _RARE
            p = np.zeros(len(n))
            p[~rare] = discounted(facts.counts[second[~rare].astype(np.int64)], facts.factors) / facts.base
            at = np.flatnonzero(np.concatenate(([True], first[1:] != first[:-1])))
            rows = (first[at], np.add.reduceat(n, at), np.add.reduceat(n - discounted(n, facts.pair_factors), at), np.add.reduceat(p, at))
            more = int(rare.sum())
            word = np.concatenate((np.zeros(len(at), np.uint64), second[rare]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate((rows[0], first[rare])).view(np.int64)),
                 *(pa.array(np.concatenate((x, np.zeros(more, x.dtype)))) for x in rows[1:]),
                 pa.array(word.view(np.int64), mask=word == 0)], ["context", "total", "left", "lower", "word"])


def _lookup(asked: pa.Table, model: pa.Table, facts: Facts) -> pa.Table:
    """Score the pairs of a partition.

    Returns one row for each text (sums of what is known here) and one for each text and rare word, with how often
    it still has to be looked up: as a token, as a token after an unseen pair, as first word of a seen and an unseen pair.
    """
    first, second, n, text = (np.concatenate([read(x.as_py()) for x in asked.column(c)]) for c, read in (
        ("first", _unpack), ("second", _unpack), ("n", _unpack_counts), ("text", _unpack_counts)))
    text = text + np.repeat(asked.column("from_row").to_numpy(), [int.from_bytes(x.as_py()[:8], "little") for x in asked.column("first")])
    times = np.zeros(len(first), np.int64)
    for f, s, c in zip(*(model.column(k) for k in ("first", "second", "n"))):
        known, follows, counted = _unpack(f.as_py()), _unpack(s.as_py()), _unpack_counts(c.as_py())
        keys = mix(mix(known) + follows)
        order = np.argsort(keys)
        at = order[_find(keys[order], mix(mix(first) + second))]
        hit = (known[at] == first) & (follows[at] == second)
        times[hit] = counted[at[hit]]
    seen, score = times > 0, np.zeros(len(first))
    score[seen] = np.log10(discounted(times[seen], facts.pair_factors))
    a, b = first < _RARE, second < _RARE
    of, word = first[a].astype(np.int64), second[b].astype(np.int64)
    score[a] += np.where(seen[a], -np.log10(facts.totals[of]), np.log10(facts.weights[of]))
    own = discounted(facts.counts[word], facts.factors) / facts.base
    score[b] += np.where(seen[b], 0.0, np.log10(own))
    rows, at = np.unique(text, return_inverse=True)
    score = np.bincount(at, score * n, len(rows))
    t, w, *left = _add_equal(
        (np.concatenate((text[~b], text[~a])), np.concatenate((second[~b], first[~a]))),
        *(np.concatenate(x) for x in ((n[~b], 0 * n[~a]), ((n * ~seen)[~b], 0 * n[~a]),
                                      (0 * n[~b], (n * seen)[~a]), (0 * n[~b], (n * ~seen)[~a]))))
    open_ = {"row": t, "word": w.view(np.int64), **dict(zip(("as_token", "as_unseen", "before_seen", "before_unseen"), left))}
    return pa.concat_tables([pa.table({"row": rows, "score": score}), pa.table(open_)], promote_options="default")


_SUMS = ("row bigint, word bigint, tokens double, known double, base double, score double, "
         "as_token bigint, as_unseen bigint, before_seen bigint, before_unseen bigint")


def _ask(batches: Iterator[pa.RecordBatch], facts: Facts) -> Iterator[pa.RecordBatch]:
    """The pairs of texts to be scored; then what is known of each text, and the kept columns, dealt out over the partitions."""
    sums: list[pa.Table] = []
    rows: list[pa.RecordBatch] = []

    def noted() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows.append(batch.select(["_row", "kept"]).rename_columns(["row", "kept"]))
            yield batch

    def filled(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if "bucket" not in table.column_names:
            table = table.append_column("bucket", pa.array((table.column("row").to_numpy() % facts.buckets).astype(np.int32)))
        yield from pa.table([table.column(f.name) if f.name in table.column_names else pa.nulls(len(table), f.type) for f in schema],
                            schema).to_batches()

    for pairs in _emit_pairs(noted(), facts, sums):
        kept = rows[0].schema.field("kept").type if rows else kept
        schema = pa.schema([("bucket", pa.int32()), *((c, pa.binary()) for c in ("first", "second", "n", "text")), ("from_row", pa.int64()),
                            ("row", pa.int64()), *((c, pa.float64()) for c in ("tokens", "known", "base")), ("kept", kept)])
        for table in (pa.Table.from_batches([pairs]), *sums, *([pa.Table.from_batches(rows)] if rows else [])):
            yield from filled(table)
        sums.clear()
        rows.clear()
    if rows:
        yield from filled(pa.Table.from_batches(rows))


def _answer(asked: pa.Table, model: pa.Table, facts: Facts) -> pa.Table:
    """Scores of the asked pairs, then the other rows as they came."""
    pairs = asked.filter(pc.is_valid(asked.column("first")))
    others = asked.filter(pc.is_null(asked.column("first"))).select(["row", "tokens", "known", "base", "kept"])
    out = pa.concat_tables([_lookup(pairs, model, facts), others] if pairs.num_rows else [others], promote_options="default")
    types = {c: pa.float64() if t == "double" else pa.int64() for c, t in (x.split() for x in _SUMS.split(", "))}
    return pa.table({c: out.column(c) if c in out.column_names else pa.nulls(len(out), t)
                     for c, t in {**types, "kept": others.schema.field("kept").type}.items()})


def train(docs: DataFrame, text: str = "text") -> KatzModel:
    """Count the texts and store the model.

    A null text counts as an empty one, which is one end token.  A table without rows gives a model that
    knows no word.  Copies of a text count as often as they occur.
    """
    spark = docs.sparkSession
    ws = new_workspace(spark, "katz")
    docs = small_batches(docs).select(F.col(text).alias("text"))

    def stored(df: DataFrame, name: str) -> DataFrame:
        return store_step(df, f"{ws}/{name}")

    words = stored(docs.mapInArrow(_count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "words")
    once = [F.count_if(F.col("n") == r) for r in range(1, DISCOUNTED + 2)]
    tokens, distinct, *seen = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n"), *once).first()
    size = F.floor(8 * F.log2("n"))
    sizes = {r["size"]: r["count"] for r in words.groupBy(size.alias("size")).count().collect()}  # 512 rows at most
    least, listed = 512, 0
    while least and listed + sizes.get(least - 1, 0) <= FREQUENT:
        least -= 1
        listed += sizes.get(least, 0)
    top = words.where(size >= least).toArrow()
    hashes, counts = (top.column(c).to_numpy() for c in ("word", "n"))
    # The mark before a text is no token, but the first word of a pair as often as texts end.
    hashes = np.append(hashes.view(np.uint64), _START)
    counts = np.append(counts, counts[hashes[:-1] == _END].sum())
    order = np.argsort(hashes)
    factors = discounts(seen)
    left = sum(n * r * (1 - factors[r]) for r, n in enumerate(seen[:DISCOUNTED], 1))
    base = tokens if left else tokens + 1
    facts = Facts(hashes[order], counts[order], tokens, distinct, shuffle_partitions(spark) + tokens // TOKENS_A_BUCKET,
                  factors, (left or 1) / base, base)

    shared = spark.sparkContext.broadcast(vars(facts))
    pairs = docs.mapInArrow(lambda b: _emit_pairs(b, Facts(**shared.value)), _PAIRS).groupBy("bucket").applyInArrow(
        _add_up, "bucket int, first binary, second binary, n binary, seen array<bigint>")
    pairs = stored(pairs, "pairs")
    shared.destroy()
    seen = pairs.agg(*[F.coalesce(F.sum(F.get("seen", F.lit(r))), F.lit(0)) for r in range(DISCOUNTED + 1)]).first()
    facts.pair_factors = discounts(list(seen))

    counted = spark.sparkContext.broadcast(vars(facts))
    firsts = pairs.mapInArrow(lambda b: _first_words(b, Facts(**counted.value)), "context bigint, total bigint, left double, lower double, word bigint")
    firsts = stored(firsts, "first-words")
    counted.destroy()
    rare = words.select(F.col("word").bitwiseOR(F.lit(-(1 << 63))).alias("word"), "n")
    taken = F.when(F.col("n") <= DISCOUNTED, F.get(F.array(*map(F.lit, factors.tolist())), F.col("n").cast("int"))).otherwise(1.0)
    rare = firsts.where("word IS NOT NULL").join(rare, "word").select(
        "context", "total", "left", (F.col("n") * taken / base).alias("lower"))
    contexts = firsts.where("word IS NULL").drop("word").unionAll(rare).groupBy("context").agg(
        F.sum("total").alias("total"), F.sum("left").alias("left"), F.sum("lower").alias("lower"))
    total = F.when(F.col("left") > 0, F.col("total")).otherwise(F.col("total") + 1).cast("double")
    left = F.when(F.col("left") > 0, F.col("left")).otherwise(1.0)
    # Rounding may take the sum past what an unknown word has at least.
    rest = F.greatest(1 - F.col("lower"), F.lit(facts.unknown))
    contexts = stored(contexts.select("context", total.alias("total"), (left / total / rest).alias("weight")), "contexts")
    drop_step(spark, f"{ws}/first-words")

    # First words that are frequent: at most FREQUENT rows.
    facts.totals, facts.weights = np.ones(len(counts)), np.ones(len(counts))
    top = contexts.where("context >= 0").toArrow()
    at = top.column("context").to_numpy()
    facts.totals[at], facts.weights[at] = top.column("total").to_numpy(), top.column("weight").to_numpy()
    return KatzModel(words, pairs, contexts, spark.sparkContext.broadcast(vars(facts)))


def score(docs: DataFrame, model: KatzModel, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The kept columns with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``score`` is the base-10 logarithm of the text's probability.  ``base_score`` is that of a model which only
    counts words and adds one to every count.  ``n_known`` tokens occur in the training texts.  Every row has its
    own result, repeated rows too; a null text is scored as an empty one.
    """
    spark = docs.sparkSession
    ws = new_workspace(spark, "katz-scores")
    facts = model.facts
    rows = small_batches(docs).select(F.struct(*keep).alias("kept"), F.col(text).alias("text"))
    # The kept columns travel with the pairs: one scan numbers the rows, so the numbers need not be repeatable.
    rows = rows.withColumn("_row", F.monotonically_increasing_id())
    kept = f"kept {rows.schema['kept'].dataType.simpleString()}"
    asked = rows.mapInArrow(lambda b: _ask(b, Facts(**facts.value)), f"{_PAIRS}, row bigint, tokens double, known double, base double, {kept}")
    found = asked.groupBy("bucket").cogroup(model.pairs.groupBy("bucket")).applyInArrow(
        lambda left, right: _answer(left, right, Facts(**facts.value)), f"{_SUMS}, {kept}")
    found = store_step(found, f"{ws}/found")

    known = Facts(**facts.value)
    rare = F.lit(-(1 << 63))
    n, total = F.coalesce("n", F.lit(0)), F.coalesce("total", F.lit(1.0))
    taken = F.when(n <= DISCOUNTED, F.get(F.array(*map(F.lit, known.factors.tolist())), n.cast("int"))).otherwise(1.0)
    own = F.when(n > 0, n * taken / known.base).otherwise(known.unknown)
    late = found.where("word IS NOT NULL").join(
        model.words.select(F.col("word").bitwiseOR(rare).alias("word"), "n"), "word", "left").join(
        model.contexts.where("context < 0").withColumnRenamed("context", "word"), "word", "left").select(
        "row", F.lit(0.0).alias("tokens"), F.when(n > 0, F.col("as_token")).otherwise(0).alias("known"),
        (F.col("as_token") * F.log10(n + 1)).alias("base"),
        (F.col("as_unseen") * F.log10(own) - F.col("before_seen") * F.log10(total)
         + F.col("before_unseen") * F.log10(F.coalesce("weight", F.lit(1.0)))).alias("score"))
    sums = found.where("word IS NULL AND kept IS NULL").select("row", "tokens", "known", "base", "score").unionAll(late).groupBy("row").agg(
        *[F.sum(c).alias(c) for c in ("tokens", "known", "base", "score")])
    tokens = F.col("tokens").cast("bigint")
    return found.where("kept IS NOT NULL").select("row", "kept").join(sums, "row").select(
        "kept.*", tokens.alias("n_tokens"), F.col("known").cast("bigint").alias("n_known"), F.lit(known.tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") - tokens * float(np.log10(known.tokens + known.distinct + 1))).alias("base_score"), "score")
