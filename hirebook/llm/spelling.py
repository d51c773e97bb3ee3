"""Spelling variants: which words differ by one character from a much more frequent one.

Words are compared by permuterm rotations.  A word is marked at its end with
``$`` and turned so that it starts at each of its places: ``house$``,
``ouse$h`` and so on.  Turned to start behind an edited character, two words
that differ there begin alike: ``se$ho`` + ``u`` and ``se$ho`` + ``r`` for a
replacement, ``se$ho`` itself where the character is missing.  So each
rotation is listed whole and without its last character.  After a sort, near
words stand next to each other under one common beginning.  Such a group has
one member at most for each letter of the alphabet, whatever the input.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirebook.llm.textscan import small_batches
from hirebook.session import new_workspace, shuffle_partitions

LETTERS = "A-Za-zÀ-ÿ"
_LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
_HELD_WORDS = 1 << 19


def _count(batches: Iterator[pa.RecordBatch], letters: str, shortest: int) -> Iterator[pa.RecordBatch]:
    find, held = re.compile(f"[{letters}]{{{shortest},}}").findall, Counter()

    def rows() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
        held.clear()
        return out

    for batch in batches:
        for text in batch.column(0):
            held.update(find((text.as_py() or "").translate(_LOWER)))
            if len(held) > _HELD_WORDS:
                yield rows()
    yield rows()


def count_words(docs: DataFrame, text: str = "text", shortest: int = 5, rarest: int = 3, letters: str = LETTERS) -> DataFrame:
    """``word, n``: runs of letters with A-Z lower-cased, at least ``shortest`` long, that occur ``rarest`` times or more."""
    counts = small_batches(docs).select(text).mapInArrow(lambda b: _count(b, letters, shortest), "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= rarest)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each member of a group, how many near words it has there and the most frequent of them.

    ``indel`` is false where the missing character could as well be an equal one further on, which
    another group shows; otherwise one pair would count twice.
    """
    def rows():
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def near(members: list[tuple]) -> Iterator[tuple]:
        cut = sorted((-n, word, indel) for _, whole, indel, word, n in members if not whole)
        whole = [(-n, word) for _, whole, _, word, n in members if whole]
        for i, (n, word, indel) in enumerate(cut):
            others = [x[:2] for x in cut[:2] if x[1] != word][:1] + (whole if indel else [])
            if others:
                best = min(others)
                yield word, len(cut) - 1 + (len(others) > (len(cut) > 1)), -best[0], best[1]
        inserted = [x for x in cut if x[2]]
        for _, word in whole:
            if inserted:
                yield word, len(inserted), -inserted[0][0], inserted[0][1]

    out = []
    for _, members in groupby(rows(), lambda r: r[0]):
        members = list(members)
        if len(members) > 1:
            out += near(members)
        if len(out) >= 20_000:
            yield _near_rows(out)
            out = []
    yield _near_rows(out)


def _near_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.int64(), pa.int64(), pa.string()])],
                                      ["word", "n_near", "near_n", "near"])


def spelling_variants(words: DataFrame, times: float = 2.0) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for a table of distinct words with their counts ``n``.

    Near words differ by exactly one inserted, deleted or replaced character.  ``form`` is the near word of
    largest count (of equal ones the first in code-point order), if it occurs at least ``times`` as often; null
    otherwise.  ``root`` is where the forms of forms lead.  Rows without a word or count are left out.  ``times``
    has to be above 1: forms then get ever more frequent, so they end.
    """
    spark = words.sparkSession
    ws = new_workspace(spark, "spelling")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{ws}/{name}")
        return spark.read.parquet(f"{ws}/{name}")

    words = stored(words.where("word IS NOT NULL AND n IS NOT NULL").select("word", "n"), "words")
    size = F.char_length("word")
    at = words.select("word", "n", F.explode(F.sequence(F.lit(0), size)).alias("at"))
    head, tail = F.expr("left(word, at)"), F.expr("substr(word, at + 1)")
    turned = at.select(F.concat(tail, F.lit("$"), head).alias("start"), F.lit(True).alias("whole"), F.lit(True).alias("indel"), "word", "n")
    last_of_run = F.expr("substr(word, at + 1, 1) <> substr(word, at + 2, 1)")
    cut = at.where(F.col("at") < size).select(
        F.concat(F.expr("substr(word, at + 2)"), F.lit("$"), head).alias("start"), F.lit(False).alias("whole"), last_of_run.alias("indel"), "word", "n")
    ranges = turned.unionAll(cut).repartitionByRange(shuffle_partitions(spark), "start").sortWithinPartitions("start")
    near = ranges.mapInArrow(_neighbours, "word string, n_near bigint, near_n bigint, near string").groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best"))
    chosen = -F.col("best.minus") >= F.col("n") * times
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(chosen, F.col("best.near")).alias("form"),
        F.when(chosen, -F.col("best.minus")).alias("form_n")), "forms")

    # Each round doubles the steps taken along the forms.
    steps, more = found.where("form IS NOT NULL").select("word", F.col("form").alias("root")), True
    rounds = 0
    while more:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        steps = stored(steps.join(onward, "root", "left").select(
            "word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")), f"roots-{rounds}")
        more, rounds = bool(steps.where("moved").limit(1).count()), rounds + 1
        steps = steps.drop("moved")
    return found.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
