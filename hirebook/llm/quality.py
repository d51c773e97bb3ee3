"""Quality rules as a bitmask ledger.

``rule_ledger`` measures every text once and stores one row per document: the
measurements, and a bitmask with one bit per rule that the text fails.  A
policy is a bitmask of the rules that count, so applying a new version of the
policy, or asking what a rule removes on its own, is a bitwise operation on
the ledger; no text is read again.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirebook.llm.textscan import Scanner, kept_and, mix, owner, text_chunks, text_rows, windows

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")

#: Rule name -> true where a document fails it.  A rule's bit is its position here; append new rules at the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines >= 3 AND 20 * n_dup_lines > n_words",
    "word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "shouting": "10 * n_capitals > 3 * word_chars",
}

#: Versioned policies: the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_phrases"),
    "v1": ("few_words", "repeated_phrases", "symbols", "shouting"),
    "v2": ("few_words", "repeated_phrases", "symbols", "shouting", "repeated_lines", "word_length"),
}


def measure(scanner: Scanner, data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The measurements of every text of a chunk."""
    n = len(offsets) - 1
    starts, ends, text_of = scanner.words(data, offsets)
    sums = scanner.sums(data)

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags)))
        return total[offsets[1:]] - total[offsets[:-1]]

    solid = ~scanner.space[data]
    symbol = np.zeros(256, bool)
    symbol[list(b"#*$%&|<>")] = True

    salt = mix(np.arange(1, n + 1, dtype=np.uint64))  # so that equal lines of two texts stay apart
    cuts = np.unique(np.concatenate((offsets[:-1][offsets[:-1] < len(data)], np.flatnonzero(data == 10) + 1)))
    cuts = cuts[cuts < len(data)]
    line_text = owner(offsets, cuts)
    stops = np.minimum(np.append(cuts[1:], len(data)), offsets[line_text + 1]) if len(cuts) else cuts
    stops = stops - (data[stops - 1] == 10) if len(cuts) else stops
    stops = np.maximum(stops, cuts)
    filled = np.concatenate(([0], np.cumsum(solid)))
    with_word = filled[stops] > filled[cuts]
    line_text = line_text[with_word]
    lines = mix(scanner.spans(sums, cuts[with_word], stops[with_word]) ^ salt[line_text])
    first = np.unique(lines, return_index=True)[1]
    dup_lines = np.bincount(line_text, minlength=n) - np.bincount(line_text[first], minlength=n)

    grams, at = windows(scanner.spans(sums, starts, ends), text_of, 3)
    grams = mix(grams ^ salt[text_of[at]])
    order = np.argsort(grams)
    ordered = grams[order]
    same = ordered[1:] == ordered[:-1]
    twice = np.zeros(len(grams), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(starts), bool)
    for k in range(3):
        covered[at[twice] + k] = True
    return {
        "n_words": np.bincount(text_of, minlength=n),
        "word_chars": per_text(solid & ((data & 0xC0) != 0x80)),
        "n_symbols": per_text(symbol[data]),
        "n_dup_lines": dup_lines,
        "n_repeat_words": np.bincount(text_of[covered], minlength=n),
        "n_capitals": per_text((data >= 65) & (data <= 90)),
    }


def _measure_batches(batches: Iterator[pa.RecordBatch], keep: tuple[str, ...], text: str) -> Iterator[pa.RecordBatch]:
    scanner = Scanner()
    for rows, data, offsets in text_chunks(batches, text):
        found = measure(scanner, data, offsets)
        yield pa.RecordBatch.from_arrays(
            [rows.column(i) for i in range(len(keep))] + [pa.array(found[m], pa.int64()) for m in MEASURES], [*keep, *MEASURES]
        )


def rule_ledger(
    docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), text: str = "text", rules: Mapping[str, str] = RULES
) -> DataFrame:
    """One row per document: the columns ``keep``, the measurements and ``failed_rules``.

    Words are runs of characters other than ASCII white space.  A null or
    empty text has no words: every count is 0 and the rule on few words
    fails.  Repeated rows give one ledger row each.  Columns not named in
    ``keep`` are not read.
    """
    rows, text = text_rows(docs, keep, text)
    schema = kept_and(rows, keep, ", ".join(f"{m} bigint" for m in MEASURES))
    mask = F.lit(0).cast("bigint")
    for bit, rule in enumerate(rules.values()):
        mask = mask.bitwiseOR(F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)).cast("bigint"))
    return rows.mapInArrow(lambda b: _measure_batches(b, keep, text), schema).withColumn("failed_rules", mask)


def policy_mask(policy: str, rules: Mapping[str, str] = RULES) -> int:
    return sum(1 << bit for bit, name in enumerate(rules) if name in POLICIES[policy])


def passes(policy: str, failed: str | Column = "failed_rules") -> Column:
    """True where a document fails no rule of the policy."""
    failed = F.col(failed) if isinstance(failed, str) else failed
    return failed.bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str, rules: Mapping[str, str] = RULES) -> DataFrame:
    """For each rule of the policy: documents it fails, and those that only it rejects.

    The ledger is first counted by bitmask, so at most ``2 ** len(rules)``
    rows are regrouped.  An empty ledger gives zero counts.
    """
    mask = policy_mask(policy, rules)
    by_mask = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("m")).agg(F.count(F.lit(1)).alias("n"))
    columns = []
    for bit, name in enumerate(rules):
        if mask >> bit & 1:
            one = F.lit(1 << bit)
            columns.append(F.struct(
                F.lit(name).alias("rule"),
                F.coalesce(F.sum(F.when(F.col("m").bitwiseAND(one) != 0, F.col("n"))), F.lit(0)).alias("fails"),
                F.coalesce(F.sum(F.when(F.col("m") == one, F.col("n"))), F.lit(0)).alias("only_this_rule"),
            ))
    return by_mask.agg(F.array(*columns).alias("r")).select(F.inline("r"))
