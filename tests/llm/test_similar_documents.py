"""The similarity join against all pairs of small made-up texts."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from hirebook.llm import jaccard_join


def brute_force(rows):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    part = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                part = [part[j] if p == part[i] else p for p in part]
    least = {p: min(rows[i][0] for i in range(len(rows)) if part[i] == p) for p in set(part)}
    return sorted((rows[i][0], len(sets[i]), least[part[i]]) for i in range(len(rows)))


def texts(seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=60))
    rows = [None, "", " \t", "one", "One", "one two three", "a b c d e", "a b c d e f", "A b c d E", "ñ ñ b c d e"]
    for size in (6, 12, 40, 150, 700):
        base = rng.choices(words, k=size)
        for _ in range(12):  # near copies of a base at many distances
            own = list(base)
            for _ in range(rng.randint(0, 1 + size // 25)):
                own[rng.randrange(size)] = rng.choice(words)
            rows.append(" ".join(own))
        rows.append(passage + " " + " ".join(rng.choices(words, k=size)))
        rows += [" ".join(base)] * 3
    return list(enumerate(rows, 5))


@pytest.mark.parametrize("block", [jaccard_join.BLOCK, 300])
def test_same_groups_as_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    rows = texts(block)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 AS set_id", "2 AS n_shingles").repartition(3)
    got = sorted(tuple(r) for r in jaccard_join.similar_documents(docs).collect())
    assert got == brute_force(rows)


def test_shingles_that_agree_in_half_their_bits_are_told_apart():
    # 23 of 31 shingles in common, and one more pair of which only the upper half is equal
    rng = np.random.default_rng(4)
    common, left, right = (rng.integers(0, 1 << 63, n, np.uint64) for n in (23, 4, 4))
    right[0] = left[0] ^ np.uint64(1)

    def links(a, b):
        sets = [np.sort(np.concatenate((common, x))) for x in (a, b)]
        return jaccard_join._compare(pa.table({
            "set_id": [1, 2], "shingles": [jaccard_join._print_of(x) for x in sets], "block": [0, 0], "i": [0, 0], "j": [0, 0]})).num_rows

    assert links(left, right) == 0
    right[0] = left[0]
    assert links(left, right) == 1


def test_a_shared_passage_does_not_tie_texts():
    # 300 made-up sets share a fifth of their shingles; the frequency table is too full to tell which
    rng = np.random.default_rng(8)
    draw = lambda n: rng.integers(0, 1 << 63, n, np.uint64) * np.uint64(2)
    passage = draw(60)
    sets = [np.sort(np.concatenate((passage, draw(240)))) for _ in range(300)]
    sets.append(np.sort(np.concatenate((sets[0][:-40], draw(40)))))  # a near copy of the first: 260 of 340
    drawn = [jaccard_join.signatures(x, np.zeros(jaccard_join.FREQUENCY_SLOTS, np.uint8)) for x in sets]
    ids = np.repeat(np.arange(301), [len(x[0]) for x in drawn])
    ties = jaccard_join._ties(*(np.concatenate(x) for x in zip(*drawn)), ids)
    assert [0, 300] in np.sort(ties, axis=1).tolist()
    assert len(ties) < 10


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert jaccard_join.similar_documents(docs).collect() == []


def test_repeated_and_null_ids(spark):
    rows = [(1, "a b c d e f"), (1, "x y z"), (None, "a b c d e f"), (7, None)]
    got = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in got) == [(0, 2, 1), (1, 1, 1), (1, 2, 1), (7, 0, 7)]
