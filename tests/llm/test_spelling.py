"""Spelling variants against a comparison of all pairs of made-up words."""

import random
import re
from collections import Counter

from hirebook.llm.spelling import count_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def plain_variants(words):
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words)


def test_matches_all_pairs(spark):
    rng = random.Random(9)
    words = {"".join(rng.choice("aabé") for _ in range(rng.randint(1, 7))): rng.choice([3, 3, 5, 8, 20, 50, 200, 1000]) for _ in range(600)}
    words |= {"a" * k: 3 * 2**k for k in range(1, 30)}
    got = spelling_variants(spark.createDataFrame([*words.items(), (None, 4), ("none", None)], "word string, n bigint"))
    assert sorted(map(tuple, got.collect())) == plain_variants(words)
    assert spelling_variants(spark.createDataFrame([], "word string, n bigint")).count() == 0


def test_counts_runs_of_letters(spark):
    texts = [None, "", "house House HOUSE", "House-keeping houses2houses", "ÉCOLE école École", "école " * 3000, "a×bcd a×bcd a×bcd", "日本語日本語", "tiny tiny tiny"]
    want = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", "".join(c.lower() if c.isascii() else c for c in t or "")))
    got = count_words(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"))
    assert dict(map(tuple, got.collect())) == {w: n for w, n in want.items() if len(w) >= 5 and n >= 3}
