"""The back-off model against a plain Python model that follows the definition token by token."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from hirebook.llm import katz


def plain_tokens(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]


class PlainModel:
    def __init__(self, texts):
        self.words, self.pairs, self.after = Counter(), Counter(), defaultdict(set)
        for text in texts:
            before = "START"
            for t in plain_tokens(text):
                self.words[t] += 1
                self.pairs[before, t] += 1
                self.after[before].add(t)
                before = t
        self.n = sum(self.words.values())
        self.word_factors, self.pair_factors = (
            katz.discounts([sum(v == r for v in c.values()) for r in range(1, 7)]) for c in (self.words, self.pairs))

    def share(self, n, factors):
        return n * (factors[n] if n <= 5 else 1)

    def word(self, t):
        left = self.n - sum(self.share(v, self.word_factors) for v in self.words.values())
        base = self.n if left > 1e-9 else self.n + 1
        return (self.share(self.words[t], self.word_factors) if t in self.words else max(left, 0) if left > 1e-9 else 1) / base

    def probability(self, before, t):
        seen = self.after.get(before)
        if not seen:
            return self.word(t)
        total = sum(self.pairs[before, x] for x in seen)
        left = total - sum(self.share(self.pairs[before, x], self.pair_factors) for x in seen)
        base, left = (total, left) if left > 1e-9 else (total + 1, 1)
        if t in seen:
            return self.share(self.pairs[before, t], self.pair_factors) / base
        return left / base / (1 - sum(self.word(x) for x in seen)) * self.word(t)

    def score(self, text):
        before, total = "START", 0.0
        for t in plain_tokens(text):
            total += math.log10(self.probability(before, t))
            before = t
        return total


def made_up(rng, n):
    words = [f"w{i}" for i in range(40)]
    return [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(40)], k=rng.randint(0, 30))) for _ in range(n)]


@pytest.mark.parametrize("frequent", [1 << 20, 4])  # with 4, nearly all words are looked up by joins
def test_scores_match_the_definition(spark, monkeypatch, frequent):
    monkeypatch.setattr(katz, "FREQUENT", frequent)
    rng = random.Random(5)
    learned = made_up(rng, 60) + [None, "", "W1 w1\tw1", "once é 日本", "same words"] + ["same words"] * 9
    texts = made_up(rng, 40) + [None, "", " \n", "never seen", "w1 never w2", "W3 É é", "same words", "same words", "w5 " * 3000]
    plain = PlainModel(learned)
    model = katz.train(spark.createDataFrame([(t,) for t in learned], "text string"))
    docs = spark.createDataFrame([(i % 45, t, "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, word string")
    got = sorted(tuple(r) for r in katz.score(docs, model, ("doc_id", "word")).collect())
    v, n = len(plain.words), plain.n
    want = sorted((i % 45, "clash", len(plain_tokens(t)), sum(x in plain.words for x in plain_tokens(t)), n,
                   sum(math.log10((plain.words[x] + 1) / (n + v + 1)) for x in plain_tokens(t)), plain.score(t)) for i, t in enumerate(texts))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:5] == w[:5] and g[5:] == pytest.approx(w[5:], rel=1e-9, abs=1e-9)


def test_probabilities_after_a_word_add_up(spark):
    learned = made_up(random.Random(6), 80)
    plain = PlainModel(learned)
    for before in ["START", "w0", "w7", "w39", "unseen"]:
        assert sum(plain.probability(before, t) for t in [*plain.words, "unknown"]) == pytest.approx(1)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    model = katz.train(none)
    assert katz.score(none, model).count() == 0
    row = katz.score(spark.createDataFrame([(1, "a b")], "doc_id bigint, text string"), model).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (3, 0, 0, 0.0)


def test_discounts():
    assert list(katz.discounts([100, 40, 20, 12, 8, 6])[1:]) == pytest.approx(
        [((r + 1) * b / (r * a) - 0.36) / 0.64 for r, a, b in [(1, 100, 40), (2, 40, 20), (3, 20, 12), (4, 12, 8), (5, 8, 6)]])
    assert list(katz.discounts([3, 0, 0, 0, 0, 0])) == [1, 0.5, 0.75, 2.5 / 3, 0.875, 0.9]
