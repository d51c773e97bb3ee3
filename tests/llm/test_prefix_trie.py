"""The conversation trie against a plain recursive count; all chat turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from hirebook.llm.prefix_trie import SpillingQueue, prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, k1 string"


def plain_trie(rows, ids):
    convs = {c: [] for c in ids}
    for c, turn, role, text, *_ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        convs[c].append((role or "", text or ""))
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    out = []

    def walk(node, parent):
        leaves, saved = 0, (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        for child in children[node]:
            a, b = walk(child, min(members[node]))
            leaves, saved = leaves + a, saved + b
        ends = ",".join(map(str, sorted(c for c in members[node] if len(convs[c]) == len(node))))
        out.append((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves or 1, saved,
                    hashlib.sha256(ends.encode()).hexdigest()))
        return leaves or 1, saved

    if convs:
        walk((), None)
    return sorted(out, key=str)


@pytest.mark.parametrize("top", [1 << 16, 8, 1])
def test_matches_a_plain_trie(spark, top):
    rng = random.Random(7)
    rows = []
    for c in range(-3, 120):
        for turn in range(rng.choice([0, 1, 2, 5])):
            rows.append((c, turn, rng.choice(["user", "assistant"]), rng.choice(["hi", "so", "é日", "x" * 500]), "clash"))
    rows += [(500 + i, t, "user", "the same", None) for i in range(60) for t in range(4)]
    rows += [(700, None, None, None, None), (700, 3, "user", None, None), (None, 1, "user", "nobody's", None), (701, 0, "", "", None)]
    ids = sorted({r[0] for r in rows if r[0] is not None} | {900, 901})
    known = spark.createDataFrame([(i,) for i in [*ids, 900, None]], "conv_id bigint")
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA), known, top, queued=5)
    assert sorted(map(tuple, got.collect()), key=str) == plain_trie(rows, ids)


def test_only_conversations_with_turns_by_default(spark):
    rows = [(1, 0, "user", "a", None), (2, 0, "user", "a", None), (2, 0, "user", "a", None)]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, got.collect()), key=str) == plain_trie(rows, [1, 2])
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_queue_spills_and_keeps_order():
    rng, queue, held, out = random.Random(8), SpillingQueue(10), [], []
    for _ in range(3000):
        if held and rng.random() < 0.4:
            assert queue.first() == min(held)
            out.append(queue.pop())
            held.remove(out[-1])
        else:
            held.append((rng.randint(0, 50), rng.random()))
            queue.push(held[-1])
    assert [queue.pop() for _ in range(len(held))] == sorted(held) and queue.first() is None
