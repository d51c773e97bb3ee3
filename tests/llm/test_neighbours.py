"""Neighbour search against brute force."""

import numpy as np
from pyspark.sql import functions as F

from hirebook.llm.neighbours import nearest, probe_template


def test_recall_scores_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(900, 24)).astype(np.float32)
    x[300:340] = x[5]  # equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(2000, None), (2020, [0.0] * 24), (2040, [float("nan")] * 24), (2060, [None] * 24), (2080, [1.0])]
    got = nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), F.col("vec_id") % 20 == 0, k=10).collect()
    hits = 0
    for q in range(0, 900, 20):
        own = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        exact = x.astype(float) @ x[q].astype(float)
        exact[q] = -np.inf
        assert [r for r, _, _ in own] == list(range(1, 11))
        assert np.allclose([s for _, _, s in own], [exact[i] for _, i, _ in own])
        assert [(-s, i) for _, i, s in own] == sorted((-s, i) for _, i, s in own)
        hits += len({i for _, i, _ in own} & set(np.lexsort((np.arange(900), -np.round(exact, 9)))[:10].tolist()))
    assert len(got) == 450 and hits >= 0.9 * 450


def test_one_long_vector_leaves_the_others_their_neighbours(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(900, 24))
    x[7] *= 1000
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    assert nearest(vectors, F.col("vec_id") % 20 == 0, k=10, tables=1, probes=1).count() == 450
    got = nearest(vectors, F.col("vec_id") % 20 == 0, k=10).collect()
    hits = sum(r.vec_id in np.argsort(-np.where(np.arange(900) == r.query_id, -np.inf, x @ x[r.query_id]))[:10] for r in got)
    assert len(got) == 450 and hits >= 0.9 * 450


def test_probes_never_cross_both_borders():
    sets = probe_template(4, 60)
    assert len(set(sets)) == len(sets) == 60 and all(7 - r not in s for s in sets for r in s)


def test_no_vectors(spark):
    assert nearest(spark.createDataFrame([], "vec_id bigint, embedding array<float>"), F.lit(True)).collect() == []
