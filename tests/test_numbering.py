"""Gapless numbering: equal to a sorted rank, whatever the partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hirebook.operators.numbering import number_rows


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(-50, 50)), unique=True, max_size=60),
       parts=st.integers(1, 7), start=st.integers(-5, 100))
def test_number_rows_matches_rank(spark, keys, parts, start):
    df = spark.createDataFrame(keys, "g string, k long").repartition(parts)
    out = number_rows(df, ["k"], groups=["g"], start=start, out="n", partitions=parts)
    got = sorted((r.g or "", r.k, r.n) for r in out.collect())
    expected = []
    for g in {g for g, _ in keys}:
        ks = sorted(k for gg, k in keys if gg == g)
        expected += [(g or "", k, start + i) for i, k in enumerate(ks)]
    assert got == sorted(expected)


def test_global_numbering_after_highest_id(spark):
    df = spark.range(0, 3000).select((F.col("id") * 7 % 3000).alias("k")).repartition(5)
    got = sorted((r.k, r.n) for r in number_rows(df, ["k"], start=13, out="n").collect())
    assert [n for _, n in got] == list(range(13, 3013))
