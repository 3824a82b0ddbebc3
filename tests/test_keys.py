"""Surrogate keys are exactly 1..N in natural-id order under any partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.operators.keys import add_surrogate_key


@settings(max_examples=8, deadline=None)
@given(ids=st.lists(st.integers(min_value=-(10**12), max_value=10**12), unique=True, max_size=300),
       parts=st.integers(min_value=1, max_value=12))
def test_keys_dense_and_ordered(spark, ids, parts):
    df = spark.createDataFrame([(i, str(i)) for i in ids], "id long, v string").repartition(parts)
    got = add_surrogate_key(df, "k", ["id"]).collect()
    by_key = sorted((r.k, r.id) for r in got)
    assert [k for k, _ in by_key] == list(range(1, len(ids) + 1))
    assert [i for _, i in by_key] == sorted(ids)


def test_keys_with_clustered_ids(spark):
    ids = list(range(1, 2001)) + [10**15]
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(7)
    got = sorted((r.k, r.id) for r in add_surrogate_key(df, "k", ["id"]).collect())
    assert got == list(zip(range(1, len(ids) + 1), ids))
