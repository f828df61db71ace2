"""Laws that hold for any input: splits, samples, scaling, bins, deduplication, quantiles."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablewright.operators import clean, features, profile, quantiles, sampling

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
maybe_float = st.one_of(st.none(), st.just(float("nan")),
                        st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False))


@SETTINGS
@given(n=st.integers(min_value=1, max_value=400), seed=st.integers(min_value=0, max_value=10_000))
def test_split_is_exact_disjoint_and_independent_of_partitioning(spark, n, seed):
    df = spark.range(n).withColumnRenamed("id", "key")
    a = {r.key: r.split for r in sampling.three_way_split(df.repartition(3), "key", seed).collect()}
    b = {r.key: r.split for r in sampling.three_way_split(df.repartition(7).orderBy("key"), "key", seed,
                                                          bucket_bits=3).collect()}
    assert a == b and len(a) == n
    train, val, test = sampling.split_sizes(n)
    got = [sum(1 for v in a.values() if v == s) for s in ("train", "validate", "test")]
    assert got == [train, val, test]


@SETTINGS
@given(n=st.integers(min_value=0, max_value=300), take=st.integers(min_value=1, max_value=50))
def test_sample_is_repeatable(spark, n, take):
    df = spark.range(n).withColumnRenamed("id", "key")
    a = sorted(r.key for r in sampling.seeded_sample(df.repartition(4), take, "key", 5).collect())
    b = sorted(r.key for r in sampling.seeded_sample(df.repartition(1), take, "key", 5).collect())
    assert a == b and len(a) == min(n, take) and len(set(a)) == len(a)


@SETTINGS
@given(values=st.lists(maybe_float, min_size=1, max_size=60))
def test_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = quantiles.exact_quantiles(df, ["x"], [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]).collect()[0]
    present = np.array([v for v in values if v is not None and not math.isnan(v)])
    assert got.n == len(present)
    if len(present):
        want = np.quantile(present, [0.0, 0.1, 0.25, 0.5, 0.9, 1.0])
        assert np.allclose([got[i] for i in range(2, 8)], want, rtol=1e-12, atol=1e-9)


@SETTINGS
@given(values=st.lists(maybe_float, min_size=1, max_size=60))
def test_bin_counts_sum_to_present_values(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    present = sum(1 for v in values if v is not None and not math.isnan(v))
    for closed, bins in (("right", 10), ("left", 5)):
        rows = profile.binned_counts(df, ["x"], bins=bins, closed=closed).collect()
        assert sum(r["count"] for r in rows) == present
        assert len(rows) == (bins if present else 0)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([1.0, 2.0, None, float("nan")])),
                     min_size=1, max_size=40))
def test_dedup_is_idempotent(spark, rows):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)], "k bigint, a string, b double")
    once = clean.drop_duplicates(df, key="k")
    twice = clean.drop_duplicates(once, key="k")
    assert sorted(r.k for r in once.collect()) == sorted(r.k for r in twice.collect())
    assert once.count() == df.drop("k").distinct().count()


@SETTINGS
@given(train=st.lists(st.floats(min_value=-1e3, max_value=1e3), min_size=1, max_size=30))
def test_scaled_training_values_lie_in_unit_interval(spark, train):
    df = spark.createDataFrame([(v,) for v in train], "x double")
    scaled = features.fit_minmax(df, ["x"]).apply(df)
    vals = [r.x for r in scaled.collect()]
    assert all(-1e-12 <= v <= 1 + 1e-12 for v in vals)
