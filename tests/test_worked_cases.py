"""Small hand-built inputs with known answers, including odd rows (nulls, NaN, ties, constants)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from conftest import data_dir
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tablewright.functions.distributions import f_upper_p_values, t_two_sided_p_values
from tablewright.functions.hashing import seeded_hash
from tablewright.operators import clean, cluster, features, profile, quantiles, relational, sampling, stats
from tablewright.operators.chartdata import histogram
from tablewright.plans import validation

NAN = float("nan")


def values_frame(spark, values, name="x"):
    rows = [(i, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"id bigint, {name} double")


def test_latest_per_key_keeps_ties_then_year(spark):
    rows = [(1, 1, dt.date(2017, 3, 1)), (2, 1, dt.date(2017, 3, 1)), (3, 2, dt.date(2017, 5, 1)),
            (4, 2, dt.date(2018, 1, 2)), (5, 3, None)]
    df = spark.createDataFrame(rows, "id bigint, key bigint, d date")
    latest = relational.latest_per_key(df, "key", "d", ties="all")
    kept = latest.where(relational.in_year(F.col("d"), 2017))
    assert sorted(r.id for r in kept.collect()) == [1, 2]
    one = relational.latest_per_key(df, "key", "d", ties="one", tie_breaker="id")
    assert sorted(r.id for r in one.collect()) == [1, 4]


def test_quartiles_fences_and_excess(spark):
    df = values_frame(spark, [1, 2, 3, 4, 5, 6, 7, 100, None])
    q = quantiles.exact_quantiles(df, ["x"], [0.25, 0.5, 0.75], names=["a", "b", "c"]).collect()[0]
    assert (q.a, q.b, q.c) == (2.75, 4.5, 6.25)
    assert clean.iqr_fences(df, ["x"])["x"] == (-2.5, 11.5)
    scored = {r.id: r.x_upper_outliers for r in clean.upper_outlier_excess(df, ["x"]).collect()}
    assert scored[7] == 88.5 and scored[8] is None and scored[0] == 0.0
    removal = clean.remove_outliers(df, ["x"])
    assert removal.kept.count() == 8
    assert removal.removed() == 1


def test_quantiles_all_missing_and_nan(spark):
    df = values_frame(spark, [None, NAN])
    q = quantiles.exact_quantiles(df, ["x"], [0.5], names=["m"]).collect()[0]
    assert q.n == 0 and q.m is None


def test_right_closed_bins(spark):
    df = values_frame(spark, [0, 1, 2, 5, 10, None])
    got = [r["count"] for r in profile.binned_counts(df, ["x"], bins=10).collect()]
    assert got == [2, 1, 0, 0, 1, 0, 0, 0, 0, 1]


def test_right_closed_bins_constant_column(spark):
    df = values_frame(spark, [4.0, 4.0, 4.0])
    out = profile.binned_counts(df, ["x"], bins=10).collect()
    assert sum(r["count"] for r in out) == 3
    assert math.isclose(out[0].lo, 4.0 - 0.004) and math.isclose(out[-1].hi, 4.0 + 0.004)


def test_left_closed_histogram(spark):
    df = values_frame(spark, [0, 1, 2, 5, 10])
    assert [r["count"] for r in histogram(df, ["x"], bins=5).collect()] == [2, 1, 1, 0, 1]


def test_fixed_cut(spark):
    df = values_frame(spark, [0, 25, 26, 100, 101])
    out = features.fixed_buckets(df, "x", [0, 25, 50, 100], ["first", "second", "third"], "b")
    assert [r.b for r in out.orderBy("id").collect()] == [None, "first", "second", "third", None]


def test_row_threshold_rounds_half_even(spark):
    rows = [(1, 1, 1, None, None, None), (1, 1, 1, 1, None, None), (None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "a int, b int, c int, d int, e int, f int")
    assert clean.drop_sparse_rows(df, 0.75).count() == 1


def test_column_threshold_rounds_half_even(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, 1), (4, 1)], "a int, b int")
    rep = clean.sparse_column_report(df, 0.625)
    assert rep.threshold == 2 and rep.kept == ["a", "b"]


def test_dedup_keeps_smallest_key_nulls_equal(spark):
    df = spark.createDataFrame([(9, 1.0), (3, 1.0), (4, None), (5, None)], "k bigint, v double")
    out = clean.drop_duplicates(df, key="k")
    assert sorted(r.k for r in out.collect()) == [3, 4]
    assert clean.drop_duplicates(out, key="k").count() == out.count()


@pytest.mark.parametrize("most", [0, 1000])
def test_stored_duplicates(spark, monkeypatch, most):
    """Rows with equal hashes but different values, as (null, 1) and (1, null), both stay."""
    monkeypatch.setattr(clean, "MOST_BROADCAST", most)
    nan = float("nan")
    rows = [(1, None, 1.0, "x"), (2, 1.0, None, "x"), (3, None, 1.0, "x"), (4, nan, 0.0, None), (5, nan, -0.0, None), (6, 2.0, 2.0, "x "),
            (7, 2.0, 2.0, "x"), (None, 2.0, 2.0, "x"), (8, None, None, None), (8, None, None, None), (None, 5.0, 5.0, "y")]
    df = spark.createDataFrame(rows, "k bigint, a double, b double, `c.d` string")
    out = clean.drop_stored_duplicates(df, "k")
    assert out.columns == df.columns
    assert sorted(r.k or 0 for r in out.collect()) == [0, 1, 2, 4, 6, 7, 8]
    assert clean.drop_stored_duplicates(df.limit(0), "k").count() == 0


@pytest.mark.parametrize("bits", [2, 1 << 28])
def test_rows_are_split_by_listed_keys(spark, monkeypatch, bits):
    """Also where keys that are not listed share the bit of one that is."""
    monkeypatch.setattr(clean, "KEY_BITS", bits)
    rows = [(k, f"v{k}") for k in [None, -7, 0, 1, 2, 2, 3, 1 << 40]]
    df = spark.createDataFrame(rows, "k bigint, `c.d` string")
    listed = spark.createDataFrame([(2,), (2,), (1 << 40,), (-7,), (None,), (99,)], "k bigint")
    found, others = clean.split_by_key(df, "k", listed)
    assert found.columns == others.columns == df.columns
    assert sorted(r.k for r in found.collect()) == [-7, 2, 2, 1 << 40]
    assert sorted(r["c.d"] for r in others.collect()) == ["v0", "v1", "v3", "vNone"]


def test_checked_records_are_stored_apart_without_shuffling_sound_ones(spark, monkeypatch, tmp_path):
    plans = []
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *args, **named: (
        plans.append(self._df._jdf.queryExecution().executedPlan().toString()), write(self, path, *args, **named))[1])
    problems = {r.id for r in validation.validate_property_records(spark, data_dir("sf0.001"), str(tmp_path)).collect()}
    sound, bad = (spark.read.parquet(str(tmp_path / name)) for name in ("sound", "quarantine"))
    assert {r.id for r in bad.select("id").collect()} == problems
    assert sound.count() + bad.count() == spark.read.parquet(f"{data_dir('sf0.001')}/property_records.parquet").count()
    assert len(plans) == 2 and all("__bitmap" in plan for plan in plans)


def test_one_hot_sorted_levels_null_row_zero(spark):
    df = spark.createDataFrame([(1, "M"), (2, None), (3, "F")], "id bigint, g string")
    out = features.one_hot(df, ["g"]).orderBy("id").collect()
    assert [r.g_F for r in out] == [0, 0, 1] and [r.g_M for r in out] == [1, 0, 0]


def test_one_hot_case_variants_get_distinct_columns(spark):
    df = spark.createDataFrame([(1, "Female"), (2, "female"), (3, " Female")], "id bigint, g string")
    out = features.one_hot(df, ["g"])
    assert len(out.columns) == 4
    assert sum(sum(r[1:]) for r in out.collect()) == 3


def test_minmax_fit_on_train_only(spark):
    train = spark.createDataFrame([(0.0, 5.0), (10.0, 5.0)], "a double, b double")
    held = spark.createDataFrame([(15.0, 7.0)], "a double, b double")
    scaler = features.fit_minmax(train, ["a", "b"])
    assert [tuple(r) for r in scaler.apply(train).collect()] == [(0.0, 0.0), (1.0, 0.0)]
    assert tuple(scaler.apply(held).collect()[0]) == (1.5, 2.0)


@pytest.mark.parametrize("n,expected", [(150, (84, 36, 30)), (11, (5, 3, 3))])
def test_split_sizes(spark, n, expected):
    assert sampling.split_sizes(n) == expected
    df = spark.range(n).withColumnRenamed("id", "key")
    out = sampling.three_way_split(df, "key", 514)
    counts = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    assert (counts.get("train", 0), counts.get("validate", 0), counts.get("test", 0)) == expected


def test_split_with_many_buckets_matches_global_rank(spark):
    df = spark.range(5000).withColumnRenamed("id", "key")
    small = {r.key: r.split for r in sampling.three_way_split(df, "key", 7, bucket_bits=6).collect()}
    whole = {r.key: r.split for r in sampling.three_way_split(df, "key", 7).collect()}
    assert small == whole


def test_hash_matches_known_value(spark):
    v = spark.range(1).select(seeded_hash(F.lit(42), 514).alias("h")).collect()[0].h
    assert v == 1113643285276111517


def test_pearson_and_trend(spark):
    df = spark.createDataFrame([("a", float(x), float(y)) for x, y in zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5])],
                               "g string, x double, y double")
    r = stats.pearson_by_group(df, "x", "y", "g").collect()[0]
    assert math.isclose(r.r, 0.774597, abs_tol=1e-6) and math.isclose(r.t, 2.121320, abs_tol=1e-6)
    assert math.isclose(r.p, 0.124027, abs_tol=1e-6) and r.reject is False
    line = stats.linear_trend(df, "x", "y", ["g"]).collect()[0]
    assert math.isclose(line.slope, 0.6) and math.isclose(line.intercept, 2.2)


def test_correlation_of_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (1.0, 3.0)], "x double, y double")
    rows = {(r.x, r.y): r.r for r in stats.corr_matrix(df, ["x", "y"]).collect()}
    assert rows[("x", "y")] is None and rows[("y", "y")] == 1.0


def test_anova_known_case(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", 2.0), ("b", 3.0), ("b", 4.0), ("c", 6.0), ("c", 7.0), ("c", 8.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    r = stats.anova_oneway(df, ["v"], "g").collect()[0]
    assert math.isclose(r.f, 21.0) and (r.df_between, r.df_within) == (2, 6)
    assert math.isclose(r.p, 0.001953125, rel_tol=1e-9) and r.reject is True


def test_p_values_closed_forms():
    # three groups: p = (1 + 2F / d2) ** (-d2 / 2)
    for f, d2 in [(0.5, 10), (3.0, 7), (12.0, 40)]:
        assert math.isclose(f_upper_p_values([f], [2], [d2])[0], (1 + 2 * f / d2) ** (-d2 / 2), rel_tol=1e-9)
    # one degree of freedom: t is Cauchy, p = 1 - 2 atan(|t|) / pi
    for t in [0.3, 1.0, 4.0]:
        assert math.isclose(t_two_sided_p_values([t], [1])[0], 1 - 2 * math.atan(t) / math.pi, rel_tol=1e-9)
    assert t_two_sided_p_values([float("inf")], [5])[0] == 0.0


def test_kmeans_two_clusters(spark):
    df = spark.createDataFrame([(0.0, 5.0), (1.0, 5.0), (10.0, 5.0), (11.0, 5.0)], "a double, b double")
    fit = cluster.kmeans(df, ["a", "b"], 2, seed=1, restarts=1)
    assert fit.centroids == [[0.5, 5.0], [10.5, 5.0]]
    assert math.isclose(fit.inertia, 1.0)


def test_outlier_summary_keeps_empty_columns(spark):
    df = spark.createDataFrame([(0.0, 1.0), (0.0, 3.0)], "a double, b double")
    rows = {r.column: r for r in clean.outlier_summary(df, ["a", "b"]).collect()}
    assert rows["a"]["count"] == 0 and rows["a"].mean is None
    assert rows["b"]["count"] == 2 and rows["b"].q50 == 2.0


def test_profile_keeps_all_missing_numeric_columns(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, None, None)], "id bigint, x double, t string")
    rows = {(r.section, r.column, r.item): r.value for r in profile.profile(df, key="id").collect()}
    assert rows[("describe", "x", "count")] == 0.0 and rows[("describe", "x", "mean")] is None
    assert ("bins", "x", "1") not in rows
    assert rows[("info", "x", "non_null")] == 0.0 and rows[("nulls_by_column", "x", "percent_rows_missing")] == 100.0
    assert rows[("value_counts", "t", "a")] == 1.0 and rows[("nulls_by_row", None, "1")] == 1.0
    assert rows[("nulls_by_row", None, "2")] == 1.0


def test_split_tolerates_null_keys(spark):
    df = spark.createDataFrame([(None,), (1,), (2,)], "k bigint")
    assert sampling.three_way_split(df, "k", 1).count() == 3


def test_keys_like_means_and_duplicate_listing(spark):
    from tablewright.operators import columns
    df = spark.createDataFrame([(1, 7, "2017-01-05", 1.0), (2, 7, "2016-03-01", 3.0), (3, 8, "2017-12-31", float("nan"))],
                               "id bigint, parcel bigint, d string, v double")
    assert columns.duplicate_key_count(df, "id") == 0 and columns.duplicate_key_count(df, "parcel") == 1
    with pytest.raises(ValueError):
        columns.require_unique_key(df, "parcel")
    assert sorted(r.id for r in relational.filter_like(df, "d", "%2017%").collect()) == [1, 3]
    means = {r.parcel: r.v for r in stats.group_means(df, ["parcel"], ["v"]).collect()}
    assert means == {7: 2.0, 8: None}
    assert sorted(r.id for r in clean.duplicate_keys(df, "parcel", "id").collect()) == [1, 2]
    assert [r.id for r in clean.duplicate_keys(df, "parcel", "id", keep="last").collect()] == [1]
