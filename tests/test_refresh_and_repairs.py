"""Stored results follow their inputs, and odd values do not spoil results."""

from __future__ import annotations

import os

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from tablewright.operators.clean import remove_outliers
from tablewright.operators.sampling import three_way_split
from tablewright.operators.stats import corr_matrix
from tablewright.plans import acquisition, property_exploration, property_pipeline, shoppers


@pytest.fixture
def folder(spark, tmp_path):
    """The property tables under an address of their own, so that no other test's snapshots are met."""
    os.symlink(data_dir("sf0.001"), tmp_path / "tables")
    return str(tmp_path / "tables")


def test_refreshed_sales_reach_the_engineered_table(spark, folder, monkeypatch):
    before = property_pipeline.engineer_property_features(spark, folder).count()
    full = acquisition.acquire_latest
    monkeypatch.setattr(acquisition, "acquire_latest", lambda s, d: full(s, d).where("id % 2 = 0"))
    acquisition.acquire_latest_properties(spark, folder, refresh=True)
    assert 0 < property_pipeline.engineer_property_features(spark, folder).count() < before


def test_snapshots_are_found_from_any_working_directory(spark, folder, monkeypatch, tmp_path):
    path = acquisition.default_snapshot_path(spark, folder)
    monkeypatch.chdir(tmp_path)
    assert path == acquisition.default_snapshot_path(spark, folder) == acquisition.default_snapshot_path(spark, "file://" + folder)


def test_nan_errors_are_not_counted(spark, monkeypatch):
    rows = spark.createDataFrame([("a", "big", 1.0), ("a", "big", float("nan")), ("a", "big", None), ("a", "big", 3.0)],
                                 "county string, home_size string, logerror double")
    monkeypatch.setattr(property_exploration, "engineer_property_features", lambda s, d: rows)
    got = property_exploration.mean_error_by_county_sign_size(spark, "").where("n > 0").collect()
    assert [(r.n, r.mean_abs_error) for r in got] == [(2, 2.0)]


def test_removed_before_any_action(spark):
    table = spark.createDataFrame([(float(i),) for i in [*range(20), 1000]], "v double")
    assert remove_outliers(table, ["v"]).removed() == 1


def test_split_of_repeated_keys_is_stable(spark):
    rows = spark.range(300).select((F.col("id") % 7).alias("k"), F.col("id").alias("v"))
    splits = [{(r.v, r.split) for r in three_way_split(rows.repartition(n), "k", 1).collect()} for n in (1, 5)]
    assert splits[0] == splits[1]


def test_trends_and_category_means(spark, folder):
    frame = property_exploration.error_frame(spark, folder).toPandas()
    trends = {r.feature: r for r in property_exploration.error_trend_by_feature(spark, folder).collect()}
    assert len(trends) == 13
    pairs = frame[["age", "abs_error"]].astype(float).dropna()
    slope, intercept = np.polyfit(pairs["age"], pairs["abs_error"], 1)
    assert trends["age"].n == len(pairs) and np.allclose([trends["age"].slope, trends["age"].intercept], [slope, intercept])
    means = {(r.column, r.category): r for r in property_exploration.mean_error_by_category(spark, folder).collect()}
    for county, own in frame.groupby("county"):
        got = means["county", county]
        assert got.n == own["abs_error"].count() and np.isclose(got.mean_abs_error, own["abs_error"].mean())
        assert np.isclose(got.overall_mean, frame["abs_error"].mean())
    years = frame["year_built"].dropna().astype(int).astype(str)
    assert {c for k, c in means if k == "year_built"} == set(years)


def test_prepared_shoppers_carry_outlier_scores(spark, folder):
    table = shoppers.wrangle_shoppers(spark, folder)
    assert [c for c in table.columns if c.endswith("_upper_outliers")] and table.where("split is null").count() == 0


def test_exploration_holds_tests_and_figures(spark, folder):
    found = property_exploration.explore_property_errors(spark, folder).toPandas()
    assert set(found["test"]) == {"pearson", "anova", "correlation", "mean", "trend"}
    assert found.loc[found["test"] == "correlation", "statistic"].dropna().between(-1, 1).all()
    by_test = found.groupby("test")["n"].max()
    assert by_test["mean"] >= by_test["trend"] > 0


def test_prepared_properties_are_split_whole_and_scaled_on_training_rows(spark, sf001):
    dataset = property_pipeline.wrangle_property_dataset(spark, sf001)
    complete = dataset.full.dropna()
    parts = {name: dataset.part(name) for name in ("train", "validate", "test")}
    assert sum(p.count() for p in parts.values()) == complete.count() > 0
    train = dataset.part("train", scaled=True).toPandas()[["area", "age"]]
    assert (train.min() == 0).all() and (train.max() == 1).all()
    dataset.release()


def test_correlations_of_missing_constant_and_no_rows(spark):
    rows = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, None, 5.0), (float("nan"), 1.0, 5.0)],
                                 "a double, b double, c double")
    found = {(r.x, r.y): (r.n, r.r) for r in corr_matrix(rows, ["a", "b", "c"]).collect()}
    assert len(found) == 9 and found["a", "b"] == found["b", "a"] == (2, pytest.approx(1.0))
    assert found["a", "a"] == (3, pytest.approx(1.0)) and found["a", "c"] == (3, None)
    assert {(r.n, r.r) for r in corr_matrix(rows.limit(0), ["a", "b"]).collect()} == {(0, None)}
