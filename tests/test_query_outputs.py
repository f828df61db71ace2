"""Whole results of jobs whose output SQL does not state, against pandas and NumPy on the same tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from conftest import data_dir
from test_kmeans import FEATURES, best_of_ten

from tablewright.plans import acquisition, flowers, property_config, property_pipeline, property_records, shoppers

SETS = ["sf0.01", "odd"]


def table(data_set, name):
    return pd.read_parquet(f"{data_dir(data_set)}/{name}.parquet")


def dense(df, column_share, row_share):
    """Columns filled in the given share of rows, then rows filling the given share of those columns."""
    kept = df[[c for c in df.columns if df[c].notna().sum() >= round(column_share * len(df))]]
    return kept[kept.notna().sum(axis=1) >= round(row_share * kept.shape[1])]


def check_clusters(rows, features, k, cluster="cluster"):
    """Clusters 0 to k - 1 by ascending centroid, each row nearest its own, with an inertia near the best of ten fits."""
    x, label = rows[features].to_numpy(dtype=float), rows[cluster].to_numpy()
    centers = np.array([x[label == j].mean(axis=0) for j in range(k)])
    d2 = ((x[:, None, :] - centers[None]) ** 2).sum(axis=-1)
    assert set(label) == set(range(k))
    assert centers.tolist() == sorted(centers.tolist())
    assert np.allclose(d2[np.arange(len(x)), label], d2.min(axis=1), rtol=1e-6, atol=1e-9)
    assert d2.min(axis=1).sum() <= 1.05 * best_of_ten(x, k)
    return centers


@pytest.mark.parametrize("data_set", SETS)
def test_dense_shoppers(spark, data_set):
    got = shoppers.handle_missing_shoppers(spark, data_dir(data_set))
    want = dense(table(data_set, "shoppers"), shoppers.COLUMN_SHARE, shoppers.ROW_SHARE)
    assert got.columns == list(want.columns)
    assert sorted(r["customer_id"] for r in got.collect()) == sorted(want["customer_id"])


def test_dense_acquired_sales(spark):
    path = data_dir("sf0.01")
    acquired = acquisition.acquire_latest(spark, path).toPandas()
    filled = acquired.fillna({k: v for k, v in property_config.FILL_DEFAULTS.items() if k in acquired.columns})
    want = dense(filled, property_config.PROPERTY_COLUMN_SHARE, property_config.PROPERTY_ROW_SHARE)
    got = property_pipeline.handle_missing_properties(spark, path)
    assert got.columns == list(want.columns)
    assert sorted(r["id"] for r in got.select("id").collect()) == sorted(want["id"])


@pytest.mark.parametrize("data_set", SETS)
def test_property_columns_and_outliers(spark, data_set):
    records = table(data_set, "property_records")
    want = [c for c in records.columns if records[c].notna().sum() >= round(0.64 * len(records))]
    pruned = property_records.sparse_property_columns(spark, data_dir(data_set))
    assert pruned.columns == want and pruned.count() == len(records)

    outside = pd.Series(False, index=records.index)
    for c in property_config.OUTLIER_MEASURES:
        q1, q3 = records[c].quantile([0.25, 0.75])
        outside |= (records[c] < q1 - 1.5 * (q3 - q1)) | (records[c] > q3 + 1.5 * (q3 - q1))
    report = property_records.iqr_outlier_report(spark, data_dir(data_set)).collect()
    assert [tuple(r) for r in report] == [(len(records), outside.sum(), (~outside).sum())]


@pytest.mark.parametrize("data_set", SETS)
def test_approximate_quartiles_are_recorded_values_near_their_rank(spark, data_set):
    records = table(data_set, "property_records")
    rows = property_records.approx_quartiles(spark, data_dir(data_set)).collect()
    assert [r["column"] for r in rows] == property_config.QUARTILE_MEASURES
    for r in rows:
        values = np.sort(records[r["column"]].dropna())
        assert r["n"] == len(values)
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            first, after = np.searchsorted(values, r[name]), np.searchsorted(values, r[name], "right")
            rank, room = p * (len(values) - 1), 0.001 * len(values)
            assert first < after and first - room <= rank <= after - 1 + room


def test_gender_indicators(spark):
    want = table("sf0.01", "shoppers").set_index("customer_id")["gender"]
    got = shoppers.one_hot_shoppers(spark, data_dir("sf0.01")).toPandas().set_index("customer_id")
    names = [c for c in got.columns if c not in table("sf0.01", "shoppers").columns]
    assert len(names) == want.nunique()
    assert "gender" not in got and (got[names].sum(axis=1) == want.notna().reindex(got.index)).all()


def test_flower_clusters(spark):
    path = data_dir("sf0.01")
    three = flowers.cluster_flowers(spark, path).toPandas()
    centers = check_clusters(three, FEATURES, 3)
    stored = flowers.cluster_flower_centroids(spark, path).orderBy("cluster").toPandas()
    assert np.allclose(stored[FEATURES], centers, rtol=1e-6)
    profile = flowers.cluster_flower_profile(spark, path).orderBy("cluster").toPandas()
    assert profile["members"].tolist() == three["cluster"].value_counts().sort_index().tolist()
    assert np.allclose(profile[FEATURES], centers, rtol=1e-6)

    measured = table("sf0.01", "flowers").dropna(subset=flowers.THREE_FEATURES)
    both = flowers.kmeans_multi_k(spark, path).toPandas()
    for k in (2, 3):
        rows = measured.merge(both[both["k"] == k], on="row_id")
        assert len(rows) == len(measured)
        check_clusters(rows, flowers.THREE_FEATURES, k)


def test_flower_clusters_by_species(spark):
    path = data_dir("sf0.01")
    labels = flowers.kmeans_fixed_start(spark, path).toPandas().merge(table("sf0.01", "flowers"), on="row_id")
    want = labels.groupby(["cluster", labels["species"].fillna("-")]).size().to_dict()
    got = {(r["cluster"], r["species"] or "-"): r["count"] for r in flowers.cluster_vs_species(spark, path).collect()}
    assert got == want


def test_scaling_changes_segments_but_no_totals(spark):
    path = data_dir("sf0.01")
    used = table("sf0.01", "shoppers").dropna(subset=shoppers.SEGMENT_FEATURES)
    got = shoppers.kmeans_scaling_effect(spark, path).toPandas()
    assert got["count"].sum() == len(used)
    assert set(got["unscaled_cluster"]) == set(got["scaled_cluster"]) == set(range(5))
    assert not got.duplicated(["unscaled_cluster", "scaled_cluster"]).any()


def test_profile_of_the_prepared_properties(spark):
    path = data_dir("sf0.01")
    prepared = property_pipeline.wrangle_property_dataset(spark, path).full.toPandas()
    got = {(r["section"], r["column"], r["item"]): r["value"] for r in property_pipeline.wrangle_properties(spark, path).collect()}
    for c in prepared.columns:
        assert got["info", c, "non_null"] == prepared[c].notna().sum()
    for c in prepared.select_dtypes("number").columns.drop("id"):
        want = prepared[c].describe()
        assert [got["describe", c, i] for i in want.index] == pytest.approx(want.tolist())
        assert sum(got["bins", c, str(i)] for i in range(1, 11)) == want["count"]
