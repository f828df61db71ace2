"""K-means results checked against the invariants of a converged clustering and
against brute-force NumPy fits (k-means++ starts, Lloyd to convergence)."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import data_dir

from tablewright.operators import cluster, kmeans_batch
from tablewright.plans import flowers

FEATURES = ["sepal_length", "petal_width"]


def points(spark, path, feats):
    df = cluster.used_rows(spark.read.parquet(f"{path}/flowers.parquet"), feats)
    return np.array([[r[f] for f in feats] for r in df.select(*feats).collect()], dtype=float)


def numpy_kmeans(x, k, rng, iters=300):
    centers = [x[rng.integers(len(x))]]
    for _ in range(1, k):
        d2 = np.min(((x[:, None, :] - np.array(centers)[None]) ** 2).sum(-1), axis=1)
        centers.append(x[rng.choice(len(x), p=d2 / d2.sum())])
    c = np.array(centers)
    for _ in range(iters):
        lab = np.argmin(((x[:, None, :] - c[None]) ** 2).sum(-1), axis=1)
        new = np.array([x[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(k)])
        if np.allclose(new, c, rtol=0, atol=0):
            break
        c = new
    return ((x - c[lab]) ** 2).sum()


def best_of_ten(x, k, seed=0):
    rng = np.random.default_rng(seed)
    return min(numpy_kmeans(x, k, rng) for _ in range(10))


def check_converged(x, fit):
    c = np.array(fit.centroids)
    d2 = ((x[:, None, :] - c[None]) ** 2).sum(-1)
    lab = np.argmin(d2, axis=1)
    for j in range(len(c)):
        members = x[lab == j]
        assert len(members) > 0
        assert np.allclose(members.mean(0), c[j], rtol=1e-6, atol=1e-9)
    assert np.isclose(d2[np.arange(len(x)), lab].sum(), fit.inertia, rtol=1e-9)
    assert [list(r) for r in c] == sorted(list(r) for r in c)


def test_elbow_inertias_near_best(spark):
    path = data_dir("sf0.01")
    x = points(spark, path, FEATURES)
    got = {r.k: r.inertia for r in flowers.kmeans_elbow(spark, path).collect()}
    assert sorted(got) == list(range(2, 12))
    for k, inertia in got.items():
        assert inertia <= 1.05 * best_of_ten(x, k), k


def test_starts_from_a_small_summary_come_near_the_best_fits(spark):
    path = data_dir("sf0.1")
    x = points(spark, path, FEATURES)
    df = cluster.used_rows(spark.read.parquet(f"{path}/flowers.parquet"), FEATURES).select(*FEATURES)
    drawn, weight = kmeans_batch.weighted_summary(df, FEATURES, 1000, seed=3)
    assert len(drawn) < 1300 and abs(weight.sum() / len(x) - 1) < 0.15
    for k, (centers, inertia) in kmeans_batch.fit_many(df, FEATURES, [2, 5, 9], summary_rows=1000).items():
        assert len(centers) == k
        assert inertia <= 1.05 * best_of_ten(x, k), k


def test_nothing_to_cluster(spark):
    with pytest.raises(ValueError, match="no row has all features"):
        cluster.kmeans(spark.createDataFrame([(None, 1.0)], "a double, b double"), ["a", "b"], 2)


@pytest.mark.parametrize("k", [3, 5])
def test_fit_is_a_fixed_point(spark, k):
    path = data_dir("sf0.01")
    x = points(spark, path, FEATURES)
    fit = cluster.kmeans(spark.read.parquet(f"{path}/flowers.parquet"), FEATURES, k)
    check_converged(x, fit)


def test_fixed_start_matches_unrolled_lloyd(spark):
    path = data_dir("sf0.01")
    df = cluster.used_rows(spark.read.parquet(f"{path}/flowers.parquet"), FEATURES)
    rows = sorted((r.row_id, r.sepal_length, r.petal_width) for r in df.collect())
    ids = np.array([r[0] for r in rows])
    x = np.array([r[1:] for r in rows], dtype=float)
    c = x[:3].copy()
    for _ in range(20):
        lab = np.argmin(((x[:, None, :] - c[None]) ** 2).sum(-1), axis=1)
        c = np.array([x[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(3)])
    lab = np.argmin(((x[:, None, :] - c[None]) ** 2).sum(-1), axis=1)
    got = {r.row_id: r.cluster for r in flowers.kmeans_fixed_start(spark, path).collect()}
    assert got == dict(zip(ids.tolist(), lab.tolist()))
    cents = flowers.kmeans_fixed_start_centroids(spark, path).orderBy("cluster").collect()
    assert np.allclose([[r.sepal_length, r.petal_width] for r in cents], c, rtol=1e-12)
    assert sum(r.members for r in cents) == len(x)
