"""Many k-means fits at once, with few passes over the rows.

The ten random starts of every k are tried on a weighted summary of the rows, whose size
does not grow with the table. Half of a row's chance to be in it is the same for all rows, half grows
with its squared distance from the mean, and its weight is the inverse of its chance (a
lightweight coreset), so the summary has nearly the inertia of the whole for any
centroids. Each start is one row of a Spark job that seeds by k-means++ and runs Lloyd's algorithm.

The best start of each k then advances over all rows until its centroids rest, all ks together:
each step is one Spark job over the persisted feature rows. Inside a task the partition's rows
are scored against every model's centroids with NumPy, and only per-cluster partial sums leave the
task; Spark combines them by a shuffle aggregate of ``sum(k)`` rows. Centroids travel to the
tasks in the closure, a few numbers per cluster.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Task code below is shipped by value, so executors need only NumPy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _nearest(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    d2 = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    lab = np.argmin(d2, axis=1)
    return lab, d2[np.arange(len(x)), lab]


def weighted_summary(points: DataFrame, features: Sequence[str], rows: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """About ``rows`` of the points, or all if there are at most half as many, and their weights."""
    row = points.agg(F.count("*").alias("n"), *[F.avg(f).alias(f"m{i}") for i, f in enumerate(features)],
                     *[F.var_pop(f).alias(f"v{i}") for i, f in enumerate(features)]).first()
    n, d = row["n"], len(features)
    if n == 0:
        raise ValueError("no row has all features, so there is nothing to cluster")
    chance = F.lit(0.5 / n)
    spread = n * sum(row[f"v{i}"] for i in range(d))
    if spread > 0:
        away = sum((F.pow(F.col(f) - row[f"m{i}"], F.lit(2.0)) for i, f in enumerate(features)), F.lit(0.0))
        chance = chance + 0.5 * away / spread
    drawn = (points.withColumn("__p", F.least(F.lit(1.0), rows * chance)).where(F.rand(seed) < F.col("__p"))
             .select(*features, (1 / F.col("__p")).alias("__weight")).toPandas().to_numpy(dtype="float64"))
    return drawn[:, :d], drawn[:, d]


def _fit_weighted(x: np.ndarray, weight: np.ndarray, k: int, rng: np.random.Generator) -> tuple[np.ndarray, float]:
    """One k-means++ start run by Lloyd's algorithm; an empty cluster keeps its centroid."""
    centers = x[[rng.choice(len(x), p=weight / weight.sum())]]
    while len(centers) < k:
        pull = weight * _nearest(x, centers)[1]
        if pull.sum() == 0:  # fewer different points than clusters
            pull = weight
        centers = np.vstack([centers, x[rng.choice(len(x), p=pull / pull.sum())]])
    while True:
        label, d2 = _nearest(x, centers)
        held = np.bincount(label, weight, k)
        sums = np.column_stack([np.bincount(label, weight * x[:, i], k) for i in range(x.shape[1])])
        new = np.where(held[:, None] > 0, sums / np.maximum(held, 1e-300)[:, None], centers)
        if np.allclose(new, centers, rtol=1e-9, atol=1e-12):
            return new, float(weight @ d2)
        centers = new


def _start_task(x: np.ndarray, weight: np.ndarray, seed: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for starts in batches:
            fits = [_fit_weighted(x, weight, k, np.random.default_rng([seed, k, r])) for k, r in zip(starts["k"], starts["start"])]
            yield pd.DataFrame({"k": starts["k"], "inertia": [cost for _, cost in fits],
                                "centers": [c.ravel().tolist() for c, _ in fits]})
    return run


def _step_task(features, centers):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        d = len(features)
        acc = {m: (np.zeros(len(c)), np.zeros((len(c), d)), np.zeros(len(c))) for m, c in centers.items()}
        for pdf in batches:
            x = pdf[list(features)].to_numpy(dtype="float64")
            if len(x) == 0:
                continue
            for m, c in centers.items():
                lab, d2 = _nearest(x, np.asarray(c))
                n, s, sse = acc[m]
                np.add.at(n, lab, 1)
                np.add.at(s, lab, x)
                np.add.at(sse, lab, d2)
        rows = []
        for m, (n, s, sse) in acc.items():
            for j in range(len(n)):
                if n[j] > 0:
                    rows.append([m, j, int(n[j]), float(sse[j]), *s[j].tolist()])
        yield pd.DataFrame(rows, columns=["model", "cluster", "n", "sse", *[f"s{i}" for i in range(d)]])
    return run


def _step_schema(d: int) -> str:
    return "model int, cluster int, n bigint, sse double, " + ", ".join(f"s{i} double" for i in range(d))


def fit_many(points: DataFrame, features: Sequence[str], ks: Sequence[int], restarts: int = 10,
             seed: int = 514, summary_rows: int = 20_000) -> dict[int, tuple[list[list[float]], float]]:
    """For each k, the best of ``restarts`` k-means++ starts on a summary of about ``summary_rows`` rows, run
    over all rows by Lloyd's algorithm until centroids move by less than a billionth. Returns k ->
    (centroids, inertia). ``points`` holds the feature columns (present values only)."""
    feats = list(features)
    d = len(feats)
    spark = points.sparkSession
    pts = points.select(*[F.col(f"`{f}`").cast("double").alias(f"f{i}") for i, f in enumerate(feats)])
    pts = pts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        names = pts.columns
        x, weight = weighted_summary(pts, names, summary_rows, seed)
        starts = spark.range(len(ks) * restarts, numPartitions=len(ks) * restarts).select(
            F.array(*map(F.lit, ks))[(F.col("id") % len(ks)).cast("int")].alias("k"),
            F.floor(F.col("id") / len(ks)).alias("start"))
        best = (starts.mapInPandas(_start_task(x, weight, seed), "k int, inertia double, centers array<double>")
                .groupBy("k").agg(F.min_by("centers", F.struct("inertia", "centers")).alias("centers")).collect())
        centers = {row["k"]: np.asarray(row["centers"]).reshape(row["k"], d) for row in best}
        inertia = {}
        running = set(centers)
        while running:
            task = _step_task(names, {k: centers[k].tolist() for k in running})
            sums = (pts.mapInPandas(task, _step_schema(d)).groupBy("model", "cluster")
                    .agg(F.sum("n").alias("n"), F.sum("sse").alias("sse"),
                         *[F.sum(f"s{i}").alias(f"s{i}") for i in range(d)]).collect())
            new = {k: centers[k].copy() for k in running}
            for k in running:
                inertia[k] = sum(row["sse"] for row in sums if row["model"] == k)
            for row in sums:
                new[row["model"]][row["cluster"]] = [row[f"s{i}"] / row["n"] for i in range(d)]
            for k in list(running):
                if np.allclose(new[k], centers[k], rtol=1e-9, atol=1e-12):
                    running.discard(k)
                centers[k] = new[k]
        return {k: (centers[k].tolist(), inertia[k]) for k in ks}
    finally:
        pts.unpersist()
