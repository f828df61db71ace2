"""Jobs over the flower measurements: k-means fits, elbow sweeps, assignments and pair grids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.chartdata import crosstab, pair_grid as pair_grid_op
from tablewright.operators.cluster import (
    KMeansResult,
    assign_nearest,
    cluster_profile,
    elbow,
    kmeans,
    kmeans_many,
    kmeans_fixed_start as fixed_start_op,
    used_rows,
)
from tablewright.sources.tables import read_table

KEY = "row_id"
MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
TWO_FEATURES = ["sepal_length", "petal_width"]
THREE_FEATURES = ["sepal_length", "petal_width", "petal_length"]
SEED = 514
ELBOW_KS = list(range(2, 12))
FIXED_START_ITERATIONS = 20
# Stored centroids (sepal_length, petal_width) of the three reference clusters.
STORED_CENTROIDS = [[5.0, 0.25], [5.9, 1.3], [6.6, 2.0]]


def flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flowers")


def fit_flowers(spark: SparkSession, data_dir: str, k: int = 3, restarts: int = 10) -> KMeansResult:
    return kmeans(flowers(spark, data_dir), TWO_FEATURES, k, SEED, restarts)


def cluster_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row_id, sepal_length, petal_width, cluster) of a converged three-cluster fit."""
    df = flowers(spark, data_dir)
    fit = kmeans(df, TWO_FEATURES, 3, SEED)
    return fit.label(df).select(KEY, *TWO_FEATURES, "cluster")


def flower_cluster_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Centroid table (cluster, features) and profile table (cluster, members, feature means)."""
    df = flowers(spark, data_dir)
    fit = kmeans(df, TWO_FEATURES, 3, SEED)
    centroids = fit.centroid_table(spark, members=False)
    return centroids, cluster_profile(fit.label(df), TWO_FEATURES)


def cluster_flower_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """(cluster, sepal_length, petal_width) of the three-cluster fit of ``cluster_flowers``."""
    return flower_cluster_tables(spark, data_dir)[0]


def cluster_flower_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """(cluster, members, mean sepal_length, mean petal_width) of the three-cluster fit."""
    return flower_cluster_tables(spark, data_dir)[1]


def kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = elbow(flowers(spark, data_dir), TWO_FEATURES, ELBOW_KS, SEED)
    return spark.createDataFrame(rows, "k int, inertia double")


def kmeans_multi_k(spark: SparkSession, data_dir: str) -> DataFrame:
    df = used_rows(flowers(spark, data_dir), THREE_FEATURES)
    fits = kmeans_many(df, THREE_FEATURES, [2, 3], SEED)
    parts = [fits[k].label(df).select(KEY, F.lit(k).alias("k"), "cluster") for k in (2, 3)]
    return parts[0].unionByName(parts[1])


def fixed_start_fit(spark: SparkSession, data_dir: str) -> KMeansResult:
    return fixed_start_op(flowers(spark, data_dir), TWO_FEATURES, KEY, 3, FIXED_START_ITERATIONS)


def kmeans_fixed_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row_id, cluster) after 20 Lloyd updates from the three smallest row ids' measures."""
    fit = fixed_start_fit(spark, data_dir)
    return fit.assign(flowers(spark, data_dir), KEY)


def kmeans_fixed_start_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """(cluster, sepal_length, petal_width, members) after the last update."""
    return fixed_start_fit(spark, data_dir).centroid_table(spark)


def assign_nearest_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_nearest(flowers(spark, data_dir), TWO_FEATURES, STORED_CENTROIDS, KEY)


def cluster_vs_species(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = kmeans_fixed_start(spark, data_dir)
    joined = labels.join(flowers(spark, data_dir).select(KEY, "species"), KEY)
    return crosstab(joined, "cluster", "species")


def pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_grid_op(flowers(spark, data_dir), MEASURES, bins=10)
