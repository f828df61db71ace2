"""K-means: batched k-means++ (or MLlib) fits polished to an exact fixed point,
fixed-start Lloyd iterations, nearest-centroid assignment, elbow sweeps and
cluster profiles.

Every Lloyd step is one distributed aggregate over the (persisted) feature rows
with the k centroids shipped as literals, so lineage never grows across
iterations and only k rows per step reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.missing import clean_double, col, present


def used_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rows with every feature present (neither null nor NaN)."""
    cond = F.lit(True)
    for f in features:
        cond = cond & present(df, f)
    return df.where(cond)


def _sq_distances(features: Sequence[str], centroids: Sequence[Sequence[float]]):
    out = []
    for c in centroids:
        terms = [(col(f).cast("double") - F.lit(float(v))) * (col(f).cast("double") - F.lit(float(v)))
                 for f, v in zip(features, c)]
        out.append(sum(terms[1:], terms[0]))
    return out


def with_nearest(df: DataFrame, features: Sequence[str], centroids: Sequence[Sequence[float]],
                 cluster: str = "cluster", sq_distance: str = "__d2") -> DataFrame:
    """Add the index of the nearest centroid (ties to the lower index) and the squared distance."""
    d = _sq_distances(features, centroids)
    names = [f"__dist{j}" for j in range(len(d))]
    tmp = df.withColumns(dict(zip(names, d)))
    arr = F.array(*[F.col(n) for n in names])
    best = F.least(*[F.col(n) for n in names]) if len(names) > 1 else F.col(names[0])
    tmp = tmp.withColumn(sq_distance, best)
    tmp = tmp.withColumn(cluster, (F.array_position(arr, F.col(sq_distance)) - 1).cast("int"))
    return tmp.drop(*names)


def assign_nearest(df: DataFrame, features: Sequence[str], centroids: Sequence[Sequence[float]],
                   key: str, cluster: str = "cluster", distance: str | None = "distance") -> DataFrame:
    """(key, cluster[, distance]) for every row with all features present; Euclidean distance."""
    pts = used_rows(df, features)
    out = with_nearest(pts, features, centroids, cluster)
    cols = [col(key), F.col(cluster)]
    if distance:
        cols.append(F.sqrt(F.col("__d2")).alias(distance))
    return out.select(*cols)


@dataclass
class LloydStep:
    centroids: list[list[float]]
    sizes: list[int]
    inertia: float


def lloyd_step(points: DataFrame, features: Sequence[str], centroids: Sequence[Sequence[float]]) -> LloydStep:
    """Assign every point to its nearest centroid and move each centroid to its members' mean.

    One global aggregate (no shuffle by cluster) sums members, squared distances
    and feature values per cluster. An empty cluster keeps its centroid.
    ``inertia`` is measured against the centroids given (those the assignment used).
    """
    assigned = with_nearest(points, features, centroids, "__c")
    aggs = []
    for j in range(len(centroids)):
        member = F.col("__c") == j
        aggs += [F.count_if(member).alias(f"__n{j}"), F.sum(F.when(member, F.col("__d2"))).alias(f"__sse{j}")]
        aggs += [F.avg(F.when(member, col(f).cast("double"))).alias(f"__m{j}_{i}") for i, f in enumerate(features)]
    row = assigned.agg(*aggs).collect()[0]
    new, sizes, inertia = [], [], 0.0
    for j, old in enumerate(centroids):
        n = int(row[f"__n{j}"])
        sizes.append(n)
        if n == 0:
            new.append([float(v) for v in old])
        else:
            new.append([float(row[f"__m{j}_{i}"]) for i in range(len(features))])
            inertia += float(row[f"__sse{j}"])
    return LloydStep(new, sizes, inertia)


def _close(a: Sequence[Sequence[float]], b: Sequence[Sequence[float]], rel: float = 1e-9) -> bool:
    for ca, cb in zip(a, b):
        for x, y in zip(ca, cb):
            if abs(x - y) > rel * max(1.0, abs(x), abs(y)):
                return False
    return True


@dataclass
class KMeansResult:
    """A converged clustering: centroids numbered by ascending feature values."""
    features: list[str]
    centroids: list[list[float]]
    sizes: list[int]
    inertia: float
    iterations: int = 0
    history: list = field(default_factory=list)

    def assign(self, df: DataFrame, key: str, cluster: str = "cluster", distance: str | None = None) -> DataFrame:
        return assign_nearest(df, self.features, self.centroids, key, cluster, distance)

    def label(self, df: DataFrame, cluster: str = "cluster") -> DataFrame:
        """All columns of the used rows plus the cluster label."""
        return with_nearest(used_rows(df, self.features), self.features, self.centroids, cluster).drop("__d2")

    def centroid_table(self, spark, members: bool = True) -> DataFrame:
        rows = [(j, *c, *( [self.sizes[j]] if members else [])) for j, c in enumerate(self.centroids)]
        schema = "cluster int, " + ", ".join(f"`{f}` double" for f in self.features)
        if members:
            schema += ", members bigint"
        return spark.createDataFrame(rows, schema)


def polish(points: DataFrame, features: Sequence[str], centroids: Sequence[Sequence[float]]) -> KMeansResult:
    """Lloyd steps until the centroids stop moving, renumbering clusters by ascending
    centroid (first feature, then the next) so that ties go to the lower number in
    the final numbering. The result is a fixed point: each row is nearest its own
    centroid and each centroid is its members' mean."""
    cur = sorted([list(map(float, c)) for c in centroids])
    it = 0
    step = lloyd_step(points, features, cur)
    while True:
        it += 1
        nxt = sorted(step.centroids)
        if _close(nxt, step.centroids) and _close(cur, step.centroids):
            break
        cur = nxt
        step = lloyd_step(points, features, cur)
    return KMeansResult(list(features), [list(c) for c in cur], step.sizes, step.inertia, it)


def _mllib_start(pts: DataFrame, features: Sequence[str], k: int, seed: int, restarts: int,
                 max_iter: int) -> list[list[float]]:
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=list(features), outputCol="__features").transform(pts)
    vec = vec.select("__features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        best = None
        for r in range(restarts):
            model = KMeans(k=k, seed=seed + r, maxIter=max_iter, tol=1e-6, featuresCol="__features",
                           initMode="k-means||").fit(vec)
            cost = model.summary.trainingCost
            if best is None or cost < best[0]:
                best = (cost, [list(map(float, c)) for c in model.clusterCenters()])
        return best[1]
    finally:
        vec.unpersist()


def kmeans_many(df: DataFrame, features: Sequence[str], ks: Sequence[int], seed: int = 514,
                restarts: int = 10, method: str = "kmeans++", max_iter: int = 300) -> dict[int, KMeansResult]:
    """Converged Euclidean k-means for each k on the rows with all features present.

    ``method='kmeans++'`` tries ``restarts`` k-means++ starts for every k on a summary of the
    rows (see ``kmeans_batch``) and runs the best of each k over all rows; ``method='mllib'``
    fits MLlib's k-means|| instead. Either way the best fit is polished to an
    exact fixed point with Spark aggregates and clusters are numbered by
    ascending centroid.
    """
    from tablewright.operators.kmeans_batch import fit_many

    pts = used_rows(df, features).select(*[clean_double(df, f).alias(f) for f in features])
    pts = pts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if method == "mllib":
            starts = {k: _mllib_start(pts, features, k, seed, restarts, max_iter) for k in ks}
        else:
            starts = {k: c for k, (c, _) in fit_many(pts, features, ks, restarts, seed).items()}
        return {k: polish(pts, features, starts[k]) for k in ks}
    finally:
        pts.unpersist()


def kmeans(df: DataFrame, features: Sequence[str], k: int, seed: int = 514, restarts: int = 10,
           method: str = "kmeans++", max_iter: int = 300) -> KMeansResult:
    """One converged clustering with k clusters (see ``kmeans_many``)."""
    return kmeans_many(df, features, [k], seed, restarts, method, max_iter)[k]


def kmeans_fixed_start(df: DataFrame, features: Sequence[str], key: str, k: int,
                       iterations: int) -> KMeansResult:
    """Lloyd's algorithm from the rows with the k smallest keys, for exactly ``iterations``
    updates (an empty cluster keeps its centroid). The result's centroids are those after
    the last update, with sizes and inertia of the assignment to them."""
    pts = used_rows(df, features).select(col(key), *[clean_double(df, f).alias(f) for f in features])
    pts = pts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        start_rows = pts.orderBy(col(key)).limit(k).collect()
        cur = [[float(r[f]) for f in features] for r in start_rows]
        history = []
        for _ in range(iterations):
            step = lloyd_step(pts, features, cur)
            history.append(step.inertia)
            cur = step.centroids
        final = lloyd_step(pts, features, cur)
        return KMeansResult(list(features), cur, final.sizes, final.inertia, iterations, history)
    finally:
        pts.unpersist()


def elbow(df: DataFrame, features: Sequence[str], ks: Sequence[int], seed: int = 514,
          restarts: int = 10) -> list[tuple[int, float]]:
    """(k, inertia) of a converged clustering for each k, all ks fitted together."""
    fits = kmeans_many(df, features, ks, seed, restarts)
    return [(k, fits[k].inertia) for k in ks]


def cluster_profile(labelled: DataFrame, features: Sequence[str], cluster: str = "cluster") -> DataFrame:
    """(cluster, members, mean of each feature)."""
    return (labelled.groupBy(col(cluster)).agg(F.count(F.lit(1)).alias("members"),
                                               *[F.avg(col(f)).alias(f) for f in features])
            .orderBy(col(cluster)))
