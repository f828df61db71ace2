"""Least squares with many features, from sums of products that one pass over the rows collects.

Each task reduces its rows to one small matrix for each group (a split, say), and
Spark adds these up. Every model of these columns, its error included, then follows
from the matrices, so trying many sets of features costs no further pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.missing import clean_double

# A feature that leaves less than this share of its sum of squares beside earlier ones is a linear function of them.
DEPENDENT = 1e-11


@dataclass
class LinearModel:
    """``intercept`` plus ``weights`` times the features' distances from ``centers``; None without any rows to fit."""
    features: list[str]
    weights: list[float]
    centers: list[float]
    intercept: float | None

    def predict(self, df: DataFrame) -> Column:
        """The model's value, null where a feature is null or NaN."""
        terms = [F.lit(w) * (clean_double(df, f) - F.lit(m)) for f, w, m in zip(self.features, self.weights, self.centers)]
        return sum(terms, F.lit(self.intercept).cast("double"))


@dataclass
class Products:
    """Sums of products of centred, scaled columns for each group; row and column 0 stand for the constant 1."""
    columns: list[str]
    centers: np.ndarray
    scales: np.ndarray
    sums: dict[str, np.ndarray]

    def rows(self, group: str) -> int:
        return round(self.sums[group][0, 0]) if group in self.sums else 0

    def solve(self, group: str, features: Sequence[str], target: str) -> np.ndarray:
        """Weights of the constant and the features; 0 for one that is a linear function of those before it."""
        places = [0, *[self.columns.index(f) + 1 for f in features]]
        products = self.sums[group]
        kept: list[int] = []
        for p in places:
            own, cross = products[p, p], products[np.ix_(kept, [p])]
            left = own - (cross.T @ np.linalg.solve(products[np.ix_(kept, kept)], cross)).item() if kept else own
            if left > DEPENDENT * own:
                kept.append(p)
        found = np.linalg.solve(products[np.ix_(kept, kept)], products[kept, self.columns.index(target) + 1])
        weights = dict(zip(kept, found))
        return np.array([weights.get(p, 0.0) for p in places])

    def error(self, group: str, features: Sequence[str], target: str, weights: np.ndarray) -> float | None:
        """Root mean squared error of a model on a group's rows, None if it has none."""
        if not self.rows(group):
            return None
        places = [0, *[self.columns.index(f) + 1 for f in features], self.columns.index(target) + 1]
        off = np.append(weights, -1.0)
        squares = off @ self.sums[group][np.ix_(places, places)] @ off
        return float(np.sqrt(max(0.0, squares) / self.rows(group)) * self.scales[self.columns.index(target)])

    def model(self, group: str, features: Sequence[str], target: str) -> LinearModel:
        """The least-squares model of a group's rows, in the units of the table."""
        at, y = [self.columns.index(f) for f in features], self.columns.index(target)
        if not self.rows(group):
            return LinearModel(list(features), [0.0] * len(at), [0.0] * len(at), None)
        weights = self.solve(group, features, target)
        return LinearModel(list(features), (weights[1:] * self.scales[y] / self.scales[at]).tolist(), self.centers[at].tolist(),
                           float(weights[0] * self.scales[y] + self.centers[y]))


def products(df: DataFrame, columns: Sequence[str], group: str) -> Products:
    """The ``Products`` of these columns for each value of ``group``, over rows in which none is missing.

    Columns are centred and scaled by their mean and deviation over all rows, which
    keeps large values, such as coordinates, from drowning small differences.
    """
    width = len(columns) + 1
    rows = df.select(F.col(group).cast("string").alias("group"), *[clean_double(df, c).alias(f"c{i}") for i, c in enumerate(columns)])
    rows = rows.dropna()
    stats = rows.agg(*[F.avg(f"c{i}").alias(f"m{i}") for i in range(width - 1)],
                     *[F.stddev_pop(f"c{i}").alias(f"s{i}") for i in range(width - 1)]).first()
    centers = np.array([stats[f"m{i}"] or 0.0 for i in range(width - 1)])
    scales = np.array([stats[f"s{i}"] or 1.0 for i in range(width - 1)])

    def reduce(batches):
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            groups = np.array(batch.column(0).to_pylist(), object)
            x = np.column_stack([np.ones(len(groups)), *[c.to_numpy() for c in batch.columns[1:]]])
            x[:, 1:] = (x[:, 1:] - centers) / scales
            for g in set(groups.tolist()):
                own = x[groups == g]
                held[g] = held.get(g, 0) + own.T @ own
        names = [g for g in held for _ in range(width * width)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array(list(range(width * width)) * len(held), pa.int32()),
             pa.array(np.concatenate([np.zeros(0), *[m.ravel() for m in held.values()]]))], names=["group", "cell", "sum"])

    cells = rows.mapInArrow(reduce, "group string, cell int, sum double").groupBy("group", "cell").agg(F.sum("sum").alias("sum"))
    sums: dict[str, np.ndarray] = {}
    for r in cells.collect():
        sums.setdefault(r["group"], np.zeros((width, width))).flat[r["cell"]] = r["sum"]
    return Products(list(columns), centers, scales, sums)


@dataclass
class Step:
    """One size of a growing model: the feature added, and the errors on the fitting and on the choosing rows."""
    feature: str | None
    features: list[str]
    fit_error: float
    choice_error: float


def grow(held: Products, features: Sequence[str], target: str, fit: str, choose: str, tie: float = 1e-9) -> list[Step]:
    """Models of growing size, fitted on one group of rows; each step adds the feature with the lowest error on another.

    Errors that differ by less than ``tie`` relative are equal, and go to the feature
    that comes first. Without rows in either group there are no steps.
    """
    if not held.rows(fit) or not held.rows(choose):
        return []

    def step(feature: str | None, own: list[str]) -> Step:
        weights = held.solve(fit, own, target)
        return Step(feature, own, held.error(fit, own, target, weights), held.error(choose, own, target, weights))

    steps, left = [step(None, [])], list(features)
    while left:
        tried = [step(f, [*steps[-1].features, f]) for f in left]
        least = min(s.choice_error for s in tried)
        best = next(s for s in tried if s.choice_error <= least * (1 + tie))
        # More features never fit worse; a last digit may say so.
        best.fit_error = min(best.fit_error, steps[-1].fit_error)
        steps.append(best)
        left.remove(best.feature)
    return steps
