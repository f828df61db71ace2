"""The tables behind common charts, computed over all rows (never a sample).

Histograms, 2-D densities and pair grids bin each measure with equal-width,
left-closed bins (the last bin closed) from a min/max aggregate; the binned
rows are expanded into cells and counted in one aggregation with map-side
combining, so the shuffle carries at most one row per cell per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.missing import clean_double, col
from tablewright.operators.profile import binned_counts, left_closed_bin, left_closed_edges


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 5) -> DataFrame:
    """(column, bin, lo, hi, count): equal-width left-closed bins, the last closed, empty bins included."""
    return binned_counts(df, columns, bins=bins, closed="left")


def _min_max(df: DataFrame, columns: Sequence[str], where=None) -> dict:
    src = df.where(where) if where is not None else df
    aggs = []
    for i, c in enumerate(columns):
        v = clean_double(df, c)
        aggs += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    row = src.agg(*aggs).collect()[0]
    return {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(columns)}


def scatter_density(df: DataFrame, x: str, y: str, facet: str | None = None, bins: int = 10) -> DataFrame:
    """(facet, x_bin, y_bin, count) per non-empty cell over rows with both values present.

    Edges span each axis over all faceted rows together, so facets share a grid.
    """
    xv, yv = clean_double(df, x), clean_double(df, y)
    both = xv.isNotNull() & yv.isNotNull()
    mm = _min_max(df, [x, y], where=both)
    if mm[x][0] is None:
        schema = (f"{facet} string, " if facet else "") + "x_bin int, y_bin int, count bigint"
        return df.sparkSession.createDataFrame([], schema)
    ex = left_closed_edges(mm[x][0], mm[x][1], bins)
    ey = left_closed_edges(mm[y][0], mm[y][1], bins)
    keys = ([col(facet)] if facet else []) + [left_closed_bin(xv, ex).cast("int").alias("x_bin"),
                                              left_closed_bin(yv, ey).cast("int").alias("y_bin")]
    return df.where(both).groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def pair_grid(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """(x, y, x_bin, y_bin, count) for every ordered pair of distinct columns over rows with
    both present, plus each column's own histogram (y = x, y_bin null).

    Each measure is binned once; each row is expanded into its pair cells and
    counted in a single aggregation.
    """
    cols = list(columns)
    mm = _min_max(df, cols)
    binned = {}
    for c in cols:
        lo, hi = mm[c]
        if lo is None:
            binned[c] = F.lit(None).cast("int")
        else:
            v = clean_double(df, c)
            binned[c] = F.when(v.isNotNull(), left_closed_bin(v, left_closed_edges(lo, hi, bins)).cast("int"))
    b = df.select(*[binned[c].alias(f"b{i}") for i, c in enumerate(cols)])
    cells = []
    for i, a in enumerate(cols):
        for j, c in enumerate(cols):
            yb = F.lit(None).cast("int") if i == j else F.col(f"b{j}")
            ok = F.col(f"b{i}").isNotNull() if i == j else (F.col(f"b{i}").isNotNull() & F.col(f"b{j}").isNotNull())
            cells.append(F.struct(F.lit(a).alias("x"), F.lit(c).alias("y"), F.col(f"b{i}").alias("x_bin"),
                                  yb.alias("y_bin"), ok.alias("__ok")))
    long = b.select(F.inline(F.array(*cells))).where("__ok")
    return long.groupBy("x", "y", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("count"))


def crosstab(df: DataFrame, a: str, b: str) -> DataFrame:
    """(a, b, count) for every occurring pair; nulls form their own groups."""
    return df.groupBy(col(a), col(b)).agg(F.count(F.lit(1)).alias("count"))
