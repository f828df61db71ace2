"""Feature transforms: ages, ratios, quantile and fixed buckets, one-hot encoding, min-max scaling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.arithmetic import safe_ratio
from tablewright.functions.labels import right_closed_cut
from tablewright.functions.missing import clean_double, col
from tablewright.operators.quantiles import exact_quantiles


def add_age(df: DataFrame, year_column: str, as_of_year: int, name: str = "age") -> DataFrame:
    """``name`` = as_of_year - year; the year is a parameter, never the clock."""
    return df.withColumn(name, F.lit(as_of_year) - col(year_column))


def add_ratios(df: DataFrame, ratios: dict[str, tuple]) -> DataFrame:
    """Add ratio columns: ``ratios`` maps name -> (numerator, denominator), each a
    column name or a Column. Null when an operand is missing or the divisor is 0."""
    def as_col(x):
        return col(x) if isinstance(x, str) else x
    return df.withColumns({name: safe_ratio(as_col(n), as_col(d)) for name, (n, d) in ratios.items()})


@dataclass
class QuantileBuckets:
    """Fitted edges of a quantile bucketing: (0, q1], (q1, q3], (q3, max]."""
    column: str
    edges: list[float]
    labels: list[str]

    def apply(self, df: DataFrame, name: str) -> DataFrame:
        return df.withColumn(name, right_closed_cut(col(self.column), self.edges, self.labels))


def fit_quantile_buckets(df: DataFrame, column: str, labels: Sequence[str] = ("small", "medium", "large"),
                         lower: float = 0.0) -> QuantileBuckets:
    """Edges [lower, q1, q3, max] from the exact quartiles and maximum of ``column``."""
    q = exact_quantiles(df, [column], [0.25, 0.75, 1.0], names=["q1", "q3", "mx"]).collect()[0]
    if q["q1"] is None:
        edges = [lower, lower, lower, lower]
    else:
        edges = [lower, q["q1"], q["q3"], q["mx"]]
    return QuantileBuckets(column, [float(e) for e in edges], list(labels))


def fixed_buckets(df: DataFrame, column: str, edges: Sequence[float], labels: Sequence[str], name: str) -> DataFrame:
    """Right-closed bins on given edges; outside the edges or missing: null."""
    return df.withColumn(name, right_closed_cut(col(column), list(edges), list(labels)))


def one_hot_levels(df: DataFrame, column: str) -> list[str]:
    """Sorted distinct non-null values of ``column``; each becomes a column, so they are few."""
    levels = df.select(col(column).alias("v")).where(F.col("v").isNotNull()).distinct().collect()
    return sorted(r["v"] for r in levels)


def one_hot_names(column: str, levels: Sequence[str], taken: Sequence[str] = ()) -> list[str]:
    """``<column>_<level>`` names; levels equal up to case get '~2', '~3'... in sorted order,
    because Spark resolves column names without regard to case."""
    seen: dict[str, int] = {}
    for t in taken:
        seen[t.lower()] = 1
    names = []
    for lv in levels:
        base = f"{column}_{lv}"
        low = base.lower()
        if low in seen:
            seen[low] += 1
            name = f"{base}~{seen[low]}"
            while name.lower() in seen:
                seen[low] += 1
                name = f"{base}~{seen[low]}"
            seen[name.lower()] = 1
        else:
            seen[low] = 1
            name = base
        names.append(name)
    return names


def one_hot(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column by 0/1 indicators, one per sorted level, none dropped; a null row is all 0."""
    out = df
    for c in columns:
        levels = one_hot_levels(out, c)
        keep = [x for x in out.columns if x != c]
        names = one_hot_names(c, levels, taken=keep)
        indicators = [F.coalesce((col(c) == F.lit(lv)).cast("int"), F.lit(0)).alias(n)
                      for lv, n in zip(levels, names)]
        pos = out.columns.index(c)
        cols = [col(x) for x in out.columns]
        out = out.select(*cols[:pos], *indicators, *cols[pos + 1:])
    return out


@dataclass
class MinMaxScaler:
    """Fitted minimum and maximum per column; applied as (x - min) / (max - min)."""
    bounds: dict[str, tuple]

    def apply(self, df: DataFrame) -> DataFrame:
        """Scale the fitted columns; a constant column uses divisor 1; missing stays null;
        held-out values are not clipped."""
        new = {}
        for c, (lo, hi) in self.bounds.items():
            if c not in df.columns:
                continue
            v = clean_double(df, c)
            if lo is None:
                new[c] = F.lit(None).cast("double")
                continue
            span = (hi - lo) if hi != lo else 1.0
            new[c] = (v - F.lit(lo)) / F.lit(span)
        return df.withColumns(new)


def fit_minmax(df: DataFrame, columns: Sequence[str]) -> MinMaxScaler:
    """One aggregate of min and max per column, over present values of ``df`` (the training rows)."""
    aggs = []
    for i, c in enumerate(columns):
        v = clean_double(df, c)
        aggs += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    row = df.agg(*aggs).collect()[0]
    return MinMaxScaler({c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(columns)})
