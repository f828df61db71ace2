"""Relational operators: latest fact per key, group maxima, lookup enrichment, filters."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.missing import col


def latest_per_key(facts: DataFrame, key: str, order: str, ties: str = "all",
                   tie_breaker: str | None = None) -> DataFrame:
    """Fact rows on each key's latest non-null ``order`` value.

    ``ties='all'`` keeps every row on the latest value (a rank filter);
    ``ties='one'`` keeps one row, the smallest ``tie_breaker``. Rows with a null
    key or order value never qualify. Spark plans the rank filter as a
    ``WindowGroupLimit`` that already trims each map partition before the shuffle,
    so a key holding a large share of rows shrinks to its tied rows map-side.
    """
    base = facts.where(col(key).isNotNull() & col(order).isNotNull())
    if ties == "all":
        w = Window.partitionBy(col(key)).orderBy(col(order).desc())
        return base.withColumn("__rk", F.rank().over(w)).where("__rk = 1").drop("__rk")
    if ties == "one":
        if tie_breaker is None:
            raise ValueError("ties='one' needs a tie_breaker column")
        w = Window.partitionBy(col(key)).orderBy(col(order).desc(), col(tie_breaker).asc())
        return base.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")
    raise ValueError(f"unknown ties mode {ties!r}")


def group_max(facts: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """One row per key with the largest non-null value (null when all are null).

    A plain aggregate: Spark combines map-side, so hot keys cost no more than cold ones.
    """
    return facts.groupBy(col(key)).agg(F.max(col(value)).alias(alias))


def in_year(c: Column, year: int) -> Column:
    """Half-open date range for a year, which Parquet can use to skip row groups."""
    return (c >= F.lit(dt.date(year, 1, 1))) & (c < F.lit(dt.date(year + 1, 1, 1)))


def filter_like(df: DataFrame, name: str, pattern: str) -> DataFrame:
    """Rows whose text matches a SQL LIKE pattern (case-sensitive; ``%`` and ``_`` wildcards)."""
    return df.where(col(name).like(pattern))


def lookup_enrich(df: DataFrame, lookups: Sequence[tuple[DataFrame, str, str, str]]) -> DataFrame:
    """Left-join code lookups, adding one description column each.

    ``lookups`` holds ``(table, code_column, description_column, alias)``. A code
    that is null or has no lookup row gives a null description; every input row
    survives. Spark's planner broadcasts each lookup when its measured size is
    under ``spark.sql.autoBroadcastJoinThreshold``, so the fact side is not
    shuffled for code tables. Lookups hold one row per code, as a left
    join with a repeated code would multiply fact rows.
    """
    out = df
    for table, code, desc, alias in lookups:
        small = table.select(col(code).alias(f"__code_{alias}"), col(desc).alias(alias))
        out = out.join(small, col(code) == F.col(f"__code_{alias}"), "left").drop(f"__code_{alias}")
    return out
