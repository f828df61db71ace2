"""Reshaping: wide-to-long melts and stacking tables with different columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.missing import col


def melt(df: DataFrame, id_column: str, value_columns: Sequence[str], id_alias: str,
         value_alias: str, value_type: str | None = None) -> DataFrame:
    """(id_alias, value_alias): one row per non-null value of the value columns.

    Repeated values under one id and one value under several ids each give a row.
    """
    long = df.unpivot([col(id_column)], [col(c) for c in value_columns], "__slot", value_alias)
    long = long.where(F.col(value_alias).isNotNull()).select(col(id_column).alias(id_alias), value_alias)
    if value_type:
        long = long.withColumn(value_alias, F.col(value_alias).cast(value_type))
    return long


def stack(frames: Sequence[DataFrame]) -> DataFrame:
    """Rows of every frame in turn, columns matched by name; missing columns are null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
