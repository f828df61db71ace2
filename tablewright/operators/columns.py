"""Column selection and renaming by name, suffix and type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.missing import col


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Numeric columns in table order (integers, fractions and decimals), minus ``exclude``."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in set(exclude)]


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in set(exclude)]


def columns_with_suffix(df: DataFrame, suffix: str) -> list[str]:
    return [c for c in df.columns if c.endswith(suffix)]


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename by mapping; names absent from the table are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns that exist; absent names are ignored."""
    present = [n for n in names if n in df.columns]
    return df.drop(*present) if present else df


def cast_columns(df: DataFrame, names: Sequence[str], dtype: str) -> DataFrame:
    """Cast the named columns; nulls stay null."""
    return df.withColumns({n: col(n).cast(dtype) for n in names if n in df.columns})


def duplicate_key_count(df: DataFrame, key: str) -> int:
    """Number of key values held by more than one row (0 for a proper row identity).

    A map-side-combined count per key; one number reaches the driver.
    """
    return (df.groupBy(col(key)).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")
            .agg(F.count(F.lit(1)).alias("dups")).collect()[0]["dups"])


def require_unique_key(df: DataFrame, key: str) -> DataFrame:
    """``df`` unchanged after checking that ``key`` identifies its rows; raises otherwise."""
    dups = duplicate_key_count(df, key)
    if dups:
        raise ValueError(f"{dups} values of {key} occur more than once")
    return df
