"""Missing-value expressions.

Pandas treats NaN and null alike as missing; Spark counts NaN as a value and
sorts it above every number. These helpers make both count as missing while
leaving stored values untouched unless asked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col(name: str) -> Column:
    """Column by exact name, safe for dots, spaces and slashes."""
    return F.col(f"`{name}`")


def is_fractional(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def dtype_of(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def missing(df: DataFrame, name: str) -> Column:
    """True when the value is null or NaN."""
    c = col(name)
    if is_fractional(dtype_of(df, name)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(df: DataFrame, name: str) -> Column:
    """True when the value is neither null nor NaN."""
    return ~missing(df, name)


def clean(df: DataFrame, name: str) -> Column:
    """The value with NaN turned into null (other types unchanged)."""
    c = col(name)
    if is_fractional(dtype_of(df, name)):
        return F.nanvl(c, F.lit(None).cast(dtype_of(df, name)))
    return c


def clean_double(df: DataFrame, name: str) -> Column:
    """The value as a double with NaN turned into null."""
    return clean(df, name).cast("double")


def count_present(df: DataFrame, name: str) -> Column:
    """Aggregate: rows whose value is neither null nor NaN."""
    return F.count(clean(df, name))


def count_missing(df: DataFrame, name: str) -> Column:
    """Aggregate: rows whose value is null or NaN."""
    return F.count_if(missing(df, name))


def missing_count_row(df: DataFrame, names: list[str]) -> Column:
    """Number of the named columns that are missing in a row."""
    if not names:
        return F.lit(0)
    return sum((missing(df, n).cast("int") for n in names), F.lit(0))


def fill_value(df: DataFrame, name: str, value) -> Column:
    """The column with null and NaN replaced by ``value``, type kept."""
    dtype = dtype_of(df, name)
    return F.when(missing(df, name), F.lit(value).cast(dtype)).otherwise(col(name)).alias(name)


def safe_gt_zero(df: DataFrame, name: str) -> Column:
    """``x > 0`` with null and NaN false."""
    return F.coalesce(clean(df, name) > 0, F.lit(False))
