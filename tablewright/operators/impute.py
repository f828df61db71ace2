"""Missing values replaced by the median of similar rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.missing import clean, col, dtype_of
from tablewright.operators.quantiles import long_values, summarize_long
from tablewright.session import ensure_checkpoint_dir


def level_medians(df: DataFrame, columns: Sequence[str], levels: Sequence[str]) -> DataFrame:
    """(__level, __place, <columns>): each column's median among the rows with the same value of each level.

    Level 0 is the first of ``levels``; level ``len(levels)`` is the whole table. Of an even number of
    values the median is the lower middle one. A single place may hold most of the rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    places = [F.struct(F.lit(i).alias("__level"), col(name).cast("string").alias("__place")) for i, name in enumerate(levels)]
    places.append(F.struct(F.lit(len(levels)).alias("__level"), F.lit("").alias("__place")))
    placed = df.select(*[col(c) for c in columns], F.inline(F.array(*places))).where(F.col("__place").isNotNull())
    keys = ["__level", "__place"]
    summary = summarize_long(long_values(placed, columns, keys), keys, [0.5], ["median"], recorded=True)
    medians = summary.quantiles.groupBy(*keys).agg(
        *[F.max(F.when(F.col("column") == c, F.col("median"))).alias(c) for c in columns]).checkpoint()
    summary.release()
    return medians


def impute_medians(df: DataFrame, columns: Sequence[str], levels: Sequence[str], imputed: str = "imputed") -> DataFrame:
    """All rows, with missing values of numeric ``columns`` replaced and counted in ``imputed``.

    A missing value (null or NaN) becomes the median of the rows with the same value of the first level, or of
    the next level where the first is null or has no value, and at last of the whole table. Filled values
    never enter a median. A column without any value turns null. Whole numbers stay exact below 2**53.
    """
    medians = level_medians(df, columns, levels)
    whole = medians.where(F.col("__level") == len(levels)).first()
    out = df
    for i, name in enumerate(levels):
        level = medians.where(F.col("__level") == i).select(
            F.col("__place").alias(f"__place{i}"), *[col(c).alias(f"__m{i}_{j}") for j, c in enumerate(columns)])
        out = out.join(level, col(name).cast("string") == F.col(f"__place{i}"), "left")
    filled, count = {}, F.lit(0)
    for j, c in enumerate(columns):
        kind = dtype_of(df, c)
        last = F.lit(whole[c] if whole else None).cast("double")
        value = F.coalesce(*[F.col(f"__m{i}_{j}") for i in range(len(levels))], last).cast(kind)
        filled[c] = F.coalesce(clean(df, c), value).alias(c)
        count = count + (clean(df, c).isNull() & value.isNotNull()).cast("int")
    return out.select(*[filled.get(c, col(c)) for c in df.columns], count.alias(imputed))
