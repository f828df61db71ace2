"""Column profiles: info, summary statistics, missing values, value counts and bins.

Every profile reads the table a fixed number of times whatever its width:
numeric columns go through the two passes of ``quantiles.summarize_long``
(moments and quantile brackets, then in-bracket values and bins together). Only
figures of whole columns reach the driver, never values or rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.missing import clean, clean_double, col, count_present, missing, missing_count_row
from tablewright.operators.columns import numeric_columns, string_columns
from tablewright.operators.quantiles import long_values, summarize_long

DESCRIBE_PROBS = [0.25, 0.5, 0.75]


def _small_frame(df: DataFrame, rows: list, schema: str) -> DataFrame:
    return df.sparkSession.createDataFrame(rows, schema)


def column_info(df: DataFrame) -> DataFrame:
    """(position, column, type, non_null) for every column, in table order."""
    aggs = [count_present(df, c).alias(f"n{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column"),
                     F.lit(f.dataType.simpleString()).alias("type"), F.col(f"n{i}").alias("non_null"))
            for i, f in enumerate(df.schema.fields)]
    return one.select(F.inline(F.array(*rows)))


def nulls_by_column(df: DataFrame) -> DataFrame:
    """(column, num_rows_missing, percent_rows_missing) for every column."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count_if(missing(df, c)).alias(f"m{i}")
                                                   for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"m{i}").alias("num_rows_missing"),
                     (F.lit(100.0) * F.col(f"m{i}") / F.col("__rows")).alias("percent_rows_missing"))
            for i, c in enumerate(df.columns)]
    return one.select(F.inline(F.array(*rows)))


def nulls_by_row(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distribution of rows by their number of missing columns:
    (num_cols_missing, percent_cols_missing, count), one row per count that occurs."""
    columns = list(columns or df.columns)
    k = missing_count_row(df, columns)
    return (df.select(k.cast("int").alias("num_cols_missing"))
            .groupBy("num_cols_missing").count()
            .select("num_cols_missing",
                    (F.lit(100.0) * F.col("num_cols_missing") / F.lit(len(columns))).alias("percent_cols_missing"),
                    "count"))


def null_rate_by_segment(df: DataFrame, segment: str, columns: Sequence[str] | None = None) -> DataFrame:
    """(segment, column, rows, null_rate) for each non-null segment value and column."""
    columns = [c for c in (columns or df.columns) if c != segment]
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.avg(missing(df, c).cast("double")).alias(f"r{i}") for i, c in enumerate(columns)]
    per = df.where(col(segment).isNotNull()).groupBy(col(segment)).agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.col("__rows").alias("rows"), F.col(f"r{i}").alias("null_rate"))
            for i, c in enumerate(columns)]
    return per.select(col(segment), F.inline(F.array(*rows)))


def value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column, value, count) for every distinct non-null value of the text columns.

    Values compare exactly, so case and space variants stay apart. Non-text
    columns are compared by their text form.
    """
    columns = list(columns or string_columns(df))
    structs = [F.struct(F.lit(c).alias("column"), col(c).cast("string").alias("value")) for c in columns]
    long = df.select(F.inline(F.array(*structs))).where(F.col("value").isNotNull())
    return long.groupBy("column", "value").count()


def global_stats(df: DataFrame, measures: dict[str, str]) -> DataFrame:
    """One row: row_count, column_count, then mean_<alias> and max_<alias> per measure
    (``measures`` maps alias -> column), NaN and null excluded."""
    aggs = [F.count(F.lit(1)).alias("row_count"), F.lit(len(df.columns)).alias("column_count")]
    for alias, c in measures.items():
        v = clean_double(df, c)
        aggs += [F.avg(v).alias(f"mean_{alias}"), F.max(v).alias(f"max_{alias}")]
    return df.agg(*aggs)


def _column_frame(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return _small_frame(df, [(i, c) for i, c in enumerate(columns)], "__pos int, column string")


def describe(df: DataFrame, columns: Sequence[str] | None = None, exclude: Sequence[str] = ()) -> DataFrame:
    """(column, count, mean, std, min, q25, q50, q75, max) of every numeric column (or of
    ``columns``), over present values; integer columns are described as doubles. A column
    with no present value has count 0 and nulls. Two passes over the table."""
    columns = list(columns or numeric_columns(df, exclude))
    s = summarize_long(long_values(df, columns), probs=DESCRIBE_PROBS, names=["q25", "q50", "q75"],
                       with_stats=True).settled()
    out = (_column_frame(df, columns).join(s.stats, "column", "left")
           .join(s.quantiles.drop("n"), "column", "left").orderBy("__pos"))
    return out.select("column", F.coalesce("n", F.lit(0)).cast("bigint").alias("count"), "mean", "std",
                      "min", "q25", "q50", "q75", "max")


def _edges(a: float, b: float, bins: int) -> list[float]:
    return [a + i * ((b - a) / bins) for i in range(bins + 1)]


def left_closed_edges(a: float, b: float, bins: int = 5) -> list[float]:
    """Equal-width edges; a constant column is widened by 0.5 each way."""
    if a == b:
        a, b = a - 0.5, b + 0.5
    return _edges(a, b, bins)


def left_closed_bin(v, edges: Sequence[float]):
    """1 plus the number of interior edges at or below v (the maximum is in the last bin)."""
    return F.lit(1) + sum((F.when(v >= F.lit(e), 1).otherwise(0) for e in edges[1:-1]), F.lit(0))


def binned_counts(df: DataFrame, columns: Sequence[str], bins: int = 10, closed: str = "right") -> DataFrame:
    """(column, bin, lo, hi, count) over equal-width bins per column, empty bins included.

    ``closed='right'`` bins are (e_{i-1}, e_i] with the minimum in bin 1 and a
    0.1% widening for constant columns; ``closed='left'`` bins are [e_{i-1}, e_i)
    with the last bin closed and a 0.5 widening. An all-missing column gives no rows.
    """
    s = summarize_long(long_values(df, columns), bins=bins, closed=closed)
    out = _column_frame(df, columns).join(s.bins, "column", "inner").orderBy("__pos", "bin")
    return out.select("column", "bin", "lo", "hi", "count")


def profile(df: DataFrame, key: str | None = None, bins: int = 10) -> DataFrame:
    """Every column of the table in one long table (section, column, item, value).

    Sections: 'info' (non_null per column), 'describe' (per numeric column but the
    key: count, mean, std, min, 25%, 50%, 75%, max), 'nulls_by_column'
    (num_rows_missing, percent_rows_missing), 'nulls_by_row' (item: number of
    missing columns; value: rows), 'value_counts' (per text column and value) and
    'bins' (per numeric column but the key: right-closed bin '1'..'10' counts).

    The table is read four times whatever its width: filled counts of all columns,
    moments and quantile brackets of the numeric ones, then their in-bracket values
    and bins together. The last pass, over text values and missing values per row,
    runs when the result is read. Nothing stays in the cache.
    """
    columns = df.columns
    numeric = [c for c in numeric_columns(df) if c != key]
    schema = "section string, column string, item string, value double"

    filled = df.agg(F.count(F.lit(1)), *[count_present(df, c) for c in columns]).first()
    rows, whole = filled[0], []
    for c, present in zip(columns, filled[1:]):
        share = 100.0 * (rows - present) / rows if rows else None
        whole += [("info", c, "non_null", float(present)), ("nulls_by_column", c, "num_rows_missing", float(rows - present)),
                  ("nulls_by_column", c, "percent_rows_missing", share)]

    structs = [F.struct(F.lit("nulls_by_row").alias("section"), F.lit(None).cast("string").alias("column"),
                        missing_count_row(df, columns).cast("string").alias("item"))]
    structs += [F.struct(F.lit("value_counts").alias("section"), F.lit(c).alias("column"), clean(df, c).alias("item"))
                for c in string_columns(df)]
    counted = (df.select(F.inline(F.array(*structs))).where(F.col("item").isNotNull())
               .groupBy("section", "column", "item").agg(F.count(F.lit(1)).cast("double").alias("value")))

    parts = [_small_frame(df, whole, schema), counted]
    if numeric:
        summary = summarize_long(long_values(df, numeric), probs=DESCRIBE_PROBS, names=["q25", "q50", "q75"],
                                 bins=bins, closed="right", with_stats=True).settled()
        desc = (_column_frame(df, numeric).join(summary.stats, "column", "left")
                .join(summary.quantiles.drop("n"), "column", "left")
                .withColumn("n", F.coalesce("n", F.lit(0))))
        items = [("count", "n"), ("mean", "mean"), ("std", "std"), ("min", "min"),
                 ("25%", "q25"), ("50%", "q50"), ("75%", "q75"), ("max", "max")]
        parts.append(desc.select(F.lit("describe").alias("section"), "column", F.inline(F.array(
            *[F.struct(F.lit(i).alias("item"), F.col(c).cast("double").alias("value")) for i, c in items]))))
        parts.append(summary.bins.select(
            F.lit("bins").alias("section"), "column", F.col("bin").cast("string").alias("item"),
            F.col("count").cast("double").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*[F.col(f.split()[0]) for f in schema.split(", ")])
