"""Missing values, sparse columns and rows, interquartile outliers and duplicates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.arithmetic import py_round_half_even
from tablewright.functions.missing import clean_double, col, count_present, fill_value, present
from tablewright.operators.columns import numeric_columns
from tablewright.operators.profile import describe
from tablewright.operators.quantiles import exact_quantiles
from tablewright.session import ensure_checkpoint_dir

# The most row hashes that are broadcast, 8 bytes each.
MOST_BROADCAST = 1_000_000
KEY_BITS = 1 << 28


def fill_missing(df: DataFrame, fills: dict) -> DataFrame:
    """Replace null and NaN in the named columns by their defaults; absent names are ignored."""
    present_fills = {k: v for k, v in fills.items() if k in df.columns}
    return df.select(*[fill_value(df, c, present_fills[c]) if c in present_fills else col(c) for c in df.columns])


@dataclass
class SparseColumns:
    """Outcome of the sparse-column test: the kept columns and a per-column report."""
    table: DataFrame
    kept: list[str]
    report: DataFrame
    threshold: int
    rows: int


def sparse_column_report(df: DataFrame, share: float) -> SparseColumns:
    """Keep columns filled (neither null nor NaN) in at least round(share * rows) rows.

    The threshold rounds halves to even, as Python's ``round`` does. One aggregate
    counts every column at once; only one number per column reaches the driver.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")] + [count_present(df, c).alias(f"n{i}")
                                                   for i, c in enumerate(df.columns)]
    row = df.agg(*aggs).collect()[0]
    rows = row["__rows"]
    threshold = py_round_half_even(share * rows)
    report_rows, kept = [], []
    for i, c in enumerate(df.columns):
        nn = row[f"n{i}"]
        ok = nn >= threshold
        report_rows.append((c, i, nn, threshold, ok))
        if ok:
            kept.append(c)
    report = df.sparkSession.createDataFrame(
        report_rows, "column string, position int, non_null bigint, threshold bigint, kept boolean")
    return SparseColumns(df.select(*[col(c) for c in kept]), kept, report, threshold, rows)


def drop_sparse_columns(df: DataFrame, share: float) -> DataFrame:
    return sparse_column_report(df, share).table


def drop_sparse_rows(df: DataFrame, share: float, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with at least round(share * len(columns)) present values among ``columns``
    (all columns by default). Halves round to even: 6 columns at 0.75 need 4."""
    columns = list(columns or df.columns)
    threshold = py_round_half_even(share * len(columns))
    filled = sum((present(df, c).cast("int") for c in columns), F.lit(0))
    return df.where(filled >= F.lit(threshold))


def complete_cases(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with every (or every named) column present."""
    columns = list(columns or df.columns)
    cond = F.lit(True)
    for c in columns:
        cond = cond & present(df, c)
    return df.where(cond)


def require_present(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose named columns are all present (neither null nor NaN)."""
    return complete_cases(df, columns)


def handle_missing(df: DataFrame, column_share: float, row_share: float, fills: dict | None = None) -> DataFrame:
    """Fill known defaults, drop sparse columns, then drop sparse rows over the kept columns."""
    filled = fill_missing(df, fills) if fills else df
    kept = sparse_column_report(filled, column_share)
    return drop_sparse_rows(kept.table, row_share)


def iqr_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> dict[str, tuple]:
    """(lower, upper) fences q1 - k*IQR and q3 + k*IQR per column, from exact quartiles.

    Collected: two numbers per column. A column with no present value gets (None, None).
    """
    q = exact_quantiles(df, columns, [0.25, 0.75], names=["q1", "q3"]).collect()
    fences = {}
    for r in q:
        if r["q1"] is None:
            fences[r["column"]] = (None, None)
        else:
            iqr = r["q3"] - r["q1"]
            fences[r["column"]] = (r["q1"] - k * iqr, r["q3"] + k * iqr)
    return fences


def upper_outlier_excess(df: DataFrame, columns: Sequence[str] | None = None, k: float = 1.5,
                         suffix: str = "_upper_outliers", exclude: Sequence[str] = ()) -> DataFrame:
    """Add ``<col><suffix>`` = distance above q3 + k*IQR, 0 at or below it, null when missing.

    Fences come from the whole input; all columns share one quantile computation.
    """
    columns = list(columns or numeric_columns(df, exclude))
    fences = iqr_fences(df, columns, k)
    new = {}
    for c in columns:
        upper = fences[c][1]
        v = clean_double(df, c)
        if upper is None:
            new[c + suffix] = F.lit(None).cast("double")
        else:
            new[c + suffix] = F.when(v.isNotNull(), F.greatest(v - F.lit(upper), F.lit(0.0)))
    return df.withColumns(new)


def outlier_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Describe the positive values of each column (count 0 and nulls when there are none)."""
    positive = df.select(*[F.when(clean_double(df, c) > 0, clean_double(df, c)).alias(c) for c in columns])
    return describe(positive, columns)


@dataclass
class OutlierRemoval:
    """Rows kept by the fence test, the fences used, and the removal count."""
    kept: DataFrame
    fences: dict
    counts: DataFrame

    def removed(self) -> int:
        """Rows removed, counted in one pass over the input."""
        return self.counts.first()["rows_removed"]


def remove_outliers(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> OutlierRemoval:
    """Drop rows strictly outside either IQR fence in any listed column.

    Fences come from the unfiltered input, so column order does not matter; values
    on a fence and missing values never remove a row.
    """
    fences = iqr_fences(df, columns, k)
    outside = F.lit(False)
    for c in columns:
        lo, hi = fences[c]
        if lo is None:
            continue
        v = clean_double(df, c)
        outside = outside | F.coalesce((v < F.lit(lo)) | (v > F.lit(hi)), F.lit(False))
    counts = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(outside).alias("rows_removed"),
                    F.count_if(~outside).alias("rows_kept"))
    return OutlierRemoval(df.where(~outside), fences, counts)


def outlier_report(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """One row: rows, rows_removed and rows_kept by the fence test of ``remove_outliers``."""
    return remove_outliers(df, columns, k).counts


def drop_duplicates(df: DataFrame, key: str | None = None) -> DataFrame:
    """One row per combination of the non-key columns, keeping the smallest key.

    Nulls equal nulls and NaN equals NaN, as in grouping. Without a key, plain
    ``distinct``. A group of any size is reduced map-side before the shuffle.
    """
    if key is None:
        return df.distinct()
    others = [c for c in df.columns if c != key]
    grouped = df.groupBy(*[col(c) for c in others]).agg(F.min(col(key)).alias(key))
    return grouped.select(*[col(c) for c in df.columns])


def drop_stored_duplicates(df: DataFrame, key: str) -> DataFrame:
    """The rows of ``drop_duplicates`` for a wide table that is cheap to read again.

    Only hashes of the rows are shuffled at first. Rows whose hash occurs once pass
    straight from the scan to the result; the others are compared whole. If more than
    MOST_BROADCAST hashes occur repeatedly, most rows would be compared anyway, and all are.
    """
    ensure_checkpoint_dir(df.sparkSession)
    row_hash = F.xxhash64(*[col(c) for c in df.columns if c != key]).alias("__hash")
    often = df.select(row_hash).groupBy("__hash").count().where("count > 1").select("__hash").checkpoint()
    if often.count() > MOST_BROADCAST:
        return drop_duplicates(df, key)
    hashed, often = df.select("*", row_hash), F.broadcast(often)
    single = hashed.join(often, "__hash", "left_anti").select(*[col(c) for c in df.columns])
    several = hashed.join(often, "__hash", "left_semi").select(*[col(c) for c in df.columns])
    return single.unionByName(drop_duplicates(several, key))


def split_by_key(df: DataFrame, key: str, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose ``key`` is in ``listed``, all other rows) of a wide table that is cheap to read again.

    ``listed`` is a stored table with the column ``key``, and may be of any size. A bitmap of its hashes,
    32 MB at most, goes to every task. Only rows whose bit is set are shuffled and compared by key.
    """
    def with_bit(rows: DataFrame) -> DataFrame:
        bit = F.pmod(F.xxhash64(col(key)), F.lit(KEY_BITS))
        return rows.withColumns({"__bucket": F.bitmap_bucket_number(bit), "__bit": F.bitmap_bit_position(bit)})

    bitmap = with_bit(listed.select(col(key))).groupBy("__bucket").agg(F.bitmap_construct_agg("__bit").alias("__bitmap"))
    byte = F.substring("__bitmap", (F.floor(F.col("__bit") / 8) + 1).cast("int"), F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (F.col("__bit") % 8).cast("int")) == 1
    marked = with_bit(df).join(F.broadcast(bitmap), "__bucket", "left").withColumn("__set", F.coalesce(is_set, F.lit(False)))
    columns = [col(c) for c in df.columns]
    maybe, never = marked.where("__set").select(*columns), marked.where("NOT __set").select(*columns)
    return (maybe.join(listed.select(col(key)), key, "left_semi").select(*columns),
            never.unionByName(maybe.join(listed.select(col(key)), key, "left_anti").select(*columns)))


def repeated_rows(df: DataFrame, key: str) -> DataFrame:
    """The keys of rows that equal a row with a smaller key in every other column.

    Nulls equal nulls and NaN equals NaN. Only hashes of the rows are shuffled at first;
    whole rows are shuffled and compared where a hash occurs more than once.
    """
    ensure_checkpoint_dir(df.sparkSession)
    others = [col(c) for c in df.columns if c != key]
    rows = df.select(col(key), F.xxhash64(*others).alias("__hash"), F.struct(*others).alias("__row"))
    often = rows.groupBy("__hash").count().where("count > 1").select("__hash").checkpoint()
    suspects, _ = split_by_key(rows, "__hash", often)
    firsts = suspects.groupBy("__hash", "__row").agg(F.min(col(key)).alias("__first"))
    return suspects.join(firsts, ["__hash", "__row"]).where(col(key) > F.col("__first")).select(col(key))


def duplicate_keys(df: DataFrame, key: str, row_id: str, keep: str = "all") -> DataFrame:
    """Rows whose ``key`` occurs more than once, with copies and the smallest ``row_id``.

    ``keep='all'`` lists every such row; ``keep='last'`` leaves out the row with the
    largest ``row_id`` of each key (all but the last). Counting is a map-side-combined
    aggregate joined back on the key, so a key held by a large share of rows does
    not land in one task's buffer.
    """
    counts = (df.groupBy(col(key)).agg(F.count(F.lit(1)).alias("copies"), F.min(col(row_id)).alias("first_id"),
                                       F.max(col(row_id)).alias("__last_id"))
              .where(F.col("copies") > 1))
    out = df.select(col(row_id), col(key)).join(counts, key, "inner")
    if keep == "last":
        out = out.where(col(row_id) != F.col("__last_id"))
    elif keep != "all":
        raise ValueError(f"unknown keep mode {keep!r}")
    return out.select(row_id, key, "copies", "first_id")
