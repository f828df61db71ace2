"""Repeatable sampling, exact three-way splits, first rows and global positions.

Randomness comes from a seeded hash of each row's key (see
``functions.hashing``), so results never depend on partitioning or row order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.hashing import hash_bucket, seeded_hash
from tablewright.functions.missing import col
from tablewright.session import ensure_checkpoint_dir

SPLIT_NAMES = ("train", "validate", "test")


def head(df: DataFrame, n: int, key: str) -> DataFrame:
    """The n rows with the smallest key (a distributed top-k, no full sort)."""
    return df.orderBy(col(key).asc()).limit(n)


def seeded_sample(df: DataFrame, n: int, key: str, seed: int) -> DataFrame:
    """min(n, rows) distinct rows, each equally likely, the same for the same seed.

    The rows with the n smallest (hash, key) pairs: Spark plans this as a
    per-partition top-k merged once, so no partition is sorted whole.
    """
    h = seeded_hash(col(key), seed)
    return df.withColumn("__h", h).orderBy("__h", col(key), F.xxhash64(*[col(c) for c in df.columns])).limit(n).drop("__h")


def split_sizes(n: int, test_share: float = 0.2, validate_share: float = 0.3) -> tuple[int, int, int]:
    """(train, validate, test): test = ceil(test_share * n), validate = ceil(validate_share * (n - test))."""
    test = math.ceil(test_share * n)
    validate = math.ceil(validate_share * (n - test))
    return n - test - validate, validate, test


def three_way_split(df: DataFrame, key: str, seed: int, test_share: float = 0.2,
                    validate_share: float = 0.3, name: str = "split", bucket_bits: int = 16) -> DataFrame:
    """Add ``name`` = 'train' / 'validate' / 'test' with exact sizes (see ``split_sizes``).

    Rows are ordered by (seeded hash, key) and the first ``test`` go to test, the
    next ``validate`` to validate. Instead of one global sort, one pass counts
    rows per bucket of the hash's leading ``bucket_bits`` bits (at most 2^bits
    small rows reach the driver); whole buckets take their label from the running
    counts, and only the at most two buckets that straddle a boundary are ranked,
    each in its own task. Rows that share a key are ordered by a hash of all their columns.
    """
    h = seeded_hash(col(key), seed)
    hashed = df.withColumn("__h", h).withColumn("__b", hash_bucket(F.col("__h"), bucket_bits))
    counts = sorted((r["__b"], r["count"]) for r in hashed.groupBy("__b").count().collect())
    n = sum(c for _, c in counts)
    _, n_val, n_test = split_sizes(n, test_share, validate_share)

    cut1, cut2 = n_test, n_test + n_val
    start = 0
    starts, boundary = {}, []
    last_test, last_val = -1, -1
    for b, c in counts:
        end = start + c
        starts[b] = start
        if (start < cut1 < end) or (start < cut2 < end):
            boundary.append(b)
        elif end <= cut1:
            last_test = b
        elif end <= cut2:
            last_val = b
        start = end

    def label_for_rank(rank: Column) -> Column:
        return (F.when(rank < F.lit(cut1), F.lit("test"))
                .when(rank < F.lit(cut2), F.lit("validate")).otherwise(F.lit("train")))

    whole = hashed.where(~F.col("__b").isin(boundary)) if boundary else hashed
    whole_label = (F.when(F.col("__b") <= F.lit(last_test), F.lit("test"))
                   .when(F.col("__b") <= F.lit(max(last_val, last_test)), F.lit("validate"))
                   .otherwise(F.lit("train")))
    parts = [whole.withColumn(name, whole_label)]
    if boundary:
        start_map = F.create_map(*[x for b in boundary for x in (F.lit(b), F.lit(starts[b]))])
        w = Window.partitionBy("__b").orderBy("__h", col(key), F.xxhash64(*[col(c) for c in df.columns]))
        edge = hashed.where(F.col("__b").isin(boundary))
        rank = F.element_at(start_map, F.col("__b")) + F.row_number().over(w) - 1
        parts.append(edge.withColumn(name, label_for_rank(rank)))
    out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return out.drop("__h", "__b")


def add_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add consecutive positions 1..n in the given total order, without a single-partition window.

    The table is range-partitioned and sorted by Spark (``orderBy``), then
    checkpointed to the shared checkpoint folder so partitions and their row
    order are fixed; each row's position is its partition's offset (from per-
    partition counts, one number per partition) plus its index in the partition.
    The order must be total (end it with a unique key) for positions to repeat
    across runs.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    fixed = df.orderBy(*order).checkpoint(eager=True)
    indexed = (fixed.withColumn("__pid", F.spark_partition_id())
               .withColumn("__mono", F.monotonically_increasing_id()))
    counts = sorted((r["__pid"], r["count"]) for r in indexed.groupBy("__pid").count().collect())
    offsets, run = [], 0
    for pid, c in counts:
        offsets += [run] * (pid + 1 - len(offsets))  # partitions without rows take no place
        run += c
    if not offsets:
        return fixed.withColumn(name, F.lit(None).cast("bigint"))
    offset = F.element_at(F.lit(offsets).cast("array<bigint>"), F.col("__pid") + 1)
    local = F.col("__mono") - F.shiftleft(F.col("__pid").cast("bigint"), 33)
    return indexed.withColumn(name, (offset + local + 1).cast("bigint")).drop("__pid", "__mono")
