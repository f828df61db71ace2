"""Shards of near-equal size from sampled splitters, with Spark SQL functions only.

Records are put in the order of a hash key whose high bits come from their group
and whose low bits come from the record itself, so that copies stand together
and yet a group of any size can be divided. A sample in which large records are
likelier gives splitters that cut this order into many small ranges of about
equal weight; ranges that turn out overfull are sampled again and divided. Each
range is then summed up on its own, and the order is cut into shards by size.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import ensure_checkpoint_dir

GROUP_BITS = 40
OWN = (1 << 64 - GROUP_BITS) - 1
SAMPLES_PER_RANGE = 32


def _longs(values: list[int]) -> Column:
    """An array constant, held as one string so that plans stay small."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _below(splitters: list[int]) -> Column:
    """How many splitters are at or below ``__key``: whole blocks of them first, then within one block."""
    if not splitters:
        return F.lit(0)
    width = max(1, int(len(splitters) ** 0.5))
    blocks = [splitters[i:i + width] for i in range(0, len(splitters), width)]

    def count(of: Column) -> Column:
        return F.size(F.filter(of, lambda s: s <= F.col("__key")))

    block = F.greatest(count(_longs([b[0] for b in blocks])), F.lit(1))
    texts = F.split(F.lit(";".join(",".join(map(str, b)) for b in blocks)), ";")
    return (block - 1) * width + count(F.split(F.element_at(texts, block), ",").cast("array<bigint>"))


def _sample(keyed: DataFrame, weight: Column, each: float, seed: int) -> list[tuple[int, float]]:
    """(key, weight it stands for in samples) of records drawn with a chance of weight / each."""
    share = weight / F.lit(each)
    draw = F.shiftrightunsigned(F.xxhash64("__key", "__row", F.lit(seed)), 11) / F.lit(float(1 << 53))
    rows = keyed.where(draw < share).select("__key", F.greatest(share, F.lit(1.0)).alias("w")).collect()
    return sorted((r["__key"], r["w"]) for r in rows)


def _splitters(sample: list[tuple[int, float]]) -> set[int]:
    """Keys at equal steps of the sample's weight. A group is cut only where it holds several of them."""
    ends = list(accumulate(w for _, w in sample))
    steps = int(ends[-1] // SAMPLES_PER_RANGE) if ends else 0
    picked = sorted({sample[min(bisect_right(ends, k * SAMPLES_PER_RANGE), len(sample) - 1)][0]
                     for k in range(1, steps + 1)})
    groups = [k & ~OWN for k in picked]
    return {k if groups.count(g) > 1 and i and groups[i - 1] == g else g
            for i, (k, g) in enumerate(zip(picked, groups))}


def shard_by_size(records: DataFrame, shards: int, size: Column, group: Column, id: Column,
                  ranges_per_shard: int = 64, seed: int = 7) -> DataFrame:
    """Adds ``size``, ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard) to all records.

    Shards differ in size by about the share of one range, or by one record if that
    is larger. Records of an equal ``group`` share a shard unless the group is
    larger than a range. The driver sees a sample of fixed expected size and one
    row per range. Null groups are a group, repeated records are placed one by one,
    and an empty table gives an empty one. ``size`` must be positive. Columns named
    ``size``, ``shard`` or ``slot`` are replaced.
    """
    ensure_checkpoint_dir(records.sparkSession)
    keyed = (records.withColumns({"__size": size.cast("bigint"), "__row": F.monotonically_increasing_id()})
             .withColumn("__key", F.xxhash64(group).bitwiseAND(~OWN)
                         .bitwiseOR(F.xxhash64(id, "__row").bitwiseAND(OWN))).checkpoint())
    total = keyed.agg(F.count("*").alias("n"), F.sum("__size").alias("size")).first()
    n, total_size = total["n"], total["size"] or 1
    # Half the weight is size and half is count, so no range has too many small records.
    weight = F.col("__size") + F.lit(total_size / max(n, 1))
    target = 2 * total_size / (shards * ranges_per_shard)
    splitters = sorted(_splitters(_sample(keyed, weight, target / SAMPLES_PER_RANGE, seed)))
    while True:
        ranged = keyed.withColumn("__range", _below(splitters))
        ranges = {r["__range"]: r for r in ranged.groupBy("__range").agg(
            F.sum("__size").alias("size"), F.count("*").alias("n"), F.sum(weight).alias("weight"),
            F.max(weight).alias("largest"), F.countDistinct("__key").alias("keys")).collect()}
        overfull = [k for k, r in ranges.items() if r["weight"] > 2 * target + r["largest"] and r["keys"] > 1]
        seed += 1
        more = set(_splitters(_sample(ranged.where(F.col("__range").isin(overfull)), weight,
                                      target / SAMPLES_PER_RANGE / 2, seed))) if overfull else set()
        if not more - set(splitters):
            break
        splitters = sorted(more | set(splitters))

    order = range(len(splitters) + 1)
    sizes = list(accumulate((ranges[k]["size"] if k in ranges else 0 for k in order), initial=0))
    counts = list(accumulate((ranges[k]["n"] if k in ranges else 0 for k in order), initial=0))

    def of_range(values: list[int]) -> Column:
        return F.element_at(_longs(values), F.col("__range") + 1)

    in_range = Window.partitionBy("__range").orderBy("__group", "__key", "__row")
    placed = (ranged.withColumn("__group", F.col("__key").bitwiseAND(~OWN))
              .withColumns({"__before": F.sum("__size").over(in_range) - F.col("__size"),
                            "__at": F.row_number().over(in_range) - 1})
              .withColumn("__start", F.min("__before").over(Window.partitionBy("__range", "__group")))
              .withColumn("shard", F.floor((of_range(sizes) + F.col("__start")) * shards / F.lit(total_size)).cast("int")))
    held = {r["shard"]: r["n"] for r in placed.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    firsts = list(accumulate((held.get(k, 0) for k in range(shards)), initial=0))
    first = F.element_at(_longs(firsts), F.col("shard") + 1)
    return (placed.withColumns({"slot": (of_range(counts) + F.col("__at") - first).cast("bigint"),
                                "size": F.col("__size")})
            .drop("__size", "__row", "__key", "__range", "__group", "__before", "__at", "__start"))
