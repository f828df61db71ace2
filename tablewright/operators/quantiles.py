"""Exact and approximate quantiles that scale with the data.

``exact_quantiles`` returns the linearly interpolated quantile at position
``p * (n - 1)`` of the sorted present values, as pandas and DuckDB's
``quantile_cont`` do, without holding a column's values in one buffer:

1. One aggregate per (group, column) gives ``n`` and a KLL sketch, whose values at
   ``p -/+ 3 / accuracy`` are a bracket that contains the two order statistics
   around ``p * (n - 1)``; the sketch is so large that this is three times its
   error at 99% confidence. Groups of at most ``2 * accuracy`` values use the whole
   range, so small inputs never depend on the sketch. Its values vary from run to
   run, so this small result is fixed before the next step reads it.
2. One more pass joins each value with its column's brackets (a broadcast
   table) and aggregates with map-side combining: values inside any bracket
   are counted per distinct value, all others only add to per-target counts of
   values below the bracket. Rows are never copied per target.
3. Brackets are cut into slices of equal width. Counts per slice tell which ones
   hold the order statistics around each target, and only the values of those
   slices are ranked, each slice on its own; the two values are interpolated.

Every step is a distributed aggregate; nothing the size of the data reaches the
driver. ``approx_quantiles`` is the one-pass sketch alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.missing import clean_double, col
from tablewright.session import ensure_checkpoint_dir

DEFAULT_ACCURACY = 10_000
SLICES = 256
SALTS = 32


def join_per_group(rows: DataFrame, per_group: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join of rows with a table of one row per group, where a group may hold most of the rows.

    Rows are spread over copies of their group's row by a hash of all their columns, which a
    repeated task gives again; only equal rows stay together.
    """
    salted = per_group.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    spread = rows.withColumn("__salt", F.pmod(F.xxhash64(*[col(c) for c in rows.columns]), F.lit(SALTS)).cast("int"))
    return spread.join(salted, [*keys, "__salt"]).drop("__salt")


def long_values(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """(by..., column, value) for every present value of the named columns, as doubles."""
    values = F.posexplode(F.array(*[clean_double(df, c) for c in columns])).alias("__at", "value")
    name = F.element_at(F.array(*[F.lit(c) for c in columns]), F.col("__at") + 1)
    long = df.select(*[col(b) for b in by], values).where(F.col("value").isNotNull())
    return long.select(*[col(b) for b in by], name.alias("column"), "value")


def _names(probs: Sequence[float], names: Sequence[str] | None) -> list[str]:
    if names is not None:
        return list(names)
    return [f"q{int(round(p * 100)):02d}" for p in probs]


def _brackets(probs: Sequence[float], accuracy: int) -> tuple[list[float], list[float]]:
    margin = 3.0 / accuracy
    return [max(0.0, p - margin) for p in probs], [min(1.0, p + margin) for p in probs]


def _sketch_size(accuracy: int) -> int:
    """The size at which a KLL sketch is off by at most 1 / accuracy of all ranks, with 99% confidence."""
    return int(min(65535, max(8, (2.296 * accuracy) ** (1 / 0.9723))))


def exact_quantiles_long(long: DataFrame, probs: Sequence[float], by: Sequence[str] = (),
                         names: Sequence[str] | None = None,
                         accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Exact quantiles of a long table (by..., column, value) with present values only.

    Returns (by..., column, n, <one column per probability>).
    """
    return summarize_long(long, by, probs, names, accuracy=accuracy).quantiles


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                    by: Sequence[str] = (), names: Sequence[str] | None = None,
                    accuracy: int = DEFAULT_ACCURACY, keep_empty: bool = True) -> DataFrame:
    """Exact interpolated quantiles per column (and per group of ``by``).

    Returns (by..., column, n, <one column per probability>). Null and NaN are
    left out. Without ``by`` and with ``keep_empty``, a column with no present
    value still gives a row with n 0 and null quantiles.
    """
    summary = summarize_long(long_values(df, columns, by), by, probs, names, accuracy=accuracy)
    result = summary.quantiles if by else summary.settled().quantiles
    if by or not keep_empty:
        return result
    spark = df.sparkSession
    base = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column string, __pos int")
    out_names = _names(probs, names)
    return (base.join(result, "column", "left")
            .select("column", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), *out_names, "__pos")
            .orderBy("__pos").drop("__pos"))


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     names: Sequence[str] | None = None, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One-pass approximate quantiles: each is a stored value whose rank is within
    ``n / accuracy`` of ``p * n``. Returns (column, n, <one column per probability>)."""
    out_names = _names(probs, names)
    aggs = []
    for c in columns:
        v = clean_double(df, c)
        aggs += [F.count(v).alias(f"{c}__n"), F.percentile_approx(v, list(probs), accuracy).alias(f"{c}__q")]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"`{c}__n`").alias("n"),
                     *[F.col(f"`{c}__q`")[i].alias(name) for i, name in enumerate(out_names)])
            for c in columns]
    return one.select(F.inline(F.array(*rows)))


@dataclass
class Summary:
    """Lazy results of ``summarize_long``: per (group, column) moments, quantiles and bin counts."""
    stats: DataFrame
    quantiles: DataFrame | None
    bins: DataFrame | None
    cached: DataFrame | None = None

    def release(self) -> None:
        """Frees the cache, once the results have been stored; results read later are computed anew."""
        if self.cached is not None:
            self.cached.unpersist()

    def settled(self) -> Summary:
        """The results for a table without groups, a few rows for each column, held by the driver; frees the cache."""
        held = [None if part is None else part.sparkSession.createDataFrame(part.toArrow(), part.schema)
                for part in (self.stats, self.quantiles, self.bins)]
        self.release()
        return Summary(*held)


def _bin_edges_cols(bins: int, closed: str):
    lo0, hi0 = F.col("__min"), F.col("__max")
    if closed == "right":
        d = F.when(lo0 == hi0, F.when(lo0 == 0, F.lit(0.001)).otherwise(F.lit(0.001) * F.abs(lo0))).otherwise(F.lit(0.0))
    else:
        d = F.when(lo0 == hi0, F.lit(0.5)).otherwise(F.lit(0.0))
    return (lo0 - d).alias("__a"), (hi0 + d).alias("__bb")


def _edge(i):
    return F.col("__a") + F.lit(i) * ((F.col("__bb") - F.col("__a")) / F.col("__nb"))


def _slice(k: int):
    """A number that never falls as ``__cv`` rises and takes SLICES steps within each bracket; -1 outside of all."""
    steps = F.lit(0)
    for i in range(k):
        low, width = F.col(f"__lo{i}"), F.col(f"__hi{i}") - F.col(f"__lo{i}")
        share = F.when(width < float("inf"), F.try_divide(F.col("__cv") - low, width))
        steps = steps + F.floor(SLICES * F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(share, F.lit(0.0)))))
    return F.when(F.col("__cv").isNull(), F.lit(-1)).otherwise(steps)


def summarize_long(long: DataFrame, by: Sequence[str] = (), probs: Sequence[float] = (),
                   names: Sequence[str] | None = None, bins: int | None = None, closed: str = "right",
                   accuracy: int = DEFAULT_ACCURACY, with_stats: bool = False, recorded: bool = False) -> Summary:
    """Moments, exact quantiles and equal-width bin counts of a long table in two passes.

    Pass 1 aggregates count, mean, sample std, min, max and (with ``probs``) the
    quantile brackets per (group, column). Pass 2 joins the values with that
    small table and, in one aggregation, counts each value's bin and the
    in-bracket values, which are then ranked where a quantile lies.
    Bins are right-closed (minimum in bin 1, constant columns widened by 0.1%)
    or left-closed (last bin closed, constants widened by 0.5), with edges
    ``a + i * ((b - a) / bins)``; empty bins are included. With ``recorded``, a quantile
    between two values is the lower one, so it always occurs in the data.

    With ``probs``, pass 1 runs when this is called. Its result is one row per column,
    held by the driver, or one per group and column, stored in the checkpoint folder.
    The counts of pass 2, one row per bin and in-bracket value, are read more than once
    and computed once into the cache.
    """
    probs = [float(p) for p in probs]
    k = len(probs)
    keys = [*by, "column"]
    kcols = [col(x) for x in keys]
    aggs = [F.count("*").alias("__n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
            F.min("value").alias("__min"), F.max("value").alias("__max")]
    if k:
        lows, highs = _brackets(probs, accuracy)
        aggs.append(F.kll_sketch_agg_double("value", _sketch_size(accuracy)).alias("__sketch"))
    first = long.groupBy(*kcols).agg(*aggs)
    if k:
        first = first.withColumn("__b", F.kll_sketch_get_quantile_double("__sketch", F.array(*map(F.lit, lows + highs)))).drop("__sketch")
    if k or (with_stats and bins):
        if by:
            ensure_checkpoint_dir(long.sparkSession)
            first = first.checkpoint()
        else:
            first = long.sparkSession.createDataFrame(first.collect(), first.schema)
    stats = first.select(*kcols, F.col("__n").alias("n"), "mean", "std", F.col("__min").alias("min"),
                         F.col("__max").alias("max"))
    if not k and not bins:
        return Summary(stats, None, None)

    carried = ["__n"]
    cols = [*kcols, "__n", "__min", "__max"]
    if k:
        whole = F.col("__n") <= 2 * accuracy
        inf = F.lit(float("inf"))
        cols += [F.when(whole, -inf).otherwise(F.col("__b")[i]).alias(f"__lo{i}") for i in range(k)]
        cols += [F.when(whole, inf).otherwise(F.col("__b")[k + i]).alias(f"__hi{i}") for i in range(k)]
        carried += [f"__lo{i}" for i in range(k)] + [f"__hi{i}" for i in range(k)]
    if bins:
        cols += [*_bin_edges_cols(bins, closed), F.lit(bins).cast("double").alias("__nb")]
        carried += ["__a", "__bb", "__nb"]
    bounds = first.select(*cols)
    # Java does not compile long generated methods but interprets them, many times slower.
    # What is worked out for each value is therefore short; the rest follows from the counts.
    v, marks = F.col("value"), {}
    if k:
        inside = [(v >= F.col(f"__lo{i}")) & (v <= F.col(f"__hi{i}")) for i in range(k)]
        below = [F.when(v < F.col(f"__lo{i}"), 1 << i).otherwise(0) for i in range(k)]
        marks["__cv"] = F.when(reduce(Column.__or__, inside), v)
        marks["__below"] = reduce(Column.bitwiseOR, below)
    if bins:
        first_bin = F
        for i in range(1, bins):
            edge = F.col(f"__e{i}")
            first_bin = first_bin.when(v <= edge if closed == "right" else v < edge, i)
        marks["__bin"] = first_bin.otherwise(bins) if bins > 1 else F.lit(1)
    edged = bounds.withColumns({f"__e{i}": _edge(i) for i in range(1, bins or 1)})
    if by:
        # The bracket and edge columns depend only on the group key; carrying them through
        # the grouping spares a second join with the bounds, which may be many.
        marked = join_per_group(long, edged, keys).select(*kcols, *carried, *[m.alias(n) for n, m in marks.items()])
        counted = marked.groupBy(*kcols, *carried, *marks).agg(F.count("*").alias("__c"))
    else:
        marked = long.join(F.broadcast(edged), keys).select(*kcols, *[m.alias(n) for n, m in marks.items()])
        counted = marked.groupBy(*kcols, *marks).agg(F.count("*").alias("__c"))
        counted = counted.join(F.broadcast(bounds.select(*kcols, *carried)), keys)
    if k:
        counted = counted.withColumns({f"__below{i}": F.when(F.getbit("__below", F.lit(i)) == 1, F.col("__c")).otherwise(0)
                                       for i in range(k)}).drop("__below")
    if k:
        # Read for slices, for values and for bins, but only made once.
        counted = counted.persist(StorageLevel.MEMORY_AND_DISK)
    if k and bins:
        counted.count()

    bins_df = None
    if bins:
        per_bin = counted.groupBy(*kcols, "__a", "__bb", "__nb", "__bin").agg(F.sum("__c").alias("__cnt"))
        seq = F.sequence(F.lit(1), F.lit(bins))
        # One row per bin 1..bins: each observed bin's count, zero for the others.
        grid = per_bin.groupBy(*kcols, "__a", "__bb", "__nb").agg(
            F.map_from_entries(F.collect_list(F.struct("__bin", "__cnt"))).alias("__m"))
        bins_df = grid.select(*kcols, "__a", "__bb", "__nb", "__m", F.explode(seq).alias("bin")).select(
            *kcols, F.col("bin").cast("int").alias("bin"),
            (F.col("__a") + (F.col("bin") - 1).cast("double") * ((F.col("__bb") - F.col("__a")) / F.col("__nb"))).alias("lo"),
            (F.col("__a") + F.col("bin").cast("double") * ((F.col("__bb") - F.col("__a")) / F.col("__nb"))).alias("hi"),
            F.coalesce(F.element_at("__m", F.col("bin")), F.lit(0)).cast("bigint").alias("count"))

    quant_df = None
    if k:
        out_names = _names(probs, names)
        rank_keys = ["__n", *[f"__lo{i}" for i in range(k)], *[f"__hi{i}" for i in range(k)]]
        rows = counted.groupBy(*kcols, *rank_keys, "__cv").agg(F.sum("__c").alias("__c"),
                                           *[F.sum(f"__below{i}").alias(f"__below{i}") for i in range(k)])
        rows = rows.withColumn("__slice", _slice(k))
        per_key = Window.partitionBy(*kcols)
        earlier = per_key.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
        slices = rows.groupBy(*kcols, "__n", "__slice").agg(
            F.sum(F.when(F.col("__cv").isNotNull(), F.col("__c")).otherwise(0)).alias("__held"), *[F.sum(f"__below{i}").alias(f"__below{i}") for i in range(k)])
        slices = slices.select(
            *kcols, "__n", "__slice", "__held",
            F.coalesce(F.sum("__held").over(earlier), F.lit(0)).alias("__earlier"),
            *[F.coalesce(F.sum(F.when(F.col("__slice") < 0, F.col(f"__below{i}"))).over(per_key), F.lit(0))
              .alias(f"__out{i}") for i in range(k)])
        needed = F.lit(False)
        for i, p in enumerate(probs):
            pos, first = F.lit(p) * (F.col("__n") - 1).cast("double"), F.col(f"__out{i}") + F.col("__earlier")
            needed = needed | ((first <= F.ceil(pos)) & (F.floor(pos) < first + F.col("__held")))
        slices = slices.where((F.col("__held") > 0) & needed).drop("__n", "__held")
        before = Window.partitionBy(*kcols, "__slice").orderBy("__cv").rowsBetween(Window.unboundedPreceding, -1)
        cands = rows.join(slices, [*keys, "__slice"]).withColumn(
            "__before", F.col("__earlier") + F.coalesce(F.sum("__c").over(before), F.lit(0)))
        targets = []
        for i, p in enumerate(probs):
            pos = F.lit(p) * (F.col("__n") - 1).cast("double")
            start = F.col(f"__out{i}") + F.col("__before")
            targets.append(F.struct(
                F.lit(i).alias("__t"),
                ((F.col(f"__below{i}") == 0) & (F.col("__cv") <= F.col(f"__hi{i}"))).alias("__in"),
                start.alias("__start"), (start + F.col("__c")).alias("__end"),
                F.floor(pos).cast("bigint").alias("__jf"), F.ceil(pos).cast("bigint").alias("__jc"),
                (pos - F.floor(pos)).alias("__frac")))
        per_target = cands.select(*kcols, "__n", "__cv", F.inline(F.array(*targets))).where("__in")

        def holds(j: str):
            return (F.col("__start") <= F.col(j)) & (F.col(j) < F.col("__end"))

        picked = per_target.groupBy(*kcols, "__t", "__n").agg(
            F.max(F.when(holds("__jf"), F.col("__cv"))).alias("__vf"),
            F.max(F.when(holds("__jc"), F.col("__cv"))).alias("__vc"),
            F.max("__frac").alias("__frac"))
        between = F.lit(0.0) if recorded else F.col("__frac") * (F.col("__vc") - F.col("__vf"))
        picked = picked.withColumn("__q", F.col("__vf") + between)
        quant_df = picked.groupBy(*kcols).agg(
            F.max("__n").alias("n"),
            *[F.max(F.when(F.col("__t") == i, F.col("__q"))).alias(name) for i, name in enumerate(out_names)])
        missed = F.raise_error(F.lit("a quantile lies outside its bracket; use a higher accuracy")).cast("double")
        quant_df = quant_df.select(*kcols, "n", *[F.coalesce(col(name), missed).alias(name) for name in out_names])
    return Summary(stats, quant_df, bins_df, counted if k else None)
