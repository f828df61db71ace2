"""Exact quantiles and box statistics of groups too large to be ranked whole."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.operators import quantiles, stats

PROBS = [0.0, 0.25, 0.26, 0.5, 0.9, 1.0]


@pytest.mark.parametrize("values", [
    np.random.default_rng(1).normal(size=6000),
    np.random.default_rng(2).integers(0, 5, 6000).astype(float),
    np.exp(np.random.default_rng(3).normal(0, 20, 6001)),
    np.r_[np.full(4000, 7.0), np.random.default_rng(4).normal(size=2000), np.inf],
], ids=["normal", "ties", "wide", "hot_value"])
def test_quantiles_from_brackets(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(5)
    got = quantiles.exact_quantiles(df, ["x"], PROBS, names=list("abcdef"), accuracy=100).first()
    ordered, n = np.sort(values), len(values)
    for name, p in zip("abcdef", PROBS):
        at = p * (n - 1)
        low, high = ordered[int(np.floor(at))], ordered[int(np.ceil(at))]
        want = low if low == high else low + (at - np.floor(at)) * (high - low)
        # The largest value may be infinite, and infinity less itself is not a number.
        assert got[name] == pytest.approx(want) or np.isinf(want)
    assert got["n"] == n


def test_quantiles_of_a_group_with_most_rows(spark):
    rng = np.random.default_rng(5)
    rows = [("hot", float(v)) for v in rng.normal(size=5000)] + [("cold", 1.0), ("cold", 2.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r for r in quantiles.exact_quantiles(df, ["x"], [0.5], by=["g"], names=["m"], accuracy=100).collect()}
    assert got["cold"]["m"] == 1.5
    assert got["hot"]["m"] == pytest.approx(np.median([v for g, v in rows if g == "hot"]))


def test_box_stats_spread_large_groups(spark):
    df = spark.range(25_000).select(F.lit("a").alias("g"), F.col("id").cast("double").alias("x"))
    df = df.union(spark.createDataFrame([("a", 1e6), ("b", 3.0), (None, 1.0)], "g string, x double"))
    box = stats.box_stats(df, "x", ["g"])
    a, b = box.orderBy("g").collect()
    assert (a["n"], a["median"], a["whisker_low"], a["whisker_high"], a["outliers"]) == (25_001, 12_500.0, 0.0, 24_999.0, 1)
    assert (b["n"], b["q1"], b["q3"], b["outliers"]) == (1, 3.0, 3.0, 0)
    assert "__salt" in box._jdf.queryExecution().optimizedPlan().toString()


def test_the_step_for_each_value_is_short_enough_to_be_compiled(spark, capsys):
    names = [f"c{i}" for i in range(46)]
    df = spark.range(50).select(*[F.when(F.col("id") != i, F.col("id").cast("double")).alias(c) for i, c in enumerate(names)])
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else there is no code before the query runs
    try:
        summary = quantiles.summarize_long(quantiles.long_values(df, names), probs=[0.25, 0.5, 0.75], bins=10, with_stats=True)
        summary.release()
        summary.cached.select("*").explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000  # the most bytes of a method that Java compiles
