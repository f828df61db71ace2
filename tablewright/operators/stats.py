"""Correlation, hypothesis tests and grouped summaries.

Moments come from Spark's aggregates (``regr_*``, ``var_pop``, ``stddev_samp``),
which update co-moments incrementally and so avoid the cancellation of raw
power sums. Only the aggregated rows, one per group and test, reach the
p-value UDFs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.arithmetic import clamp
from tablewright.functions.distributions import f_upper_p, t_two_sided_p
from tablewright.functions.missing import clean_double, col
from tablewright.operators.quantiles import exact_quantiles, join_per_group


def corr_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(x, y, n, r) for every ordered pair, diagonal included, on pairwise-complete rows.

    Each row is dealt into its unordered pairs, whose n, Sxy, Sxx and Syy are summed
    up before the shuffle; r is null when n < 2 or a variance is 0 (never an error
    under ANSI mode) and is clamped to [-1, 1] against rounding.
    """
    cols = list(columns)
    vals = [clean_double(df, c) for c in cols]
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    dealt = df.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("pair"), vals[i].alias("x"), vals[j].alias("y")) for k, (i, j) in enumerate(pairs)])))
    sums = dealt.groupBy("pair").agg(F.regr_count("y", "x").alias("n"), F.regr_sxy("y", "x").alias("sxy"),
                                     F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"))
    # One row even for an empty table, so every pair is returned.
    by_pair = sums.agg(F.map_from_entries(F.collect_list(
        F.struct("pair", F.struct("n", "sxy", "sxx", "syy")))).alias("sums"))
    ordered = [F.struct(F.lit(cols[a]).alias("x"), F.lit(cols[b]).alias("y"), F.lit(k).alias("pair"))
               for k, (i, j) in enumerate(pairs) for a, b in dict.fromkeys([(i, j), (j, i)])]
    held = by_pair.select("sums", F.inline(F.array(*ordered))).select("x", "y", F.col("sums")[F.col("pair")].alias("s"))
    n = F.coalesce("s.n", F.lit(0)).cast("bigint")
    r = F.try_divide(F.col("s.sxy"), F.sqrt(F.col("s.sxx") * F.col("s.syy")))
    r = F.when((n >= 2) & (F.col("s.sxx") > 0) & (F.col("s.syy") > 0), clamp(r, -1.0, 1.0))
    return held.select("x", "y", n.alias("n"), r.alias("r"))


def pearson_by_group(df: DataFrame, x: str, y: str, group: str, alpha: float = 0.05) -> DataFrame:
    """Per non-null group: n, Pearson r, t = r * sqrt(v / (1 - r^2)) with v = n - 2,
    the two-sided p and reject = p <= alpha.

    r is null when n < 2 or a variance is 0; t, p and reject are null when r is
    null or n < 3; |r| = 1 gives p = 0 and a null t.
    """
    xv, yv = clean_double(df, x), clean_double(df, y)
    both = df.where(col(group).isNotNull() & xv.isNotNull() & yv.isNotNull())
    agg = both.groupBy(col(group)).agg(
        F.count(F.lit(1)).alias("n"), F.regr_sxy(yv, xv).alias("sxy"),
        F.regr_sxx(yv, xv).alias("sxx"), F.regr_syy(yv, xv).alias("syy"))
    r = F.when((F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
               clamp(F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))), -1.0, 1.0))
    out = agg.withColumn("r", r).withColumn("__v", (F.col("n") - 2).cast("double"))
    defined = F.col("r").isNotNull() & (F.col("n") >= 3)
    perfect = F.abs(F.col("r")) == 1.0
    t = F.when(defined & ~perfect, F.col("r") * F.sqrt(F.col("__v") / (F.lit(1.0) - F.col("r") * F.col("r"))))
    out = out.withColumn("t", t)
    p = F.when(defined & perfect, F.lit(0.0)).when(defined, t_two_sided_p(F.col("t"), F.col("__v")))
    out = out.withColumn("p", p).withColumn("reject", F.when(F.col("p").isNotNull(), F.col("p") <= F.lit(alpha)))
    return out.select(col(group), F.col("n").cast("bigint").alias("n"), "r", "t", "p", "reject")


def anova_oneway(df: DataFrame, measures: Sequence[str], group: str, alpha: float = 0.05) -> DataFrame:
    """One-way ANOVA of each measure across the non-null groups.

    Returns (measure, groups, n, f, df_between, df_within, p, reject) with
    SSB = sum n_g (mean_g - mean)^2 and SSW = sum n_g var_pop_g. f, p and reject
    are null when k < 2, n <= k or SSW = 0.
    """
    parts = []
    for m in measures:
        v = clean_double(df, m)
        per = (df.where(col(group).isNotNull() & v.isNotNull())
               .groupBy(col(group)).agg(F.count(F.lit(1)).alias("ng"), F.avg(v).alias("mg"),
                                        F.var_pop(v).alias("vg")))
        parts.append(per.select(F.lit(m).alias("measure"), "ng", "mg", "vg"))
    per_all = parts[0]
    for p in parts[1:]:
        per_all = per_all.unionByName(p)
    tot = per_all.groupBy("measure").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("ng").alias("n"),
        (F.sum(F.col("ng") * F.col("mg")) / F.sum("ng")).alias("grand"))
    joined = per_all.join(tot, "measure")
    sums = joined.groupBy("measure", "groups", "n").agg(
        F.sum(F.col("ng") * (F.col("mg") - F.col("grand")) * (F.col("mg") - F.col("grand"))).alias("ssb"),
        F.sum(F.col("ng") * F.col("vg")).alias("ssw"))
    k, n = F.col("groups"), F.col("n")
    ok = (k >= 2) & (n > k) & (F.col("ssw") > 0)
    d1 = (k - 1).cast("int")
    d2 = (n - k).cast("bigint")
    f = F.when(ok, (F.col("ssb") / d1.cast("double")) / (F.col("ssw") / d2.cast("double")))
    out = sums.withColumn("f", f).withColumn("df_between", d1).withColumn("df_within", d2)
    out = out.withColumn("p", F.when(ok, f_upper_p(F.col("f"), F.col("df_between"), F.col("df_within"))))
    out = out.withColumn("reject", F.when(F.col("p").isNotNull(), F.col("p") <= F.lit(alpha)))
    measure_order = F.create_map(*[x for i, m in enumerate(measures) for x in (F.lit(m), F.lit(i))])
    return (out.select("measure", F.col("groups").cast("int").alias("groups"), F.col("n").cast("bigint").alias("n"),
                       "f", "df_between", "df_within", "p", "reject")
            .orderBy(F.element_at(measure_order, F.col("measure"))))


def one_sample_ttest_by_group(df: DataFrame, value: str, group: str, alpha: float = 0.05,
                              mean_name: str = "mean") -> DataFrame:
    """Per non-null group, test the group mean of ``value`` against the overall mean.

    Returns (group, n, <mean_name>, t, p, flag): t = (mean - overall) / (sd / sqrt(n)),
    v = n - 1, two-sided p; flag 'higher' / 'lower' when p <= alpha, else null.
    t, p and flag are null when n < 2 or sd = 0. The overall mean is a scalar
    subquery, computed once and shipped to every task as a value.
    """
    v = clean_double(df, value)
    overall = df.agg(F.avg(v)).scalar()
    per = (df.where(col(group).isNotNull() & v.isNotNull())
           .groupBy(col(group)).agg(F.count(F.lit(1)).alias("n"), F.avg(v).alias(mean_name),
                                    F.stddev_samp(v).alias("__sd")))
    per = per.withColumn("__overall", overall)
    ok = (F.col("n") >= 2) & (F.col("__sd") > 0)
    t = F.when(ok, (F.col(mean_name) - F.col("__overall")) / (F.col("__sd") / F.sqrt(F.col("n").cast("double"))))
    out = per.withColumn("t", t)
    out = out.withColumn("p", F.when(ok, t_two_sided_p(F.col("t"), (F.col("n") - 1).cast("double"))))
    flag = (F.when(F.col("p") <= F.lit(alpha), F.when(F.col(mean_name) > F.col("__overall"), F.lit("higher"))
                   .when(F.col(mean_name) < F.col("__overall"), F.lit("lower"))))
    out = out.withColumn("flag", flag)
    return out.select(col(group), F.col("n").cast("bigint").alias("n"), mean_name, "t", "p", "flag")


def group_means(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Mean of each value column per group of non-null keys (only observed groups; NaN excluded)."""
    keyed = df
    for g in keys:
        keyed = keyed.where(col(g).isNotNull())
    return keyed.groupBy(*[col(g) for g in keys]).agg(*[F.avg(clean_double(df, v)).alias(v) for v in values])


def group_mean_ci(df: DataFrame, value: str, groups: Sequence[str], mean_name: str = "mean",
                  z: float = 1.96, require_values: bool = True) -> DataFrame:
    """Per group of non-null keys: n, mean, mean -/+ z * sd / sqrt(n) (sd sample, null when
    n < 2) and the overall mean over all rows with the value present.

    ``require_values`` drops groups with no present value.
    """
    v = clean_double(df, value)
    keyed = df
    for g in groups:
        keyed = keyed.where(col(g).isNotNull())
    per = keyed.groupBy(*[col(g) for g in groups]).agg(
        F.count(v).alias("n"), F.avg(v).alias(mean_name), F.stddev_samp(v).alias("__sd"))
    if require_values:
        per = per.where(F.col("n") > 0)
    half = F.lit(z) * F.col("__sd") / F.sqrt(F.col("n").cast("double"))
    per = per.withColumn("overall_mean", df.agg(F.avg(v)).scalar())
    return per.select(*[col(g) for g in groups], F.col("n").cast("bigint").alias("n"), mean_name,
                      (F.col(mean_name) - half).alias("ci_low"), (F.col(mean_name) + half).alias("ci_high"),
                      "overall_mean")


def box_stats(df: DataFrame, value: str, groups: Sequence[str], k: float = 1.5) -> DataFrame:
    """Per group of non-null keys: n, q1, median, q3 (exact), whiskers at the most extreme
    values within k * IQR of the quartiles, and the count of values outside those fences."""
    keyed = df
    for g in groups:
        keyed = keyed.where(col(g).isNotNull())
    v = clean_double(keyed, value)
    vals = keyed.select(*[col(g) for g in groups], v.alias("__v")).where(F.col("__v").isNotNull())
    q = exact_quantiles(vals, ["__v"], [0.25, 0.5, 0.75], by=list(groups), names=["q1", "median", "q3"]).drop("column")
    joined = join_per_group(vals, q, groups)
    iqr = F.col("q3") - F.col("q1")
    lo, hi = F.col("q1") - F.lit(k) * iqr, F.col("q3") + F.lit(k) * iqr
    out = joined.groupBy(*[col(g) for g in groups], "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("__v") >= lo, F.col("__v"))).alias("whisker_low"),
        F.max(F.when(F.col("__v") <= hi, F.col("__v"))).alias("whisker_high"),
        F.count_if((F.col("__v") < lo) | (F.col("__v") > hi)).cast("bigint").alias("outliers"))
    return out.select(*[col(g) for g in groups], F.col("n").cast("bigint").alias("n"), "q1", "median", "q3",
                      "whisker_low", "whisker_high", "outliers")


def linear_trend(df: DataFrame, x: str, y: str, groups: Sequence[str]) -> DataFrame:
    """Least-squares line y = intercept + slope * x per group of non-null keys, on paired rows.

    slope and intercept are null when n < 2 or x has zero variance; r2 also when y does.
    """
    xv, yv = clean_double(df, x), clean_double(df, y)
    keyed = df.where(xv.isNotNull() & yv.isNotNull())
    for g in groups:
        keyed = keyed.where(col(g).isNotNull())
    agg = keyed.groupBy(*[col(g) for g in groups]).agg(
        F.count(F.lit(1)).alias("n"), F.regr_sxy(yv, xv).alias("sxy"), F.regr_sxx(yv, xv).alias("sxx"),
        F.regr_syy(yv, xv).alias("syy"), F.avg(xv).alias("mx"), F.avg(yv).alias("my"))
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    out = agg.withColumn("slope", slope).withColumn("intercept", F.when(ok, F.col("my") - F.col("slope") * F.col("mx")))
    r2 = F.when(ok & (F.col("syy") > 0), clamp(F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy")), 0.0, 1.0))
    out = out.withColumn("r2", r2)
    return out.select(*[col(g) for g in groups], F.col("n").cast("bigint").alias("n"), "slope", "intercept", "r2")
