"""Exploration of valuation error on engineered property sales.

Every job reads the engineered sales (``engineer_property_features``), adds
``abs_error`` = |logerror| and ``sign`` ('positive' when logerror >= 0, else
'negative', also for a missing error), and reduces all rows with grouped
aggregates: correlations, tests by county, mean comparisons, box figures,
trend lines and 2-D densities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.labels import interval_labels, right_closed_cut, sign_label
from tablewright.functions.missing import clean_double, col
from tablewright.operators import stats
from tablewright.operators.chartdata import scatter_density as scatter_op
from tablewright.operators.clean import remove_outliers
from tablewright.operators.columns import numeric_columns
from tablewright.operators.quantiles import long_values
from tablewright.plans import property_config as cfg
from tablewright.plans.property_pipeline import engineer_property_features, wrangle_property_dataset


def with_error_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({"abs_error": F.abs(col("logerror")), "sign": sign_label(col("logerror"))})


def error_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_error_columns(engineer_property_features(spark, data_dir))


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.corr_matrix(error_frame(spark, data_dir), cfg.CORRELATION_MEASURES)


def pearson_age_error_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.pearson_by_group(error_frame(spark, data_dir), "age", "abs_error", "county", cfg.ALPHA)


def anova_error_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.anova_oneway(error_frame(spark, data_dir), ["abs_error", "logerror"], "county", cfg.ALPHA)


def zip_error_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.one_sample_ttest_by_group(error_frame(spark, data_dir), "abs_error", "regionidzip",
                                           cfg.ALPHA, mean_name="mean_abs_error")


def error_by_age_bucket_and_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    df = error_frame(spark, data_dir)
    labels = interval_labels(cfg.AGE_BAND_EDGES)
    banded = df.withColumn("age_bin", right_closed_cut(col("age"), cfg.AGE_BAND_EDGES, labels))
    return stats.group_mean_ci(banded, "abs_error", ["age_bin", "sign"], mean_name="mean_abs_error")


def error_by_bedrooms_county(spark: SparkSession, data_dir: str) -> DataFrame:
    df = error_frame(spark, data_dir)
    df = df.withColumn("bedrooms", F.nanvl(col("bedrooms"), F.lit(None).cast("double")))
    return stats.group_mean_ci(df, "abs_error", ["county", "bedrooms", "sign"], mean_name="mean_abs_error")


def mean_error_by_county_sign_size(spark: SparkSession, data_dir: str) -> DataFrame:
    df = error_frame(spark, data_dir)
    keyed = df.where(col("county").isNotNull() & col("home_size").isNotNull())
    return keyed.groupBy("county", "sign", "home_size").agg(
        F.count(clean_double(df, "abs_error")).alias("n"), F.avg(clean_double(df, "abs_error")).alias("mean_abs_error"))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.box_stats(error_frame(spark, data_dir), "abs_error", ["county", "sign"])


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.linear_trend(error_frame(spark, data_dir), "age", "abs_error", ["county", "sign"])


def error_trend_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of absolute error on each numeric feature, to see which go with larger errors."""
    df = error_frame(spark, data_dir)
    present = [f for f in cfg.TREND_FEATURES if f in df.columns]  # sparse columns may have been dropped
    long = long_values(df, present, by=["abs_error"]).withColumnRenamed("column", "feature")
    trends = stats.linear_trend(long, "value", "abs_error", ["feature"])
    features = spark.createDataFrame([(f,) for f in cfg.TREND_FEATURES], "feature string")
    return features.join(trends, "feature", "left").withColumn("n", F.coalesce("n", F.lit(0).cast("bigint")))


def mean_error_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error with its interval for every category of each text and code column."""
    df = error_frame(spark, data_dir)
    pairs = [F.struct(F.lit(c).alias("column"), (col(c).cast("bigint") if c in cfg.CODE_COLUMNS else col(c))
                      .cast("string").alias("category")) for c in (*cfg.TEXT_COLUMNS, *cfg.CODE_COLUMNS) if c in df.columns]
    # Every row comes once for each column, so the overall mean stays that of the rows.
    long = df.select("abs_error", F.inline(F.array(*pairs)))
    return stats.group_mean_ci(long, "abs_error", ["column", "category"], mean_name="mean_abs_error")


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return scatter_op(error_frame(spark, data_dir), "age", "abs_error", facet="sign", bins=10)


def explore_property_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures and tests on outlier-filtered training sales, one row per figure or test and group.

    Training rows of the prepared dataset are screened for interquartile
    outliers on every numeric column except ``poolcnt`` and the key (the
    target included); then age and absolute error are tested for correlation in each
    county, and absolute and signed error are compared across counties. Beside the
    tests stand what charts of the same rows show: the correlation of every pair of
    measures, and each county's mean error and trend of error with age. These have
    no p. ``statistic`` is r, F, the mean or the slope.
    Columns: test, measure, county, n, statistic, p, reject.
    """
    data = wrangle_property_dataset(spark, data_dir)
    train = data.part("train")
    screened = [c for c in numeric_columns(train, exclude=["id", "poolcnt"])]
    kept = with_error_columns(remove_outliers(train, screened).kept)
    pearson = stats.pearson_by_group(kept, "age", "abs_error", "county", cfg.ALPHA).select(
        F.lit("pearson").alias("test"), F.lit("abs_error~age").alias("measure"), "county", "n",
        F.col("r").alias("statistic"), "p", "reject")
    anova = stats.anova_oneway(kept, ["abs_error", "logerror"], "county", cfg.ALPHA).select(
        F.lit("anova").alias("test"), "measure", F.lit(None).cast("string").alias("county"), "n",
        F.col("f").alias("statistic"), "p", "reject")
    measures = [c for c in cfg.CORRELATION_MEASURES if c in kept.columns]
    none = F.lit(None)

    def figure(rows: DataFrame, name: str, measure, county, statistic: str) -> DataFrame:
        return rows.select(F.lit(name).alias("test"), measure.alias("measure"), county.cast("string").alias("county"), "n",
                           F.col(statistic).alias("statistic"), none.cast("double").alias("p"),
                           none.cast("boolean").alias("reject"))

    pairs = figure(stats.corr_matrix(kept, measures).where("x < y"), "correlation", F.concat_ws("~", "x", "y"), none, "r")
    means = figure(stats.group_mean_ci(kept, "abs_error", ["county"]), "mean", F.lit("abs_error"), F.col("county"), "mean")
    trends = figure(stats.linear_trend(kept, "age", "abs_error", ["county"]), "trend", F.lit("abs_error~age"),
                    F.col("county"), "slope")
    return pearson.unionByName(anova).unionByName(pairs).unionByName(means).unionByName(trends)
