"""Jobs over the mall shopper table: cleaning, outlier scores, encoding, splits, scaling,
profiles, export and segmentation."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.missing import col
from tablewright.operators import clean as cleaning
from tablewright.operators.chartdata import crosstab
from tablewright.operators.cluster import cluster_profile, kmeans, used_rows
from tablewright.operators.columns import columns_with_suffix
from tablewright.operators.features import fit_minmax, one_hot
from tablewright.operators.profile import profile
from tablewright.operators.sampling import head, three_way_split
from tablewright.plans.acquisition import data_tag
from tablewright.session import shared_dir
from tablewright.sources.csv import export_folder, read_csv, write_csv
from tablewright.sources.tables import read_table

KEY = "customer_id"
MEASURES = ["age", "annual_income", "spending_score"]
CATEGORICAL = ["gender"]
SEED = 514
# Shares of the shopper cleaning: columns filled in half the rows, rows filling 75% of the columns.
COLUMN_SHARE = 0.5
ROW_SHARE = 0.75
SEGMENT_FEATURES = ["annual_income", "spending_score"]
SEGMENTS = 5
SHOPPER_SCHEMA = "customer_id bigint, gender string, age int, annual_income double, spending_score int"


def shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shoppers")


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.complete_cases(shoppers(spark, data_dir))


def handle_missing_frame(df: DataFrame) -> DataFrame:
    """Keep columns filled in half the rows, then rows filling 75% of the kept columns."""
    return cleaning.handle_missing(df, COLUMN_SHARE, ROW_SHARE)


def handle_missing_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return handle_missing_frame(shoppers(spark, data_dir))


def upper_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.upper_outlier_excess(shoppers(spark, data_dir), MEASURES, k=1.5)


def outlier_excess_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = upper_outlier_scores(spark, data_dir)
    return cleaning.outlier_summary(scored, columns_with_suffix(scored, "_upper_outliers"))


def one_hot_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender replaced by one 0/1 column per distinct gender text (sorted, none dropped)."""
    return one_hot(shoppers(spark, data_dir), CATEGORICAL)


def modulo_split(key_col, modulus: int = 25, train_below: int = 14, validate_below: int = 20):
    """A fixed split by key residue: [0, train_below) train, [train_below, validate_below) validate, rest test."""
    r = F.pmod(key_col, F.lit(modulus))
    return (F.when(r < train_below, F.lit("train")).when(r < validate_below, F.lit("validate"))
            .otherwise(F.lit("test")))


def minmax_scale_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures scaled to the training rows' range; the same scaling on validation and test rows."""
    df = shoppers(spark, data_dir).withColumn("split", modulo_split(col(KEY)))
    scaler = fit_minmax(df.where(F.col("split") == "train"), MEASURES)
    out = scaler.apply(df)
    return out.select(KEY, "split", "gender", *MEASURES)


def three_way_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(customer_id, split): 56/24/20 by a seeded hash of the id, exact sizes."""
    return three_way_split(shoppers(spark, data_dir).select(KEY), KEY, SEED)


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return head(shoppers(spark, data_dir), 5, KEY)


def shopper_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile(shoppers(spark, data_dir), key=KEY)


def export_path(spark: SparkSession, data_dir: str) -> str:
    return shared_dir(spark, "exports", f"shoppers-{data_tag(spark, data_dir)}")


def export_shoppers_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write every shopper to headed CSV files and read them back with the declared schema.

    Each export is a new folder under ``path`` that takes the place of the one before, which stays
    whole for those who still read it.
    """
    target = export_folder(path or export_path(spark, data_dir))
    write_csv(shoppers(spark, data_dir), target)
    return read_csv(spark, target, SHOPPER_SCHEMA, multiline=True)


def kmeans_scaling_effect(spark: SparkSession, data_dir: str, restarts: int = 10) -> DataFrame:
    """Cross-tabulation of five-segment clusterings on raw and on min-max scaled income and score."""
    used = used_rows(shoppers(spark, data_dir), SEGMENT_FEATURES).select(
        KEY, *[col(f).cast("double").alias(f) for f in SEGMENT_FEATURES])
    raw = kmeans(used, SEGMENT_FEATURES, SEGMENTS, SEED, restarts)
    scaler = fit_minmax(used, SEGMENT_FEATURES)
    scaled_rows = scaler.apply(used)
    scaled = kmeans(scaled_rows, SEGMENT_FEATURES, SEGMENTS, SEED, restarts)
    a = raw.label(used, "unscaled_cluster").select(KEY, "unscaled_cluster")
    b = scaled.label(scaled_rows, "scaled_cluster").select(KEY, "scaled_cluster")
    return crosstab(a.join(b, KEY), "unscaled_cluster", "scaled_cluster")


def segmented_shoppers(spark: SparkSession, data_dir: str, restarts: int = 10) -> DataFrame:
    """Shoppers with income and spending score, and the ``segment`` whose centre is nearest.

    Centres are fitted on scaled measures of the core rows, those above neither upper
    fence, so a few extreme incomes don't get segments of their own; the extreme rows
    are assigned afterwards. Segments are numbered by their centre's income, then score.
    """
    scored = cleaning.upper_outlier_excess(shoppers(spark, data_dir), SEGMENT_FEATURES, k=1.5, suffix="__excess")
    used = used_rows(scored, SEGMENT_FEATURES)
    core = used.where(" AND ".join(f"`{f}__excess` = 0" for f in SEGMENT_FEATURES))
    scaler = fit_minmax(core, SEGMENT_FEATURES)
    centres = kmeans(scaler.apply(core), SEGMENT_FEATURES, SEGMENTS, SEED, restarts)
    stored = used.withColumns({f"__{f}": col(f) for f in SEGMENT_FEATURES})
    labelled = centres.label(scaler.apply(stored), "segment")
    return labelled.select(KEY, "age", *[F.col(f"__{f}").alias(f) for f in SEGMENT_FEATURES], "segment")


def segment_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shopper with income and spending score, and their segment of five."""
    return segmented_shoppers(spark, data_dir).select(KEY, *SEGMENT_FEATURES, "segment")


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of each shopper segment, with their mean age, income and spending score."""
    return cluster_profile(segmented_shoppers(spark, data_dir), MEASURES, "segment")


@dataclass
class ShopperDataset:
    """The loaded (exported and re-read) shoppers and everything derived from them."""
    loaded: DataFrame
    scored: DataFrame
    prepared: DataFrame

    def profile(self) -> DataFrame:
        return profile(self.loaded, key=KEY)

    def outlier_summary(self) -> DataFrame:
        return cleaning.outlier_summary(self.scored, [f"{m}_upper_outliers" for m in MEASURES])


def shopper_dataset(spark: SparkSession, data_dir: str, source: DataFrame | None = None) -> ShopperDataset:
    """Load (or take ``source``), export to CSV and re-read, score upper outliers, one-hot
    encode, clean, split 56/24/20 and scale on the training rows.

    Encoding and cleaning come before the split so every split gets them.
    """
    df = source if source is not None else shoppers(spark, data_dir)
    # A folder of its own, so that no later export takes the files away from this dataset.
    target = shared_dir(spark, "exports", f"shopper-dataset-{uuid.uuid4().hex}")
    write_csv(df, target)
    loaded = read_csv(spark, target, SHOPPER_SCHEMA, multiline=True)
    scored = cleaning.upper_outlier_excess(loaded, MEASURES, k=1.5)
    encoded = one_hot(scored, CATEGORICAL)
    cleaned = handle_missing_frame(encoded)
    split = three_way_split(cleaned, KEY, SEED)
    measures = [m for m in MEASURES if m in split.columns]
    scaler = fit_minmax(split.where(F.col("split") == "train"), measures)
    return ShopperDataset(loaded, scored, scaler.apply(split))


def wrangle_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded, cleaned shoppers with upper-outlier scores, a ``split`` column and measures
    scaled to the training rows' range (see ``shopper_dataset`` for the profile and outlier summary)."""
    return shopper_dataset(spark, data_dir).prepared


def wrangled_shopper_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile that belongs to ``wrangle_shoppers``: of the shoppers as exported and read back."""
    return shopper_dataset(spark, data_dir).profile()


# Embedded Derby driver shipped with Spark's own metastore support.
DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def load_shoppers_jdbc_table(spark: SparkSession, url: str, table: str = "customers", partitions: int = 8,
                             driver: str | None = DERBY_DRIVER) -> DataFrame:
    """The shopper table read through a database connection in parallel customer_id ranges."""
    from tablewright.sources.jdbc import jdbc_scan
    df = jdbc_scan(spark, url, table, partition_column=KEY, num_partitions=partitions, driver=driver)
    return df.select(*[F.col(c.split()[0]).cast(c.split()[1]).alias(c.split()[0])
                       for c in SHOPPER_SCHEMA.split(", ")])
