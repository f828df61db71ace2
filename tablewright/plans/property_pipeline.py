"""The property-sales pipeline: clean, engineer, deduplicate, split, scale and profile.

Input is the acquired snapshot (see ``acquisition``). Every step is a
DataFrame transform; the few statistics that shape later steps (column fill
counts, area quartiles, split counts, training minima and maxima) are small
aggregates, one number per column or per hash bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.labels import collapse_categories, map_codes
from tablewright.functions.missing import col, safe_gt_zero
from tablewright.operators import clean as cleaning
from tablewright.operators.columns import drop_columns, numeric_columns, rename_columns
from tablewright.operators.features import add_age, add_ratios, fit_minmax, fit_quantile_buckets
from tablewright.operators.profile import profile
from tablewright.operators.sampling import three_way_split
from tablewright.plans import property_config as cfg
from tablewright.plans import acquisition
from tablewright.plans.acquisition import acquire_latest_properties
from tablewright.sources.snapshot import cached_table

KEY = "id"
TARGET = "logerror"


def fill_defaults(df: DataFrame) -> DataFrame:
    return cleaning.fill_missing(df, cfg.FILL_DEFAULTS)


def handle_missing_frame(df: DataFrame) -> DataFrame:
    """Fill defaults, keep columns filled in 64% of rows, keep rows filling 75% of those."""
    return cleaning.handle_missing(df, cfg.PROPERTY_COLUMN_SHARE, cfg.PROPERTY_ROW_SHARE, cfg.FILL_DEFAULTS)


def add_property_ratios(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Those of the named ratio features whose inputs the table has."""
    rooms = ["bathrooms", "bedrooms"]
    ratios = {"openness": ("area", rooms), "tax_per_sqft": ("structuretaxvaluedollarcnt", ["area"]),
              "est_tax_rate": ("tax_amount", ["home_value"]), "val_per_sqft": ("home_value", ["area"])}
    return add_ratios(df, {name: (over, sum((col(c) for c in under[1:]), col(under[0])))
                           for name, (over, under) in ratios.items() if name in names and {over, *under} <= set(df.columns)})


def engineer(df: DataFrame) -> DataFrame:
    """Feature engineering, in order: age, renames, the room filter, collapsed aircon and
    heating labels, openness and tax per square foot, home size from the area quartiles
    of the filtered rows, tax rate and value per square foot, county names.

    Features whose inputs were pruned as too sparse are skipped.
    """
    out = df
    if "yearbuilt" in out.columns:
        out = add_age(out, "yearbuilt", cfg.AGE_AS_OF_YEAR)
    out = rename_columns(out, cfg.RENAMES)
    conds = [safe_gt_zero(out, c) for c in ("bedrooms", "bathrooms") if c in out.columns]
    if conds:
        out = out.where(conds[0] | conds[1] if len(conds) == 2 else conds[0])
    if "aircon" in out.columns:
        out = out.withColumn("aircon", collapse_categories(col("aircon"), cfg.AIRCON_KEEP))
    if "heating" in out.columns:
        out = out.withColumn("heating", collapse_categories(col("heating"), cfg.HEATING_KEEP))
    out = add_property_ratios(out, ["openness", "tax_per_sqft"])
    if "area" in out.columns:
        out = fit_quantile_buckets(out, "area", cfg.HOME_SIZE_LABELS).apply(out, "home_size")
    out = add_property_ratios(out, ["est_tax_rate", "val_per_sqft"])
    if "county" in out.columns:
        out = out.withColumn("county", map_codes(col("county"), cfg.COUNTY_NAMES))
    return out


class PropertyDataset:
    """The prepared table, its splits and their scaled copies.

    ``full`` is the deduplicated table (rows with nulls kept); ``split`` holds the
    complete rows with a ``split`` column; ``scaled`` is ``split`` with numeric
    columns other than the key and target min-max scaled on the training rows. The
    splits and the scaler are made when first asked for.
    """

    def __init__(self, full: DataFrame, seed: int = cfg.SEED):
        self.full, self.seed = full, seed

    @cached_property
    def split(self) -> DataFrame:
        return three_way_split(cleaning.complete_cases(self.full), KEY, self.seed).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def scaler(self):
        numeric = numeric_columns(self.split, exclude=[KEY, TARGET])
        return fit_minmax(self.split.where(F.col("split") == "train"), numeric)

    @cached_property
    def scaled(self) -> DataFrame:
        return self.scaler.apply(self.split)

    def part(self, name: str, scaled: bool = False) -> DataFrame:
        src = self.scaled if scaled else self.split
        return src.where(F.col("split") == name).drop("split")

    def profile(self) -> DataFrame:
        return profile(self.full, key=KEY)

    def release(self) -> None:
        """Drop the cached copies of the deduplicated and split tables."""
        self.full.unpersist()
        if "split" in self.__dict__:
            self.split.unpersist()


def prepare(handled: DataFrame, seed: int = cfg.SEED) -> PropertyDataset:
    """Engineer, drop the listed columns, deduplicate ignoring id, keep complete rows,
    split 56/24/20 and scale on the training rows."""
    return prepare_engineered(engineer(handled), seed)


def prepare_engineered(eng: DataFrame, seed: int = cfg.SEED) -> PropertyDataset:
    """``prepare`` from already engineered rows."""
    dropped = drop_columns(eng, cfg.PREPARED_DROP)
    return PropertyDataset(cleaning.drop_duplicates(dropped, key=KEY).persist(StorageLevel.MEMORY_AND_DISK), seed)


def fill_property_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acquired sales with known defaults filled; columns as acquired."""
    return fill_defaults(acquire_latest_properties(spark, data_dir))


def handle_missing_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return handle_missing_frame(acquire_latest_properties(spark, data_dir))


def engineer_property_features(spark: SparkSession, data_dir: str, refresh: bool = False) -> DataFrame:
    """Cleaned acquired sales with the engineered features (see ``engineer``).

    Stored as a snapshot beside the acquired one, so the exploration jobs that all
    start from it read it instead of repeating the cleaning and area quartiles. It
    belongs to one version of the acquired sales: a refresh of those gives a new one.
    """
    version = acquisition.acquired_version(spark, data_dir)
    path = acquisition.stored_path(spark, data_dir, f"engineered_sales-{version}")
    return cached_table(spark, path, lambda: engineer(handle_missing_properties(spark, data_dir)), refresh)


def prepare_property_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scaled complete rows of the prepared table, with their ``split``."""
    return prepare(handle_missing_properties(spark, data_dir)).scaled


def wrangle_property_dataset(spark: SparkSession, data_dir: str, refresh: bool = False) -> PropertyDataset:
    """Acquire, clean and engineer (both stored as snapshots), then deduplicate, split and scale."""
    if refresh:
        acquire_latest_properties(spark, data_dir, refresh=True)
    return prepare_engineered(engineer_property_features(spark, data_dir, refresh=refresh))


def wrangle_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole property pipeline, returning the profile of the prepared table.

    The splits and scaled splits are on ``wrangle_property_dataset``.
    """
    return wrangle_property_dataset(spark, data_dir).profile()
