"""Jobs over the raw property records: profiling, cleaning, outliers, features, ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.missing import clean, col
from tablewright.operators import clean as cleaning
from tablewright.operators import profile as prof
from tablewright.operators.chartdata import histogram as histogram_op
from tablewright.operators.features import add_ratios, fit_quantile_buckets
from tablewright.operators.impute import impute_medians
from tablewright.operators.quantiles import approx_quantiles, exact_quantiles
from tablewright.operators.relational import lookup_enrich
from tablewright.operators.sampling import add_positions, seeded_sample
from tablewright.plans import property_config as cfg
from tablewright.sources.tables import read_table

KEY = "id"


def properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "property_records")


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: position, filled count, the 64% threshold and whether it is kept.

    ``sparse_property_columns`` returns the pruned table itself.
    """
    return cleaning.sparse_column_report(properties(spark, data_dir), cfg.PROPERTY_COLUMN_SHARE).report


def sparse_property_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The property records with only the columns filled in at least 64% of rows, in table order."""
    return cleaning.sparse_column_report(properties(spark, data_dir), cfg.PROPERTY_COLUMN_SHARE).table


def drop_sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records filling at least 75% of the columns kept by the 64% column test (all columns returned)."""
    df = properties(spark, data_dir)
    kept = cleaning.sparse_column_report(df, cfg.PROPERTY_COLUMN_SHARE).kept
    return cleaning.drop_sparse_rows(df, cfg.PROPERTY_ROW_SHARE, kept)


def remove_iqr_outliers_result(spark: SparkSession, data_dir: str) -> cleaning.OutlierRemoval:
    return cleaning.remove_outliers(properties(spark, data_dir), cfg.OUTLIER_MEASURES, k=1.5)


def remove_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records inside the interquartile fences of all six screened measures.

    The count of removed rows is available from ``remove_iqr_outliers_result(...).removed()``.
    """
    return remove_iqr_outliers_result(spark, data_dir).kept


def iqr_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: records, records removed and records kept by ``remove_iqr_outliers``."""
    return cleaning.outlier_report(properties(spark, data_dir), cfg.OUTLIER_MEASURES, k=1.5)


def filter_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with at least one bedroom or bathroom (null and NaN count as false)."""
    df = properties(spark, data_dir)
    from tablewright.functions.missing import safe_gt_zero
    return df.where(safe_gt_zero(df, "bedroomcnt") | safe_gt_zero(df, "bathroomcnt"))


def exact_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_quantiles(properties(spark, data_dir), cfg.QUARTILE_MEASURES, [0.25, 0.5, 0.75],
                           names=["q25", "q50", "q75"])


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quartiles (stored values, rank error at most 0.0001 n) and exact counts."""
    return approx_quantiles(properties(spark, data_dir), cfg.QUARTILE_MEASURES, [0.25, 0.5, 0.75],
                            names=["q25", "q50", "q75"], accuracy=10_000)


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = properties(spark, data_dir)
    area = "calculatedfinishedsquarefeet"
    out = add_ratios(df, {
        "openness": (area, col("bathroomcnt") + col("bedroomcnt")),
        "tax_per_sqft": ("structuretaxvaluedollarcnt", area),
        "est_tax_rate": ("taxamount", "taxvaluedollarcnt"),
        "val_per_sqft": ("taxvaluedollarcnt", area),
    })
    return out.select("id", "openness", "tax_per_sqft", "est_tax_rate", "val_per_sqft")


def home_size_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """small / medium / large by floor area against the table's quartiles and maximum."""
    df = properties(spark, data_dir)
    area = "calculatedfinishedsquarefeet"
    buckets = fit_quantile_buckets(df, area, cfg.HOME_SIZE_LABELS)
    return buckets.apply(df, "home_size").select("id", col(area).alias("area"), "home_size")


def seeded_sample_job(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = cfg.SEED) -> DataFrame:
    """A repeatable sample of exactly min(n, rows) records, every record equally likely."""
    return seeded_sample(properties(spark, data_dir), n, KEY, seed)


def property_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.profile(properties(spark, data_dir), key=KEY)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.describe(properties(spark, data_dir), exclude=[KEY])


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.column_info(properties(spark, data_dir))


def nulls_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.nulls_by_column(properties(spark, data_dir))


def nulls_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.nulls_by_row(properties(spark, data_dir))


def null_rate_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.null_rate_by_segment(properties(spark, data_dir), "fips")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.value_counts(properties(spark, data_dir))


def binned_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.binned_counts(properties(spark, data_dir), cfg.BINNED_MEASURES, bins=10, closed="right")


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram_op(properties(spark, data_dir), cfg.BINNED_MEASURES, bins=5)


def global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.global_stats(properties(spark, data_dir),
                             {"area": "calculatedfinishedsquarefeet", "value": "taxvaluedollarcnt"})


def enrich_property_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with its seven code descriptions (null when the code is missing or unknown)."""
    df = properties(spark, data_dir).select("id", "parcelid", *[c for _, c, _, _ in cfg.LOOKUPS])
    lookups = [(read_table(spark, data_dir, t), c, d, a) for t, c, d, a in cfg.LOOKUPS]
    out = lookup_enrich(df, lookups)
    return out.select("id", "parcelid", "landuse", "aircon", "architecture", "building_class",
                      "heating", "story", "construct_type")


def duplicate_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.duplicate_keys(properties(spark, data_dir), "parcelid", KEY)


def drop_duplicate_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_stored_duplicates(properties(spark, data_dir), key=KEY)


def require_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.require_present(properties(spark, data_dir), ["latitude", "longitude"])


def sort_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions 1..n by zip ascending, assessed value descending, id ascending; missing values last."""
    df = properties(spark, data_dir).select("id", "regionidzip", "taxvaluedollarcnt")
    order = [col("regionidzip").asc_nulls_last(), clean(df, "taxvaluedollarcnt").desc_nulls_last(),
             col("id").asc()]
    return add_positions(df, order, "position")


def read_properties_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """Property records from headed CSV files, read with the declared schema (no inference)."""
    from tablewright.sources.csv import read_csv
    return read_csv(spark, path, cfg.PROPERTY_SCHEMA, multiline=True)


def impute_property_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with its building year, areas, values and tax; missing ones are the median of its zip,
    else of its county code, else of all records. ``imputed`` counts them."""
    records = properties(spark, data_dir).select(
        "id", "parcelid", *cfg.IMPUTED_FEATURES, "regionidzip", "fips")
    return impute_medians(records, cfg.IMPUTED_FEATURES, ["regionidzip", "fips"]).drop("regionidzip", "fips")
