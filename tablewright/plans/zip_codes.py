"""Jobs over the wide city-to-zip sheet: a long lookup, stacking, and city names for properties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.reshape import melt, stack
from tablewright.sources.tables import read_table

ZIP_SLOTS = [f"zip_{i}" for i in range(1, 7)]


def melt_city_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """(City, regionidzip): one row per filled zip slot of the sheet, city text as stored."""
    sheet = read_table(spark, data_dir, "city_zips")
    return melt(sheet, "city", ZIP_SLOTS, "City", "regionidzip", value_type="bigint")


def stack_zip_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property zip codes (City null) followed by the long city-zip pairs, matched by name."""
    props = read_table(spark, data_dir, "property_records").select(F.col("regionidzip").cast("bigint").alias("regionidzip"))
    return stack([props, melt_city_zips(spark, data_dir)]).select("regionidzip", "City")


def property_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, regionidzip, city) for each property and each city listing its zip; null city when none.

    The planner sends the pairs to every task if they are small; else adaptive
    execution splits zips that many properties share.
    """
    pairs = melt_city_zips(spark, data_dir).select(F.col("City").alias("city"), F.col("regionidzip").alias("__zip"))
    props = read_table(spark, data_dir, "property_records").select("id", "regionidzip")
    joined = props.join(pairs, F.col("regionidzip").cast("bigint") == F.col("__zip"), "left")
    return joined.select("id", "regionidzip", "city")
