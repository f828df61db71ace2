"""Acquisition of property sales: each single-family property with its latest sale.

The plan, written once as DataFrame operations:

1. ``predictions`` -> latest sale rows per parcel (rank filter, ties kept), over
   all years; only then the 2017 test, so a parcel whose latest sale is in
   another year gives nothing.
2. ``property_records`` joined to the land-use lookup (broadcast) and filtered to
   the single-family labels, which shrinks the property side before the shuffle.
3. Properties joined to latest sales on ``parcelid`` (one shuffle of each side).
4. The other six lookups left-joined by broadcast.
"""

from __future__ import annotations

import hashlib
import importlib.util
import pkgutil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import tablewright
from tablewright.functions.missing import col
from tablewright.operators.relational import group_max, in_year, latest_per_key, lookup_enrich
from tablewright.plans import property_config as cfg
from tablewright.session import shared_dir
from tablewright.sources.snapshot import cached_table
from tablewright.sources.tables import read_table
from tablewright.sources.versioned import VersionedTable

DESCRIPTION_ORDER = ["aircon", "architecture", "building_class", "heating", "landuse", "story", "construct_type"]


def lookup_specs(spark: SparkSession, data_dir: str, aliases=None):
    specs = []
    for table, code, desc, alias in cfg.LOOKUPS:
        if aliases is None or alias in aliases:
            specs.append((read_table(spark, data_dir, table), code, desc, alias))
    return specs


def acquire_latest_frame(properties: DataFrame, predictions: DataFrame, lookups: dict,
                         labels=cfg.SINGLE_FAMILY_LABELS, year: int = cfg.SALE_YEAR) -> DataFrame:
    """The acquisition plan over given DataFrames (see module docstring).

    ``lookups`` maps each alias of ``property_config.LOOKUPS`` to its lookup table.
    """
    latest = latest_per_key(predictions.select("parcelid", "transactiondate", "logerror"),
                            "parcelid", "transactiondate", ties="all")
    latest = latest.where(in_year(F.col("transactiondate"), year)).select(
        F.col("parcelid").alias("__sale_parcel"), "logerror")

    spec = {alias: (code, desc) for _, code, desc, alias in cfg.LOOKUPS}
    land_code, land_desc = spec["landuse"]
    landuse = (lookups["landuse"].where(col(land_desc).isin(list(labels)))
               .select(col(land_code).alias("__land_code"), col(land_desc).alias("landuse")))
    single_family = properties.join(landuse, col(land_code) == F.col("__land_code"), "inner").drop("__land_code")

    paired = single_family.join(latest, F.col("parcelid") == F.col("__sale_parcel"), "inner").drop("__sale_parcel")
    others = [(lookups[alias], code, desc, alias) for _, code, desc, alias in cfg.LOOKUPS if alias != "landuse"]
    enriched = lookup_enrich(paired, others)
    return enriched.select(*[col(c) for c in properties.columns], "logerror", *DESCRIPTION_ORDER)


def acquire_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The acquisition plan over the tables in ``data_dir`` (not stored)."""
    lookups = {alias: read_table(spark, data_dir, table) for table, _, _, alias in cfg.LOOKUPS}
    return acquire_latest_frame(read_table(spark, data_dir, "property_records"),
                                read_table(spark, data_dir, "predictions"), lookups)


def code_tag() -> str:
    """A short hash of the code that shapes results, so stored results of other code are not reused.

    Sources are read through their loaders, which also serve zipped packages.
    """
    h = hashlib.md5(tablewright.__version__.encode())
    for part in ("functions", "operators", "plans"):
        package = importlib.util.find_spec(f"tablewright.{part}")
        for module in sorted(m.name for m in pkgutil.iter_modules(package.submodule_search_locations)):
            name = f"{package.name}.{module}"
            h.update((importlib.util.find_spec(name).loader.get_source(name) or "").encode())
    return h.hexdigest()[:10]


def data_tag(spark: SparkSession, data_dir: str) -> str:
    """A short hash of the folder's full address, the same from any working directory."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return hashlib.md5(system.makeQualified(path).toString().encode()).hexdigest()[:12]


def stored_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Snapshot folder for ``name``, built from ``data_dir`` by this code."""
    return shared_dir(spark, "snapshots", f"{name}-{code_tag()}-{data_tag(spark, data_dir)}")


def default_snapshot_path(spark: SparkSession, data_dir: str) -> str:
    return stored_path(spark, data_dir, "acquired_properties")


def acquired_version(spark: SparkSession, data_dir: str) -> int:
    """The version of the stored acquired sales, which are built first if there are none."""
    acquire_latest_properties(spark, data_dir)
    return VersionedTable(spark, default_snapshot_path(spark, data_dir)).latest()


def acquire_latest_properties(spark: SparkSession, data_dir: str, snapshot_path: str | None = None,
                              refresh: bool = False) -> DataFrame:
    """Acquired property sales, stored as a snapshot and served from it on later calls.

    ``refresh=True`` rebuilds and replaces the snapshot; an interrupted build is
    never served.
    """
    path = snapshot_path or default_snapshot_path(spark, data_dir)
    return cached_table(spark, path, lambda: acquire_latest(spark, data_dir), refresh=refresh)


def trace_sale_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, parcelid, outcome) of every recorded sale: kept by ``acquire_latest``, or why it was left out.

    The first reason that applies counts: no date, no property, not single family,
    superseded by a later sale of the parcel, or sold in another year. Each parcel's
    land uses and latest date come from one aggregate each, so nothing is filtered
    away on the way and re-loaded records never multiply a sale.
    """
    sales = read_table(spark, data_dir, "predictions").select("id", "parcelid", "transactiondate")
    landuse = read_table(spark, data_dir, "propertylandusetype").where(
        col("propertylandusedesc").isin(cfg.SINGLE_FAMILY_LABELS)).select("propertylandusetypeid", F.lit(True).alias("__single"))
    parcels = (read_table(spark, data_dir, "property_records").select("parcelid", "propertylandusetypeid")
               .join(landuse, "propertylandusetypeid", "left").groupBy("parcelid")
               .agg(F.max(F.coalesce("__single", F.lit(False))).alias("single_family")))
    latest = group_max(sales, "parcelid", "transactiondate", "latest")
    date = F.col("transactiondate")
    outcome = (F.when(date.isNull(), "no date").when(F.col("single_family").isNull(), "no property")
               .when(~F.col("single_family"), "not single family").when(date < F.col("latest"), "superseded")
               .when(~in_year(date, cfg.SALE_YEAR), "other year").otherwise("kept"))
    return (sales.dropDuplicates(["id"]).join(latest, "parcelid").join(parcels, "parcelid", "left")
            .select("id", "parcelid", outcome.alias("outcome")))
