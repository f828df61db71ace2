"""The acquired property sales, kept up to date while files of records and sales arrive.

Beside the acquired rows the store keeps what later files may still be paired with:
the single-family records and each parcel's latest sales of any year. A refresh reads
only files that no version includes yet and rebuilds only the buckets of the parcels
in them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.missing import col
from tablewright.operators.relational import latest_per_key
from tablewright.plans import property_config as cfg
from tablewright.plans.acquisition import DESCRIPTION_ORDER, acquire_latest_frame
from tablewright.sources.bucketed import BucketedStore

SALES = "parcelid bigint, transactiondate date, logerror double"
SCHEMAS = {"records": cfg.PROPERTY_SCHEMA, "sales": SALES,
           "acquired": f"{cfg.PROPERTY_SCHEMA}, logerror double, " + ", ".join(f"{c} string" for c in DESCRIPTION_ORDER)}


def acquired_store(spark: SparkSession, path: str, buckets: int = 64) -> BucketedStore:
    return BucketedStore(spark, path, "parcelid", SCHEMAS, buckets)


def refresh_acquired_sales(store: BucketedStore, records: str, sales: str, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Bring the store up to date with the Parquet files in two folders, and return the acquired sales.

    The result equals ``acquire_latest_frame`` over all files, in whatever order they
    came. Files are told apart by name, and must not change once they are there.
    ``lookups`` maps each alias of ``property_config.LOOKUPS`` to its table.
    """
    spark, version = store.spark, store.latest()
    known = store.inputs(version) if version is not None else set()

    def arrived(folder: str, schema: str) -> tuple[list[str], DataFrame]:
        reader = spark.read.schema(schema)
        files = [f for f in reader.parquet(folder).inputFiles() if f not in known]
        return files, reader.parquet(*files) if files else spark.createDataFrame([], schema)

    record_files, new_records = arrived(records, cfg.PROPERTY_SCHEMA)
    sale_files, new_sales = arrived(sales, SALES)
    if not record_files and not sale_files:
        return store.read("acquired", version)

    _, code, desc, _ = next(x for x in cfg.LOOKUPS if x[3] == "landuse")
    homes = lookups["landuse"].where(col(desc).isin(cfg.SINGLE_FAMILY_LABELS)).select(code)
    new_records = new_records.join(homes, code, "left_semi")
    new_sales = new_sales.where(F.col("transactiondate").isNotNull())
    touched = store.buckets_of(new_records, new_sales)
    if version is None:
        all_records, all_sales = new_records, new_sales
    else:
        all_records = store.read("records", version, touched).unionByName(new_records)
        all_sales = store.read("sales", version, touched).unionByName(new_sales)
    store.commit((version or 0) + 1, touched,
                 replace={"sales": latest_per_key(all_sales, "parcelid", "transactiondate", ties="all"),
                          "acquired": acquire_latest_frame(all_records, all_sales, dict(lookups))},
                 add={"records": new_records}, inputs=[*record_files, *sale_files])
    store.prune()
    return store.read("acquired")
