"""Structured Streaming jobs over arriving sale records.

Sale records arrive as Parquet files in a folder (any other streaming source
with the same columns works). Each job keeps a result table current while
batches arrive and records its progress in a checkpoint folder, so a stopped
query restarts where it left off. Results are written by ``foreachBatch`` in
versions numbered by the batch: a batch replayed after a failure writes its
version again from the same inputs, so nothing is lost or counted twice. Tables
that batches are merged into are stored in buckets of parcels, and a batch
rewrites only the buckets of its own parcels.

- ``error_by_month``: per sale month, distinct sales and mean log error.
- ``error_by_county``: per county code of the sold parcel (from a fixed
  property table), distinct sales, mean and mean absolute error.
- ``latest_sales``: each parcel's sales on its latest date, merged batch by batch.
- ``upsert_latest_one``: one latest sale per parcel, merged into a stored table.

Copies of a sale may arrive at any distance from the first, so the two
aggregating jobs keep every sale id seen in the (partitioned, checkpointed)
state store; a watermark would bound that state only by dropping late rows,
which would make the result depend on how the stream is batched. The aggregate
state itself is one row per month or county.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators.relational import latest_per_key
from tablewright.session import ensure_checkpoint_dir
from tablewright.sources.bucketed import BucketedStore
from tablewright.sources.versioned import VersionedTable

SALE_SCHEMA = "id bigint, parcelid bigint, logerror double, transactiondate date"
SALE_SCHEMA_COLUMNS = ["id", "parcelid", "logerror", "transactiondate"]
MONTH_SCHEMA = "month date, sales bigint, mean_logerror double"
COUNTY_SCHEMA = "fips int, sales bigint, mean_logerror double, mean_abs_error double"


def sale_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Sale records arriving as Parquet files in ``folder``, oldest files first."""
    r = spark.readStream.schema(SALE_SCHEMA)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", str(files_per_batch))
    return r.parquet(folder)


def _clean_error(c):
    return F.nanvl(c, F.lit(None).cast("double"))


def _start(df: DataFrame, sink, checkpoint: str, mode: str, available_now: bool, name: str | None,
           state_partitions: int | None = None):
    """Start the query. ``state_partitions`` sizes the state store of a new query (it is fixed
    in the checkpoint afterwards); the session's own setting is restored right after the
    query has taken its copy of the configuration."""
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    if not state_partitions:
        return w.start()
    conf = df.sparkSession.conf
    before = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return w.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", before)


def _versioned_sink(table: VersionedTable, keep: int = 3):
    def sink(batch: DataFrame, batch_id: int) -> None:
        table.commit(batch, batch_id)
        table.prune(keep)
    return sink


def error_by_month(stream: DataFrame, result_path: str, checkpoint: str,
                   available_now: bool = False, name: str | None = None,
                   state_partitions: int | None = None) -> StreamingQuery:
    """Running (month, sales, mean_logerror) over the sale stream; undated sales belong to no month."""
    once = stream.where(F.col("transactiondate").isNotNull()).dropDuplicates(["id"])
    agg = once.groupBy(F.trunc(F.col("transactiondate"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("sales"), F.avg(_clean_error(F.col("logerror"))).alias("mean_logerror"))
    table = VersionedTable(stream.sparkSession, result_path, MONTH_SCHEMA)
    return _start(agg, _versioned_sink(table), checkpoint, "complete", available_now, name, state_partitions)


def parcel_counties(properties: DataFrame) -> DataFrame:
    """(parcelid, fips) from the record with the smallest id of each parcel."""
    return properties.groupBy("parcelid").agg(F.min_by("fips", "id").alias("fips"))


def error_by_county(stream: DataFrame, properties: DataFrame, result_path: str, checkpoint: str,
                    available_now: bool = False, name: str | None = None,
                    state_partitions: int | None = None) -> StreamingQuery:
    """Running (fips, sales, mean_logerror, mean_abs_error) of the sale stream joined to a
    fixed property table; sales of unknown parcels or unknown counties have a null fips."""
    once = stream.dropDuplicates(["id"])
    ensure_checkpoint_dir(stream.sparkSession)
    counties = parcel_counties(properties).checkpoint()  # made once, not in every batch
    joined = once.join(counties, "parcelid", "left")
    err = _clean_error(F.col("logerror"))
    agg = joined.groupBy("fips").agg(F.count(F.lit(1)).alias("sales"), F.avg(err).alias("mean_logerror"),
                                     F.avg(F.abs(err)).alias("mean_abs_error"))
    table = VersionedTable(stream.sparkSession, result_path, COUNTY_SCHEMA)
    return _start(agg, _versioned_sink(table), checkpoint, "complete", available_now, name, state_partitions)


def merge_latest_sales(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Sales on each parcel's latest date over the current table and a new batch, one row per id."""
    dated = batch.where(F.col("transactiondate").isNotNull()).select(*current.columns)
    combined = current.unionByName(dated).dropDuplicates(["id"])
    return latest_per_key(combined, "parcelid", "transactiondate", ties="all")


def merge_latest_one(current: DataFrame, batch: DataFrame) -> DataFrame:
    """One latest sale per parcel (ties to the smallest id) over the current table and a batch."""
    dated = batch.where(F.col("transactiondate").isNotNull()).select(*current.columns)
    combined = current.unionByName(dated)
    return latest_per_key(combined, "parcelid", "transactiondate", ties="one", tie_breaker="id")


def sales_store(spark: SparkSession, path: str, buckets: int = 64) -> BucketedStore:
    """Where the merging streams keep their table ``sales``, in buckets of parcels."""
    return BucketedStore(spark, path, "parcelid", {"sales": SALE_SCHEMA}, buckets)


def merge_sales(store: BucketedStore, merge, batch: DataFrame, version: int) -> None:
    """Merge a batch into the newest version below ``version``, reading and rewriting only its parcels' buckets."""
    dated = batch.where(F.col("transactiondate").isNotNull()).select(*SALE_SCHEMA_COLUMNS).persist()
    try:
        touched = store.buckets_of(dated)
        before = store.latest(before=version)
        current = (store.read("sales", before, touched) if before is not None
                   else store.spark.createDataFrame([], SALE_SCHEMA))
        store.commit(version, touched, {"sales": merge(current, dated)})
        store.prune()
    finally:
        dated.unpersist()


def latest_sales(stream: DataFrame, result_path: str, checkpoint: str, available_now: bool = False,
                 name: str | None = None) -> StreamingQuery:
    """Keep a table of each parcel's latest-date sales (same-day ties kept, copies once); see ``sales_store``."""
    store = sales_store(stream.sparkSession, result_path)
    return _start(stream.select(*SALE_SCHEMA_COLUMNS), lambda batch, batch_id: merge_sales(store, merge_latest_sales, batch, batch_id),
                  checkpoint, "append", available_now, name)


def upsert_latest_one(stream: DataFrame, store: BucketedStore, checkpoint: str, available_now: bool = False,
                      name: str | None = None, first_version: int = 1) -> StreamingQuery:
    """Merge arriving sales into a stored one-latest-sale-per-parcel table.

    A sale inserts its parcel when absent and replaces the parcel's row when it is
    later, or on the same date with a smaller id; undated sales change nothing.
    Batch b writes version ``first_version + b`` from the newest version below it,
    so a replayed batch writes its own version again and the merge is idempotent.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_sales(store, merge_latest_one, batch, first_version + batch_id)
    return _start(stream.select(*SALE_SCHEMA_COLUMNS), sink, checkpoint, "append", available_now, name)


def read_result(spark: SparkSession, result_path: str, schema: str) -> DataFrame:
    """The newest complete version of a result table."""
    return VersionedTable(spark, result_path, schema).read()
