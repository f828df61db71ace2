"""Tables stored in buckets of a key's hash, so that a merge rewrites only the buckets it touches.

A store holds one or more tables with a common key. Each version lists the folders
that hold every table's buckets, and may name the input files it includes. The list
is a ``VersionedTable``: it is written last, in one step, so a version is there as a
whole or not at all, and an interrupted merge is simply run again. Versions share
the folders of buckets that did not change.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.missing import col
from tablewright.sources.versioned import VersionedTable

BUCKET = "__bucket"
INPUT = "input"


class BucketedStore:
    """Tables under ``path``; ``schemas`` gives the schema of each by name. ``buckets`` must stay as first chosen."""

    def __init__(self, spark: SparkSession, path: str, key: str, schemas: Mapping[str, str], buckets: int = 64):
        self.spark, self.path, self.key, self.schemas, self.buckets = spark, path, key, dict(schemas), buckets
        self.versions = VersionedTable(spark, os.path.join(path, "versions"), "entry string, bucket int, place string")
        self._written: list[tuple[int, str]] = []

    def latest(self, before: int | None = None) -> int | None:
        return self.versions.latest(before)

    def _bucket(self):
        return F.pmod(F.xxhash64(col(self.key)), F.lit(self.buckets)).cast("int")

    def buckets_of(self, *tables: DataFrame) -> list[int]:
        """The buckets that any row of these tables belongs to."""
        return sorted({r[0] for t in tables for r in t.select(self._bucket()).distinct().collect()})

    def _entries(self, version: int | None) -> DataFrame:
        return self.versions.read(version) if version is not None else self.spark.createDataFrame([], self.versions.schema)

    def read(self, name: str, version: int | None = None, only: Sequence[int] | None = None) -> DataFrame:
        """A table of the given or newest version, or just some of its buckets; empty before the first version."""
        version = self.latest() if version is None else version
        held = self._entries(version).where(F.col("entry") == name).collect()
        places = [os.path.join(self.path, r["place"], f"{BUCKET}={r['bucket']}") for r in held if only is None or r["bucket"] in only]
        if not places:
            return self.spark.createDataFrame([], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(*places)

    def inputs(self, version: int | None = None) -> set[str]:
        """The input files that a version includes."""
        version = self.latest() if version is None else version
        return {r["place"] for r in self._entries(version).where(F.col("entry") == INPUT).collect()}

    def _write(self, name: str, rows: DataFrame, version: int) -> list[tuple[str, int, str]]:
        """Store rows in a new folder; Spark splits large buckets and joins small ones."""
        place = os.path.join("data", f"{name}-{version}.{uuid.uuid4().hex[:12]}")
        target = os.path.join(self.path, place)
        columns = [c.split()[0].strip("`") for c in self.schemas[name].split(", ")]
        (rows.select(*[col(c) for c in columns], self._bucket().alias(BUCKET)).hint("rebalance", F.col(BUCKET))
         .write.partitionBy(BUCKET).parquet(target))
        self._written.append((version, place))
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
        folders = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        names = [f.getPath().getName() for f in folders]
        return [(name, int(n.split("=")[1]), place) for n in names if n.startswith(f"{BUCKET}=")]

    def commit(self, version: int, touched: Iterable[int], replace: Mapping[str, DataFrame],
               add: Mapping[str, DataFrame] | None = None, inputs: Iterable[str] = ()) -> None:
        """Write a version on top of the newest one before it.

        ``replace`` holds the new contents of the touched buckets, ``add`` rows to
        append, and ``inputs`` the files that this version includes beside earlier ones.
        """
        touched = set(touched)
        new = [e for name, rows in {**replace, **(add or {})}.items() for e in self._write(name, rows, version)]
        new += [(INPUT, None, f) for f in inputs]
        gone = F.col("entry").isin(list(replace)) & F.col("bucket").isin(sorted(touched))
        kept = self._entries(self.latest(before=version)).where(~F.coalesce(gone, F.lit(False)))
        self.versions.commit(kept.unionByName(self.spark.createDataFrame(new, self.versions.schema)).coalesce(1), version)

    def prune(self, keep: int = 3) -> None:
        """Delete folders that this object wrote and that none of the newest ``keep`` versions needs."""
        recent = self.versions.versions()[-keep:]
        needed = {r["place"] for v in recent for r in self._entries(v).select("place").distinct().collect()}
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for version, place in list(self._written):
            if version < min(recent, default=version) and place not in needed:
                path = jvm.org.apache.hadoop.fs.Path(os.path.join(self.path, place))
                path.getFileSystem(conf).delete(path, True)
                self._written.remove((version, place))
        self.versions.prune(keep)
