"""A table updated by whole new versions, for merges and snapshots that must survive interruption.

Each version is a Parquet folder ``v=<number>.<attempt>`` under the table path.
A version counts only once Spark's committer has written its ``_SUCCESS``
marker, so a write interrupted half-way leaves no visible change and can simply
be rerun; readers always see the newest complete version. Writing version n
again (a replayed batch) adds another attempt of n, which holds the same rows.
Nothing written before is overwritten; ``prune`` removes only older versions
that this object wrote itself.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d+)\.([0-9a-f]+)$")


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._written: list[str] = []

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, p.getFileSystem(conf), p

    def _complete(self) -> list[tuple[int, str]]:
        jvm, fs, root = self._fs()
        if not fs.exists(root):
            return []
        out = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            m = _VERSION.match(name)
            if m and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append((int(m.group(1)), name))
        return sorted(out)

    def versions(self) -> list[int]:
        """Complete version numbers, oldest first."""
        return sorted({v for v, _ in self._complete()})

    def latest(self, before: int | None = None) -> int | None:
        vs = [v for v in self.versions() if before is None or v < before]
        return vs[-1] if vs else None

    def _folder(self, version: int) -> str | None:
        names = [name for v, name in self._complete() if v == version]
        return os.path.join(self.path, names[0]) if names else None

    def read(self, version: int | None = None) -> DataFrame:
        """The given version, or the newest complete one (an empty table when there is none)."""
        v = self.latest() if version is None else version
        folder = None if v is None else self._folder(v)
        if folder is None:
            if self.schema is None:
                raise FileNotFoundError(f"no complete version under {self.path}")
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(folder)

    def commit(self, df: DataFrame, version: int) -> None:
        name = f"v={version}.{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(os.path.join(self.path, name))
        self._written.append(name)

    def prune(self, keep: int = 2) -> None:
        """Delete complete versions older than the newest ``keep``, among those this object wrote."""
        jvm, fs, _ = self._fs()
        keep_versions = set(self.versions()[-keep:])
        for v, name in self._complete():
            if v not in keep_versions and name in self._written:
                fs.delete(jvm.org.apache.hadoop.fs.Path(os.path.join(self.path, name)), True)
                self._written.remove(name)
