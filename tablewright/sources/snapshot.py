"""Snapshot tables: build once, then serve the stored copy.

A snapshot is a ``VersionedTable``: the first call builds version 1, later
calls read the newest complete version without recomputing, and
``refresh=True`` writes the next version, which then replaces the old one for
readers. Spark's Parquet committer writes the ``_SUCCESS`` marker only after
every task has committed, so an interrupted build is never served and the next
call builds again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.versioned import VersionedTable


def cached_table(spark: SparkSession, path: str, build: Callable[[], DataFrame],
                 refresh: bool = False) -> DataFrame:
    """The stored snapshot at ``path``; built by ``build()`` and written first when missing,
    incomplete or when ``refresh`` is set. Always returns the re-read stored copy."""
    table = VersionedTable(spark, path)
    current = table.latest()
    if refresh or current is None:
        table.commit(build(), (current or 0) + 1)
    return table.read()
