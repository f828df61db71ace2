"""End-to-end jobs of the property, shopper and flower workloads.

Each job is a function ``job(spark, data_dir) -> DataFrame`` over the Parquet
tables in ``data_dir``. Where a job's result can be stated in SQL, a file
``<job>.sql`` beside its module holds a DuckDB statement over the same tables,
used by the tests as an independent check.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    """The DuckDB statement stored beside the jobs for ``name``."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
