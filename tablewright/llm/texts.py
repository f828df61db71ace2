"""Apply a Python function to the texts of a table, in Arrow batches of bounded size."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tablewright.llm.shipping import ship_package
from tablewright.session import shared_dir

TEXT = "__text"
BATCH_BYTES = 1 << 20

TextFunction = Callable[[list], dict[str, Sequence]]


def byte_slices(batch: pa.RecordBatch, column: str, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in consecutive slices whose texts hold about ``most`` bytes each (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype="int64")
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(docs: DataFrame, text: str, keep: Sequence[str], make: Callable[[], TextFunction],
              results: str) -> DataFrame:
    """The ``keep`` columns of ``docs`` with new columns computed from each whole text.

    ``make`` runs once per task and returns a function from a list of texts
    (None for null) to a dictionary of columns named as in ``results``, a DDL
    string. Other columns of ``docs`` are not read, so their names may clash
    with those of the results. Rows stay in their partitions and their order.
    """
    ship_package(docs.sparkSession)
    kept = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").cast("string").alias(TEXT))
    added = T.StructType.fromDDL(results)
    schema = T.StructType([*kept.schema.fields[:-1], *added.fields])
    n_kept = len(keep)

    def run(batches):
        function = make()
        names = [f.name for f in added.fields]
        types = to_arrow_schema(added).types
        for batch in batches:
            for part in byte_slices(batch, TEXT):
                made = function(part.column(n_kept).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:n_kept], *[pa.array(made[n], t) for n, t in zip(names, types)]],
                    names=[*part.schema.names[:n_kept], *names])

    return kept.mapInArrow(run, schema)


def number_rows(docs: DataFrame, column: str) -> DataFrame:
    """A stored copy of the table, in the cluster's shared folder, with a distinct number for each row.

    Numbers that are not stored may move to other rows when the table is read again.
    """
    folder = shared_dir(docs.sparkSession, "numbered", uuid.uuid4().hex)
    docs.withColumn(column, F.monotonically_increasing_id()).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)
