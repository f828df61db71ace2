"""Headed CSV folders with declared schemas.

Writing keeps leading and trailing spaces (Spark's CSV writer trims them by
default), writes null as an empty field and an empty string as a quoted empty
field, and NaN as the text ``NaN``. Reading never infers types, so text codes
such as ``0100`` keep their leading zeros. Spark's reader turns both kinds of
empty field into null, so quoted empty fields are read as a NUL marker and
turned back into empty text (a text field holding exactly one NUL character
would come back empty).
"""

from __future__ import annotations

import os
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EMPTY_MARK = "\u0000"

_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "nanValue": "NaN",
    "escape": '"',
    "quote": '"',
}


def write_csv(df: DataFrame, path: str, rows_per_file: int = 200_000) -> None:
    """Write ``df`` as headed CSV files into ``path``, a folder that must not exist yet.

    Files are bounded, because one with quoted line breaks is later read by a single task.
    """
    df.write.options(**_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)


def export_folder(path: str) -> str:
    """A new folder for one more export under ``path``; the last by name is the newest."""
    return os.path.join(path, f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}")


def read_csv(spark: SparkSession, path: str, schema, multiline: bool = False) -> DataFrame:
    """Read headed CSV files with a declared schema (a DDL string or StructType).

    ``multiline=True`` accepts quoted line breaks inside fields; it reads each file
    whole, so large files are then not split across tasks.
    """
    opts = dict(_OPTIONS)
    opts["multiLine"] = "true" if multiline else "false"
    opts["emptyValue"] = _EMPTY_MARK
    opts["mode"] = "FAILFAST"
    df = spark.read.options(**opts).schema(schema).csv(path)
    fixes = {f.name: F.when(F.col(f"`{f.name}`") == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f"`{f.name}`"))
             for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.withColumns(fixes) if fixes else df
