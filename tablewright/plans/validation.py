"""Checks of property records before use: what is wrong with each, and sound records apart from the others."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.missing import clean, col, missing, present, safe_gt_zero
from tablewright.operators.clean import repeated_rows, split_by_key
from tablewright.plans import property_config as cfg
from tablewright.session import ensure_checkpoint_dir, shared_dir
from tablewright.sources.tables import read_table


def property_problems(records: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """(id, column, problem) of every problem; sound records give no row.

    Records are missing a place or county, have a code that no lookup knows, a value
    out of range or no rooms, or repeat a record with a smaller id in all but the id.
    ``lookups`` maps each alias of ``property_config.LOOKUPS`` to its table.
    """
    out, found = records, []

    def problem(name: str, kind: str, when) -> None:
        found.append(F.when(when, F.struct(F.lit(name).alias("column"), F.lit(kind).alias("problem"))))

    for c in ("latitude", "longitude", "fips"):
        problem(c, "missing", missing(records, c))
    problem("fips", "unknown code", ~col("fips").isin(list(cfg.COUNTY_NAMES)))
    for _, code, _, alias in cfg.LOOKUPS:
        known = lookups[alias].select(col(code), F.lit(True).alias(f"__{alias}"))
        out = out.join(known, code, "left")
        problem(code, "unknown code", col(code).isNotNull() & F.col(f"__{alias}").isNull())
    problem("yearbuilt", "out of range", col("yearbuilt") > cfg.AGE_AS_OF_YEAR)
    for c in ("calculatedfinishedsquarefeet", "taxvaluedollarcnt"):
        problem(c, "out of range", present(records, c) & (clean(records, c) <= 0))
    problem("bedroomcnt", "no rooms", ~safe_gt_zero(records, "bedroomcnt") & ~safe_gt_zero(records, "bathroomcnt"))
    single = out.select("id", F.inline(F.array_compact(F.array(*found))))
    repeats = repeated_rows(records, "id").select("id", F.lit("id").alias("column"), F.lit("repeated").alias("problem"))
    return single.unionByName(repeats)


def validate_property_records(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The problems of all property records.

    The records without any are written to ``sound`` in ``folder``, by default a new one
    in the cluster's shared place, and all others to ``quarantine`` beside it.
    """
    ensure_checkpoint_dir(spark)
    records = read_table(spark, data_dir, "property_records")
    lookups = {alias: read_table(spark, data_dir, table) for table, _, _, alias in cfg.LOOKUPS}
    problems = property_problems(records, lookups).checkpoint()
    folder = folder or shared_dir(spark, "validated", uuid.uuid4().hex)
    bad, sound = split_by_key(records, "id", problems)
    sound.write.parquet(f"{folder}/sound")
    bad.write.parquet(f"{folder}/quarantine")
    return problems
