"""Sources and sinks: CSV round trips, JDBC range reads, snapshots and versioned tables."""

from __future__ import annotations

import math
import os
import uuid
from collections import Counter

from conftest import data_dir

from tablewright.plans import shoppers
from tablewright.session import shared_dir
from tablewright.sources.csv import read_csv, write_csv
from tablewright.sources.snapshot import cached_table
from tablewright.sources.versioned import VersionedTable

SCHEMA = "k bigint, code string, label string, x double, n int"
# Made-up rows for the test: codes with leading zeros, spaces, empty text, quotes, commas, NaN and nulls.
ROWS = [
    (1, "0100", " Female", 1.5, 3),
    (2, "010C", "Male ", float("nan"), None),
    (3, None, "", None, 0),
    (4, "LAR1", 'say "hi", then go', -0.0, 7),
    (5, "x" * 250, "line one\nline two", 1e300, -1),
]


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_csv_round_trip_keeps_text_nan_and_nulls(spark):
    path = shared_dir(spark, "csv_test", uuid.uuid4().hex)
    df = spark.createDataFrame(ROWS, SCHEMA)
    write_csv(df.coalesce(1), path, rows_per_file=2)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 3
    back = sorted(read_csv(spark, path, SCHEMA, multiline=True).collect())
    assert len(back) == len(ROWS)
    for got, want in zip(back, sorted(ROWS, key=lambda r: r[0])):
        assert all(same(g, w) for g, w in zip(got, want)), (got, want)


def test_an_export_leaves_the_one_before_readable(spark, tmp_path):
    first = shoppers.export_shoppers_csv(spark, data_dir("odd"), str(tmp_path))
    second = shoppers.export_shoppers_csv(spark, data_dir("odd"), str(tmp_path))
    rows = Counter(shoppers.shoppers(spark, data_dir("odd")).collect())
    assert Counter(first.collect()) == Counter(second.collect()) == rows
    newest = sorted(os.listdir(tmp_path))[-1]
    assert newest in second.inputFiles()[0]


def test_snapshot_built_once_then_served(spark):
    path = shared_dir(spark, "snap_test", uuid.uuid4().hex)
    calls = []

    def build():
        calls.append(1)
        return spark.range(5)

    assert cached_table(spark, path, build).count() == 5
    assert cached_table(spark, path, build).count() == 5
    assert len(calls) == 1
    cached_table(spark, path, build, refresh=True)
    assert len(calls) == 2
    for folder in os.listdir(path):
        os.remove(os.path.join(path, folder, "_SUCCESS"))
    assert cached_table(spark, path, build).count() == 5
    assert len(calls) == 3


def test_versioned_table_ignores_incomplete_versions(spark):
    table = VersionedTable(spark, shared_dir(spark, "ver_test", uuid.uuid4().hex), "id bigint")
    assert table.read().count() == 0
    table.commit(spark.range(3), 0)
    table.commit(spark.range(4), 1)
    newest = sorted(f for f in os.listdir(table.path) if f.startswith("v=1."))[0]
    os.remove(os.path.join(table.path, newest, "_SUCCESS"))
    assert table.latest() == 0 and table.read().count() == 3
    table.commit(spark.range(4), 1)
    table.commit(spark.range(6), 2)
    table.prune(keep=2)
    assert table.versions() == [1, 2] and table.read().count() == 6
    other = VersionedTable(spark, table.path, "id bigint")
    other.prune(keep=1)
    assert table.versions() == [1, 2]
