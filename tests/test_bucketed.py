"""Stores in buckets: merges leave other buckets alone, and refreshes read new files only."""

from __future__ import annotations

import glob
import os
import random
from collections import Counter

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from tablewright.plans import acquisition, refresh
from tablewright.plans import property_config as cfg
from tablewright.sources.tables import read_table
from tablewright.streaming import sales as jobs


def places(store):
    """{bucket: folder} of the newest version."""
    return {r["bucket"]: r["place"] for r in store.versions.read().collect()}


def test_a_merge_rewrites_only_its_buckets(spark, tmp_path):
    sales = read_table(spark, data_dir("sf0.01"), "predictions").select(*jobs.SALE_SCHEMA_COLUMNS)
    store = jobs.sales_store(spark, str(tmp_path))
    jobs.merge_sales(store, jobs.merge_latest_one, sales, 0)
    before, rows = places(store), store.read("sales")
    parcel = rows.first()["parcelid"]
    late = spark.sql(f"SELECT -1L id, {parcel}L parcelid, 0.5D logerror, DATE '2030-01-01' transactiondate")
    for _ in range(2):  # a replayed batch changes nothing more
        jobs.merge_sales(store, jobs.merge_latest_one, late, 1)
        after = places(store)
        assert [b for b in before if before[b] != after[b]] == store.buckets_of(late) and len(before) == 64
        want = [tuple(r) for r in rows.where(F.col("parcelid") != parcel).collect()] + [tuple(late.first())]
        assert Counter(map(tuple, store.read("sales").collect())) == Counter(want)
    once = Counter(map(tuple, store.read("sales").collect()))
    jobs.merge_sales(store, jobs.merge_latest_one, sales, 2)
    assert Counter(map(tuple, store.read("sales").collect())) == once


def test_refreshes_in_any_order_with_an_interruption(spark, tmp_path, monkeypatch):
    source = data_dir("sf0.01")
    lookups = {alias: read_table(spark, source, table) for table, _, _, alias in cfg.LOOKUPS}
    folders = {name: str(tmp_path / name) for name in ("property_records", "predictions")}
    parts = [(name, part) for name in folders for part in read_table(spark, source, name).randomSplit([1.0] * 3, seed=4)]
    for name, part in parts:
        part.limit(0).write.mode("append").parquet(folders[name])
    random.Random(3).shuffle(parts)
    store = refresh.acquired_store(spark, str(tmp_path / "store"), buckets=8)
    old = []
    for i, (name, part) in enumerate(parts):
        part.coalesce(1).write.mode("append").parquet(folders[name])
        # Files that were taken in are spoiled on purpose: a refresh must not read them again.
        for path in old:
            os.chmod(path, 0o644)
            with open(path, "wb") as fh:
                fh.write(b"no longer a table")
            crc = os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc")
            if os.path.exists(crc):
                os.remove(crc)
        if i == 3:
            with monkeypatch.context() as broken, pytest.raises(InterruptedError):
                broken.setattr(store.versions, "commit", lambda *_: (_ for _ in ()).throw(InterruptedError()))
                refresh.refresh_acquired_sales(store, *folders.values(), lookups)
        held = refresh.refresh_acquired_sales(store, *folders.values(), lookups)
        old = [p for f in folders.values() for p in glob.glob(f"{f}/*.parquet")]
    want = acquisition.acquire_latest(spark, source)
    assert held.columns == want.columns
    assert held.exceptAll(want).isEmpty() and want.exceptAll(held).isEmpty()
    version = store.latest()
    refresh.refresh_acquired_sales(store, *folders.values(), lookups)
    assert store.latest() == version
