"""The corpus pipeline over tables with nulls, repeated rows and clashing columns."""

from __future__ import annotations

import os

import corpus_pipeline
from pyspark.sql import functions as F
from conftest import data_dir


def test_stages_on_odd_tables(spark, tmp_path):
    folder = data_dir("odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        if name != "packing":
            assert docs.columns == columns
            assert before * 0.7 < docs.count() <= before
            before = docs.count()
    assert docs.where("piece = 0").count() == before
    assert docs.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0


def test_stages_on_an_empty_table(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() == 0


def test_stages_beside_columns_of_the_same_names(spark, sf001):
    """Columns that operators use themselves, and none that counts characters."""
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).drop("n_chars").limit(200)
    docs = docs.withColumns({c: F.lit("x") for c in ("score", "signature", "fingerprint", "seed", "item", "id", "secrets")}).checkpoint()
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, sf001)
        assert kept.count() >= 150
        assert name == "packing" or kept.columns == docs.columns
