"""The additive quality model on held-out labels and on rows made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import additive, jobs


def test_shape():
    held = dict(zip(additive.MEASURES, additive.shape("Ab ab ab | é!\nx9 #\n\nx9 #")))
    assert held["words"] == 9 and held["bytes_per_word"] == 25 / 9 and held["capitals"] == 1 / 10
    assert held["symbols"] == 2 / 9 and held["bars"] == held["marks"] == held["stutters"] == 1 / 9
    assert held["distinct_words"] == 6 / 9 and held["most_common_word"] == 2 / 9
    assert held["repeated_lines"] == pytest.approx(1 / 3) and held["words_per_line"] == 3 and held["digits"] == 2 / 25
    assert additive.shape(None) == additive.shape("") == additive.shape(" \n") == [0.0] * len(additive.MEASURES)


def test_tables_find_single_and_joint_effects():
    """The first measure acts alone, the second and third only together."""
    x = np.random.default_rng(1).random((8000, len(additive.MEASURES)))
    good = ((x[:, 0] > .3) & ((x[:, 1] > .5) == (x[:, 2] > .5))).astype(float)
    model = additive.fit_additive(x[:6000], good[:6000])
    assert (1, 2) in [p[:2] for p in model.pairs]
    assert ((model.score(x[6000:]) > .5) == good[6000:]).mean() > .95
    # A score is the plain sum of one value from each table.
    for row, score in zip(x[:20], model.score(x[:20])):
        codes = [sum(e < v for e in edges) for v, edges in zip(row, model.edges)]
        total = model.start + sum(t[c] for t, c in zip(model.tables, codes))
        total += sum(t[codes[i] * 8 // len(model.tables[i]), codes[j] * 8 // len(model.tables[j])] for i, j, t in model.pairs)
        assert score == pytest.approx(1 / (1 + np.exp(-total)))


@pytest.mark.parametrize("labels, low, high", [([], .79, .81), ([0] * 400, 0, .1), ([1] * 400, .9, 1)])
def test_labels_of_one_kind_or_none(labels, low, high):
    x = np.random.default_rng(2).random((400, len(additive.MEASURES)))
    score = additive.fit_additive(x[:len(labels)], np.array(labels, float)).score(x)
    assert low <= score.min() and score.max() <= high


def test_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = jobs.quality_scores(spark, sf001)
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"]
    held = scored.where("held_out").join(labels, "doc_id").toPandas()
    assert (held["predicted"] == held["quality"]).mean() > .95
    assert (held["predicted"][held["quality"] == 1] == 1).mean() > .97


def test_odd_rows(odd_docs, no_docs):
    shapes = additive.text_shapes(odd_docs.withColumns({"shape": F.lit(1), "score": F.lit("x")}), ["doc_id"])
    labels = odd_docs.select("doc_id", F.when(F.col("doc_id") > 2, 1).alias("quality"))
    scored = additive.score_quality(shapes, additive.fit_quality(shapes, labels))
    assert scored.where("score between 0 and 1").count() == odd_docs.count()
    none = additive.text_shapes(no_docs, ["doc_id"])
    assert additive.score_quality(none, additive.fit_quality(none, labels)).count() == 0
