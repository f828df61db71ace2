"""The Merkle manifest against a tree built level by level in Python."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tablewright.llm import jobs, manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The root of a list of digests, and for each its siblings on the way up."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for path, place in zip(paths, places):
            run = runs[place // 8]
            path += run[:place % 8] + run[place % 8 + 1:]
        nodes, places = [digest(*run) for run in runs], [p // 8 for p in places]
    return nodes[0], paths


def leaf_of(row):
    held = [row.doc_id, row.source, row.lang, row.n_chars, row.text]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in held])


def expected(rows):
    """(id, leaf, subroot, root, siblings' digest) of every row."""
    parts = defaultdict(list)
    for r in rows:
        parts[r.lang].append(((r.doc_id is not None, r.doc_id or 0), leaf_of(r), r.doc_id))
    order = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: climb([leaf for _, leaf, _ in sorted(parts[p], key=lambda x: x[:2])]) for p in order}
    root, tops = climb([trees[p][0] for p in order])
    return Counter((i, leaf, trees[p][0], root, digest(*path, *top)) for p, top in zip(order, tops)
                   for (_, leaf, i), path in zip(sorted(parts[p], key=lambda x: x[:2]), trees[p][1]))


def result_of(table):
    rows = table.withColumn("leaf", manifest.row_digest([F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]))
    held = manifest.merkle_manifest(rows, "lang", "doc_id", "leaf")
    assert held.where(manifest.fold(F.col("leaf"), F.col("siblings")) != F.col("root")).isEmpty()
    return Counter(map(tuple, held.select("doc_id", "leaf", "subroot", "root", manifest.siblings_digest(F.col("siblings"))).collect()))


def test_manifest_of_odd_rows(odd_docs, no_docs, docs):
    for table in (odd_docs, docs):
        assert result_of(table) == expected(table.collect())
    assert not result_of(no_docs)


@pytest.mark.parametrize("n", [1, 8, 65, 4097])
def test_trees_of_many_sizes(spark, n):
    """One part has n rows and the other five; columns have the names that the operator uses itself."""
    table = spark.range(n + 5).select(F.col("id").alias("doc_id"), F.when(F.col("id") < n, "x").alias("lang"),
                                      *[F.lit(None).cast("string").alias(c) for c in ("source", "text", "tree", "at", "hash")],
                                      F.lit(3).alias("n_chars"), F.lit(0).alias("n"))
    assert result_of(table) == expected(table.collect())


def test_changed_rows_are_found(spark, sf001):
    held = jobs.row_manifest(spark, sf001).toPandas()
    assert held.columns.tolist() == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").toPandas().set_index("doc_id")
    changed = docs[[zlib.crc32(str(i).encode()) % 3 == 0 for i in docs.index]]
    upper = changed[changed["text"].str.contains("[A-Z]", na=False)].index
    assert set(held[~held["verified"]]["doc_id"]) == set(upper) and len(upper) > 100
    assert (held["verified"] == (held["folded_root"] == held["root"])).all()
