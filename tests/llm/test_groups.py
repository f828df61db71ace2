"""Sharding, near-duplicates, components and benchmark leaks, against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tablewright.llm import leaks, shards, simhash
from tablewright.llm.components import connected_components


def shard(table, n=4):
    return shards.shard_by_size(table, n, F.length(F.coalesce("text", F.lit(""))) + 1, F.xxhash64("text"), F.col("doc_id"))


def test_shards_are_even_and_gapless(spark, docs, odd_docs, no_docs):
    # A third of the rows are copies of one text.
    hot = docs.select("doc_id", "text").union(spark.range(500).select((F.col("id") + 10**6).alias("doc_id"), F.lit("one copied text " * 40)))
    for table in (hot, odd_docs):
        placed = shard(table).toPandas()
        assert len(placed) == table.count()
        for _, own in placed.groupby("shard"):
            assert sorted(own["slot"]) == list(range(len(own)))
        sizes = placed.groupby("shard")["size"].sum()
        assert sizes.max() - sizes.sum() / 4 <= placed["size"].max() + sizes.sum() / 100
    copies = shard(hot).groupBy("text").agg(F.count_distinct("shard").alias("n"), F.count("*").alias("rows"))
    assert copies.where("n > 1 and rows < 20").count() <= 3
    assert shard(no_docs).count() == 0


def test_anchors_are_the_code_words_within_two_bits(spark):
    def syndrome(word):
        out = 0
        for i in range(31):
            out ^= i + 1 if word >> i & 1 else 0
        return out

    words = [(random.Random(i).getrandbits(31),) for i in range(50)] + [(0,)]
    for word, anchors in spark.createDataFrame(words, "w bigint").select("w", simhash._anchors(F.col("w"))).collect():
        near = {word ^ a ^ b for a in (0, *(1 << i for i in range(31))) for b in (0, *(1 << i for i in range(31)))}
        assert sorted(anchors) == sorted(w for w in near if not syndrome(w))


def plain_fingerprint(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    """Smallest id reachable over fingerprints at most two bits apart."""
    values = sorted({f for _, f in rows})
    root = {f: f for f in values}

    def find(f):
        while root[f] != f:
            f = root[f]
        return f
    held = np.array(values, "uint64")
    for f in values:
        for other in held[np.bitwise_count(held ^ np.uint64(f)) <= 2].tolist():
            root[find(f)] = find(other)
    first = defaultdict(list)
    for i, f in rows:
        first[find(f)] += [] if i is None else [i]
    return Counter((i, min(first[find(f)], default=None)) for i, f in rows)


def test_near_duplicates(docs, odd_docs, no_docs):
    for table in (odd_docs, docs):
        rows = [(r.doc_id, plain_fingerprint(r.text or "")) for r in table.collect()]
        found = simhash.near_duplicates(table).collect()
        assert Counter((r.doc_id, r.fingerprint % 2**64) for r in found) == Counter(rows)
        assert Counter((r.doc_id, r.component_id) for r in found) == plain_groups(rows)
    assert simhash.near_duplicates(no_docs).count() == 0
    assert simhash.one_of_each(odd_docs).count() == len({c for _, c in plain_groups(
        [(i, plain_fingerprint(r.text or "")) for i, r in enumerate(odd_docs.collect())])})


def test_near_duplicates_beside_columns_of_the_same_names(odd_docs):
    clashing = odd_docs.withColumns({c: F.lit("x") for c in ("id", "fingerprint", "component_id", "root")})
    found = simhash.near_duplicates(clashing)
    assert Counter(found.collect()) == Counter(simhash.near_duplicates(odd_docs).collect())
    assert simhash.one_of_each(clashing.checkpoint()).columns == clashing.columns


def neighbours(n):
    """Random fingerprints, most of them within two bits of another."""
    rng = random.Random(n)
    values = {rng.getrandbits(64)}
    while len(values) < n:
        values.add(rng.choice(sorted(values)) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) ^ (rng.random() < .3) * 7)
    return sorted(values)


@pytest.mark.parametrize("crowded, broadcast", [(50_000, 10), (20, 10**6), (20, 0)])
def test_links_across_split_anchors(spark, monkeypatch, crowded, broadcast):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    monkeypatch.setattr(simhash, "MOST_BROADCAST", broadcast)
    values = neighbours(600)
    signed = np.array(values, "uint64").view("int64").tolist()
    first = plain_groups([(v, v) for v in values])
    found = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint").checkpoint()).collect()
    # Components are named by the smallest signed value here.
    groups, want = defaultdict(set), defaultdict(set)
    roots = dict(map(tuple, found))
    for v, s in zip(values, signed):
        groups[roots.get(s, s)].add(v)
    for v, root in first:
        want[root].add(v)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, want.values()))


@pytest.mark.parametrize("n, words", [(5, 1 << 22), (300, 1 << 22), (300, 1000)])
def test_links_at_an_anchor(monkeypatch, n, words):
    """All ways of comparing the values at one anchor, on a chain and on random neighbours."""
    monkeypatch.setattr(simhash, "MOST_WORDS", words)
    held = np.array(neighbours(n), "uint64")
    got = held[simhash._smallest_linked(held, 2)].tolist()
    want = plain_groups([(v, v) for v in held.tolist()])
    assert Counter(zip(held.tolist(), got)) == want


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100)] + [(200, 200 + i) for i in range(50)] + [(301, 300), (5, 5), (300, 301)]
    random.Random(0).shuffle(links)
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert got == {i: 0 for i in range(1, 101)} | {200 + i: 200 for i in range(1, 50)} | {301: 300}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_leaks(spark, odd_docs, no_docs):
    rng = random.Random(5)

    def words(n):
        return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]

    items = {0: words(40), 1: words(12), 2: words(6), 3: words(3), 4: words(200)}
    swapped = [w if i % 9 else "other" for i, w in enumerate(items[0])]
    rows = {10: words(300), 11: words(50) + items[0] + words(50), 12: words(9) + swapped, 13: items[1], 14: words(4) + items[2],
            15: words(20) + items[3], 16: words(30) + items[4][80:140], 17: [w for w in items[0] for w in (w, "x")]}
    table = spark.createDataFrame([(i, " ".join(w).upper()) for i, w in rows.items()] * 2, "doc_id bigint, text string")
    bench = spark.createDataFrame([(i, ", ".join(w)) for i, w in items.items()] + [(9, None), (None, "")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.first_word for r in leaks.find_leaks(table, bench).collect()}
    assert found == {(11, 0): 50, (12, 0): 9, (13, 1): 0, (14, 2): 4, (16, 4): -50}
    short = spark.createDataFrame([(n, " ".join(items[3][:n])) for n in range(4)] + [(4, "x " * 4)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.first_word for r in leaks.find_leaks(table, short, least_words=0).collect()}
    assert found == {(15, 1): 20, (15, 2): 20, (15, 3): 20}
    assert {r.doc_id for r in leaks.without_leaks(table.checkpoint(), bench).collect()} == {10, 15, 17}
    assert leaks.find_leaks(no_docs, bench).count() == 0
    assert leaks.find_leaks(odd_docs, bench).count() == 0
    assert leaks.find_leaks(table, bench.limit(0)).count() == 0


def test_leaks_with_any_fifth_of_the_words_replaced(spark):
    lengths = [*range(5, 12), 14, 15, 19, 20]
    items = {n: [f"w{n}x{k}" for k in range(n)] for n in lengths}
    rows = [(n, " ".join("other" if k in gone else w for k, w in enumerate(items[n])))
            for n in lengths for gone in combinations(range(n), n // 5)]
    table = spark.createDataFrame([(i, n, text) for i, (n, text) in enumerate(rows)], "doc_id bigint, n bigint, text string")
    bench = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id bigint, text string")
    found = leaks.find_leaks(table, bench)
    assert Counter(r.item_id for r in found.collect()) == Counter(n for n, _ in rows)


def test_a_very_long_item_and_many_items(spark):
    rng = random.Random(6)
    long, many = [f"w{rng.randrange(10**6)}" for _ in range(20_000)], [[f"v{i}x{k}" for k in range(20)] for i in range(5_000)]
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate([long, *many])], "item_id bigint, text string")
    table = spark.createDataFrame([(0, " ".join(long[7000:7050])), (1, " ".join(many[4000])), (2, "v1x1 v2x2 " * 9)],
                                  "doc_id bigint, text string")
    assert {(r.doc_id, r.item_id, r.first_word) for r in leaks.find_leaks(table, bench).collect()} == {(0, 0, -7000), (1, 4001, 0)}


def test_dropped_rows_stay_the_same_when_the_table_is_split_anew(spark, tmp_path):
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(40)) for _ in range(60)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(100 + i, texts[i]) for i in range(20)]
    spark.createDataFrame(rows, "doc_id bigint, text string").repartition(16, "doc_id").write.parquet(str(tmp_path / "docs"))
    table = spark.read.parquet(str(tmp_path / "docs"))
    bench = spark.createDataFrame(list(enumerate(texts[:20])), "item_id bigint, text string")
    most = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        single, clean = simhash.one_of_each(table), leaks.without_leaks(table, bench)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
        assert sorted(r.text for r in single.collect()) == sorted(texts)
        assert sorted(r.text for r in clean.collect()) == sorted(texts[20:])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", most)
