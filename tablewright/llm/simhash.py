"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints are compared only near anchors. Each half of a fingerprint (31 of
its 32 bits) is held against the code words of the Hamming code of length 31,
which cover all words within one bit. If two fingerprints differ in two bits or
fewer, one of their halves differs in at most one, and then both halves lie
within 1 + 1 bits of the code word nearest to either. So every fingerprint goes
to all code words within two bits of its halves (31 on average), and those at
one anchor are compared there. Each anchor names only the smallest fingerprint
of those it links, so a group of copies gives as many rows as it has members.

An anchor near very many fingerprints is split by the bits of the other half: in
three pieces of it, two linked fingerprints differ in two at most, so they meet
where the third is equal.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components
from tablewright.llm.shipping import ship_package
from tablewright.llm.texts import map_texts, number_rows
from tablewright.session import ensure_checkpoint_dir

MOST_BITS = 2
PAIRWISE = 256
# Fingerprints at an anchor from which on it may be split, and the number of words within two bits of one.
CROWDED = 50_000
WITHIN_TWO = 1 + 31 + 31 * 30 // 2
# The most anchors to be split that are broadcast, 8 bytes each.
MOST_BROADCAST = 1_000_000
# The most words between fingerprints that a task compares at once.
MOST_WORDS = 1 << 22
ROWS = 1 << 16
MIX = np.uint64(0x9E3779B97F4A7C15)


def fingerprint(text: str | None, words_each: int, seed: int = 42) -> int:
    """The SimHash of a text's shingles as a signed 64-bit integer.

    A-Z are lower-cased, words end at ASCII white space, and repeated shingles
    count again. A text of fewer words is one shingle; one without words has
    fingerprint 0. A bit is set if it is set in over half of the hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - words_each + 1)
    votes = np.zeros(64, "int64")
    for start in range(0, n, ROWS):
        part = words[start:min(start + ROWS, n) + words_each - 1]
        shingles = map(b" ".join, zip(*[part[k:] for k in range(words_each)])) if len(words) >= words_each else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(s, seed) for s in shingles], "<u8")
        votes += np.unpackbits(hashes.view("uint8").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="int64")
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words_each: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, fingerprint) of every whole text."""
    def make():
        return lambda texts: {"fingerprint": [fingerprint(t, words_each) for t in texts]}

    return map_texts(docs, text, [id], make, "fingerprint bigint")


def _anchors(half: Column) -> Column:
    """The code words within two bits of a 31-bit word.

    Bit positions count from 1, and a code word is one whose set positions have
    the exclusive or 0. Flipping two positions whose exclusive or is that of the
    word gives a code word; position 0 stands for no flip.
    """
    parity = [sum(1 << p - 1 for p in range(1, 32) if p >> k & 1) for k in range(5)]
    syndrome = sum((F.bit_count(half.bitwiseAND(m)) % 2 * (1 << k) for k, m in enumerate(parity)), F.lit(0))
    flips = F.expr("transform(sequence(0, 31), p -> IF(p = 0, 0L, shiftleft(1L, p - 1)))")

    def partner(p: Column) -> Column:
        return p.bitwiseXOR(syndrome)

    pairs = F.filter(F.expr("sequence(0, 31)"), lambda p: (p < partner(p)) | ((syndrome == 0) & (p == 0)))
    return F.transform(pairs, lambda p: half.bitwiseXOR(F.element_at(flips, p + 1)).bitwiseXOR(F.element_at(flips, partner(p) + 1)))


def _smallest_linked(values: np.ndarray, most: int) -> np.ndarray:
    """For ascending distinct fingerprints, the index of the smallest one linked to each, over any number of steps."""
    n = len(values)
    if n <= PAIRWISE:
        return _smallest_joined(n, *np.nonzero(np.bitwise_count(values[:, None] ^ values[None, :]) <= most))
    # Two values within two bits have a word between them that is one bit from each, or are one apart. Those words are
    # compared in parts, and what a part has joined is one value in the next.
    root, parts = np.arange(n), 65 * n // MOST_WORDS + 1
    for part in range(parts):
        near, owners = [], []
        for flip in (0, *(1 << k for k in range(64))):
            words = values ^ np.uint64(flip)
            own = np.flatnonzero((words * MIX >> np.uint64(32)) % np.uint64(parts) == part)
            near.append(words[own])
            owners.append(root[own])
        root = _smallest_joined(n, np.concatenate(owners), np.unique(np.concatenate(near), return_inverse=True)[1])[root]
    return root


def _smallest_joined(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n items, the smallest that it is joined to, if item a[i] belongs to group b[i] for every i."""
    root = np.arange(n)
    while True:
        shared = np.full(int(b.max(initial=0)) + 1, n)
        np.minimum.at(shared, b, root[a])
        new = root.copy()
        np.minimum.at(new, a, shared[b])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _link(batches, most: int):
    """(fingerprint, smallest linked) at each anchor; rows come sorted by anchor and fingerprint."""
    def links(anchor: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.diff(anchor, prepend=anchor[0] - 1 if len(anchor) else 0))
        ends = np.append(starts[1:], len(anchor))
        rows, roots = [], []
        for a, b in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
            own = value[a:b]
            root = _smallest_linked(own.view("uint64"), most)
            moved = root != np.arange(b - a)
            rows.append(own[moved])
            roots.append(own[root[moved]])
        none = np.zeros(0, "int64")
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate([none, *x])) for x in (rows, roots)], names=["a", "b"])

    held: list[tuple[np.ndarray, np.ndarray]] = []  # the anchor that may go on in the next batch
    for batch in batches:
        anchor, value = (batch.column(c).to_numpy() for c in ("anchor", "fingerprint"))
        if not len(anchor):
            continue
        last = np.searchsorted(anchor, anchor[-1])
        if last or held and held[0][0][0] != anchor[0]:
            done = [*held, (anchor[:last], value[:last])]
            yield links(*map(np.concatenate, zip(*done)))
            held = []
        held.append((anchor[last:], value[last:]))
    if held:
        yield links(*map(np.concatenate, zip(*held)))


def _split_crowded(near: DataFrame, prints: DataFrame, halves: list[Column]) -> DataFrame:
    """``near`` with three narrower places instead of each anchor that more than CROWDED fingerprints may share.

    Only halves that many fingerprints have are counted at anchors; all others together add at most CROWDED to one.
    """
    often = (prints.select(F.explode(F.array(*halves)).alias("half")).groupBy("half").count()
             .where(F.col("count") > CROWDED // WITHIN_TWO))
    crowded = (often.select(F.explode(_anchors(F.col("half"))).alias("anchor"), "count")
               .groupBy("anchor").agg(F.sum("count").alias("held")).where(F.col("held") > CROWDED)
               .select("anchor", F.lit(True).alias("split")).checkpoint())
    n = crowded.count()
    if not n:
        return near
    anchor, value = F.col("anchor"), F.col("fingerprint")
    other = F.when(anchor.bitwiseAND(1 << 31) == 0, F.shiftrightunsigned(value, 32)).otherwise(value)
    pieces = [F.shiftleft(F.shiftrightunsigned(other, 11 * k).bitwiseAND((1 << bits) - 1), 32).bitwiseOR(k + 1 << 43)
              for k, bits in enumerate((11, 11, 10))]
    places = F.when(F.col("split"), F.array(*pieces)).otherwise(F.array(F.lit(0).cast("bigint")))
    return (near.join(F.broadcast(crowded) if n <= MOST_BROADCAST else crowded, "anchor", "left")
            .select(anchor, value, F.explode(places).alias("place")).select(anchor.bitwiseOR(F.col("place")).alias("anchor"), value))


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """(node, root) of fingerprints with a smaller one in reach over links of two bits or fewer.

    ``prints`` has distinct, stored values in ``fingerprint``.
    """
    ship_package(prints.sparkSession)
    value = F.col("fingerprint")
    # The half's number goes into a bit that code words leave free.
    halves = [F.shiftrightunsigned(value, 32 * k).bitwiseAND(0x7FFFFFFF).bitwiseOR(k << 31) for k in (0, 1)]
    anchors = F.concat(*map(_anchors, halves))
    # Fingerprints are small and come in few partitions, but each is copied to some 60 anchors: deal them to all cores.
    tasks = max(prints.sparkSession.sparkContext.defaultParallelism, prints.rdd.getNumPartitions())
    near = prints.repartition(tasks, "fingerprint").select(F.explode(anchors).alias("anchor"), "fingerprint")
    near = _split_crowded(near, prints, halves)
    links = (near.repartition("anchor").sortWithinPartitions("anchor", "fingerprint")
             .mapInArrow(lambda batches: _link(batches, MOST_BITS), "a bigint, b bigint"))
    return connected_components(links)


def near_duplicates(docs: DataFrame, words_each: int = 3, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) of every document.

    ``component_id`` is the smallest id that links of at most two differing bits
    reach, the document's own included. Null and empty texts share fingerprint 0
    and are linked like any others. Rows without an id take part; a component in
    which no row has one has none. Repeated rows are returned as often as they come.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    own = docs.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    prints = fingerprints(own, words_each, "id", "text").checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first")).checkpoint()
    roots = link_fingerprints(distinct.select("fingerprint")).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    members = rooted.select("fingerprint", "root").join(firsts, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select(F.col("id").alias(id), "fingerprint", "component_id")


def one_of_each(docs: DataFrame, words_each: int = 3, text: str = "text") -> DataFrame:
    """The documents without near-duplicates: the first row of each group stays."""
    placed = number_rows(docs, "__row")
    groups = near_duplicates(placed, words_each, "__row", text)
    later = groups.where(F.col("__row") != F.col("component_id")).select("__row")
    return placed.join(later, "__row", "left_anti").drop("__row").select(*docs.columns)
