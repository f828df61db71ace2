"""Best-fit packing of documents into training sequences of a fixed length.

Best fit decreasing takes pieces from the longest to the shortest and puts each
into the open sequence with the least room that still holds it. Pieces of one
length are interchangeable, and so are sequences with the same room, so the
plan needs only the number of pieces of each length, whatever the size of the
corpus: a segment tree over the possible rooms finds the tightest one in
logarithmic time, and takes a whole run of equal pieces at once. Spark counts
the lengths, numbers the pieces of each length, and looks each number up in the
plan. The result is that of a single packer over all documents.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.chunks import encoder, id_bytes
from tablewright.llm.shipping import ship_package
from tablewright.llm.texts import BATCH_BYTES, TEXT, byte_slices
from tablewright.session import ensure_checkpoint_dir


class RoomTree:
    """How many open sequences have each amount of room, with the tightest fit in logarithmic time."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)

    def add(self, room: int, sequences: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += sequences
            node >>= 1

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length`` that an open sequence has; None if none has."""
        node = length + self.leaves
        if self.open[node]:
            return length
        while node > 1 and (node & 1 or not self.open[node + 1]):
            node >>= 1
        if node <= 1:
            return None
        node += 1
        while node < self.leaves:
            node = 2 * node + (not self.open[2 * node])
        return node - self.leaves


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Where best fit decreasing puts the pieces, as runs (length, first piece, first sequence, offset).

    Pieces of a length are numbered from 0; those of a run go one each to
    sequences that follow one another. ``counts`` has the pieces of each length.
    """
    tree = RoomTree(capacity)
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # runs of sequences (first, how many) by room
    runs, sequences = [], 0

    def keep(room: int, first: int, n: int) -> None:
        if room and n:
            rooms[room].append((first, n))
            tree.add(room, n)

    for length in sorted((x for x in counts if counts[x]), reverse=True):
        piece, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first, n = capacity, sequences, left  # as many new ones as may be needed
            else:
                first, n = rooms[room].pop()
                tree.add(room, -n)
            # The tightest sequence stays the tightest until it has no room for this length.
            each = room // length
            full = min(n, left // each)
            rest = left - full * each if full < n else 0
            for start, some, pieces in ((first, full, each), (first + full, 1, rest)):
                for k in range(pieces if some else 0):
                    runs.append((length, piece, start, capacity - room + k * length))
                    piece += some
                keep(room - pieces * length, start, some if pieces else 0)
            used = full + (rest > 0)
            if first == sequences:
                sequences += used
            else:
                keep(room, first + used, n - used)
            left -= full * each + rest
    return runs


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, id: str = "doc_id",
                 text: str = "text", with_ids: bool = False) -> DataFrame:
    """(id, piece, start, length, ids_crc32) of every document's token ids, the end id included.

    Only documents of more than ``capacity`` tokens are cut; all their pieces but
    the first are full. ``with_ids`` adds the ids themselves as ``ids``, little-endian
    unsigned 32-bit integers. ``task`` and ``place`` number the pieces of a length
    within the task that made them.
    """
    ship_package(docs.sparkSession)
    kept = docs.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").cast("string").alias(TEXT))
    end = id_bytes([end_id])
    kind = kept.schema["id"].dataType.simpleString()
    names = ["piece", "start", "length", "ids_crc32", "task", "place", *["ids"] * with_ids]

    def cut(batches):
        ids, task, seen = encoder(tokenizer, id_bytes), TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            for part in byte_slices(batch, TEXT, BATCH_BYTES):
                rows, owners = [], []
                for i, doc in enumerate(part.column(1).to_pylist()):
                    made = ids.ids(doc or "") + end
                    total = len(made) // 4
                    cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        own = made[4 * a:4 * b]
                        rows.append((k, a, b - a, zlib.crc32(own), task, seen[b - a], *[own] * with_ids))
                        owners.append(i)
                        seen[b - a] += 1
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owners)), *[
                        pa.array(v, t) for v, t in zip(zip(*rows), [pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64(), pa.binary()])]],
                    names=["id", *names])

    return kept.mapInArrow(cut, f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, "
                                f"task int, place bigint" + ", ids binary" * with_ids)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces that have ``length``, ``task`` and ``place``.

    ``pieces`` is read more than once, so it must be stored. Lengths run from 1 to
    ``capacity``. An empty table gives an empty one.
    """
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    total = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = np.array(sorted(plan(total, capacity)), "int64").reshape(-1, 4)
    numbered = pieces.join(firsts, ["length", "task"]).withColumn("place", F.col("place") + F.col("first"))
    numbered = numbered.drop("first", "task")
    # Runs are sorted by length and piece; both fit one number, as a length has at most 2^40 pieces.
    keys = (runs[:, 0] << 40) + runs[:, 1]

    def look_up(batches):
        for batch in batches:
            length, place = (batch.column(c).to_numpy() for c in ("length", "place"))
            run = np.searchsorted(keys, (length << 40) + place, side="right") - 1
            made = [runs[run, 2] + place - runs[run, 1], runs[run, 3]]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, made)],
                                             names=[*batch.schema.names, "sequence_id", "offset"])

    schema = ", ".join(f"`{n}` {t}" for n, t in numbered.dtypes)
    return numbered.mapInArrow(look_up, f"{schema}, sequence_id bigint, offset bigint").drop("place")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, id: str = "doc_id",
                   text: str = "text", with_ids: bool = False) -> DataFrame:
    """Where each piece of each document stands in training sequences of at most ``capacity`` tokens.

    One row per piece: (id, piece, start, length, ids_crc32, sequence_id, offset),
    with ``ids`` if asked for. Each sequence is filled without gaps from offset 0.
    Null and empty texts are a single end id; repeated rows and ids are packed one by one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer, end_id, capacity, id, text, with_ids).checkpoint()
    return pack(pieces, capacity).withColumnRenamed("id", id)
