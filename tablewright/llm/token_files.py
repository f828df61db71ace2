"""Binary files of token ids that training jobs read by position.

A file holds the ids of its documents one after another, then the documents'
boundaries and ids as Elias-Fano sequences, then a small trailer:

    ids | boundaries | document ids | trailer (JSON) | length of the trailer (4 bytes) | b"TOKS"

Ids take two bytes each when the vocabulary allows it, else four. A manifest
lists the files in order. Each attempt of a task writes a file of its own name
and only the manifest makes it count, so lost executors and repeated attempts
can't harm what is read; files of failed attempts may stay behind, unlisted.
"""

from __future__ import annotations

import json
import uuid

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.chunks import encoder, id_bytes
from tablewright.llm.elias_fano import EliasFano
from tablewright.llm.shipping import ship_package
from tablewright.llm.texts import BATCH_BYTES, byte_slices
from tablewright.session import ensure_checkpoint_dir

MAGIC = b"TOKS"
MANIFEST = "file string, number int, documents bigint, tokens bigint"


def _open(uri: str):
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(uri)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Encode every document, append ``end_id``, and write the ids to ``folder`` in ascending id order.

    Returns the stored manifest (file, number, documents, tokens). ``folder`` must
    be one that all executors reach. Document ids are integers; rows without one
    come first, and rows that share one follow each other in an order that their
    texts decide. Null and empty texts hold the end id alone. An empty table gives
    an empty manifest.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    keys = ["id", "tie", "row"]
    ranged = (docs.select(F.col(f"`{id}`").cast("bigint").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
              .withColumn("tie", F.xxhash64("text")).withColumn("row", F.monotonically_increasing_id())
              .repartitionByRange(*keys).sortWithinPartitions(*keys).select("id", "text"))

    def write(batches):
        ids = encoder(tokenizer, id_bytes)
        small = ids.tokenizer.get_vocab_size(with_added_tokens=True) <= 65536 and end_id < 65536
        kind = "<u2" if small else "<u4"
        end, number = id_bytes([end_id]), TaskContext.get().partitionId()
        lengths, owners, out = [0], [], None
        for batch in batches:
            for part in byte_slices(batch, "text", BATCH_BYTES):
                if out is None:
                    system, path = _open(f"{folder}/part-{number:05d}-{uuid.uuid4().hex[:12]}.tokens")
                    system.create_dir(path.rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(path, compression=None)
                owners += part.column(0).to_pylist()
                for doc in part.column(1).to_pylist():
                    made = np.frombuffer(ids.ids(doc or "") + end, "<u4")
                    out.write(made.astype(kind).tobytes())
                    lengths.append(len(made))
        if out is None:
            return
        nameless = owners.count(None)
        tables = [EliasFano.of(np.cumsum(lengths)).to_bytes(), EliasFano.of(owners[nameless:]).to_bytes()]
        trailer = json.dumps({"kind": kind, "documents": len(owners), "without_id": nameless,
                              "tokens": sum(lengths), "tables": [len(t) for t in tables]}).encode()
        for piece in (*tables, trailer, len(trailer).to_bytes(4, "little"), MAGIC):
            out.write(piece)
        out.close()
        yield pa.RecordBatch.from_pydict({
            "file": [path.rpartition("/")[2]], "number": pa.array([number], pa.int32()),
            "documents": [len(owners)], "tokens": [sum(lengths)]})

    return ranged.mapInArrow(write, MANIFEST).checkpoint()


class TokenFile:
    """One file, read by position."""

    def __init__(self, uri: str):
        system, path = _open(uri)
        self.data = system.open_input_file(path)
        size = self.data.size()
        tail = self.data.read_at(8, size - 8)
        if tail[4:] != MAGIC:
            raise ValueError(f"{uri} is not a complete token file")
        n = int.from_bytes(tail[:4], "little")
        about = json.loads(self.data.read_at(n, size - 8 - n))
        self.kind, self.documents, self.without_id = np.dtype(about["kind"]), about["documents"], about["without_id"]
        at, tables = about["tokens"] * self.kind.itemsize, []
        for length in about["tables"]:
            tables.append(EliasFano.from_bytes(self.data.read_at(length, at)))
            at += length
        self.bounds, self.owners = tables

    def read(self, first: int, stop: int) -> tuple[list, np.ndarray, np.ndarray]:
        """Document ids, boundaries and token ids of the documents ``first`` to ``stop - 1``."""
        bounds = self.bounds.select(np.arange(first, stop + 1))
        width = self.kind.itemsize
        ids = np.frombuffer(self.data.read_at(int(bounds[-1] - bounds[0]) * width, int(bounds[0]) * width), self.kind)
        named = np.arange(max(first, self.without_id), stop) - self.without_id
        owners = [None] * (stop - first - len(named)) + (self.owners.select(named).tolist() if len(named) else [])
        return owners, bounds, ids


def read_token_files(manifest: DataFrame, folder: str, block: int = 256) -> DataFrame:
    """(id, start, n_tokens, ids) of every document in the listed files, in their order.

    ``start`` counts the ids of all documents before it, over all files. ``ids``
    are little-endian unsigned 32-bit integers. Each file is read by one task, in
    blocks of ``block`` documents.
    """
    spark = manifest.sparkSession
    ship_package(spark)
    files, before = [], 0
    for row in sorted(manifest.collect(), key=lambda r: r["number"]):  # one row per file
        files.append((row["number"], row["file"], before))
        before += row["tokens"]
    listed = spark.createDataFrame(files, "number int, file string, before bigint")
    listed = listed.repartitionByRange(max(1, len(files)), "number")

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                tokens = TokenFile(f"{folder}/{row['file']}")
                for first in range(0, tokens.documents, block):
                    owners, bounds, ids = tokens.read(first, min(first + block, tokens.documents))
                    made = ids.astype("<u4").tobytes()
                    cuts = (4 * (bounds - bounds[0])).tolist()
                    yield pa.RecordBatch.from_pydict({
                        "id": pa.array(owners, pa.int64()), "start": pa.array(bounds[:-1] + row["before"]),
                        "n_tokens": pa.array(np.diff(bounds)),
                        "ids": pa.array([made[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())})

    return listed.mapInArrow(read, "id bigint, start bigint, n_tokens bigint, ids binary")
