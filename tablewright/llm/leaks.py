"""Benchmark passages inside training documents, found by spaced-seed hashes.

A mask is laid over each run of words and only the words under its ones are
hashed, so a passage is still found when a word under a zero was replaced. The
hashes of benchmark items and documents are joined, and around each hit the
document's words are compared with the item's, place by place.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.shipping import ship_package
from tablewright.llm.texts import TEXT, byte_slices, number_rows
from tablewright.session import ensure_checkpoint_dir

# The masks for items from a number of words on. Whichever fifth of an item's words was replaced (of 20 words, if it has
# more), one of its masks still fits somewhere between them.
MASKS = {
    1: ("1",),
    2: ("11",),
    3: ("111",),
    4: ("1111",),
    5: ("1111", "10111", "11011", "11101"),
    7: ("11111", "110111", "111011"),
    8: ("111111", "1101111", "1111011"),
    10: ("1110111", "11011011", "101101011", "111111", "110001111", "11100111"),
    15: ("1110111", "11011011", "101101011", "11000001111"),
}
WINDOW = 20
AGREE = 0.8
# Slots of each bit filter by the number of seeds, and at most; fuller filters let more through, but lose nothing.
SLOTS_EACH = 16
LEAST_BITS, MOST_BITS = 16, 30

_WORD = re.compile(r"\w+")
_MIX = np.uint64(0x9E3779B97F4A7C15)
MOST_WORDS = 250_000
MOST_ROWS = 1 << 14


class _Hashes(dict):
    """The hash of each word, remembered for the first MOST_WORDS words of the process."""

    def __missing__(self, word: str) -> int:
        made = xxhash.xxh64_intdigest(word)
        if len(self) < MOST_WORDS:
            self[word] = made
        return made


_hashes = _Hashes()


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each lower-cased word of the text, in order."""
    words = _WORD.findall((text or "").lower())
    return np.fromiter(map(_hashes.__getitem__, words), "uint64", len(words))


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash under the mask at each place where it fits."""
    n = len(words) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, "uint64")
    made = np.full(n, xxhash.xxh64_intdigest(mask), "uint64")
    for k, used in enumerate(mask):
        if used == "1":
            made = (made ^ words[k:k + n]) * _MIX
            made ^= made >> np.uint64(29)
    return made


def _passes(hashes: np.ndarray, bits: int, filters: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Whether both filters, of 2^bits bits each, hold the hash: one by its lowest bits, the other by its highest."""
    low, high = hashes & np.uint64((1 << bits) - 1), hashes >> np.uint64(64 - bits)
    return np.logical_and(*[(f[at >> np.uint64(3)] >> (at & np.uint64(7)).astype("uint8") & 1).astype(bool)
                            for f, at in zip(filters, (low, high))])


def _filter(slots: DataFrame, bits: int) -> bytes:
    """A bit filter of the numbers in ``slot``, packed into words of 64 bits before it leaves the tasks."""
    packed = slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(slot & 63 AS INT)))").alias("bits")).toArrow()
    words = np.zeros(1 << bits - 6, "int64")
    words[packed.column("word").to_numpy()] = packed.column("bits").to_numpy()
    return words.tobytes()


def _item_seeds(items: DataFrame, id: str, text: str, least_words: int) -> DataFrame:
    """(item, mask, seed, place, start, words) of every place: ``words`` are up to WINDOW of the item's around it."""
    kind = items.schema[id].dataType.simpleString()

    def make(batches):
        for batch in batches:
            for i, item in enumerate(batch.column(1).to_pylist()):
                words = word_hashes(item)
                compared = min(len(words), WINDOW)
                masks = MASKS[max(n for n in MASKS if n <= len(words))] if len(words) >= max(1, least_words) else ()
                for mask in masks:
                    made = seeds(words, mask)
                    for first in range(0, len(made), MOST_ROWS):
                        places = np.arange(first, min(first + MOST_ROWS, len(made)))
                        # The window moves inwards at the item's ends.
                        start = np.clip(places - WINDOW // 4, 0, len(words) - compared)
                        around = words[start[:, None] + np.arange(compared)].view("int64")
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array(np.full(len(places), i))), pa.array([mask] * len(places)),
                             pa.array(made[places].view("int64")), pa.array(places, pa.int32()), pa.array(start, pa.int32()),
                             pa.array(list(around), pa.list_(pa.int64()))],
                            names=["item", "mask", "seed", "place", "start", "words"])

    return (items.select(F.col(f"`{id}`"), F.col(f"`{text}`").cast("string"))
            .mapInArrow(make, f"item {kind}, mask string, seed bigint, place int, start int, words array<bigint>"))


def _document_seeds(docs: DataFrame, id: str, text: str, masks: list[str], bits: int,
                    filters: tuple[bytes, bytes]) -> DataFrame:
    """(doc, seed, at, around) for the places of documents that both filters let through.

    ``around`` holds the WINDOW words before the place and the 2 * WINDOW from it on, 0 where there are none.
    """
    kind = docs.schema[id].dataType.simpleString()

    def make(batches):
        held = tuple(np.frombuffer(f, "uint8") for f in filters)
        none = np.zeros(2 * WINDOW, "uint64")
        for batch in batches:
            for part in byte_slices(batch, TEXT):
                owners, found, places, around = [], [], [], []
                for i, doc in enumerate(part.column(1).to_pylist()):
                    words = word_hashes(doc)
                    for mask in masks:
                        made = seeds(words, mask)
                        at = np.flatnonzero(_passes(made, bits, held))
                        if len(at):
                            padded = np.concatenate([none[:WINDOW], words, none])
                            owners += [i] * len(at)
                            found += made[at].view("int64").tolist()
                            places += at.tolist()
                            around += list(padded[at[:, None] + np.arange(3 * WINDOW)].view("int64"))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owners, pa.int64())), pa.array(found, pa.int64()),
                     pa.array(places, pa.int32()), pa.array(around, pa.list_(pa.int64()))],
                    names=["doc", "seed", "at", "around"])

    return (docs.select(F.col(f"`{id}`"), F.col(f"`{text}`").cast("string").alias(TEXT))
            .mapInArrow(make, f"doc {kind}, seed bigint, at int, around array<bigint>"))


def find_leaks(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text", least_words: int = 5) -> DataFrame:
    """(id, item_id, agreeing, compared, first_word): each document with each benchmark item it repeats.

    Words are runs of letters and digits, lower-cased. An item counts as repeated
    where, around a seed hit, at least 80% of 20 of its words stand in the
    document at the same distances (of all its words, if it has fewer).
    ``agreeing`` and ``compared`` are those of the best such place, and
    ``first_word`` is where the item starts there, in words from 0 (negative if
    the document has lost its start). Items of fewer than ``least_words`` words are
    not looked for: a name or a short phrase is no sign that a document holds a
    benchmark. With a lower number, items of up to four words are found word for
    word. Null and empty texts give no rows; repeated rows give one.

    The benchmark's hashes first become two bit filters, sized by their number, which
    every task holds; they only spare the join hopeless rows.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    known = _item_seeds(items, item_id, item_text, least_words).checkpoint()
    masks = sorted(r["mask"] for r in known.select("mask").distinct().collect())
    bits = min(MOST_BITS, max(LEAST_BITS, (SLOTS_EACH * known.count()).bit_length()))
    filters = tuple(_filter(known.select(slot.alias("slot")), bits) for slot in (
        F.col("seed").bitwiseAND((1 << bits) - 1), F.shiftrightunsigned("seed", 64 - bits)))
    hits = _document_seeds(docs, id, text, masks, bits, filters).join(known.drop("mask"), "seed")
    own, compared = F.col("words"), F.size("words")
    theirs = F.slice("around", F.lit(WINDOW + 1) + F.col("start") - F.col("place"), compared)
    agreeing = F.size(F.filter(F.zip_with(own, theirs, lambda a, b: a == b), lambda same: same))
    checked = hits.select("doc", "item", agreeing.alias("agreeing"), compared.alias("compared"),
                          (F.col("at") - F.col("place")).alias("first_word"))
    best = F.max(F.struct("agreeing", "compared", (-F.col("first_word")).alias("first_word")))
    return (checked.where(F.col("agreeing") >= F.ceil(F.lit(AGREE) * F.col("compared")))
            .groupBy("doc", "item").agg(best.alias("best"))
            .select(F.col("doc").alias(id), F.col("item").alias(item_id), "best.agreeing", "best.compared",
                    (-F.col("best.first_word")).alias("first_word")))


def without_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text") -> DataFrame:
    """The documents that repeat no benchmark item."""
    placed = number_rows(docs, "__row")
    leaks = find_leaks(placed, items, "__row", text, item_id, item_text).select("__row").distinct()
    return placed.join(leaks, "__row", "left_anti").select(*docs.columns)
