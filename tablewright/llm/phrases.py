"""Frequent phrases whose words go together, counted by Rabin-Karp fingerprints.

Prefix sums of a polynomial over the bytes of a batch of texts give the
fingerprint of every word by one subtraction, and the same over the words gives
that of every phrase. Fingerprints are counted in each batch and then over a
shuffle. Phrases of three words and more only count where all their pairs of
words are frequent. In a last reading each batch points every frequent
fingerprint to one of its occurrences, holds all others against it word by word,
and gives out the text there; so phrases whose fingerprints collide are told
apart, and only frequent ones ever become text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.shipping import ship_package
from tablewright.llm.texts import TEXT, byte_slices
from tablewright.session import ensure_checkpoint_dir

LONGEST = 4
BLOCK_BYTES = 1 << 20
# Fingerprints that a task holds before it counts them.
HELD = 1 << 22
# Bits of the filters for each frequent fingerprint, and at most: fuller filters let more through, but lose nothing.
BITS_EACH = 16
MOST_BITS = 1 << 31

_U = np.uint64
_rng = np.random.default_rng(20)
# An odd base with its inverse, and a random value for each byte; A-Z count as a-z.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = _rng.integers(0, 1 << 63, 256, dtype="uint64") * _U(2) + _U(1)
_BYTES[65:91] = _BYTES[97:123]
# 0 for bytes of words, 1 for spaces and tabs, 2 for ends of a piece.
_KINDS = np.zeros(256, "uint8")
_KINDS[[0x20, 0x09]] = 1
_KINDS[list(b".,;:!?\n\x0b\x0c\r")] = 2


def _powers(base: int, n: int) -> np.ndarray:
    """The powers 0 to n - 1 of an odd number, modulo 2^64."""
    out = np.ones(n, "uint64")
    done = 1
    while done < n:
        more = min(done, n - done)
        out[done:done + more] = out[:more] * _U(pow(base, done, 1 << 64))
        done += more
    return out


class _Polynomial:
    """Prefix sums of value * base^place; any range's hash is a difference, shifted back to place 0."""

    up, down = _powers(_BASE, BLOCK_BYTES), _powers(_INVERSE, BLOCK_BYTES)

    def __init__(self, values: np.ndarray):
        n = len(values)
        if n > len(self.up):
            type(self).up, type(self).down = _powers(_BASE, 2 * n), _powers(_INVERSE, 2 * n)
        self.sums = np.zeros(n + 1, "uint64")
        np.cumsum(values * self.up[:n], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])


def _mixed(x: np.ndarray) -> np.ndarray:
    for _ in range(2):
        x = (x ^ x >> _U(32)) * _U(0xD6E8FEB86659FD93)
    return x ^ x >> _U(32)


class Words:
    """The words of a batch of texts: where they start and end in its bytes, their hashes and pieces."""

    def __init__(self, data: np.ndarray, text_starts: np.ndarray):
        found: list[tuple[np.ndarray, ...]] = []
        at, pieces, n = 0, 0, len(data)
        breaks = np.unique(text_starts[(text_starts > 0) & (text_starts < n)])
        while at < n:
            end = self._cut(data, at, breaks)
            kinds = _KINDS[data[at:end]]
            inside = kinds == 0
            own = breaks[(breaks > at) & (breaks < end)] - at
            begins = inside.copy()
            begins[1:] &= ~inside[:-1]
            begins[own] = inside[own]
            stops = inside.copy()
            stops[:-1] &= ~inside[1:]
            stops[own - 1] = inside[own - 1]
            starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
            ended = kinds == 2
            ended[own] = True
            # A break inside a text and the start of the next text both begin a new piece.
            piece = np.cumsum(ended, dtype="int64")
            hashes = _Polynomial(_BYTES[data[at:end]]).of(starts, ends)
            found.append((starts + at, ends + at, hashes, piece[starts] + pieces))
            pieces += int(piece[-1]) + int(end in breaks)
            at = end
        none = [np.zeros(0, t) for t in ("int64", "int64", "uint64", "int64")]
        self.data = data
        self.starts, self.ends, self.hashes, self.pieces = map(np.concatenate, zip(none, *found))
        self.polynomial = _Polynomial(self.hashes)

    @staticmethod
    def _cut(data: np.ndarray, at: int, breaks: np.ndarray) -> int:
        """Where a block of bytes from ``at`` on may end: before a byte that is in no word, or a new text."""
        end = at + BLOCK_BYTES
        while end < len(data):
            gaps = np.flatnonzero(_KINDS[data[end:end + BLOCK_BYTES]])
            nexts = breaks[np.searchsorted(breaks, end):][:1] - end
            places = [int(x[0]) for x in (gaps, nexts) if len(x)]
            if places and min(places) <= BLOCK_BYTES:
                return end + min(places)
            end += BLOCK_BYTES
        return len(data)

    def phrases(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, fingerprint) wherever ``n`` words stand in one piece."""
        last = len(self.hashes) - n + 1
        first = np.flatnonzero(self.pieces[:max(last, 0)] == self.pieces[n - 1:])
        return first, self.polynomial.of(first, first + n)

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """(number of each word, pointer to one occurrence of each number), by the text itself.

        Words with equal hashes are compared with the first of them, byte by byte.
        """
        _, pointer, number = np.unique(self.hashes, return_index=True, return_inverse=True)
        pointer, lengths = pointer.astype("int64"), self.ends - self.starts
        first = pointer[number]
        equal = lengths == lengths[first]
        for a in range(0, len(number), 1 << 18):
            rows = np.flatnonzero(equal[a:a + (1 << 18)]) + a
            size = lengths[rows]
            owner = np.repeat(np.arange(len(rows)), size)
            within = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
            differ = (_BYTES[self.data[self.starts[rows][owner] + within]]
                      != _BYTES[self.data[self.starts[first[rows]][owner] + within]])
            equal[rows[np.unique(owner[differ])]] = False
        others: dict[bytes, int] = {}
        more = []
        for i in np.flatnonzero(~equal).tolist():
            text = self.text(i, 1)
            if text not in others:
                others[text] = len(pointer) + len(more)
                more.append(i)
            number[i] = others[text]
        return number, np.concatenate([pointer, np.array(more, "int64")])

    def text(self, first: int, n: int) -> bytes:
        """A phrase in small letters A-Z, its words joined by single spaces."""
        spans = zip(self.starts[first:first + n].tolist(), self.ends[first:first + n].tolist())
        return b" ".join(self.data[a:b].tobytes() for a, b in spans).lower()


def _words_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, Words]]:
    """The words of a batch's texts, for each language on its own. Columns are language and text."""
    for part in byte_slices(batch, TEXT, 4 * BLOCK_BYTES):
        codes = part.column(0).dictionary_encode()
        numbers = codes.indices.to_numpy(zero_copy_only=False)
        for k, lang in enumerate(codes.dictionary.to_pylist()):
            texts = part.column(1).filter(pa.array(numbers == k)).drop_null().cast(pa.large_binary())
            if not len(texts):
                continue
            offsets = np.frombuffer(texts.buffers()[1], "int64", len(texts) + 1, texts.offset * 8)
            held = np.frombuffer(texts.buffers()[2] or b"", "uint8")[offsets[0]:offsets[-1]]
            yield lang, Words(held, offsets[:-1] - offsets[0])


class Frequent:
    """Two bit filters that let all frequent fingerprints through, and few others."""

    def __init__(self, packed: bytes):
        self.bits = np.frombuffer(packed, "uint8")
        self.size = _U(len(packed) * 4)

    def holds(self, prints: np.ndarray) -> np.ndarray:
        low, high = prints % self.size, (prints >> _U(32)) % self.size + self.size
        return self._set(low) & self._set(high)

    def _set(self, places: np.ndarray) -> np.ndarray:
        return (self.bits[places >> _U(3)] >> (places & _U(7)).astype("uint8") & 1).astype(bool)


def _filters(prints: DataFrame) -> bytes:
    """The filters of a table of fingerprints, sized by their number and packed before they leave the tasks."""
    n = prints.count()
    size = min(MOST_BITS // 2, 1 << max(10, (BITS_EACH * n // 2 - 1).bit_length()))
    value = F.col("print")
    low, high = value.bitwiseAND(size - 1), F.shiftrightunsigned(value, 32).bitwiseAND(size - 1) + size
    packed = (prints.select(F.explode(F.array(low, high)).alias("at"))
              .groupBy(F.shiftright("at", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, CAST(at & 63 AS INT)))").alias("bits")))
    words = np.zeros(size // 32, "int64")
    held = packed.toArrow()
    words[held.column("word").to_numpy()] = held.column("bits").to_numpy()
    return words.tobytes()


def _salt(lang: str, bits: int) -> tuple[np.uint64, np.uint64]:
    """What is added to the fingerprints of a language, and the mask that shortens them."""
    return _U(xxhash.xxh64_intdigest(lang)), _U((1 << bits) - 1)


def _count(texts: DataFrame, lengths: tuple[int, ...], pairs: bytes | None, bits: int) -> DataFrame:
    """(print, n) of the phrases of these lengths; with ``pairs``, of those whose pairs of words all pass that filter."""
    def run(batches):
        frequent = Frequent(pairs) if pairs else None
        held, size = [], 0

        def counted():
            prints, n = np.unique(np.concatenate(held), return_counts=True)
            for a in range(0, len(prints), 1 << 17):
                yield pa.RecordBatch.from_arrays([pa.array(prints[a:a + (1 << 17)].view("int64")), pa.array(n[a:a + (1 << 17)])],
                                                 names=["print", "n"])

        for batch in batches:
            for lang, words in _words_by_language(batch):
                salt, mask = _salt(lang, bits)
                if frequent:
                    first, made = words.phrases(2)
                    passes = np.zeros(len(words.hashes) + LONGEST, bool)
                    passes[first] = frequent.holds(made + salt & mask)
                for n in lengths:
                    first, made = words.phrases(n)
                    if frequent:
                        made = made[np.logical_and.reduce([passes[first + k] for k in range(n - 1)])]
                    held.append(made + salt & mask)
                    size += len(held[-1])
                if size >= HELD:
                    yield from counted()
                    held, size = [], 0
        if held:
            yield from counted()

    return texts.mapInArrow(run, "print bigint, n bigint").groupBy("print").agg(F.sum("n").alias("n"))


def _materialise(texts: DataFrame, frequent: bytes, bits: int) -> DataFrame:
    """(lang, phrase, words, n): exact counts of all phrases that the filter lets through, and of all words (phrase null)."""
    def run(batches):
        passes = Frequent(frequent)
        for batch in batches:
            for lang, words in _words_by_language(batch):
                salt, mask = _salt(lang, bits)
                number, _ = words.distinct()
                rows = {"phrase": [None], "words": [0], "n": [len(number)]}
                for n in range(1, LONGEST + 1):
                    first, made = words.phrases(n)
                    made = made + salt & mask
                    first, made = (x[passes.holds(made)] for x in (first, made))
                    while len(first):
                        # All occurrences are held against the one that their fingerprint points to.
                        _, pointer, group = np.unique(made, return_index=True, return_inverse=True)
                        same = np.logical_and.reduce([number[first + k] == number[first[pointer][group] + k] for k in range(n)])
                        rows["phrase"] += [words.text(i, n) for i in first[pointer].tolist()]
                        rows["n"] += np.bincount(group[same], minlength=len(pointer)).tolist()
                        rows["words"] += [n] * len(pointer)
                        first, made = first[~same], made[~same]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(rows["n"]), pa.string()), pa.array(rows["phrase"], pa.binary()).cast(pa.string()),
                     pa.array(rows["words"], pa.int32()), pa.array(rows["n"], pa.int64())], names=["lang", *rows])

    return (texts.mapInArrow(run, "lang string, phrase string, words int, n bigint")
            .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")))


def frequent_phrases(docs: DataFrame, least: int = 30, lang: str = "lang", text: str = "text", bits: int = 64) -> DataFrame:
    """(lang, phrase, words, n): every phrase of one to LONGEST words that occurs ``least`` times in its language.

    Texts are split into pieces at ``. , ; : ! ?`` and line breaks, and those into
    words at spaces and tabs; A-Z are lower-cased. Overlapping occurrences count.
    One more row for each language, with a null phrase of 0 words, counts all its
    words. Null and empty texts have no words, rows without a language count as
    ``und``, repeated rows count again, and other columns are not read. The result is
    stored. ``bits`` shortens fingerprints, which costs time but changes no result.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    texts = docs.select(F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und")).alias("lang"), F.col(f"`{text}`").cast("string").alias(TEXT))
    short = _count(texts, (1, 2), None, bits).where(F.col("n") >= least).checkpoint()
    long = _count(texts, tuple(range(3, LONGEST + 1)), _filters(short), bits).where(F.col("n") >= least)
    frequent = _filters(short.unionByName(long).checkpoint())
    return _materialise(texts, frequent, bits).where(F.col("phrase").isNull() | (F.col("n") >= least)).checkpoint()


def _times(count: Column, factor: int) -> Column:
    return count.cast("decimal(20,0)") * F.lit(factor).cast("decimal(7,0)")


def collocations(phrases: DataFrame, covered: int = 80) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of the phrases of two words and more, by how much their words keep together.

    ``phrases`` is as ``frequent_phrases`` returns it. A phrase occurs ``a`` times, in a
    language of ``n`` words. Cut in two, its parts occur ``l`` and ``r`` times, which
    gives the score 2,000,000 * a / (l + r), rounded down: a million if neither part
    occurs elsewhere. The cut with the lowest score counts, the first one on a tie.
    Phrases that stand inside a longer frequent one in ``covered`` percent of their
    places or more are left out.
    """
    totals = phrases.where("words = 0").select("lang", "n")
    counts = phrases.where("words > 0").select("lang", "phrase", "words", F.col("n").alias("a"),
                                               F.split("phrase", " ", -1).alias("w"))

    def joined(first: Column, n: Column) -> Column:
        return F.array_join(F.slice("w", first, n), " ")

    def part(left: bool, first: Column, n: Column) -> Column:
        return F.struct(F.lit(left).alias("left"), joined(first, n).alias("part"))

    k, words = F.col("k"), F.col("words")
    sides = (counts.where("words > 1").select("*", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
             .select("lang", "phrase", "a", "k", F.inline(F.array(part(True, F.lit(1), k), part(False, k + 1, words - k)))))
    known = counts.select("lang", F.col("phrase").alias("part"), F.col("a").alias("f"))
    cuts = (sides.join(known, ["lang", "part"]).groupBy("lang", "phrase", "a", "k")
            .agg(F.max(F.when(F.col("left"), F.col("f"))).alias("l"), F.max(F.when(~F.col("left"), F.col("f"))).alias("r"))
            .withColumn("score", F.expr("CAST(a AS DECIMAL(20,0)) * 2000000 DIV (l + r)")))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inside = F.flatten(F.transform(F.expr("sequence(2, words - 1)"), lambda n: F.transform(
        F.sequence(F.lit(1), words - n + 1), lambda first: joined(first, n))))
    longer = (counts.where("words > 2").select("lang", F.explode(inside).alias("phrase"), F.col("a").alias("f"))
              .groupBy("lang", "phrase").agg(F.max("f").alias("longer")))
    apart = F.coalesce(_times(F.col("longer"), 100) < _times(F.col("a"), covered), F.lit(True))
    return (scored.join(longer, ["lang", "phrase"], "left").where(apart).join(totals, "lang")
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def best_of_each(found: DataFrame, most: int) -> DataFrame:
    """The ``most`` best collocations of each language, with their ``rank``: by score, then ``a``, then text."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= most)
