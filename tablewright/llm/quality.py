"""Quality rules whose cutoffs limit how many good documents they reject.

A rule rejects documents in which a signal, such as the share of symbols, is
above a cutoff. For each stratum (a language, a source), documents labelled good
show how often the rules would be wrong together. Rules are only used as long as
the exact binomial bound on that rate stays below the limit, with the chance of
error divided by the number of strata. So the limit holds for the verdict, in all
strata at once, with the stated confidence, and a stratum with too few labels
rejects nothing.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.distributions import f_upper_p
from tablewright.llm.texts import map_texts

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
_WHITE = b" \t\n\x0b\x0c\r"
_CONTINUED = bytes(range(0x80, 0xC0))
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _Hashes(dict):
    """The hash of each word, remembered for the first words of the process."""

    def __missing__(self, word: bytes) -> int:
        made = xxhash.xxh64_intdigest(word)
        if len(self) < 250_000:
            self[word] = made
        return made


_hashes = _Hashes()


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words stand in runs of ``window`` words that the text has twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(_hashes.__getitem__, words), "uint64", len(words))
    runs = np.zeros(n, "uint64")
    for k in range(window):
        runs = (runs ^ hashes[k:k + n]) * _MIX
        runs ^= runs >> np.uint64(29)
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    edges = np.zeros(len(words) + 1, "int64")
    edges[starts] += 1
    edges[starts + window] -= 1
    return int((np.cumsum(edges) > 0).sum())


SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stuttered")


def signals(text: str | None) -> tuple[int, ...]:
    """The SIGNALS of a text; ``n_stuttered`` counts words that equal the one before.

    Words end at ASCII white space. Lines without a word are not counted.
    """
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return (len(words), len(data.translate(None, _WHITE + _CONTINUED)), len(data) - len(data.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines),
            sum(map(eq, words, words[1:])))


def text_signals(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns with the signals of each whole text; null and empty texts have zeros.

    Repeated rows are measured one by one, and an empty table gives an empty one.
    """
    return map_texts(docs, text, keep, lambda: lambda texts: dict(zip(SIGNALS, zip(*map(signals, texts)))),
                     ", ".join(f"{n} bigint" for n in SIGNALS))


def _per(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


# Signals by rule; a rule rejects what is above its cutoff.
RULES = {
    "symbols": lambda: _per("n_symbols", "word_chars"),
    "duplicate_lines": lambda: _per("n_dup_lines", "n_lines"),
    "repeated_runs": lambda: _per("n_repeat_words", "n_words"),
    "stuttered_words": lambda: _per("n_stuttered", "n_words"),
    "long_words": lambda: _per("word_chars", "n_words"),
    "short_words": lambda: -_per("word_chars", "n_words"),
    "few_words": lambda: -F.col("n_words").cast("double"),
}

# Cutoffs that each rule may take.
CUTOFFS = {
    "symbols": [0.01, 0.02, 0.03, 0.05, 0.08, 0.12, 0.2],
    "duplicate_lines": [0.1, 0.2, 0.3, 0.5],
    "repeated_runs": [0.05, 0.1, 0.2, 0.3],
    "stuttered_words": [0.03, 0.05, 0.1, 0.2, 0.4],
    "long_words": [7.0, 8.0, 9.0, 10.0, 12.0, 15.0],
    "short_words": [-4.0, -3.5, -3.0, -2.5],
    "few_words": [-50.0, -40.0, -30.0, -20.0, -10.0],
}


def controlled_cutoffs(labelled: DataFrame, stratum: str, id: Column, good: Column, limit: float = 0.01,
                       error: float = 0.05) -> DataFrame:
    """(stratum, rule, cutoff, n, rejected): the rules to use in each stratum.

    ``labelled`` has the signals, ``id`` tells documents apart and ``good`` tells good
    ones from junk. Half of the documents, by a hash of ``id``, choose for each rule the
    cutoff that catches most junk while it rejects few good documents, and line up the
    rules by what they catch. The other half tests the line: a rule is used if, were the
    true rate of good documents that it or a rule before it rejects at ``limit`` or
    above, seeing as few of them as were seen (``rejected`` of ``n``) would have a chance
    of at most ``error`` divided by the number of strata. The line ends at the first rule
    that fails, so no rule adds to the chance of error. Null is a stratum of its own.
    """
    rows = labelled.select("*", good.cast("int").alias("__good"), (F.xxhash64(id, F.lit("half")) % 2 == 0).alias("__chooses"))
    tests = [F.struct(F.lit(rule).alias("rule"), F.lit(c).cast("double").alias("cutoff"),
                      (RULES[rule]() > c).cast("int").alias("rejects")) for rule in RULES for c in CUTOFFS[rule]]
    counts = (rows.where("__chooses").select(stratum, "__good", F.inline(F.array(*tests))).groupBy(stratum, "rule", "cutoff")
              .agg(F.sum("__good").alias("n"), F.sum(F.col("rejects") * F.col("__good")).alias("rejected"),
                   F.sum(F.col("rejects") * (1 - F.col("__good"))).alias("caught")))
    best = (counts.where((F.col("rejected") <= F.col("n") * (limit / 4)) & (F.col("caught") > F.col("rejected")))
            .groupBy(stratum, "rule").agg(F.max(F.struct("caught", "cutoff")).alias("best")))
    lines = best.groupBy(F.col(stratum).alias("__stratum")).agg(F.sort_array(F.collect_list(
        F.struct((-F.col("best.caught")).alias("order"), "rule", "best.cutoff"))).alias("line"))

    values = F.create_map(*[x for rule in RULES for x in (F.lit(rule), RULES[rule]().cast("double"))])
    breaks = F.transform("line", lambda r: F.coalesce(F.col("__values")[r["rule"]] > r["cutoff"], F.lit(False)))
    tested = (rows.where("NOT __chooses").withColumn("__values", values)
              .join(lines, F.col(stratum).eqNullSafe(F.col("__stratum")))
              .select(stratum, "__good", F.array_position(breaks, True).alias("first"), F.posexplode("line").alias("at", "r"))
              .groupBy(stratum, "at", "r.rule", "r.cutoff")
              .agg(F.sum("__good").alias("n"),
                   F.sum(F.when(F.col("first").between(1, F.col("at") + 1), F.col("__good")).otherwise(0)).alias("rejected")))
    strata = labelled.select(F.count_distinct(F.coalesce(F.xxhash64(stratum), F.lit(0)))).first()[0]
    # P(at most k of n at rate p) is a beta tail, here asked for as the F tail with the same value.
    k, n = F.col("rejected"), F.col("n")
    ratio = F.lit(limit / (1 - limit)) * (n - k) / (k + 1)
    chance = F.when(k < n, f_upper_p(ratio, 2 * (k + 1), 2 * (n - k))).otherwise(F.lit(1.0))
    return (tested.withColumn("chance", chance).where(F.col("chance") <= error / max(1, strata))
            .select(stratum, "rule", "cutoff", "n", "rejected"))


def apply_cutoffs(docs: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """Adds ``rejected_by``, the sorted names of the rules that reject a document with signals."""
    wide = cutoffs.groupBy(F.col(stratum).alias("__stratum")).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("__cutoffs"))
    broken = [F.when(RULES[rule]() > F.col("__cutoffs")[rule], F.lit(rule)) for rule in sorted(RULES)]
    return (docs.join(wide, F.col(stratum).eqNullSafe(F.col("__stratum")), "left")
            .withColumn("rejected_by", F.array_compact(F.array(*broken))).drop("__stratum", "__cutoffs"))
