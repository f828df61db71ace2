"""Quality of texts by a generalised additive model with pairwise interactions.

Each measure of a text's shape, such as the share of capitals, has a table with
one value for each range of the measure, and a few pairs of measures have a
table over both. A text's score follows from the sum of the values it falls on.
The tables are learned from labelled texts by boosting: shallow trees over one
measure at a time, in turn, each correct a little of what all others leave; then
the same over the pairs that explain most of the rest.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.shipping import ship_package
from tablewright.llm.texts import map_texts

MEASURES = ("words", "bytes_per_word", "capitals", "symbols", "bars", "marks", "digits", "distinct_words", "stutters",
            "most_common_word", "repeated_lines", "words_per_line")

_CAPITALS = slice(65, 91)
_LETTERS = [*range(65, 91), *range(97, 123), *range(0x80, 0x100)]
_SYMBOLS = list(b"#$%&*+<=>@\\^_`{}~")


def shape(text: str | None) -> list[float]:
    """The MEASURES of a text; all are 0 for null, empty and blank ones."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * len(MEASURES)
    n = len(words)
    held = np.bincount(np.frombuffer(data, "uint8"), minlength=256)
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    counts = Counter(words)
    return [n, len(data) / n, held[_CAPITALS].sum() / max(1, held[_LETTERS].sum()), held[_SYMBOLS].sum() / n,
            held[ord("|")] / n, held[list(b"!?")].sum() / n, held[48:58].sum() / len(data), len(counts) / n,
            sum(map(eq, words, words[1:])) / n, max(counts.values()) / n, 1 - len(set(lines)) / len(lines), n / len(lines)]


def text_shapes(docs: DataFrame, keep: Sequence[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns with ``shape``, the MEASURES of each whole text. Every row is measured on its own."""
    return map_texts(docs, text, keep, lambda: lambda texts: {"shape": [shape(t) for t in texts]}, "shape array<double>")


@dataclass(frozen=True)
class AdditiveModel:
    """``start`` plus one value from each table gives the logarithm of the odds."""
    start: float
    edges: list[np.ndarray]  # ascending; a value's range is the number of edges below it
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance, from 0 to 1, that each row of measures is a good one."""
        codes = _codes(rows, self.edges)
        total = np.full(len(rows), self.start)
        for code, table in zip(codes, self.tables):
            total += table[code]
        for i, j, table in self.pairs:
            total += table[_coarse(codes[i], self.edges[i]), _coarse(codes[j], self.edges[j])]
        return 1 / (1 + np.exp(-total))


COARSE = 8


def _codes(rows: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [np.searchsorted(e, rows[:, k]) for k, e in enumerate(edges)]


def _coarse(code: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Ranges joined to at most COARSE wider ones, for pairs."""
    return code if len(edges) < COARSE else code * COARSE // (len(edges) + 1)


def _split(slope: np.ndarray, weight: np.ndarray, least: float) -> tuple[float, int]:
    """(gain, place) of the best cut of a row of ranges; place 0 if none helps."""
    g, h = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    if not len(g):
        return 0.0, 0
    whole_g, whole_h = slope.sum(), weight.sum()
    gain = g ** 2 / (h + 1) + (whole_g - g) ** 2 / (whole_h - h + 1) - whole_g ** 2 / (whole_h + 1)
    gain[(h < least) | (whole_h - h < least)] = 0
    best = int(np.argmax(gain))
    return (float(gain[best]), best + 1) if gain[best] > 1e-9 else (0.0, 0)


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int, least: float) -> np.ndarray:
    """A shallow tree over the ranges of one measure, or over the cells of two: a value for each."""
    best = max(((*_split(slope.sum(axis=rest), weight.sum(axis=rest), least), axis) for axis, rest in
                ([(0, ())] if slope.ndim == 1 else [(0, 1), (1, 0)])), key=lambda b: b[0]) if depth else (0.0, 0, 0)
    _, place, axis = best
    if not place:
        return np.full(slope.shape, slope.sum() / (weight.sum() + 1))
    sides = zip(np.split(slope, [place], axis), np.split(weight, [place], axis))
    return np.concatenate([_tree(s, w, depth - 1, least) for s, w in sides], axis)


def fit_additive(rows: np.ndarray, good: np.ndarray, ranges: int = 32, rounds: int = 150, rate: float = 0.1,
                 pairs: int = 6, least: float = 2.0) -> AdditiveModel:
    """Learn the tables from rows of measures with labels 1 and 0.

    ``rounds`` trees are grown for each measure, then for each of the ``pairs`` most
    telling pairs. No part of a tree rests on rows of less than ``least`` in weight.
    Eight good rows and two bad ones are assumed beforehand, so without labels every
    text scores 0.8.
    """
    start = float(np.log((good.sum() + 8) / (len(good) - good.sum() + 2)))
    edges = [np.unique(np.quantile(column, np.arange(1, ranges) / ranges, method="lower")) if len(rows) else np.zeros(0)
             for column in rows.T]
    codes = _codes(rows, edges)
    tables = [np.zeros(len(e) + 1) for e in edges]
    total = np.full(len(rows), start)

    def sums(cells: np.ndarray, shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        n = int(np.prod(shape))
        return (np.bincount(cells, good - p, n).reshape(shape), np.bincount(cells, p * (1 - p), n).reshape(shape))

    def boost(cells: list[np.ndarray], grown: list[np.ndarray], depth: int) -> None:
        for _ in range(rounds):
            for own, table in zip(cells, grown):
                step = rate * np.clip(_tree(*sums(own, table.shape), depth, least), -4, 4)
                table += step
                total[:] += step.ravel()[own]

    boost(codes, tables, 2)
    coarse = [_coarse(c, e) for c, e in zip(codes, edges)]
    widths = [min(len(e) + 1, COARSE) for e in edges]
    cells = {(i, j): coarse[i] * widths[j] + coarse[j] for i, j in combinations(range(len(edges)), 2)}

    def gain(pair: tuple[int, int]) -> float:
        slope, weight = sums(cells[pair], (widths[pair[0]], widths[pair[1]]))
        return float((slope * _tree(slope, weight, 2, least)).sum())

    chosen = sorted(sorted(cells), key=gain, reverse=True)[:pairs]
    found = [np.zeros((widths[i], widths[j])) for i, j in chosen]
    boost([cells[p] for p in chosen], found, 2)
    return AdditiveModel(start, edges, tables, [(i, j, table) for (i, j), table in zip(chosen, found)])


def fit_quality(shapes: DataFrame, labels: DataFrame, id: str = "doc_id", label: str = "quality",
                most: int = 20_000) -> AdditiveModel:
    """A model from the shapes of at most ``most`` labelled texts, picked by a hash of their ids.

    Rows with a null id or label teach nothing. A text with several labels counts as
    good only if all say so.
    """
    marked = (labels.where(F.col(id).isNotNull() & F.col(label).isNotNull()).groupBy(id)
              .agg(F.min(F.col(label).cast("int")).alias("good")))
    rows = (shapes.select(id, "shape").join(marked, id).orderBy(F.xxhash64(id), id, "shape").limit(most)
            .select("shape", "good").toArrow())
    measures = np.array(rows.column("shape").to_pylist(), "float64").reshape(-1, len(MEASURES))
    return fit_additive(measures, rows.column("good").to_numpy().astype("float64"))


def score_quality(shapes: DataFrame, model: AdditiveModel) -> DataFrame:
    """``shapes`` with ``score`` in place of ``shape``: the chance, from 0 to 1, that a text is good."""
    ship_package(shapes.sparkSession)
    others = [c for c in shapes.columns if c != "shape"]

    def run(batches):
        for batch in batches:
            held = batch.column(len(others)).flatten().to_numpy().reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(others)], pa.array(model.score(held))],
                                             names=[*others, "score"])

    kept = shapes.select(*[F.col(f"`{c}`") for c in others], "shape")
    return kept.mapInArrow(run, ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1]],
                                           "score double"]))
