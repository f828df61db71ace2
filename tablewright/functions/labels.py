"""Labelling expressions: category collapsing, code maps, signs and cuts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def collapse_categories(c: Column, keep: Sequence[str], other: str = "Other") -> Column:
    """Keep the listed labels; every other value, null included, becomes ``other``."""
    return F.when(c.isin(list(keep)), c).otherwise(F.lit(other))


def map_codes(c: Column, mapping: dict) -> Column:
    """Decode values through a literal map; unmapped values and nulls become null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), c)


def sign_label(c: Column, positive: str = "positive", negative: str = "negative") -> Column:
    """``positive`` when x >= 0, else ``negative`` (null and NaN included)."""
    x = F.nanvl(c.cast("double"), F.lit(None).cast("double"))
    return F.when(F.coalesce(x >= 0, F.lit(False)), F.lit(positive)).otherwise(F.lit(negative))


def right_closed_cut(c: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label x by the bin (e_i, e_{i+1}] holding it; at or below the first edge, above the last, or missing: null.

    Repeated edges leave their bin empty.
    """
    x = F.nanvl(c.cast("double"), F.lit(None).cast("double"))
    expr = None
    for i, label in enumerate(labels):
        lo, hi = float(edges[i]), float(edges[i + 1])
        cond = (x > F.lit(lo)) & (x <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def interval_labels(edges: Sequence[float]) -> list[str]:
    """'(a, b]' labels for right-closed bins, numbers written without a trailing '.0'."""
    def fmt(v: float) -> str:
        return str(int(v)) if float(v).is_integer() else repr(float(v))
    return [f"({fmt(edges[i])}, {fmt(edges[i + 1])}]" for i in range(len(edges) - 1)]
