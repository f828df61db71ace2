"""Arithmetic that never throws or yields infinity under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when either side is null or NaN, the divisor is 0, or the result is infinite."""
    n = F.nanvl(num.cast("double"), F.lit(None).cast("double"))
    d = F.nanvl(den.cast("double"), F.lit(None).cast("double"))
    r = F.try_divide(n, F.when(d != 0, d))
    return F.when(F.abs(r) != F.lit(float("inf")), r)


def clamp(c: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def py_round_half_even(x: float) -> int:
    """Python's round(): halves go to the even neighbour (0.5 -> 0, 2.5 -> 2)."""
    return int(round(x, 0))
