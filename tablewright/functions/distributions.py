"""P-values of the t and F tests without SciPy.

Both tails reduce to the regularized incomplete beta function I_x(a, b), computed
here with the continued fraction of Abramowitz and Stegun 26.5.8 (modified Lentz
iteration) and ``math.lgamma``. Spark computes the moments of each test with
built-in aggregates; these vectorized pandas UDFs only finish the few aggregated
rows, one per group and test.
"""

from __future__ import annotations

import itertools
import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The UDFs below are shipped to Python workers by value, so executors need only
# NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TINY = 1e-300
_EPS = 1e-15


def _continued_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < _TINY, _TINY, d)
    d = 1.0 / d
    h = d.copy()
    active = np.ones_like(x, dtype=bool)
    for m in itertools.count(1):
        m2 = 2.0 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        h = np.where(active, h * d * c, h)
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        delta = d * c
        h = np.where(active, h * delta, h)
        active &= np.abs(delta - 1.0) >= _EPS
        if not active.any():
            break
    return h


def regularized_incomplete_beta(x, a, b) -> np.ndarray:
    """I_x(a, b) elementwise; NaN where an input is missing or out of range."""
    x = np.asarray(x, dtype="float64")
    a = np.asarray(a, dtype="float64")
    b = np.asarray(b, dtype="float64")
    x, a, b = np.broadcast_arrays(x, a, b)
    out = np.full(x.shape, np.nan)
    ok = np.isfinite(x) & np.isfinite(a) & np.isfinite(b) & (a > 0) & (b > 0) & (x >= 0) & (x <= 1)
    out[ok & (x == 0)] = 0.0
    out[ok & (x == 1)] = 1.0
    inner = ok & (x > 0) & (x < 1)
    if inner.any():
        xi, ai, bi = x[inner], a[inner], b[inner]
        lg = np.vectorize(math.lgamma, otypes=["float64"])
        log_front = lg(ai + bi) - lg(ai) - lg(bi) + ai * np.log(xi) + bi * np.log1p(-xi)
        front = np.exp(log_front)
        direct = xi < (ai + 1.0) / (ai + bi + 2.0)
        res = np.empty_like(xi)
        if direct.any():
            res[direct] = front[direct] * _continued_fraction(ai[direct], bi[direct], xi[direct]) / ai[direct]
        flip = ~direct
        if flip.any():
            res[flip] = 1.0 - front[flip] * _continued_fraction(bi[flip], ai[flip], 1.0 - xi[flip]) / bi[flip]
        out[inner] = np.clip(res, 0.0, 1.0)
    return out


def t_two_sided_p_values(t, v) -> np.ndarray:
    """Two-sided p of Student's t with v degrees of freedom: I(v / (v + t^2); v / 2, 1 / 2)."""
    t = np.asarray(t, dtype="float64")
    v = np.asarray(v, dtype="float64")
    with np.errstate(invalid="ignore", over="ignore"):
        x = np.where(np.isinf(t), 0.0, v / (v + t * t))
    return regularized_incomplete_beta(x, v / 2.0, 0.5)


def f_upper_p_values(f, d1, d2) -> np.ndarray:
    """Upper-tail p of F(d1, d2): I(d2 / (d2 + d1 f); d2 / 2, d1 / 2)."""
    f = np.asarray(f, dtype="float64")
    d1 = np.asarray(d1, dtype="float64")
    d2 = np.asarray(d2, dtype="float64")
    with np.errstate(invalid="ignore", over="ignore"):
        x = np.where(np.isinf(f), 0.0, d2 / (d2 + d1 * f))
    return regularized_incomplete_beta(x, d2 / 2.0, d1 / 2.0)


def _to_series(values: np.ndarray, index) -> pd.Series:
    s = pd.Series(values, index=index, dtype="float64")
    return s.where(~np.isnan(s), None)


@F.pandas_udf(T.DoubleType())
def _t_p_udf(t: pd.Series, v: pd.Series) -> pd.Series:
    return _to_series(t_two_sided_p_values(t.astype("float64"), v.astype("float64")), t.index)


@F.pandas_udf(T.DoubleType())
def _f_p_udf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return _to_series(f_upper_p_values(f.astype("float64"), d1.astype("float64"), d2.astype("float64")), f.index)


def t_two_sided_p(t: Column, v: Column) -> Column:
    """Column expression: two-sided t-test p-value (null when undefined)."""
    return _t_p_udf(t.cast("double"), v.cast("double"))


def f_upper_p(f: Column, d1: Column, d2: Column) -> Column:
    """Column expression: upper-tail F-test p-value (null when undefined)."""
    return _f_p_udf(f.cast("double"), d1.cast("double"), d2.cast("double"))
