"""Nearest places and imputed medians against brute force, on rows made up for the tests."""

from __future__ import annotations

import math
import random

import pytest
from tablewright.operators.impute import impute_medians

PLACE = "key long, lat double, lon double, size double, name string"
HOME = "id long, key long, lat double, lon double, size double"


def km(a, b):
    (lat1, lon1), (lat2, lon2) = a, b
    h = (math.sin(math.radians(lat1 - lat2) / 2) ** 2
         + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * math.sin(math.radians(lon1 - lon2) / 2) ** 2)
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def expected(homes, places, count=5):
    out = {}
    for i, key, lat, lon, size in homes:
        if None in (lat, lon, size) or math.isnan(lat) or not 0 < size < math.inf:
            continue
        near = sorted((km((lat, lon), (p[1], p[2])), p[0]) for p in places
                      if p[0] != key and abs(p[3] - size) <= size / 4)[:count]
        out.update({(i, n + 1): (k, d) for n, (d, k) in enumerate(near)})
    return out


def same(got, want):
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert all(got[k][1] == pytest.approx(want[k][1], abs=1e-6) for k in want)


def test_imputed_values_come_from_the_closest_level_that_has_any(spark):
    rows = [(1, 10, 1, 1.0, None), (2, 10, 1, 2.0, None), (3, 10, 1, 4.0, None), (4, 10, 1, 9.0, None),
            (5, 10, 1, None, None), (6, 11, 1, math.nan, None), (7, None, 2, None, None), (8, None, None, None, None),
            (9, 12, 3, 0.0, None), (9, 12, 3, 0.0, None)]
    df = spark.createDataFrame(rows, "id long, zip int, county int, area double, year int")
    got = sorted(tuple(r) for r in impute_medians(df, ["area", "year"], ["zip", "county"]).select(
        "id", "area", "year", "imputed").collect())
    assert got == [(1, 1.0, None, 0), (2, 2.0, None, 0), (3, 4.0, None, 0), (4, 9.0, None, 0), (5, 2.0, None, 1),
                   (6, 2.0, None, 1), (7, 1.0, None, 1), (8, 1.0, None, 1), (9, 0.0, None, 0), (9, 0.0, None, 0)]


def test_imputing_an_empty_table(spark):
    df = spark.createDataFrame([], "zip int, area double")
    assert impute_medians(df, ["area"], ["zip"]).collect() == []
