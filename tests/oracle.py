"""Comparison of a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(v, digits: int = 9):
    """A comparable form: null and NaN stay apart, numbers compare to ``digits`` significant digits."""
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, decimal.Decimal)):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        if v == 0:
            return ("num", 0.0)
        if v.is_integer() and abs(v) < 2 ** 53:
            return ("num", v)
        return ("num", float(f"{v:.{digits}g}"))
    if isinstance(v, dt.datetime):
        return ("time", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return ("val", str(v))


def normalized_rows(rows, digits: int = 6) -> list[tuple]:
    """Rows sorted by a coarse key, each paired with its exact values."""
    return sorted(((tuple(normalize(v, digits) for v in r), r) for r in rows), key=lambda x: repr(x[0]))


def _close(a, b, rel: float) -> bool:
    na, nb = normalize(a, 17), normalize(b, 17)
    if na[0] == "num" and nb[0] == "num":
        x, y = float(a), float(b)
        return abs(x - y) <= rel * max(abs(x), abs(y)) or abs(x - y) <= 1e-12
    return na == nb


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-9,
            columns: list[str] | None = None) -> tuple[bool, str]:
    """(equal, message): same column names (or the given subset, in order) and the same
    multiset of rows, numbers equal within a relative tolerance."""
    cur = con.execute(sql)
    sql_cols = [d[0] for d in cur.description]
    sql_rows = cur.fetchall()
    got_cols = spark_df.columns
    if columns is None:
        if [c.lower() for c in sql_cols] != [c.lower() for c in got_cols]:
            return False, f"columns differ: spark {got_cols} vs sql {sql_cols}"
        columns = got_cols
    si = [[c.lower() for c in sql_cols].index(c.lower()) for c in columns]
    got_rows = [tuple(r[c] for c in columns) for r in spark_df.collect()]
    sql_rows = [tuple(r[i] for i in si) for r in sql_rows]
    if len(got_rows) != len(sql_rows):
        return False, f"row counts differ: spark {len(got_rows)} vs sql {len(sql_rows)}"
    a, b = normalized_rows(got_rows), normalized_rows(sql_rows)
    bad = [(x[1], y[1]) for x, y in zip(a, b)
           if len(x[1]) != len(y[1]) or not all(_close(u, w, rel) for u, w in zip(x[1], y[1]))]
    if bad:
        return False, f"{len(bad)} rows differ, first: {bad[:2]}"
    return True, f"{len(got_rows)} rows equal"
