"""Seeded row hashes for repeatable sampling and splitting.

The hash of a row is the first 15 hex digits of ``md5('<seed>:<key>')`` read as
an integer (60 bits). It depends only on the seed and the key, never on the
partitioning or order of the rows, and DuckDB computes the same number with
``('0x' || substr(md5(s), 1, 15))::BIGINT``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60


def seeded_hash(key: Column, seed: int) -> Column:
    """The 60-bit hash of '<seed>:<key>'; a null key hashes like an empty one."""
    s = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    return F.conv(F.substring(F.md5(s), 1, 15), 16, 10).cast("bigint")


def hash_bucket(h: Column, bits: int) -> Column:
    """The leading ``bits`` bits of a seeded hash."""
    if bits <= 0:
        return F.lit(0).cast("bigint")
    return F.shiftright(h, HASH_BITS - bits)
