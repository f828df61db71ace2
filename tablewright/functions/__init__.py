"""Column expressions shared by the operators."""

from tablewright.functions.arithmetic import clamp, py_round_half_even, safe_ratio
from tablewright.functions.hashing import hash_bucket, seeded_hash
from tablewright.functions.labels import (
    collapse_categories,
    interval_labels,
    map_codes,
    right_closed_cut,
    sign_label,
)
from tablewright.functions.missing import (
    clean,
    clean_double,
    col,
    count_missing,
    count_present,
    fill_value,
    missing,
    present,
)

__all__ = [
    "clamp", "py_round_half_even", "safe_ratio", "hash_bucket", "seeded_hash",
    "collapse_categories", "interval_labels", "map_codes", "right_closed_cut", "sign_label",
    "clean", "clean_double", "col", "count_missing", "count_present", "fill_value",
    "missing", "present",
]
