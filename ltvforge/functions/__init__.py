"""Column expressions used across jobs.  All are JVM-side built-ins."""

from ltvforge.functions.columns import (
    binary_label,
    calendar_split,
    clean_department_code,
    distinct_list,
    hash_bucket,
    hash_split,
    pad_code,
    round_half_even,
    utc_date,
)

__all__ = [
    "binary_label",
    "calendar_split",
    "clean_department_code",
    "distinct_list",
    "hash_bucket",
    "hash_split",
    "pad_code",
    "round_half_even",
    "utc_date",
]
