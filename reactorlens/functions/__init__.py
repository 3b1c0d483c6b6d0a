"""Column-expression helpers: JVM-side building blocks the operators share."""

from reactorlens.functions.columns import (
    all_present,
    count_missing,
    hash_bucket,
    is_missing,
    present,
    ratio,
    utc_date,
    utc_hour_start,
    utc_month,
)

__all__ = [
    "all_present",
    "count_missing",
    "hash_bucket",
    "is_missing",
    "present",
    "ratio",
    "utc_date",
    "utc_hour_start",
    "utc_month",
]
