"""Reusable Column expressions.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; nothing evaluates in Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from reactorlens.functions.sql_text import quote

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when a double cell is NULL or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def present(c: str | Column) -> Column:
    """The cell as a number, or NULL when it is NULL or NaN, so aggregates skip it."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def all_present(cols: Iterable[str]) -> Column:
    """True when none of the given double cells is NULL or NaN."""
    return F.expr(" AND ".join(f"({quote(c)} IS NOT NULL AND NOT isnan({quote(c)}))" for c in cols))


def count_missing(cols: Iterable[str]) -> Column:
    """Number of NULL-or-NaN cells among the given double columns of a row."""
    return F.expr(" + ".join(f"CAST(({quote(c)} IS NULL OR isnan({quote(c)})) AS INT)" for c in cols))


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL (safe under ANSI mode)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour containing a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def hash_bucket(key: str | Column, seed: int, buckets: int = 10_000) -> Column:
    """Reproducible bucket in [0, buckets) of a key.

    The bucket is the first 8 hex digits of md5('<seed>:<key>') read as an unsigned
    integer, modulo ``buckets``. It depends only on the key, so it is the same on any
    partitioning, row order or engine that has md5.
    """
    text = F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % buckets
