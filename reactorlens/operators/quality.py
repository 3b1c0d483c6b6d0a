"""Data-quality operators: missing cells, late deliveries, range checks, repeats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reactorlens.functions import count_missing, is_missing, ratio, utc_date
from reactorlens.operators.joins import broadcast_if_small


def missing_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row: per column, the number of cells that are NULL (or NaN, for float and
    double columns). Nothing is dropped or filled; one scan."""
    cols = list(cols or df.columns)
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    return df.agg(
        *[
            F.count_if(is_missing(c) if c in floating else F.col(c).isNull()).alias(c)
            for c in cols
        ]
    )


def missing_by_day(
    df: DataFrame,
    by: Sequence[str],
    day_of: str,
    cols: Sequence[str],
) -> DataFrame:
    """Per group and UTC day of ``day_of``: rows, incomplete rows, missing cells, rows
    without a label and rows without a reading time."""
    missing = count_missing(cols)
    return df.groupBy(*by, utc_date(day_of).alias("day")).agg(
        F.count("*").alias("rows"),
        F.count_if(missing > 0).alias("incomplete_rows"),
        F.sum(missing).cast("bigint").alias("missing_cells"),
        F.count_if(F.col("status").isNull()).alias("unlabelled_rows"),
        F.count_if(F.col("read_at").isNull()).alias("no_clock_rows"),
    )


def late_by(df: DataFrame, by: Sequence[str], late_after_seconds: int) -> DataFrame:
    """Per group: rows, rows without a reading time, rows delivered more than
    ``late_after_seconds`` after being read, their share, and the longest delay."""
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("read_at")
    return df.groupBy(*by).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("read_at").isNull()).alias("no_clock_rows"),
        F.count_if(delay_us > late_after_seconds * 1_000_000).alias("late_rows"),
        F.max(F.floor(delay_us / 1_000_000)).cast("bigint").alias("max_delay_seconds"),
    ).withColumn("late_share", ratio(F.col("late_rows"), F.col("rows")))


def out_of_range(df: DataFrame, ids: Sequence[str], channels: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cells that are numbers outside their channel's inclusive [valid_min, valid_max].

    The channel table is a reference table of one row per measurement column; once
    its size is checked it is broadcast and the readings are only streamed past it.
    """
    long = df.select(*ids, *cols).unpivot(list(ids), list(cols), "feature", "value")
    ranges = broadcast_if_small(channels.select(F.col("column_name").alias("feature"), "valid_min", "valid_max"))
    return (
        long.join(ranges, "feature")
        .where(~is_missing("value") & ((F.col("value") < F.col("valid_min")) | (F.col("value") > F.col("valid_max"))))
        .select(*ids, "feature", "value", "valid_min", "valid_max")
    )


def out_of_range_rate(
    df: DataFrame, by: Sequence[str], day_of: str, channels: DataFrame, cols: Sequence[str]
) -> DataFrame:
    """Per group, UTC day of ``day_of`` and measurement: cells holding a number, cells
    outside the channel's inclusive [valid_min, valid_max], and their share.

    The unpivot is a single Expand and the channel table is broadcast once its size is
    checked, so the readings are shuffled only as partial counts per group, day and
    measurement.
    """
    long = df.select(*by, utc_date(day_of).alias("day"), *cols).unpivot([*by, "day"], list(cols), "feature", "value")
    ranges = broadcast_if_small(channels.select(F.col("column_name").alias("feature"), "valid_min", "valid_max"))
    v = F.col("value")
    number = ~is_missing("value")
    outside = number & ((v < F.col("valid_min")) | (v > F.col("valid_max")))
    return (
        long.join(ranges, "feature")
        .groupBy(*by, "day", "feature")
        .agg(F.count_if(number).alias("cells"), F.count_if(outside).alias("out_of_range"))
        .withColumn("out_of_range_share", ratio(F.col("out_of_range"), F.col("cells")))
    )


def duplicates(df: DataFrame, key: str, version_cols: Sequence[str], order_col: str) -> DataFrame:
    """Keys stored in more than one row: number of copies, number of distinct versions
    (all columns compared, NULL equal to NULL and NaN to NaN) and the first and last
    ``order_col``.

    Repeated keys are found from the key alone, counted before the shuffle. Only their
    rows are then compared, grouping NULLs and NaNs as equal, so the other columns of the
    rest of the table are never moved.
    """
    repeated = df.groupBy(F.col(key).alias("_repeated")).count().where("count > 1").select("_repeated")
    repeated = broadcast_if_small(repeated)
    rows = df.join(repeated, df[key].eqNullSafe(repeated["_repeated"]), "left_semi")
    per_version = rows.groupBy(key, *[c for c in version_cols if c != key]).agg(
        F.count("*").alias("_copies"),
        F.min(order_col).alias("_first"),
        F.max(order_col).alias("_last"),
    )
    out = per_version.groupBy(key).agg(
        F.sum("_copies").cast("bigint").alias("copies"),
        F.count("*").alias("versions"),
        F.min("_first").alias(f"first_{order_col}"),
        F.max("_last").alias(f"last_{order_col}"),
    )
    return out.where(F.col("copies") > 1)


def corrections(df: DataFrame, key: str, order_col: str, keep: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Cells that a later copy of a row changed: ``key``, ``corrected_at`` (the later copy's
    ``order_col``), ``feature``, ``keep`` of the later copy, ``old_value`` and ``new_value``.

    NULL equals NULL and NaN equals NaN. Most rows are delivered once, so those with several
    times of delivery are found from the two key columns alone; only they are compared.
    """
    times = df.groupBy(F.col(key).alias("_key")).agg(F.min(order_col).alias("_first"), F.max(order_col).alias("_last"))
    copies = df.join(times.where("_first < _last"), F.col(key).eqNullSafe(F.col("_key")), "left_semi")
    in_time = Window.partitionBy(key).orderBy(order_col)
    cells = [F.struct(F.lit(c).alias("feature"), F.col(f"_old.{c}").alias("old_value"), F.col(c).alias("new_value")) for c in cols]
    compared = copies.withColumn("_old", F.lag(F.struct(*cols)).over(in_time)).where(F.col("_old").isNotNull())
    changed = F.filter(F.array(*cells), lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    return compared.select(key, F.col(order_col).alias("corrected_at"), *keep, F.inline(changed)).select(
        key, "corrected_at", "feature", *keep, "old_value", "new_value"
    )
