"""Projections, filters and wide/long reshaping."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_long(df: DataFrame, ids: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per input row and column: ``ids``, ``feature`` (the column name) and
    ``value`` (as double, NULL and NaN kept). A single Expand, no shuffle."""
    casted = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols])
    return casted.unpivot(list(ids), list(cols), "feature", "value")


def to_wide(long: DataFrame, ids: Sequence[str], features: Sequence[str], value: str = "value") -> DataFrame:
    """Undo ``to_long``: one row per ``ids``, one column per feature.

    One aggregation over ``ids`` fills all columns, so cells stored near each other are put
    together before the shuffle, which then moves wide rows instead of single cells.
    """
    return long.groupBy(*ids).agg(*[F.max(F.when(F.col("feature") == f, F.col(value))).alias(f) for f in features])


def select_features(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep only the measurement columns, in the given order, values unchanged."""
    return df.select(*cols)


def filter_class(df: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """Rows where every column named in ``conditions`` equals its value exactly; NULL never
    matches. A scored table's true positives, say, are two conditions.

    The equalities are plain predicates, so they are pushed into the Parquet scan.
    """
    return df.where(reduce(and_, [F.col(c) == F.lit(v) for c, v in conditions.items()], F.lit(True)))
