"""Whole-row extremes and keyed means: the large-input summary.

The greatest and least rows compare whole rows left to right (class label first,
then each measurement as a number), as a list comparison does; they are not
per-column extremes. A max or min of one struct is an ordinary mergeable aggregate,
so each task keeps only its current best row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reactorlens.functions import all_present, present


def _row(order_cols: Sequence[str]):
    return F.struct(*[F.col(c).alias(c) for c in order_cols])


def _eligible(order_cols: Sequence[str], label: str):
    return F.col(label).isNotNull() & all_present([c for c in order_cols if c != label])


def max_row(df: DataFrame, order_cols: Sequence[str], label: str = "status") -> DataFrame:
    """The greatest complete row under the left-to-right order; no row when none is complete."""
    best = df.where(_eligible(order_cols, label)).agg(F.max(_row(order_cols)).alias("_r"))
    return best.where(F.col("_r").isNotNull()).select("_r.*")


def min_row(df: DataFrame, order_cols: Sequence[str], label: str = "status") -> DataFrame:
    """The least complete row under the left-to-right order; no row when none is complete."""
    best = df.where(_eligible(order_cols, label)).agg(F.min(_row(order_cols)).alias("_r"))
    return best.where(F.col("_r").isNotNull()).select("_r.*")


def extremes_report(df: DataFrame, label: str, cols: Sequence[str]) -> DataFrame:
    """Greatest row, least row and per-class means stacked under the column names.

    A single aggregation per class keeps that class's greatest and least complete rows and
    its means; the overall extremes are then taken over the few class rows. The two branches
    scan the table once each, unless Spark reuses the first one's shuffle.
    """
    order = [label, *cols]
    eligible = _eligible(order, label)
    per_class = df.groupBy(label).agg(
        F.max(F.when(eligible, _row(order))).alias("_max"),
        F.min(F.when(eligible, _row(order))).alias("_min"),
        *[F.avg(present(c)).alias(c) for c in cols],
    )
    ends = per_class.agg(F.max("_max").alias("max_row"), F.min("_min").alias("min_row"))
    rows = F.array(
        *[F.struct(F.lit(name).alias("statistic"), F.col(name).alias("_r")) for name in ("max_row", "min_row")]
    )
    extremes = (
        ends.select(F.inline(rows))
        .where(F.col("_r").isNotNull())
        .select("statistic", *[F.col(f"_r.{c}").alias(c) for c in order])
    )
    means = per_class.select(F.lit("mean").alias("statistic"), label, *cols)
    return extremes.unionByName(means)
