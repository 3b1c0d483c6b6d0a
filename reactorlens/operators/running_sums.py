"""Running sums over groups of any size, without ordering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reactorlens.operators.joins import keyed_join
from reactorlens.session import checkpoint_dir


def running_sums(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """``rows`` with ``<column>_upto``, the sum over all rows of the same ``keys`` up to this
    one by ``order``, and ``<column>_total``, the sum over all of them. No two rows may agree
    in ``keys`` and ``order``; null is a key like any other.

    Rows are dealt by range and summed within each range. The result is checkpointed, so
    every later step sees the same ranges; their totals (a few rows per key) then give what
    comes before each.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(parts, *keys, *order).withColumn("_part", F.spark_partition_id())
    upto = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(c).over(upto).alias(f"_{c}_upto") for c in columns]).checkpoint()

    totals = local.groupBy(*keys, "_part").agg(*[F.sum(c).alias(c) for c in columns])
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_part",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}_before") for c in columns],
        *[F.sum(c).over(Window.partitionBy(*keys)).alias(f"{c}_total") for c in columns],
    )
    return keyed_join(local, offsets, [*keys, "_part"]).select(
        *rows.columns,
        *[(F.col(f"_{c}_before") + F.col(f"_{c}_upto")).alias(f"{c}_upto") for c in columns],
        *[f"{c}_total" for c in columns],
    )
