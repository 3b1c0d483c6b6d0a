"""Feature preparation: latest copies, the labelled set, label encoding, feature
vectors, scaling and the reproducible train/test split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reactorlens.functions import all_present, hash_bucket
from reactorlens.schema import CLASSES, SPLIT_SEED, TRAIN_SHARE


def latest_copies(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per ``key``: the stored row with the greatest ``order_col``.

    A keyed ``max_by`` aggregation: one shuffle by key with map-side partial
    aggregation. Copies that tie on ``order_col`` are
    identical, so whichever wins is the same row.
    """
    rest = [c for c in df.columns if c != key]
    best = df.groupBy(key).agg(F.max_by(F.struct(*rest), order_col).alias("_r"))
    return best.select(key, *[F.col(f"_r.{c}").alias(c) for c in rest])


def labelled_set(
    df: DataFrame,
    cols: Sequence[str],
    key: str = "reading_id",
    order_col: str = "ingested_at",
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Latest copy of every reading, kept when its status is one of ``classes`` and no
    measurement is missing. The filter follows the de-duplication, so a reading whose
    latest copy lost its label is left out."""
    latest = latest_copies(df, key, order_col)
    return latest.where(F.col("status").isin(*classes) & all_present(cols))


def label_order(df: DataFrame, class_col: str = "status") -> DataFrame:
    """Numeric label per class: 0-based rank by row count descending, ties by name in
    code-point order. NULL classes are left out.

    The ranking window runs over the per-class counts only (one row per class).
    """
    counts = df.where(F.col(class_col).isNotNull()).groupBy(class_col).agg(F.count("*").alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col(class_col))
    return counts.withColumn("label", (F.row_number().over(w) - 1).cast("double"))


def label_expr(mapping: dict[str, float], class_col: str = "status") -> Column:
    """CASE expression mapping class names to labels (the class list is tiny); NULL for
    every row if there are no classes."""
    expr = None if mapping else F.lit(None).cast("double")
    for name, label in mapping.items():
        cond = F.col(class_col) == F.lit(name)
        expr = F.when(cond, F.lit(float(label))) if expr is None else expr.when(cond, F.lit(float(label)))
    return expr


def train_flag(key: str = "reading_id", seed: int = SPLIT_SEED, share: float = TRAIN_SHARE) -> Column:
    """True for training rows: the key's md5 bucket (0-9999) is below share * 10000.

    It depends only on the key, so the split is the same on any partitioning or row
    order, and unstratified."""
    return hash_bucket(key, seed) < int(round(share * 10_000))


def split_column(key: str | Column = "reading_id", seed: int = SPLIT_SEED) -> Column:
    return F.when(train_flag(key, seed), F.lit("train")).otherwise(F.lit("test"))


def feature_array(cols: Sequence[str]) -> Column:
    """The measurements as one array<double>, in the given order."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def stddevs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sample standard deviation of each column in one aggregation (one row)."""
    constant = lambda c: (F.count(c) > 1) & (F.min(c) == F.max(c))  # exactly 0, free of rounding noise
    return df.agg(F.count("*").alias("n"), *[F.when(constant(c), 0.0).otherwise(F.stddev_samp(c)).alias(c) for c in cols])


def scaled_array(cols: Sequence[str], sd: dict[str, float | None]) -> Column:
    """Each column divided by its standard deviation (no centring); 0.0 where it is 0."""
    parts = []
    for c in cols:
        s = sd.get(c)
        parts.append(F.lit(0.0) if not s else (F.col(c) / F.lit(float(s))))
    return F.array(*parts)
