"""How well one measurement alone separates two classes.

For each column, the single cut that best splits the two classes: predict the
positive class for values below the threshold (or at or above it, whichever is
better), over the rows of either class whose cell holds a number. Every distinct
value is a candidate threshold, so the answer is exact.

That needs, for every distinct value, how many rows of each class lie below it: a
prefix sum over the sorted values of a column, which may hold about as many distinct
values as the table has rows. It is computed without ranking a column in one task:

1. Rows are counted per (column, value, class), combined map-side.
2. ``running_sums`` adds the counts up over ranges of the sorted values.
3. The best candidate per column is a mergeable max over (correct rows, -threshold).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reactorlens.functions import present, ratio
from reactorlens.operators.reshape import to_long
from reactorlens.operators.running_sums import running_sums


def running_counts(long: DataFrame, is_positive: Column, partitions: int | None = None) -> DataFrame:
    """For every ``feature`` and distinct ``value`` of ``long``: ``pos`` and ``neg`` (rows for
    which ``is_positive`` holds, and the others), ``pos_upto`` and ``neg_upto`` (the same
    over all values up to this one), ``pos_total`` and ``neg_total``."""
    counts = long.groupBy("feature", "value").agg(
        F.count_if(is_positive).alias("pos"), F.count_if(~is_positive).alias("neg")
    )
    return running_sums(counts, ["feature"], ["value"], ["pos", "neg"], partitions)


def distribution_distance(first: DataFrame, second: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov statistic ``ks`` per column (feature): the greatest gap
    between the shares of either table's values that lie at or below any value. Missing
    cells are left out; a column without values on either side has no row."""
    both = to_long(first.withColumn("_first", F.lit(True)), ["_first"], cols).unionByName(
        to_long(second.withColumn("_first", F.lit(False)), ["_first"], cols)
    )
    counts = running_counts(both.where(present("value").isNotNull()), F.col("_first"))
    gap = F.abs(ratio(F.col("pos_upto"), F.col("pos_total")) - ratio(F.col("neg_upto"), F.col("neg_total")))
    return counts.groupBy("feature").agg(F.max(gap).alias("ks"))


def best_threshold(
    df: DataFrame,
    cols: Sequence[str],
    class_col: str,
    positive: str,
    negative: str,
    partitions: int | None = None,
) -> DataFrame:
    """Per column: ``n`` (rows of either class with a number), ``threshold``,
    ``positive_below`` (True: predict ``positive`` for values below the threshold;
    False: for values at or above it), ``correct`` and ``accuracy`` = correct / n.

    Ties go to the smaller threshold, then to ``positive_below``. A threshold equal to
    the smallest value predicts one class for every row.
    """
    labelled = df.where(F.col(class_col).isin(positive, negative))
    long = to_long(labelled, [class_col], cols).where(present("value").isNotNull())
    joined = running_counts(long, F.col(class_col) == F.lit(positive), partitions)

    pos_lt, neg_lt = F.col("pos_upto") - F.col("pos"), F.col("neg_upto") - F.col("neg")
    pos_total, neg_total = F.col("pos_total"), F.col("neg_total")
    below = pos_lt + (neg_total - neg_lt)
    above = neg_lt + (pos_total - pos_lt)
    pick = F.struct(
        F.greatest(below, above).alias("correct"),
        (-F.col("value")).alias("neg_threshold"),
        (below >= above).alias("positive_below"),
    )
    best = joined.groupBy("feature").agg(
        F.max(pick).alias("_best"), F.first(pos_total + neg_total).alias("n")
    )
    return best.select(
        "feature",
        "n",
        (-F.col("_best.neg_threshold")).alias("threshold"),
        F.col("_best.positive_below").alias("positive_below"),
        F.col("_best.correct").alias("correct"),
        (F.col("_best.correct") / F.col("n")).alias("accuracy"),
    )
