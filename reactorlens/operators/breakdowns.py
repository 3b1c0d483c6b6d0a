"""Per-unit and per-period breakdowns of the readings.

One unit holds a large share of all rows. Every breakdown here is a hash aggregation
with map-side partial aggregation, so a hot unit is pre-combined in each task before
the shuffle and never reaches one reducer as raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reactorlens.functions import present, ratio, utc_date, utc_month
from reactorlens.schema import ABNORMAL, NORMAL


def class_summary_long(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per group and column: non-missing count, min, max, mean and sample variance."""
    aggs = []
    for c in cols:
        v = present(c)
        aggs += [
            F.count(v).alias(f"n__{c}"),
            F.min(v).alias(f"min__{c}"),
            F.max(v).alias(f"max__{c}"),
            F.avg(v).alias(f"mean__{c}"),
            F.var_samp(v).alias(f"variance__{c}"),
        ]
    agg = df.groupBy(*by).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.col(f"n__{c}").alias("n"),
                F.col(f"min__{c}").alias("min"),
                F.col(f"max__{c}").alias("max"),
                F.col(f"mean__{c}").alias("mean"),
                F.col(f"variance__{c}").alias("variance"),
            )
            for c in cols
        ]
    )
    return agg.select(*by, F.inline(rows))


def means_by(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per group: row count and the mean of each column's non-missing cells."""
    return df.groupBy(*by).agg(F.count("*").alias("rows"), *[F.avg(present(c)).alias(c) for c in cols])


def daily_means(df: DataFrame, by: Sequence[str], time_col: str, cols: Sequence[str]) -> DataFrame:
    """Per group and UTC day of ``time_col`` (rows without it left out): rows and means."""
    timed = df.where(F.col(time_col).isNotNull()).withColumn("day", utc_date(time_col))
    return means_by(timed, [*by, "day"], cols)


def abnormal_share(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group: rows labelled exactly Normal or Abnormal, those Abnormal, and the share."""
    labelled = F.col("status").isin(NORMAL, ABNORMAL)
    return df.groupBy(*by).agg(
        F.count_if(labelled).alias("labelled"),
        F.count_if(F.col("status") == ABNORMAL).alias("abnormal"),
    ).withColumn("abnormal_share", ratio(F.col("abnormal"), F.col("labelled")))


def monthly_abnormal_share(df: DataFrame, time_col: str) -> DataFrame:
    """Abnormal share per UTC calendar month of ``time_col`` (rows without it left out)."""
    timed = df.where(F.col(time_col).isNotNull()).withColumn("month", utc_month(time_col))
    return abnormal_share(timed, ["month"])


def kind_means_wide(df: DataFrame, by: Sequence[str], kinds: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per group: rows, and per sensor kind the mean of all non-missing cells of that
    kind's columns, every cell weighing equally."""
    aggs = [F.count("*").alias("rows")]
    for kind, cols in kinds.items():
        total = sum((F.coalesce(present(c), F.lit(0.0)) for c in cols), F.lit(0.0))
        cells = sum((present(c).isNotNull().cast("bigint") for c in cols), F.lit(0))
        aggs.append(F.try_divide(F.sum(total), F.sum(cells).cast("double")).alias(kind))
    return df.groupBy(*by).agg(*aggs)


def sensor_drift(df: DataFrame, by: Sequence[str], time_col: str, cols: Sequence[str]) -> DataFrame:
    """Per group, UTC day of ``time_col`` and column: the day's numeric cells, their
    mean, the group's long-run mean and sample standard deviation over all its days,
    and ``z_score`` = (day mean - long-run mean) / long-run standard deviation.

    The table is scanned once. Each day's count, mean and population variance are
    aggregated map-side; the long-run figures are then merged from those daily parts
    (the pairwise update of Chan et al., exact and stable) with a window over the
    days of one (group, column), so a unit holding a third of all rows still brings
    only one row per day to that window. Rows without a time form a NULL day and
    count toward the long-run figures. ``z_score`` is NULL when the long-run standard
    deviation is NULL or 0.
    """
    long = (
        df.select(*by, utc_date(time_col).alias("day"), *cols)
        .unpivot([*by, "day"], list(cols), "feature", "value")
        .where(present("value").isNotNull())
    )
    daily = long.groupBy(*by, "day", "feature").agg(
        F.count("*").alias("cells"),
        F.avg("value").alias("daily_mean"),
        F.var_pop("value").alias("_daily_var_pop"),
        F.min("value").alias("_least"),
        F.max("value").alias("_most"),
    )
    w = Window.partitionBy(*by, "feature")
    total = F.sum("cells").over(w)
    with_mean = daily.withColumns(
        {"_total": total, "unit_mean": F.sum(F.col("cells") * F.col("daily_mean")).over(w) / total}
    )
    spread = F.col("cells") * (F.col("_daily_var_pop") + (F.col("daily_mean") - F.col("unit_mean")) ** 2)
    # A sensor stuck at one value has deviation 0, not the rounding noise of merged means.
    m2 = F.when(F.min("_least").over(w) < F.max("_most").over(w), F.sum(spread).over(w)).otherwise(0.0)
    out = with_mean.withColumn(
        "unit_stddev", F.when(F.col("_total") > 1, F.sqrt(F.greatest(m2, F.lit(0.0)) / (F.col("_total") - 1)))
    )
    z = F.try_divide(F.col("daily_mean") - F.col("unit_mean"), F.col("unit_stddev"))
    return out.withColumn("z_score", F.when(F.col("unit_stddev") > 0, z)).select(
        *by, "day", "feature", "cells", "daily_mean", "unit_mean", "unit_stddev", "z_score"
    )
