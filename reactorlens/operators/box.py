"""Box-plot numbers: interpolated quartiles, Tukey fences, whiskers and outliers.

The quartiles are exact linear interpolations between order statistics, located by
``order_statistics`` without gathering a group. The fences (one row per group and
column) are checkpointed once into the shared work folder, then joined back to the
readings for the whisker and outlier pass, broadcast when their size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reactorlens.functions import present
from reactorlens.operators.joins import keyed_join
from reactorlens.operators.order_stats import floor_rank, order_statistics
from reactorlens.operators.reshape import to_long
from reactorlens.session import checkpoint_dir

_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
TUKEY_K = 1.5


def interpolated_quartiles(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group: n and q1, median, q3 with h = (n-1)p and x[floor h] + frac(h) *
    (x[floor h + 1] - x[floor h]) over the sorted non-missing values."""
    targets = []
    for name, p in _QUARTILES.items():
        targets += [floor_rank(f"{name}_lo", p, 0), floor_rank(f"{name}_hi", p, 1)]
    stats = order_statistics(long, keys, targets)
    names = [t.name for t in targets]
    wide = stats.groupBy(*keys, "n").pivot("target", names).agg(F.first("value"))
    out = wide
    for name, p in _QUARTILES.items():
        h = (F.col("n") - 1) * F.lit(p)
        frac = h - F.floor(h)
        lo, hi = F.col(f"{name}_lo"), F.col(f"{name}_hi")
        out = out.withColumn(name, lo + frac * (hi - lo))
    return out.select(*keys, "n", *_QUARTILES)


def fences(long: DataFrame, keys: Sequence[str], k: float = TUKEY_K) -> DataFrame:
    """Quartiles plus fences q1 - k*IQR and q3 + k*IQR, one row per group."""
    q = interpolated_quartiles(long, keys)
    iqr = F.col("q3") - F.col("q1")
    return q.withColumns({"lower_fence": F.col("q1") - F.lit(k) * iqr, "upper_fence": F.col("q3") + F.lit(k) * iqr})


def _stored_fences(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``fences`` computed once and checkpointed, so the joins that use them neither
    recompute the rank selection nor depend on its lineage."""
    checkpoint_dir(long.sparkSession)
    return fences(long, keys).checkpoint(eager=True)


def _present_long(df: DataFrame, ids: Sequence[str], cols: Sequence[str]) -> DataFrame:
    return to_long(df, ids, cols).where(present("value").isNotNull())


def box_stats(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per group and column: n, quartiles, fences, whiskers (the furthest values on or
    inside the fences) and the number of values strictly outside them."""
    long = _present_long(df, by, cols)
    keys = [*by, "feature"]
    f = _stored_fences(long, keys)
    joined = keyed_join(long, f.select(*keys, "lower_fence", "upper_fence"), keys)
    v, lf, uf = F.col("value"), F.col("lower_fence"), F.col("upper_fence")
    ends = joined.groupBy(*keys).agg(
        F.min(F.when(v >= lf, v)).alias("lower_whisker"),
        F.max(F.when(v <= uf, v)).alias("upper_whisker"),
        F.count_if((v < lf) | (v > uf)).alias("outliers"),
    )
    cond = [f[k].eqNullSafe(ends[k]) for k in keys]
    out = f.join(ends, cond, "inner").select(*[f[k] for k in keys], *[c for c in f.columns if c not in keys],
                                            "lower_whisker", "upper_whisker", "outliers")
    return out.select(*keys, "n", "q1", "median", "q3", "lower_fence", "upper_fence",
                      "lower_whisker", "upper_whisker", "outliers")


def box_outliers(df: DataFrame, by: Sequence[str], ids: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Every stored value strictly outside its group's fences, with the row's ids."""
    long = _present_long(df, [*ids, *[b for b in by if b not in ids]], cols)
    keys = [*by, "feature"]
    f = _stored_fences(_present_long(df, by, cols), keys)
    joined = keyed_join(long, f.select(*keys, "lower_fence", "upper_fence"), keys)
    outside = (F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence"))
    return joined.where(outside)
