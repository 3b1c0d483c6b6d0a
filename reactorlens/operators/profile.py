"""Per-class summary statistics of the measurements.

Every statistic skips missing cells (NULL or NaN) and is NULL for a group with no
value in that column. Groups are taken exactly as stored, NULL being a group of its
own. Moments and sketches of all columns are computed in one aggregation, so a whole
profile costs one scan for them plus one for the modes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reactorlens.functions import present
from reactorlens.functions.sql_text import exprs, present_sql, quote, text, unfold
from reactorlens.operators.order_stats import ceil_rank, order_statistics, sketch_sql
from reactorlens.operators.reshape import to_long
from reactorlens.session import checkpoint_dir

# Relative rank error of the approximate quantiles is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 20_000

_QUARTILES = {"median": 0.5, "q1": 0.25, "q3": 0.75}


def _group_agg(df: DataFrame, by: Sequence[str], cols: Sequence[str], fn: str) -> DataFrame:
    return df.groupBy(*by).agg(*exprs(f"{fn}({present_sql(c)}) AS {quote(c)}" for c in cols))


def group_max(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Greatest non-missing value of each column, per group."""
    return _group_agg(df, by, cols, "max")


def group_min(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Least non-missing value of each column, per group."""
    return _group_agg(df, by, cols, "min")


def group_mean(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Arithmetic mean of the non-missing values of each column, per group."""
    return _group_agg(df, by, cols, "avg")


def group_variance(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Sample variance (divisor n-1) of each column, per group; NULL below two values."""
    return _group_agg(df, by, cols, "var_samp")


def group_quantiles_approx(
    df: DataFrame,
    by: Sequence[str],
    cols: Sequence[str],
    probabilities: Mapping[str, float],
    label: str = "quantile",
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate quantiles, each an observed value, one row per group and quantile.

    One mergeable sketch per column answers every probability, and the sketches are
    combined map-side, so a hot group never has to be gathered.
    """
    names = list(probabilities)
    probs = ", ".join(repr(float(probabilities[n])) for n in names)
    agg = df.groupBy(*by).agg(
        *exprs(f"percentile_approx({present_sql(c)}, array({probs}), {accuracy}) AS {quote(c)}" for c in cols)
    )
    rows = [[(label, text(n)), *[(c, f"{quote(c)}[{i}]") for c in cols]] for i, n in enumerate(names)]
    return unfold(agg, by, rows)


def group_median_approx(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Approximate median of each column per group (an observed value)."""
    return df.groupBy(*by).agg(
        *exprs(f"percentile_approx({present_sql(c)}, 0.5, {QUANTILE_ACCURACY}) AS {quote(c)}" for c in cols)
    )


def value_counts(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Number of rows holding each value of each column, per group.

    NULL and NaN cells are values of their own. Counting is map-side combined, so a
    stuck sensor repeating one value collapses before the shuffle.
    """
    long = to_long(df, by, cols)
    return long.groupBy(*by, "feature", "value").agg(F.count("*").alias("n"))


def mode_long(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Most frequent non-missing value per group and column, ties to the smaller.

    Returns (by..., feature, mode). The pick is a mergeable max over (count, -value),
    so no group's distinct values are ever gathered in one place.
    """
    vc = value_counts(df, by, cols)
    best = F.max(F.when(present("value").isNotNull(), F.struct(F.col("n"), (-F.col("value")).alias("neg"))))
    return vc.groupBy(*by, "feature").agg(best.alias("_best")).select(
        *by, "feature", (-F.col("_best.neg")).alias("mode")
    )


def _wide(long: DataFrame, ids: Sequence[str], cols: Sequence[str], value: str) -> DataFrame:
    return long.groupBy(*ids).pivot("feature", list(cols)).agg(F.first(value))


def group_mode(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Most frequent value of each column per group, one wide row per group."""
    return _wide(mode_long(df, by, cols), by, cols, "mode")


def _stack(agg: DataFrame, by: Sequence[str], cols: Sequence[str], stats: Mapping[str, str]) -> DataFrame:
    """Turn per-statistic aggregate columns ``<stat>__<col>`` into one row per statistic."""
    rows = [
        [("statistic", text(name)), *[(c, quote(f"{prefix}__{c}")) for c in cols]]
        for name, prefix in stats.items()
    ]
    return unfold(agg, by, rows)


def _moment_aggs(cols: Sequence[str]) -> list[str]:
    out: list[str] = []
    for c in cols:
        v = present_sql(c)
        out += [
            f"max({v}) AS {quote('max__' + c)}",
            f"min({v}) AS {quote('min__' + c)}",
            f"avg({v}) AS {quote('mean__' + c)}",
            f"var_samp({v}) AS {quote('variance__' + c)}",
        ]
    return out


def group_profile(
    df: DataFrame,
    by: Sequence[str],
    cols: Sequence[str],
    exact: bool = False,
) -> DataFrame:
    """Eight statistics of every column per group: max, min, median, mean, variance,
    mode, q1 and q3, one row per group and statistic.

    With ``exact=False`` the median and quartiles come from the quantile sketch and are
    observed values within a rank error of n/20000. With ``exact=True`` they are the
    values at 1-based rank ceil(p*n), located by ``order_statistics``.
    """
    aggs = _moment_aggs(cols)
    stats = {"max": "max", "min": "min"}
    if not exact:
        for c in cols:
            aggs.append(
                f"percentile_approx({present_sql(c)}, array(0.5, 0.25, 0.75), {QUANTILE_ACCURACY}) AS {quote('q__' + c)}"
            )
    else:
        aggs += _sketch_aggs(cols, _QUARTILES)
    agg = df.groupBy(*by).agg(*exprs(aggs))
    if not exact:
        parts = [quote(k) for k in by] + [quote(f"{p}__{c}") for c in cols for p in ("max", "min", "mean", "variance")]
        for c in cols:
            q = quote(f"q__{c}")
            parts += [f"{q}[0] AS {quote('median__' + c)}", f"{q}[1] AS {quote('q1__' + c)}",
                      f"{q}[2] AS {quote('q3__' + c)}"]
        agg = agg.selectExpr(*parts)
        stats.update({"median": "median", "mean": "mean", "variance": "variance", "q1": "q1", "q3": "q3"})
        moments = _stack(agg, by, cols, stats)
    else:
        checkpoint_dir(df.sparkSession)
        agg = agg.checkpoint()
        stats.update({"mean": "mean", "variance": "variance"})
        moments = _stack(agg, by, cols, stats).unionByName(exact_quantiles(df, by, cols, _QUARTILES, sketches=agg))
    modes = _wide(mode_long(df, by, cols), by, cols, "mode").withColumn("statistic", F.lit("mode"))
    return moments.unionByName(modes.select(*by, "statistic", *cols))


def _sketch_aggs(cols: Sequence[str], probabilities: Mapping[str, float]) -> list[str]:
    targets = [ceil_rank(name, p) for name, p in probabilities.items()]
    return [f"count({present_sql(c)}) AS {quote('n__' + c)}" for c in cols] + [
        f"{sketch_sql(present_sql(c), targets)} AS {quote('probes__' + c)}" for c in cols
    ]


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    cols: Sequence[str],
    probabilities: Mapping[str, float],
    label: str = "statistic",
    sketches: DataFrame | None = None,
) -> DataFrame:
    """The value at 1-based rank ceil(p*n) of each column for each named probability,
    one row per group and name; NULL where a group has no value in a column.

    Ranks are located by ``order_statistics``, so no group is gathered in one task.
    ``sketches`` holds ``_sketch_aggs`` per group if the caller has them already.
    """
    if sketches is None:
        checkpoint_dir(df.sparkSession)
        sketches = df.groupBy(*by).agg(*exprs(_sketch_aggs(cols, probabilities))).checkpoint()
    per_column = [[("feature", text(c)), ("n", quote(f"n__{c}")), ("probes", quote(f"probes__{c}"))] for c in cols]
    long = to_long(df, by, cols).where(present("value").isNotNull())
    targets = [ceil_rank(name, p) for name, p in probabilities.items()]
    stats = order_statistics(long, [*by, "feature"], targets, sketches=unfold(sketches, by, per_column).where("n > 0"))
    wide = stats.groupBy(*by, F.col("target").alias(label)).pivot("feature", list(cols)).agg(F.first("value"))
    frame = unfold(sketches, by, [[(label, text(n))] for n in probabilities])
    cond = [frame[k].eqNullSafe(wide[k]) for k in [*by, label]]
    joined = frame.join(wide, on=cond, how="left")
    return joined.select(*[frame[k] for k in by], frame[label], *[wide[c] for c in cols])


def top_values(
    df: DataFrame, by: Sequence[str], cols: Sequence[str], k: int, spread: int = 1024
) -> DataFrame:
    """The ``k`` most frequent non-missing values of each column per group, ties to the
    smaller value: (by..., feature, rank, value, n), rank 1 the most frequent.

    A column of continuous readings has about as many distinct values as rows, so one
    (group, column) can hold a third of all value counts; they must never be ranked in
    one task. The counts are first ranked within ``spread`` hash buckets of the value,
    keeping the best ``k`` of each. Every top-k value survives its bucket, so the result is
    exact.
    """
    keys = [*by, "feature"]
    order = [F.col("n").desc(), F.col("value").asc()]
    counts = mode_counts(df, by, cols).withColumn("_b", F.pmod(F.xxhash64("value"), F.lit(spread)))
    in_bucket = Window.partitionBy(*keys, "_b").orderBy(*order)
    counts = counts.withColumn("_r", F.row_number().over(in_bucket)).where(F.col("_r") <= k)
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(*keys, "rank", "value", "n")


def mode_counts(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Like ``value_counts`` for the non-missing values only; missing cells are dropped
    before the shuffle."""
    long = to_long(df, by, cols).where(present("value").isNotNull())
    return long.groupBy(*by, "feature", "value").agg(F.count("*").alias("n"))


def keyed_sum_mean(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per group and column: row count, non-missing count, their sum and mean.

    These are the partial (sum, count) and final (sum / count) parts of a keyed mean.
    """
    aggs = ["count(*) AS _rows"]
    for c in cols:
        aggs += [f"count({present_sql(c)}) AS {quote('n__' + c)}", f"sum({present_sql(c)}) AS {quote('sum__' + c)}"]
    agg = df.groupBy(*by).agg(*exprs(aggs))
    rows = [
        [("feature", text(c)), ("rows", "_rows"), ("n", quote(f"n__{c}")), ("sum", quote(f"sum__{c}"))]
        for c in cols
    ]
    return unfold(agg, by, rows).withColumn("mean", F.try_divide(F.col("sum"), F.col("n")))


def approx_distinct(df: DataFrame, by: Sequence[str], cols: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct non-missing values per group and column.

    HyperLogLog++ sketches merge map-side; ``rsd`` is the relative standard deviation.
    Adding 0.0 folds -0.0 into 0.0, so values compare as numbers.
    """
    agg = df.groupBy(*by).agg(
        *exprs(f"approx_count_distinct({present_sql(c)} + 0.0D, {rsd!r}) AS {quote(c)}" for c in cols)
    )
    rows = [[("feature", text(c)), ("approx_distinct", f"CAST({quote(c)} AS DOUBLE)")] for c in cols]
    return unfold(agg, by, rows)


def quantiles_by(df: DataFrame, by: Sequence[str], cols: Sequence[str], probabilities: Mapping[str, float],
                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Long per group and column: n (non-missing cells) and approximate quantiles;
    only groups with at least one value in the column."""
    names = list(probabilities)
    probs = ", ".join(repr(float(probabilities[n])) for n in names)
    aggs = []
    for c in cols:
        aggs += [
            f"count({present_sql(c)}) AS {quote('n__' + c)}",
            f"percentile_approx({present_sql(c)}, array({probs}), {accuracy}) AS {quote('q__' + c)}",
        ]
    agg = df.groupBy(*by).agg(*exprs(aggs))
    rows = [
        [("feature", text(c)), ("n", quote(f"n__{c}")),
         *[(n, f"{quote('q__' + c)}[{i}]") for i, n in enumerate(names)]]
        for c in cols
    ]
    return unfold(agg, by, rows).where(F.col("n") > 0)
