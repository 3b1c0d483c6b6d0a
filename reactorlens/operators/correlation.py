"""Pearson correlation of measurement pairs.

All pairs are computed in one aggregation from stable co-moment aggregates
(covariance and variances, merged map-side), so a class holding a third of the rows
is combined in every task before the shuffle. r is NULL where it is undefined: fewer
than two rows, or a column constant over the rows used (the diagonal included).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reactorlens.functions import all_present, present
from reactorlens.functions.sql_text import exprs, quote, text, unfold


def correlation_matrix(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """r for every ordered pair of ``cols`` over rows where all of them are present.

    Returns (by..., feature_a, feature_b, r): len(cols)**2 rows per group, symmetric.
    Only the upper triangle is aggregated; the rest is mirrored.
    """
    cols = list(cols)
    complete = df.where(all_present(cols))
    # Merged variances of a constant column can keep rounding noise; equal extremes can't.
    aggs = [
        f"IF(min({quote(c)}) < max({quote(c)}), var_pop({quote(c)}), NULL) AS v__{i}" for i, c in enumerate(cols)
    ]
    for i in range(len(cols)):
        for j in range(i + 1, len(cols)):
            aggs.append(f"covar_pop({quote(cols[i])}, {quote(cols[j])}) AS c__{i}__{j}")
    agg = complete.groupBy(*by).agg(*exprs(aggs))
    cells = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            cov = f"v__{i}" if i == j else f"c__{lo}__{hi}"
            r = f"try_divide({cov}, sqrt(v__{i} * v__{j}))"
            cells.append([("feature_a", text(a)), ("feature_b", text(b)), ("r", r)])
    return unfold(agg, by, cells)


def pair_correlation(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """r and the row count for chosen pairs, each pair over the rows where both cells
    are present (a missing cell is never read as 0). One aggregation for all pairs."""
    aggs = []
    for k, (a, b) in enumerate(pairs):
        x, y = present(a), present(b)
        both = x.isNotNull() & y.isNotNull()
        aggs += [
            F.regr_count(y, x).alias(f"n__{k}"),
            F.regr_sxy(y, x).alias(f"sxy__{k}"),
            F.regr_sxx(y, x).alias(f"sxx__{k}"),
            F.regr_syy(y, x).alias(f"syy__{k}"),
            *[(F.min(F.when(both, c)) < F.max(F.when(both, c))).alias(f"{name}__{k}") for name, c in (("x_varies", x), ("y_varies", y))],
        ]
    agg = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(a).alias("feature_a"),
                F.lit(b).alias("feature_b"),
                F.col(f"n__{k}").alias("n"),
                F.when(
                    F.col(f"x_varies__{k}") & F.col(f"y_varies__{k}"),
                    F.try_divide(F.col(f"sxy__{k}"), F.sqrt(F.col(f"sxx__{k}") * F.col(f"syy__{k}"))),
                ).alias("r"),
            )
            for k, (a, b) in enumerate(pairs)
        ]
    )
    return agg.select(F.inline(rows))
