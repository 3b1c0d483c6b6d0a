"""Exact order statistics (the value at a given rank) without gathering a group.

A group here can hold a third of all rows, so neither an exact percentile aggregate
nor a window over the whole group is safe: both put every value of the group into one
task. Instead the table is read twice:

1. One aggregation gives each group's count ``n`` and approximate quantiles just below
   and above each wanted share: a low and a high value that enclose the answer.
2. One aggregation counts every distinct value that is enclosed, and between them only
   how many values there are. That leaves a small share of a large group.

``running_sums`` over these counts then gives every enclosed value its exact rank. Should
a rank ever lie outside, all distinct values of its group are counted, so the result is
exact whatever the sketches say.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reactorlens.operators.joins import keyed_join
from reactorlens.operators.running_sums import running_sums
from reactorlens.session import checkpoint_dir

#: Ranks of the sketches are off by at most this share of a group, inverted.
ACCURACY = 10_000


@dataclass(frozen=True)
class RankTarget:
    """A wanted order statistic: ``rank(n)`` is its 1-based rank in a group of n values,
    close to ``p * n``."""

    name: str
    p: float
    rank: Callable[[Column], Column]


def ceil_rank(name: str, p: float) -> RankTarget:
    """The value at 1-based rank ceil(p * n), at least 1 (a non-interpolated quantile)."""
    return RankTarget(name, p, lambda n: F.greatest(F.lit(1), F.ceil(F.lit(p) * n)).cast("bigint"))


def floor_rank(name: str, p: float, offset: int = 0) -> RankTarget:
    """The value at rank floor((n - 1) * p) + 1 + offset, capped at n: the two values a
    linearly interpolated quantile blends."""
    return RankTarget(
        name,
        p,
        lambda n: F.least(n, F.floor((n - 1) * F.lit(p)) + 1 + offset).cast("bigint"),
    )


def _shares(targets: Sequence[RankTarget]) -> list[float]:
    return sorted({t.p for t in targets})


def sketch_sql(value: str, targets: Sequence[RankTarget], accuracy: int = ACCURACY) -> str:
    """SQL aggregate over the expression ``value``: for each share among ``targets``, the values
    that enclose it."""
    margin = 3 / accuracy
    probes = [repr(q) for p in _shares(targets) for q in (max(0.0, p - margin), min(1.0, p + margin))]
    return f"percentile_approx({value}, array({', '.join(probes)}), {accuracy})"


def order_statistics(
    values: DataFrame,
    keys: Sequence[str],
    targets: Sequence[RankTarget],
    *,
    sketches: DataFrame | None = None,
    accuracy: int = ACCURACY,
) -> DataFrame:
    """Exact value at each target rank, per group.

    ``values`` holds the group ``keys`` and a non-NULL, non-NaN double ``value``.
    Returns one row per group with at least one value and per target: the keys, ``n``,
    ``target`` (the target's name), ``rank`` and ``value``.

    ``sketches`` spares the first pass if the caller has its result already: the keys,
    ``n`` and ``probes`` (``sketch_sql`` with the same targets and accuracy), best stored.
    """
    keys = list(keys)
    checkpoint_dir(values.sparkSession)
    if sketches is None:
        probes = F.expr(sketch_sql("value", targets, accuracy)).alias("probes")
        sketches = values.groupBy(*keys).agg(F.count("value").alias("n"), probes).checkpoint()
    ranks = [F.struct(F.lit(t.name).alias("target"), t.rank(F.col("n")).alias("rank")) for t in targets]
    wanted = sketches.select(*keys, "n", F.inline(F.array(*ranks)))

    # In a small group, rounding can move a rank past the sketch's margin.
    end = lambda i, beyond: F.when(F.col("n") < 2 * accuracy, F.lit(beyond)).otherwise(F.col("probes")[i])
    every = range(len(_shares(targets)))
    enclosing = sketches.select(
        *keys, *[end(2 * i, -inf).alias(f"lo_{i}") for i in every], *[end(2 * i + 1, inf).alias(f"hi_{i}") for i in every]
    )
    found = _located(values, keys, enclosing, wanted)
    missed = found.where("value IS NULL")
    if missed.isEmpty():
        return found
    whole = missed.select(*keys).distinct().select(*keys, F.lit(-inf).alias("lo_0"), F.lit(inf).alias("hi_0"))
    return found.where("value IS NOT NULL").unionByName(_located(values, keys, whole, missed.drop("value")))


def _located(values: DataFrame, keys: list[str], enclosing: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (keys, n, target, rank) with the ``value`` at each rank, NULL where it lies in
    none of its group's ranges ``lo_i`` to ``hi_i``."""
    every = range((len(enclosing.columns) - len(keys)) // 2)
    begun = " + ".join(f"CAST(value >= lo_{i} AS INT)" for i in every)
    ended = " + ".join(f"CAST(value > hi_{i} AS INT)" for i in every)
    # The place grows with the value, so both together order the counts as the values are ordered.
    counts = (
        keyed_join(values, enclosing, keys)
        .selectExpr(*[f"`{k}`" for k in keys], f"{begun} + {ended} AS place", f"CASE WHEN {begun} > {ended} THEN value END AS value")
        .groupBy(*keys, "place", "value").agg(F.count("*").alias("rows"))
    )
    ranked = running_sums(counts, keys, ["place", "value"], ["rows"])
    here = (F.col("rows_upto") >= F.col("rank")) & (F.col("rows_upto") - F.col("rows") < F.col("rank"))
    return keyed_join(ranked, wanted, keys).where(here).select(*keys, "n", "target", "rank", "value").checkpoint()
