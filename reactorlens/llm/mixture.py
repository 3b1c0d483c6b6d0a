"""Mixing sources to target weights by repeating and thinning documents.

Each source gets a target number of words: its share, by weight, of the whole mix, but no
more than ``max_repeats`` times what it has. What a source can't use goes to the others by
weight, until no target is above its limit. A source's repetition rate is its target over
its size, and every document is taken floor(rate) times, plus once more with probability
equal to the rest, decided by a seeded hash of its id and text. So no document needs to
know any other, reruns agree, and a source of any size is spread over all tasks.

Everything is DataFrame work. Only the table of sources (one row each) is ever joined to
the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reactorlens.operators.joins import broadcast_if_small
from reactorlens.session import checkpoint_dir


def word_count(text: str) -> Column:
    """Words of a column, parted by ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def ranked(values: DataFrame, column: str, into: str) -> DataFrame:
    """``values`` with each row's place (from 0) in the order of ``column``, null last.

    Sorted over range partitions; each partition's start is the sum of the counts before
    it, so the whole table never meets in one task.
    """
    checkpoint_dir(values.sparkSession)
    order = F.col(column).asc_nulls_last()
    parts = values.repartitionByRange(order).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.row_number().over(Window.partitionBy("_part").orderBy(order)) - 1
    return parts.join(F.broadcast(starts), "_part").select(*values.columns, place.alias(into))


def source_targets(sizes: DataFrame, total_share: float = 1.5, max_repeats: float = 2.0) -> DataFrame:
    """Targets for ``sizes`` (source, source_size, weight): the columns ``target`` and ``rate``.

    ``total_share`` is the size of the mix as a share of all words. A source that is empty
    or has no positive weight gets target 0. If the limits leave less room than the mix
    asks for, every source with a weight is at its limit.
    """
    checkpoint_dir(sizes.sparkSession)
    usable = F.when(F.col("weight") > 0, F.col("weight").cast("double")).otherwise(0.0)
    limit = F.when(F.col("weight") > 0, F.col("source_size") * F.lit(float(max_repeats))).otherwise(0.0)
    rows = sizes.withColumns({"_weight": usable, "_limit": limit}).checkpoint()
    wanted = float(total_share) * (rows.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        # Sources whose share at this level is over their limit stay at it; the rest goes round again.
        over = F.col("_weight") * F.lit(level) >= F.col("_limit")
        at_limit, held, weight = rows.agg(
            F.count_if(over), F.sum(F.when(over, F.col("_limit"))), F.sum(F.when(~over, F.col("_weight")))
        ).first()
        if at_limit == full or not weight:
            break
        full, level = at_limit, (wanted - (held or 0.0)) / weight
    target = F.least(F.col("_limit"), F.col("_weight") * F.lit(level if weight else float("inf")))
    target = F.when(F.col("_limit") > 0, target).otherwise(0.0)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return rows.withColumn("target", target).withColumn("rate", rate).drop("_weight", "_limit")


def copies(rate: str, *keys: str, seed: int = 17) -> Column:
    """How often a document is taken: floor(rate), plus 1 with the rate's fraction as its
    probability, decided by a seeded hash of ``keys``."""
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(1 << 52)) / F.lit(float(1 << 52))
    whole = F.floor(rate)
    return (whole + (draw < F.col(rate) - whole).cast("long")).cast("long")


def with_copies(docs: DataFrame, targets: DataFrame, *keys: str) -> DataFrame:
    """A column ``row`` (the whole row of ``docs``), its source's ``source_size`` and
    ``target``, and ``copies``. A null source is a source of its own."""
    rows = docs.select(F.struct("*").alias("row"))
    sources = broadcast_if_small(targets.select(F.col("source").alias("_source"), "source_size", "target", "rate"))
    joined = rows.join(sources, F.col("row.source").eqNullSafe(F.col("_source")))
    return joined.select("row", "source_size", "target", copies("rate", *[f"row.{k}" for k in keys]).alias("copies"))


def repeat_rows(taken: DataFrame) -> DataFrame:
    """The documents of :func:`with_copies`, each as often as it is taken."""
    return taken.where("copies > 0").select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")


def cycled_weights(sizes: DataFrame, cycle: tuple[float, ...] = (3, 1, 2)) -> DataFrame:
    """``sizes`` with a ``weight`` for each source: ``cycle``, repeated, in the sources' order."""
    place = ranked(sizes, "source", "_place")
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return place.withColumn("weight", F.get(weights, (F.col("_place") % len(cycle)).cast("int"))).drop("_place")
