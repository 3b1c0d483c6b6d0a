"""Looking back along each unit's samples, in order of time.

A sample needs what its unit showed before: the last known value of a sensor, the last change,
the last normal state. One unit may hold much of the table, so its samples are never ordered in
one task. Time is cut into slices, and each (unit, slice) is ordered by itself. What a slice
ends with is a single row; those rows are ordered per unit and handed on to later slices.

Samples carry ``sample_id, unit_id, sampled_at``. They are ordered by ``sampled_at``, then
``sample_id``. Rows that share ``sample_id`` are copies, and one of them counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reactorlens.functions import is_missing, present
from reactorlens.functions.sql_text import exprs, present_sql, quote, text, unfold
from reactorlens.schema import ABNORMAL, CLASSES, NORMAL

#: Length of a slice. A unit that samples every 4 seconds has 900 samples in it.
SLICE_SECONDS = 3_600

_PLACE = "struct(sampled_at, sample_id)"


def _in_slice() -> WindowSpec:
    return Window.partitionBy("unit_id", "slice").orderBy("sampled_at", "sample_id")


def sliced(samples: DataFrame, seconds: int) -> DataFrame:
    """The samples that have a time, with the number of their ``slice``."""
    return samples.where("sampled_at IS NOT NULL").withColumn(
        "slice", F.floor(F.unix_micros("sampled_at") / F.lit(seconds * 1_000_000))
    )


def without_copies(rows: DataFrame) -> DataFrame:
    """``rows`` of :func:`sliced`, each sample once; copies are neighbours in a slice."""
    before = rows.withColumn("previous_id", F.lag("sample_id").over(_in_slice()))
    return before.where("previous_id IS NULL OR previous_id <> sample_id").drop("previous_id")


def last_known(
    samples: DataFrame, values: dict[str, Column], before: bool = False, seconds: int = SLICE_SECONDS
) -> DataFrame:
    """The samples that have a time, each once, with a new column for each of ``values``: the
    last one in the unit that is not NULL, up to the sample or, with ``before``, ahead of it."""
    rows = sliced(samples, seconds)
    ends = rows.withColumns(values).groupBy("unit_id", "slice").agg(*exprs(
        f"max_by({quote(v)}, IF({quote(v)} IS NULL, NULL, {_PLACE})) AS {quote(v)}" for v in values
    ))
    earlier = Window.partitionBy("unit_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = ends.select("unit_id", "slice", *[F.last(v, True).over(earlier).alias(f"earlier_{v}") for v in values])
    so_far = _in_slice().rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    seen = without_copies(rows).withColumns({v: F.last(value, True).over(so_far) for v, value in values.items()})
    found = seen.join(handed_on, ["unit_id", "slice"]).withColumns({v: F.coalesce(v, f"earlier_{v}") for v in values})
    return found.select(*samples.columns, *values)


def fill_missing(samples: DataFrame, cols: Sequence[str], seconds: int = SLICE_SECONDS) -> DataFrame:
    """Each sample once, with missing cells of ``cols`` replaced by the unit's last known number,
    and ``filled_cells``, how many were. A cell without an earlier number becomes NULL, and so
    do all missing ones of a sample without a time."""
    known = last_known(samples, {f"last_{c}": present(c) for c in cols}, seconds=seconds)
    filled = sum((F.when(is_missing(c) & F.col(f"last_{c}").isNotNull(), 1).otherwise(0) for c in cols), F.lit(0))
    rest = [c for c in samples.columns if c not in cols]
    timed = known.select(*rest, *[F.col(f"last_{c}").alias(c) for c in cols], filled.alias("filled_cells"))
    timeless = samples.where("sampled_at IS NULL").dropDuplicates(["sample_id"])
    return timed.unionByName(timeless.select(*rest, *[present(c).alias(c) for c in cols], F.lit(0).alias("filled_cells")))


def in_episodes(samples: DataFrame, seconds: int = SLICE_SECONDS) -> DataFrame:
    """The samples of abnormal stretches, each once, and the normal one that clears each stretch, with
    ``last_normal``: the last normal sample before. Samples of no known ``status`` are left out.

    All samples of a stretch share ``unit_id`` and ``last_normal``, so these tell stretches apart.
    """
    last = {"last_normal": F.expr(f"IF(status = '{NORMAL}', {_PLACE}, NULL)"), "last_status": F.col("status")}
    seen = last_known(samples.where(F.col("status").isin(*CLASSES)), last, before=True, seconds=seconds)
    return seen.where(f"status = '{ABNORMAL}' OR last_status = '{ABNORMAL}'").drop("last_status")


def abnormal_episodes(samples: DataFrame, seconds: int = SLICE_SECONDS) -> DataFrame:
    """One row for each unbroken stretch of abnormal samples in a unit: ``unit_id, first_sample_id,
    started_at, ended_at, cleared_at, samples``. Samples of no known ``status`` play no part."""
    abnormal = f"status = '{ABNORMAL}'"
    groups = in_episodes(samples.select("sample_id", "unit_id", "sampled_at", "status"), seconds).groupBy("unit_id", "last_normal")
    return groups.agg(*exprs([
        f"min({_PLACE}) FILTER (WHERE {abnormal}) AS first",
        f"max(sampled_at) FILTER (WHERE {abnormal}) AS ended_at",
        f"max(sampled_at) FILTER (WHERE NOT {abnormal}) AS cleared_at",
        f"count_if({abnormal}) AS samples",
    ])).selectExpr("unit_id", "first.sample_id AS first_sample_id", "first.sampled_at AS started_at", "ended_at", "cleared_at", "samples")


def flatlines(samples: DataFrame, cols: Sequence[str], longer_than: int = 10, seconds: int = SLICE_SECONDS) -> DataFrame:
    """Runs of more than ``longer_than`` equal numbers in a row, per unit and column: ``unit_id,
    feature, first_sample_id, started_at, ended_at, samples, value``. Missing cells are skipped.

    Runs are found within each slice. Short ones are dropped there unless they touch its edge;
    the few that are left are joined where one slice's last run goes on in the next.
    """
    rows = without_copies(sliced(samples.select("sample_id", "unit_id", "sampled_at", *cols), seconds))
    over = lambda frame: f"OVER (PARTITION BY unit_id, slice ORDER BY sampled_at, sample_id ROWS BETWEEN UNBOUNDED PRECEDING AND {frame})"
    keys = ["unit_id", "slice", "sampled_at", "sample_id"]
    numbers = [f"c{i}" for i in range(len(cols))]
    step = rows.selectExpr(*keys, *[f"{present_sql(c)} AS {n}" for c, n in zip(cols, numbers)])
    step = step.selectExpr("*", *[f"last({n}, true) {over('1 PRECEDING')} <=> {n} AS same_{n}" for n in numbers])
    step = step.selectExpr("*", *[f"last(IF({n} IS NULL OR same_{n}, NULL, {_PLACE}), true) {over('CURRENT ROW')} AS start_{n}" for n in numbers])
    whole = "OVER (PARTITION BY unit_id, slice)"
    step = step.selectExpr("*", *[f"start_{n} IN (min(start_{n}) {whole}, max(start_{n}) {whole}) AS edge_{n}" for n in numbers])
    cells = [
        [("feature", text(c)), ("value", n), ("same", f"same_{n}"), ("start", f"start_{n}"), ("edge", f"edge_{n}")]
        for c, n in zip(cols, numbers)
    ]
    parts = unfold(step, ["unit_id", "slice", "sampled_at"], cells).where("value IS NOT NULL AND (same OR edge)")
    parts = parts.groupBy("unit_id", "slice", "feature", "start").agg(*exprs([
        "count_if(same) + 1 AS samples", "max(sampled_at) AS ended_at", "max(value) AS value", "bool_or(edge) AS edge",
    ])).where(F.col("edge") | (F.col("samples") > longer_than))
    in_order = "PARTITION BY unit_id, feature ORDER BY slice, start"
    goes_on = f"lag(slice) OVER ({in_order}) < slice AND lag(value) OVER ({in_order}) = value"
    runs = parts.withColumn("own", F.expr(f"IF({goes_on}, NULL, start)")).withColumn("run", F.expr(f"last(own, true) OVER ({in_order})"))
    found = runs.groupBy("unit_id", "feature", "run").agg(F.max("ended_at").alias("ended_at"), F.sum("samples").alias("samples"), F.max("value").alias("value"))
    return found.where(F.col("samples") > longer_than).selectExpr(
        "unit_id", "feature", "run.sample_id AS first_sample_id", "run.sampled_at AS started_at", "ended_at", "samples", "value"
    )


def outages(samples: DataFrame, longer_than: float = 60, seconds: int = SLICE_SECONDS) -> DataFrame:
    """Pauses of more than ``longer_than`` seconds between neighbouring samples of a unit: ``unit_id,
    last_seen_at, resumed_at, seconds, last_status``. A unit that fell silent before the newest
    sample of all has a last row without ``resumed_at``, counted up to that sample."""
    narrow = samples.select("sample_id", "unit_id", "sampled_at", "status")
    seen = last_known(narrow, {"last": F.struct("sampled_at", "status")}, before=True, seconds=seconds)
    latest = narrow.where("sampled_at IS NOT NULL").groupBy("unit_id").agg(F.expr(f"max_by(struct(sampled_at, status), {_PLACE}) AS last"))
    newest = latest.agg(F.max("last.sampled_at")).first()[0]
    silent = latest.select("unit_id", "last", F.lit(None).cast("timestamp").alias("sampled_at"), F.lit(newest).cast("timestamp").alias("until"))
    pauses = seen.select("unit_id", "last", "sampled_at", F.col("sampled_at").alias("until")).unionByName(silent)
    length = (F.unix_micros("until") - F.unix_micros("last.sampled_at")) / F.lit(1e6)
    return pauses.select(
        "unit_id", F.col("last.sampled_at").alias("last_seen_at"), F.col("sampled_at").alias("resumed_at"),
        length.alias("seconds"), F.col("last.status").alias("last_status"),
    ).where(F.col("seconds") > longer_than)
