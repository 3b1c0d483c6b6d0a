"""Jobs over the continuous samples of every unit: incidents, stuck sensors, outages and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reactorlens.functions import all_present
from reactorlens.functions.sql_text import exprs, text, unfold
from reactorlens.operators import models, timelines, wide_correlation
from reactorlens.plans.model_jobs import store_models
from reactorlens.plans.output import write_table
from reactorlens.schema import ABNORMAL, MEASUREMENTS
from reactorlens.session import new_output_dir
from reactorlens.sources.tables import unit_samples


def abnormal_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Incident log: each unbroken stretch of abnormal operation per unit."""
    return timelines.abnormal_episodes(unit_samples(spark, root))


def channel_flatline_runs(spark: SparkSession, root: str) -> DataFrame:
    """Stuck sensors: runs of more than ten equal readings in a row, per unit and channel."""
    return timelines.flatlines(unit_samples(spark, root), MEASUREMENTS)


def fill_missing_cells(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The samples with missing measurements replaced by the unit's last known ones; written."""
    filled = timelines.fill_missing(unit_samples(spark, root), MEASUREMENTS)
    return write_table(spark, filled.select("sample_id", "unit_id", "sampled_at", "status", *MEASUREMENTS, "filled_cells"), "filled_samples", output)


def telemetry_outages(spark: SparkSession, root: str) -> DataFrame:
    """When each unit's telemetry fell silent, for how long, and its last known state."""
    return timelines.outages(unit_samples(spark, root))


def episode_detection(
    spark: SparkSession, root: str, model_dir: str | None = None, output: str | None = None
) -> DataFrame:
    """Per abnormal episode and stored classifier, how soon it noticed the episode, if at all; written.

    ``model_dir`` is where ``store_models`` saved the classifiers; without it, they are fitted and
    saved first. Samples with a missing measurement count for the episode, but nothing scores them.
    """
    if model_dir is None:
        store_models(spark, root, model_dir := new_output_dir(spark, "episode_models"))
    seen = timelines.in_episodes(unit_samples(spark, root)).where(F.col("status") == ABNORMAL)
    complete = all_present(MEASUREMENTS)
    scored, keys = seen.where(complete), ["unit_id", "last_normal", "sampled_at", "sample_id"]
    for name in models.MODEL_NAMES:
        scored = models.score(models.load(f"{model_dir}/{name}"), scored, into=name)
    scored = scored.select(*keys, *models.MODEL_NAMES).unionByName(seen.where(~complete).select(*keys), allowMissingColumns=True)
    found = scored.groupBy("unit_id", "last_normal").agg(*exprs([
        "min(struct(sampled_at, sample_id)) AS first", "count(*) AS samples", "count(mlp) AS scored_samples",
        *[f"count_if({m} = '{ABNORMAL}') AS alarms_{m}" for m in models.MODEL_NAMES],
        *[f"min(IF({m} = '{ABNORMAL}', sampled_at, NULL)) AS noticed_{m}" for m in models.MODEL_NAMES],
    ])).selectExpr("*", "first.sample_id AS first_sample_id", "first.sampled_at AS started_at")
    report = unfold(found, ["unit_id", "first_sample_id", "started_at", "samples", "scored_samples"], [
        [("model", text(m)), ("alarm_samples", f"alarms_{m}"), ("detected_at", f"noticed_{m}"),
         ("delay_seconds", f"(unix_micros(noticed_{m}) - unix_micros(started_at)) / 1e6D")] for m in models.MODEL_NAMES
    ])
    columns = ["unit_id", "first_sample_id", "model", "started_at", "samples", "scored_samples", "alarm_samples", "detected_at", "delay_seconds"]
    return write_table(spark, report.select(*columns), "episode_detection", output)


def fleet_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of every channel of every unit with every other, over the minutes in which both
    have a number; a channel's value in a minute is its last one there."""
    samples = unit_samples(spark, root)
    units = [r[0] for r in samples.select("unit_id").distinct().orderBy("unit_id").collect()]
    features = sorted(MEASUREMENTS)
    finite = lambda c: f"IF(abs({c}) < double('Infinity'), struct(sampled_at, sample_id), NULL)"
    by_minute = samples.where("sampled_at IS NOT NULL").groupBy("unit_id", F.floor(F.unix_micros("sampled_at") / F.lit(60_000_000)).alias("minute"))
    ends = by_minute.agg(F.array(*exprs(f"max_by({c}, {finite(c)})" for c in features)).alias("cells"))
    # One row for each minute: the units' cells side by side, NULL for units without a sample.
    gap = F.array(*[F.lit(None).cast("double")] * len(features))
    row = ends.groupBy("minute").agg(F.map_from_entries(F.collect_list(F.struct("unit_id", "cells"))).alias("of_unit"))
    side_by_side = F.flatten(F.transform(F.lit(units).cast("array<bigint>"), lambda u: F.coalesce(F.col("of_unit")[u], gap)))
    rows = write_table(spark, row.select(side_by_side.alias("cells")), "fleet_minutes")
    found = wide_correlation.pairwise(rows, len(units) * len(features))
    unit = lambda place: F.lit(units).cast("array<bigint>")[F.floor(F.col(place) / len(features)).cast("int")]
    feature = lambda place: F.lit(features)[F.col(place) % len(features)]
    return found.select(
        unit("a").alias("unit_a"), feature("a").alias("feature_a"), unit("b").alias("unit_b"), feature("b").alias("feature_b"),
        F.col("n").alias("minutes"), F.round("r", 6).alias("r"),
    )
