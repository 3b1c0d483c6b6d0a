"""Quality, breakdown, correlation, extremes, rule-metric and reshaping jobs over the
delivered readings. Each takes a session and the folder of plant tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reactorlens.operators import (
    box,
    breakdowns,
    correlation,
    evaluation,
    extremes,
    profile,
    quality,
    reshape,
    separation,
)
from reactorlens.operators.joins import broadcast_if_small
from reactorlens.plans.output import write_table
from reactorlens.schema import ABNORMAL, LATE_AFTER_SECONDS, MEASUREMENTS, NORMAL, READING_COLUMNS
from reactorlens.sources.tables import reactor_units, sensor_channels, sensor_readings

# The stand-in model of the rule-metric jobs: predict Normal when vibration sensor 1
# reads below this value.
RULE_COLUMN = "vibration_sensor_1"
RULE_BELOW = 12.0

# Measurement pairs of the pair-correlation report.
CORRELATION_PAIRS = (
    ("power_range_sensor_1", "pressure_sensor_1"),
    ("vibration_sensor_1", "vibration_sensor_2"),
    ("power_range_sensor_3", "vibration_sensor_4"),
)


# ---- data quality -----------------------------------------------------------------

def missing_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULL-or-NaN cells in every column of the readings table."""
    df = sensor_readings(spark, root)
    return quality.missing_counts(df, READING_COLUMNS)


def missing_by_unit_day(spark: SparkSession, root: str) -> DataFrame:
    """Per unit and delivery day: incomplete rows, missing cells, unlabelled and clockless rows."""
    return quality.missing_by_day(sensor_readings(spark, root), ["unit_id"], "ingested_at", MEASUREMENTS)


def late_readings_by_unit(spark: SparkSession, root: str) -> DataFrame:
    """Per unit: rows delivered late (more than six hours after reading) or without a clock."""
    out = quality.late_by(sensor_readings(spark, root), ["unit_id"], LATE_AFTER_SECONDS)
    return out.select("unit_id", "rows", "no_clock_rows", "late_rows", "late_share", "max_delay_seconds")


def out_of_range_cells(spark: SparkSession, root: str) -> DataFrame:
    """Measurement cells outside their instrument's plausible range."""
    df = sensor_readings(spark, root)
    return quality.out_of_range(df, ["reading_id", "ingested_at", "unit_id"], sensor_channels(spark, root), MEASUREMENTS)


def channel_out_of_range_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per unit, UTC reading day and sensor channel: the share of delivered cells
    outside the channel's plausible range, to spot a drifting or failing instrument."""
    df = sensor_readings(spark, root)
    out = quality.out_of_range_rate(df, ["unit_id"], "read_at", sensor_channels(spark, root), MEASUREMENTS)
    return out.select("unit_id", "day", "feature", "cells", "out_of_range", "out_of_range_share")


def duplicate_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings delivered more than once, with the number of differing versions."""
    df = sensor_readings(spark, root)
    return quality.duplicates(df, "reading_id", READING_COLUMNS, "ingested_at")


# ---- breakdowns -------------------------------------------------------------------

def unit_class_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per unit, class and measurement: count, extremes, mean and variance."""
    return breakdowns.class_summary_long(sensor_readings(spark, root), ["unit_id", "status"], MEASUREMENTS)


def reactor_type_class_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each measurement per reactor design and class.

    The unit table is a small reference table (one row per unit); once its size is
    checked it is broadcast, so the readings are not shuffled for the join.
    """
    units = broadcast_if_small(reactor_units(spark, root).select("unit_id", "reactor_type"))
    df = sensor_readings(spark, root).join(units, "unit_id", "inner")
    out = breakdowns.means_by(df, ["reactor_type", "status"], MEASUREMENTS)
    return out.select("reactor_type", "status", "rows", *MEASUREMENTS)


def daily_unit_means(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean of each measurement per unit, by UTC reading date."""
    out = breakdowns.daily_means(sensor_readings(spark, root), ["unit_id"], "read_at", MEASUREMENTS)
    return out.select("unit_id", "day", "rows", *MEASUREMENTS)


def channel_class_separation(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor channel, the single threshold that best separates Normal from Abnormal
    readings and its accuracy: a quick, exact measure of which sensors carry the signal.
    ``normal_below`` tells whether Normal is predicted below the threshold or at or
    above it."""
    out = separation.best_threshold(sensor_readings(spark, root), MEASUREMENTS, "status", NORMAL, ABNORMAL)
    return out.select("feature", "n", "threshold", F.col("positive_below").alias("normal_below"), "correct", "accuracy")


def unit_sensor_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per unit, UTC reading day and sensor channel: how far the day's mean lies from
    the unit's own long-run mean, in long-run standard deviations, to flag a drifting
    instrument before it leaves its plausible range."""
    return breakdowns.sensor_drift(sensor_readings(spark, root), ["unit_id"], "read_at", MEASUREMENTS)


def abnormal_share_by_unit(spark: SparkSession, root: str) -> DataFrame:
    """Share of labelled readings marked Abnormal, per unit with its site.

    Aggregated first (one row per unit), then joined to the unit table, so the join
    touches only the small result.
    """
    shares = breakdowns.abnormal_share(sensor_readings(spark, root), ["unit_id"])
    units = reactor_units(spark, root).select("unit_id", "site_name")
    out = shares.join(broadcast_if_small(units), "unit_id", "left")
    return out.select("unit_id", "site_name", "labelled", "abnormal", "abnormal_share")


def abnormal_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Share of labelled readings marked Abnormal per UTC calendar month of reading."""
    out = breakdowns.monthly_abnormal_share(sensor_readings(spark, root), "read_at")
    return out.select("month", "labelled", "abnormal", "abnormal_share")


def unit_kind_means_wide(spark: SparkSession, root: str) -> DataFrame:
    """Per unit, the mean reading of each sensor kind as one wide row.

    The kind of each column comes from the channel table (twelve rows), read on the
    driver to build the expressions; the readings are aggregated in one pass.
    """
    channels = sensor_channels(spark, root).select("column_name", "sensor_kind", "channel_no").collect()
    kinds: dict[str, list[str]] = {}
    for row in sorted(channels, key=lambda r: r["channel_no"]):
        if row["column_name"] in MEASUREMENTS:
            kinds.setdefault(row["sensor_kind"], []).append(row["column_name"])
    for kind in ("power_range", "pressure", "vibration"):
        kinds.setdefault(kind, [])
    out = breakdowns.kind_means_wide(sensor_readings(spark, root), ["unit_id"], kinds)
    return out.select("unit_id", "rows", "power_range", "pressure", "vibration")


# ---- correlation ------------------------------------------------------------------

def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of every pair of measurements, classes pooled."""
    return correlation.correlation_matrix(sensor_readings(spark, root), MEASUREMENTS)


def class_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of every pair of measurements within each class (NULL status left out)."""
    df = sensor_readings(spark, root).where(F.col("status").isNotNull())
    return correlation.correlation_matrix(df, MEASUREMENTS, by=["status"])


def unit_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of every pair of measurements within each reactor unit, to find units
    whose sensors drift apart (rows with a missing unit left out)."""
    df = sensor_readings(spark, root).where(F.col("unit_id").isNotNull())
    return correlation.correlation_matrix(df, MEASUREMENTS, by=["unit_id"])


def pair_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of chosen measurement pairs, each over the rows where both are present."""
    return correlation.pair_correlation(sensor_readings(spark, root), CORRELATION_PAIRS)


# ---- whole-row extremes -------------------------------------------------------------

def max_row(spark: SparkSession, root: str) -> DataFrame:
    """The greatest whole reading row, compared left to right from the class label."""
    return extremes.max_row(sensor_readings(spark, root), ["status", *MEASUREMENTS])


def min_row(spark: SparkSession, root: str) -> DataFrame:
    """The least whole reading row under the same comparison."""
    return extremes.min_row(sensor_readings(spark, root), ["status", *MEASUREMENTS])


def extremes_report(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Greatest row, least row and per-class means, stacked; written as a table."""
    report = extremes.extremes_report(sensor_readings(spark, root), "status", MEASUREMENTS)
    return write_table(spark, report, "extremes_report", output)


# ---- rule metrics -------------------------------------------------------------------

def rule_scored(spark: SparkSession, root: str) -> DataFrame:
    """Labelled readings scored by the fixed vibration rule (label 1 = Normal)."""
    return evaluation.threshold_scored(sensor_readings(spark, root), RULE_COLUMN, RULE_BELOW)


def prediction_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows predicted as each class by the rule."""
    return evaluation.prediction_counts(rule_scored(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The four confusion counts of the rule, zeros included."""
    return evaluation.confusion_matrix(rule_scored(spark, root))


def error_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of rule predictions that are wrong."""
    return evaluation.error_rate(rule_scored(spark, root))


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of rule predictions that are right."""
    return evaluation.accuracy(rule_scored(spark, root))


def positive_class_rates(spark: SparkSession, root: str) -> DataFrame:
    """Positive predictive value and sensitivity of the rule for Normal."""
    return evaluation.positive_class_rates(rule_scored(spark, root))


def negative_class_rates(spark: SparkSession, root: str) -> DataFrame:
    """Negative predictive value and specificity of the rule."""
    return evaluation.negative_class_rates(rule_scored(spark, root))


def rule_metrics_by_unit(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and rates of the rule per reactor unit."""
    counts = evaluation.confusion_matrix(rule_scored(spark, root), by=["unit_id"])
    out = evaluation.with_rates(counts)
    return out.select("unit_id", "tp", "fp", "tn", "fn", "accuracy", "ppv", "npv", "sensitivity", "specificity")


# ---- projections and reshaping -------------------------------------------------------

def select_features(spark: SparkSession, root: str) -> DataFrame:
    """The twelve measurement columns of every stored row."""
    return reshape.select_features(sensor_readings(spark, root), MEASUREMENTS)


def readings_of_class(spark: SparkSession, root: str, status: str = ABNORMAL) -> DataFrame:
    """Every stored row of one class (default Abnormal), all columns unchanged."""
    return reshape.filter_class(sensor_readings(spark, root), {"status": status})


def to_long(spark: SparkSession, root: str) -> DataFrame:
    """Each reading as twelve rows, one per measurement, keeping the measurement's name."""
    ids = ["reading_id", "unit_id", "ingested_at", "status"]
    return reshape.to_long(sensor_readings(spark, root), ids, MEASUREMENTS)


# ---- box plots and per-unit quantiles ---------------------------------------------

def box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of each measurement per class: interpolated quartiles, Tukey
    fences, whiskers and outlier count."""
    return box.box_stats(sensor_readings(spark, root), ["status"], MEASUREMENTS)


def box_outliers(spark: SparkSession, root: str) -> DataFrame:
    """The readings a box plot draws beyond its whiskers, per class and measurement."""
    out = box.box_outliers(
        sensor_readings(spark, root), ["status"], ["reading_id", "ingested_at", "unit_id"], MEASUREMENTS
    )
    return out.select("reading_id", "ingested_at", "unit_id", "status", "feature", "value", "lower_fence", "upper_fence")


def unit_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and median of each measurement per reactor unit."""
    out = profile.quantiles_by(
        sensor_readings(spark, root), ["unit_id"], MEASUREMENTS, {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    return out.select("unit_id", "feature", "n", "q1", "median", "q3")


def reading_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Audit trail of measurements that a later delivery of the same reading changed."""
    return quality.corrections(sensor_readings(spark, root), "reading_id", "ingested_at", ["unit_id"], MEASUREMENTS)
