"""Per-class reports over the delivered readings.

Each job takes a session and the folder holding the plant tables and returns a lazy
DataFrame; jobs whose report is a table of record also write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reactorlens.operators import profile
from reactorlens.plans.output import write_table
from reactorlens.schema import MEASUREMENTS
from reactorlens.sources.tables import sensor_readings

_BY = ["status"]


def class_profile(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Eight statistics of every measurement per class, approximate median and quartiles.

    Writes the profile as a table (under ``output``, or a fresh folder in the shared
    work folder) and returns it.
    """
    df = sensor_readings(spark, root)
    report = profile.group_profile(df, _BY, MEASUREMENTS, exact=False)
    return write_table(spark, report, "class_profile", output)


def class_profile_exact(spark: SparkSession, root: str) -> DataFrame:
    """The class profile with exact median and quartiles at rank ceil(p*n)."""
    df = sensor_readings(spark, root)
    return profile.group_profile(df, _BY, MEASUREMENTS, exact=True)


def group_max(spark: SparkSession, root: str) -> DataFrame:
    """Greatest value of each measurement per class."""
    return profile.group_max(sensor_readings(spark, root), _BY, MEASUREMENTS)


def group_min(spark: SparkSession, root: str) -> DataFrame:
    """Least value of each measurement per class."""
    return profile.group_min(sensor_readings(spark, root), _BY, MEASUREMENTS)


def group_mean(spark: SparkSession, root: str) -> DataFrame:
    """Arithmetic mean of each measurement per class."""
    return profile.group_mean(sensor_readings(spark, root), _BY, MEASUREMENTS)


def group_variance(spark: SparkSession, root: str) -> DataFrame:
    """Sample variance of each measurement per class."""
    return profile.group_variance(sensor_readings(spark, root), _BY, MEASUREMENTS)


def group_median_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median of each measurement per class, always an observed value."""
    return profile.group_median_approx(sensor_readings(spark, root), _BY, MEASUREMENTS)


def group_quartiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate first and third quartiles of each measurement per class."""
    return profile.group_quantiles_approx(
        sensor_readings(spark, root), _BY, MEASUREMENTS, {"q1": 0.25, "q3": 0.75}, label="quartile"
    )


def group_mode(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent value of each measurement per class, ties to the smaller value."""
    return profile.group_mode(sensor_readings(spark, root), _BY, MEASUREMENTS).select(*_BY, *MEASUREMENTS)


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of every value of every measurement within each class."""
    return profile.value_counts(sensor_readings(spark, root), _BY, MEASUREMENTS)


def keyed_sum_mean(spark: SparkSession, root: str) -> DataFrame:
    """Per class and measurement: rows, non-missing count, sum and mean."""
    return profile.keyed_sum_mean(sensor_readings(spark, root), _BY, MEASUREMENTS)


def approx_distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct values of each measurement per class."""
    return profile.approx_distinct(sensor_readings(spark, root), _BY, MEASUREMENTS)


def group_median_exact(spark: SparkSession, root: str) -> DataFrame:
    """Exact median of each measurement per class: the value at rank ceil(n/2)."""
    df = sensor_readings(spark, root)
    out = profile.exact_quantiles(df, _BY, MEASUREMENTS, {"median": 0.5})
    return out.select(*_BY, *MEASUREMENTS)


def group_quartiles_exact(spark: SparkSession, root: str) -> DataFrame:
    """Exact first and third quartiles of each measurement per class, at ranks
    ceil(n/4) and ceil(3n/4), one row per class and quartile."""
    df = sensor_readings(spark, root)
    return profile.exact_quantiles(df, _BY, MEASUREMENTS, {"q1": 0.25, "q3": 0.75}, label="quartile")


TOP_VALUES_K = 5


def top_values(spark: SparkSession, root: str, k: int = TOP_VALUES_K) -> DataFrame:
    """The ``k`` most frequent values of each measurement per class with their counts,
    ties to the smaller value; the general form of the mode (rank 1 is the mode)."""
    return profile.top_values(sensor_readings(spark, root), _BY, MEASUREMENTS, k)
