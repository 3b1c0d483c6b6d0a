"""Readers for the plant's Parquet tables.

Each reader returns a lazy DataFrame over one table under a root folder, so column
pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table, stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def stored_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """What jobs have written to the Parquet folder ``path`` so far: no rows before the first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def sensor_readings(spark: SparkSession, root: str) -> DataFrame:
    """Delivered readings: one row per delivered copy of a reading."""
    return read_table(spark, root, "sensor_readings")


def reading_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw CSV deliveries, one row per text line."""
    return read_table(spark, root, "reading_files")


def reactor_units(spark: SparkSession, root: str) -> DataFrame:
    """Reference table of reactor units (small and fixed)."""
    return read_table(spark, root, "reactor_units")


def sensor_channels(spark: SparkSession, root: str) -> DataFrame:
    """Reference table of the twelve measurement channels (small and fixed)."""
    return read_table(spark, root, "sensor_channels")


def unit_samples(spark: SparkSession, root: str) -> DataFrame:
    """Continuous telemetry: one row per sample sent, copies included."""
    return read_table(spark, root, "unit_samples")
