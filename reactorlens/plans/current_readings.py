"""The current-readings table: one row per reading, its latest delivered copy.

The store is a plain Parquet folder that merges only append to. Readers take, for every
reading_id, the stored copy with the greatest ingested_at. So a new id is inserted, a later
copy replaces an earlier one, an older copy never replaces a newer one, and merging the same
deliveries again changes nothing. A merge costs as much as its batch, however large the table
is, and a reader one shuffle by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reactorlens.operators.features import latest_copies
from reactorlens.schema import READING_COLUMNS
from reactorlens.session import new_output_dir
from reactorlens.sources.tables import sensor_readings, stored_table

KEY = "reading_id"
ORDER = "ingested_at"


def read_latest(spark: SparkSession, store: str, schema: T.StructType) -> DataFrame:
    """The current-readings table at ``store``; without rows when nothing was merged yet."""
    return latest_copies(stored_table(spark, store, schema), KEY, ORDER).select(*READING_COLUMNS)


def merge_latest(spark: SparkSession, deliveries: DataFrame, store: str) -> DataFrame:
    """Merge a batch of delivered rows into the current-readings table at ``store`` and
    return the new current table."""
    batch = latest_copies(deliveries.select(*READING_COLUMNS), KEY, ORDER).select(*READING_COLUMNS)
    batch.write.mode("append").parquet(store)
    return read_latest(spark, store, batch.schema)


def latest_readings(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Build (or update) the current-readings table from every delivered row."""
    store = store or new_output_dir(spark, "current_readings")
    return merge_latest(spark, sensor_readings(spark, root), store)
