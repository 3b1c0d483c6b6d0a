"""Reading the corpus tables and keeping intermediate results in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reactorlens.plans.output import write_table


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` (a Parquet file or folder) of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and return the written table.

    Later steps then start from files every executor can read, so a lost executor costs
    a re-read, not a recomputation of the corpus pass behind ``df``.
    """
    return write_table(df.sparkSession, df, name)
