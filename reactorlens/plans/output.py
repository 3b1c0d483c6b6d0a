"""Writing a job's result as a table in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reactorlens.session import new_output_dir


def write_table(spark: SparkSession, df: DataFrame, name: str, output: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the written table.

    Without ``output`` a fresh folder under the shared work folder is used, so a run
    never overwrites another run's files. Reading the table back cuts the lineage:
    later actions start from the written files, not from a recomputation.
    """
    path = output or new_output_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
