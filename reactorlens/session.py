"""Session settings and the shared work folder jobs write their tables to."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write the tables that cut lineage, their outputs and streaming checkpoints
    there, so a lost executor never loses work. When the setting is unset on a local
    session (tests, a laptop), a fresh temporary folder is taken and set; on a real
    cluster an unset folder is an error, as a machine-local folder would not survive.
    """
    value = spark.sparkContext.getCheckpointDir() or spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master
    if not re.match(r"local(\[|$)", master):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    value = tempfile.mkdtemp(prefix="reactorlens-")
    spark.sparkContext.setCheckpointDir(value)
    return value


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output table, under the shared work folder."""
    return f"{checkpoint_dir(spark)}/tables/{name}/run-{uuid.uuid4().hex}"
