"""Hours still open are added to the finished ones without repeating any."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from reactorlens.streaming import jobs


def test_the_hour_repeated_in_autumn_appears_once(spark, monkeypatch):
    """With the driver in New York, 05:00 and 06:00 UTC of this day are both one o'clock."""
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        hours = [F.lit(f"2025-11-02 0{h}:00:00+00:00").cast("timestamp") for h in (5, 6, 7)]
        finished = spark.range(1).select(F.explode(F.array(*hours[:2])).alias("window_start"))
        source = spark.range(1).select(F.explode(F.array(*hours)).alias("read_at")).withColumn("ingested_at", F.col("read_at"))
        windows = jobs._with_open_windows(spark, finished, source, lambda rows: rows.select(F.date_trunc("hour", "read_at").alias("window_start")))
        found = sorted(r["h"] for r in windows.select(F.unix_seconds("window_start").alias("h")).collect())
    finally:
        monkeypatch.undo()
        time.tzset()
    start = 1_762_059_600
    assert found == [start, start + 3600, start + 7200]
