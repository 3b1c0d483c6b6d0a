"""A stream that is stopped and started again ends where one that never stopped does."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reactorlens.plans import current_readings, file_jobs
from reactorlens.sources.tables import reading_files, sensor_readings
from reactorlens.streaming import jobs
from tests.conftest import assert_same_rows, spark_rows


def run_twice(spark, table, order, tmp_path, job):
    """Runs ``job`` over the first half of ``table``, then again once the rest has landed."""
    landing = str(tmp_path / "landing")
    run = jobs.StreamRun(checkpoint=str(tmp_path / "checkpoint"), output=str(tmp_path / "output"))
    middle = table.selectExpr(f"percentile_approx({order}, 0.5)").first()[0]
    for part in (table[order] <= middle, table[order] > middle):
        table.where(part).coalesce(1).write.mode("append").parquet(landing)
        out = job(jobs.delivery_stream(spark, landing, table.schema), run, spark.read.schema(table.schema).parquet(landing))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_current_readings(spark, folder, tmp_path, request):
    root = request.getfixturevalue(folder)
    out = run_twice(spark, sensor_readings(spark, root), "ingested_at", tmp_path, lambda stream, run, _: jobs.latest_readings(spark, stream, run))
    assert_same_rows(spark_rows(out), spark_rows(current_readings.latest_readings(spark, root)), ["reading_id"])


def test_hourly_means(spark, sf001, tmp_path):
    table = sensor_readings(spark, sf001)
    out = run_twice(spark, table, "ingested_at", tmp_path, lambda stream, run, source: jobs.unit_hourly_means(spark, stream, run, source))
    expected = jobs._hourly(jobs.kept_rows(table))
    assert_same_rows(spark_rows(out), spark_rows(expected), ["unit_id", "window_start"])


def test_a_clock_running_ahead_drops_no_other_reading(spark, sf001, tmp_path):
    table = sensor_readings(spark, sf001)
    first = table.agg(F.min_by("reading_id", "ingested_at")).first()[0]
    ahead = F.when(F.col("reading_id") == first, F.col("ingested_at") + F.expr("INTERVAL 300 DAYS")).otherwise(F.col("read_at"))
    table = table.withColumn("read_at", ahead)
    out = run_twice(spark, table, "ingested_at", tmp_path, lambda stream, run, source: jobs.unit_hourly_means(spark, stream, run, source))
    assert_same_rows(spark_rows(out), spark_rows(jobs._hourly(jobs.kept_rows(table))), ["unit_id", "window_start"])


def test_missing_totals(spark, sf001, tmp_path):
    table = sensor_readings(spark, sf001)
    out = run_twice(spark, table, "ingested_at", tmp_path, lambda stream, run, _: jobs.missing_totals(spark, stream, run))
    found = {r["unit_id"]: r["rows"] for r in out.collect()}
    assert found == {r["unit_id"]: r["count"] for r in table.groupBy("unit_id").count().collect()}


def test_ingested_lines(spark, sf001, tmp_path):
    out = run_twice(spark, reading_files(spark, sf001), "line_no", tmp_path, lambda stream, run, _: jobs.ingest_lines(spark, stream, run)[0])
    assert_same_rows(spark_rows(out), spark_rows(file_jobs.parsed_drops(spark, sf001)), ["file_name", "line_no"])
