"""CSV delivery parsing against a plain-Python reading of the same rules, the ingest
store's replace-on-rerun behaviour, and the current-readings merge."""

from __future__ import annotations

import re
import tempfile
from datetime import datetime, timedelta

import pytest

from pyspark.sql import functions as F

from reactorlens.plans import current_readings, file_jobs
from reactorlens.schema import MEASUREMENTS, READING_COLUMNS, SOURCE_HEADER
from reactorlens.sources import csv_drops
from tests.conftest import assert_same_rows, data_dir, spark_rows

_NUM = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _py_classify(line: str):
    """The validation rules, written independently in plain Python."""
    t = line[:-1] if line.endswith("\r") else line
    if t.strip() == "":
        return "blank", None, None
    fields = t.split(",")
    head = fields[0].lstrip("﻿").strip()
    if len(head) >= 2 and head.startswith('"') and head.endswith('"'):
        head = head[1:-1]
    if head.lower() == "status":
        return "header", None, None
    if len(fields) != 13:
        return "invalid", "field_count", None
    st = fields[0].strip()
    if len(st) >= 2 and st.startswith('"') and st.endswith('"'):
        st = st[1:-1]
    if st.lower() not in ("normal", "abnormal"):
        return "invalid", "status", None
    values = []
    for f in fields[1:]:
        s = f.strip()
        if s == "":
            values.append(None)
        elif s.lower() == "nan":
            values.append(float("nan"))
        elif _NUM.fullmatch(s):
            values.append(float(s))
        else:
            return "invalid", "number", None
    return "valid", "Normal" if st.lower() == "normal" else "Abnormal", values


@pytest.fixture(scope="module")
def made_up_lines(spark):
    # Made-up delivery lines for the test, covering each dirty form the exports show.
    lines = [
        "﻿" + SOURCE_HEADER + "\r",
        "Normal,1,2,3,4,5,6,7,8,9,10,11,12",
        ' "Abnormal" , 1.5 ,NaN,,1e3,-2.5E-1,+7,0,0.,9,9,9,9\r',
        "NORMAL,１,2,3,4,5,6,7,8,9,10,11,12",
        "Unknown,1,2,3,4,5,6,7,8,9,10,11,12",
        ",1,2,3,4,5,6,7,8,9,10,11,12",
        "Normal,1,2,3",
        "Normal,1,2,3,4,5,6,7,8,9,10,11,12,13",
        "Normal,1.2.3,2,3,4,5,6,7,8,9,10,11,12",
        "abnormal,#N/A,n/a,--,err,5,6,7,8,9,10,11,12",
        "   ",
        "",
        "\r",
        "Status,Power_range_sensor_1",
        "normal,.5,2,3,4,5,6,7,8,9,10,11,12",
        "x" * 5000,
    ]
    return [("drops/u1/d1/made_up.csv", i + 1, l) for i, l in enumerate(lines)]


def test_classify_matches_python_rules(spark, made_up_lines):
    df = spark.createDataFrame(made_up_lines, csv_drops.LINE_SCHEMA)
    got = {r["line_no"]: r for r in csv_drops.classify(df).collect()}
    for name, no, line in made_up_lines:
        kind, extra, values = _py_classify(line)
        r = got[no]
        assert r["kind"] == kind, (line, r["kind"], kind)
        if kind == "invalid":
            assert r["reason"] == extra, (line, r["reason"], extra)
        if kind == "valid":
            assert r["status"] == extra
            for c, v in zip(MEASUREMENTS, values):
                a = r[c]
                assert (a is None and v is None) or (a != a and v != v) or a == v, (line, c, a, v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_python_rules_on_tables(spark, folder):
    root = data_dir(folder)
    lines = spark.read.parquet(f"{root}/reading_files.parquet").collect()
    expected_valid, expected_bad = [], []
    for r in lines:
        kind, extra, values = _py_classify(r["line"])
        if kind == "valid":
            expected_valid.append({"file_name": r["file_name"], "line_no": r["line_no"], "status": extra,
                                   **dict(zip(MEASUREMENTS, values))})
        elif kind == "invalid":
            expected_bad.append({"file_name": r["file_name"], "line_no": r["line_no"], "line": r["line"], "reason": extra})
    store = tempfile.mkdtemp(prefix="ingest-")
    readings, quarantine = file_jobs.ingest(spark, spark.read.parquet(f"{root}/reading_files.parquet"), store)
    assert_same_rows(spark_rows(readings), expected_valid, ["file_name", "line_no"])
    assert_same_rows(spark_rows(quarantine), expected_bad, ["file_name", "line_no"])


def test_rerun_replaces_rows_of_same_files(spark):
    root = data_dir("sf0.01")
    lines = spark.read.parquet(f"{root}/reading_files.parquet")
    store = tempfile.mkdtemp(prefix="ingest-")
    first, _ = file_jobs.ingest(spark, lines, store)
    n = first.count()
    one_file = lines.select("file_name").first()[0]
    again, _ = file_jobs.ingest(spark, lines.where(lines.file_name == one_file), store)
    assert again.count() == n
    twice, _ = file_jobs.ingest(spark, lines, store)
    assert twice.count() == n


def test_load_summary_counts_sum_to_lines(spark):
    rows = file_jobs.file_load_summary(spark, data_dir("odd")).collect()
    assert rows
    for r in rows:
        assert r["header_lines"] + r["blank_lines"] + r["valid_rows"] + r["quarantined"] == r["lines"]


def _reading(rid, ingested, value, status="Normal"):
    base = datetime(2025, 1, 1)
    vals = [value] * len(MEASUREMENTS)
    return (rid, 1, base, base + timedelta(hours=ingested), status, *vals, "f.csv")


def test_merge_keeps_latest_copy_and_is_idempotent(spark):
    schema = spark.read.parquet(f"{data_dir('odd')}/sensor_readings.parquet").select(*READING_COLUMNS).schema
    store = tempfile.mkdtemp(prefix="current-")
    first = spark.createDataFrame([_reading(1, 1, 1.0), _reading(2, 1, 2.0)], schema)
    current_readings.merge_latest(spark, first, store)
    newer_and_older = spark.createDataFrame([_reading(1, 5, 10.0), _reading(2, 0, 20.0), _reading(3, 1, 3.0)], schema)
    out = {r["reading_id"]: r["power_range_sensor_1"] for r in current_readings.merge_latest(spark, newer_and_older, store).collect()}
    assert out == {1: 10.0, 2: 2.0, 3: 3.0}
    again = {r["reading_id"]: r["power_range_sensor_1"] for r in current_readings.merge_latest(spark, newer_and_older, store).collect()}
    assert again == out


def test_load_that_failed_midway_is_not_read(spark, made_up_lines, tmp_path):
    lines = spark.createDataFrame(made_up_lines, csv_drops.LINE_SCHEMA)
    store = str(tmp_path / "ingest")
    first = spark_rows(file_jobs.ingest(spark, lines, store)[0])
    rows = spark.read.parquet(f"{store}/rows").withColumn("load", F.lit("ended before its files were listed"))
    rows.write.mode("append").partitionBy("outcome").parquet(f"{store}/rows")
    assert_same_rows(spark_rows(file_jobs.read_store(spark, store)[0]), first, ["file_name", "line_no"])


def _files(folder) -> dict[str, int]:
    return {str(p): p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def test_small_merge_leaves_stored_files_alone(spark, tmp_path):
    schema = spark.read.parquet(f"{data_dir('odd')}/sensor_readings.parquet").select(*READING_COLUMNS).schema
    store = str(tmp_path / "current")
    large = spark.createDataFrame([_reading(i, 1, float(i)) for i in range(5000)], schema)
    current_readings.merge_latest(spark, large.coalesce(1), store)
    for n in range(1, 6):
        before = _files(tmp_path)
        batch = spark.createDataFrame([_reading(7, 1 + n, 100.0 + n), _reading(9, 0, -1.0), _reading(5000 + n, 1, 1.0)], schema)
        now = current_readings.merge_latest(spark, batch.coalesce(1), store)
        assert before.items() <= _files(tmp_path).items()
        found = {r["reading_id"]: r["power_range_sensor_1"] for r in now.collect()}
        assert len(found) == now.count() == 5000 + n and found[7] == 100.0 + n and found[9] == 9.0


def test_ingest_of_one_file_writes_only_its_rows(spark, made_up_lines, tmp_path):
    lines = spark.createDataFrame(made_up_lines + [(f"b{n}.csv", 1, l) for n, (_, _, l) in enumerate(made_up_lines)], csv_drops.LINE_SCHEMA)
    store = str(tmp_path / "ingest")
    first = spark_rows(file_jobs.ingest(spark, lines, store)[0])
    before = _files(tmp_path)
    emptied = spark.createDataFrame([("b1.csv", 1, "")], csv_drops.LINE_SCHEMA)
    readings, _ = file_jobs.ingest(spark, emptied, store)
    assert before.items() <= _files(tmp_path).items()
    assert_same_rows(spark_rows(readings), [r for r in first if r["file_name"] != "b1.csv"], ["file_name", "line_no"])


def test_csv_folder_gives_the_rows_of_its_lines(spark, made_up_lines, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_bytes("".join(l + "\n" for _, _, l in made_up_lines).encode())
    loaded = file_jobs.load_csv_folder(spark, str(tmp_path / "in"), str(tmp_path / "store"))
    lines = spark.createDataFrame(made_up_lines, csv_drops.LINE_SCHEMA)
    expected = csv_drops.valid_readings(csv_drops.classify(lines)).drop("file_name", "line_no")
    assert_same_rows(spark_rows(loaded.drop("file_name")), spark_rows(expected))
    assert {r[0].rsplit("/", 1)[1] for r in loaded.select("file_name").distinct().collect()} == {"a.csv"}
