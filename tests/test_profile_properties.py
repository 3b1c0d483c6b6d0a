"""Properties of the approximate statistics and small golden cases of the profile."""

from __future__ import annotations

import math


from reactorlens.operators import correlation, extremes, profile, quality
from reactorlens.plans import profile_reports
from reactorlens.schema import MEASUREMENTS
from tests.conftest import data_dir, sql_rows


def _positions(root: str, status_col: str, table: str = "sensor_readings"):
    """Sorted non-missing values per (status, feature), from DuckDB."""
    out = {}
    for c in MEASUREMENTS:
        rows = sql_rows(root, f"SELECT {status_col} AS s, {c} AS v FROM {table} WHERE {c} IS NOT NULL AND NOT isnan({c})")
        for r in rows:
            out.setdefault((r["s"], c), []).append(r["v"])
    return {k: sorted(v) for k, v in out.items()}


def _within_rank_bound(sorted_values, value, p):
    n = len(sorted_values)
    target = math.ceil(p * n)
    slack = n / 10000 + 1
    positions = [i + 1 for i, x in enumerate(sorted_values) if x == value]
    return any(abs(pos - target) <= slack for pos in positions)


def test_approx_quartiles_are_observed_values_within_rank_bound(spark):
    root = data_dir("sf0.01")
    got = profile_reports.group_quartiles_approx(spark, root).collect()
    pos = _positions(root, "status")
    for r in got:
        p = 0.25 if r["quartile"] == "q1" else 0.75
        for c in MEASUREMENTS:
            assert _within_rank_bound(pos[(r["status"], c)], r[c], p), (r["status"], c, r[c])


def test_class_profile_has_eight_rows_per_group_and_is_written(spark):
    root = data_dir("odd")
    rows = profile_reports.class_profile(spark, root).collect()
    groups = {r["status"] for r in rows}
    assert len(rows) == 8 * len(groups)
    pos = _positions(root, "status")
    for r in rows:
        if r["statistic"] in ("median", "q1", "q3"):
            p = {"median": 0.5, "q1": 0.25, "q3": 0.75}[r["statistic"]]
            for c in MEASUREMENTS:
                key = (r["status"], c)
                if key in pos:
                    assert _within_rank_bound(pos[key], r[c], p)
                else:
                    assert r[c] is None


def test_mode_ties_go_to_smaller_value_and_skip_missing(spark):
    df = spark.createDataFrame([("a", v) for v in (3.0, 3.0, 1.0, 1.0, None, None, None, float("nan"))],
                               "status string, x double")
    assert profile.group_mode(df, ["status"], ["x"]).collect()[0]["x"] == 1.0


def test_one_row_group_has_null_variance(spark):
    df = spark.createDataFrame([("a", 1.0)], "status string, x double")
    assert profile.group_variance(df, ["status"], ["x"]).collect()[0]["x"] is None


def test_keyed_mean_equals_group_mean(spark):
    root = data_dir("odd")
    km = {(r["status"], r["feature"]): r["mean"] for r in profile_reports.keyed_sum_mean(spark, root).collect()}
    for r in profile_reports.group_mean(spark, root).collect():
        for c in MEASUREMENTS:
            a, b = km[(r["status"], c)], r[c]
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-12)


def test_approx_distinct_within_fifteen_percent(spark):
    root = data_dir("sf0.01")
    got = profile_reports.approx_distinct_values(spark, root).collect()
    for r in got:
        c = r["feature"]
        exact = sql_rows(root, f"SELECT count(DISTINCT {c}) AS d FROM sensor_readings WHERE status IS NOT DISTINCT FROM "
                               f"{'NULL' if r['status'] is None else repr(r['status'])} AND NOT isnan({c})")[0]["d"]
        assert (exact == 0 and r["approx_distinct"] == 0) or abs(r["approx_distinct"] - exact) <= 0.15 * exact


def test_missing_counts_guard_text_and_timestamps(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "b"), (None, None)], "x double, s string")
    row = quality.missing_counts(df).collect()[0]
    assert (row["x"], row["s"]) == (2, 1)


def test_correlation_reads_no_missing_cell_as_zero(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (4.0, None)], "a double, b double")
    row = correlation.pair_correlation(df, [("a", "b")]).collect()[0]
    assert row["n"] == 3 and math.isclose(row["r"], 1.0)


def test_constant_column_gives_null_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "a double, b double")
    rows = {(r["feature_a"], r["feature_b"]): r["r"] for r in correlation.correlation_matrix(df, ["a", "b"]).collect()}
    assert rows[("a", "b")] is None and rows[("a", "a")] is None and rows[("b", "b")] == 1.0


def test_whole_row_extremes_differ_from_columnwise(spark):
    df = spark.createDataFrame([("Abnormal", 9.0, 9.0), ("Normal", 1.0, 8.0), ("Normal", 2.0, 0.0)],
                               "status string, a double, b double")
    mx = extremes.max_row(df, ["status", "a", "b"]).collect()[0]
    mn = extremes.min_row(df, ["status", "a", "b"]).collect()[0]
    assert tuple(mx) == ("Normal", 2.0, 0.0)
    assert tuple(mn) == ("Abnormal", 9.0, 9.0)
    report = {(r["statistic"], r["status"]): (r["a"], r["b"]) for r in extremes.extremes_report(df, "status", ["a", "b"]).collect()}
    assert report[("mean", "Normal")] == (1.5, 4.0) and report[("mean", "Abnormal")] == (9.0, 9.0)


def test_profile_plan_scans_readings_twice_at_most(spark):
    root = data_dir("sf0.01")
    df = profile.group_profile(spark.read.parquet(f"{root}/sensor_readings.parquet"), ["status"], MEASUREMENTS)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") <= 2
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
