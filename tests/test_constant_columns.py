"""A sensor stuck at one value has no correlation, no scale and no drift, also when partial
variances from several partitions leave rounding noise."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from reactorlens.operators import breakdowns, correlation, features


@pytest.fixture(scope="module")
def stuck(spark):
    draw = random.Random(3)
    start = datetime(2025, 1, 1)
    rows = [("u", start + timedelta(hours=i), 0.1, draw.random()) for i in range(7 * 49)]
    return spark.createDataFrame(rows, "unit string, at timestamp, stuck double, live double").repartition(7)


def test_correlation_is_null(stuck):
    matrix = {(r["feature_a"], r["feature_b"]): r["r"] for r in correlation.correlation_matrix(stuck, ["stuck", "live"]).collect()}
    assert matrix.pop(("live", "live")) == pytest.approx(1.0)
    assert set(matrix.values()) == {None}
    pairs = correlation.pair_correlation(stuck, [("stuck", "live"), ("live", "live")]).collect()
    assert [r["r"] is None for r in pairs] == [True, False]


def test_scale_is_zero(stuck):
    deviations = features.stddevs(stuck, ["stuck", "live"]).first().asDict()
    assert deviations["stuck"] == 0.0 < deviations["live"]
    scaled = stuck.select(features.scaled_array(["stuck"], deviations).alias("x")).distinct().collect()
    assert [r["x"] for r in scaled] == [[0.0]]


def test_drift_is_null(stuck):
    rows = breakdowns.sensor_drift(stuck, ["unit"], "at", ["stuck", "live"]).collect()
    assert {r["z_score"] for r in rows if r["feature"] == "stuck"} == {None}
    assert None not in {r["z_score"] for r in rows if r["feature"] == "live"}


def test_no_classes_give_null_labels(spark):
    assert spark.range(1).selectExpr("'x' as status").select(features.label_expr({})).first()[0] is None
