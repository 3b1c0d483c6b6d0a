"""Correlation in blocks equals the aggregates on few columns, and numpy on many."""

from __future__ import annotations

import numpy as np
import pytest

from reactorlens.operators import correlation, wide_correlation
from reactorlens.plans import sample_jobs
from reactorlens.schema import MEASUREMENTS
from reactorlens.sources.tables import sensor_readings, unit_samples


def test_both_ways_agree_on_twelve_columns(spark, sf001):
    readings = sensor_readings(spark, sf001)
    expected = {(r["feature_a"], r["feature_b"]): r["r"] for r in correlation.correlation_matrix(readings, MEASUREMENTS).collect()}
    found = {(r["feature_a"], r["feature_b"]): r["r"] for r in wide_correlation.correlation_matrix(readings, MEASUREMENTS).collect()}
    assert len(found) == 144 and found == pytest.approx(expected, abs=1e-9)


def test_five_hundred_columns(spark):
    """Made-up values far from zero, with gaps and a constant column."""
    draw = np.random.default_rng(3)
    x = 1e5 + draw.normal(size=(300, 500)) + draw.normal(size=(300, 1))
    x[:, 7], x[draw.random(x.shape) < 0.05] = 3.25, np.nan
    rows = spark.createDataFrame([(r.tolist(),) for r in x], "cells array<double>").repartition(5)
    found = wide_correlation.pairwise(rows, 500).collect()
    assert len(found) == 500 * 499 // 2
    for r in found[::97] + [r for r in found if 7 in (r["a"], r["b"])][:20]:
        both = np.isfinite(x[:, r["a"]]) & np.isfinite(x[:, r["b"]])
        assert r["n"] == both.sum()
        if 7 in (r["a"], r["b"]):
            assert r["r"] is None
        else:
            assert r["r"] == pytest.approx(np.corrcoef(x[both, r["a"]], x[both, r["b"]])[0, 1], abs=1e-9)


def test_channels_of_the_fleet(spark, sf001):
    samples = unit_samples(spark, sf001)
    found = sample_jobs.fleet_correlation_matrix(spark, sf001).cache()
    channels = 12 * samples.select("unit_id").distinct().count()
    assert found.count() == channels * (channels - 1) // 2
    last = samples.where("sampled_at is not null").selectExpr("unit_id", "date_trunc('minute', sampled_at) m", "struct(sampled_at, sample_id) o", "nanvl(pressure_sensor_1, null) x")
    last = last.where("x is not null").groupBy("unit_id", "m").agg({"x": "count"}).drop("count(x)")
    one, other = sorted(r["unit_id"] for r in samples.groupBy("unit_id").count().orderBy("count", ascending=False).limit(2).collect())
    shared = last.where(f"unit_id = {one}").join(last.where(f"unit_id = {other}"), "m").count()
    assert shared > 0
    row = found.where(f"unit_a = {one} and unit_b = {other} and feature_a = 'pressure_sensor_1' and feature_b = 'pressure_sensor_1'").collect()
    assert [r["minutes"] for r in row] == [shared]
    assert found.where("(unit_a, feature_a) >= (unit_b, feature_b) or abs(r) > 1").count() == 0
