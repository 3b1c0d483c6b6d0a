"""Exact rank selection: small golden cases, ranges of values, and sketches that are off."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from reactorlens.operators.box import interpolated_quartiles
from reactorlens.operators.order_stats import ceil_rank, order_statistics


def _values(spark, rows):
    return spark.createDataFrame(rows, "g string, value double")


def _exact(values, p):
    s = sorted(values)
    return s[max(1, math.ceil(p * len(s))) - 1]


def test_ceil_rank_quartiles_of_four(spark):
    df = _values(spark, [("a", float(v)) for v in (4, 1, 3, 2)])
    got = {r["target"]: r["value"] for r in order_statistics(df, ["g"], [ceil_rank("q1", 0.25), ceil_rank("median", 0.5), ceil_rank("q3", 0.75)]).collect()}
    assert got == {"q1": 1.0, "median": 2.0, "q3": 3.0}


def test_interpolated_box_quartiles(spark):
    df = _values(spark, [("a", float(v)) for v in (1, 2, 3, 4, 5, 100)])
    row = interpolated_quartiles(df, ["g"]).collect()[0]
    assert (row["q1"], row["median"], row["q3"]) == (2.25, 3.5, 4.75)


@pytest.mark.parametrize("accuracy", [10_000, 500, 100, 20])
def test_ranks_match_brute_force(spark, accuracy):
    rng = random.Random(7)
    rows = []
    groups = {"hot": 3000, "cold": 300, None: 40}
    for g, n in groups.items():
        for _ in range(n):
            # Repeated values (a stuck sensor), spikes and ordinary readings.
            v = rng.choice([5.0, 5.0, 0.0, rng.gauss(10, 3), rng.gauss(10, 3) * 30, 1e308, -1e308, math.inf, -math.inf])
            rows.append((g, v))
    df = _values(spark, rows)
    targets = [ceil_rank(f"p{p}", p) for p in (0.01, 0.25, 0.5, 0.75, 0.99, 1.0)]
    got = order_statistics(df, ["g"], targets, accuracy=accuracy).collect()
    by_group: dict = {}
    for g, v in rows:
        by_group.setdefault(g, []).append(v)
    assert len(got) == len(groups) * len(targets)
    for r in got:
        p = float(r["target"][1:])
        assert r["value"] == _exact(by_group[r["g"]], p), (r, p)
        assert r["n"] == len(by_group[r["g"]])


def test_order_statistics_ignores_row_order(spark):
    rows = [("a", float(i % 97)) for i in range(2000)]
    df = _values(spark, rows)
    a = order_statistics(df, ["g"], [ceil_rank("m", 0.5)], accuracy=100).collect()[0]["value"]
    b = order_statistics(df.repartition(7).orderBy(F.rand(3)), ["g"], [ceil_rank("m", 0.5)], accuracy=100).collect()[0]["value"]
    assert a == b == _exact([v for _, v in rows], 0.5)


def test_sketches_that_are_off_do_no_harm(spark):
    rows = [(g, float(i * i)) for g in ("a", None) for i in range(500)]
    sketches = spark.createDataFrame([("a", 500, [7.0, 9.0]), (None, 500, [60_000.0, 70_000.0])], "g string, n long, probes array<double>")
    got = order_statistics(_values(spark, rows), ["g"], [ceil_rank("m", 0.5)], sketches=sketches, accuracy=100).collect()
    assert {r["g"]: r["value"] for r in got} == {"a": 249.0**2, None: 249.0**2}
    assert len(got) == 2
