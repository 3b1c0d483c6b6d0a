"""Long-run figures merged from daily parts against numpy over the raw values."""

from __future__ import annotations

import datetime
import math
import random

import numpy as np
import pytest

from reactorlens.operators.breakdowns import sensor_drift


def test_merged_moments_match_numpy_on_large_offset(spark):
    rng = random.Random(5)
    base = datetime.datetime(2024, 3, 1, tzinfo=datetime.timezone.utc)
    rows = []
    # Readings sit near 1e9 with a spread of about 1e-3: a sum-of-squares formula
    # would lose every significant digit here.
    for i in range(3000):
        unit = 1 if i % 3 else 2
        t = base + datetime.timedelta(hours=rng.randint(0, 24 * 9))
        rows.append((unit, t, 1e9 + rng.gauss(0, 1e-3)))
    rows += [(3, None, 5.0), (3, None, float("nan")), (3, base, None), (4, base, 7.0)]
    df = spark.createDataFrame(rows, "unit_id long, read_at timestamp, x double")
    got = sensor_drift(df, ["unit_id"], "read_at", ["x"]).collect()
    for unit in (1, 2):
        values = np.array([v for u, _, v in rows if u == unit])
        sub = [r for r in got if r["unit_id"] == unit]
        assert sum(r["cells"] for r in sub) == len(values)
        # The spread is 1e-12 of the offset, so a double keeps about four significant
        # digits of it; the naive one-pass formula keeps none.
        naive = (np.sum(values * values) - len(values) * values.mean() ** 2) / (len(values) - 1)
        assert not naive == pytest.approx(values.var(ddof=1), rel=0.5)
        for r in sub:
            assert r["unit_mean"] == pytest.approx(values.mean(), rel=1e-15)
            assert r["unit_stddev"] == pytest.approx(values.std(ddof=1), rel=1e-4)
    only_null_day = [r for r in got if r["unit_id"] == 3]
    assert len(only_null_day) == 1 and only_null_day[0]["day"] is None and only_null_day[0]["cells"] == 1
    assert only_null_day[0]["unit_stddev"] is None and only_null_day[0]["z_score"] is None
    single = [r for r in got if r["unit_id"] == 4][0]
    assert single["unit_mean"] == 7.0 and single["unit_stddev"] is None
    assert not any(r["z_score"] is not None and math.isnan(r["z_score"]) for r in got)
