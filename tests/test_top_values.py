"""Most frequent values per group: the bucketed two-step ranking against a brute-force count."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from reactorlens.operators.profile import top_values


def _brute(rows, k):
    counts: dict[tuple, Counter] = {}
    for g, a, b in rows:
        for feature, v in (("a", a), ("b", b)):
            if v is None or math.isnan(v):
                continue
            counts.setdefault((g, feature), Counter())[v + 0.0] += 1
    out = {}
    for (g, feature), c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        for i, (v, n) in enumerate(ranked, start=1):
            out[(g, feature, i)] = (v, n)
    return out


@pytest.mark.parametrize("spread", [1, 3, 1024])
def test_top_values_match_brute_force(spark, spread):
    rng = random.Random(11)
    rows = []
    for g, size in (("hot", 2000), ("cold", 60), (None, 15)):
        for _ in range(size):
            a = float(rng.randint(0, 40))
            b = rng.choice([None, float("nan"), -0.0, 0.0, 1.5, 2.5, float(rng.randint(0, 5))])
            rows.append((g, a, b))
    # Ties on count between several values: the smaller value must rank first.
    rows += [("tie", 3.0, 9.0), ("tie", 1.0, 8.0), ("tie", 2.0, 7.0), ("tie", 2.0, 7.0), ("tie", 1.0, 8.0)]
    df = spark.createDataFrame(rows, "g string, a double, b double")
    got = {
        (r["g"], r["feature"], r["rank"]): (r["value"], r["n"])
        for r in top_values(df, ["g"], ["a", "b"], k=3, spread=spread).collect()
    }
    assert got == _brute(rows, 3)


def test_group_of_only_missing_cells_has_no_rows(spark):
    df = spark.createDataFrame([("x", None), ("x", float("nan"))], "g string, a double")
    assert top_values(df, ["g"], ["a"], k=2).collect() == []
