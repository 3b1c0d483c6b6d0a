"""Best single-threshold split per column against a brute-force scan of every cut."""

from __future__ import annotations

import math
import random

import pytest

from reactorlens.operators.separation import best_threshold


def _brute(rows, col_index):
    cells = [(r[0], r[col_index]) for r in rows if r[0] in ("N", "A")]
    cells = [(c, v + 0.0) for c, v in cells if v is not None and not math.isnan(v)]
    if not cells:
        return None
    n = len(cells)
    best = None
    for t in sorted({v for _, v in cells}):
        below = sum(1 for c, v in cells if (v < t) == (c == "N"))
        above = n - below
        cand = (max(below, above), -t, below >= above)
        best = cand if best is None or cand > best else best
    return n, -best[1], best[2], best[0]


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_best_threshold_matches_brute_force(spark, partitions):
    rng = random.Random(9)
    rows = []
    for _ in range(400):
        c = rng.choice(["N", "A", "A", None, "other"])
        shift = 2.0 if c == "N" else 0.0
        a = round(rng.gauss(shift, 1.0), 1)
        b = rng.choice([None, float("nan"), -0.0, 0.0, float(rng.randint(0, 3))])
        rows.append((c, a, b))
    rows.append(("N", 1e300, 5.0))
    df = spark.createDataFrame(rows, "status string, a double, b double")
    got = {r["feature"]: r for r in best_threshold(df, ["a", "b"], "status", "N", "A", partitions=partitions).collect()}
    for i, col in ((1, "a"), (2, "b")):
        n, threshold, positive_below, correct = _brute(rows, i)
        r = got[col]
        assert (r["n"], r["threshold"], r["positive_below"], r["correct"]) == (n, threshold, positive_below, correct)
        assert r["accuracy"] == pytest.approx(correct / n)
