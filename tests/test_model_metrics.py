"""Per-group confusion counts and rates against a brute-force count."""

from __future__ import annotations

import random

import pytest

from reactorlens.plans.model_jobs import metrics_by_model
from reactorlens.schema import CLASSES


def _brute(rows, positive):
    out: dict[tuple, dict] = {}
    for model, unit, label, prediction in rows:
        c = out.setdefault((model, unit), {"tp": 0, "fp": 0, "tn": 0, "fn": 0})
        if label == positive:
            c["tp" if prediction == positive else "fn"] += 1
        else:
            c["fp" if prediction == positive else "tn"] += 1
    return out


def test_metrics_per_model_and_unit_match_brute_force(spark):
    rng = random.Random(3)
    # Made-up scored test rows: two models, a few units (one of them missing), and their classes.
    rows = [
        (rng.choice(["tree", "svm"]), rng.choice([1, 2, 3, None]), rng.choice(CLASSES), rng.choice(CLASSES))
        for _ in range(500)
    ]
    # A unit where the model is never wrong and never predicts the positive class.
    rows += [("tree", 9, "Abnormal", "Abnormal")] * 4
    df = spark.createDataFrame(rows, "model string, unit_id long, status string, predicted_status string")
    got = {(r["model"], r["unit_id"]): r.asDict() for r in metrics_by_model(df, by=("model", "unit_id")).collect()}
    want = _brute(rows, "Normal")
    assert set(got) == set(want)
    for key, c in want.items():
        g = got[key]
        assert {k: g[k] for k in ("tp", "fp", "tn", "fn")} == c
        total = sum(c.values())
        assert g["test_rows"] == total
        assert g["accuracy"] == pytest.approx((c["tp"] + c["tn"]) / total)
        ppv_den = c["tp"] + c["fp"]
        assert g["ppv"] == (None if ppv_den == 0 else pytest.approx(c["tp"] / ppv_den))
    assert got[("tree", 9)]["sensitivity"] is None
    assert got[("tree", 9)]["specificity"] == 1.0
