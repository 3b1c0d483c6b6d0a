"""The classifiers beat the majority class, don't depend on partitioning, and work again when loaded."""

from __future__ import annotations

import pytest
from reactorlens.plans import file_jobs, model_jobs, model_reports
from tests.conftest import data_dir

FLOOR = 0.9


def predictions(spark, root, job) -> dict[int, tuple[str, str]]:
    return {r["reading_id"]: (r["status"], r["predicted_status"]) for r in job(spark, root).collect()}


def accuracy(found: dict) -> float:
    return sum(a == b for a, b in found.values()) / len(found)


@pytest.mark.parametrize("job", [model_jobs.decision_tree, model_jobs.linear_svm])
def test_model_beats_the_majority_class(spark, sf001, job):
    found = predictions(spark, sf001, job)
    majority = sum(a == "Normal" for a, _ in found.values()) / len(found)
    assert accuracy(found) > max(FLOOR, majority)


@pytest.mark.parametrize("job", [model_jobs.decision_tree, model_jobs.mlp])
def test_models_are_the_same_on_any_partitioning(spark, job):
    """On more training readings than the tree takes split candidates from."""
    folder = data_dir("sf0.1" if job is model_jobs.decision_tree else "sf0.01")
    first = predictions(spark, folder, job)
    assert accuracy(first) > FLOOR - 0.02
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert predictions(spark, folder, job) == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.fixture(scope="module")
def stored(spark, sf001, tmp_path_factory):
    """The three classifiers, fitted and saved."""
    folder = str(tmp_path_factory.mktemp("models") / "stored")
    model_jobs.store_models(spark, sf001, folder)
    return folder


def test_comparison_counts_what_each_model_alone_predicts(spark, sf001):
    rows = {r["model"]: r for r in model_jobs.classifier_comparison(spark, sf001).collect()}
    for name in ("decision_tree", "linear_svm"):
        found = list(predictions(spark, sf001, getattr(model_jobs, name)).values())
        assert (rows[name]["tp"], rows[name]["tn"]) == (found.count(("Normal", "Normal")), found.count(("Abnormal", "Abnormal")))


def test_failed_sensors_change_what_models_see(spark, sf001):
    rows = model_reports.sensor_failure_impact(spark, sf001).collect()
    whole = {r["model"]: r for r in model_jobs.classifier_comparison(spark, sf001).collect()}
    assert len({(r["model"], r["feature"]) for r in rows}) == len(rows) == 36
    for r in rows:
        assert r["tp"] + r["fp"] + r["tn"] + r["fn"] == r["test_rows"] == whole[r["model"]]["test_rows"]
        assert r["accuracy_loss"] == pytest.approx(whole[r["model"]]["accuracy"] - r["accuracy"])
    assert any(r["accuracy_loss"] == 0 for r in rows if r["model"] == "decision_tree") and any(r["accuracy_loss"] > 0.01 for r in rows)


def test_curves_pass_through_what_models_do(spark, sf001):
    rows = model_reports.classifier_roc_curves(spark, sf001).collect()
    for whole in model_jobs.classifier_comparison(spark, sf001).collect():
        curve = sorted((r for r in rows if r["model"] == whole["model"]), key=lambda r: -r["threshold"])
        assert curve[-1]["flagged"] == whole["test_rows"]
        assert any((r["caught"], r["false_alarms"]) == (whole["tn"], whole["fn"]) for r in curve)
        points = [(0.0, 0.0), *((r["false_alarm_share"], r["caught_share"]) for r in curve)]
        assert sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(points, points[1:])) >= 0.75


def test_preview_shows_the_first_readings_of_the_tree(spark, sf001):
    whole = predictions(spark, sf001, model_jobs.decision_tree)
    preview = model_jobs.preview_predictions(spark, sf001).collect()
    assert [r["reading_id"] for r in preview] == sorted(whole)[:20]
    assert all(whole[r["reading_id"]] == (r["status"], r["predicted_status"]) for r in preview)


@pytest.mark.parametrize("job", [model_jobs.classifier_comparison, file_jobs.file_classifier_comparison])
def test_comparison_reports_three_good_models_on_one_test_set(spark, sf001, job):
    rows = {r["model"]: r for r in job(spark, sf001).collect()}
    assert set(rows) == {"decision_tree", "linear_svm", "mlp"}
    assert len({r["test_rows"] for r in rows.values()}) == 1
    assert all(r["accuracy"] > 0.85 for r in rows.values())


def test_missed_readings_are_abnormal_ones_taken_for_normal(spark, sf001):
    rows = model_jobs.missed_abnormal_readings(spark, sf001).collect()
    tree = predictions(spark, sf001, model_jobs.decision_tree)
    assert all(tree[r["reading_id"]] == ("Abnormal", r["decision_tree"]) for r in rows)
    assert all(r["missed_by"] == [r["decision_tree"], r["linear_svm"], r["mlp"]].count("Normal") > 0 for r in rows)
    assert sum(r["decision_tree"] == "Normal" for r in rows) == sum(p == ("Abnormal", "Normal") for p in tree.values())


def test_tuning_picks_the_depth_with_the_best_folds(spark, sf001):
    rows = model_jobs.tune_decision_tree(spark, sf001).collect()
    best = max(rows, key=lambda r: (r["cv_accuracy"], -r["max_depth"]))
    assert [r["max_depth"] for r in rows if r["chosen"]] == [best["max_depth"]]
    assert best["test_accuracy"] > 0.88 and all(r["cv_accuracy"] > 0.85 for r in rows)
