"""What to expect of the trained classifiers: when a sensor fails, and at other alarm thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reactorlens.functions import ratio
from reactorlens.functions.sql_text import quote, text, unfold
from reactorlens.operators import models, separation
from reactorlens.plans.model_jobs import metrics_by_model, store_models
from reactorlens.schema import ABNORMAL, MEASUREMENTS
from reactorlens.session import new_output_dir


def sensor_failure_impact(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Per classifier and measurement, how well it does on test readings where that sensor reads
    0, as a tripped one does, and how much accuracy that costs.

    Each reading is scored as it is and once for every sensor, all in one pass.
    """
    folder = model_dir or new_output_dir(spark, "failure_impact_models")
    rows = store_models(spark, root, folder).test
    cells = lambda failed: [(c, "0D" if c == failed else quote(c)) for c in MEASUREMENTS]
    rows = unfold(rows, ["status"], [[("feature", text(c)), *cells(c)] for c in MEASUREMENTS] + [[("feature", "''"), *cells(None)]])
    for name in models.MODEL_NAMES:
        rows = models.score(models.load(f"{folder}/{name}"), rows, into=name)
    predicted = unfold(rows, ["status", "feature"], [[("model", text(m)), ("predicted_status", m)] for m in models.MODEL_NAMES])
    found = metrics_by_model(predicted, by=("model", "feature"))
    counts = ("test_rows", "tp", "fp", "tn", "fn")
    intact = found.where("feature = ''").select(F.col("model").alias("name"), F.col("accuracy").alias("intact"))
    names = spark.range(1).selectExpr(f"explode(array({', '.join(map(text, models.MODEL_NAMES))})) AS model")
    names = names.selectExpr("model", f"explode(array({', '.join(map(text, MEASUREMENTS))})) AS feature")
    found = names.join(found, ["model", "feature"], "left").join(intact, F.col("model") == F.col("name"), "left")
    return found.select(
        "model", "feature", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], "accuracy",
        (F.col("intact") - F.col("accuracy")).alias("accuracy_loss"),
    )


def classifier_roc_curves(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Per classifier and possible alarm threshold, how many abnormal test readings it would catch
    and how many normal ones it would flag. Every distinct score is a threshold."""
    folder = model_dir or new_output_dir(spark, "roc_models")
    rows = store_models(spark, root, folder).test
    for name in models.MODEL_NAMES:
        rows = models.score(models.load(f"{folder}/{name}"), rows, into=name, belief_in=ABNORMAL)
    scores = unfold(rows, ["status"], [[("feature", text(m)), ("value", m)] for m in models.MODEL_NAMES])
    counts = separation.running_counts(scores, F.col("status") == ABNORMAL)
    caught = F.col("pos_total") - F.col("pos_upto") + F.col("pos")
    false_alarms = F.col("neg_total") - F.col("neg_upto") + F.col("neg")
    return counts.select(
        F.col("feature").alias("model"), F.col("value").alias("threshold"), (caught + false_alarms).alias("flagged"),
        caught.alias("caught"), false_alarms.alias("false_alarms"),
        ratio(caught, F.col("pos_total")).alias("caught_share"), ratio(false_alarms, F.col("neg_total")).alias("false_alarm_share"),
    )
