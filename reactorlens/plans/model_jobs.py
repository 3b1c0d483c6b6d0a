"""Feature-preparation, training and model-comparison jobs over the delivered readings.

The labelled set (latest copy of each reading, labelled and complete) costs a shuffle
of the whole readings table, so it is computed once per job, written as a table in
the shared work folder with its split and label, and every later step reads that
table. The write also cuts the lineage, so a lost executor never re-runs the
de-duplication.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reactorlens.operators import evaluation, features, models
from reactorlens.plans.output import write_table
from reactorlens.schema import ABNORMAL, MEASUREMENTS, NORMAL
from reactorlens.session import new_output_dir
from reactorlens.sources.tables import sensor_readings


@dataclass
class Prepared:
    """The labelled set as a written table, its class-to-label mapping, and the columns
    that tell its rows apart."""

    table: DataFrame
    labels: dict[str, float]
    key: Sequence[str] = ("reading_id",)

    @property
    def train(self) -> DataFrame:
        return self.table.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.table.where(F.col("split") == "test")


def class_labels(df: DataFrame, class_col: str = "status") -> dict[str, float]:
    """Class-to-label mapping (most frequent class 0.0); one row per class is collected."""
    return {r[class_col]: r["label"] for r in features.label_order(df, class_col).collect()}


def prepare(spark: SparkSession, readings: DataFrame) -> Prepared:
    """Write the labelled set with its split, and derive the label mapping from it."""
    labelled = features.labelled_set(readings, MEASUREMENTS)
    table = write_table(
        spark,
        labelled.select("reading_id", "unit_id", "read_at", "status", *MEASUREMENTS, features.split_column().alias("split")),
        "labelled_readings",
    )
    labels = class_labels(table)
    return Prepared(table.withColumn("label", features.label_expr(labels)), labels)


def _prepared(spark: SparkSession, root: str) -> Prepared:
    return prepare(spark, sensor_readings(spark, root))


# ---- feature preparation ------------------------------------------------------------

def encode_label(spark: SparkSession, root: str) -> DataFrame:
    """Numeric label of every stored class, most frequent first (repeats counted)."""
    return features.label_order(sensor_readings(spark, root)).select("status", "n", "label")


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Each labelled reading's twelve measurements as one vector beside its label."""
    p = _prepared(spark, root)
    return p.table.select("reading_id", features.feature_array(MEASUREMENTS).alias("features"), "label")


def feature_stddevs(spark: SparkSession, root: str) -> DataFrame:
    """Sample standard deviation of each measurement over the labelled set."""
    sd = features.stddevs(features.labelled_set(sensor_readings(spark, root), MEASUREMENTS), MEASUREMENTS)
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col("n"), F.col(c).alias("stddev")) for c in MEASUREMENTS])
    return sd.select(F.inline(rows))


def scale_features(spark: SparkSession, root: str) -> DataFrame:
    """Each labelled reading's measurements divided by their standard deviation over the
    whole labelled set (no centring; 0.0 where it is 0)."""
    p = _prepared(spark, root)
    sd = features.stddevs(p.table, MEASUREMENTS).first().asDict()
    return p.table.select(
        "reading_id", features.scaled_array(MEASUREMENTS, sd).alias("scaled_features"), "label"
    )


def split_train_test(spark: SparkSession, root: str) -> DataFrame:
    """Train or test for every labelled reading, by the md5 bucket of its key."""
    labelled = features.labelled_set(sensor_readings(spark, root), MEASUREMENTS)
    return labelled.select("reading_id", features.split_column().alias("split"))


def split_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Labelled readings on each side of the split, zeros included."""
    labelled = features.labelled_set(sensor_readings(spark, root), MEASUREMENTS)
    counts = labelled.agg(
        F.count_if(features.train_flag()).alias("train"), F.count_if(~features.train_flag()).alias("test")
    )
    rows = F.array(*[F.struct(F.lit(s).alias("split"), F.col(s).alias("rows")) for s in ("train", "test")])
    return counts.select(F.inline(rows))


# ---- models -------------------------------------------------------------------------

def fit_models(
    spark: SparkSession, p: Prepared, rows: DataFrame, folder: str, names: Sequence[str] = models.MODEL_NAMES
) -> dict[str, PipelineModel]:
    """The named classifiers fitted on ``rows`` of the labelled set, each saved as ``folder/name``.

    What MLlib fits depends on how rows are grouped, so they are dealt by key; the same rows then
    give the same models in every job. They are dealt once and kept until all models are fitted,
    as the scaling and each fit read them several times.
    """
    dealt = models.dealt_by_key(rows.select(*p.key, "label", *MEASUREMENTS), p.key).persist()
    prepared = models.preparation(MEASUREMENTS, scaled="mlp" in names).fit(dealt)
    vectors = prepared.transform(dealt)
    classes, found = sorted(p.labels, key=p.labels.get), {}
    for name in names:
        fitted = models.classifier(name, len(MEASUREMENTS)).fit(vectors)
        found[name] = models.joined(name, prepared, fitted, classes)
        found[name].write().save(f"{folder}/{name}")
    dealt.unpersist()
    return found


def store_models(spark: SparkSession, root: str, folder: str) -> Prepared:
    """Fit the three classifiers on the training readings and save them in ``folder``, for
    ``models.load``; returns the labelled set."""
    p = _prepared(spark, root)
    fit_models(spark, p, p.train, folder)
    return p


def _fit_and_predict(spark: SparkSession, root: str, name: str, output: str | None) -> DataFrame:
    p = _prepared(spark, root)
    fitted = fit_models(spark, p, p.train, output or new_output_dir(spark, f"{name}_model"), [name])
    return models.score(fitted[name], p.test).select("reading_id", "status", "predicted_status")


def decision_tree(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Decision tree fitted on the training readings; predicted class of each test reading.
    The model is saved under ``output``."""
    return _fit_and_predict(spark, root, "decision_tree", output)


def linear_svm(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Linear SVM fitted on the training readings; predicted class of each test reading."""
    return _fit_and_predict(spark, root, "linear_svm", output)


def mlp(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Neural network fitted on scaled training readings; predicted class of each test reading."""
    return _fit_and_predict(spark, root, "mlp", output)


def preview_predictions(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The decision tree's predictions for the ``n`` test readings with the smallest key.

    Only these are scored. They are found as a per-task top-n followed by a merge of n rows
    per task, not by a full sort.
    """
    p = _prepared(spark, root)
    fitted = fit_models(spark, p, p.train, new_output_dir(spark, "preview_model"), ["decision_tree"])
    first = models.score(fitted["decision_tree"], p.test.orderBy("reading_id").limit(n))
    return first.select("reading_id", "status", "predicted_status").orderBy("reading_id")


METRIC_COLUMNS = (
    "test_rows", "tp", "fp", "tn", "fn", "accuracy", "error_rate", "ppv", "npv", "sensitivity", "specificity"
)


def metrics_by_model(scored: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Confusion counts and rates per group (the model, by default) from a union of
    scored test rows; one aggregation."""
    by = list(by)
    counts = evaluation.confusion_matrix(scored, "status", "predicted_status", NORMAL, by=by)
    out = evaluation.with_rates(counts.withColumn("test_rows", F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")))
    return out.select(*by, *METRIC_COLUMNS)


def score_test_rows(spark: SparkSession, p: Prepared, model_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    """Fit the three models on the training rows, save each under ``model_dir``, and
    return the test rows scored by every model: (model, keep..., status, predicted_status)."""
    scored = None
    for name, model in fit_models(spark, p, p.train, model_dir).items():
        one = models.score(model, p.test).select(F.lit(name).alias("model"), *keep, "status", "predicted_status")
        scored = one if scored is None else scored.unionByName(one)
    return scored


def compare(
    spark: SparkSession, p: Prepared, name: str, output: str | None = None, by: Sequence[str] = ("model",)
) -> DataFrame:
    """Fit the three models on one shared split, keep the fitted models, and write the
    metrics table (one row per group of ``by``, positive class Normal)."""
    model_dir = new_output_dir(spark, f"{name}_models")
    scored = score_test_rows(spark, p, model_dir, keep=[c for c in by if c != "model"])
    metrics = metrics_by_model(scored, by)
    return write_table(spark, metrics, name, output)


def classifier_comparison(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Decision tree, linear SVM and neural network on one shared split, with confusion
    counts, rates and accuracy for each."""
    return compare(spark, _prepared(spark, root), "classifier_comparison", output)


def unit_classifier_comparison(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The three-classifier comparison reported per reactor unit: the models are fitted
    once on the shared split and their test predictions counted per (model, unit), to
    show where a model fails on one unit's sensors while looking fine overall."""
    return compare(spark, _prepared(spark, root), "unit_classifier_comparison", output, by=("model", "unit_id"))


def missed_abnormal_readings(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Abnormal test readings that at least one of the three classifiers takes for normal,
    with each one's prediction; written."""
    p = _prepared(spark, root)
    own = ["reading_id", "unit_id", "read_at"]
    scored = score_test_rows(spark, p, new_output_dir(spark, "missed_abnormal_models"), keep=own)
    predicted = scored.where(F.col("status") == ABNORMAL)
    by_model = [F.max(F.when(F.col("model") == m, F.col("predicted_status"))).alias(m) for m in models.MODEL_NAMES]
    missed = F.count_if(F.col("predicted_status") == NORMAL).cast("int").alias("missed_by")
    return write_table(spark, predicted.groupBy(*own).agg(*by_model, missed).where("missed_by > 0"), "missed_abnormal", output)


DEPTHS = (2, 3, 5, 8)
FOLDS = 5


def tune_decision_tree(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Depth limits of the decision tree compared by cross-validation on the training
    readings. The best one (ties to the smaller) is fitted on all of them, saved under
    ``output`` and tried on the test readings."""
    p = _prepared(spark, root)
    prepared = models.preparation(MEASUREMENTS, scaled=False).fit(p.train)
    fold = F.conv(F.substring(F.md5(F.concat(F.lit("fold:"), F.col("reading_id").cast("string")).cast("binary")), 1, 8), 16, 10)
    vectors = prepared.transform(p.table).select(*p.key, "split", "label", "features", (fold.cast("long") % FOLDS).alias("fold"))
    vectors = write_table(spark, vectors, "tuning_vectors")
    train, test = (vectors.where(F.col("split") == side) for side in ("train", "test"))

    def share_right(fitted, rows: DataFrame) -> float | None:
        return fitted.transform(rows).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]

    shares = {depth: [] for depth in DEPTHS}
    for k in range(FOLDS):
        # Kept for all depths: every fit reads its rows several times.
        others = models.dealt_by_key(train.where(F.col("fold") != k), p.key).persist()
        for depth in DEPTHS:
            shares[depth].append(share_right(models.decision_tree(max_depth=depth).fit(others), train.where(F.col("fold") == k)))
        others.unpersist()
    found = {}
    for depth in DEPTHS:
        known = [s for s in shares[depth] if s is not None]  # a few rows may leave a fold empty
        found[depth] = sum(known) / max(1, len(known))
    best = max(DEPTHS, key=lambda d: (found[d], -d))
    dealt = models.dealt_by_key(train, p.key).persist()
    fitted = models.decision_tree(max_depth=best).fit(dealt)
    dealt.unpersist()
    models.joined("decision_tree", prepared, fitted, sorted(p.labels, key=p.labels.get)).write().save(output or new_output_dir(spark, "tuned_decision_tree"))
    accuracy, rows = share_right(fitted, test), train.count()
    report = [(d, rows, found[d], d == best, accuracy if d == best else None) for d in DEPTHS]
    return spark.createDataFrame(report, "max_depth int, train_rows long, cv_accuracy double, chosen boolean, test_accuracy double")
