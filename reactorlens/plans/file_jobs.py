"""Jobs over the raw CSV deliveries: ingest with quarantine, load summaries, and the
profile, correlation and model steps run on the parsed drops."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reactorlens.functions import all_present, is_missing
from reactorlens.operators import correlation, features, models, profile, separation
from reactorlens.operators.joins import keyed_join
from reactorlens.plans.model_jobs import Prepared, class_labels, compare, fit_models
from reactorlens.plans.output import write_table
from reactorlens.schema import MEASUREMENTS
from reactorlens.session import new_output_dir
from reactorlens.sources import csv_drops
from reactorlens.sources.tables import reading_files, sensor_readings, stored_table


def stored_rows(classified: DataFrame) -> DataFrame:
    """Valid and invalid lines in one layout, tagged by ``outcome``; header and blank
    lines are skipped without being quarantined."""
    kept = classified.where(F.col("kind").isin("valid", "invalid"))
    return kept.select(
        "file_name",
        "line_no",
        "status",
        *MEASUREMENTS,
        F.when(F.col("kind") == "invalid", F.col("line")).alias("line"),
        "reason",
        F.when(F.col("kind") == "valid", "valid").otherwise("quarantined").alias("outcome"),
    )


def ingest(spark: SparkSession, lines: DataFrame, store: str) -> tuple[DataFrame, DataFrame]:
    """Parse a batch of delivered lines into the ingest store at ``store``.

    ``<store>/rows`` takes the batch's rows, marked with the load they came in and
    partitioned by ``outcome``: ``valid`` holds the typed readings, ``quarantined`` the
    invalid lines with their reason. ``<store>/loads`` then lists the batch's files with the
    load they came in, and a file's last load counts. So ingesting a file again replaces its
    rows without touching any others, and a load that failed midway is never read. One batch
    is ingested at a time. Returns (readings, quarantine).
    """
    load = F.lit(uuid.uuid4().hex).alias("load")
    stored_rows(csv_drops.classify(lines)).select("*", load).write.mode("append").partitionBy("outcome").parquet(f"{store}/rows")
    last = _loads(spark, store).agg(F.max("nth")).first()[0] or 0
    lines.select("file_name", load, F.lit(last + 1).cast("long").alias("nth")).distinct().write.mode("append").parquet(f"{store}/loads")
    return read_store(spark, store)


def _loads(spark: SparkSession, store: str) -> DataFrame:
    return stored_table(spark, f"{store}/loads", "file_name string, load string, nth long")


def read_store(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame]:
    """(readings, quarantine) of every file's last load."""
    files = _loads(spark, store).groupBy("file_name").agg(F.max_by("load", "nth").alias("load"))
    return by_outcome(keyed_join(read_rows(spark, f"{store}/rows"), files, ["file_name", "load"]))


def read_rows(spark: SparkSession, path: str) -> DataFrame:
    """Stored rows, all loads together."""
    cells = ", ".join(f"{c} double" for c in MEASUREMENTS)
    return spark.read.schema(
        f"file_name string, line_no long, status string, {cells}, line string, reason string, load string, outcome string"
    ).parquet(path)


def by_outcome(stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed readings, and quarantined lines with their reason."""
    readings = stored.where(F.col("outcome") == "valid").select("file_name", "line_no", "status", *MEASUREMENTS)
    quarantine = stored.where(F.col("outcome") == "quarantined").select("file_name", "line_no", "line", "reason")
    return readings, quarantine


def load_csv_folder(
    spark: SparkSession, folder: str, store: str | None = None, name_folders: str | None = None
) -> DataFrame:
    """Load a folder of delivered CSV files into the ingest store and return its readings.

    Files are known by their path, or, where each lies in a folder ``<name_folders>=<name>``,
    by that name.
    """
    store = store or new_output_dir(spark, "csv_folder_ingest")
    readings, _ = ingest(spark, csv_drops.csv_lines(spark, folder, name_folders), store)
    return readings.drop("line_no")


def parsed_drops(spark: SparkSession, root: str) -> DataFrame:
    """Valid typed rows of every delivered line, parsed on the fly (no store)."""
    return csv_drops.valid_readings(csv_drops.classify(reading_files(spark, root)))


def ingest_reading_files(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Parse all delivered CSV lines into typed readings, quarantining invalid lines;
    both are written to the ingest store, and the readings are returned."""
    store = store or new_output_dir(spark, "reading_files_ingest")
    readings, _ = ingest(spark, reading_files(spark, root), store)
    return readings


def quarantine_reading_lines(spark: SparkSession, root: str) -> DataFrame:
    """Delivered lines that fail validation, with the first rule each breaks."""
    return csv_drops.quarantined_lines(csv_drops.classify(reading_files(spark, root)))


def file_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: header check and line counts by kind."""
    out = csv_drops.load_summary(csv_drops.classify(reading_files(spark, root)))
    return out.select("file_name", "header_ok", "lines", "header_lines", "blank_lines", "valid_rows", "quarantined")


def csv_missing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, and missing cells per column, of the parsed drops."""
    df = parsed_drops(spark, root)
    return df.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("status").isNull()).alias("status"),
        *[F.count_if(is_missing(c)).alias(c) for c in MEASUREMENTS],
    )


def file_class_profile(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Eight statistics of every measurement per class over the parsed drops; written."""
    report = profile.group_profile(parsed_drops(spark, root), ["status"], MEASUREMENTS, exact=False)
    return write_table(spark, report, "file_class_profile", output)


def file_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of every measurement pair over the complete parsed rows."""
    return correlation.correlation_matrix(parsed_drops(spark, root), MEASUREMENTS)


def _file_split() -> F.Column:
    key = F.concat(F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"))
    return features.split_column(key)


def prepare_drops(spark: SparkSession, root: str, name: str) -> Prepared:
    """Complete parsed rows with their split, written once as a table, plus labels."""
    complete = parsed_drops(spark, root).where(all_present(MEASUREMENTS))
    table = write_table(spark, complete.withColumn("split", _file_split()), name)
    labels = class_labels(table)
    return Prepared(table.withColumn("label", features.label_expr(labels)), labels, key=("file_name", "line_no"))


def file_classifier_comparison(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The three classifiers on one shared split of the parsed drops, with metrics."""
    p = prepare_drops(spark, root, "file_training_rows")
    return compare(spark, p, "file_classifier_comparison", output)


def score_bulk_readings(spark: SparkSession, root: str, output: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Fit a tree on the labelled CSV drops and score every current bulk reading.

    Scored rows are the latest copy of each reading with all twelve measurements
    present, whatever its label; the scored table is written, and the model is saved in ``model_dir``.
    """
    p = prepare_drops(spark, root, "bulk_training_rows")
    folder = model_dir or new_output_dir(spark, "bulk_scoring_model")
    model = fit_models(spark, p, p.table, folder, ["decision_tree"])["decision_tree"]
    current = features.latest_copies(sensor_readings(spark, root), "reading_id", "ingested_at")
    scored = models.score(model, current.where(all_present(MEASUREMENTS)))
    out = scored.select("reading_id", "unit_id", "status", "predicted_status")
    return write_table(spark, out, "score_bulk_readings", output)


def training_data_shift(spark: SparkSession, root: str) -> DataFrame:
    """Per measurement, how far the current bulk readings lie from the delivered files that
    models are trained on: the Kolmogorov-Smirnov statistic over complete rows. NULL when
    either side has none."""
    complete = all_present(MEASUREMENTS)
    training = parsed_drops(spark, root).where(complete)
    bulk = features.latest_copies(
        sensor_readings(spark, root).select("reading_id", "ingested_at", *MEASUREMENTS), "reading_id", "ingested_at"
    ).where(complete)
    sizes = training.agg(F.count("*").alias("training_rows")).crossJoin(bulk.agg(F.count("*").alias("bulk_rows")))
    names = sizes.select(F.explode(F.array(*map(F.lit, MEASUREMENTS))).alias("feature"), "training_rows", "bulk_rows")
    return names.join(separation.distribution_distance(training, bulk, MEASUREMENTS), "feature", "left")
