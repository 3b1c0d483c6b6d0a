"""Continuous versions of the ingest, quality, current-readings and windowed jobs.

Every job reads a streaming DataFrame (any Structured Streaming source: a landing
folder of delivery files, a message queue) and keeps its progress and state in a
checkpoint folder, so it can be stopped and restarted at any point without losing or
repeating rows. Outputs are exactly-once: the file sink commits each micro-batch
through its own log, and the table-updating sinks append each batch in a way that makes a
replayed batch leave the same result.

Late data: a reading is late when it has no reading time or lands more than six
hours after it was read. Late rows are dropped by an explicit row filter, so what is
kept never depends on batch boundaries. Deliveries arrive in ingested_at order and a
kept row is at most six hours old when it lands, so a watermark of six hours plus a
margin on read_at never drops a kept row; it only tells Spark when a window can no
longer change, so the window is emitted once and its state freed.

A reading whose clock runs further ahead than that margin would close windows that still
miss rows. It is therefore left out of the watermarked stream, and the windows such readings
fall in are aggregated in batch, like those still open.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reactorlens.functions import all_present, count_missing, present, ratio, utc_date
from reactorlens.operators import models, quality
from reactorlens.plans.current_readings import merge_latest, read_latest
from reactorlens.plans.file_jobs import by_outcome, read_rows, stored_rows
from reactorlens.schema import ABNORMAL, LATE_AFTER_SECONDS, MEASUREMENTS, NORMAL
from reactorlens.sources import csv_drops
from reactorlens.sources.tables import stored_table

# Extra watermark delay beyond the lateness limit, against small clock differences
# between the sensors and the delivery system.
WATERMARK_MARGIN_SECONDS = 2 * 3600


@dataclass
class StreamRun:
    """Where a streaming job keeps its checkpoint and writes its output."""

    checkpoint: str
    output: str
    available_now: bool = True

    def trigger(self, writer):
        return writer.trigger(availableNow=True) if self.available_now else writer.trigger(processingTime="30 seconds")


def delivery_stream(spark: SparkSession, landing: str, schema: T.StructType, batch_bytes: int = 64 << 30) -> DataFrame:
    """Deliveries landing as Parquet files in ``landing``, oldest file first. A batch takes
    files of about ``batch_bytes`` together, so it keeps a whole cluster busy."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .option("latestFirst", "false")
        .parquet(landing)
    )


def kept_rows(stream: DataFrame) -> DataFrame:
    """Rows that are not late: a reading time, and delivered within six hours of it."""
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("read_at")
    return stream.where(F.col("read_at").isNotNull() & (delay_us <= LATE_AFTER_SECONDS * 1_000_000))


def _runs_ahead() -> Column:
    """True for readings dated later than their own delivery, by more than clocks may differ."""
    return F.unix_micros("read_at") - F.unix_micros("ingested_at") > WATERMARK_MARGIN_SECONDS * 1_000_000


def _watermarked(stream: DataFrame) -> DataFrame:
    return kept_rows(stream).where(~_runs_ahead()).withWatermark("read_at", f"{LATE_AFTER_SECONDS + WATERMARK_MARGIN_SECONDS} seconds")


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---- windowed means and counts ------------------------------------------------------

def _hourly(df: DataFrame) -> DataFrame:
    return df.groupBy("unit_id", F.window("read_at", "1 hour").alias("w")).agg(
        F.count("*").alias("rows"), *[F.avg(present(c)).alias(c) for c in MEASUREMENTS]
    ).select("unit_id", F.col("w.start").alias("window_start"), "rows", *MEASUREMENTS)


def _daily(df: DataFrame) -> DataFrame:
    status = F.col("status")
    return df.groupBy("unit_id", F.window("read_at", "1 day").alias("w")).agg(
        F.count_if(status == NORMAL).alias("normal_rows"),
        F.count_if(status == ABNORMAL).alias("abnormal_rows"),
        F.count_if(status.isNull() | ~status.isin(NORMAL, ABNORMAL)).alias("other_rows"),
    ).select("unit_id", F.col("w.start").alias("window_start"), "normal_rows", "abnormal_rows", "other_rows")


def _finished_windows(stream: DataFrame, aggregate, run: StreamRun) -> None:
    """Append each window to ``run.output`` once the watermark has passed its end."""
    out = aggregate(_watermarked(stream))
    writer = out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", run.checkpoint)
    _await(run.trigger(writer).start(run.output))


def _with_open_windows(spark: SparkSession, finished: DataFrame, source: DataFrame, aggregate) -> DataFrame:
    """Finished windows plus the windows the watermark has not closed yet.

    Windows close in time order, so every window starting after the newest finished
    one is still open; those are aggregated in batch from the rows read so far. So are
    finished windows that readings with a clock running ahead belong to.
    """
    # As a number: a Python time would be ambiguous in the hour that autumn repeats.
    micros = finished.agg(F.unix_micros(F.max("window_start"))).first()[0]
    tail = kept_rows(source)
    if micros is not None:
        last = F.timestamp_micros(F.lit(micros))
        tail = tail.where(F.col("read_at") >= last + F.expr("INTERVAL 1 HOUR"))
    open_windows = aggregate(tail)
    if micros is not None:
        open_windows = open_windows.where(F.col("window_start") > last)
        ahead = aggregate(kept_rows(source).where(_runs_ahead())).where(F.col("window_start") <= last).select("window_start")
        if not ahead.isEmpty():
            again = aggregate(kept_rows(source)).join(ahead, "window_start", "left_semi")
            finished = finished.join(ahead, "window_start", "left_anti").unionByName(again)
    return finished.unionByName(open_windows)


def unit_hourly_means(spark: SparkSession, stream: DataFrame, run: StreamRun, source: DataFrame) -> DataFrame:
    """Hourly mean readings per unit by reading time, late rows dropped.

    Finished hours are appended to ``run.output`` exactly once. The returned frame is
    the final state after every delivered row: the finished hours plus the hours
    still open, aggregated from ``source`` (the same deliveries read as a batch).
    """
    _finished_windows(stream, _hourly, run)
    finished = _read_sink(spark, run.output, _hourly_schema())
    return _with_open_windows(spark, finished, source, _hourly)


def class_counts_daily(spark: SparkSession, stream: DataFrame, run: StreamRun, source: DataFrame) -> DataFrame:
    """Normal, Abnormal and other readings per unit and UTC reading day, late rows dropped;
    finished days are appended once, open days are added from ``source``."""
    _finished_windows(stream, _daily, run)
    finished = _read_sink(spark, run.output, _daily_schema())
    out = _with_open_windows(spark, finished, source, _daily)
    return out.select("unit_id", utc_date("window_start").alias("day"), "normal_rows", "abnormal_rows", "other_rows")


# An hour is flagged when more than this share of its labelled readings is Abnormal.
ABNORMAL_ALERT_SHARE = 0.5


def _hourly_abnormal(df: DataFrame) -> DataFrame:
    status = F.col("status")
    return df.groupBy("unit_id", F.window("read_at", "1 hour").alias("w")).agg(
        F.count_if(status.isin(NORMAL, ABNORMAL)).alias("labelled"),
        F.count_if(status == ABNORMAL).alias("abnormal"),
    ).select("unit_id", F.col("w.start").alias("window_start"), "labelled", "abnormal")


def abnormal_share_alerts(
    spark: SparkSession,
    stream: DataFrame,
    run: StreamRun,
    source: DataFrame,
    alert_share: float = ABNORMAL_ALERT_SHARE,
) -> DataFrame:
    """Per unit and hour of reading time: labelled and Abnormal readings, the Abnormal
    share, and ``alert`` when that share exceeds ``alert_share``; late rows dropped.

    Each hour is appended to ``run.output`` once the watermark closes it, so an alert
    is raised once per unit and hour; the returned frame adds the hours still open,
    aggregated from ``source``. An hour with no labelled reading has a NULL share and
    no alert.
    """
    _finished_windows(stream, _hourly_abnormal, run)
    schema = T.StructType(
        [T.StructField("unit_id", T.LongType()), T.StructField("window_start", T.TimestampType())]
        + [T.StructField(c, T.LongType()) for c in ("labelled", "abnormal")]
    )
    finished = _read_sink(spark, run.output, schema)
    out = _with_open_windows(spark, finished, source, _hourly_abnormal)
    share = ratio(F.col("abnormal"), F.col("labelled"))
    return out.withColumns(
        {"abnormal_share": share, "alert": F.coalesce(share > F.lit(alert_share), F.lit(False))}
    ).select("unit_id", "window_start", "labelled", "abnormal", "abnormal_share", "alert")


def _hourly_schema() -> T.StructType:
    return T.StructType(
        [T.StructField("unit_id", T.LongType()), T.StructField("window_start", T.TimestampType()),
         T.StructField("rows", T.LongType())]
        + [T.StructField(c, T.DoubleType()) for c in MEASUREMENTS]
    )


def _daily_schema() -> T.StructType:
    return T.StructType(
        [T.StructField("unit_id", T.LongType()), T.StructField("window_start", T.TimestampType())]
        + [T.StructField(c, T.LongType()) for c in ("normal_rows", "abnormal_rows", "other_rows")]
    )


def _read_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Committed rows of a file sink (its log decides which files count)."""
    return spark.read.schema(schema).parquet(path)


# ---- running totals -----------------------------------------------------------------

def missing_totals(spark: SparkSession, stream: DataFrame, run: StreamRun) -> DataFrame:
    """Running data-quality totals per unit; no row is dropped.

    The totals live in the streaming state; after each batch the whole totals table
    (one row per unit) is added to ``run.output``, in a partition of its own. The last one counts.
    """
    missing = count_missing(MEASUREMENTS)
    totals = stream.groupBy("unit_id").agg(
        F.count("*").alias("rows"),
        F.count_if(missing > 0).alias("incomplete_rows"),
        F.sum(missing).cast("bigint").alias("missing_cells"),
        F.count_if(F.col("status").isNull()).alias("unlabelled_rows"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").partitionBy("batch").parquet(run.output)

    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", run.checkpoint).foreachBatch(write)
    _await(run.trigger(writer).start())
    counts = ["unit_id", "rows", "incomplete_rows", "missing_cells", "unlabelled_rows"]
    written = stored_table(spark, run.output, ", ".join(f"{c} long" for c in [*counts, "batch"]))
    last = written.agg(F.max("batch")).first()[0]
    # A batch replayed after a stop may have written its totals twice.
    return written.where(F.col("batch") == F.lit(last)).select(*counts).distinct()


# ---- range checks ---------------------------------------------------------------------

def out_of_range_cells(
    spark: SparkSession,
    stream: DataFrame,
    channels: DataFrame,
    run: StreamRun,
    ids: tuple[str, ...] = ("reading_id", "ingested_at", "unit_id"),
) -> DataFrame:
    """Flag measurement cells outside their channel's plausible range as deliveries land.

    A stream-static join: every micro-batch is unpivoted and joined with the channel
    table (one row per channel, broadcast once its size is checked). Nothing is kept
    in state, so late rows are flagged like any other, and the flagged cells are
    appended through the exactly-once file sink. Returns the cells committed so far.
    """
    flagged = quality.out_of_range(stream, list(ids), channels, MEASUREMENTS)
    writer = flagged.writeStream.format("parquet").outputMode("append").option("checkpointLocation", run.checkpoint)
    _await(run.trigger(writer).start(run.output))
    return _read_sink(spark, run.output, flagged.schema)


# ---- live scoring -------------------------------------------------------------------

def score_samples(spark: SparkSession, stream: DataFrame, model_dir: str, run: StreamRun) -> DataFrame:
    """Score samples as they arrive with the classifiers that ``store_models`` saved in ``model_dir``:
    ``sample_id, unit_id, sampled_at, status``, and what each classifier predicts.

    Samples with a missing measurement are left out. Nothing is kept in state: a sample sent
    again is appended again, with the same predictions, and counts once in the result.
    """
    loaded = {name: models.load(f"{model_dir}/{name}") for name in models.MODEL_NAMES}
    needed = {c for model in loaded.values() for c in models.input_columns(model, stream)}
    scored = stream.where(all_present(sorted(needed)))
    for name, model in loaded.items():
        scored = models.score(model, scored, into=name)
    scored = scored.select("sample_id", "unit_id", "sampled_at", "status", *loaded)
    writer = scored.writeStream.format("parquet").outputMode("append").option("checkpointLocation", run.checkpoint)
    _await(run.trigger(writer).start(run.output))
    return _read_sink(spark, run.output, scored.schema).dropDuplicates(["sample_id"])


# ---- current readings -----------------------------------------------------------------

def latest_readings(spark: SparkSession, stream: DataFrame, run: StreamRun) -> DataFrame:
    """Upsert every micro-batch into the current-readings table at ``run.output``.

    The merge keeps the copy with the greatest ingested_at, so an older copy never replaces a newer one and a
    replayed batch changes nothing.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch.sparkSession, batch, run.output)

    writer = stream.writeStream.option("checkpointLocation", run.checkpoint).foreachBatch(upsert)
    _await(run.trigger(writer).start())
    return read_latest(spark, run.output, stream.schema)


# ---- CSV ingest -------------------------------------------------------------------------

def ingest_lines(spark: SparkSession, lines: DataFrame, run: StreamRun) -> tuple[DataFrame, DataFrame]:
    """Parse delivered CSV lines as they land; valid rows and quarantined lines are
    appended, partitioned by outcome, through the exactly-once file sink.

    Returns (readings, quarantine) as committed so far.
    """
    rows = stored_rows(csv_drops.classify(lines))
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("outcome")
        .option("checkpointLocation", run.checkpoint)
    )
    _await(run.trigger(writer).start(run.output))
    return by_outcome(read_rows(spark, run.output))
