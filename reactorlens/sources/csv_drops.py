"""Parsing and validating the plant's raw CSV deliveries.

A delivery arrives as text lines (file name, line number, line). Parsing uses the
fixed column order of the source's export, never inferred types, and is expressed
with built-in string functions, so it runs inside whole-stage code generation with no
Python per line. Each line gets one of four kinds:

* ``blank``: empty or only white space, after removing one trailing carriage return;
* ``header``: a first field equal to ``Status`` ignoring case, a byte-order mark,
  surrounding white space and surrounding double quotes;
* ``valid``: exactly 13 comma-separated fields, a first field ``normal`` or
  ``abnormal`` (trimmed, unquoted, case ignored), and twelve measurement fields each
  empty (NULL), ``nan`` in any case (NaN) or an ASCII decimal number;
* ``invalid``: anything else, with the first rule it breaks as ``reason``
  (``field_count``, then ``status``, then ``number``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reactorlens.schema import ABNORMAL, MEASUREMENTS, NORMAL, SOURCE_HEADER

FIELD_COUNT = 1 + len(MEASUREMENTS)

# An ASCII decimal number: optional sign, digits with an optional point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _unquote(c: Column) -> Column:
    return F.regexp_replace(c, r'^"(.*)"$', "$1")


def _text(line: str = "line") -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(F.col(line), "\r\\z", "")


def _cell_ok(c: Column) -> Column:
    """A measurement field (already trimmed) is empty, ``nan`` in any case, or a number."""
    return (c == "") | (F.lower(c) == "nan") | c.rlike(NUMBER_PATTERN)


def classify(lines: DataFrame) -> DataFrame:
    """Add ``kind``, ``reason``, ``status`` and the twelve typed measurements to each line.

    ``status`` and the measurements are set only on valid lines; ``reason`` only on
    invalid ones. The work is staged in a few projections (text and fields, then
    trimmed cells, then the checks) so each expression is computed once and the
    generated code stays small.
    """
    staged = lines.withColumn("_text", _text()).withColumn("_fields", F.split(F.col("_text"), ",", -1))
    first = F.col("_fields")[0]
    staged = staged.withColumns(
        {
            "_blank": _strip(F.col("_text")) == "",
            "_head": F.lower(_unquote(_strip(F.regexp_replace(first, "^\ufeff", "")))),
            "_status": F.lower(_unquote(_strip(first))),
            "_count_ok": F.size("_fields") == FIELD_COUNT,
            "_cells": F.transform(F.slice("_fields", 2, len(MEASUREMENTS)), _strip),
        }
    )
    staged = staged.withColumns(
        {
            "_status_ok": F.col("_status").isin("normal", "abnormal"),
            "_numbers_ok": F.forall("_cells", _cell_ok),
        }
    )
    kind = (
        F.when(F.col("_blank"), "blank")
        .when(F.col("_head") == "status", "header")
        .when(F.col("_count_ok") & F.col("_status_ok") & F.col("_numbers_ok"), "valid")
        .otherwise("invalid")
    )
    staged = staged.withColumn("kind", kind)
    valid = F.col("kind") == "valid"
    reason = F.when(~F.col("_count_ok"), "field_count").when(~F.col("_status_ok"), "status").otherwise("number")

    def typed(i: int) -> Column:
        c = F.try_element_at(F.col("_cells"), F.lit(i + 1))
        return F.when(valid & (F.lower(c) == "nan"), F.lit(float("nan"))).when(valid & (c != ""), c.try_cast("double"))

    out = staged.withColumns(
        {
            "reason": F.when(F.col("kind") == "invalid", reason),
            "status": F.when(valid, F.when(F.col("_status") == "normal", F.lit(NORMAL)).otherwise(F.lit(ABNORMAL))),
            **{name: typed(i) for i, name in enumerate(MEASUREMENTS)},
        }
    )
    return out.drop("_text", "_fields", "_blank", "_head", "_status", "_count_ok", "_cells", "_status_ok", "_numbers_ok")


def valid_readings(classified: DataFrame) -> DataFrame:
    """Typed readings of the valid lines: file_name, line_no, status, twelve doubles."""
    return classified.where(F.col("kind") == "valid").select("file_name", "line_no", "status", *MEASUREMENTS)


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Invalid lines as stored (carriage return kept) with the first rule they break."""
    return classified.where(F.col("kind") == "invalid").select("file_name", "line_no", "line", "reason")


def load_summary(classified: DataFrame, header: str = SOURCE_HEADER) -> DataFrame:
    """Per file: whether line 1 is exactly the source header (after one leading
    byte-order mark and one trailing carriage return are removed), and its lines
    counted by kind. One aggregation, partially combined per task."""
    first_line = F.regexp_replace(_text(), "^\ufeff", "")
    is_header_ok = F.when(F.col("line_no") == 1, first_line == F.lit(header))
    return classified.groupBy("file_name").agg(
        F.coalesce(F.max(is_header_ok), F.lit(False)).alias("header_ok"),
        F.count("*").alias("lines"),
        F.count_if(F.col("kind") == "header").alias("header_lines"),
        F.count_if(F.col("kind") == "blank").alias("blank_lines"),
        F.count_if(F.col("kind") == "valid").alias("valid_rows"),
        F.count_if(F.col("kind") == "invalid").alias("quarantined"),
    )


def csv_lines(spark: SparkSession, paths: Sequence[str] | str, name_folders: str | None = None) -> DataFrame:
    """Read raw CSV files as (file_name, line_no, line), for deliveries that arrive as
    files rather than as a lines table. ``file_name`` is the path or, with ``name_folders``,
    the value of the partition folder of that name that holds the file.

    Each file is read whole by one task (``wholetext``) so line numbers are exact;
    delivery drops are small files, and many files spread over many tasks.
    """
    reader = spark.read.option("wholetext", "true")
    if name_folders:
        raw = reader.schema(f"value string, `{name_folders}` string").text(paths).withColumnRenamed(name_folders, "file_name")
    else:
        raw = reader.text(paths).withColumn("file_name", F.input_file_name())
    body = F.regexp_replace(F.col("value"), "\n\\z", "")
    exploded = raw.select("file_name", F.posexplode(F.split(body, "\n")).alias("pos", "line"))
    return exploded.select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")
