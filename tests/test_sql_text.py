"""Small driver-side tables built from SQL literals: values, types and edge cases survive."""

from __future__ import annotations

import datetime
import math

from pyspark.sql import types as T

from reactorlens.functions.sql_text import local_frame

SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("day", T.DateType()),
    ]
)


def test_local_frame_keeps_values_exactly(spark):
    rows = [
        ("it's", 2**62, 0.1, datetime.date(2024, 2, 29)),
        (None, None, None, None),
        ("back\\slash", -1, -math.inf, datetime.date(1970, 1, 1)),
        ("", 0, 1e-300, None),
    ]
    got = local_frame(spark, SCHEMA, rows).collect()
    assert [tuple(r) for r in got] == rows
    nan = local_frame(spark, SCHEMA, [("a", 1, math.nan, None)]).first()["x"]
    assert math.isnan(nan)


def test_local_frame_empty_and_chunked(spark):
    empty = local_frame(spark, SCHEMA, [])
    assert empty.count() == 0
    assert [f.name for f in empty.schema.fields] == ["key", "n", "x", "day"]
    many = [(str(i), i, i / 7, None) for i in range(600)]
    got = sorted(tuple(r) for r in local_frame(spark, SCHEMA, many).collect())
    assert got == sorted(many)


def test_local_frame_falls_back_for_other_types(spark):
    schema = T.StructType([T.StructField("t", T.TimestampType())])
    ts = datetime.datetime(2024, 1, 1, 12, 0)
    assert local_frame(spark, schema, [(ts,)]).first()["t"] == ts
