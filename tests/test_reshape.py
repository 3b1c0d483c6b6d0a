"""Filtering on several conditions, and long rows back to wide ones."""

from __future__ import annotations

from reactorlens.operators import reshape

ROWS = [(1, "Normal", 1.0, 2.0), (2, "Normal", 0.0, None), (3, None, 1.0, 4.0), (4, "Abnormal", 1.0, 5.0)]
SCHEMA = "id long, status string, prediction double, pressure double"


def test_all_conditions_must_hold(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    kept = lambda conditions: sorted(r["id"] for r in reshape.filter_class(df, conditions).collect())
    assert kept({"status": "Normal"}) == [1, 2]
    assert kept({"status": "Normal", "prediction": 1.0}) == [1]
    assert kept({}) == [1, 2, 3, 4]


def test_to_wide_undoes_to_long(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).select("id", "prediction", "pressure")
    columns = ["prediction", "pressure"]
    back = reshape.to_wide(reshape.to_long(df, ["id"], columns), ["id"], columns)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_to_wide_moves_rows_once(spark, capsys):
    """Cells are put together before the shuffle, in one aggregation."""
    df = spark.createDataFrame(ROWS, SCHEMA).select("id", "prediction", "pressure")
    columns = ["prediction", "pressure"]
    reshape.to_wide(reshape.to_long(df, ["id"], columns), ["id"], columns).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
