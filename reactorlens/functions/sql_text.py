"""SQL expression text for wide, repetitive projections and aggregations.

A report over twelve measurements builds dozens of aggregates and hundreds of
output cells. Composing each as a chain of Column calls costs one round trip to
the JVM per call; writing the same expressions as SQL text hands Spark a whole
list in one call, and the analyzer produces the identical plan.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote(name: str) -> str:
    """A column name as a back-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """A Python string as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def present_sql(name: str) -> str:
    """SQL for ``present``: the cell, or NULL when it is NULL or NaN."""
    c = quote(name)
    return f"CASE WHEN NOT isnan({c}) THEN {c} END"


def exprs(items: Iterable[str]) -> list[Column]:
    """SQL expression texts as Columns, for ``groupBy(...).agg``."""
    return [F.expr(s) for s in items]


def struct_rows(rows: Sequence[Sequence[tuple[str, str]]]) -> str:
    """``inline(array(named_struct(...), ...))``: each row is a list of (field, SQL
    expression) pairs, and every row turns into one output row."""
    structs = [
        "named_struct(" + ", ".join(f"{text(name)}, {sql}" for name, sql in row) + ")"
        for row in rows
    ]
    return "inline(array(" + ", ".join(structs) + "))"


def unfold(df: DataFrame, keep: Sequence[str], rows: Sequence[Sequence[tuple[str, str]]]) -> DataFrame:
    """Keep ``keep`` and turn each input row into ``len(rows)`` output rows, one per
    struct description (see ``struct_rows``). One projection, no shuffle."""
    return df.selectExpr(*[quote(k) for k in keep], struct_rows(rows))


# Rows per literal array in ``local_frame``; larger tables are a union of such arrays.
_CHUNK_ROWS = 256


def literal(value, dtype: T.DataType) -> str:
    """A Python value as a SQL literal of Spark type ``dtype``.

    Numbers travel as text and are cast by Spark, so doubles keep every bit and
    infinities and NaN survive.
    """
    sql_type = dtype.simpleString()
    if value is None:
        return f"CAST(NULL AS {sql_type})"
    if isinstance(value, bool):
        return f"CAST({'true' if value else 'false'} AS {sql_type})"
    if isinstance(value, str):
        return f"CAST({text(value)} AS {sql_type})"
    if isinstance(value, (int, float)):
        return f"CAST({text(repr(value))} AS {sql_type})"
    if isinstance(value, datetime.date) and not isinstance(value, datetime.datetime):
        return f"CAST({text(value.isoformat())} AS {sql_type})"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def local_frame(spark: SparkSession, schema: T.StructType, rows: Sequence[Sequence]) -> DataFrame:
    """A small table of driver-side rows as a JVM-side local relation.

    Unlike ``createDataFrame`` on a list, the rows never become a Python RDD, so the
    jobs that read them start no Python workers. Meant for a few hundred rows
    (per-group summaries), not for data.
    """
    fields = list(schema.fields)
    if not rows:
        blank = [[(f.name, literal(None, f.dataType)) for f in fields]]
        return spark.range(0).selectExpr(struct_rows(blank))
    try:
        described = [[(f.name, literal(v, f.dataType)) for f, v in zip(fields, row)] for row in rows]
    except TypeError:
        return spark.createDataFrame(list(rows), schema)
    chunks = [
        spark.range(1).selectExpr(struct_rows(described[i:i + _CHUNK_ROWS]))
        for i in range(0, len(described), _CHUNK_ROWS)
    ]
    out = chunks[0]
    for chunk in chunks[1:]:
        out = out.unionByName(chunk)
    return out
