"""Pearson correlation of every pair among hundreds or thousands of channels.

One aggregate for each pair, as ``correlation`` has, would make a plan of a hundred thousand
expressions here. Instead each task multiplies its rows as matrices, in blocks of channels, and
the blocks' sums are added up in steps. A pair counts the rows where both cells hold a number.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reactorlens.functions import all_present
from reactorlens.functions.sql_text import text

#: Channels in a block, rows multiplied at once, and sums of a block that one task may add up.
_BLOCK, _ROWS, _ADDED = 128, 4_096, 64
#: Variances below this share of the squares they come from are rounding noise: the channel is constant.
_NOISE = 1e-13


def _batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    """Rows as matrices, with NaN for cells that hold no finite number."""
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            cells = batch["cells"].slice(at, _ROWS).flatten().to_numpy(zero_copy_only=False).astype(float)
            yield np.where(np.isfinite(cells), cells, np.nan).reshape(-1, width)


def pairwise(rows: DataFrame, width: int) -> DataFrame:
    """``a, b, n, r`` for every pair of places a < b in ``cells`` (array<double> of ``width`` places): on
    how many rows both hold a finite number, and their correlation there. ``r`` is NULL where
    either has only one value. ``rows`` is read twice; no cells array may be null.

    A task holds sums for all pairs: some 50 MB for a thousand channels, growing with their square.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(width, np.int64), np.zeros(width)
        for x in _batches(batches, width):
            count, total = count + np.isfinite(x).sum(axis=0), total + np.nansum(x, axis=0)
        yield pa.RecordBatch.from_pydict({"place": np.arange(width), "count": count, "total": total})

    means = rows.select("cells").mapInArrow(sums, "place long, count long, total double").groupBy("place").agg(F.try_divide(F.sum("total"), F.sum("count")))
    centre = np.zeros(width)
    for place, mean in means.collect():
        centre[place] = mean or 0.0
    blocks = [slice(i, min(i + _BLOCK, width)) for i in range(0, width, _BLOCK)]
    pairs = list(combinations_with_replacement(range(len(blocks)), 2))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], np.ndarray] = {}
        for x in _batches(batches, width):
            there, x = np.isfinite(x).astype(float), np.nan_to_num(x - centre)
            for i, j in pairs:
                a, b, in_a, in_b = x[:, blocks[i]], x[:, blocks[j]], there[:, blocks[i]], there[:, blocks[j]]
                added = np.stack([in_a.T @ in_b, a.T @ in_b, in_a.T @ b, (a * a).T @ in_b, in_a.T @ (b * b), a.T @ b])
                found[i, j] = found.get((i, j), 0.0) + added
        for (i, j), matrices in found.items():
            yield pa.RecordBatch.from_pydict({"i": [i], "j": [j], "sums": [matrices.tobytes()]})

    def added(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(s.as_py()) for s in table["sums"])
        return pa.table({"i": table["i"][:1], "j": table["j"][:1], "sums": [total.tobytes()]})

    def correlated(table: pa.Table) -> pa.Table:
        i, j = blocks[table["i"][0].as_py()], blocks[table["j"][0].as_py()]
        total = sum(np.frombuffer(s.as_py()) for s in table["sums"])
        n, a, b, aa, bb, ab = total.reshape(6, i.stop - i.start, j.stop - j.start)
        var_a, var_b = n * aa - a * a, n * bb - b * b
        varies = (var_a > _NOISE * n * aa) & (var_b > _NOISE * n * bb)
        r = np.clip((n * ab - a * b) / np.sqrt(np.where(varies, var_a * var_b, 1.0)), -1, 1)
        first, second = np.meshgrid(np.arange(i.start, i.stop), np.arange(j.start, j.stop), indexing="ij")
        wanted = first < second
        return pa.table({
            "a": pa.array(first[wanted], pa.int32()), "b": pa.array(second[wanted], pa.int32()),
            "n": n[wanted].astype(np.int64), "r": pa.array(r[wanted], mask=~varies[wanted]),
        })

    parts = rows.select("cells").mapInArrow(products, "i long, j long, sums binary")
    group = F.pmod(F.xxhash64("sums"), F.lit(_ADDED)).alias("part")
    return parts.groupBy("i", "j", group).applyInArrow(added, "i long, j long, sums binary").groupBy("i", "j").applyInArrow(correlated, "a int, b int, n long, r double")


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``feature_a, feature_b, r`` for every ordered pair of ``cols``, as ``correlation.correlation_matrix``
    gives it, over rows where all are present; for tables of hundreds of columns. Rows with
    infinite cells don't count for the pairs that hold them."""
    found = pairwise(df.where(all_present(cols)).select(F.array(*cols).cast("array<double>").alias("cells")), len(cols))
    names = F.expr(f"array({', '.join(map(text, cols))})")
    named = found.select(names[F.col("a")].alias("feature_a"), names[F.col("b")].alias("feature_b"), "r")
    one = F.when(F.min("x") < F.max("x"), 1.0)
    own = df.where(all_present(cols)).select(F.explode(F.arrays_zip(names.alias("name"), F.array(*cols).cast("array<double>").alias("x"))).alias("cell"))
    own = own.select("cell.name", "cell.x").groupBy("name").agg(one.alias("r"))
    return named.unionByName(named.select(F.col("feature_b").alias("feature_a"), F.col("feature_a").alias("feature_b"), "r")).unionByName(
        own.select(F.col("name").alias("feature_a"), F.col("name").alias("feature_b"), "r"))
