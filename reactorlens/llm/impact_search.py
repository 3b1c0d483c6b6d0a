"""Exact top-k search by inner product over an impact-ordered, score-at-a-time index.

Vectors hold whole numbers. An index block keeps, for every dimension, its vectors ordered
by their value there and cut into segments of equal length. For a query, the most that any
value of a segment can add to a score, above the least that this dimension adds to any, is
the segment's impact. Segments are taken by descending impact and their impacts added up per
vector. With the greatest impact left in every dimension, that bounds each vector's score from
above. Segments that lower a score take part like all others, which keeps the bounds tight.

The exact scores of the vectors that lead give a threshold. Once few vectors' bounds reach
it, or no segment is left, every vector whose bound reaches it is scored exactly. Nothing
else can belong to the result, so the result is exact.

Blocks of queries meet blocks of the index, one pair in a task, so neither side has to fit
one machine and no group grows with the data. A task builds its index block once and asks it
a whole block of queries, beside which the building costs next to nothing.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INDEX_BLOCK, QUERY_BLOCK = 8_192, 16_384
_SEGMENTS = 64
#: Shares of the segments after which the bounds are checked.
_CHECKS = (0.5, 0.75, 0.9, 1.0)


class ImpactIndex:
    """Impact-ordered postings of the rows of an integer matrix."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        n, dims = rows.shape
        length = max(1, math.ceil(n / _SEGMENTS))
        order = np.argsort(-rows, axis=0, kind="stable").T
        count = math.ceil(n / length)
        filled = np.full((dims, count * length), n, np.int64)
        filled[:, :n] = order
        #: Row numbers of every segment, dimension by dimension; the last one of each is filled up with n.
        self.segments = filled.reshape(dims * count, length)
        values = np.take_along_axis(rows.T, order, axis=1)
        starts = np.arange(count) * length
        self.highest = values[:, starts]
        self.lowest = values[:, np.minimum(starts + length, n) - 1]

    def possible(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows that may be among the ``k`` best for ``query``; never lacks one that is."""
        n = len(self.rows)
        if n <= k:
            return np.arange(n)
        impact = np.maximum(query[:, None] * self.highest, query[:, None] * self.lowest)
        least = impact.min(axis=1)
        gains = (impact - least[:, None]).ravel()
        order = np.argsort(-gains, kind="stable")
        gains, dims = gains[order], order // impact.shape[1]
        bound, done = np.full(n + 1, float(least.sum())), 0
        chosen = np.arange(n)
        for share in _CHECKS:
            upto = math.ceil(share * len(gains))
            taken = self.segments[order[done:upto]]
            bound += np.bincount(taken.ravel(), np.repeat(gains[done:upto], taken.shape[1]), n + 1)
            done = upto
            left = np.zeros(len(query))
            np.maximum.at(left, dims[done:], gains[done:])
            leading = np.argpartition(-bound[:n], k - 1)[:k]
            threshold = (self.rows[leading] @ query).min()
            chosen = np.flatnonzero(bound[:n] + left.sum() >= threshold)
            if len(chosen) <= 4 * k:
                break
        return chosen


def top_k(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``index`` (vec_id, codes: array of whole numbers) with the highest
    inner product for each row of ``queries``, as ``query_id, rank, vec_id, score``.

    A query's own id is no candidate; ties go to the smaller id; fewer candidates give fewer
    rows. Ids must be unique on either side. A shorter vector counts as filled up with
    zeros. Scores must fit 53 bits.
    """
    blocks = [max(1, math.ceil(side.count() / size)) for side, size in ((index, INDEX_BLOCK), (queries, QUERY_BLOCK))]
    near = F.pmod(F.xxhash64("vec_id"), F.lit(blocks[0])).alias("index_block")
    far = F.pmod(F.xxhash64("vec_id"), F.lit(blocks[1])).alias("query_block")
    every = lambda n, name: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias(name)
    keys = ["index_block", "query_block"]
    entries = index.select("vec_id", "codes", near, every(blocks[1], "query_block")).groupBy(*keys)
    asked = queries.select("vec_id", "codes", far, every(blocks[0], "index_block")).groupBy(*keys)

    def search(entries: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(entries) and len(asked):
            width = max(1, *map(len, entries["codes"]), *map(len, asked["codes"]))
            matrix = lambda codes: np.array([np.pad(np.asarray(c, np.int64), (0, width - len(c))) for c in codes])
            built, ids = ImpactIndex(matrix(entries["codes"])), entries["vec_id"].to_numpy()
            for query_id, query in zip(asked["vec_id"], matrix(asked["codes"])):
                rows = built.possible(query, k + 1)  # the query itself may be one of them
                rows = rows[ids[rows] != query_id]
                scores = built.rows[rows] @ query
                best = np.lexsort((ids[rows], -scores))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[rows[best]], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    found = entries.cogroup(asked).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
