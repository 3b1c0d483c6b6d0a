"""Near-duplicate vectors by product quantisation.

Each vector lies in one inverted list, that of its nearest coarse centre, as a short code:
the residual to the centre, cut into subspaces and rounded to a codebook in each. A vector
is compared with the lists it may have near-duplicates in. Table look-ups give its inner
product with every rounded vector there, and as each entry knows how far rounding moved it,
no pair that reaches the threshold can be missed within a list. What may reach it is
compared exactly.

How many lists are enough is measured when the index is fitted: sample vectors are moved as
far as near-duplicates can lie apart, and so many lists are searched that nearly all moved
vectors are still found.

There are as many lists as keep them short, however many vectors there are: second centres,
fitted on what the first leave of the sample, split every list in the same way.

Copies of a vector are one entry. Lists are searched in blocks, so a list may hold any share
of all vectors. A block returns counts and one link for each vector, not its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reactorlens.llm.components import connected_components
from reactorlens.llm.tables import keep
from reactorlens.llm.vectors import is_finite
from reactorlens.operators.joins import broadcast_if_small

BLOCK = 4_096
#: Entries wanted in a list. With the sample below, lists grow longer beyond some 260 million vectors.
LIST = 4_096
#: Vectors that the index is fitted on at most.
SAMPLE = 10_000
_CODES, _SUBSPACE = 64, 4


def unit_rows(vectors) -> np.ndarray:
    rows = np.array([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _squared_distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres**2).sum(axis=1) - 2 * rows @ centres.T + (rows**2).sum(axis=1)[:, None]


def _centres(rows: np.ndarray, count: int, draw: np.random.Generator) -> np.ndarray:
    """k-means centres; a centre that loses all its rows stays where it is."""
    centres = rows[draw.permutation(len(rows))[:count]].copy()
    for _ in range(8):
        nearest = _squared_distances(rows, centres).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, rows[:, d], len(centres)) for d in range(rows.shape[1])], axis=1)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


@dataclass(frozen=True)
class Index:
    coarse: np.ndarray
    #: One codebook for each subspace.
    books: list[np.ndarray]
    #: Lists to search for each vector.
    probes: int

    def lists(self, rows: np.ndarray) -> np.ndarray:
        """The ``probes`` nearest lists of each row, nearest first."""
        found = []
        for part in _few(rows, self.coarse):
            distance = _squared_distances(part, self.coarse)
            near = np.argpartition(distance, self.probes - 1, axis=1)[:, : self.probes]
            order = np.argsort(np.take_along_axis(distance, near, axis=1), axis=1, kind="stable")
            found.append(np.take_along_axis(near, order, axis=1))
        return np.concatenate(found)

    def encode(self, rows: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's residual codes, and how far the rounded row is from it."""
        residual = rows - self.coarse[own]
        codes, left = [], np.zeros(len(rows))
        for part, book in zip(self._parts(residual), self.books):
            distance = _squared_distances(part, book)
            codes.append(distance.argmin(axis=1))
            left += np.maximum(distance.min(axis=1), 0)
        return np.stack(codes, axis=1).astype(np.uint8), np.sqrt(left)

    def products(self, rows: np.ndarray, own: int, codes: np.ndarray) -> np.ndarray:
        """Inner product of every row with every rounded entry of list ``own``, by table."""
        total = np.repeat((rows @ self.coarse[own])[:, None], len(codes), axis=1)
        for m, (part, book) in enumerate(zip(self._parts(rows), self.books)):
            total += (part @ book.T)[:, codes[:, m]]
        return total

    @staticmethod
    def _parts(rows: np.ndarray) -> list[np.ndarray]:
        return [rows[:, at : at + _SUBSPACE] for at in range(0, rows.shape[1], _SUBSPACE)]


def _few(rows: np.ndarray, centres: np.ndarray) -> Iterator[np.ndarray]:
    """``rows`` in parts whose distances to all ``centres`` fit some 64 MB."""
    size = max(1, 2**23 // len(centres))
    return (rows[at : at + size] for at in range(0, len(rows), size))


def fit_index(sample: np.ndarray, threshold: float, vectors: int = 0) -> Index:
    """An index for ``vectors`` unit vectors from a sample of them, with as many probes as
    near-duplicates need."""
    draw = np.random.default_rng(11)
    coarse = _centres(sample, max(1, min(64, len(sample) // 100)), draw)
    left = sample - coarse[_squared_distances(sample, coarse).argmin(axis=1)]
    splits = min(math.ceil(vectors / (LIST * len(coarse))), len(sample) // 10)
    if splits > 1:
        coarse = (coarse[:, None] + _centres(left, splits, draw)).reshape(-1, sample.shape[1])
        left = np.concatenate([part - coarse[_squared_distances(part, coarse).argmin(axis=1)] for part in _few(sample, coarse)])
    books = [_centres(part, _CODES, draw) for part in Index._parts(left)]
    moves = draw.normal(size=sample.shape)
    moves -= (moves * sample).sum(axis=1, keepdims=True) * sample
    moves /= np.maximum(np.linalg.norm(moves, axis=1, keepdims=True), 1e-12)
    moved = threshold * sample + math.sqrt(1 - threshold**2) * moves
    needed = []  # lists at most as far from a vector as the one its near-duplicate lies in
    for part, near in zip(_few(sample, coarse), _few(moved, coarse)):
        home = _squared_distances(near, coarse).argmin(axis=1)
        distance = _squared_distances(part, coarse)
        needed.append((distance <= np.take_along_axis(distance, home[:, None], axis=1)).sum(axis=1))
    return Index(coarse, books, int(np.quantile(np.concatenate(needed), 0.999, method="higher")))


def _forest(a: np.ndarray, b: np.ndarray, root: np.ndarray) -> np.ndarray:
    """``root`` (smallest known member of each node's group) after linking ``a`` with ``b``."""
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for ends in (a, b):
            np.minimum.at(new, root[ends], low)
            np.minimum.at(new, ends, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _links(index: Index, rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Compares a block of a list's entries with a block of vectors that search the list.
    Returns each linked vector's number of links and the smallest vector of its group."""
    entries, asked = rows[rows["entry"]], rows[~rows["entry"]]
    none = pd.DataFrame({"id": [], "links": [], "root": []}, dtype="int64")
    if not len(entries) or not len(asked):
        return none
    here = int(rows["list"].iloc[0])
    x, y = unit_rows(entries["vector"]), unit_rows(asked["vector"])
    codes = np.array([np.frombuffer(c, np.uint8) for c in entries["codes"]])
    moved = entries["moved"].to_numpy()
    ids, place = np.unique(np.concatenate([entries["id"], asked["id"]]).astype(np.int64), return_inverse=True)
    of_x, of_y = place[: len(x)], place[len(x) :]
    # A pair may meet in both vectors' lists, and in a shared list twice; it counts once.
    own = np.array([p[0] for p in asked["probes"]])
    homes, home = np.unique(own, return_inverse=True)
    probes = np.stack(entries["probes"])
    at = np.minimum(np.searchsorted(homes, probes), len(homes) - 1)
    row, column = np.nonzero(homes[at] == probes)
    searched = np.zeros((len(x), len(homes)), bool)
    searched[row, at[row, column]] = True
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    copies_x, copies_y = entries["copies"].to_numpy(), asked["copies"].to_numpy()
    for start in range(0, len(y), 256):
        part = slice(start, start + 256)
        i, j = np.nonzero(index.products(y[part], here, codes) + moved >= threshold - 1e-9)
        i += start
        counts = np.where(own[i] == here, of_x[j] < of_y[i], ~searched[j, home[i]] | (here < own[i]))
        i, j = i[counts], j[counts]
        close = np.concatenate([np.zeros(0, bool), *(
            np.einsum("nd,nd->n", y[i[at : at + 65_536]], x[j[at : at + 65_536]]) >= threshold for at in range(0, len(i), 65_536)
        )])
        i, j = i[close], j[close]
        np.add.at(links, of_y[i], copies_x[j])
        np.add.at(links, of_x[j], copies_y[i])
        root = _forest(of_y[i], of_x[j], root)
    linked = np.flatnonzero(links)
    return pd.DataFrame({"id": ids[linked], "links": links[linked], "root": ids[root[linked]]})


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (vec_id,
    embedding, label).

    Two vectors link if their labels are equal and not null and their cosine is at least
    ``threshold``. Null or zero vectors and those with null or non-finite numbers link with
    nothing. Vectors of one label must have one length. Rows that repeat an id count as
    vectors of their own.
    """
    spark = vectors.sparkSession
    usable = is_finite("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
    rows = vectors.select("vec_id", F.when(usable, F.struct("label", "embedding")).alias("key"))
    distinct = rows.where("key is not null").groupBy("key").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = keep(distinct.where("id is not null").select("id", "copies", "key.label", F.col("key.embedding").alias("vector")), "distinct_vectors")
    sample = distinct.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toPandas()
    if not len(sample):
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    shared = spark.sparkContext.broadcast(fit_index(unit_rows(sample["vector"]), threshold, distinct.count()))

    def assign(batches):
        index = shared.value
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.iloc[at : at + BLOCK]
                unit = unit_rows(part["vector"])
                probes = index.lists(unit)
                codes, moved = index.encode(unit, probes[:, 0])
                yield part.assign(probes=list(probes.astype(np.int32)), codes=[c.tobytes() for c in codes], moved=moved)

    schema = "id long, copies long, label int, vector array<float>, probes array<int>, codes binary, moved double"
    schema = schema.replace("label int", f"label {distinct.schema['label'].dataType.simpleString()}")
    schema = schema.replace("array<float>", distinct.schema["vector"].dataType.simpleString())
    assigned = keep(distinct.mapInPandas(assign, schema), "vector_index")
    both = assigned.select("*", F.posexplode("probes").alias("place", "list"))
    sizes = both.groupBy("label", "list").agg(F.count("*").alias("asked"), F.count_if(F.col("place") == 0).alias("entries"))
    parts = lambda c: F.ceil(F.col(c) / BLOCK).cast("long").alias(f"{c}_parts")
    sizes = broadcast_if_small(sizes.where("entries > 0").select("label", "list", parts("asked"), parts("entries")))
    both = both.join(sizes, ["label", "list"])
    block = lambda c: F.pmod(F.xxhash64("id"), F.col(c))
    every = lambda c: F.explode(F.sequence(F.lit(0).cast("long"), F.col(c) - 1))
    columns = ["label", "list", "id", "copies", "vector", "probes", "codes", "moved"]
    entries = both.where("place = 0").select(*columns, F.lit(True).alias("entry"), block("entries_parts").alias("x"), every("asked_parts").alias("y"))
    asked = both.select(*columns, F.lit(False).alias("entry"), block("asked_parts").alias("y"), every("entries_parts").alias("x"))
    found = (
        entries.unionByName(asked).groupBy("label", "list", "x", "y")
        .applyInPandas(lambda rows: _links(shared.value, rows, threshold), "id long, links long, root long")
    )
    found = keep(found, "vector_links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    result = distinct.join(links, "id", "left").join(components, distinct["id"] == components["node"], "left").select(
        F.struct("label", F.col("vector").alias("embedding")).alias("key"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(result, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
