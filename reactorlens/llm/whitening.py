"""Whitening of vectors of whole numbers: centred, turned onto their principal directions and
scaled to variance one there.

The covariance matrix is never formed, as that would square the rounding errors. Instead:

1. Blocks of centred rows are reduced to triangular factors R with the same covariance, and
   stacked factors are reduced again, until one R stands for all rows.
2. Householder reflections turn R into a bidiagonal matrix B.
3. Differential quotient-difference steps with shifts (dqds) find B's squared singular values
   without subtractions that cancel, so small ones are as accurate as large ones.
4. A twisted factorisation at each value gives its direction.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How many factors may remain after each round of stacking.
_MERGES = (1_024, 32)
_EPS = np.finfo(float).eps


def _matrix(codes: pa.Array, width: int | None = None) -> np.ndarray:
    """Rows of equally long lists."""
    lengths = np.unique(codes.value_lengths().to_numpy())
    if len(lengths) > 1 or width not in (None, *lengths):
        raise ValueError("vectors must have one length")
    return codes.flatten().to_numpy(zero_copy_only=False).reshape(len(codes), -1)


def _factor(rows: np.ndarray) -> np.ndarray:
    """The square triangular factor of ``rows``, filled up with zeros."""
    r = np.linalg.qr(rows, mode="r")
    return np.pad(r, ((0, rows.shape[1] - len(r)), (0, 0)))


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection leaves only the first entry of ``x``; zero for zeros."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(v)
    return v / size if size else v


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of B, and the rotation V, with the singular values of ``r`` in
    B and the right singular vectors of ``r`` equal to V times those of B."""
    r, turned = r.copy(), np.eye(len(r))
    for k in range(len(r)):
        v = _reflector(r[k:, k])
        r[k:, k:] -= 2 * np.outer(v, v @ r[k:, k:])
        if k < len(r) - 2:
            v = _reflector(r[k, k + 1 :])
            r[k:, k + 1 :] -= 2 * np.outer(r[k:, k + 1 :] @ v, v)
            turned[:, k + 1 :] -= 2 * np.outer(turned[:, k + 1 :] @ v, v)
    return np.diag(r).copy(), np.diag(r, 1).copy(), turned


def _qd_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One differential step: the next ``q`` and ``e``, and the running remainders. A remainder
    below zero means that ``shift`` lies above the least value."""
    new_q, new_e, left = np.empty_like(q), np.empty_like(e), np.empty_like(q)
    left[0] = q[0] - shift
    for i in range(len(e)):
        new_q[i] = left[i] + e[i]
        if new_q[i] == 0:  # the matrix parts here
            new_e[i], left[i + 1] = 0, q[i + 1] - shift
        else:
            share = q[i + 1] / new_q[i]
            new_e[i] = e[i] * share
            left[i + 1] = left[i] * share - shift
    new_q[-1] = left[-1]
    return new_q, new_e, left


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Those of the bidiagonal matrix, largest first.

    Each round makes a step without a shift, whose remainders bound the least value from below,
    and one with that bound as its shift. Where ``e`` has vanished, the matrix parts in two.
    """
    found, parts = [], [(diagonal**2, upper**2, 0.0)]
    while parts:
        q, e, low = parts.pop()
        cuts = np.flatnonzero(e <= _EPS**2 * (low + q[1:]))
        if len(q) == 1:
            found.append(low + q[0])
        elif len(cuts):
            at = cuts[-1]
            parts += [(q[: at + 1], e[:at], low), (q[at + 1 :], e[at + 1 :], low)]
        else:
            q, e, left = _qd_step(q, e, 0.0)
            shift = 0.0 if (left <= 0).any() else (1 - 8 * len(q) * _EPS) / (1 / left).sum()
            new_q, new_e, left = _qd_step(q, e, shift)
            if (left < 0).any():
                parts.append((q, e, low))
            else:
                parts.append((new_q, new_e, low + shift))
    return np.sort(found)[::-1]


def directions(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors of the bidiagonal matrix, one column for each squared singular
    value in ``values``.

    B'B less the value is factored from the top and from the bottom. Where the two meet, at the
    twist, one entry is left over; the vector read off there is as good as that entry is small.
    Of all twists the best counts after directions already found are taken out, so equal values
    get different directions.
    """
    q, e, n = diagonal**2, upper**2, len(diagonal)
    middle, beside = q + np.concatenate([[0], e]), diagonal[:-1] * upper
    tiny = _EPS**2 * max(middle.max(), np.finfo(float).tiny)
    solid = lambda x: x if abs(x) > tiny else tiny
    found = np.zeros((n, len(values)))
    for number, value in enumerate(values):
        down, up = np.empty(n), np.empty(n)
        rest = -value  # what the steps from the top carry along, free of cancellation
        for i in range(n - 1):
            down[i] = solid(rest + q[i])
            rest = rest * (e[i] / down[i]) - value
        down[-1], tops = rest + q[-1], middle - value
        rest = q[-1] - value
        for i in range(n - 2, -1, -1):
            up[i + 1] = solid(rest + e[i])
            rest = rest * (q[i] / up[i + 1]) - value
        up[0] = rest
        over = np.concatenate([[0], beside**2 / down[:-1]])
        under = np.concatenate([beside**2 / up[1:], [0]])
        left_over = np.abs(tops - over - under)
        vectors = np.eye(n)  # one row for each twist
        for i in range(n - 2, -1, -1):
            vectors[i + 1 :, i] = -beside[i] / down[i] * vectors[i + 1 :, i + 1]
        for i in range(n - 1):
            vectors[: i + 1, i + 1] = -beside[i] / up[i + 1] * vectors[: i + 1, i]
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        sizes = np.abs(np.diag(vectors))
        known = found[:, :number]
        for _ in range(2):
            vectors -= vectors @ known @ known.T
        kept = np.linalg.norm(vectors, axis=1)
        best = np.argmin(np.where(kept > _EPS, (left_over * sizes + _EPS * value) / np.maximum(kept, _EPS), np.inf))
        found[:, number] = vectors[best] / kept[best]
    return found


def whitened(vectors: DataFrame, count: int = 8) -> DataFrame:
    """For every row of ``vectors`` (vec_id, codes: array of whole numbers, equally long) and each
    of its ``count`` strongest components, numbered from 1: ``vec_id, component, n, deviation,
    whitened, explained, identity_error``.

    ``n`` is the number of rows; ``deviation`` the sum over dimensions of (n x - sum)^2, exact as
    decimal(38,0); ``explained`` the component's share of all variance; ``identity_error`` how far
    the covariance of the whitened values is from the identity at most. Directions without
    variance have no component, so equal rows give no rows, and neither does an empty table.
    ``codes`` must not be null or hold nulls. Rows may repeat, ids too.

    ``vectors`` is read four times; hand over a written table.
    """
    def sums(batches):
        n, total = 0, 0
        for batch in batches:
            if batch.num_rows:
                n, total = n + batch.num_rows, total + _matrix(batch["codes"]).sum(axis=0)
        if n:
            yield pa.RecordBatch.from_pydict({"n": [n], "total": [total.tolist()]})

    parts = vectors.select("codes").mapInArrow(sums, "n long, total array<long>")
    rows = parts.select("n", F.posexplode("total").alias("at", "total")).groupBy("at").agg(F.sum("n"), F.sum("total")).orderBy("at").collect()
    columns = "vec_id, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not rows:
        return vectors.select("vec_id", *[F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in columns.split(", ")[1:]]).limit(0)
    n, total, width = rows[0][1], [r[2] for r in rows], len(rows)
    if any(r[1] != n for r in rows):
        raise ValueError("vectors must have one length")
    # Whole numbers near the mean and the small rest keep centring free of rounding.
    near = np.array([round(t / n) for t in total])
    rest = np.array([t - n * int(m) for t, m in zip(total, near)])

    def factors(batches):
        r = np.zeros((0, width))
        for batch in batches:
            r = _factor(np.vstack([r, _matrix(batch["codes"], width) - near - rest / n])) if batch.num_rows else r
        if len(r):
            yield pa.RecordBatch.from_pydict({"r": [r.tobytes()]})

    def stacked(table: pa.Table) -> pa.Table:
        r = np.zeros((0, width))
        for other in table["r"]:
            r = _factor(np.vstack([r, np.frombuffer(other.as_py()).reshape(-1, width)]))
        return pa.table({"r": [r.tobytes()]})

    reduced = vectors.select("codes").mapInArrow(factors, "r binary")
    for groups in _MERGES:
        reduced = reduced.groupBy(F.pmod(F.xxhash64("r"), F.lit(groups))).applyInArrow(stacked, "r binary")
    r = _factor(np.vstack([np.frombuffer(row["r"]).reshape(-1, width) for row in reduced.collect()]))

    diagonal, upper, turned = bidiagonal(r)
    values = squared_singular_values(diagonal, upper)
    strongest = values[:count][values[:count] > values[0] * width * _EPS]
    project = turned @ directions(diagonal, upper, strongest) / np.sqrt(strongest / n)

    @F.arrow_udf("struct<deviation: decimal(38,0), whitened: array<double>>")
    def score(codes: pa.Array) -> pa.Array:
        moved = _matrix(codes, width) - near
        squares, crossed = (moved**2).sum(axis=1).tolist(), (moved @ rest).tolist()
        fixed = sum(int(t) ** 2 for t in rest)
        deviation = pa.array([n * n * s - 2 * n * c + fixed for s, c in zip(squares, crossed)], pa.decimal128(38, 0))
        found = ((moved - rest / n) @ project).ravel()
        ends = np.arange(len(codes) + 1, dtype=np.int32) * len(strongest)
        return pa.StructArray.from_arrays([deviation, pa.ListArray.from_arrays(ends, found)], ["deviation", "whitened"])

    return _with_error(vectors.select("vec_id", score.asNondeterministic()("codes").alias("s")), n, strongest / values.sum())


def _with_error(scored: DataFrame, n: int, explained: np.ndarray) -> DataFrame:
    """One row for each component, with the error measured on the whitened values themselves."""
    pairs = [(i, j) for i in range(len(explained)) for j in range(i + 1)]
    value = lambda i: F.col("s.whitened")[i]
    errors = [F.abs(F.covar_pop(value(i), value(j)) - int(i == j)) for i, j in pairs]
    error = scored.agg(F.array_max(F.array(*errors))).first()[0] if pairs else None
    shares = F.array(*map(F.lit, explained.tolist())) if pairs else F.array().cast("array<double>")
    return scored.select("vec_id", "s.deviation", F.posexplode("s.whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        "whitened", shares[F.col("at")].alias("explained"), F.lit(error).cast("double").alias("identity_error"),
    )
