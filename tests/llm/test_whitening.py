"""Whitening equals a plain eigendecomposition of the covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import PythonException

from reactorlens.llm import whitening


@pytest.mark.parametrize("matrix", ["normal", "few rows", "equal values", "parted", "dependent", "graded", "zero", "one column"])
def test_singular_values_and_directions(matrix):
    draw = np.random.default_rng(1)
    rows = {
        "normal": lambda: draw.normal(size=(300, 40)),
        "few rows": lambda: draw.normal(size=(5, 30)),
        "equal values": lambda: np.linalg.qr(draw.normal(size=(20, 20)))[0] * 3,
        "parted": lambda: np.kron(np.eye(4), draw.normal(size=(5, 4))),
        "dependent": lambda: np.repeat(draw.normal(size=(50, 6)), 2, axis=1),
        "graded": lambda: draw.normal(size=(60, 20)) * 10.0 ** -np.arange(20),
        "zero": lambda: np.zeros((4, 3)),
        "one column": lambda: draw.normal(size=(50, 1)),
    }[matrix]()
    diagonal, upper, turned = whitening.bidiagonal(whitening._factor(rows))
    values = whitening.squared_singular_values(diagonal, upper)
    expected = np.zeros(rows.shape[1])
    expected[: min(rows.shape)] = np.linalg.svd(rows, compute_uv=False) ** 2
    assert np.allclose(values, expected, rtol=1e-10, atol=1e-13 * expected[0])
    strongest = values[:8][values[:8] > 1e-12 * values[0]]
    found = turned @ whitening.directions(diagonal, upper, strongest)
    assert np.allclose(found.T @ found, np.eye(len(strongest)), atol=1e-12)
    assert np.allclose(rows.T @ rows @ found, found * strongest, atol=1e-12 * expected[0])


def test_whitened_rows(spark):
    draw = np.random.default_rng(2)
    x = draw.integers(-400, 400, (700, 5)) @ draw.integers(-3, 4, (5, 12)) + 100_000
    x[:, 3] = 7  # a dimension that never changes
    x[100:300] = x[100]
    rows = [(i // 2, r.tolist()) for i, r in enumerate(x)]  # every id occurs twice
    frame = spark.createDataFrame(rows, "vec_id long, codes array<long>").repartition(7)
    found = whitening.whitened(frame, count=4).toPandas()
    assert len(found) == 4 * len(x)
    values, turned = np.linalg.eigh(np.cov(x.T, bias=True))
    values, turned = values[::-1][:4], turned[:, ::-1][:, :4]
    expected = (x - x.mean(axis=0)) @ turned / np.sqrt(values)
    deviations = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    for c in range(4):
        part = found[found["component"] == c + 1]
        assert sorted(part["vec_id"]) == sorted(r[0] for r in rows)
        assert sorted(map(int, part["deviation"])) == sorted(deviations.tolist())
        same = [np.allclose(np.sort(part["whitened"]), np.sort(sign * expected[:, c]), atol=1e-9) for sign in (1, -1)]
        assert any(same)
        assert np.allclose(part["explained"], values[c] / np.cov(x.T, bias=True).trace(), rtol=1e-10)
    assert found["n"].eq(700).all() and found["identity_error"].max() < 1e-9


def test_tables_without_variance(spark):
    frame = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "vec_id long, codes array<long>")
    assert whitening.whitened(frame).count() == 0
    empty = whitening.whitened(frame.limit(0))
    assert empty.count() == 0 and empty.schema["deviation"].dataType == whitening.whitened(frame).schema["deviation"].dataType
    with pytest.raises(PythonException, match="one length"):
        whitening.whitened(spark.createDataFrame([(1, [3, 4]), (2, [3])], "vec_id long, codes array<long>").coalesce(1))
