"""Exact search and near-duplicate vectors equal a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from reactorlens.llm import impact_search, vector_dedup


@pytest.mark.parametrize("blocks", [(4096, 1024), (40, 7)])
def test_search_equals_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(impact_search, "INDEX_BLOCK", blocks[0])
    monkeypatch.setattr(impact_search, "QUERY_BLOCK", blocks[1])
    draw = np.random.default_rng(1)
    rows = draw.integers(-40, 40, (150, 6))
    rows[20:60] = rows[20]  # ties
    rows[60] = 0
    frame = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + [(150, [5])], "vec_id long, codes array<long>")
    rows = np.vstack([rows, [5, 0, 0, 0, 0, 0]])
    found = impact_search.top_k(frame, frame.where("vec_id % 10 = 0"), k=5).collect()
    expected = []
    for q in range(0, 151, 10):
        order = [i for i in np.lexsort((np.arange(151), -(rows @ rows[q]))) if i != q][:5]
        expected += [(q, n + 1, i, int(rows[i] @ rows[q])) for n, i in enumerate(order)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert impact_search.top_k(frame.limit(0), frame).count() == 0


def test_search_scores_few_vectors_exactly():
    draw = np.random.default_rng(3)
    rows = draw.normal(0, 128, (4000, 64)).astype(np.int64)
    index = impact_search.ImpactIndex(rows)
    for query in rows[:20]:
        possible = index.possible(query, 10)
        assert set(np.argsort(-(rows @ query), kind="stable")[:10]) <= set(possible)
        assert len(possible) < 0.1 * len(rows)


@pytest.mark.parametrize("block,entries", [(4096, 4096), (30, 4096), (30, 10)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block, entries):
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    monkeypatch.setattr(vector_dedup, "LIST", entries)
    draw = np.random.default_rng(2)
    base = draw.normal(size=(60, 16))
    near = np.repeat(base[:8], 20, axis=0) + draw.normal(size=(160, 16)) * 0.12
    vectors = np.vstack([base, near, base[:5], base[:1] * 3]).astype(np.float32)
    labels = [int(i) for i in draw.integers(0, 2, len(vectors))]
    rows = [(i, v.tolist(), labels[i]) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [0.0] * 15]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, vectors[0].tolist(), None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r["vec_id"]: r for r in vector_dedup.near_duplicate_vectors(frame).collect()}
    assert len(found) == len(rows)
    unit = vectors.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & np.equal.outer(labels, labels)
    np.fill_diagonal(linked, False)
    component = np.arange(len(unit))
    for _ in component:
        component = np.array([min(component[i], component[linked[i]].min(initial=9999)) for i in range(len(unit))])
    missed = linked.sum() - sum(found[i]["n_links"] for i in range(len(unit)))
    assert 0 <= missed <= 0.02 * linked.sum()
    if not missed:
        assert [found[i]["component_id"] for i in range(len(unit))] == component.tolist()
    for i in [*range(1000, 1005), 2000]:
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True)
    assert vector_dedup.near_duplicate_vectors(frame.limit(0)).count() == 0


def test_lists_stay_short_as_vectors_grow():
    draw = np.random.default_rng(4)
    rows = vector_dedup.unit_rows(draw.normal(size=(20, 32))[draw.integers(0, 20, 4000)] + 0.5 * draw.normal(size=(4000, 32)))
    few, many = (vector_dedup.fit_index(rows[:2000], 0.98, n) for n in (4000, 4_000_000))
    assert len(few.coarse) == 20 and len(many.coarse) >= 4_000_000 / vector_dedup.LIST
    moved = vector_dedup.unit_rows(rows[2000:] + 0.19 / 32**0.5 * draw.normal(size=(2000, 32)) * np.linalg.norm(rows[2000:], axis=1, keepdims=True))
    near = (rows[2000:] * moved).sum(axis=1) >= 0.98
    found = (many.lists(rows[2000:]) == many.lists(moved)[:, :1]).any(axis=1)
    assert near.sum() > 1000 and found[near].mean() > 0.99
    assert many.probes < 0.1 * len(many.coarse)
