"""Ranked search equals scoring every document for every item."""

from __future__ import annotations

import math
import random
import re

import pytest

from reactorlens.llm import sketch_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def every_score(docs, items, k):
    texts = [(i, words(t)) for i, t in docs]
    full = [t for _, t in texts if t]
    n, total = len(full), sum(map(len, full))
    found = []
    for item, text in items:
        scores = []
        for doc, found_words in texts:
            score = 0
            for term in words(text):
                times = found_words.count(term)
                if times:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in t for t in full) + 1)))
                    norm = 100 - 75 + 75 * len(found_words) * n // total
                    score += weight * (1_000_000_000 * times // (1000 * times + 8 * norm))
            if score > 0:
                scores.append((-score, doc is None, doc))
        found += [(item, r + 1, doc, -s) for r, (s, _, doc) in enumerate(sorted(scores)[:k])]
    return found


@pytest.mark.parametrize("room, batch, block", [(4, 512, 512), (0, 7, 3)])
def test_search_equals_scoring_all(spark, monkeypatch, room, batch, block):
    monkeypatch.setattr(sketch_search, "_ROOM", room)  # 0: one place for all terms
    monkeypatch.setattr(sketch_search, "_BATCH", batch)
    monkeypatch.setattr(sketch_search, "QUERY_BLOCK", block)
    draw = random.Random(3)
    vocabulary = ["the", "The", "Émile", "émile", "x1", "naïve", "日本", "a", "İ", *(f"w{i}" for i in range(60))]
    text = lambda n: "".join(draw.choice(vocabulary[: draw.choice([9, 69])]) + draw.choice([" ", "-", "\n", "_ "]) for _ in range(n))
    docs = [(i, text(draw.choice([0, 3, 20, 200]))) for i in range(150)]
    docs += [(150 + i, docs[2][1]) for i in range(20)]  # ties
    docs += [(5, docs[5][1]), (None, docs[3][1]), (400, None), (401, "... \x7f"), (402, "the " * 3000)]
    items = [(i, text(12)) for i in range(8)] + [(8, None), (9, "?!"), (10, "unseen"), (11, "the the the")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as length", "'x' as sketch").repartition(3)
    asked = spark.createDataFrame([*items, items[0]], "item_id int, text string")
    found = sketch_search.search(sketch_search.index(frame), asked, k=5)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, every_score(docs, items, 5)))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert sketch_search.search(sketch_search.index(docs.limit(0)), items).count() == 0
    assert sketch_search.search(sketch_search.index(docs), items.limit(0)).count() == 0
