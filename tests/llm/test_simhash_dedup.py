"""SimHash groups equal those of a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from reactorlens.llm import simhash_dedup as sh


def groups_by_all_pairs(prints: list[int], distance: int) -> dict[int, int]:
    least = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= distance and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
@pytest.mark.parametrize("group_size", [20, 4000])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, distance, group_size):
    monkeypatch.setattr(sh, "GROUP_SIZE", group_size)
    draw = random.Random(distance)
    prints = {0, (1 << 64) - 1}
    for _ in range(60):
        p = draw.getrandbits(64)
        prints.add(p)
        for _ in range(draw.randrange(5)):
            for bit in draw.sample(range(64) if draw.random() < 0.5 else range(8), draw.randint(1, 4)):
                p ^= 1 << bit
            prints.add(p)
    ordered = sorted(prints)
    found = sh.fingerprint_links(spark.createDataFrame([(signed(p),) for p in ordered], "fingerprint long"), distance)
    links = [(r["a"] % (1 << 64), r["b"] % (1 << 64)) for r in found.collect()]
    assert all((a ^ b).bit_count() <= distance for a, b in links)
    joined = {p: p for p in ordered}
    for _ in ordered:
        for a, b in links:
            joined[a] = joined[b] = min(joined[a], joined[b])
    assert joined == groups_by_all_pairs(ordered, distance)


ROWS = [
    (4, "one two three four five", "a"),
    (9, "ONE two  three\nfour five", "b"),
    (9, "ONE two  three\nfour five", "b"),
    (2, None, "a"),
    (7, "", None),
    (3, " \t", "a"),
    (8, "something else entirely, with other words", "a"),
    (None, "no id here at all", "a"),
    (None, "another text without id", "a"),
    (5, "word " * 50_000, "a"),
]


def test_one_row_of_each_group_stays(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, copy string")
    kept = sh.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert sorted(r["doc_id"] for r in rows if r["doc_id"] is not None) == [2, 4, 5, 8]
    assert sum(r["doc_id"] is None for r in rows) == 2
    assert sh.drop_near_duplicates(docs.limit(0)).count() == 0


def test_short_and_empty_texts():
    assert sh.fingerprint(None) == sh.fingerprint(" \n") == 0
    assert sh.fingerprint("Ab") == sh.fingerprint("aB") != 0
