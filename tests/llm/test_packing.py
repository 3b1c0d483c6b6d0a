"""Token pieces equal the tokenizer's own ids, and packing loses and overlaps nothing."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from reactorlens.llm import packing
from reactorlens.llm.queries import tokenizer_file

TEXTS = ["", None, "Don't stop. 'tis it's!", "a\tb\x0bc\x1cd\r\n e", "É ÉCOLE İstanbul ΑΣ áb ́", "x<|endoftext|>y <|endoftext|>", "word. " * 3000, "123 4.5 @@..", "ß ſ ǅ ŉ", "ANKARA BELEDİYESİ. (İ) İ."]


def test_pieces_hold_the_tokenizers_ids(spark):
    rows = [(n, t) for n, t in enumerate(TEXTS)] + [(None, "no id"), (3, "again"), (3, "again")]
    pieces = packing.tokenised_pieces(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_file(), capacity=64)
    packed = packing.pack(pieces, capacity=64).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for n, text in enumerate(TEXTS):
        if n == 3:
            continue
        own = sorted((r for r in packed if r["doc_id"] == n), key=lambda r: r["piece"])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in own]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [r["start"] for r in own] == [64 * r["piece"] for r in own]
        assert all(r["length"] == 64 for r in own[:-1])
    places: dict = {}
    for r in packed:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for held in places.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack(pieces.limit(0)).count() == 0


@pytest.mark.parametrize("low, high", [(1, 100), (30, 60), (51, 100), (25, 25), (34, 50)])
def test_search_keeps_all_items_and_never_adds_bins(low, high):
    draw = random.Random(low)
    lengths = [draw.randint(low, high) for _ in range(300)]
    start = packing.best_fit(lengths, 100)
    found = packing.improve(packing.best_fit(lengths, 100), lengths, 100)
    assert sorted(i for b in found for i in b) == list(range(300))
    assert all(sum(lengths[i] for i in b) <= 100 for b in found)
    assert math.ceil(sum(lengths) / 100) <= len(found) <= len(start)


def test_exchanges_empty_a_bin():
    # 60+30 and 55+35 leave no room for 20, until 30 and 35 change places with it.
    lengths = [60, 30, 55, 35, 10, 10]
    assert len(packing.improve([[0, 1], [2, 3], [4], [5]], lengths, 100)) == 2
