"""Hashed character n-grams of a text, vectorised over its code points."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_STEP = np.uint32(0x01000193)
_SPREAD = np.uint32(0x9E3779B1)


def ngram_buckets(text: str | None, orders: Sequence[int], bits: int) -> np.ndarray:
    """Bucket (0 to 2**bits - 1) of every character n-gram of the lower-cased text, in text
    order, repeats included, for each length in ``orders``. One space is put before and
    after the text, so a word at its edge looks like any other. A null text is empty."""
    points = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    found = []
    rolling = points
    for n in range(1, max(orders) + 1):
        if n > 1:
            rolling = rolling[: max(len(points) - n + 1, 0)] * _STEP + points[n - 1 :]
        if n in orders:
            found.append((rolling * _SPREAD + np.uint32(n) * _STEP) * _SPREAD >> np.uint32(32 - bits))
    return np.concatenate(found)


def present_ngrams(text: str | None, orders: Sequence[int], bits: int) -> np.ndarray:
    """The distinct buckets of :func:`ngram_buckets`, ascending."""
    found = np.sort(ngram_buckets(text, orders, bits))
    return found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found
