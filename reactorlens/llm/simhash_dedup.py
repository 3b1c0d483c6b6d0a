"""Near-duplicate documents by SimHash, found by meet-in-the-middle ball hashing.

A document's 64-bit fingerprint holds the majority bits of its word shingles' hashes, so
texts that share most shingles differ in few bits. Two fingerprints at most ``d`` bits
apart have a value halfway between them: every fingerprint emits the values within half of
``d``, and fingerprints that emit the same value are close.

Three ideas keep this small at ``d`` = 3, where half the radius isn't whole:

- Flipping a bit changes whether the number of set bits is even. Fingerprints three apart
  therefore always have one of each kind: even ones emit all values one bit away, odd ones
  also those two bits away. Odd ones need only pairs within one 32-bit half, as two of any
  three differing bits share a half.
- Emitted values are not shuffled one by one. They are dealt by their lowest bits; a
  fingerprint goes once to each group that any of its values falls into, and the values
  are made there.
- All fingerprints within one bit of a value are links of each other and of those two bits
  from it. Linking each to the smallest one keeps every connection with few links, so
  thousands of near copies don't turn into millions of pairs.

Copies share a fingerprint and count once in the search, however many there are.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reactorlens.llm.components import connected_components
from reactorlens.llm.tables import keep

_HALF = 32
#: Distinct fingerprints that one group of values is meant for.
GROUP_SIZE = 4_000


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Majority bits of the XXH64 hashes (seed 42) of all word shingles, repeats included.

    A-Z are lower-cased, words are parted by ASCII white space. A text with fewer words
    than a shingle has one shingle, its whole word sequence; one without words (null,
    empty or blank) has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.dtype("<u8"))
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start : start + 65_536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = 3, into: str = "fingerprint") -> DataFrame:
    """``docs`` with each whole text's fingerprint as a long (its bits, read as signed)."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn(into, fingerprints("text"))


def _flips(bits: range, count: int) -> list[int]:
    """Masks of ``count`` bits among ``bits``; pairs only within a 32-bit half."""
    chosen = (c for c in combinations(bits, count) if c[0] // _HALF == c[-1] // _HALF) if count else [()]
    return [sum(1 << b for b in c) for c in chosen]


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (column ``fingerprint``, no repeats) that
    connect exactly the fingerprints reachable over steps of at most ``max_distance`` bits.

    ``max_distance`` is 0 to 3. Not every close pair is listed, but none that is listed is
    farther apart, and any close pair is connected by listed links.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be 0 to 3")
    near, odd_extra = max_distance // 2, max_distance % 2
    low = max(0, min(20, (fingerprints.count() // GROUP_SIZE).bit_length()))
    low_mask = (1 << low) - 1

    def masks(up_to: int):
        return F.array(*[F.lit(m).cast("long") for n in range(up_to + 1) for m in _flips(range(low), n)])

    odd = F.bit_count("fingerprint") % 2 == 1
    reach = F.when(odd, masks(near + odd_extra)).otherwise(masks(near))
    dealt = fingerprints.select("fingerprint", F.explode(reach).alias("flipped"))
    group = F.col("fingerprint").bitwiseXOR(F.col("flipped")).bitwiseAND(F.lit(low_mask))
    dealt = dealt.select("fingerprint", "flipped", group.alias("group"))

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows["fingerprint"].to_numpy(np.int64).view(np.uint64)
        flipped = rows["flipped"].to_numpy(np.int64).view(np.uint64)
        spent = np.bitwise_count(flipped)
        parity = np.bitwise_count(own) % 2
        values, owners = [], []
        for used in range(near + 1):
            chosen = own[spent == used]
            for mask in (m for n in range(near - used + 1) for m in _flips(range(low, 64), n)):
                values.append(chosen ^ flipped[spent == used] ^ np.uint64(mask))
                owners.append(chosen)
        value, owner = np.concatenate(values), np.concatenate(owners)
        order = np.lexsort((owner, value))
        value, owner = value[order], owner[order]
        first = np.concatenate([[True], value[1:] != value[:-1]]) if len(value) else np.zeros(0, bool)
        centre = owner[first][np.cumsum(first) - 1]
        found = [np.unique(np.stack([owner[~first], centre[~first]], axis=1), axis=0)]
        if odd_extra and len(value):
            # Values one flip farther from odd fingerprints: looked up among those above.
            met, heads = value[first], owner[first]
            filled = np.zeros(1 << 22, bool)
            filled[_slot(met)] = True
            for used in range(near + 2):
                far = (spent == used) & (parity == 1)
                for block in np.array_split(np.flatnonzero(far), 1 + far.sum() // 20_000):
                    chosen, base = own[block], own[block] ^ flipped[block]
                    for mask in _flips(range(low, _HALF if used else 64), near + 1 - used):
                        value = base ^ np.uint64(mask)
                        maybe = np.flatnonzero(filled[_slot(value)])
                        at = np.minimum(np.searchsorted(met, value[maybe]), len(met) - 1)
                        hit = met[at] == value[maybe]
                        if hit.any():
                            found.append(np.stack([chosen[maybe[hit]], heads[at[hit]]], axis=1))
        links = np.concatenate(found)
        links = links[(links[:, 0] != links[:, 1]) & (np.bitwise_count(links[:, 0] ^ links[:, 1]) <= max_distance)]
        return pd.DataFrame(np.unique(links, axis=0).view(np.int64), columns=["a", "b"])

    return dealt.groupBy("group").applyInPandas(meet, "a long, b long").distinct()


def _slot(values: np.ndarray) -> np.ndarray:
    return (values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``doc_id, text_hash, fingerprint, group, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over documents whose fingerprints
    differ in at most ``max_distance`` bits, the document's own included. Rows with a null
    id take part; a group of them alone has a null component. ``group`` numbers the groups by
    one of their fingerprints, and ``text_hash`` tells apart rows that share an id but not a
    text.
    """
    printed = with_fingerprint(docs.select("doc_id", "text"), shingle_words)
    printed = keep(printed.select("doc_id", F.xxhash64("text").alias("text_hash"), "fingerprint"), "fingerprints")
    distinct = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    distinct = keep(distinct, "distinct_fingerprints")
    grouped = connected_components(fingerprint_links(distinct.select("fingerprint"), max_distance))
    joined = distinct.join(grouped, distinct["fingerprint"] == grouped["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("group")
    )
    smallest = joined.groupBy("group").agg(F.min("least_id").alias("component_id"))
    named = joined.join(smallest, "group").select("fingerprint", "group", "component_id")
    return printed.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "group", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One whole row of ``docs`` for each group of near-duplicates: its smallest doc_id.

    Of rows that repeat that id, the one with the smallest text hash stays, and of exact
    repeats any one. A group without ids keeps one row too.
    """
    groups = near_duplicates(docs, shingle_words, max_distance)
    chosen = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("kept")
    kept = groups.groupBy("group").agg(chosen).select(F.col("kept.doc_id").alias("_id"), F.col("kept.text_hash").alias("_hash"))
    rows = docs.select(F.struct("*").alias("row"))
    same = rows["row.doc_id"].eqNullSafe(kept["_id"]) & (F.xxhash64("row.text") == kept["_hash"])
    repeats = F.row_number().over(Window.partitionBy("_id", "_hash").orderBy(F.lit(0)))
    return rows.join(kept, same).select("row", repeats.alias("copy")).where("copy = 1").select("row.*")
