"""Packing tokenised documents into fixed-length training sequences.

1. Every whole text is tokenised and closed with an end token. Only documents longer than a
   sequence are cut, into full pieces and a rest.
2. Pieces are dealt at random to groups of about ``GROUP_SEQUENCES`` sequences' worth of
   tokens, so a group fits one task at any corpus size. What is lost against packing all
   at once is less than one sequence for each group.
3. Within a group, pieces are placed best-fit as they come. Local search then exchanges
   documents between underfull sequences, each time raising the sum of squared fills, until
   sequences run empty and no exchange helps or the count can't be lower.
"""

from __future__ import annotations

import math
import string
from array import array
from collections.abc import Iterable, Iterator
from itertools import combinations
from unicodedata import combining

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

GROUP_SEQUENCES = 2_000
#: Words whose ids a worker remembers at most; beyond, it starts anew.
REMEMBERED_WORDS = 1_200_000


_CLOSING = string.punctuation.replace("'", "")


class _Words(dict):
    """Token ids (little-endian 32-bit) by word, for a tokenizer that drops white space,
    ignores case and keeps letters apart from other characters.

    Words repeat, so most are only looked up. Of new ones, many are known ones with a capital
    or closing signs; a plain lower-case word goes straight to the tokenizer's model. A mark
    that combines with the letter before it (İ has one in lower case) joins closing signs, too.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        #: How the tokenizer spells the letters of Latin alphabets for its model.
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.letters = {ord(c): split(c)[0][0] for c in map(chr, range(0x250)) if c.isalpha() and c == c.lower()}

    def __missing__(self, word: str) -> bytes:
        if word.isalpha() and ord(max(word)) < 0x250:
            lower = word.lower()
            if lower != word:
                ids = self[lower] if len(lower) == len(word) else self._encoded(word)
            else:
                ids = array("I", [t.id for t in self.model.tokenize(word.translate(self.letters))]).tobytes()
        elif (body := word.rstrip(_CLOSING)) != word and body.isalpha() and not combining(body.lower()[-1]):
            ids = self[body] + self[word[len(body) :]]
        else:
            ids = self._encoded(word)
        self[word] = ids
        return ids

    def _encoded(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


_tokenizers: dict[int, _Words] = {}


def _words(definition: str) -> _Words:
    """This worker's tokenizer, kept between tasks."""
    key = hash(definition)
    if key not in _tokenizers or len(_tokenizers[key]) > REMEMBERED_WORDS:
        _tokenizers[key] = _Words(definition)
    return _tokenizers[key]


def token_ids(text: str | None, words: _Words) -> bytes:
    """Ids of a whole text, put together from its words'. A null text is empty."""
    return b"".join(map(words.__getitem__, (text or "").replace("\n", " ").split(" ")))


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """``doc_id, piece, start, length, ids`` of every document: its token ids, closed with
    ``end_id`` and cut only where longer than ``capacity``. ``ids`` holds little-endian
    unsigned 32-bit numbers, as training files do. ``piece_id`` is unique once written.

    ``tokenizer_file`` is a definition of the tokenizers library of the kind :class:`_Words` describes.
    It is read here and sent to the executors.
    """
    definition = docs.sparkSession.sparkContext.broadcast(open(tokenizer_file, encoding="utf-8").read())
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            words = _words(definition.value)
            for at in range(0, len(rows), 256):
                part, out = rows.slice(at, 256), []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    ids = token_ids(text, words) + end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        cut_ids = ids[start : start + 4 * capacity]
                        out.append((doc_id, piece, start // 4, len(cut_ids) // 4, cut_ids))
                columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    pieces = docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")
    return pieces.withColumn("piece_id", F.monotonically_increasing_id())


def best_fit(lengths: list[int], capacity: int, order: Iterable[int] | None = None) -> list[list[int]]:
    """Places items, as they come or in ``order``, in the fullest bin with room; returns items by bin."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set if some bin has room r
    for item in range(len(lengths)) if order is None else order:
        length = lengths[item]
        fitting = open_rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(item)
        if room > length:
            by_room[room - length].append(chosen)
            open_rooms |= 1 << room - length
    return bins


class _Exchange:
    """The search for exchanges between underfull bins.

    ``home`` names each item's bin and ``fill`` what each bin holds.
    """

    def __init__(self, bins: list[list[int]], lengths: list[int], capacity: int):
        self.bins, self.capacity = [b for b in bins if b], capacity
        self.lengths, self.home = np.array(lengths, np.int64), np.zeros(len(lengths), np.int64)
        for number, items in enumerate(self.bins):
            self.home[items] = number
        self.fill = np.bincount(self.home, self.lengths, len(self.bins)).astype(np.int64)
        #: Per underfull bin, each sum of two of its items (sum, one, other); made when first needed.
        self.pairs: dict[int, np.ndarray] = {}

    def _best(self, length: int, source: int, target: np.ndarray, back: np.ndarray) -> int | None:
        """Which target takes an item of ``length`` and gives ``back`` for it, so that the sum of
        squared fills rises most."""
        gained, fills = length - back, self.fill[target]
        fits = (gained > 0) & (gained <= self.capacity - fills) & (fills >= self.fill[source]) & (target != source)
        if not fits.any():
            return None
        return int(np.where(fits, gained * (fills - self.fill[source] + gained), 0).argmax())

    def _all_pairs(self) -> np.ndarray:
        for b in np.flatnonzero((self.fill > 0) & (self.fill < self.capacity)).tolist():
            if b not in self.pairs:
                sums = {int(self.lengths[i] + self.lengths[j]): (i, j) for i, j in combinations(self.bins[b], 2)}
                self.pairs[b] = np.array([(total, i, j) for total, (i, j) in sums.items()], np.int64).reshape(-1, 3)
        return np.concatenate([np.zeros((0, 3), np.int64), *self.pairs.values()])

    def step(self, source: int) -> bool:
        """Moves an item out of ``source``, longest first: alone, for a shorter one or for two that
        are shorter together."""
        items = sorted({int(self.lengths[i]): i for i in self.bins[source]}.items(), reverse=True)
        open_bins = np.flatnonzero((self.fill > 0) & (self.fill < self.capacity))
        for length, item in items:
            at = self._best(length, source, open_bins, np.zeros(len(open_bins), np.int64))
            if at is not None:
                return self._swap(item, int(open_bins[at]), [])
        for length, item in items:
            at = self._best(length, source, self.home, self.lengths)
            if at is not None:
                return self._swap(item, int(self.home[at]), [at])
        pairs = self._all_pairs()
        for length, item in items if len(pairs) else ():
            at = self._best(length, source, self.home[pairs[:, 1]], pairs[:, 0])
            if at is not None:
                return self._swap(item, int(self.home[pairs[at, 1]]), pairs[at, 1:].tolist())
        return False

    def _swap(self, item: int, target: int, back: list[int]) -> bool:
        source = int(self.home[item])
        for i, start, end in [(item, source, target), *((i, target, source) for i in back)]:
            self.bins[start].remove(i), self.bins[end].append(i)
            self.home[i] = end
            self.fill[start] -= self.lengths[i]
            self.fill[end] += self.lengths[i]
        self.pairs.pop(source, None), self.pairs.pop(target, None)
        return True


def improve(bins: list[list[int]], lengths: list[int], capacity: int, tried: int = 8) -> list[list[int]]:
    """Empties bins by local search.

    Takes an item of the emptiest bin and gives it to a fuller one, alone (a move) or against
    one or two items that together are shorter. Each step raises the sum of squared fills, so
    the search ends: when the number of bins is the least that could hold all items, or none of
    the ``tried`` emptiest bins has anything to exchange.
    """
    search = _Exchange(bins, lengths, capacity)
    least = math.ceil(sum(lengths) / capacity)
    while (alive := np.flatnonzero(search.fill)).size > least:
        emptiest = alive[np.argsort(search.fill[alive], kind="stable")[:tried]]
        if not any(search.step(b) for b in emptiest.tolist()):
            break
    return [b for b in search.bins if b]


def packed(lengths: list[int], capacity: int) -> list[list[int]]:
    """Items by bin, in as few bins as the search finds. Where it ends with more than the least that
    could hold all items, it searches again from items placed longest first."""
    found = improve(best_fit(lengths, capacity), lengths, capacity)
    if len(found) > math.ceil(sum(lengths) / capacity):
        longest_first = sorted(range(len(lengths)), key=lambda i: (-lengths[i], i))
        found = min(found, improve(best_fit(lengths, capacity, longest_first), lengths, capacity), key=len)
    return found


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the sequence each lies in and its
    place there, without gaps. Lengths must be 1 to ``capacity``; other columns stay, but for
    ``piece_id``, which must be unique.

    Only lengths go through the tasks that pack; the result is joined to the rest. ``pieces``
    is read three times, so it should be a written table.
    """
    total = pieces.agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(total / (capacity * GROUP_SEQUENCES)))
    dealt = pieces.select("piece_id", F.col("length").cast("int").alias("length"), F.pmod(F.xxhash64("piece_id"), F.lit(groups)).alias("group"))

    def place(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("piece_id")
        lengths = rows["length"].to_pylist()
        bins = packed(lengths, capacity)
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for n, items in enumerate(bins):
            sequence[items] = n
            offset[items] = np.cumsum([0, *(lengths[i] for i in items[:-1])])
        sequence += rows["group"][0].as_py() << 32
        return pa.table({"piece_id": rows["piece_id"], "sequence_id": sequence, "offset": offset})

    placed = dealt.groupBy("group").applyInArrow(place, "piece_id long, sequence_id long, offset long")
    return pieces.join(placed, "piece_id").drop("piece_id")
