"""Exact ranked search over whole documents, led by hashed sketches of their terms.

A document's sketch is a short array. Each of its terms hashes to a place there, and each place
keeps the greatest impact of the terms that fell on it. An impact (how much a term adds to a
score, before the term's weight) is kept as the number of occurrences that it follows from, as
it rises with that within a document. Looking up a query's terms can therefore only overrate a
document, never underrate it.

For a batch of documents and all queries at once, the look-ups give upper bounds. Each query
then takes the documents from the highest bound down and scores them exactly, until the bound
falls below the lowest score that it still has to keep. That threshold carries over from batch to
batch within a task; at the end the tasks' best are ranked together. No document that belongs to
a result can be missed.

Scores follow BM25 in whole numbers, so they are the same wherever they are computed.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from reactorlens.llm.tables import keep

#: Items that are searched for in one pass over the documents.
QUERY_BLOCK = 512
#: Documents whose bounds are held at once.
_BATCH = 512
#: Places of a sketch for each distinct term, before rounding up to a power of two.
_ROOM = 4
#: A sketch's highest number of occurrences; it stands for all above it, too.
_MANY = 255
#: ASCII letters in lower case, digits and all bytes of other characters stay; the rest parts terms.
_FOLD = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in bytes(range(256)).lower())


def terms(text: str | None) -> list[bytes]:
    """The terms of a text: runs of ASCII letters, digits and all characters beyond ASCII, with only
    A-Z lower-cased. A null text has none."""
    return (text or "").encode().translate(_FOLD).split()


def sketch(counts: Counter) -> bytes:
    """The greatest number of occurrences, up to 255, among the terms at each place."""
    size = 1 << max(0, _ROOM * len(counts) - 1).bit_length()
    times = np.minimum(np.fromiter(counts.values(), np.int64, len(counts)), _MANY)
    places = np.fromiter(map(crc32, counts), np.int64, len(counts)) & (size - 1)
    found = np.zeros(size, np.uint8)
    np.maximum.at(found, places, times.astype(np.uint8))
    return found.tobytes()


def index(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with ``length``, the number of terms, and ``sketch``; written once, for
    any number of searches."""

    def build(batches):
        for batch in batches:
            lengths, sketches = [], []
            for text in batch["text"]:
                counts = Counter(terms(text.as_py()))
                lengths.append(counts.total())
                sketches.append(sketch(counts))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lengths, pa.int64()), pa.array(sketches, pa.binary())], names)

    chosen = docs.select("doc_id", "text")
    names = [*chosen.columns, "length", "sketch"]
    id_type = chosen.schema["doc_id"].dataType.simpleString()
    return keep(chosen.mapInArrow(build, f"doc_id {id_type}, text string, length long, sketch binary"), "term_sketches")


@dataclass(frozen=True)
class Corpus:
    #: Documents with at least one term, and all their terms.
    documents: int
    terms: int

    def length_norm(self, length):
        return 25 + 75 * length * self.documents // self.terms

    def weight(self, containing: int) -> int:
        """Of a term that so many documents contain."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * containing + 1)))


def _impact(times, norm):
    return 1_000_000_000 * times // (1000 * times + 8 * norm)


class Search:
    """The best documents so far for every query of a block."""

    def __init__(self, queries: list[tuple[object, dict[bytes, int]]], corpus: Corpus, k: int):
        """``queries`` are item ids, each with what an impact of 1 of its terms adds to a score."""
        self.queries, self.corpus, self.k = queries, corpus, k
        self.place = {t: i for i, t in enumerate(sorted({t for _, weights in queries for t in weights}))}
        self.hashes = np.fromiter(map(crc32, self.place), np.int64, len(self.place))
        #: Scores stay below 2^53, so sums of doubles are exact.
        self.weights = np.zeros((len(self.place), len(queries)))
        for column, (_, weights) in enumerate(queries):
            for term, weight in weights.items():
                self.weights[self.place[term], column] = weight
        #: Per query (-score, id is null, id), best first.
        self.best: list[list[tuple]] = [[] for _ in queries]

    def bounds(self, lengths: np.ndarray, sketches: list[np.ndarray]) -> np.ndarray:
        """The most that each document can score for each query."""
        impacts = _impact(np.arange(_MANY + 1), self.corpus.length_norm(lengths)[:, None]).astype(float)
        impacts[:, _MANY] = 1_000_000
        return np.array([of[s[self.hashes & (len(s) - 1)]] for of, s in zip(impacts, sketches)]) @ self.weights

    def scores(self, text: str | None, length: int) -> list[float]:
        """What a document scores for each query."""
        counts = [(self.place[t], n) for t, n in Counter(terms(text)).items() if t in self.place]
        places, times = np.array(counts, np.int64).reshape(-1, 2).T
        return (_impact(times, self.corpus.length_norm(length)) @ self.weights[places]).tolist()

    def add(self, batch: pa.RecordBatch) -> None:
        lengths = batch["length"].to_numpy()
        bounds = self.bounds(lengths, [np.frombuffer(s.as_py(), np.uint8) for s in batch["sketch"]])
        scored: dict[int, list[float]] = {}
        for column in range(len(self.queries)):
            best, bound = self.best[column], bounds[:, column]
            needed = -best[-1][0] if len(best) == self.k else 1
            rows = np.flatnonzero(bound >= needed)
            for row in rows[np.argsort(-bound[rows])].tolist():
                if bound[row] < needed:
                    break
                if row not in scored:
                    scored[row] = self.scores(batch["text"][row].as_py(), int(lengths[row]))
                score = int(scored[row][column])
                if score >= needed:
                    doc_id = batch["doc_id"][row].as_py()
                    best.append((-score, doc_id is None, doc_id))
                    best.sort()
                    del best[self.k :]
                    needed = -best[-1][0] if len(best) == self.k else 1


def _query_blocks(items: DataFrame):
    """Lists of (item_id, counted terms), of at most ``QUERY_BLOCK`` items; of rows that share an
    id, the least text counts."""
    block = []
    for row in items.groupBy("item_id").agg(F.min("text").alias("text")).toLocalIterator():
        block.append((row["item_id"], Counter(terms(row["text"]))))
        if len(block) == QUERY_BLOCK:
            yield block
            block = []
    if block:
        yield block


def search(indexed: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of ``indexed`` (see ``index``) that score highest for the text of each row
    of ``items`` (item_id, text): ``item_id, rank, doc_id, score``.

    Only scores above 0 count, so an item without terms, or with terms that no document has, gives
    no rows. Equal scores rank by document id, null last. Documents that share an id count one by one.

    Items are sent out in blocks, with two passes over the documents for each: one counts in how many
    documents the terms occur, one searches.
    """
    spark = indexed.sparkSession
    total = indexed.where("length > 0").agg(F.count("*"), F.sum("length")).first()
    types = [frame.schema[c].dataType.simpleString() for frame, c in ((items, "item_id"), (indexed, "doc_id"))]
    found = spark.createDataFrame([], f"item_id {types[0]}, doc_id {types[1]}, score long")
    for block in _query_blocks(items) if total[0] else ():
        found = found.unionByName(_search_block(indexed, block, Corpus(*total), k, found.schema))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _search_block(indexed: DataFrame, block: list, corpus: Corpus, k: int, schema) -> DataFrame:
    shared = indexed.sparkSession.sparkContext.broadcast
    asked = shared({t for _, counts in block for t in counts})

    def containing(batches):
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(asked.value.intersection(terms(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["term", "n"])

    frequencies = indexed.select("text").mapInArrow(containing, "term binary, n long").groupBy("term").agg(F.sum("n"))
    weight = {bytes(term): corpus.weight(n) for term, n in frequencies.collect()}
    types = [to_arrow_type(field.dataType) for field in schema]
    queries = shared([(i, {t: n * weight[t] for t, n in counts.items() if t in weight}) for i, counts in block])

    def best(batches):
        state = Search(queries.value, corpus, k)
        for batch in batches:
            for start in range(0, batch.num_rows, _BATCH):
                state.add(batch.slice(start, _BATCH))
        rows = [(item, doc_id, -score) for (item, _), kept in zip(state.queries, state.best) for score, _, doc_id in kept]
        columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
        yield pa.RecordBatch.from_arrays(columns, schema.names)

    return indexed.mapInArrow(best, schema)
