"""Document quality by co-training two classifiers on separate views.

One classifier sees only a document's text (character n-grams), the other only what is
known about it (source, language, length). In each round, either labels the unlabelled
documents it is sure about, and both learn from these as well. At the end each view's
log-odds are calibrated on labelled documents kept out of training, and the two are added.

Every round goes over all unlabelled documents. What they teach is how many of the newly
labelled ones hold each feature; these counts are summed per feature, so they stay as small
as the classifiers however many documents there are. Only labelled documents are read one
by one in the fit: a bounded number, picked by a hash of their id, in one task. Those beyond
it take part as unlabelled ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reactorlens.llm.char_ngrams import present_ngrams
from reactorlens.llm.tables import keep
from reactorlens.llm.toxicity import Settings, fit_weights

_VIEWS = (Settings(orders=(2, 3), bits=18, epochs=3), Settings(bits=16, epochs=6))


@dataclass(frozen=True)
class Limits:
    #: Labelled documents the fit reads at most.
    labelled: int = 4_000
    rounds: int = 3
    #: How sure a view must be to label a document for the other.
    sure: float = 0.98


def text_view(text: str | None) -> np.ndarray:
    return present_ngrams(text, _VIEWS[0].orders, _VIEWS[0].bits)


def metadata_view(source: str | None, lang: str | None, n_chars: float | None) -> np.ndarray:
    """Distinct buckets of a document's source, language and rough length, missing ones too."""
    size = "none" if pd.isna(n_chars) else str(int(max(n_chars, 0)).bit_length())
    facts = [f"source={source}", f"lang={lang}", f"size={size}", f"lang={lang} size={size}"]
    return np.unique([present_ngrams(f, (len(f) + 2,), _VIEWS[1].bits)[0] for f in facts])


def log_odds(features: list[np.ndarray], weights: np.ndarray, intercept: float) -> np.ndarray:
    return np.clip([intercept + weights[f].sum(dtype=np.float64) for f in features], -30, 30)


def calibrate(odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that make ``odds`` log-odds of the labels (Platt scaling)."""
    slope, shift = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * odds + shift, -30, 30)))
        spread = p * (1 - p) + 1e-9
        x = np.stack([odds, np.ones(len(odds))])
        pull = np.array([1e-2 * (slope - 1.0), 1e-2 * shift])
        step = np.linalg.solve((x * spread) @ x.T + 1e-2 * np.eye(2), x @ (p - labels) + pull)
        slope, shift = slope - np.clip(step[0], -0.5, 0.5), shift - np.clip(step[1], -2, 2)
    return float(max(slope, 0.0)), float(shift)


#: Weights, intercept, calibration slope and shift of a view.
View = tuple[np.ndarray, float, float, float]
#: Newly labelled documents of either class, and how many of them hold each bucket of a view.
Counted = tuple[np.ndarray, np.ndarray]


def fit_views(views: list[list[np.ndarray]], labels: np.ndarray, told: list[Counted] | None) -> list[View]:
    """Both views' models from labelled documents and the counts of newly labelled ones; every
    fifth labelled document is kept for calibration."""
    kept = np.arange(0, len(labels), 5)
    known = np.setdiff1d(np.arange(len(labels)), kept)
    models = []
    for features, settings, counted in zip(views, _VIEWS, told or [None] * len(_VIEWS)):
        weights, intercept = fit_weights([features[i] for i in known], labels[known], settings, counted)
        odds = log_odds([features[i] for i in kept], weights, intercept)
        models.append((weights, intercept, *calibrate(odds, labels[kept])))
    return models


def label_and_count(docs: DataFrame, models: list[View], sure: float) -> list[Counted]:
    """What the documents that ``models`` are sure about teach each view. Documents on which
    the two are sure of opposite labels teach nothing."""
    shared = docs.sparkSession.sparkContext.broadcast(models)
    least = np.log(sure / (1 - sure))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, held = np.zeros(2, np.int64), [np.zeros((2, 1 << v.bits), np.int64) for v in _VIEWS]
        for rows in batches:
            for text, *facts in zip(rows["text"], rows["source"], rows["lang"], rows["n_chars"]):
                found = text_view(text), metadata_view(*facts)
                odds = [slope * log_odds([f], w, b)[0] + shift for f, (w, b, slope, shift) in zip(found, shared.value)]
                told = sum(np.sign(z) * (abs(z) >= least) for z in odds)
                if told:
                    texts[int(told > 0)] += 1
                    for f, counts in zip(found, held):
                        counts[int(told > 0)][f] += 1
        yield pd.DataFrame({"view": [-1], "bucket": [0], "bad": texts[:1], "good": texts[1:]})
        for view, counts in enumerate(held):
            buckets = np.flatnonzero(counts.any(axis=0))
            yield pd.DataFrame({"view": np.full(len(buckets), view), "bucket": buckets, "bad": counts[0][buckets], "good": counts[1][buckets]})

    counted = docs.mapInPandas(count, "view int, bucket int, bad long, good long")
    sums = counted.groupBy("view", "bucket").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toArrow()
    view, bucket, *by_class = (sums[c].to_numpy() for c in ("view", "bucket", "bad", "good"))
    texts = np.array([c[view == -1].sum() for c in by_class], np.int64)
    held = [np.zeros((2, 1 << v.bits), np.int64) for v in _VIEWS]
    for i, counts in enumerate(held):
        for label, c in enumerate(by_class):
            counts[label][bucket[view == i]] = c[view == i]
    return [(texts, counts) for counts in held]


def score_quality(docs: DataFrame, labels: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """``doc_id, quality`` (0 to 1) for every row of ``docs`` (doc_id, text, source, lang,
    n_chars), learnt from ``labels`` (doc_id, quality: 0 or 1).

    Null texts count as empty, missing metadata as a value of its own. Without labels of both
    classes, every document gets about the share of good ones among the labels.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limits.labelled)
    columns = ["text", "source", "lang", "n_chars"]
    rows = docs.select("doc_id", *columns)
    labelled = keep(rows.join(F.broadcast(chosen), "doc_id"), "quality_labelled")
    unlabelled = rows.join(F.broadcast(labelled.select("doc_id").distinct()), "doc_id", "left_anti").select(*columns)

    def fit(told: list[Counted] | None) -> list[View]:
        counts = docs.sparkSession.sparkContext.broadcast(told)

        def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            ids, views, given = [], [[], []], []
            for rows in batches:
                ids += rows["doc_id"].tolist()
                given += rows["quality"].tolist()
                views[0] += [text_view(t) for t in rows["text"]]
                views[1] += [metadata_view(*x) for x in zip(rows["source"], rows["lang"], rows["n_chars"])]
            order = np.argsort(np.array(ids, np.int64), kind="stable")
            models = fit_views([[v[i] for i in order] for v in views], np.array(given, np.int64)[order], counts.value)
            yield pd.DataFrame([(w.tobytes(), *rest) for w, *rest in models], columns=["weights", "intercept", "slope", "shift"])

        fitted = labelled.repartition(1).mapInPandas(train, "weights binary, intercept double, slope double, shift double").collect()
        return [(np.frombuffer(r["weights"], np.float32), r["intercept"], r["slope"], r["shift"]) for r in fitted]

    models, before = fit(None), None
    for _ in range(limits.rounds if models else 0):
        told = label_and_count(unlabelled, models, limits.sure)
        if before and all((a[1] == b[1]).all() for a, b in zip(told, before)):
            break
        models, before = fit(told), told
    shares = known.agg(F.sum("quality"), F.count("*")).first()
    prior = float(np.log(((shares[0] or 0) + 0.5) / (shares[1] - (shares[0] or 0) + 0.5)))
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("double")
    def quality(text: pd.Series, source: pd.Series, lang: pd.Series, n_chars: pd.Series) -> pd.Series:
        total = np.full(len(text), prior)
        views = [map(text_view, text), map(metadata_view, source, lang, n_chars)]
        for features, (weights, intercept, slope, shift) in zip(views, shared.value):
            total += slope * log_odds(list(features), weights, intercept) + shift - prior
        return pd.Series(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return docs.select("doc_id", quality(*columns).alias("quality"))
