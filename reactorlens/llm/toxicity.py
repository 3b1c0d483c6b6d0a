"""Toxicity scoring with a character n-gram linear classifier on naive Bayes features.

A text is the set of its hashed character n-grams. Each n-gram is scaled by its naive
Bayes log-count ratio, the log of how much likelier toxic training texts hold it than
clean ones, and a logistic model is trained on the scaled features. The ratios tell the
model at once which n-grams matter; training corrects them where they overlap.

Only the fit sees labels. It reads at most ``Settings.max_training_rows`` labelled rows,
picked by a hash of their id, so its cost stays bounded however many labels there are.
Scoring is one pass over whole texts with the weights broadcast (4 MB at 20 bits).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reactorlens.llm.char_ngrams import present_ngrams


@dataclass(frozen=True)
class Settings:
    orders: tuple[int, ...] = (5, 6)
    bits: int = 20
    #: Labelled rows the fit reads at most.
    max_training_rows: int = 8_000
    epochs: int = 4
    learning_rate: float = 0.1
    smoothing: float = 1.0
    #: An n-gram held by fewer training texts than this carries no evidence.
    min_texts: int = 3


@dataclass(frozen=True)
class Model:
    settings: Settings
    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic; a null text is scored as an empty one."""
        found = present_ngrams(text, self.settings.orders, self.settings.bits)
        return float(1 / (1 + np.exp(-np.clip(self.intercept + self.weights[found].sum(dtype=np.float64), -30, 30))))


#: Log-odds that a usual text starts from where naive Bayes weights are the start.
_USUAL_ODDS = 3.0


def fit_weights(
    features: list[np.ndarray], toxic: np.ndarray, settings: Settings, counted: tuple[np.ndarray, np.ndarray] | None = None
) -> tuple[np.ndarray, float]:
    """Per-bucket weights and the intercept from each text's distinct buckets and labels.

    ``counted`` adds texts known only by their counts: the texts of either class, and how many
    of them hold each bucket. Weights then start as scaled naive Bayes ones, so that buckets
    which only these texts hold count as well.

    With one class only (or no rows) there is nothing to tell apart: all weights are zero
    and the intercept is the smoothed log odds of the labels seen.
    """
    texts, holding = counted or (np.zeros(2, np.int64), np.zeros((2, 1), np.int64))
    positives, negatives = int(toxic.sum() + texts[1]), int((1 - toxic).sum() + texts[0])
    intercept = float(np.log((positives + 0.5) / (negatives + 0.5)))
    weights = np.zeros(1 << settings.bits, np.float32)
    if not positives or not negatives:
        return weights, intercept
    held = [np.full(len(weights), settings.smoothing) + holding[label] for label in range(2)]
    for found, label in zip(features, toxic):
        held[label][found] += 1
    ratio = np.log(held[1] / (positives + 2 * settings.smoothing)) - np.log(held[0] / (negatives + 2 * settings.smoothing))
    rare = held[0] + held[1] < settings.min_texts + 2 * settings.smoothing
    ratio = np.where(rare, 0, ratio).astype(np.float32)
    if counted and features:
        sums = np.array([ratio[found].sum() for found in features])
        weights += _USUAL_ODDS / max(float(np.sqrt((sums**2).mean())), _USUAL_ODDS)
    squares = np.full(len(weights), 1.0, np.float32)
    order = np.random.default_rng(7)
    for _ in range(settings.epochs):
        for i in order.permutation(len(features)):
            found = features[i]
            scaled = ratio[found]
            z = intercept + float((weights[found] * scaled).sum())
            error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic[i]
            step = error * scaled
            squares[found] += step * step
            weights[found] -= settings.learning_rate * step / np.sqrt(squares[found])
            intercept -= settings.learning_rate * error * 0.1
    return weights * ratio, intercept


def fit(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> Model:
    """Train on the rows of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) covers.

    Rows with a null id or a label other than 0 and 1 are left out; a null text counts as
    empty. Texts become bucket lists on the executors and one task fits the weights.
    """
    picked = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.max_training_rows)
    )
    training = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")

    def featurise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [present_ngrams(t, settings.orders, settings.bits).tobytes() for t in rows["text"]]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "toxic": rows["toxic"], "found": found})

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"doc_id": [], "toxic": [], "found": []}), *batches]).sort_values("doc_id", kind="stable")
        features = [np.frombuffer(x, np.uint32) for x in rows["found"]]
        weights, intercept = fit_weights(features, rows["toxic"].to_numpy(np.int64), settings)
        yield pd.DataFrame({"weights": [weights.tobytes()], "intercept": [intercept]})

    featurised = training.mapInPandas(featurise, "doc_id long, toxic int, found binary")
    fitted = featurised.repartition(1).mapInPandas(train, "weights binary, intercept double").collect()
    if not fitted:
        return Model(settings, *fit_weights([], np.zeros(0, np.int64), settings))
    return Model(settings, np.frombuffer(fitted[0]["weights"], np.float32), fitted[0]["intercept"])


def score(docs: DataFrame, model: Model, into: str = "score") -> DataFrame:
    """``docs`` with a column of each whole text's toxicity, 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        scorer = shared.value
        return pd.Series([scorer.score(t) for t in texts], dtype="float64")

    return docs.withColumn(into, toxicity("text"))
