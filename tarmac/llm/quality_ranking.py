"""Quality scores of documents, learned from preferences between them.

A Bradley-Terry model: the chance that one document is preferred to another is the
logistic function of the difference of their scores. Each labelled poor document
is paired with good ones, and the score's weights are learned by logistic loss on
the differences of the pairs' features. A document is accepted if its score
exceeds a quantile of the scores of all labelled documents that are not held out: by
default the share of poor documents among them.

The features are shares and counts of a whole text (repetition, capitals, symbols,
line and word lengths), each cut into bins, so that a score may rise and fall with
a feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.tables import stored
from tarmac.llm.training import descend, labelled, logistic, training_sample
from tarmac.llm.words import chunks, windows, words_of

#: The model is fitted to so many labelled documents at most.
TRAINING_ROWS = 20_000
#: Good documents that each poor one is compared with, and bins of a feature.
RIVALS, BINS = 12, 16

_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"!?", b"#*$%&|<>", b"()[]{}\"'", b"/\\_=+-~^`@", b"\n"]


def text_features(texts: pa.Array) -> np.ndarray:
    """Features of each whole text, a row per text; all are 0 for a text without words."""
    words = words_of(texts, lower=False)
    counts = np.diff(words.first)
    total = np.maximum(counts, 1)

    def repeated(size: int) -> np.ndarray:
        """Share of runs of words that occurred before in their text."""
        keys, _, first = windows(words, size)
        owner = np.repeat(np.arange(len(counts)), np.diff(first))
        order = np.lexsort((keys, owner))
        same = (keys[order][1:] == keys[order][:-1]) & (owner[order][1:] == owner[order][:-1])
        return np.bincount(owner[order][1:][same], minlength=len(counts)) / total

    def per_text(values: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(values))[at])

    lengths = words.ends - words.starts
    bytes_at = np.append(words.starts, len(words.data))[words.first]
    next_same = np.append(words.hashes[1:] == words.hashes[:-1], False) if len(words.hashes) else np.zeros(0, bool)
    rows = [np.log1p(counts), per_text(lengths, words.first) / total, per_text(lengths > 20, words.first) / total]
    rows += [per_text(next_same, words.first) / total, repeated(1), repeated(2), repeated(5)]
    for kind in _KINDS:
        table = np.zeros(256, bool)
        table[list(kind)] = True
        rows.append(per_text(table[words.data], bytes_at) / total)
    return np.where(counts > 0, np.array(rows), 0).T


@dataclass
class Ranking:
    """Bin edges and weights of each feature, and the score from which documents are accepted."""

    edges: np.ndarray
    weights: np.ndarray
    threshold: float = 0.0

    def bins(self, features: np.ndarray) -> np.ndarray:
        places = [np.searchsorted(e, f, side="right") + i * (BINS + 1) for i, (e, f) in enumerate(zip(self.edges, features.T))]
        return np.array(places).T

    def score(self, features: np.ndarray) -> np.ndarray:
        return self.weights[self.bins(features)].sum(axis=1)


def _labelled_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        yield pa.RecordBatch.from_arrays([batch["label"], pa.array(list(text_features(batch["text"])))], ["label", "features"])


def _quantile(scores: DataFrame, share: float, rows: int) -> float:
    """The exact quantile, between two scores if it falls there; only distinct scores close to it are collected, with their counts."""
    place = share * (rows - 1)
    low = scores.agg(F.percentile_approx("score", max(share - 5e-5, 0.0), 100_000)).first()[0]
    below = scores.where(F.col("score") < low).count()
    near = scores.where(F.col("score") >= low).groupBy("score").count().orderBy("score").limit(int(place) - below + 2).toArrow()
    values, ends = near["score"].to_numpy(), np.cumsum(near["count"].to_numpy())
    rank = int(place) - below
    left, right = values[np.minimum(np.searchsorted(ends, [rank, rank + 1], side="right"), len(values) - 1)]
    return float(left + (place - int(place)) * (right - left))


def fit(documents: DataFrame, labels: DataFrame, label: str = "quality", folds: int = 3, fold: int = 1, quantile: float | None = None) -> Ranking:
    """Learn the ranking from labelled documents outside the held-out fold.

    The weights come from a bounded sample of them, the threshold from all.
    """
    sample = training_sample(documents, labels, label, folds, fold, TRAINING_ROWS)
    rows = sample.mapInArrow(_labelled_features, "label int, features array<double>").toArrow()
    good = rows["label"].to_numpy() == 1
    if not 0 < good.sum() < len(good):  # no pair to learn from: everything is as its labels are
        width = len(text_features(pa.array([""]))[0])
        return Ranking(np.zeros((width, BINS)), np.zeros(width * (BINS + 1)), -4.0 if good.all() else 4.0)
    features = np.array(rows["features"].to_pylist())
    edges = np.quantile(features, np.linspace(0, 1, BINS + 2)[1:-1], axis=0).T
    ranking = Ranking(edges, np.zeros(len(edges) * (BINS + 1)))
    bins = ranking.bins(features)
    rng = np.random.default_rng(7)
    poor = np.repeat(np.flatnonzero(~good), RIVALS)
    better = rng.choice(np.flatnonzero(good), len(poor))

    def gradient(w: np.ndarray) -> np.ndarray:
        score = w[bins].sum(axis=1)
        error = logistic(score[poor] - score[better])  # chance given to the wrong order
        pull = np.bincount(better, error, len(bins)) - np.bincount(poor, error, len(bins))
        return -np.bincount(bins.ravel(), np.repeat(pull, bins.shape[1]), len(w)) / len(poor) + 1e-3 * w

    ranking.weights = descend(gradient, len(ranking.weights), steps=300, rate=0.05)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(ranking.score(text_features(batch["text"])))], ["label", "score"])

    scores = stored(labelled(documents, labels, label, folds, fold).mapInArrow(scored, "label int, score double"), "labelled-scores")
    rows, poor_share = scores.agg(F.count("*"), F.avg(1 - F.col("label"))).first()
    ranking.threshold = _quantile(scores, poor_share if quantile is None else quantile, rows)
    return ranking


def score_quality(documents: DataFrame, ranking: Ranking) -> DataFrame:
    """Add score, from 0 to 1, to every document; 0.5 and more is accepted.

    Keeps the rows and columns of ``documents``; a column named score is
    replaced. A null text is scored as an empty one.
    """
    kept = documents.drop("score")
    columns = kept.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            score = logistic(ranking.score(text_features(batch["text"])) - ranking.threshold)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(score)], [*columns, "score"])

    fields = [T.StructField(f.name, f.dataType, True) for f in kept.schema]
    return kept.mapInArrow(run, T.StructType([*fields, T.StructField("score", T.DoubleType())]))
