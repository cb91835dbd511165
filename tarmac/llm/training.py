"""What the text classifiers share: labelled rows, a bounded sample of them, and gradient descent."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import small


def held_out(doc_id: str | Column, folds: int, fold: int) -> Column:
    """Whether a document is kept for testing: the CRC-32 of its id, as text, falls in the given fold."""
    return F.crc32(F.coalesce(F.col(doc_id) if isinstance(doc_id, str) else doc_id, F.lit(0)).cast("string").cast("binary")) % folds == fold


def _marked(labels: DataFrame, label: str, folds: int, fold: int) -> DataFrame:
    marked = labels.select("doc_id", F.col(label).cast("int").alias("label"))
    return marked.where(F.col("label").isin(0, 1) & ~held_out("doc_id", folds, fold))


def labelled(documents: DataFrame, labels: DataFrame, label: str, folds: int, fold: int) -> DataFrame:
    """Text and label of all labelled documents outside the held-out fold."""
    return documents.select("doc_id", "text").join(small(_marked(labels, label, folds, fold), 20), "doc_id").select("text", "label")


def training_sample(documents: DataFrame, labels: DataFrame, label: str, folds: int, fold: int, rows: int) -> DataFrame:
    """Text and label of at most ``rows`` labelled documents outside the held-out fold, chosen by a hash of their id."""
    chosen = F.broadcast(_marked(labels, label, folds, fold).orderBy(F.xxhash64("doc_id"), "label").limit(rows))  # bounded by the limit
    return documents.select("doc_id", "text").join(chosen, "doc_id").select("text", "label")


def descend(gradient: Callable[[np.ndarray], np.ndarray], size: int, steps: int, rate: float) -> np.ndarray:
    """Minimise a convex loss from its gradient, with a step per parameter that adapts (Adam)."""
    weights, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        slope = gradient(weights)
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return weights


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
