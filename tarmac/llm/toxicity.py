"""Toxicity scores from character n-grams.

A linear classifier over the character n-grams that a text has. Each n-gram is
scaled by its naive Bayes log-count ratio: how much more often toxic training
texts have it than others. N-grams that both kinds of text have about equally
often fall away, so a single telling word counts in a text of any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import stored
from tarmac.llm.training import descend, logistic, training_sample
from tarmac.llm.words import LOWER, chunks, mix, range_hashes, text_bytes

SIZES = (5, 7, 9)
BUCKET_BITS = 22
#: The classifier is fitted to so many labelled documents at most.
TRAINING_ROWS = 8_000
#: An n-gram is used from this log-count ratio and this number of training texts on.
LEAST_RATIO, LEAST_TEXTS = 1.0, 8
#: Tasks that share the training texts, and rows of n-gram counts that a task hands on at once.
SAMPLE_PARTITIONS, ROWS_OF_COUNTS = 16, 100_000


def ngram_buckets(texts: pa.Array, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text index and bucket of each distinct hashed n-gram of each text, ordered by text.

    Characters are bytes of the lower-cased text. ``used`` limits the result to some buckets.
    """
    data, bounds = text_bytes(texts)
    data = LOWER[data]
    values = mix(data.astype(np.uint64) + np.uint64(1))
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data))
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    keys = []
    for size in SIZES:
        at = np.flatnonzero(left >= size)
        bucket = (range_hashes(values, at, at + size) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        if used is not None:
            kept = used[bucket]
            at, bucket = at[kept], bucket[kept]
        keys.append((owner[at] << BUCKET_BITS) + bucket)
    keys = np.unique(np.concatenate(keys))
    return keys >> BUCKET_BITS, keys & ((1 << BUCKET_BITS) - 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each label have each n-gram bucket; the bucket after the last counts the texts."""
    size = 1 << BUCKET_BITS
    counts = np.zeros((2, size + 1), np.int32)
    for batch in chunks(batches, "text"):
        label = batch["label"].to_numpy()
        owner, bucket = ngram_buckets(batch["text"])
        np.add.at(counts.reshape(-1), bucket + label[owner] * np.int64(size + 1), 1)
        counts[:, size] += np.bincount(label, minlength=2).astype(np.int32)
    found = np.flatnonzero(counts.any(axis=0))
    for at in range(0, len(found), ROWS_OF_COUNTS):
        some = found[at : at + ROWS_OF_COUNTS]
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[0, some]), pa.array(counts[1, some])], ["bucket", "no", "yes"])


def fit(documents: DataFrame, labels: DataFrame, label: str = "toxic", folds: int = 5, fold: int = 0) -> tuple[np.ndarray, float]:
    """Weight of each n-gram bucket, and the intercept."""
    sample = training_sample(documents, labels, label, folds, fold, TRAINING_ROWS)
    sample = stored(sample.repartition(SAMPLE_PARTITIONS), "toxicity-sample")  # bounded by the number of rows
    size = 1 << BUCKET_BITS
    counts = sample.mapInArrow(_count, "bucket long, no int, yes int").groupBy("bucket").agg(F.sum("no").alias("no"), F.sum("yes").alias("yes"))
    counts = counts.where((F.col("no") + F.col("yes") >= LEAST_TEXTS) | (F.col("bucket") == size)).toArrow()
    bucket, no, yes = (counts[name].to_numpy() for name in ("bucket", "no", "yes"))
    texts = bucket == size
    all_no, all_yes = int(no[texts].sum()), int(yes[texts].sum())
    if not all_no or not all_yes:  # nothing to tell apart
        return np.zeros(size, np.float32), 4.0 if all_yes else -4.0
    ratio = np.log((yes + 1) / (all_yes + 2)) - np.log((no + 1) / (all_no + 2))
    telling = (np.abs(ratio) >= LEAST_RATIO) & ~texts
    bucket, scale = bucket[telling], ratio[telling]
    number = np.full(size, -1, np.int32)
    number[bucket] = np.arange(len(bucket))
    numbers = documents.sparkSession.sparkContext.broadcast(number)  # one number per bucket, whatever the data

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = numbers.value >= 0
        for batch in chunks(batches, "text"):
            owner, found = ngram_buckets(batch["text"], used)
            ends = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(numbers.value[found]))
            yield pa.RecordBatch.from_arrays([batch["label"], lists], ["label", "features"])

    rows = sample.mapInArrow(features, "label int, features array<int>").toArrow().combine_chunks()
    y = rows["label"].to_numpy().astype(float)
    lists = rows["features"].combine_chunks()
    owner, feature = np.repeat(np.arange(len(y)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()

    def gradient(w: np.ndarray) -> np.ndarray:
        error = logistic(np.bincount(owner, (w[:-1] * scale)[feature], len(y)) + w[-1]) - y
        slope = np.bincount(feature, error[owner], len(scale)) * scale / len(y) + 1e-3 * w[:-1]
        return np.append(slope, error.mean())

    fitted = descend(gradient, len(scale) + 1, steps=80, rate=0.05)
    weights = np.zeros(size, np.float32)
    weights[bucket] = fitted[:-1] * scale
    return weights, float(fitted[-1])


def score_toxicity(documents: DataFrame, weights: np.ndarray, intercept: float) -> DataFrame:
    """Score every whole text: columns doc_id and score, from 0 to 1.

    One row per row of ``documents``, whose other columns are ignored. A null or
    empty text has no n-grams and gets the score of the intercept alone.
    """
    model = documents.sparkSession.sparkContext.broadcast(weights)  # one number per bucket, whatever the data

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = model.value != 0
        for batch in chunks(batches, "text"):
            owner, bucket = ngram_buckets(batch["text"], used)
            score = logistic(np.bincount(owner, model.value[bucket], batch.num_rows) + intercept)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score)], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
