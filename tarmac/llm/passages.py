"""Removal of passages that an earlier document already has.

A word is removed if it lies in a window of consecutive words that also starts
in a document with a smaller id. Windows are compared exactly, by partitions of
super-k-mers: each window is represented by its minimiser, the run of a few words
with the smallest fingerprint in it. Consecutive windows mostly share their
minimiser, so they travel together as one packed string of words to the bucket
of that minimiser, where all windows with that content meet and sorting finds
the first document of each.

Before anything is sent, equal windows within a chunk of documents are reduced to
those of the smallest doc_id; the others are already known to be repeats. A
passage found in a third of all documents is thus sent once for each chunk, not
once for each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import small, stored
from tarmac.llm.words import chunks, mix, range_hashes, spread, windows, words_of

MINIMISER_WORDS = 3
#: Text per bucket: a bucket's windows are sorted in one task's memory.
BUCKET_BYTES = 3_000_000

_PACKED = "bucket int, repeats boolean, docs binary, starts binary, counts binary, words binary"
_SPANS = "doc_id long, start int, end int"


def _first_documents(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each window, the smallest document among those with an equal window."""
    order = np.lexsort((docs, keys))
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    first = np.empty_like(docs)
    first[order] = docs[order][new][np.cumsum(new) - 1]
    return first


def _runs(breaks: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of wanted items; ``breaks`` says where a new run must start."""
    edge = breaks.copy()
    edge[1:] |= wanted[1:] != wanted[:-1]
    starts = np.flatnonzero(edge)
    lengths = np.diff(np.append(starts, len(edge)))
    return starts[wanted[starts]], lengths[wanted[starts]]


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values; places near the end take those that are left."""
    least, done = values.copy(), 1
    while done < width:
        step = min(done, width - done)
        least[:-step] = np.minimum(least[:-step], least[step:]) if step < len(least) else least[:-step]
        done += step
    return least


def _pack(size: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", 500_000):
            words = words_of(batch["text"], lower=False)
            keys, at, first = windows(words, size)
            if not len(keys):
                continue
            runs = np.diff(first)
            docs = np.repeat(batch["doc_id"].to_numpy(zero_copy_only=False).astype(np.int64), runs)
            place = (at - np.repeat(words.first[:-1], runs)).astype(np.int32)
            positions = np.arange(len(words.hashes))
            grams = range_hashes(words.hashes, positions, np.minimum(positions + MINIMISER_WORDS, len(positions)))
            minimiser = _smallest(grams, size - MINIMISER_WORDS + 1)[at]
            repeated = _first_documents(keys, docs) < docs

            rows = []
            new = np.zeros(len(keys), bool)
            new[first[:-1][runs > 0]] = True
            starts, lengths = _runs(new, repeated)
            if len(starts):
                rows.append(_row(int(starts[0]) % buckets, True, docs[starts], place[starts], lengths, b""))
            new[1:] |= minimiser[1:] != minimiser[:-1]
            starts, lengths = _runs(new, ~repeated)
            bucket = (mix(minimiser[starts]) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            starts, lengths, bucket = starts[order], lengths[order], bucket[order]
            packed = (words.hashes >> np.uint64(32)).astype(np.uint32)
            begins = np.flatnonzero(np.diff(bucket, prepend=-1))
            for a, b in zip(begins, np.append(begins[1:], len(bucket))):
                own = spread(at[starts[a:b]], lengths[a:b] + size - 1)
                rows.append(_row(int(bucket[a]), False, docs[starts[a:b]], place[starts[a:b]], lengths[a:b], packed[own].tobytes()))
            types = [pa.int32(), pa.bool_(), *[pa.binary()] * 4]
            names = ["bucket", "repeats", "docs", "starts", "counts", "words"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return run


def _row(bucket, repeats, docs, starts, counts, words) -> tuple:
    """Document ids are stored as differences, which compress well."""
    return bucket, repeats, np.diff(docs, prepend=0).tobytes(), starts.astype(np.int32).tobytes(), counts.astype(np.int32).tobytes(), words


def _repeated_spans(size: int):
    """Sort the windows of a bucket and return the spans of words that repeat a smaller document."""

    def spans(docs, starts, counts) -> pa.RecordBatch:
        ends = (starts + counts + size - 1).astype(np.int32)
        return pa.RecordBatch.from_arrays([pa.array(docs), pa.array(starts), pa.array(ends)], ["doc_id", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            known = []
            for row in batch.to_pylist():
                docs = np.cumsum(np.frombuffer(row["docs"], np.int64))
                starts, counts = np.frombuffer(row["starts"], np.int32), np.frombuffer(row["counts"], np.int32)
                if row["repeats"]:
                    known.append((docs, starts, counts))
                else:
                    parts.append((docs, starts, counts, np.frombuffer(row["words"], np.uint32)))
            if known:
                yield spans(*(np.concatenate(k) for k in zip(*known)))
        if not parts:
            return
        docs, starts, counts, words = (np.concatenate(p) for p in zip(*parts))
        parts.clear()
        counts = counts.astype(np.int64)
        begin = np.cumsum(counts + size - 1) - (counts + size - 1)
        at = spread(begin, counts)
        keys = range_hashes(mix(words.astype(np.uint64) + np.uint64(1)), at, at + size)
        owner = np.repeat(docs, counts)
        repeated = _first_documents(keys, owner) < owner
        place = spread(starts.astype(np.int64), counts).astype(np.int32)
        new = np.zeros(len(keys), bool)
        new[np.cumsum(counts) - counts] = True
        first, lengths = _runs(new, repeated)
        yield spans(owner[first], place[first], lengths)

    return run


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join overlapping and touching spans of each document."""
    for batch in batches:
        merged = []
        for spans in batch["spans"].to_pylist():
            out = []
            for start, end in sorted((s["start"], s["end"]) for s in spans):
                if out and start <= out[-1][1]:
                    out[-1][1] = max(out[-1][1], end)
                else:
                    out.append([start, end])
            merged.append([x for span in out for x in span])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(merged, pa.list_(pa.int32()))], ["doc_id", "bounds"])


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        sizes, removed, texts = [], [], []
        for text, bounds in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["bounds"].to_pylist()):
            words = (text or b"").split()
            sizes.append(len(words))
            for end, start in zip(*[iter(reversed(bounds or []))] * 2):
                del words[start:end]
            removed.append(sizes[-1] - len(words))
            texts.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "text"],
        )


def remove_repeated_passages(documents: DataFrame, size: int = 13) -> DataFrame:
    """Documents without the passages that a document with a smaller id also has.

    Words are runs of anything but white space. Every window of ``size`` words
    is compared as the input has it, not as it is after other removals; a window
    repeated within one document only is kept.

    Returns one row per row of ``documents``: doc_id, n_words and n_removed
    (words before, and removed) and text (the kept words, joined by one space).
    A null text counts as empty. doc_id must not be null. Rows with an equal
    doc_id count as one document. Other columns are ignored.
    """
    texts = documents.select("doc_id", "text")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + total // BUCKET_BYTES
    repeated = (
        texts.mapInArrow(_pack(size, buckets), _PACKED)
        .repartition(buckets, "bucket")
        .mapInArrow(_repeated_spans(size), _SPANS)
    )
    spans = repeated.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    bounds = stored(spans.mapInArrow(_merged, "doc_id long, bounds array<int>"), "repeated-spans")
    return texts.join(small(bounds, 80), "doc_id", "left").mapInArrow(
        _without_spans, "doc_id long, n_words long, n_removed long, text string"
    )
