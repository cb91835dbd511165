"""Words and their fingerprints for a batch of texts at a time.

Operators that compare word sequences (near duplicates, repeated passages,
benchmark overlap) all need the words of whole texts. Here they are found and
hashed over the UTF-8 bytes of an Arrow string column with a fixed number of
array passes, so no Python code runs per word. Word separators are always
single-byte characters, so working on bytes gives the same words as working on
characters.

Fingerprints have 64 bits. Two different words or word sequences share one with
a chance of about 1 in 10^19 per compared pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

# Work on so many bytes of text at a time; one longer text is a chunk of its own.
CHUNK_BYTES = 1_000_000

_SPACES = [0x20, *range(0x09, 0x0E)]

#: Bytes of a word when words are runs of anything but white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[_SPACES] = False

#: Bytes of a word when words are runs of ASCII letters, digits and any non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[128:] = True
for _first, _last in ("09", "AZ", "az"):
    ALPHANUMERIC[ord(_first) : ord(_last) + 1] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


@dataclass
class Words:
    """The words of some texts: ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray  # the texts' bytes, lower-cased if asked for
    starts: np.ndarray  # byte at which each word starts
    ends: np.ndarray  # byte after each word
    first: np.ndarray  # index of each text's first word, and the number of words
    hashes: np.ndarray  # fingerprint of each word


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A fingerprint of ``values[start:end]`` for each pair of bounds, in time independent of their length."""
    size = 1 << int(len(values)).bit_length()
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, size)[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * _powers(_INVERSE, size)[starts] + (ends - starts).astype(np.uint64))


def without_one(values: np.ndarray) -> np.ndarray:
    """For each place, the fingerprint of the sequence with the value there left out."""
    size = 1 << int(len(values)).bit_length()
    total = np.append(np.uint64(0), np.cumsum(values * _powers(_BASE, size)[: len(values)], dtype=np.uint64))
    after = (total[-1] - total[1:]) * np.uint64(_INVERSE)  # each later value moves up by one place
    return mix(total[:-1] + after + np.uint64(len(values) - 1))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indices of some ranges, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's bounds in them; null is as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def words_of(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = True) -> Words:
    """The words of each text: the longest runs of ``word_bytes``."""
    data, bounds = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    edge = np.zeros(len(data) + 1, bool)  # texts lie end to end, so a word also ends where its text does
    edge[bounds] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    return Words(data, starts, ends, np.searchsorted(starts, bounds), range_hashes(_BYTE_VALUES[data], starts, ends))


def windows(words: Words, size: int, whole_if_shorter: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of all runs of ``size`` words within a text.

    Returns the fingerprints, the index of each run's first word, and the index
    of each text's first run with their number at the end. With
    ``whole_if_shorter``, a text of fewer words, but not none, is one run.
    """
    counts = np.diff(words.first)
    runs = np.maximum(counts - size + 1, 0)
    if whole_if_shorter:
        runs = np.where((counts > 0) & (counts < size), 1, runs)
    first = np.concatenate([[0], np.cumsum(runs)])
    starts = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], runs)
    ends = np.minimum(starts + size, np.repeat(words.first[1:], runs))
    return range_hashes(words.hashes, starts, ends), starts, first


def chunks(batches: Iterator[pa.RecordBatch], column: str, most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices with at most so many bytes of text each, whatever the texts' lengths."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_bytes(batch.column(column))[1][1:]
        at = 0
        while at < batch.num_rows:
            base = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, base + most, side="right")))
            yield batch.slice(at, end - at)
            at = end
