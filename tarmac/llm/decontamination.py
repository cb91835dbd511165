"""Finding and removing benchmark items in training documents.

The words of all benchmark items form a generalised suffix automaton: a small
graph that accepts every run of words of any item. Documents are streamed through
it word by word; the automaton gives the length of the longest run that ends at
each word and also occurs in an item. Words that no item has lead back to
the start, so only stretches of known words are walked.

Benchmarks larger than a block are cut into blocks, each with an automaton of its
own, built in a task. The documents pass one automaton after the other and are stored
in between, so memory is bounded for any benchmark.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.tables import packed, stored, unpacked
from tarmac.llm.words import ALPHANUMERIC, chunks, words_of

#: Benchmark text in one automaton.
BLOCK_BYTES = 2_000_000


class ItemAutomaton:
    """Generalised suffix automaton over the word fingerprints of items.

    A window is ``size`` consecutive words of an item; an item of fewer words is
    one window.
    """

    def __init__(self, items: list[tuple[int, np.ndarray]], size: int):
        self.size = size
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(item, words) for item, words in items if len(words)]
        self.known = np.unique(np.concatenate([w for _, w in items])) if items else np.zeros(0, np.uint64)
        self.shortest = min([size, *(len(w) for _, w in items)])
        coded = [(item, np.searchsorted(self.known, w).tolist()) for item, w in items]
        for _, words in coded:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: Items with the window that a state ends with, and the short items that end there.
        self.windows: dict[int, set[int]] = {}
        self.whole: dict[int, list[tuple[int, int]]] = {}
        for item, words in coded:
            for state, length in self._walk(words):
                if length >= size:
                    self.windows.setdefault(self._cut(state), set()).add(item)
            if len(words) < size:
                self.whole.setdefault(state, []).append((len(words), item))

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        state = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            exact = self.length[known] == self.length[last] + 1
            self.link[state] = known if exact else self._split(last, word, known)
        return state

    def _split(self, last: int, word: int, state: int) -> int:
        """Give the shorter runs of a state one of their own."""
        part = self._add(self.length[last] + 1, dict(self.next[state]), self.link[state])
        self.link[state] = part
        while last >= 0 and self.next[last].get(word) == state:
            self.next[last][word] = part
            last = self.link[last]
        return part

    def _add(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _cut(self, state: int) -> int:
        """The state of the last ``size`` words of a longer match."""
        while self.length[self.link[state]] >= self.size:
            state = self.link[state]
        return state

    def _walk(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """State and length of the longest match that ends at each word."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, int, set[int]]]:
        """Bounds, longest match and items of each occurrence of a window in a stretch of known words."""
        for end, (state, length) in enumerate(self._walk(words), 1):
            if length >= self.size:
                yield end - self.size, end, length, self.windows[self._cut(state)]
            while state > 0 and self.whole:
                for short, item in self.whole.get(state, ()):
                    if short <= length:
                        yield end - short, end, length, {item}
                state = self.link[state]


def _build(size: int):
    """The automaton of one block of items, as bytes."""

    def run(items: pd.DataFrame) -> pd.DataFrame:
        words = words_of(pa.array(items["text"], pa.string()), ALPHANUMERIC)
        automaton = ItemAutomaton(list(zip(items["item_id"].tolist(), np.split(words.hashes, words.first[1:-1]))), size)
        return pd.DataFrame({"block": [items["block"].iloc[0]], "automaton": [pickle.dumps(automaton)]})

    return run


def _scan(content: bytes, columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton: ItemAutomaton = pickle.loads(content)
        for batch in chunks(batches, "text"):
            words = words_of(batch["text"], ALPHANUMERIC)
            counts = np.diff(words.first)
            spans, items, longest = (batch[c].to_pylist() for c in ("spans", "items", "longest"))
            if len(automaton.known) and len(words.hashes):
                code = np.minimum(np.searchsorted(automaton.known, words.hashes), len(automaton.known) - 1)
                known = automaton.known[code] == words.hashes
                edge = np.zeros(len(known), bool)
                edge[words.first[:-1][counts > 0]] = True
                edge[1:] |= known[1:] != known[:-1]
                starts = np.flatnonzero(edge)
                ends = np.append(starts[1:], len(known))
                wanted = known[starts] & (ends - starts >= automaton.shortest)
                starts, ends = starts[wanted], ends[wanted]
                owners = np.searchsorted(words.first, starts, side="right") - 1
                for start, end, doc in zip(starts.tolist(), ends.tolist(), owners.tolist()):
                    base = start - int(words.first[doc])
                    for low, high, length, found in automaton.matches(code[start:end].tolist()):
                        spans[doc] += [base + low, base + high]
                        items[doc] = found.union(items[doc])
                        longest[doc] = max(longest[doc], length)
            found = {
                "n_words": pa.array(counts, pa.int64()),
                "spans": pa.array([_union(s) for s in spans], pa.list_(pa.int32())),
                "items": pa.array([sorted(i) for i in items], pa.list_(pa.int64())),
                "longest": pa.array(longest, pa.int32()),
            }
            yield pa.RecordBatch.from_arrays([found[c] if c in found else batch[c] for c in columns], columns)

    return run


def _union(bounds: list[int]) -> list[int]:
    """Bounds of the union of spans, in order."""
    out: list[int] = []
    for start, end in sorted(zip(bounds[::2], bounds[1::2])):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, size: int = 13) -> DataFrame:
    """Add to each document what it has of a benchmark's items.

    Words are runs of letters, digits and non-ASCII characters, with A-Z
    lower-cased. A window is ``size`` consecutive words of an item; an item of
    fewer words, but not none, is one window.

    Keeps the rows and columns of ``documents`` and adds n_words, spans (bounds
    of the stretches of words that lie in any window, as start, end, start,
    end), items (ids of items with such a window), longest (words of the longest
    match) and n_hit (words in spans). Columns with these names are replaced.
    A null text has no words; items with a null id or text are left out.
    With more than one block of items, ``documents`` are written once for each.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null and text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    dealt = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    automata = stored(dealt.groupBy("block").applyInPandas(_build(size), "block long, automaton binary"), "automata")
    empty = {"n_words": F.lit(0).cast("long"), "spans": F.array().cast("array<int>"), "items": F.array().cast("array<long>"), "longest": F.lit(0)}
    found = documents.drop("n_hit").withColumns(empty)
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in found.schema])
    for block in range(blocks):
        row = automata.where(F.col("block") == block).first()  # one block at a time
        content = bytes(row["automaton"]) if row else pickle.dumps(ItemAutomaton([], size))
        found = found.mapInArrow(_scan(content, found.columns), schema)
        if block < blocks - 1:
            found = stored(found, "documents-past-block")
    covered = F.expr("aggregate(spans, 0L, (n, x) -> x - n)")  # alternating sum: ends less starts
    return found.withColumn("n_hit", covered)


def contaminated(percent: int = 5):
    """Whether a document's matched words reach a share of its words."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        texts = batch["text"].to_pylist()
        for i, bounds in enumerate(batch["cut"].to_pylist()):
            if bounds:
                text = texts[i].encode()
                words = words_of(pa.array([texts[i]]), ALPHANUMERIC)
                for end, start in zip(*[iter(reversed(bounds))] * 2):
                    after = words.starts[end] if end < len(words.starts) else len(text)
                    text = text[: words.starts[start]] + text[after:]
                texts[i] = text.decode()
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, "text", pa.array(texts, pa.string()))


def decontaminate(documents: DataFrame, benchmark: DataFrame, size: int = 13, percent: int = 5, longest: int | None = None) -> DataFrame:
    """Documents without the benchmark passages that exceed a limit.

    The matched spans of a document are cut out if they cover ``percent`` of its
    words or more, or if one match is longer than ``longest`` words (no such
    limit by default). Other documents stay as they are; documents that have no
    words left are dropped. Returns the columns of ``documents``, whatever their names.
    """
    over = contaminated(percent)
    if longest is not None:
        over = over | (F.col("longest") > longest)
    found = find_benchmark_items(packed(documents), benchmark, size)
    found = found.withColumn("cut", F.when(over, F.col("spans"))).where(~over | (F.col("n_hit") < F.col("n_words")))
    kept = found.select("text", "given_columns", "cut")
    return unpacked(kept.mapInArrow(_cut, kept.schema), documents.columns)
