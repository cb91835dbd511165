"""SentencePiece encoding and decoding of whole texts.

Texts are cut into units that no piece can cross (in most models a word with the
space before it), and each distinct unit is encoded once and remembered, up to a
bound on memory. Encoding is a
lattice: the substrings of all units up to the longest piece are joined with the
piece table by fingerprint, which gives the edges; a Viterbi fold then goes
through the units by position, all units at once, and keeps for each position
the last piece of the best encoding that ends there.

In a byte-pair model the order of merges decides, not a sum of scores. There an
edge is open only if merging its two neighbours' characters from scratch would
leave a boundary between them. Exactly one open edge then ends at each
position, and the path is the one that the merges produce.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tarmac.llm.words import chunks, mix, range_hashes, spread

SPACE = "▁"  # stands for a space within pieces
_NEVER = np.int64(2**40)
_FIRST_BITS = 20
#: A task forgets the units that it has encoded once they have more ids than this.
MOST_KNOWN_IDS = 2_000_000
#: Text that is encoded at a time; the lattice takes a few hundred bytes for each character of new units.
CHUNK_BYTES = 400_000


def _merge(parts: list[int], pairs: dict[tuple[int, int], int], rank: np.ndarray) -> tuple[list[int], tuple[int, int] | None]:
    """Merge neighbours, best rank first and leftmost among equals; also the two parts of the last merge."""
    last = None
    while True:
        found = [(rank[m], i, m) for i, pair in enumerate(zip(parts, parts[1:])) if (m := pairs.get(pair)) is not None]
        if not found:
            return parts, last
        _, i, merged = heapq.nsmallest(1, found)[0]
        last = (parts[i], parts[i + 1])
        parts = [*parts[:i], merged, *parts[i + 2 :]]


class KnownUnits:
    """Ids of the units encoded so far, by the fingerprint of each unit."""

    def __init__(self):
        self.keys = np.zeros(0, np.uint64)  # sorted
        self.starts, self.counts, self.ids = np.zeros((3, 0), np.int64)

    def missing(self, keys: np.ndarray) -> np.ndarray:
        """Which of some sorted fingerprints are not known."""
        return ~np.isin(keys, self.keys, assume_unique=True)

    def add(self, keys: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        """Remember units whose ids lie one after the other."""
        every = np.append(self.keys, keys)
        order = np.argsort(every, kind="stable")
        self.keys = every[order]
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(counts) - counts)[order]
        self.counts = np.append(self.counts, counts)[order]
        self.ids = np.append(self.ids, ids)


@dataclass
class PieceTable:
    """The pieces of a byte-pair model with byte fallback, as arrays for joins by fingerprint."""

    texts: list[bytes]  # what each id decodes to
    by_length: dict[int, tuple[np.ndarray, np.ndarray]]  # characters: sorted fingerprints, ids
    present: np.ndarray  # by the first bits of a fingerprint: whether any piece has them
    rank: np.ndarray  # merge order; -1 for what is never merged
    parts: np.ndarray  # the two pieces that each piece is merged from
    pair_keys: np.ndarray  # sorted left * size + right of all pairs that merge
    pair_ranks: np.ndarray
    bytes_from: np.ndarray  # id of each byte

    @classmethod
    def load(cls, path: str) -> PieceTable:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        ids = {names[i]: i for i in plain}
        rank = np.full(size + 1, -1, np.int64)
        order = sorted((i for i in plain if len(names[i]) > 1), key=lambda i: -model.get_score(i))
        rank[order] = np.arange(len(order))
        pairs = {
            (ids[name[:k]], ids[name[k:]]): i
            for name, i in ids.items() for k in range(1, len(name)) if name[:k] in ids and name[k:] in ids
        }
        parts, usable = np.full((size + 1, 2), -1, np.int64), []
        for name, i in ids.items():
            if len(name) == 1:
                usable.append(i)
            elif all(c in ids for c in name):
                merged, last = _merge([ids[c] for c in name], pairs, rank)
                if merged == [i]:
                    usable.append(i)
                    parts[i] = last
        by_length = {}
        for length in sorted({len(names[i]) for i in usable}):
            own = np.array([i for i in usable if len(names[i]) == length])
            codes = _codes("".join(names[i] for i in own))
            starts = np.arange(len(own)) * length
            hashes = range_hashes(mix(codes), starts, starts + length)
            by_length[length] = np.sort(hashes), own[np.argsort(hashes)]
        present = np.zeros(1 << _FIRST_BITS, bool)
        present[np.concatenate([h for h, _ in by_length.values()]) >> np.uint64(64 - _FIRST_BITS)] = True
        keys = np.array([a * (size + 1) + b for a, b in pairs], np.int64)
        ranks = rank[np.array(list(pairs.values()))]
        order = np.argsort(keys)
        bytes_from = np.full(256, model.unk_id(), np.int64)
        texts = [name.replace(SPACE, " ").encode() for name in names]
        for i in range(size):
            if model.is_byte(i):
                bytes_from[int(names[i][3:5], 16)] = i
                texts[i] = bytes([int(names[i][3:5], 16)])
            elif model.is_control(i) or model.is_unused(i):
                texts[i] = b""
        return cls(texts, by_length, present, rank, parts, keys[order], ranks[order], bytes_from)

    def separate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the characters of two adjacent pieces leaves exactly these two.

        Merges are undone from the last to the first. Wherever the two pieces
        then at the boundary would merge before the merge that was undone, the
        boundary doesn't last.
        """
        left, right = left.copy(), right.copy()
        result, limit = np.ones(len(left), bool), np.full(len(left), _NEVER)
        open_ = np.arange(len(left))
        while len(open_):
            a, b = left[open_], right[open_]
            key = a * len(self.rank) + b
            at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            crossed = (self.pair_keys[at] == key) & (self.pair_ranks[at] < limit[open_])
            result[open_[crossed]] = False
            made = np.maximum(self.rank[a], self.rank[b])
            go_on = ~crossed & (made >= 0)
            open_, a, b = open_[go_on], a[go_on], b[go_on]
            undo_left = self.rank[a] > self.rank[b]
            limit[open_] = np.where(undo_left, self.rank[a], self.rank[b] + 1)  # of equal merges the left one is first
            left[open_] = np.where(undo_left, self.parts[a, 1], a)
            right[open_] = np.where(undo_left, b, self.parts[b, 0])
        return result

    def encode_units(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some units of a text, one unit after the other, and the number of ids of each."""
        codes = codes[spread(starts, lengths)]
        first = np.cumsum(lengths) - lengths
        offset = np.arange(len(codes)) - np.repeat(first, lengths)
        left = np.repeat(lengths, lengths) - offset
        values = mix(codes)
        unknown = len(self.rank) - 1

        # Edges: one for every character, and one for every substring that is a piece.
        edges = []
        for length, (hashes, ids) in self.by_length.items():
            at = np.flatnonzero(left >= length)
            key = range_hashes(values, at, at + length)
            if length > 1:  # few substrings are pieces
                likely = self.present[key >> np.uint64(64 - _FIRST_BITS)]
                at, key = at[likely], key[likely]
            place = np.minimum(np.searchsorted(hashes, key), len(hashes) - 1)
            found = hashes[place] == key
            if length == 1:
                edges.append((at, at + 1, np.where(found, ids[place], unknown)))
            else:
                edges.append((at[found], at[found] + length, ids[place[found]]))
        begin, end, piece = (np.concatenate(e) for e in zip(*edges))

        # Fold over positions: an edge counts if it leaves a boundary to the piece that ends where it begins.
        last, back = np.full(len(codes) + 1, -1, np.int64), np.zeros(len(codes) + 1, np.int64)
        step = offset[end - 1]
        order = np.argsort(step, kind="stable")
        begin, end, piece = begin[order], end[order], piece[order]
        bounds = np.searchsorted(step[order], np.arange(step.max() + 2)) if len(step) else [0]
        for a, b in zip(bounds[:-1], bounds[1:]):
            at, to, new = begin[a:b], end[a:b], piece[a:b]
            inner = offset[at] > 0
            valid = ~inner
            valid[inner] = self.separate(last[at[inner]], new[inner])
            last[to[valid]], back[to[valid]] = new[valid], at[valid]

        chosen = np.full(len(codes), -1, np.int64)
        at = first + lengths
        stop = first
        while len(at):
            chosen[back[at]] = last[at]
            at = back[at]
            at, stop = at[at > stop], stop[at > stop]
        used = np.flatnonzero(chosen >= 0)
        ids, unit = chosen[used], np.searchsorted(first, used, side="right") - 1
        raw = np.flatnonzero(ids == unknown)
        if len(raw):
            texts = [chr(c).encode("utf-8", "replace") for c in codes[used[raw]]]
            size = np.ones(len(ids), np.int64)
            size[raw] = [len(t) for t in texts]
            ids, unit = np.repeat(ids, size), np.repeat(unit, size)
            ids[ids == unknown] = self.bytes_from[np.frombuffer(b"".join(texts), np.uint8)]
        return ids, np.bincount(unit, minlength=len(lengths))

    def encode(self, texts: list[str | None], known: KnownUnits) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one text after the other, and the number of ids of each; new units become known."""
        marked = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
        sizes = np.array([len(t) for t in marked])
        codes = _codes("".join(marked))
        if not len(codes):
            return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
        space = codes == ord(SPACE)
        cut = np.zeros(len(codes), bool)
        cut[1:] = space[1:] & ~space[:-1]
        begins = np.cumsum(sizes) - sizes
        cut[begins[sizes > 0]] = True
        starts = np.flatnonzero(cut)
        lengths = np.diff(np.append(starts, len(codes)))
        keys, own, which = np.unique(range_hashes(mix(codes), starts, starts + lengths), return_index=True, return_inverse=True)
        new = known.missing(keys)
        if new.any():
            known.add(keys[new], *self.encode_units(codes, starts[own[new]], lengths[own[new]]))
        at = np.searchsorted(known.keys, keys)[which]
        per_unit = known.counts[at]
        totals = np.append(0, np.cumsum(per_unit))
        first = np.searchsorted(starts, np.append(begins, len(codes)))
        return known.ids[spread(known.starts[at], per_unit)], np.diff(totals[first])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts of id sequences that lie one after the other."""
        lengths = np.array([len(t) for t in self.texts])
        data = np.frombuffer(b"".join(self.texts), np.uint8)
        out = data[spread((np.cumsum(lengths) - lengths)[ids], lengths[ids])].tobytes()
        ends = np.append(0, np.cumsum(lengths[ids]))[np.append(0, np.cumsum(counts))]
        return [out[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in zip(ends[:-1], ends[1:])]


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


def model_path(name: str = "piece_bpe_32k.model") -> str:
    """A model file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _replaced(documents: DataFrame, **types: T.DataType) -> T.StructType:
    kept = [T.StructField(f.name, f.dataType, True) for f in documents.schema if f.name not in types]
    return T.StructType([*kept, *(T.StructField(n, t, True) for n, t in types.items())])


def _with(batch: pa.RecordBatch, schema: T.StructType, **columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([columns[n] if n in columns else batch[n] for n in schema.names], schema.names)


def encode_texts(documents: DataFrame, model: str) -> DataFrame:
    """Add token_ids, the SentencePiece ids of the column text, and n_tokens.

    The ids equal those of the SentencePiece library for a byte-pair model with
    byte fallback. A null or empty text has no ids. Other columns stay; columns
    with the new names are replaced.
    """
    table = documents.sparkSession.sparkContext.broadcast(PieceTable.load(model))  # as large as the model, not the data
    schema = _replaced(documents, token_ids=T.ArrayType(T.IntegerType()), n_tokens=T.LongType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownUnits()
        for batch in chunks(batches, "text", CHUNK_BYTES):
            if len(known.ids) > MOST_KNOWN_IDS:
                known = KnownUnits()
            ids, counts = table.value.encode(batch["text"].to_pylist(), known)
            offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
            yield _with(batch, schema, token_ids=lists, n_tokens=pa.array(counts, pa.int64()))

    return documents.mapInArrow(run, schema)


def decode_texts(documents: DataFrame, model: str) -> DataFrame:
    """Add decoded, the text of the ids in the column token_ids; null ids give an empty text."""
    table = documents.sparkSession.sparkContext.broadcast(PieceTable.load(model))
    schema = _replaced(documents, decoded=T.StringType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = part["token_ids"]
                counts = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                texts = table.value.decode(ids.flatten().to_numpy(zero_copy_only=False), counts)
                yield _with(part, schema, decoded=pa.array(texts, pa.string()))

    return documents.mapInArrow(run, schema)
