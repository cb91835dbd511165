"""Phrases of each language whose words belong together, with exact counts.

Counting all phrases of up to four words is sorting: once the suffixes of all word
sequences are in order, equal beginnings lie next to each other. This is done
in two passes over the texts.

1. All words and pairs of neighbours are counted by fingerprint. Most pairs are rare,
   and no phrase is more frequent than any pair in it.
2. Pointers to the suffixes that start with a frequent pair, each cut before its
   first rare pair, travel to the bucket of their leading words. There a multikey
   quicksort puts them in order word by word: pointers are parted into smaller,
   equal and larger by the word at the current depth, and only equal ones go on to
   the next word. The size of an equal part is the count of the phrase that its
   pointers share. A part below the least count is abandoned.

What a chunk of texts has more than once is sent once, with its number. Suffixes
under a very frequent pair are dealt to many buckets instead of one; their parts
are never abandoned, and Spark adds up the counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import first_of_each, stored
from tarmac.llm.words import Words, chunks, mix, range_hashes, spread, words_of

LONGEST = 4
#: Text per bucket: a bucket's pointers are sorted in one task's memory.
BUCKET_BYTES = 4_000_000
#: Suffixes under a pair with at least this count are dealt to several buckets.
CROWDED = 200_000
SALTS = 64
#: Frequent fingerprints are remembered by this many of their bits, in one bit each; a wrong guess only costs time.
MARK_BITS = 27
#: Parts of at most so many pointers are sorted at once instead of being parted further.
SMALL_PART = 2_000
UNKNOWN = "und"

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD = ~_BREAKS
_WORD[[0x20, 0x09]] = False

_COUNTS = "bucket int, keys binary, counts binary"
_SUFFIXES = "bucket int, crowded boolean, names array<string>, langs binary, words binary, sizes binary, counts binary"
_PHRASES = "lang string, phrase string, n long"


def _words(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words with fingerprints by language, how many follow each one in its piece of text (itself included), and each one's text."""
    words = words_of(batch["text"], _WORD)
    owner = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
    words.hashes = mix(words.hashes + batch["lang_key"].to_numpy().view(np.uint64)[owner])
    breaks = np.append(0, np.cumsum(_BREAKS[words.data]))
    last = np.ones(len(owner), bool)
    last[:-1] = (owner[1:] != owner[:-1]) | (breaks[words.starts[1:]] != breaks[words.ends[:-1]])
    ends = np.flatnonzero(last)
    return words, ends[np.cumsum(last) - last] - np.arange(len(owner)) + 1, owner


def _groups(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of each run of equal values."""
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else []
    return zip(begins, np.append(begins[1:], len(keys)))


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary(), "array<string>": pa.list_(pa.string())}
    names, kinds = zip(*(field.split() for field in schema.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c, types[k]) for c, k in zip(zip(*rows), kinds)], list(names))


def _leading(buckets: int):
    """Fingerprints of the words and pairs of each chunk, with their numbers, by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            words, room, _ = _words(batch)
            if not len(room):
                continue
            pairs = np.flatnonzero(room > 1)
            every = np.arange(len(room))
            keys = np.concatenate([range_hashes(words.hashes, every, every + 1), range_hashes(words.hashes, pairs, pairs + 2)])
            keys, counts = np.unique(keys, return_counts=True)
            bucket = _bucket(keys, buckets)
            counts = counts.astype(np.int32)
            yield _batch([(int(bucket[a]), keys[a:b].tobytes(), counts[a:b].tobytes()) for a, b in _groups(bucket)], _COUNTS)

    return run


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Fingerprints in order have buckets in order."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def _frequent(least: int):
    """Fingerprints with at least the given count among all chunks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(np.frombuffer(k.as_buffer(), np.uint64), np.frombuffer(c.as_buffer(), np.int32)) for b in batches for k, c in zip(b["keys"], b["counts"])]
        if not parts:
            return
        keys, counts = (np.concatenate(p) for p in zip(*parts))
        parts.clear()
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        total = np.add.reduceat(counts.astype(np.int64), begins)
        enough = total >= least
        yield pa.RecordBatch.from_arrays([pa.array(keys[begins[enough]].view(np.int64)), pa.array(total[enough])], ["key", "n"])

    return run


def _marks(frequent: DataFrame, least: int) -> np.ndarray:
    """One bit for each value of the leading ``MARK_BITS`` bits: whether a fingerprint with that count has them."""
    place = F.shiftrightunsigned("key", 64 - MARK_BITS)
    block, bit = F.shiftrightunsigned(place, 5), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 32).cast("int"))
    found = frequent.where(F.col("n") >= least).groupBy(block.alias("block")).agg(F.bit_or(bit).alias("bits")).toArrow()
    marks = np.zeros(1 << (MARK_BITS - 5), np.uint32)
    marks[found["block"].to_numpy()] = found["bits"].to_numpy().astype(np.uint32)
    return marks


def _marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - MARK_BITS)
    return (marks[place >> np.uint64(5)] >> (place & np.uint64(31)).astype(np.uint32)) & np.uint32(1) > 0


def _route(buckets: int, shared):
    """Send the words and suffixes worth counting to the bucket of their leading words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, crowded = shared.value
        for batch in chunks(batches, "text"):
            words, room, owner = _words(batch)
            if not len(room):
                continue
            names, lang = np.unique(np.array(batch["lang"].to_pylist(), object), return_inverse=True)
            names, lang = names.tolist(), lang[owner].astype(np.uint16)  # a chunk has fewer texts than that can tell apart
            salt = words.hashes[0] % np.uint64(SALTS)
            totals = np.bincount(lang, minlength=len(names)).astype(np.int32)
            rows = [(int(salt) % buckets, False, names, b"", b"", b"", totals.tobytes())]
            every = np.arange(len(room))
            single = range_hashes(words.hashes, every, every + 1)
            pair = range_hashes(words.hashes, every, np.minimum(every + 2, len(room)))
            linked = np.append((room > 1) & _marked(frequent, pair), np.zeros(LONGEST, bool))
            size = np.ones(len(room), np.int64)
            for depth in range(1, LONGEST):
                size += linked[depth - 1 : depth - 1 + len(room)] & (size == depth)
            alone, longer = np.flatnonzero(_marked(frequent, single)), np.flatnonzero(size > 1)
            at = np.append(alone, longer)
            size = np.append(np.ones(len(alone), np.int64), size[longer])
            lead = np.append(single[alone], pair[longer])
            keys, first, counts = np.unique(range_hashes(words.hashes, at, at + size), return_index=True, return_counts=True)
            at, size, lead = at[first], size[first], lead[first]
            dealt = _marked(crowded, lead)
            lead = np.where(dealt, mix(keys + salt), lead)
            bucket = _bucket(mix(lead), buckets)
            group = bucket.astype(np.int64) * 2 + dealt
            order = np.argsort(group, kind="stable")
            at, size, counts, group = at[order], size[order], counts[order].astype(np.int32), group[order]
            own = spread(at, size)
            lengths = words.ends[own] - words.starts[own] + 1
            ends = np.cumsum(lengths)
            data = np.append(words.data, np.uint8(32))[spread(words.starts[own], lengths)]
            data[ends - 1] = 32
            ends, last = np.append(0, ends), np.append(0, np.cumsum(size))
            for a, b in _groups(group):
                text = data[ends[last[a]] : ends[last[b]]].tobytes()
                bucket, dealt = divmod(int(group[a]), 2)
                rows.append((bucket, dealt == 1, names, lang[at[a:b]].tobytes(), text, size[a:b].astype(np.uint8).tobytes(), counts[a:b].tobytes()))
            yield _batch(rows, _SUFFIXES)

    return run


def equal_parts(columns: np.ndarray, counts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All beginnings that pointers share, by multikey quicksort: a pointer to each, its length, and its count.

    ``columns[d]`` is the fingerprint of each pointer's word at depth d, and 0 after
    its last word. Beginnings with a smaller total than ``least`` are left out.
    """
    found = [np.zeros((3, 0), np.int64)]
    parts = [(np.arange(len(counts)), 0)]
    while parts:
        rows, depth = parts.pop()
        if counts[rows].sum() < least or not len(rows):
            continue
        if len(rows) <= SMALL_PART:
            order = rows[np.lexsort(columns[depth:, rows][::-1])]
            new = np.zeros(len(order), bool)
            new[0] = True
            for d in range(depth, len(columns)):
                words = columns[d][order]
                new[1:] |= words[1:] != words[:-1]
                begins = np.flatnonzero(new)
                total = np.add.reduceat(counts[order].astype(np.int64), begins)
                enough = (total >= least) & (words[begins] > 0)
                found.append(np.stack([order[begins[enough]], np.full(enough.sum(), d + 1), total[enough]]))
            continue
        words = columns[depth][rows]
        middle = np.sort(words[:: 1 + len(words) // 64])
        pivot = middle[len(middle) // 2]
        equal = rows[words == pivot]
        parts += [(rows[words < pivot], depth), (rows[words > pivot], depth)]
        total = counts[equal].sum()
        if pivot and total >= least:
            found.append(np.array([[equal[0]], [depth + 1], [total]]))
            if depth + 1 < len(columns):
                parts.append((equal, depth + 1))
    return tuple(np.concatenate(found, axis=1))


def _pointers(batch: pa.RecordBatch, languages: dict[str, int]) -> tuple:
    """Of each suffix in some packed rows: word fingerprints by depth, count, language, and the bytes at which it starts and its words end."""
    packed = b"".join(batch["words"].to_pylist())
    words = words_of(pa.array([packed], pa.binary()).cast(pa.string()), _WORD)
    unpacked = lambda name, kind: np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in batch[name]])
    sizes, counts = unpacked("sizes", np.uint8).astype(np.int64), unpacked("counts", np.int32)
    numbers = [[languages.setdefault(name, len(languages)) for name in names] for names in batch["names"].to_pylist()]
    own = [np.array(n)[np.frombuffer(x.as_buffer(), np.uint16)] for n, x in zip(numbers, batch["langs"])]
    lang = np.concatenate(own).astype(np.int32)
    first = np.cumsum(sizes) - sizes
    columns, ends = np.zeros((LONGEST, len(sizes)), np.uint64), np.zeros((LONGEST, len(sizes)), np.int32)
    for depth in range(LONGEST):
        longer = sizes > depth
        columns[depth, longer] = words.hashes[first[longer] + depth]
        ends[depth, longer] = words.ends[first[longer] + depth]
    # A suffix of one word stands for all occurrences of that word; longer ones don't count for it.
    columns[0] = mix(columns[0] + 2 * lang.astype(np.uint64) + (sizes == 1))
    return columns, ends, words.starts[first].astype(np.int32), counts, lang, sizes == 1, packed


def _sort(least: int):
    """Count the phrases of a bucket; those of crowded pairs only in part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages: dict[str, int] = {}
        parts: dict[bool, list[tuple]] = {True: [], False: []}
        words_in: Counter[str] = Counter()
        for batch in chunks(batches, "words"):
            totals = pc.equal(pc.binary_length(batch["sizes"]), 0)
            for row in batch.filter(totals).to_pylist():
                words_in.update(dict(zip(row["names"], np.frombuffer(row["counts"], np.int32).tolist())))
            for crowded, rows in parts.items():
                own = batch.filter(pc.and_(pc.equal(batch["crowded"], crowded), pc.invert(totals)))
                if own.num_rows:
                    rows.append(_pointers(own, languages))
        if words_in:
            yield _batch([(lang, None, n) for lang, n in words_in.items()], _PHRASES)
        names = list(languages)
        for crowded, rows in parts.items():
            if not rows:
                continue
            *arrays, texts = zip(*rows)
            rows.clear()
            text = np.repeat(np.arange(len(texts)), [len(c) for c in arrays[3]])
            columns, ends, starts, counts, lang, alone = (np.concatenate(a, axis=-1) for a in arrays)
            del arrays
            pointer, size, total = equal_parts(columns, counts, 1 if crowded else least)
            kept = (size == 1) == alone[pointer]
            pointer, size, total = pointer[kept], size[kept], total[kept]
            if len(pointer):
                bounds = zip(text[pointer].tolist(), starts[pointer].tolist(), ends[size - 1, pointer].tolist())
                found = [texts[i][a:b].decode() for i, a, b in bounds]
                yield _batch([*zip([names[i] for i in lang[pointer]], found, total.tolist())], _PHRASES)

    return run


def count_phrases(documents: DataFrame, least: int = 30) -> DataFrame:
    """Count of each phrase of one to four words with at least ``least`` occurrences in its language.

    Columns lang, phrase (words joined by one space) and n; the row without a phrase
    counts all words of its language. Phrases don't reach over punctuation or line
    breaks. A null lang counts as ``und``, a null text as empty; other columns are ignored.
    """
    lang = F.coalesce("lang", F.lit(UNKNOWN))
    texts = documents.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_key"), "text")
    buckets = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES
    leading = texts.mapInArrow(_leading(buckets), _COUNTS).repartition(buckets, "bucket")
    frequent = stored(leading.mapInArrow(_frequent(least), "key long, n long"), "frequent-pairs")
    marks = documents.sparkSession.sparkContext.broadcast((_marks(frequent, least), _marks(frequent, CROWDED)))  # of fixed size
    suffixes = texts.mapInArrow(_route(buckets, marks), _SUFFIXES).repartition(buckets, "bucket")
    counts = suffixes.mapInArrow(_sort(least), _PHRASES).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return stored(counts.where((F.col("n") >= least) | F.col("phrase").isNull()), "phrase-counts")


def _part(words: str, start: int | Column, size: int | Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def collocations(documents: DataFrame, least: int = 30, first: int = 2000, percent: int = 80) -> DataFrame:
    """The ``first`` phrases of each language that hold together best.

    A phrase of two to four words with count a is cut after each of its words; with
    l and r the counts of both parts, the lowest floor(2,000,000 a / (l + r)) is its
    score. A phrase is left out if a longer frequent one contains it and
    has at least ``percent`` of its count.

    Columns: lang, rank (by score, then a, both descending, then phrase), phrase, a,
    l, r, n (all words of the language) and score. Input as in :func:`count_phrases`.
    """
    counts = count_phrases(documents, least)
    known = counts.where("phrase is not null")
    phrases = known.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words")).where("size > 1")

    inside = phrases.where("size > 2").select("lang", "words", "size", "n", F.explode(F.expr("sequence(2, size - 1)")).alias("length"))
    inside = inside.select("lang", "words", "n", "length", F.explode(F.expr("sequence(1, size - length + 1)")).alias("start"))
    longer = inside.groupBy("lang", _part("words", F.col("start"), F.col("length")).alias("phrase")).agg(F.max("n").alias("longer"))

    number = lambda name: F.col(name).cast("decimal(20,0)")  # products may not fit 64 bits
    left = phrases.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (number("longer") * 100 < number("n") * percent))
    cuts = left.select("lang", "phrase", F.col("n").alias("a"), "words", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k", _part("words", F.lit(1), F.col("k")).alias("head"), _part("words", F.col("k") + 1, F.col("size") - F.col("k")).alias("tail")
    )
    parts = known.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    cuts = cuts.join(parts, ["lang", "head"]).join(parts.withColumnsRenamed({"head": "tail", "l": "r"}), ["lang", "tail"])
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")

    best = first_of_each(scored, "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")], first, share="phrase", shares=16)
    return best.join(counts.where("phrase is null").select("lang", F.col("n")), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
