"""Removal of lines that an earlier line repeats, exactly or with one word changed.

Near copies are found by a deletion-neighbourhood join. If two lines differ in one
word, leaving out that word makes them equal; if one has a word more, leaving it out
gives the other. So each line emits the fingerprint of every variant with one word
left out, and an equi-join on variants finds all lines within one edit. Of the
lines that share a variant only the earliest is paired with the others, so a
variant common to many lines costs one pair for each.

Most lines have no near copy. Before variants are made, lines are compared by
halves: one edit leaves the first or the last half of a line as it is, so a line
none of whose halves occurs in another line is settled.

By default, short lines are compared for exact copies only. With one word of a few
changed, they mostly say something else, and any two lines of one word would count as
near copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.tables import packed, small, stored, unpacked
from tarmac.llm.words import Words, chunks, mix, range_hashes, without_one, words_of


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Words]:
    """Text index and number of each line, and the words of all lines."""
    lines = [(t or "").split("\n") for t in texts.to_pylist()]
    counts = np.array([len(x) for x in lines])
    number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(np.arange(len(lines)), counts), number, words_of(pa.array([x for t in lines for x in t], pa.string()), lower=False)


def _summaries(batches: Iterator[pa.RecordBatch], least_near_words: int) -> Iterator[pa.RecordBatch]:
    """Fingerprints of every line with words, and of the halves of those that may have near copies."""
    for batch in chunks(batches, "text"):
        owner, number, words = _lines(batch["text"])
        size = np.diff(words.first)
        kept = np.flatnonzero(size)
        start, size = words.first[:-1][kept], size[kept]
        whole = range_hashes(words.hashes, start, start + size)
        long = size >= least_near_words
        ends = np.append(0, 4 * np.cumsum(long)).astype(np.int32)
        start, size = start[long], size[long]
        halves = []
        for shorter in (size, size - 1):  # as the shorter and as the longer line of a pair
            half, salt = shorter // 2, mix(shorter.astype(np.uint64))
            halves.append(range_hashes(words.hashes, start, start + half) ^ salt)
            halves.append(mix(range_hashes(words.hashes, start + size - (shorter - half), start + size)) ^ salt)
        doc = batch["doc_id"].to_numpy(zero_copy_only=False)[owner[kept]]
        flat = np.array(halves).T.ravel().view(np.int64)
        lists = pa.ListArray.from_arrays(ends, flat)
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc, pa.int64()), pa.array(number[kept], pa.int32()), pa.array(whole.view(np.int64)), lists], ["doc_id", "number", "line", "halves"]
        )


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the chosen lines of each document, and the variants with one word left out."""
    for batch in chunks(batches, "text"):
        owner, number, words = _lines(batch["text"])
        chosen = {(i, n) for i, numbers in enumerate(batch["numbers"].to_pylist()) for n in numbers}
        rows: list[tuple] = []
        for i, (doc, n) in enumerate(zip(owner.tolist(), number.tolist())):
            if (doc, n) in chosen:
                own = words.hashes[words.first[i] : words.first[i + 1]]
                whole = range_hashes(own, np.array([0]), np.array([len(own)]))[0]
                rows.append((whole.view(np.int64), own.view(np.int64), without_one(own).view(np.int64)))
        if rows:
            line, own, keys = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(line, pa.int64()), pa.array(own, pa.list_(pa.int64())), pa.array(keys, pa.list_(pa.int64()))], ["line", "words", "variants"]
            )


def near_copies(texts: DataFrame, first: DataFrame) -> DataFrame:
    """Lines with an earlier line within one edit.

    ``first`` has each distinct line with its earliest place (first) and its halves;
    a line without halves has no near copies.
    """
    first = first.where("size(halves) > 0")
    alone = (
        first.select("line", F.explode(F.array_distinct("halves")).alias("half"))
        .groupBy("half").agg(F.min("line").alias("line"), F.max("line").alias("last")).where("line = last")
        .groupBy("line").agg(F.count("*").alias("alone"))
    )
    open_lines = stored(
        first.join(alone, "line", "left").where("coalesce(alone, 0) < size(array_distinct(halves))").select("line", "first"), "open-lines"
    )
    places = stored(open_lines.groupBy("first.doc_id").agg(F.collect_list("first.number").alias("numbers")), "open-places")
    wanted = texts.join(small(places, 60), "doc_id").select("text", "numbers")
    lines = stored(
        wanted.mapInArrow(_variants, "line long, words array<long>, variants array<long>").dropDuplicates(["line"]).join(open_lines, "line"), "variants"
    )
    variants = lines.select("line", "first", F.posexplode("variants").alias("at", "variant"))

    # One word changed: the same variant with the word left out at the same place.
    earliest = variants.groupBy("variant", "at").agg(F.min(F.struct("first", "line")).alias("other"), F.count("*").alias("n")).where("n > 1")
    changed = variants.join(earliest, ["variant", "at"]).where("other.first < first").select("line", "at", F.col("other.line").alias("other"))
    # One word more: the variant is the other line. Either of the two may be the earlier one.
    whole = lines.select(F.col("line").alias("variant"), F.col("first").alias("whole_first"))
    longer = variants.join(whole, "variant")
    added = longer.where("whole_first < first").select("line", "at", F.col("variant").alias("other"))
    removed = (
        longer.where("first < whole_first").groupBy("variant").agg(F.min(F.struct("first", "line", "at")).alias("o"))
        .select(F.col("variant").alias("line"), "o.at", F.col("o.line").alias("other"))
    )
    pairs = changed.unionByName(added).unionByName(removed)
    own, other = lines.select("line", F.col("words").alias("a")), lines.select(F.col("line").alias("other"), F.col("words").alias("b"))
    cut_a, cut_b = (f"concat(slice({x}, 1, at), slice({x}, at + 2, size({x})))" for x in "ab")
    within_one = F.expr(f"case when size(a) = size(b) then {cut_a} = {cut_b} when size(a) > size(b) then {cut_a} = b else a = {cut_b} end")
    return pairs.join(own, "line").join(other, "other").where(within_one).select("line").distinct()


def _without(schema: T.StructType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            texts, removed = batch["text"].to_pylist(), []
            for i, numbers in enumerate(batch["repeated_line_numbers"].to_pylist()):
                numbers = set(numbers or ())
                removed.append(len(numbers))
                if numbers:
                    texts[i] = "\n".join(line for n, line in enumerate(texts[i].split("\n")) if n not in numbers)
            new = {"text": pa.array(texts, pa.string()), "lines_removed": pa.array(removed, pa.int64())}
            yield pa.RecordBatch.from_arrays([new[n] if n in new else batch[n] for n in schema.names], schema.names)

    return run


def remove_repeated_lines(documents: DataFrame, least_near_words: int = 8) -> DataFrame:
    """Documents without the lines that an earlier line repeats.

    Lines end at \\n and count as sequences of words; those without words stay. A line
    goes if a line before it, in order of doc_id and place, has the same words, or if
    both have ``least_near_words`` words or more and differ by one word changed, added
    or left out; with 1, every line is compared for near copies.
    All lines are judged on the input, so the earliest of some copies always stays.

    Keeps the rows and columns of ``documents`` and adds lines_removed; a column
    of that name is replaced. A null text stays null. doc_id must be unique and not null.
    """
    texts = documents.select("doc_id", "text")
    lines = stored(texts.mapInArrow(lambda batches: _summaries(batches, least_near_words), "doc_id long, number int, line long, halves array<long>"), "lines")
    first = stored(
        lines.groupBy("line").agg(F.min(F.struct("doc_id", "number")).alias("first"), F.first("halves").alias("halves"), F.count("*").alias("n")),
        "distinct-lines",
    )
    near = small(stored(near_copies(texts, first), "near-copies"), 40).withColumn("near", F.lit(True))
    # Most lines occur once and have no near copy, so few are looked up.
    verdict = stored(first.select("line", "first", "n").join(near, "line", "left").where("near or n > 1").drop("n"), "repeated-lines")
    repeats = (
        lines.select("doc_id", "number", "line").join(small(verdict, 60), "line")
        .where("near or first.doc_id <> doc_id or first.number <> number")
        .groupBy("doc_id").agg(F.collect_list("number").alias("repeated_line_numbers"))
    )
    kept = documents.drop("lines_removed")
    joined = packed(kept).join(repeats, "doc_id", "left")
    schema = T.StructType([*joined.select("text", "given_columns").schema, T.StructField("lines_removed", T.LongType())])
    return unpacked(joined.mapInArrow(_without(schema), schema), kept.columns, "lines_removed")
