"""Rearranged documents that teach a language model to fill in a missing middle.

A document is cut at two random places between its units, and its parts are put in
an order that ends with the middle. A unit is a run of ASCII letters or any other
single character, so no such word is cut in two.

The cuts are ranks in units, but texts are cut by code points. An indexable skip
list over each text's units leads from one to the other: the lowest lane has every
unit, each lane above has every ``SPAN``-th node of the lane below, and each node
carries how many units and how many code points lie between it and the next node
of its lane. The search goes along the highest lane while the units passed stay
within the rank, then on from there in the lane below, and adds up the code
points on its way. It takes a few steps per lane however long the text is, and
all texts of a batch are searched together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tarmac.llm.words import chunks, text_bytes

SPAN = 16
MARKERS = ("<P>", "<S>", "<M>")

_CUTS = StructType([StructField(name, LongType()) for name in ("n", "low", "high")])

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


@dataclass
class Lane:
    """Nodes of one height: ``first[i]:first[i + 1]`` are those of text i."""

    first: np.ndarray
    units: np.ndarray  # units from each node to the next one of its text
    chars: np.ndarray  # code points between the same nodes


def lanes_of(texts: pa.Array) -> list[Lane]:
    """The skip lists of some texts, from the lane of all units upwards."""
    data, bounds = text_bytes(texts)
    char = (data & 0xC0) != 0x80  # first byte of a code point
    letter = _LETTER[data]
    unit = char.copy()
    unit[1:] &= ~(letter[1:] & letter[:-1])
    unit[bounds[:-1][np.diff(bounds) > 0]] = True  # texts lie end to end
    starts = np.flatnonzero(unit)
    before = np.append(np.cumsum(char) - char, char.sum())
    first = np.searchsorted(starts, bounds)
    lanes = [Lane(first, np.ones(len(starts), np.int64), np.diff(before[np.append(starts, len(data))]))]
    while (np.diff(lanes[-1].first) > SPAN).any():
        below = lanes[-1]
        counts = -(-np.diff(below.first) // SPAN)
        first = np.append(0, np.cumsum(counts))
        nodes = np.repeat(below.first[:-1] - SPAN * first[:-1], counts) + SPAN * np.arange(first[-1])
        lanes.append(Lane(first, np.add.reduceat(below.units, nodes), np.add.reduceat(below.chars, nodes)))
    return lanes


def chars_before(lanes: list[Lane], ranks: np.ndarray) -> np.ndarray:
    """Code points before the unit of the given rank in each text; the rank may be the number of units."""
    node = np.zeros(len(ranks), np.int64)  # counted from each text's first node
    units, chars = np.zeros_like(node), np.zeros_like(node)
    for lane in reversed(lanes):
        node *= SPAN
        text = np.arange(len(ranks))
        while len(text):
            at = lane.first[text] + node[text]
            text, at = text[at < lane.first[text + 1]], at[at < lane.first[text + 1]]
            near = units[text] + lane.units[at] <= ranks[text]
            text, at = text[near], at[near]
            units[text] += lane.units[at]
            chars[text] += lane.chars[at]
            node[text] += 1
    return chars


@F.arrow_udf(_CUTS)
def _cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Number of units, and code points before both cuts, which fall at two random numbers modulo all places."""
    found = []
    for batch in chunks([pa.RecordBatch.from_arrays([texts, one, other], ["text", "one", "other"])], "text"):
        lanes = lanes_of(batch["text"])
        n = np.diff(lanes[0].first)
        ranks = np.sort([batch[name].to_numpy() % (n + 1) for name in ("one", "other")], axis=0)
        found.append(np.stack([n, *(chars_before(lanes, r) for r in ranks)]))
    columns = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n", "low", "high"])


def _random(group: int, seed: int) -> Column:
    """A number below 2^32 from the digest of seed and doc_id; each group of eight digits gives another."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * group + 1, 8), 16, 10).cast("long")


def fill_in_middle(documents: DataFrame, seed: int = 1, percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """Rearrange ``percent`` of all documents, ``suffix_first_percent`` of them with the suffix in front.

    Returns one row per row of ``documents``, whose other columns are ignored:
    doc_id, n (units), form, prefix_chars, middle_chars and output. Forms are

    - ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle;
    - ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle;
    - ``plain``: the text as it is, with null for both lengths. Empty and null texts, and
      texts that contain one of the markers, are always plain.

    Cuts and form depend on seed and doc_id alone, so rows with an equal doc_id are
    treated alike; a null doc_id counts as an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    table = documents.select("doc_id", text.alias("text"), _cuts(text, _random(0, seed), _random(1, seed)).alias("cuts"))
    marked = F.lit(False)
    for marker in MARKERS:
        marked |= F.contains("text", F.lit(marker))
    form = (
        F.when((F.col("text") == "") | marked | (_random(2, seed) % 100 >= percent), "plain")
        .when(_random(3, seed) % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    table = table.select("doc_id", "text", "cuts.*", form.alias("form"))
    low, high = F.col("low").cast("int"), F.col("high").cast("int")
    prefix, middle = F.substring("text", F.lit(1), low), F.substring("text", low + 1, high - low)
    suffix = F.substring("text", high + 1, F.length("text"))
    p, s, m = map(F.lit, MARKERS)
    output = (
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "psm", F.concat(p, prefix, s, suffix, m, middle))
        .otherwise(F.concat(s, suffix, p, prefix, m, middle))
    )
    moved = F.col("form") != "plain"
    return table.select(
        "doc_id", "n", "form", F.when(moved, F.col("low")).alias("prefix_chars"), F.when(moved, F.col("high") - F.col("low")).alias("middle_chars"),
        output.alias("output"),
    )


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that a rearranged document was made of."""
    parts = F.split(output, "<[PSM]>", -1)  # before the first marker there is nothing
    prefix, suffix = (F.when(F.col(form) == "psm", parts[a]).otherwise(parts[b]) for a, b in ((1, 2), (2, 1)))
    return F.when(F.col(form) == "plain", F.col(output)).otherwise(F.concat(prefix, parts[3], suffix))
