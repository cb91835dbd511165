"""Groups of documents whose word n-gram sets are nearly equal.

Two documents link when the Jaccard similarity of their n-gram sets reaches a
threshold; the result names each document's group of linked documents. The
join is exact. It cuts the global order of all n-grams (by fingerprint) into
fragments and works on one fragment at a time:

1.  Documents with equal sets are one class from here on.
2.  The first fragment, twice the share by which linked sets may differ, is
    shuffled by n-gram. N-grams
    found in one class only are counted for that class. A class whose count
    alone exceeds the difference the threshold allows can't link to any other,
    which settles nearly all ordinary documents without moving the rest of
    their n-grams.
3.  Among the classes left, two can only link if they share one of their first
    few n-grams, rarest first. Classes joined by such n-grams form clusters.
4.  Within a cluster, partial overlaps are counted fragment by fragment and
    summed for each pair. A large cluster is cut into blocks, and each pair of
    blocks is a group of its own, so no task holds more than two blocks. Only a
    spanning forest of the links leaves a group, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.tables import small, stored
from tarmac.llm.words import chunks, mix, windows, words_of

#: Bounds of a block of a cluster.
BLOCK_MEMBERS, BLOCK_NGRAMS = 500, 500_000
#: Distinct n-grams of one fragment within a group.
FRAGMENT_NGRAMS = 4096


def ngram_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct n-gram fingerprints of each text; a text of fewer words is one n-gram."""
    hashes, _, first = windows(words_of(texts), size, whole_if_shorter=True)
    return [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*values, np.zeros(0, np.uint64)]).astype(np.uint64).view(np.int64))


def _summaries(size: int, share: float):
    """Per document: its set's size and class, and the first fragment of each class in the chunk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limit = np.uint64(int(min(share, 0.999) * 2**64))
        for batch in chunks(batches, "text"):
            sets = ngram_sets(batch["text"], size)
            classes = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
            seen = np.zeros(len(sets), bool)
            seen[np.unique(classes, return_index=True)[1]] = True
            fragments = [s[: np.searchsorted(s, limit)] if new else s[:0] for s, new in zip(sets, seen)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(classes), _lists(fragments)],
                ["doc_id", "n_shingles", "class", "fragment"],
            )

    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch["class"], _lists(ngram_sets(batch["text"], size))], ["class", "ngrams"])

    return run


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common n-grams of every two sets, summed over fragments of the n-gram order."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[place] > 1
    owner, place = owner[shared], (np.cumsum(count > 1) - 1)[place[shared]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(place[-1]) + 1 if len(place) else 0, FRAGMENT_NGRAMS):
        a, b = np.searchsorted(place, [low, low + FRAGMENT_NGRAMS])
        fragment = np.zeros((len(sets), min(FRAGMENT_NGRAMS, place[-1] + 1 - low)), np.float32)
        fragment[owner[a:b], place[a:b] - low] = 1
        total += fragment @ fragment.T
    return total.astype(np.int64)


def _forest(percent: int):
    """Links within a group of classes, reduced to one link from each class to its part's first class."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        sets, classes = list(group["ngrams"]), group["class"].to_numpy()
        sizes, common = np.array([len(s) for s in sets]), overlaps(sets)
        linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        part = np.full(len(sets), -1)
        for root in range(len(sets)):
            if part[root] < 0:
                new = np.zeros(len(sets), bool)
                new[root] = True
                while new.any():
                    part[new] = root
                    new = linked[new].any(axis=0) & (part < 0)
        away = part != np.arange(len(sets))
        return pd.DataFrame({"a": classes[away], "b": classes[part[away]]})

    return run


def pairs_of_blocks(members: DataFrame) -> DataFrame:
    """The members of each cluster once for every pair of blocks (i, j) that they take part in, dealt to tasks by pair."""
    blocks = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_MEMBERS, F.sum(F.size("ngrams")) / BLOCK_NGRAMS)).cast("int").alias("blocks")
    )
    several = small(stored(blocks.where("blocks > 1"), "cluster-blocks"), 20)
    pairs = (
        members.join(several, "component", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", F.expr("int(pmod(xxhash64(class), blocks))"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})
    )
    # Rows that a join has dealt by cluster would otherwise stay so, with a whole cluster in one task.
    return pairs.repartition("component", "i", "j")


def near_duplicate_groups(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Words are runs of anything but white space, with A-Z lower-cased; the set of
    a text holds its runs of ``size`` words, or its whole word sequence if it is
    shorter. Two documents link when ``100 * common >= percent * united``.

    Returns one row per row of ``documents``: doc_id, n_shingles (size of the
    set) and component_id (smallest doc_id reachable by links, its own included).
    A null text or one without words has an empty set and links with nothing.
    Other columns are ignored; an empty table gives an empty result.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must lie above 50 and at most at 100")
    texts = documents.select("doc_id", "text")
    spared = 100 - percent
    sets = stored(
        texts.mapInArrow(_summaries(size, 2 * spared / 100 + 0.01), "doc_id long, n_shingles long, class long, fragment array<long>"), "ngram-sets"
    )
    classes = sets.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("first"), F.max("n_shingles").alias("n"))

    # An n-gram whose smallest and largest class agree is found in that class alone.
    alone = (
        sets.select("class", F.explode("fragment").alias("ngram"))
        .groupBy("ngram").agg(F.min("class").alias("class"), F.max("class").alias("last"))
        .where("class = last").groupBy("class").agg(F.count("*").alias("alone"))
    )
    open_classes = stored(
        classes.join(alone, "class", "left")
        .where(f"100 * coalesce(alone, 0) <= {spared} * n and 100 * n >= {percent} * (n + 1)").select("class", "first"),
        "open-classes",
    )
    full = stored(
        texts.join(small(open_classes, 60), F.col("doc_id") == F.col("first")).select("class", "text")
        .mapInArrow(_full_sets(size), "class long, ngrams array<long>"),
        "open-sets",
    )

    # The rarest n-grams of each class: one more than it may lack. Those of one class only count, but lead nowhere.
    ngrams = full.select("class", F.size("ngrams").alias("n"), F.explode("ngrams").alias("ngram"))
    frequency = ngrams.groupBy("ngram").agg(F.count("*").alias("classes")).where("classes > 1")
    leading = stored(
        ngrams.join(frequency, "ngram")
        .groupBy("class").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("classes", "ngram"))).alias("shared"))
        .withColumn("take", F.expr(f"int(floor({spared} * n / 100)) + 1 - (n - size(shared))"))
        .where("take > 0").select("class", F.explode(F.expr("slice(shared, 1, take)")).alias("s")).select("class", "s.ngram"),
        "leading-ngrams",
    )
    hub = leading.groupBy("ngram").agg(F.min("class").alias("hub"))
    clusters = connected_components(leading.join(hub, "ngram").where("class <> hub").select("class", "hub").distinct())

    members = stored(full.join(clusters.withColumnRenamed("node", "class"), "class"), "clusters")
    links = pairs_of_blocks(members).groupBy("component", "i", "j").applyInPandas(_forest(percent), "a long, b long")
    groups = connected_components(links).select(F.col("node").alias("class"), "component")

    named = classes.join(groups, "class", "left").withColumn("component", F.coalesce("component", "class"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return (
        sets.select("doc_id", "n_shingles", "class")
        .join(named.join(smallest, "component").select("class", "component_id"), "class", "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
    )
