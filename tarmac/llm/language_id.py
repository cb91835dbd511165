"""Language of texts, told in two steps: first the family, then the language within it.

Families differ in most of their character n-grams, so one linear classifier for
each family settles the first step. Languages of one family share much of their
spelling; every pair of them has a linear support vector machine of its own, which
only weighs what tells these two apart. The language that wins most of its pairs
is the answer.

Texts are compared by how often they have each n-gram of up to ``LONGEST``
characters. Letters count without their case; everything else is a gap, and an
n-gram has gaps only at its ends.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import small, stored
from tarmac.llm.training import descend, held_out, logistic
from tarmac.llm.words import chunks

LONGEST = 3
BUCKET_BITS = 15
#: The classifiers are fitted to so many documents at most, dealt evenly to the languages.
TRAINING_ROWS = 4_000
#: Tasks that share the training texts, and texts whose n-grams are counted at once.
SAMPLE_PARTITIONS, TEXTS_AT_ONCE = 16, 128
UNKNOWN = "und"

#: Two-letter language codes by family; a language that isn't listed is a family of its own.
FAMILIES = {
    "Germanic": "af da de en fy is lb nl nn no nb sv yi",
    "Romance": "ca es fr gl it la oc pt ro",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Baltic": "lt lv",
    "Celtic": "br cy ga gd",
    "Uralic": "et fi hu se",
    "Turkic": "az kk ky tk tr tt uz",
    "Iranian": "fa ku ps tg",
    "Indic": "as bn gu hi mr ne or pa sd si ur",
    "Dravidian": "kn ml ta te",
    "Semitic": "am ar he mt ti",
    "Malayo-Polynesian": "id jv mg ms su tl",
    "Bantu": "rw sn sw xh zu",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}


@dataclass
class LanguageModel:
    """Classifiers as columns of ``weights``: one for each family, then one for each pair of languages in a family."""

    languages: list[str]
    family: np.ndarray  # family of each language
    pairs: list[tuple[int, int]]  # languages that each later column tells apart, the first by positive margins
    weights: np.ndarray
    intercepts: np.ndarray

    def predict(self, frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the likeliest language of each row, and how sure both steps are, from 0 to 1."""
        margins = frequencies @ self.weights + self.intercepts
        families = self.family.max() + 1
        chance = logistic(margins[:, :families])
        chance /= chance.sum(axis=1, keepdims=True)
        chosen = chance.argmax(axis=1)
        wins = np.zeros((len(margins), len(self.languages)))
        least = np.ones_like(wins)  # chance of each language in its closest pair
        for column, (a, b) in enumerate(self.pairs, families):
            first = logistic(2 * margins[:, column])
            for language, own in ((a, first), (b, 1 - first)):
                wins[:, language] += own > 0.5
                least[:, language] = np.minimum(least[:, language], own)
        rank = np.where(self.family == chosen[:, None], wins + least, -1)  # wins first; the closest pair settles ties
        best = rank.argmax(axis=1)
        rows = np.arange(len(best))
        return best, chance[rows, chosen] * least[rows, best]


@cache
def _letters() -> np.ndarray:
    """The lower-case form of each letter by code point, and 0 for all other characters."""
    folded = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if chr(code).isalpha():
            folded[code] = ord(chr(code).lower()[0])
    return folded


def ngram_frequencies(texts: pa.Array) -> np.ndarray:
    """Share of each hashed n-gram among all n-grams of each text, one row per text."""
    whole = [t or "" for t in texts.to_pylist()]
    codes = np.frombuffer("\n".join(["", *whole, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letters()[codes]
    owner = np.repeat(np.arange(len(whole), dtype=np.int64), [len(t) + 1 for t in whole])
    owner = np.append(0, owner)
    kept = letters > 0
    kept[1:] |= letters[:-1] > 0  # of some gaps in a row, the first
    kept[0] = True
    letters, owner = letters[kept], owner[kept]
    keys, hashed, inner = [], letters * np.uint32(0x9E3779B1), letters > 0
    for size in range(1, LONGEST + 1):
        if size == 1:
            found = inner
        else:  # the n-gram that ends at each place
            hashed = (hashed[:-1] ^ (hashed[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + letters[size - 1 :]
            found = np.ones(len(hashed), bool)
            for middle in range(1, size - 1):
                found &= letters[middle : middle + len(hashed)] > 0
            if size == 2:
                found &= (letters[:-1] > 0) | (letters[1:] > 0)
        bucket = (hashed[found] * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - BUCKET_BITS)
        keys.append((owner[size - 1 :][found] << BUCKET_BITS) + bucket)
    counts = np.bincount(np.concatenate(keys), minlength=len(whole) << BUCKET_BITS).reshape(len(whole), -1).astype(np.float32)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _some(batches):
        frequencies = ngram_frequencies(batch["text"])
        owner, bucket = np.nonzero(frequencies)
        ends = pa.array(np.searchsorted(owner, np.arange(batch.num_rows + 1)), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (bucket.astype(np.int32), frequencies[owner, bucket])]
        yield pa.RecordBatch.from_arrays([batch["lang"], *lists], ["lang", "buckets", "shares"])


def _sample(documents: DataFrame, folds: int, fold: int, rows: int) -> DataFrame:
    """Text and language of at most ``rows`` documents, about as many of each language, chosen by a hash of their id."""
    known = documents.select("doc_id", "lang").where(F.col("lang").isNotNull() & ~held_out("doc_id", folds, fold))
    sizes = stored(known.groupBy("lang").agg(F.count("*").alias("n")), "language-sizes")
    share = F.lit(rows / max(sizes.count(), 1)) / F.col("n")
    chosen = known.join(small(sizes, 60), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    chosen = F.broadcast(chosen.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))  # bounded by the limit
    texts = documents.select("doc_id", "text", "lang").where("lang is not null").join(chosen, "doc_id", "left_semi")
    return stored(texts.select("text", "lang").repartition(SAMPLE_PARTITIONS), "language-sample")


def fit(documents: DataFrame, folds: int = 5, fold: int = 0, families: Mapping[str, str] = FAMILY_OF) -> LanguageModel | None:
    """Learn from the texts whose ``lang`` is given, except those of the held-out fold; None if there are none.

    Rows with a null text or language take part neither way. ``families`` gives the family of each language.
    """
    sample = _sample(documents, folds, fold, TRAINING_ROWS).where("text is not null")
    rows = sample.mapInArrow(_features, "lang string, buckets array<int>, shares array<float>").toArrow().combine_chunks()
    if not rows.num_rows:
        return None
    lists = rows["buckets"].combine_chunks()
    owner = np.repeat(np.arange(rows.num_rows), lists.value_lengths().to_numpy())
    bucket, share = lists.flatten().to_numpy(), rows["shares"].combine_chunks().flatten().to_numpy()
    languages, language = np.unique(np.array(rows["lang"].to_pylist()), return_inverse=True)
    names = [families.get(name, name) for name in languages.tolist()]
    family = np.unique(names, return_inverse=True)[1]

    # Rare n-grams vary by smaller amounts; scaled by the root of their mean share, all weigh alike.
    scale = 1 / np.sqrt(np.bincount(bucket, share, 1 << BUCKET_BITS) / rows.num_rows + 1e-5)
    value = share * scale[bucket]

    def fitted(wanted: np.ndarray, positive: np.ndarray, hinge: bool) -> np.ndarray:
        """Weights and intercept that part the wanted texts, both sides counting alike."""
        number = np.cumsum(wanted) - 1
        own = wanted[owner]
        text, feature, x = number[owner[own]], bucket[own], value[own]
        y = np.where(positive[wanted], 1.0, -1.0)
        weight = np.where(y > 0, 1 / max((y > 0).sum(), 1), 1 / max((y < 0).sum(), 1)) / 2

        def gradient(w: np.ndarray) -> np.ndarray:
            margin = y * (np.bincount(text, w[feature] * x, len(y)) + w[-1])
            slope = -y * weight * (2 * np.maximum(1 - margin, 0) if hinge else logistic(-margin))
            return np.append(np.bincount(feature, slope[text] * x, len(scale)) + 1e-4 * w[:-1], slope.sum())

        found = descend(gradient, len(scale) + 1, steps=100, rate=0.05)
        return np.append(found[:-1] * scale, found[-1])

    everything = np.ones(rows.num_rows, bool)
    columns = [fitted(everything, family[language] == f, hinge=False) for f in range(family.max() + 1)]
    pairs = [(a, b) for a, b in combinations(range(len(languages)), 2) if family[a] == family[b]]
    columns += [fitted((language == a) | (language == b), language == a, hinge=True) for a, b in pairs]
    weights = np.stack(columns, axis=1)
    return LanguageModel(languages.tolist(), family, pairs, weights[:-1].astype(np.float32), weights[-1])


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Language of every whole text: columns doc_id, lang_pred and score, from 0 to 1.

    One row per row of ``documents``, whose other columns are ignored. A text that is
    null or has no letter is ``und`` with score 0, and so is every text without a model.
    """
    texts = documents.select("doc_id", F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"))
    if model is None:
        return texts.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = documents.sparkSession.sparkContext.broadcast(model)  # some weights per family and pair of languages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(shared.value.languages, object)
        for batch in _some(batches):
            best, score = shared.value.predict(ngram_frequencies(batch["text"]))
            blank = batch["text"].is_null().to_numpy(zero_copy_only=False)
            found = pa.array(np.where(blank, UNKNOWN, names[best]), pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], found, pa.array(np.where(blank, 0.0, score))], ["doc_id", "lang_pred", "score"])

    return texts.mapInArrow(run, "doc_id long, lang_pred string, score double")
