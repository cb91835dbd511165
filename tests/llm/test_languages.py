"""Language identification on held-out rows, over made-up texts."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

from tarmac.llm import language_id
from tarmac.llm.training import held_out

# Syllables of made-up languages; those of one family share most of them.
SYLLABLES = {
    "es": "la que ción mento sa ro ti co ña dad",
    "pt": "la que ção mento sa ro ti co nha dade",
    "de": "sch ung ein ber ge ker lich und zen haft",
    "nl": "sch ing een ber ge ker lijk und zen heid",
    "xx": "ク シ ト ナ ミ ロ ワ ヲ ケ モ",
}


def made_up_rows() -> list[tuple]:
    rng = random.Random(6)
    rows: list[tuple] = []
    for lang, syllables in SYLLABLES.items():
        for _ in range(120):
            words = ["".join(rng.choices(syllables.split(), k=rng.randint(1, 3))) for _ in range(rng.randint(12, 200))]
            rows.append((len(rows), " ".join(words).upper() if rng.random() < 0.2 else " ".join(words), lang))
    return rows + [(1000, None, "es"), (1001, "", "de"), (1002, "123 !? 🎉", "nl"), (1003, "schung einber", None), (1004, rows[0][1] * 300, None)]


def test_languages_of_held_out_texts(spark):
    rows = made_up_rows()
    table = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, lang string, score double").repartition(4)
    model = language_id.fit(table)
    assert [model.languages[a] + model.languages[b] for a, b in model.pairs] == ["denl", "espt"]
    found = language_id.identify_languages(table.drop("lang"), model)
    assert found.where("score between 0 and 1").count() == len(rows)
    tested = found.join(table.select("doc_id", "lang"), "doc_id").where(held_out("doc_id", 5, 0) & (F.col("doc_id") < 1000))
    assert tested.where("lang_pred = lang").count() >= 0.97 * tested.count() > 50
    odd = {r.doc_id: r.lang_pred for r in found.where("doc_id >= 1000").collect()}
    assert odd[1000] == odd[1001] == odd[1002] == "und" and odd[1003] in ("de", "nl") and odd[1004] == "es"


def test_without_languages_everything_is_unknown(spark):
    table = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    assert language_id.fit(table) is None and language_id.fit(table.limit(0)) is None
    assert {tuple(r) for r in language_id.identify_languages(table, None).collect()} == {(1, "und", 0.0), (2, "und", 0.0)}
    one = table.withColumn("lang", F.lit("en"))
    model = language_id.fit(one, folds=1, fold=1)
    assert {r.doc_id: r.lang_pred for r in language_id.identify_languages(one, model).collect()} == {1: "en", 2: "und"}
    assert language_id.identify_languages(one.limit(0), model).count() == 0


def test_ngrams_have_gaps_only_at_their_ends():
    shares = language_id.ngram_frequencies(pa.array(["ab", " ab\n", "AB", "a.  b", "a-b", None, "ab ab"]))
    assert (shares[0] == shares[1]).all() and (shares[0] == shares[2]).all() and (shares[3] == shares[4]).all()
    assert not shares[5].any() and (shares[0] != shares[3]).any() and (shares[0] == shares[6]).all()
    assert abs(shares.sum(axis=1) - [1, 1, 1, 1, 1, 0, 1]).max() < 1e-6
