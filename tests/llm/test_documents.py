"""Corpus operators against plain versions over small made-up documents with odd rows among them."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from corpus_pipeline import drop_repeated_lines, keep_good_documents, remove_benchmark_text
from tarmac.llm import decontamination, jaccard_join, tables
from tarmac.llm.components import connected_components
from tarmac.llm.decontamination import decontaminate, find_benchmark_items
from tarmac.llm.jaccard_join import near_duplicate_groups
from tarmac.llm.line_dedup import remove_repeated_lines
from tarmac.llm.passages import remove_repeated_passages
from tarmac.llm.quality_rules import filter_by_votes, text_statistics

SCHEMA = "doc_id long, text string, bucket int, label string"  # with names that operators use themselves


def made_up_texts() -> dict[int, str | None]:
    rng = random.Random(3)
    vocabulary = [f"w{i}é" if i % 9 == 0 else f"W{i}" for i in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=30))
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \t\n ", 3: "one", 4: "One", 5: "a b", 6: "a a a a a a a a a a a a a a a a"}
    for i in range(10, 40):
        texts[i] = "\n".join(" ".join(rng.choices(vocabulary, k=rng.randint(3, 40))) for _ in range(3))
    for i in range(40, 60):  # copies with one word changed, added or left out, or none
        words = texts[i - 30].split(" ")
        at = rng.randrange(1, len(words) - 1)
        words[at : at + i % 3] = ["changed"] * (i % 2)
        texts[i] = " ".join(words)
    for i in range(60, 70):
        texts[i] = f"{texts[i - 50]} {passage}\n{passage}"
    texts[70] = " ".join(rng.choices(vocabulary, k=30_000))
    texts[71] = texts[70]
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(20, 40)] + [(5, i) for i in range(6, 15)] + [(3, 3), (None, 4), (50, 49), (49, 50)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 20 for i in range(20, 41)} | {i: 5 for i in range(5, 15)} | {49: 49, 50: 49}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_equal_all_pairs(documents, texts, empty, size, percent):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents, size, percent).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_duplicate_groups(empty).count() == 0


def test_repeated_passages_equal_a_scan_of_all_windows(documents, texts, empty):
    words = {i: re.findall(r"[^ \t-\r]+", t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k : k + 13]), i)
    expected = {}
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - 12) if first[tuple(own[k : k + 13])] < i for j in range(13)}
        expected[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(documents).collect()}
    assert found == expected
    assert remove_repeated_passages(empty).count() == 0


def test_benchmark_items_of_any_length_are_found_and_cut(spark, documents, texts, empty):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = {1: " ".join(split(texts[10])[4:24]), 2: " ".join(split(texts[70])[100:103]), 3: "one", 4: None, 5: "", 6: "never seen before", 7: "a a a"}
    windows: dict[tuple, set] = {}
    for item, text in items.items():
        words = split(text)
        for k in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[k : k + 13]), set()).add(item)
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    for row in find_benchmark_items(documents, benchmark).collect():
        words, hit, found = split(texts[row.doc_id]), set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= owners
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(found)), row.doc_id
    clean = decontaminate(documents, benchmark)
    assert clean.columns == documents.columns
    assert 3 not in {r.doc_id for r in clean.collect()}
    assert find_benchmark_items(empty, benchmark).count() == 0
    assert decontaminate(documents, benchmark.limit(0)).count() == len(texts)


def test_benchmark_in_several_blocks_gives_the_same(spark, documents, texts, monkeypatch):
    items = [(i, " ".join(texts[i].split()[3:20])) for i in range(10, 16)]
    benchmark = spark.createDataFrame([*items, items[0], (1, "one"), (2, None)], "item_id long, text string")
    rows = lambda: sorted(tuple(r) for r in find_benchmark_items(documents.select("doc_id", "text"), benchmark).collect())
    whole = rows()
    assert sum(r[-1] > 0 for r in whole) > 6
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 250)
    assert rows() == whole


def test_large_clusters_are_dealt_by_pairs_of_blocks(spark, monkeypatch):
    words = [f"w{i}" for i in range(60)]
    copies = [(i, " ".join([*words[:i], "new", *words[i:]])) for i in range(40)]
    monkeypatch.setattr(jaccard_join, "BLOCK_MEMBERS", 6)
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", -1)
    found = near_duplicate_groups(spark.createDataFrame(copies, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}
    members = spark.createDataFrame([(1, i, [i]) for i in range(40)], "component long, class long, ngrams array<long>")
    pairs = jaccard_join.pairs_of_blocks(members).groupBy("component", "i", "j").count()
    assert pairs.count() == 7 * 8 / 2
    dealt = [x for x in pairs._jdf.queryExecution().executedPlan().toString().split("\n") if "Exchange hashpartitioning" in x]
    assert all(name in dealt[0] for name in ("component", "i#", "j#"))


def test_given_columns_stay_as_they_are(spark, texts, scratch):
    names = ["n_words", "spans", "items", "longest", "n_hit", "cut", "score", "repeats", "lines_removed", "given_columns", "a.b"]
    schema = "doc_id long, " + ", ".join(f"`{n}` string" for n in names) + ", text string"
    documents = spark.createDataFrame([(i, *names, texts[i]) for i in range(10, 70)], schema)
    spark.createDataFrame([(1, " ".join(texts[10].split()[3:40]))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(i, 1) for i in range(10, 70)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    for stage in (keep_good_documents, drop_repeated_lines, remove_benchmark_text):
        rows = stage(spark, documents, scratch)
        assert rows.columns == documents.columns
        rows = rows.collect()
        assert len(rows) > 30 and all(list(r)[1:-1] == names for r in rows)
    assert {r.repeats for r in remove_repeated_lines(documents).collect()} == {"repeats"}


@pytest.mark.parametrize("least", [8, 1])
def test_repeated_lines_equal_all_pairs(documents, texts, empty, least):
    lines = [(i, n, tuple(x.split())) for i, t in sorted(texts.items()) for n, x in enumerate((t or "").split("\n"))]
    lines = [x for x in lines if x[2]]

    def close(a, b):
        if a == b or min(len(a), len(b)) < least:
            return a == b
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)) if long[:k] == short[:k])

    gone = Counter(b[0] for k, b in enumerate(lines) if any(close(a[2], b[2]) for a in lines[:k]))
    found = {r.doc_id: r for r in remove_repeated_lines(documents, least).collect()}
    assert {i: r.lines_removed for i, r in found.items()} == {i: gone[i] for i in texts}
    assert all(found[i].text == texts[i] for i in texts if not gone[i])
    assert remove_repeated_lines(empty).count() == 0


def test_short_lines_go_only_as_exact_copies(spark):
    texts = {1: "All rights reserved.\n\nNo rights reserved.\n}", 2: "new\n\n All  rights reserved.\nall rights reserved.\n}", 3: "}\n\n}", 4: "\n"}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.text, r.lines_removed) for r in remove_repeated_lines(documents).collect()}
    assert found == {1: (texts[1], 0), 2: ("new\n\nall rights reserved.", 2), 3: ("", 2), 4: ("\n", 0)}
    blank = spark.createDataFrame([(1, "}", 1), (2, "}\n\n\n}", 5), (3, None, None)], "doc_id long, text string, n_chars long")
    assert {r.doc_id for r in drop_repeated_lines(spark, blank, "").collect()} == {1, 3}


def test_text_statistics_and_votes(documents, texts, empty):
    for row in text_statistics(documents).collect():
        text = texts[row.doc_id] or ""
        words = text.split()
        seen = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if seen[tuple(words[k : k + 5])] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if x.split()]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)
        ), row.doc_id
    kept = {r.doc_id: r.kept for r in filter_by_votes(documents).collect()}
    assert not kept[0] and not kept[6] and kept[12]
    assert filter_by_votes(empty).count() == 0


def test_repeated_lines_may_hold_any_character(spark):
    texts = {1: "f\nf\nff\nx", 2: "\f\n\f\n\x0b\n\x0b\n \n ", 3: "a\r\na\r\na", 4: "#&\n#&"}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: (r.n_dup_lines, r.n_symbols) for r in text_statistics(documents).collect()} == {1: (1, 0), 2: (0, 0), 3: (1, 0), 4: (1, 4)}
