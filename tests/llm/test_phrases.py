"""Phrase counts and scores against a plain version, over made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tarmac.llm import phrases


def made_up_texts() -> list[tuple]:
    rng = random.Random(4)
    common = ["The", "of", "new", "york", "Times", "é", "a", "b-c"]
    rows: list[tuple] = [(0, None, "en"), (1, "", "en"), (2, " \t\n.,;", None), (3, "the", None), (4, "of the " * 20_000, "fr"), (5, "x y. x y", "")]
    for i in range(10, 260):
        words = [rng.choice(common) if rng.random() < 0.8 else f"w{rng.randrange(300)}" for _ in range(rng.randint(1, 90))]
        rows.append((i, "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\r\n", ","]) for w in words), rng.choice(["en", "en", "fr", None, "und"])))
    rows += [(300 + i, "New york times of new york", "de") for i in range(40)] + [(300, "New york times of new york", "de")]
    return rows


def expected(rows: list[tuple], least: int, first: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            counts["und" if lang is None else lang].update(tuple(words[i : i + k]) for i in range(len(words)) for k in range(1, 5) if i + k <= len(words))
    result = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        covered = defaultdict(int)
        for p, a in frequent.items():
            for i in range(len(p)):
                for k in range(i + 2, len(p) + 1):
                    if k - i < len(p):
                        covered[p[i:k]] = max(covered[p[i:k]], a)
        scored = []
        for p, a in frequent.items():
            if 100 * covered[p] < 80 * a:
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        n = sum(a for p, a in count.items() if len(p) == 1)
        result += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:first], 1)]
    return sorted(result)


@pytest.mark.parametrize(("crowded", "small"), [(200_000, 2_000), (50, 3)])
def test_collocations_equal_a_plain_count(spark, monkeypatch, crowded, small):
    monkeypatch.setattr(phrases, "CROWDED", crowded)
    rows = made_up_texts()
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, n int, phrase string").repartition(5)
    found = sorted(tuple(r) for r in phrases.collocations(table, least=30, first=25).collect())
    assert found == expected(rows, 30, 25)
    assert len({r[0] for r in found}) == 4
    assert phrases.collocations(table.limit(0)).count() == 0


def test_equal_parts_are_counts_of_beginnings(monkeypatch):
    monkeypatch.setattr(phrases, "SMALL_PART", 4)
    rng = np.random.default_rng(1)
    columns = rng.integers(1, 5, (4, 3000)).astype(np.uint64)
    size = rng.integers(1, 5, 3000)
    columns[np.arange(4)[:, None] >= size] = 0
    counts = rng.integers(1, 4, 3000)
    total: Counter = Counter()
    for row, n, k in zip(columns.T.tolist(), counts.tolist(), size.tolist()):
        total.update({tuple(row[:d]): n for d in range(1, k + 1)})
    pointer, length, count = phrases.equal_parts(columns, counts, 20)
    found = {tuple(columns[:d, p].tolist()): c for p, d, c in zip(pointer.tolist(), length.tolist(), count.tolist())}
    assert found == {p: n for p, n in total.items() if n >= 20} and len(found) == len(pointer)
