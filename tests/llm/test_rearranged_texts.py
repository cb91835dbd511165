"""Fill-in-middle against a plain version, over made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa

from tarmac.llm.fill_in_middle import chars_before, fill_in_middle, lanes_of, restored

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]")


def rearranged(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    units = UNIT.findall(text)
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up_texts() -> dict[int | None, str | None]:
    rng = random.Random(8)
    texts: dict[int | None, str | None] = {i: "".join(rng.choices("abZ  \n.é日🎉<", k=rng.choice([1, 2, 17, 300, 5000]))) for i in range(150)}
    return texts | {200: None, 201: "", 202: "a<P>b", 203: "a<M>", 204: "<S", 205: "word " * 200_000, 206: "é" * 70_000, None: "no id", -7: "<<P<S<M"}


def test_rearranged_texts_equal_a_plain_version(spark):
    texts = made_up_texts()
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, form string, n int").repartition(3)
    rows = fill_in_middle(table).select("*", restored().alias("restored")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == rearranged(r.doc_id, texts[r.doc_id]), r.doc_id
        assert r.restored == (texts[r.doc_id] or "")
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert fill_in_middle(table.limit(0)).count() == 0


def test_every_rank_is_reached():
    texts = ["", "ab cd é", "x" * 9, "a1" * 600, None]
    lanes = lanes_of(pa.array(texts))
    assert len(lanes) == 3
    units = [UNIT.findall(t or "") for t in texts]
    for rank in range(1201):
        ranks = np.array([min(rank, len(u)) for u in units])
        assert chars_before(lanes, ranks).tolist() == [len("".join(u[:r])) for u, r in zip(units, ranks)]
