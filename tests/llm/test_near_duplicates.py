"""Near-duplicate groups against all pairs compared in plain Python."""

import random
import re

import numpy as np
import pytest

from roadfeed.llm import near_duplicates as nd

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def groups(rows, size, percent):
    """doc_id -> (shingles, smallest id reachable), by comparing every pair."""
    sets = {}
    for r in rows:
        w = SPACED.findall((r.text or "").lower() if (r.text or "").isascii() else nd_lower(r.text))
        k = min(size, len(w))
        sets[r.doc_id] = {tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if w else set()
    found = {i: i for i in sets}

    def root(i):
        while found[i] != i:
            i = found[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                found[y] = x
    return {i: (len(s), root(i)) for i, s in sets.items()}


def nd_lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


def edited(n):
    """Made-up near copies of one text, each with some words changed."""
    r = random.Random(3)
    base = [f"word{i}" for i in range(120)]
    for _ in range(n):
        words = list(base)
        for _ in range(r.randint(0, 6)):
            words[r.randrange(len(words))] = f"new{r.random()}"
        yield " ".join(words)


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_groups(spark, tiny, odd_docs, size, percent):
    copies = spark.createDataFrame([(5000 + i, t) for i, t in enumerate(edited(60))], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(copies).unionByName(
        spark.read.parquet(f"{tiny}/documents.parquet").selectExpr("doc_id + 1000 AS doc_id", "text"))
    expected = groups(docs.collect(), size, percent)
    found = nd.near_duplicates(docs, size, percent).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_crowded_nodes_branch_and_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(nd, "NODE_SETS", 12)
    monkeypatch.setattr(nd, "PIVOTS", 6)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(edited(150))], "doc_id long, text string")
    expected = groups(docs.collect(), 3, 85)
    found = {r.doc_id: r.component_id for r in nd.near_duplicates(docs).collect()}
    assert np.mean([found[i] == c for i, (_, c) in expected.items()]) > 0.98


def test_copies_linked_only_through_their_original_connect(spark, monkeypatch):
    monkeypatch.setattr(nd, "NODE_SETS", 12)
    monkeypatch.setattr(nd, "PIVOTS", 2)
    monkeypatch.setattr(nd, "MAX_DEPTH", 1)
    base = [f"word{i}" for i in range(300)]
    texts = [" ".join(base)]
    for i in range(400):  # made-up copies, each with seven words changed far apart
        texts.append(" ".join(f"new{i}x{k}" if k % 40 == i % 40 and k < 280 else w for k, w in enumerate(base)))
    template = " ".join(base[:220])
    for i in range(200):  # made-up pages of one template, in pairs that differ in one word
        own = [f"page{i // 2}x{k}" for k in range(80)]
        texts.append(" ".join([template, *own[:-1], f"end{i}"]))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in nd.near_duplicates(docs).collect()}
    assert found == {i: c for i, (_, c) in groups(docs.collect(), 3, 85).items()}
    assert found[400] == 0 and found[402] == 401


def test_long_chains_connect(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90)], "id long, other long")
    assert {tuple(r) for r in nd.connect(links).collect()} == {(i, 0) for i in range(41)} | {(100, 90), (90, 90)}


def test_no_rows(no_docs):
    assert nd.near_duplicates(no_docs).collect() == []
