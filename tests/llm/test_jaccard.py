"""Near-duplicate groups against all pairs in plain Python."""

import random
import re

import numpy as np
import pytest

from marquee.llm import jaccard


def plain(docs):
    sets = {}
    for i, t in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[p:p + 5]) for p in range(max(1, len(w) - 4))} if w else set()
    low = {i: i for i in sets}

    def find(i):
        while low[i] != i:
            i = low[i]
        return i

    ids = sorted(sets)
    where = {}
    for i in ids:
        for s in sets[i]:
            where.setdefault(s, []).append(i)
    for i in ids:
        for j in {j for s in sets[i] for j in where[s] if j < i}:
            both = len(sets[i] & sets[j])
            if 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                low[b] = a
    return {i: (len(sets[i]), find(i)) for i in ids}


def made_up(seed, n):
    r = random.Random(seed)
    word = lambda: r.choice("abcdefghij") + str(r.randint(0, 400))
    line = [word() for _ in range(12)]
    docs = [None, "", " ", "One two", "one TWO", "one two three", "É x", "é x"]
    bases = [[word() for _ in range(r.choice([4, 5, 8, 40, 90, 200]))] for _ in range(12)]
    while len(docs) < n:
        w = list(r.choice(bases)) if r.random() < 0.8 else [word() for _ in range(50)]
        for _ in range(r.choice([0, 0, 1, 1, 2, 3, 5])):
            w[r.randrange(len(w))] = word()
        if r.random() < 0.3:
            w += line
        docs.append(" ".join(w))
    return list(enumerate(docs))


@pytest.mark.parametrize("block", [jaccard.BLOCK, 9])
def test_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK", block)
    docs = made_up(4, 400)
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs],
                                  "doc_id long, text string, class int").repartition(5)
    got = {x.doc_id: (x.n_shingles, x.component_id)
           for x in jaccard.similar_groups(frame).collect()}
    assert got == plain(docs)


def test_tree_finds_every_link_and_no_other():
    r = np.random.default_rng(0)
    sets = [np.unique(r.integers(0, 60, r.integers(1, 40)).astype(np.uint64)) for _ in range(150)]
    links = jaccard.similar_forest([len(s) for s in sets], sets, 75)
    low = list(range(150))
    joined = list(range(150))
    same = lambda labels, a, b: [labels[a] if x == labels[b] else x for x in labels]
    for a, b in links:
        assert len(np.intersect1d(sets[a], sets[b])) >= 0.75 * len(np.union1d(sets[a], sets[b]))
        joined = same(joined, a, b)
    for a in range(150):
        for b in range(a):
            if len(np.intersect1d(sets[a], sets[b])) >= 0.75 * len(np.union1d(sets[a], sets[b])):
                low = same(low, a, b)
    assert all((low[a] == low[b]) == (joined[a] == joined[b]) for a in range(150) for b in range(a))


def test_null_and_repeated_ids_and_empty_table(spark):
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (None, "z")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, jaccard.similar_groups(frame).collect()), key=str)
    assert got == [(4, 2, 4), (4, 2, 4), (None, 1, None), (None, 2, 4)]
    assert jaccard.similar_groups(frame.limit(0)).count() == 0


def test_landed_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    got = jaccard.shingle_groups(spark, f"{data_root}/sf0.01").collect()
    want = plain([tuple(x) for x in docs.collect()])
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in got} == want
    assert sum(i != c for i, (_, c) in want.items()) > 10
