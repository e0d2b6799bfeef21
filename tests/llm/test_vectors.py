"""Near vectors against the full cosine matrix."""

import os

import numpy as np
import pytest

from marquee.llm import vectors


def plain(rows, cosine=0.9):
    good = [(i, np.array(v, dtype=float)) for i, v in rows
            if v is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    low, links = {i: i for i, _ in rows}, dict.fromkeys((i for i, _ in rows), 0)
    near = [(i, j) for i, a in good for j, b in good if i != j and len(a) == len(b)
            and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= cosine]
    for i, _ in near:
        links[i] += 1
    moved = True
    while moved:
        moved = False
        for i, j in near:
            if low[j] < low[i]:
                low[i], moved = low[j], True
    return {i: (links[i], low[i], low[i] == i) for i in low}


@pytest.mark.parametrize("block", [vectors.BLOCK, 60])
def test_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    r = np.random.default_rng(1)
    centers = r.normal(size=(12, 6))
    rows = [(i, (centers[r.integers(12)] * r.choice([1, 2.5]) + r.normal(size=6)
                 * r.choice([0, 1e-9, 0.05, 0.3, 1])).tolist()) for i in range(260)]
    rows += [(300 + i, rows[7][1]) for i in range(40)]
    rows += [(400, None), (401, [0.0] * 6), (402, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (403, [float("nan")] * 6),
             (404, [float("inf")] + [1.0] * 5), (405, []), (406, [1.0, 2.0]), (407, [2.0, 4.0]),
             (408, [0.0, 1.0]), (409, [-0.0, 1.0])]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows],
                                  "vec_id long, embedding array<double>, label int").repartition(6)
    got = {x[0]: tuple(x)[1:] for x in vectors.near_vectors(frame).collect()}
    assert got == plain(rows)
    assert vectors.near_vectors(frame.limit(0)).count() == 0


def test_landed_embeddings(spark, data_root):
    rows = [(x.vec_id, x.embedding) for x in
            spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet").collect()]
    got = vectors.embedding_groups(spark, f"{data_root}/sf0.01").collect()
    assert {x[0]: tuple(x)[1:] for x in got} == plain(rows)


def test_stored_data_grows_in_proportion(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 30)
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def stored():
        return sum(os.path.getsize(os.path.join(at, f)) for top in disk.localDirsString()
                   for at, _, files in os.walk(top) for f in files)

    def written(n):
        rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(n).normal(size=(n, 64)))]
        frame, before = spark.createDataFrame(rows, "vec_id long, embedding array<double>"), stored()
        assert vectors.near_vectors(frame).count() == n
        return stored() - before

    assert written(600) < 3 * written(300)


def test_spanning_links_connect_the_same_vectors():
    links = [(i, j) for i in range(5) for j in range(5, 9)] + [(20, 21), (21, 22), (20, 22)]
    kept = vectors.spanning_links(links)
    assert len(kept) == 8 + 2 and set(kept) <= set(links)
