"""Operators checked against brute-force versions on small built inputs."""

import datetime as dt
import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from marquee.operators.contracts import TableContract, violations
from marquee.operators.graph import co_membership_pagerank, connected_components
from marquee.operators.intervals import overlapping_pairs
from marquee.operators.latest import latest_by_key, upsert_latest
from marquee.operators.pairs import co_occurrence_pairs, top_k_per_key
from marquee.operators.sketches import heavy_hitters
from pyspark.sql import types as T


def test_overlapping_pairs_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(60):
        s = dt.date(2023, 1, 1) + dt.timedelta(days=rnd.randint(0, 200))
        e = s + dt.timedelta(days=rnd.randint(0, 90))
        rows.append((rnd.choice(["V1", "V2"]), f"S{i:03d}", s, e))
    df = spark.createDataFrame(rows, "v string, id string, s date, e date")
    got = {(r.id_a, r.id_b): r.overlap_days
           for r in overlapping_pairs(df, ["v"], "id", "s", "e").collect()}
    want = {}
    for a, b in itertools.combinations(sorted(rows, key=lambda r: r[1]), 2):
        if a[0] == b[0]:
            lo, hi = max(a[2], b[2]), min(a[3], b[3])
            if lo <= hi:
                want[(a[1], b[1])] = (hi - lo).days + 1
    assert got == want


def test_co_occurrence_and_top_k(spark):
    rows = [("s1", "a"), ("s1", "b"), ("s1", "c"), ("s2", "a"), ("s2", "b"), ("s2", "b"),
            ("s3", "c"), ("s3", "d")]
    df = spark.createDataFrame(rows, "g string, i string")
    got = {(r.item_a, r.item_b): r.shared for r in co_occurrence_pairs(df, "g", "i").collect()}
    assert got == {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1, ("c", "d"): 1}
    both = spark.createDataFrame([("a", p, n) for p, n in [("b", 2), ("c", 1), ("d", 1), ("e", 3)]],
                                 "name string, partner string, shared bigint")
    top = top_k_per_key(both, "name", [F.col("shared").desc(), F.col("partner").asc()], 2,
                        salt_by="partner", salts=3)
    assert [(r.partner, r.position) for r in top.orderBy("position").collect()] == [("e", 1), ("b", 2)]


def test_components_brute_force(spark):
    rows = [("a", "s1"), ("b", "s1"), ("b", "s2"), ("c", "s2"), ("d", "s3"), ("e", "s4"),
            ("f", "s4"), ("g", "s5")]
    got = {r.name: (r.component, r.size) for r in
           connected_components(spark.createDataFrame(rows, "name string, show string"),
                                "name", "show").collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1),
                   "e": ("e", 2), "f": ("e", 2), "g": ("g", 1)}


def test_pagerank_needs_few_steps_beside_a_hub(spark):
    chain = [(f"v{i + j:02}", f"c{i}") for i in range(50) for j in (0, 1)]
    hub = [x for i in range(50) for x in (("v00", f"h{i}"), (f"w{i}", f"h{i}"))]
    rows = spark.createDataFrame(chain + hub, "name string, show string")
    got = co_membership_pagerank(rows, "name", "show", max_iter=60)
    assert got.count() == 101 and abs(got.agg(F.sum("score")).first()[0] - 1) < 1e-9


def test_pagerank_matches_dense_power_iteration(spark):
    rows = [("a", "s1"), ("b", "s1"), ("c", "s1"), ("b", "s2"), ("c", "s2"), ("d", "s3"),
            ("c", "s3"), ("e", "s4")]
    got = {r.name: r.score for r in co_membership_pagerank(
        spark.createDataFrame(rows, "name string, show string"), "name", "show").collect()}
    names = sorted({n for n, _ in rows})
    idx = {n: i for i, n in enumerate(names)}
    shows = {}
    for n, s in rows:
        shows.setdefault(s, set()).add(n)
    n = len(names)
    w = np.zeros((n, n))
    for members in shows.values():
        for a in members:
            for b in members:
                if a != b:
                    w[idx[a], idx[b]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        out = w.sum(axis=1)
        dangling = r[out == 0].sum()
        nr = np.full(n, 0.15 / n) + 0.85 * dangling / n
        for a in range(n):
            if out[a] > 0:
                nr += 0.85 * r[a] * w[a] / out[a]
        if np.abs(nr - r).sum() < 1e-13:
            r = nr
            break
        r = nr
    for name in names:
        assert abs(got[name] - r[idx[name]]) <= 1e-7 * r[idx[name]]
    assert abs(sum(got.values()) - 1.0) < 1e-8


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(11)
    vals = ["HOT"] * 3000 + ["WARM"] * 150 + [f"v{rnd.randint(0, 5000)}" for _ in range(6850)]
    rnd.shuffle(vals)
    df = spark.createDataFrame([(v,) for v in vals], "x string").repartition(6)
    got = {r.item: r["count"] for r in heavy_hitters(df, "x").collect()}
    n = len(vals)
    assert "HOT" in got and "WARM" in got
    assert abs(got["HOT"] - 3000) <= 0.005 * n
    for item in got:
        assert vals.count(item) > 0.005 * n


def test_upsert_is_idempotent_and_order_free(spark):
    schema = "k string, v string, t int"
    empty = spark.createDataFrame([], schema)
    b1 = spark.createDataFrame([("a", "a1", 1), ("b", "b1", 1)], schema)
    b2 = spark.createDataFrame([("a", "a2", 2), ("c", "c2", 2)], schema)
    late = spark.createDataFrame([("a", "a0", 0)], schema)
    s1 = upsert_latest(upsert_latest(empty, b1, ["k"], ["t"]), b2, ["k"], ["t"])
    s2 = upsert_latest(upsert_latest(upsert_latest(empty, b2, ["k"], ["t"]), late, ["k"], ["t"]),
                       b1, ["k"], ["t"])
    again = upsert_latest(s1, b2, ["k"], ["t"])
    want = {("a", "a2", 2), ("b", "b1", 1), ("c", "c2", 2)}
    for df in (s1, s2, again):
        assert {tuple(r) for r in df.collect()} == want
    assert latest_by_key(b1.unionByName(b2), ["k"], ["t"]).count() == 3


def test_contract_violations(spark):
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("s", T.StringType())])
    c = TableContract("t", schema, ("k",), required=("k", "s"), max_length=3)
    df = spark.createDataFrame([(1, "ab"), (1, "abcd"), (2, None), (None, "x")], schema)
    got = sorted((r.kind, r.column_name, r.key_text, r.n) for r in violations(df, c).collect())
    assert got == [("duplicate_key", None, "1", 2), ("null", "k", "", 1), ("null", "s", "2", 1),
                   ("too_long", "s", "1", 1)]


def test_top_rank_per_group_matches_plain_rank(spark):
    from marquee.operators.pairs import top_rank_per_group
    rnd = random.Random(5)
    rows = [(f"g{rnd.randint(0, 2)}", f"k{i}", rnd.randint(0, 15)) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, k string, v int")
    got = {(r.g, r.k): r["rank"] for r in top_rank_per_group(df, "g", "v", 5, "k", salts=7).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        vals = [r for r in rows if r[0] == g]
        for r in vals:
            rank = 1 + sum(1 for x in vals if x[2] > r[2])
            if rank <= 5:
                want[(g, r[1])] = rank
    assert got == want


def test_near_duplicate_titles_edge_forms(spark):
    import datetime as dt
    from marquee.plans.catalogue import near_duplicate_titles
    # Made-up titles for the test: empty normal forms, one-character forms.
    rows = [("V1", "A", "!!"), ("V1", "B", "()"), ("V1", "C", "x"), ("V1", "D", "X"),
            ("V1", "E", "abcdef"), ("V1", "F", "abcdeg"), ("V2", "G", "x")]
    shows = spark.createDataFrame(rows, "mt10id string, mt20id string, prfnm string")
    got = {(r.mt20id_a, r.mt20id_b): r.similarity
           for r in near_duplicate_titles(shows).collect()}
    assert got == {("C", "D"): 1.0}
