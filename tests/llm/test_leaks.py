"""Test items inside documents, against exact containment in plain Python."""

import random
import re

from marquee.llm.leaks import benchmark_leaks, with_leaks


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return w, {tuple(w[p:p + 5]) for p in range(max(1, len(w) - 4))} if w else set()


def plain(docs, items):
    out = set()
    for d, t in docs:
        w, _ = shingles(t)
        for i, q in items:
            _, s = shingles(q)
            both = sum(any(tuple(w[p:p + len(g)]) == g for p in range(len(w))) for g in s)
            if s and 100 * both >= 75 * len(s):
                out.add((d, i, both, len(s)))
    return out


def test_matches_exact_containment(spark):
    r = random.Random(2)
    word = lambda: r.choice("abcdefgh") + str(r.randint(0, 99))
    items = [(i, " ".join(word() for _ in range(r.choice([2, 5, 9, 20, 33, 70]))))
             for i in range(40)] + [(40, None), (41, ""), (42, "x y")]
    docs = [(0, None), (1, "")]
    for d in range(2, 80):
        w = [word() for _ in range(r.randint(0, 200))]
        for _ in range(r.randint(0, 2)):
            q = (r.choice(items)[1] or "").upper().split()
            for _ in range(r.randint(0, 3)):
                if q:
                    q[r.randrange(len(q))] = word()
            p = r.randint(0, len(w))
            w[p:p] = q
        docs.append((d, " ".join(w)))
    frame = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, item_id string")
    asked = spark.createDataFrame(items, "item_id long, text string")
    for block in (1 << 22, 300):
        got = {(x.doc_id, *leak) for x in with_leaks(frame, asked, block_chars=block).collect()
               for leak in x.leaks}
        assert got == plain(docs, items) and len(got) > 20
    assert with_leaks(frame.limit(0), asked).count() == 0
    assert with_leaks(frame, asked.limit(0)).where("size(leaks) = 0").count() == len(docs)


def test_landed_benchmark(spark, data_root):
    def read(table):
        rows = spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").collect()
        return [(x[0], x["text"]) for x in rows]

    got = set(map(tuple, benchmark_leaks(spark, f"{data_root}/sf0.001").collect()))
    assert got == plain(read("documents"), read("benchmark"))
    assert got
