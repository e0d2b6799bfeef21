"""Periodic runs against a direct search in plain Python."""

import random

from marquee.llm.runs import with_runs

COLUMNS = "doc_id long, text string, runs string"


def plain(text, times=4, least=6):
    w = (text or "").encode().split()
    found = {}
    for q in range(1, len(w) // times + 1):
        i = 0
        while i + q < len(w):
            if w[i] != w[i + q]:
                i += 1
                continue
            end = i + q
            while end < len(w) and w[end] == w[end - q]:
                end += 1
            if end - i >= max(least, times * q):
                found.setdefault((i, end), q)
            i = end - q + 1
    runs = sorted((i, end - i, q) for (i, end), q in found.items())
    gone = {x for i, n, q in runs for x in range(i + q, i + n)}
    return len(w), runs, b" ".join(x for i, x in enumerate(w) if i not in gone).decode()


def check(spark, texts, **options):
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], COLUMNS)
    rows = with_runs(frame.repartition(5), **options).collect()
    assert len(rows) == len(texts)
    for r in rows:
        got = r.periodic
        assert r.runs == "x"
        assert (got.n_words, [tuple(x) for x in got.runs], got.collapsed) == \
            plain(texts[r.doc_id], **options), texts[r.doc_id]


def test_matches_plain_search_on_made_up_texts(spark):
    r = random.Random(3)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "é é é é é é\x1c é", "b a b a b a b"]
    texts += [texts[5]] * 3 + [" ".join(["same"] * 5000), " ".join("abcdefg" * 900)]
    for _ in range(400):
        w = []
        for _ in range(r.randint(1, 5)):
            unit = [r.choice("abc") for _ in range(r.randint(1, 9))]
            w += (unit * r.randint(1, 8))[:r.randint(1, 60)]
            w += [r.choice("abcdefghijkl") for _ in range(r.randint(0, 4))]
        texts.append(r.choice([" ", "\n", "\t "]).join(w))
    check(spark, texts)
    check(spark, texts[:150], times=2, least=4)
    check(spark, texts[:150], times=3, least=20)


def test_nested_runs_keep_their_own_periods(spark):
    unit = "x " * 7 + "y "
    check(spark, [unit * 6, "z " + unit * 5 + "x x x x x x x x x x"])


def test_no_rows(spark):
    assert with_runs(spark.createDataFrame([], COLUMNS)).count() == 0


def test_landed_documents(spark, data_root):
    texts = [x.text for x in spark.read.parquet(
        f"{data_root}/sf0.001/documents.parquet").select("text").collect()]
    check(spark, [t if t and len(t) < 20_000 else "a" for t in texts])
