"""Counts against plain Python, the promise of the cutoffs, and held-out texts."""

import math
import random
import re

from pyspark.sql import functions as F

from marquee.llm.rules import binomial_tail, document_rules, quality_rules, with_counts

LABELS = "doc_id long, quality int"


def plain(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    at = {}
    for i in range(len(w) - 4):
        at.setdefault(tuple(w[i:i + 5]), []).append(i)
    again = {i + d for starts in at.values() if len(starts) > 1 for i in starts for d in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(again))


def test_counts(spark):
    r = random.Random(4)
    texts = [None, "", "\n \n", "é😀 # é😀", "a b c d e a b c d e", "x\nx\n x\nx", "b " * 40_000,
             "\x1c \x85 a"]
    for _ in range(300):
        texts.append(r.choice([" ", "\n"]).join(r.choice(["ab", "é", "C!", "<d>", "\n"])
                                                for _ in range(r.randint(0, 90))))
    frame = spark.createDataFrame(list(enumerate(texts)), "n_words int, text string").repartition(4)
    for x in with_counts(frame).collect():
        assert tuple(x.counts)[:5] == plain(x.text), x.text
    assert with_counts(frame.limit(0)).count() == 0


def test_binomial_tail_is_exact():
    for n, p in ((1, 0.5), (12, 0.02), (300, 0.02), (300, 0.7)):
        for k in range(n + 1):
            want = sum(math.comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1))
            assert abs(binomial_tail(k, n, p) - want) < 1e-9


def test_cutoffs_reject_few_good_texts(spark):
    """Made-up texts: in stratum a symbols mark bad texts, in b good texts have them too."""
    r = random.Random(8)
    rows, labels = [], []
    for i in range(6000):
        lang = r.choice("ab") if i % 50 else None
        good = r.random() < 0.7
        share = r.random() * (0.1 if good and lang == "a" else 1)
        text = " ".join(f"w{r.randrange(10**6)}" + "#" * (r.random() < share) for _ in range(60))
        rows.append((i, lang, text, 0))
        labels.append((i, int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, kept int")
    marks = spark.createDataFrame(labels, LABELS)
    for allowed in (0.02, 0.1):
        got = quality_rules(docs, marks, allowed=allowed).join(marks, "doc_id")
        kept = {(x.stratum, x.quality): x.kept for x in got.groupBy("stratum", "quality").agg(
            F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
        assert kept["a", 1] >= 1 - allowed and kept["b", 1] >= 1 - allowed
        assert kept["a", 0] < 0.25
        # Too few labels without a stratum: nothing is promised, so nothing is rejected.
        assert kept[None, 1] == kept[None, 0] == 1


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, None), (2, "x", ""), (3, "x", "b " * 50_000), (3, "x", "b " * 50_000),
         (None, "x", "one two three four five six seven eight nine ten")],
        "doc_id long, lang string, text string")
    marks = spark.createDataFrame([(3, 1), (3, 0), (9, None), (None, 1)], LABELS)
    for labels in (marks, marks.limit(0)):
        got = quality_rules(docs, labels).collect()
        assert [x.kept for x in sorted(got, key=lambda x: x.n_words)] == [False, False, True, False, False]
    assert quality_rules(docs.limit(0), marks).count() == 0


def test_landed_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = document_rules(spark, folder)
    assert got.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    kept = dict(got.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").groupBy("quality")
                .agg(F.avg(F.col("kept").cast("int"))).collect())
    assert kept[1] > 0.97 and kept[0] < 0.2
