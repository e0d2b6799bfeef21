"""Text classifiers on held-out rows, and their defined results for odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from marquee.llm.labelled import held_out
from marquee.llm.quality import document_quality, with_quality
from marquee.llm.toxicity import FactorizationMachine, document_toxicity, with_toxicity


@pytest.mark.parametrize("score, label, least", [(document_quality, "quality", 0.93),
                                                 (document_toxicity, "toxic", 0.95)])
def test_held_out_accuracy(spark, data_root, score, label, least):
    folder = f"{data_root}/sf0.1"
    got = score(spark, folder)
    assert got.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    right = got.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    by_label = dict(right.groupBy(label).agg(
        F.avg((F.col("predicted") == F.col(label)).cast("double"))).collect())
    assert min(by_label.values()) > least - 0.13
    assert right.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0] > least


def test_pairs_of_terms_matter():
    """Made-up texts: only the two words together are toxic."""
    r = random.Random(5)
    sample = []
    for _ in range(3000):
        a, b = r.random() < 0.4, r.random() < 0.4
        w = [r.choice("qwertyuiop") * 7 for _ in range(10)] + ["insulting"] * a + ["grouping"] * b
        r.shuffle(w)
        sample.append((" ".join(w).encode(), int(a and b)))
    machine = FactorizationMachine(sample)
    low, one, other, both = machine.predict([b"x", b"insulting x", b"grouping", b"grouping Insulting"])
    assert both > 0.8 and max(low, one, other) < 0.3


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, 1), (2, "", 2), (3, " \n", 3), (3, "b " * 50_000, 3), (4, "a b", None)],
        "doc_id long, text string, score int")
    labels = spark.createDataFrame([(3, 1, 1), (4, 0, 0), (9, None, None)],
                                   "doc_id long, quality int, toxic int")
    for add, into in ((with_quality, "quality"), (with_toxicity, "toxicity")):
        for marks in (labels, labels.limit(0)):
            got = add(docs, docs, marks).collect()
            assert len(got) == 5 and all(0 <= x[into] <= 1 for x in got)
        assert add(docs.limit(0), docs, labels).count() == 0
    assert docs.where(held_out()).count() < 5
