"""The stages on made-up documents with known faults."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture()
def folder(spark, tmp_dir):
    """Made-up corpus: ids say what is wrong with a document."""
    r = random.Random(3)
    text = lambda n: " ".join(r.choice("abcdefgh") + str(r.randint(0, 999)) for _ in range(n))
    docs = [(i, text(120)) for i in range(40)]
    docs += [(100 + i, text(60) + " awful " + text(9)) for i in range(40)]
    docs += [(200, docs[3][1]), (201, docs[4][1] + " more")]
    passage, item = text(70), text(20)
    docs += [(300, text(80) + " " + passage), (301, passage + "\n" + text(80)), (302, passage)]
    docs += [(400, text(300) + " " + item + " " + text(300)), (500, None), (501, ""), (None, "x")]
    spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in docs],
                          "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{tmp_dir}/in/documents.parquet")
    spark.createDataFrame([(i, int(100 <= i < 200)) for i in (*range(40), *range(100, 140))],
                          "doc_id long, toxic int").write.parquet(f"{tmp_dir}/in/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string") \
        .write.parquet(f"{tmp_dir}/in/benchmark.parquet")
    return f"{tmp_dir}/in"


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        seen[name] = {x.doc_id: x for x in docs.collect()}
        if name != "token_ids":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    clean = {*range(40), 300, 301, 302, 400, 500, 501, None}
    assert set(seen["toxicity"]) == clean | {200, 201}
    assert set(seen["near_duplicates"]) == clean
    assert set(seen["repeated_passages"]) == clean - {302}
    cut = seen["repeated_passages"][301]
    assert len(cut.text.split()) == 80 and cut.n_chars == len(cut.text)
    assert set(seen["benchmark_leaks"]) == clean - {302, 400}
    assert seen["token_ids"][5].piece_text == seen["benchmark_leaks"][5].text


def test_run_and_empty_corpus(spark, folder):
    assert corpus_pipeline.run(spark, folder).count() == 45
    empty = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0
