"""Cleaning and encoding a text corpus, stage by stage.

Each stage is a function of ``(spark, docs, data_dir)``.  :func:`run` writes what
a stage returns as Parquet in the cluster's shared folder and reads it back for
the next one, so a lost executor costs one stage's tasks at most.  All stages but
the last return the columns of ``documents``.  Rows without an id stay, and rows
that repeat an id stay or go together.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.jaccard import similar_groups
from marquee.llm.labelled import held_out
from marquee.llm.leaks import with_leaks
from marquee.llm.pieces import with_pieces
from marquee.llm.repeats import remove_repeats
from marquee.llm.toxicity import with_toxicity
from marquee.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are probably toxic go."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    return with_toxicity(docs, docs, labels, into="_toxic").where("_toxic < 0.5").drop("_toxic")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of linked near-duplicates the document with the smallest id stays."""
    copies = similar_groups(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Passages of 50 words and more stay in their first document only.

    Documents of which nothing is left go; what stays keeps its line breaks and spaces.
    """
    rows = remove_repeats(docs, as_written=True).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept"))
    size = F.when(F.col("n_removed") == 0, F.col("row.n_chars")).otherwise(F.length("kept"))
    made = {"text": text, "n_chars": size.cast(docs.schema["n_chars"].dataType)}
    return rows.select(*(made.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return with_leaks(docs, items, into="_leaks").where("size(_leaks) = 0").drop("_leaks")


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, and the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = with_pieces(docs, model)
    return rows.select("doc_id", "lang", "source", F.size("piece_ids").alias("n_tokens"),
                       "piece_ids", "piece_text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeats),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("token_ids", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on ``documents``; returns what the last one wrote."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
