"""Every text operator runs where only the driver has this package."""

import os
import subprocess
import sys
import tempfile

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

SCRIPT = """
import sys
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").getOrCreate())

def importable(batches):
    import importlib.util
    for batch in batches:
        yield batch.assign(id=int(importlib.util.find_spec("marquee") is not None))

assert spark.range(1).mapInPandas(importable, "id long").first().id == 0
sys.path.insert(0, sys.argv[1])
import corpus_pipeline
from marquee.llm import (conversations, html_text, jaccard, leaks, licences, pieces, quality,
                         repeats, rules, runs, toxicity, urls, vectors)
folder = sys.argv[2]
for job in (repeats.repeat_removal, leaks.benchmark_leaks, jaccard.shingle_groups,
            html_text.page_texts, vectors.embedding_groups, licences.document_licenses,
            urls.page_verdicts, quality.document_quality, pieces.document_pieces,
            toxicity.document_toxicity, rules.document_rules, corpus_pipeline.run):
    job(spark, folder).write.format("noop").mode("overwrite").save()
runs.with_runs(spark.read.parquet(folder + "/documents.parquet")).write.format("noop") \\
    .mode("overwrite").save()
conversations.prefix_trie(spark.read.parquet(folder + "/conversations.parquet")).collect()
print("all ran")
"""


def test_workers_without_the_package(data_root):
    folder = tempfile.mkdtemp(prefix="marquee-bare-")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT, ROOT, f"{data_root}/sf0.001"], cwd=folder,
                          env=env, capture_output=True, text=True)
    assert "all ran" in done.stdout, done.stderr[-3000:]
