"""Toxicity: a factorization machine over hashed terms.

Terms are a document's distinct words (A-Z lower-cased) and their beginnings,
so that inflected forms count too.  Next to one weight per term the machine
learns a short vector per term; the product of two vectors is the weight of the
pair, for example of an insult and a mention of a group, which a sum of single
weights misses.  Terms without a sign of toxicity get no weights, which keeps
long documents from adding up noise.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.labelled import held_out, labelled_sample
from marquee.llm.words import mix, owners, text_function, words
from marquee.shipping import by_value, share

U = np.uint64
#: Hash buckets, bytes of a word's beginning, factors of a term.
BUCKETS, STEMS, FACTORS = 1 << 20, (4, 5, 6), 4


def _terms(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """``(text number, bucket)`` of every word and its beginnings, with repeats."""
    w = words(texts, lower=True)
    data = np.frombuffer(w.text + b"\0" * max(STEMS), dtype=np.uint8)
    who, keys, stem = owners(w.first), [w.key], np.zeros(len(w.key), dtype=U)
    for i in range(max(STEMS)):
        byte = np.where(w.begin + i < w.end, data[w.begin + i], 0)
        stem = stem * U(256) + byte.astype(U)
        if i + 1 in STEMS:
            keys.append(mix(stem * U(8) + U(i)))
    return np.tile(who, len(keys)), np.concatenate(keys) & U(BUCKETS - 1)


def _distinct(who, term, count):
    pair = np.unique(who.astype(np.int64) * count + term.astype(np.int64))
    return pair // count, pair % count


def _sample_terms(sample: list[tuple[bytes, int]], size: int = 100):
    """``(text number, bucket)`` of the distinct terms, some texts at a time."""
    for i in range(0, len(sample), size):
        who, term = _distinct(*_terms([t for t, _ in sample[i:i + size]]), BUCKETS)
        yield who + i, term


class FactorizationMachine:
    """``score = bias + sum of weights + sum over pairs of products of vectors``."""

    def __init__(self, sample: list[tuple[bytes, int]], steps: int = 300, rate: float = 0.2,
                 decay: float = 1e-4):
        y = np.array([label for _, label in sample], dtype=float)
        base = (y.sum() + 0.5) / (len(y) + 1)
        self.bias = float(np.log(base / (1 - base)))
        # Two passes over the texts: only terms that get weights are held for all of them.
        seen, toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
        for who, term in _sample_terms(sample):
            seen += np.bincount(term, minlength=BUCKETS)
            toxic += np.bincount(term, y[who], minlength=BUCKETS)
        sign = (toxic - seen * base) / np.sqrt(np.maximum(seen, 1) * base * (1 - base))
        kept = np.flatnonzero((seen >= 3) & (np.abs(sign) > 4))
        self.row = np.full(BUCKETS, -1, dtype=np.int32)
        self.row[kept] = np.arange(len(kept))
        self.weight = np.zeros(len(kept))
        self.vector = np.random.default_rng(7).normal(0, 0.02, (FACTORS, len(kept)))
        found = [np.zeros((2, 0), dtype=np.int64)]
        for who, term in _sample_terms(sample):
            known = self.row[term] >= 0
            found.append(np.stack((who[known], self.row[term[known]])))
        who, term = np.concatenate(found, axis=1)
        speed = [1e-8, np.full(len(kept), 1e-8), np.full(self.vector.shape, 1e-8)]
        for _ in range(steps if len(kept) else 0):
            score, total = self._score(who, term, len(y))
            wrong = (1 / (1 + np.exp(-score)) - y) / len(y)
            slope = [wrong.sum(), np.bincount(term, wrong[who], minlength=len(kept))
                     + decay * self.weight,
                     np.stack([np.bincount(term, wrong[who] * (t[who] - v[term]),
                                           minlength=len(kept))
                               for t, v in zip(total, self.vector)]) + decay * self.vector]
            step = []
            for i, g in enumerate(slope):
                speed[i] = speed[i] + g * g
                step.append(rate * g / np.sqrt(speed[i]))
            self.bias -= float(step[0])
            self.weight -= step[1]
            self.vector -= step[2]

    def _score(self, who, term, n):
        total = [np.bincount(who, v[term], minlength=n) for v in self.vector]
        pairs = sum(t * t - np.bincount(who, v[term] ** 2, minlength=n)
                    for t, v in zip(total, self.vector)) / 2
        return np.clip(self.bias + np.bincount(who, self.weight[term], minlength=n) + pairs,
                       -30, 30), total

    def predict(self, texts: list[bytes | None]) -> np.ndarray:
        who, term = _terms(texts)
        term = self.row[term]
        who, term = _distinct(who[term >= 0], term[term >= 0], max(1, len(self.weight)))
        return 1 / (1 + np.exp(-self._score(who, term, len(texts))[0]))


def with_toxicity(docs: DataFrame, labelled: DataFrame, labels: DataFrame, label: str = "toxic",
                  text: str = "text", doc_id: str = "doc_id", sample: int = 8000,
                  into: str = "toxicity") -> DataFrame:
    """Add the probability that a document is toxic as column ``into``.

    The machine is fitted on at most ``sample`` rows of ``labelled`` that
    ``labels`` marks.  Whole texts are scored; null and empty texts get the
    share of toxic rows in the sample, without labels one half.
    """
    machine = FactorizationMachine(labelled_sample(labelled, labels, label, sample, doc_id, text))
    machine = share(docs.sparkSession, machine)
    return docs.withColumn(into, text_function(lambda texts: machine.value.predict(texts),
                                               pa.float64(), "double")(text))


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity of all documents; every fifth is held out of the fit."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    return with_toxicity(docs, docs, labels, into="score").select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


by_value(__name__)
