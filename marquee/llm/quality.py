"""Quality classifier: which dictionary compresses a text better?

Two zstandard dictionaries are built, from texts marked good and marked bad.
A text is compressed with each; the size difference, divided by the text's
length, says which kind it resembles.  A small logistic curve over it and the
compressed shares turns it into a probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.labelled import held_out, labelled_sample
from marquee.llm.words import text_function
from marquee.shipping import by_value, share

LEVEL, DICTIONARY = 3, 112_640


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary; where there is too little to train on, the texts' ends."""
    try:
        return zstandard.train_dictionary(DICTIONARY, texts).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[-DICTIONARY:]


class CompressionClassifier:
    """Half of the sample fills the dictionaries, the other half fits the curve."""

    def __init__(self, sample: list[tuple[bytes, int]], steps: int = 30):
        sample = [(t, y) for t, y in sample if t]
        built, fitted = sample[::2], sample[1::2]
        self.dictionaries = [_dictionary([t for t, y in built if y == kind]) for kind in (1, 0)]
        y = np.array([y for _, y in fitted], dtype=float)
        x = self._features([t for t, _ in fitted])
        self.center, self.scale = x.mean(0) if len(x) else 0.0, 1.0
        self.scale = np.maximum((x - self.center).std(0), 1e-9) if len(x) else 1.0
        x = self._design(x)
        self.weight = np.zeros(x.shape[1])
        ridge = np.eye(x.shape[1]) * 0.1
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weight, -30, 30)))
            slope = x.T @ (p - y) + ridge @ self.weight
            self.weight -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, slope)

    def _design(self, x: np.ndarray) -> np.ndarray:
        x = np.clip((x - self.center) / self.scale, -5, 5)
        return np.column_stack([np.ones(len(x)), x, x * x, x[:, :1] * x[:, 1:]])

    def _features(self, texts: list[bytes]) -> np.ndarray:
        """Per text: size difference by length, and the share left by the good dictionary."""
        good, bad = (zstandard.ZstdCompressor(
            level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False)
            for d in self.dictionaries)
        size = np.array([(len(good.compress(t)), len(bad.compress(t)), len(t)) for t in texts],
                        dtype=float).reshape(-1, 3)
        return np.column_stack([(size[:, 1] - size[:, 0]) / size[:, 2],
                                np.log(size[:, 0] / size[:, 2])])

    def predict(self, texts: list[bytes | None]) -> np.ndarray:
        """The probability of a good text; 0 for one that is null or blank."""
        out = np.zeros(len(texts))
        some = [i for i, t in enumerate(texts) if t and not t.isspace()]
        if some:
            x = self._design(self._features([texts[i] for i in some]))
            out[some] = 1 / (1 + np.exp(-np.clip(x @ self.weight, -30, 30)))
        return out


def with_quality(docs: DataFrame, labelled: DataFrame, labels: DataFrame, label: str = "quality",
                 text: str = "text", doc_id: str = "doc_id", sample: int = 8000,
                 into: str = "quality") -> DataFrame:
    """Add the probability that a text is good as column ``into``.

    The classifier is fitted on at most ``sample`` rows of ``labelled`` that
    ``labels`` marks.  Whole texts are scored; null and blank texts score 0.
    """
    rows = labelled_sample(labelled, labels, label, sample, doc_id, text)
    model = share(docs.sparkSession, CompressionClassifier(rows))
    return docs.withColumn(into, text_function(lambda texts: model.value.predict(texts),
                                               pa.float64(), "double")(text))


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality of all documents; every fifth is held out of the fit."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    return with_quality(docs, docs, labels, into="score").select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


by_value(__name__)
