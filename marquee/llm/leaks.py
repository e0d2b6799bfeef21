"""Benchmark decontamination: short test items found inside long documents.

Method: size-partitioned MinHash containment search.  Test items are grouped
by size.  An item's signature is its smallest shingle hashes, as many as its
group's largest item could lose and still be contained; a document that holds
the wanted share of the item has at least one of them, however long it is.
Candidates are verified by exact shingle containment.  Documents are only
mapped over, never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.jaccard import shingle_sets
from marquee.llm.words import text_function, windows, words
from marquee.shipping import by_value, share

U = np.uint64
FOUND = "array<struct<item_id: long, n_found: int, n_shingles: int>>"
_FOUND = pa.list_(pa.struct([("item_id", pa.int64()), ("n_found", pa.int32()),
                             ("n_shingles", pa.int32())]))
_MASK = U((1 << 20) - 1)


class ItemIndex:
    """Signatures of a block of items, by size group, and their whole shingle sets."""

    def __init__(self, ids: list[int | None], texts: list[bytes | None], size: int, percent: int):
        self.percent = percent
        who, key = shingle_sets(texts, size)
        self.ids = ids
        self.sets = np.split(key, np.cumsum(np.bincount(who, minlength=len(ids)))[:-1])
        # An item below the shingle size is one phrase of that many words.
        short = words(texts).first
        self.lengths = sorted({min(size, n) for n in np.diff(short).tolist() if n})
        self.seen = np.zeros(int(_MASK) + 1, dtype=bool)
        groups: dict[int, list] = {}
        for i, keys in enumerate(self.sets):
            if len(keys):
                groups.setdefault(len(keys).bit_length(), []).append(i)
        self.groups = []
        for bits, members in groups.items():
            largest = (1 << bits) - 1
            lose = largest - -(-percent * largest // 100) + 1
            sign = [self.sets[i][:lose] for i in members]
            item = np.repeat(members, [len(s) for s in sign])
            sign = np.concatenate(sign)
            order = np.argsort(sign, kind="stable")
            self.groups.append((sign[order], item[order]))
            self.seen[sign & _MASK] = True

    def search(self, texts: list[bytes | None]) -> list[list[dict]]:
        """For each text the items of which it holds at least ``percent``."""
        w = words(texts, lower=True)
        found = [windows(w.key, w.first, n) for n in self.lengths]
        out: list[list[dict]] = [[] for _ in texts]
        pairs = set()
        for start, key in found:
            at = np.flatnonzero(self.seen[key & _MASK])
            who = np.searchsorted(w.first, start[at], "right") - 1
            for sign, item in self.groups:
                a = np.searchsorted(sign, key[at])
                b = np.searchsorted(sign, key[at], "right")
                for j in np.flatnonzero(b > a):
                    pairs.update((int(who[j]), int(i)) for i in item[a[j]:b[j]])
        for d, i in sorted(pairs):
            have = np.concatenate([key[np.searchsorted(start, w.first[d]):
                                       np.searchsorted(start, w.first[d + 1])]
                                   for start, key in found])
            n, both = len(self.sets[i]), int(np.isin(self.sets[i], have).sum())
            if 100 * both >= self.percent * n:
                out[d].append({"item_id": self.ids[i], "n_found": both, "n_shingles": n})
        return out


def _item_blocks(items: DataFrame, item_id: str, text: str, limit: int) -> Iterator[tuple]:
    ids, texts, size = [], [], 0
    for i, t in items.select(F.col(item_id).cast("long"), F.col(text).cast("string")) \
            .toLocalIterator():
        if ids and size + len(t or "") > limit:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(i)
        texts.append(t.encode() if t else None)
        size += len(t or "")
    if ids:
        yield ids, texts


def with_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", size: int = 5, percent: int = 75,
               block_chars: int = 1 << 22, into: str = "leaks") -> DataFrame:
    """Add a column ``into``: the items of which each document holds at least
    ``percent`` of the distinct ``size``-word shingles (words without ASCII white
    space, A-Z lower-cased), with the number found and the item's number.

    Items come in blocks of at most ``block_chars`` characters (a longer item
    alone), each sent to the executors once and searched in one pass over the
    documents.  Null and empty items match nothing and null and empty documents
    hold nothing (an empty list); an item shorter than ``size`` words is one
    phrase.  Repeated items are each reported.
    """
    found = []
    for ids, texts in _item_blocks(items, item_id, item_text, block_chars):
        index = share(docs.sparkSession, ItemIndex(ids, texts, size, percent))

        found.append(text_function(lambda texts, index=index: index.value.search(texts),
                                   _FOUND, FOUND)(text))
    return docs.withColumn(into, F.concat(*found) if found else F.array().cast(FOUND))


def benchmark_leaks(spark, data_dir: str) -> DataFrame:
    """Every (document, benchmark item) pair of which the document holds three quarters."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return with_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select(
        "doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


by_value(__name__)
