"""Substring dedup: remove long passages that an earlier document already has.

Method: fixed-block anchors.  Every document's non-overlapping blocks of half
a window are indexed, and every rolling window of that length probes the
index, so any repeated passage of a full window is hit wherever it stands.
Hits are then extended to maximal exact repeats: the full windows around each
hit look for the smallest document that has them, and adjoining windows merge.
Both lookups are shuffles by hash; no document meets another as a pair, so a
passage shared by very many documents costs one posting in each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.postings import (PACKED, U, answer, by_key, meet, pack, partitions, place,
                                  travel, unpack)
from marquee.llm.words import mix, owners, slices, windows, words
from marquee.shipping import by_value

#: Stands for a null id, which comes after every other.
LAST = 2**63 - 1


class _Told:
    """The (owner, key) postings that were sent back to this partition."""

    def __init__(self, told):
        owner, key, _ = unpack(told)
        self.owner = np.unique(owner)
        self.pair = np.unique(mix(owner.view(U)) + key)

    def has(self, owner, key) -> np.ndarray:
        out = np.isin(owner, self.owner)
        if out.any():
            have = mix(owner[out].view(U)) + key[out]
            at = np.searchsorted(self.pair, have)
            out[out] = self.pair[np.minimum(at, len(self.pair) - 1)] == have
        return out


def _anchored(owner, key):
    """Keep windows that are some document's block and occur in another one."""
    window = key & ~U(1)
    order = np.lexsort((key, owner, window))
    owner, key, window = owner[order], key[order], window[order]
    if not len(key):
        return owner, key, None
    start = np.flatnonzero(np.concatenate(([True], window[1:] != window[:-1])))
    last = np.concatenate((start[1:], [len(key)])) - 1
    good = ((np.bitwise_or.reduceat(key, start) & U(1)) == 1) & (owner[start] != owner[last])
    keep = np.repeat(good, last - start + 1)
    return owner[keep], window[keep], None


def _seen_before(owner, key):
    """Keep postings for which a smaller owner has the same key."""
    owner, key, start, group = by_key(owner, key)
    keep = owner > owner[start][group] if len(key) else np.zeros(0, dtype=bool)
    return owner[keep], key[keep], None


def _blocks(batch_words, ids, half):
    """Half-size windows: where they start, their owner, and a key whose lowest
    bit says whether the window is a block of its document."""
    start, key = windows(batch_words.key, batch_words.first, half)
    who = owners(batch_words.first)[start]
    block = (start - batch_words.first[who]) % half == 0
    return start, ids[who], (key & ~U(1)) | block.astype(U)


def _as_written(text: bytes, begin: np.ndarray, keep: np.ndarray) -> bytes:
    """The text without the words that are not kept and the white space after them."""
    edge = np.flatnonzero(np.diff(keep.astype(np.int8), prepend=1, append=1))
    at = np.append(begin, len(text))[edge].tolist()
    return b"".join(text[a:b] for a, b in zip([0, *at[1::2]], [*at[::2], len(text)]))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   size: int = 50, as_written: bool = False) -> DataFrame:
    """Remove every word covered by a run of ``size`` words that also starts in a
    document with a smaller id; runs are judged on the input texts.

    Returns one row per input row: ``row`` (a struct of the other columns,
    whatever their names), the input ``text``, ``n_words``, ``n_removed`` and ``kept``, the words
    that stay joined by one space, or ``as_written`` with their own white space.  A null text has no words; texts shorter
    than ``size`` words and repeats inside one document stay.  A null id counts
    as larger than all others; rows with the same id count as one document.
    ``size`` must be even.
    """
    half = size // 2
    parts = partitions(docs)
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST)).alias("owner"),
                       F.col(text).cast("string").alias("text"), F.struct(*others).alias("row"))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text"):
            _, who, key = _blocks(words(texts), np.asarray(batch.column("owner")), half)
            yield pack(who, key, place(key, parts), 4)

    def extend(told, batches) -> Iterator[pa.RecordBatch]:
        known = _Told(told)
        for batch, texts in slices(batches, "text"):
            w, ids = words(texts), np.asarray(batch.column("owner"))
            start, who, key = _blocks(w, ids, half)
            hit = np.zeros(len(w.key) + half + 2, dtype=np.int64)
            hit[start + 1] = known.has(who, key & U(0xFFFFFFFE))
            hit = np.cumsum(hit)
            start, key = windows(w.key, w.first, size)
            near = hit[start + half + 1] > hit[start]
            yield pack(ids[owners(w.first)[start[near]]], key[near], place(key[near], parts))

    def cut(told, batches) -> Iterator[pa.RecordBatch]:
        known = _Told(told)
        for batch, texts in slices(batches, "text"):
            w, ids = words(texts), np.asarray(batch.column("owner"))
            start, key = windows(w.key, w.first, size)
            start = start[known.has(ids[owners(w.first)[start]], key)]
            edge = np.zeros(len(w.key) + 1, dtype=np.int64)
            edge[start] += 1
            edge[start + size] -= 1
            keep = np.cumsum(edge[:-1]) == 0
            kept = np.concatenate(([0], np.cumsum(keep)))[w.first]
            n_words = np.diff(w.first)
            text_at = np.cumsum([0, *(len(t or b"") + 1 for t in texts)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("text"), pa.array(n_words), pa.array(n_words - np.diff(kept)),
                 pa.array([_as_written(t or b"", w.begin[a:b] - at, keep[a:b]) if as_written
                           else b" ".join(compress((t or b"").split(), keep[a:b].tolist()))
                           for t, at, a, b in zip(texts, text_at, w.first, w.first[1:])],
                          pa.binary()).cast(pa.string())],
                names=["row", "text", "n_words", "n_removed", "kept"])

    moved = travel(rows, "owner", "text")
    hits = answer(rows.select("owner", "text").mapInArrow(probe, PACKED), _anchored, 4)
    repeats = answer(meet(moved, hits, extend, PACKED), _seen_before, 8)
    schema = T.StructType([rows.schema["row"], rows.schema["text"],
                           T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()),
                           T.StructField("kept", T.StringType())])
    return meet(moved, repeats, cut, schema)


def repeat_removal(spark, data_dir: str) -> DataFrame:
    """Per document: words, removed words and the SHA-256 of the text that stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select(
        "row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


by_value(__name__)
