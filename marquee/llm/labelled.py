"""Labelled rows to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """One in five documents, by the CRC-32 of the id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int,
                    doc_id: str = "doc_id", text: str = "text") -> list[tuple[bytes, int]]:
    """At most ``limit`` labelled texts, picked by a hash of the id, with their labels.

    Rows without text or label are left out.  Only the picked texts are collected.
    """
    picked = labels.where(F.col(label).isNotNull()).groupBy(doc_id).agg(
        F.max(F.col(label).cast("int")).alias("y")).orderBy(F.xxhash64(doc_id), doc_id).limit(limit)
    rows = docs.select(doc_id, F.col(text).cast("string").alias("x")).where("x is not null").join(
        F.broadcast(picked), doc_id).dropDuplicates([doc_id]).select("x", "y").collect()
    return sorted((r.x.encode(), r.y) for r in rows)
