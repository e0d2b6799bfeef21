"""Approximate heavy hitters from a frequent-items sketch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, report: float = 0.01,
                  error: float = 0.0025) -> DataFrame:
    """Items whose share of non-null values may exceed ``report - error``.

    Every item above ``report`` of the rows is returned; returned items are
    above ``report - 2*error``; ``count`` is within ``error`` of the truth
    (all as fractions of the non-null count N).  Output ``(item, count)``.
    Each task keeps a sketch of ``4 / error`` items at most.
    """
    most, tracked = math.ceil(1 / (report - 2 * error)), math.ceil(4 / error)
    found = df.select(F.col(column).cast("string").alias("item")).where("item is not null").agg(
        F.count("item").alias("n"), F.expr(f"approx_top_k(item, {most}, {tracked})").alias("top"))
    return (found.select("n", F.inline("top"))
            .where(F.col("count") >= (report - error) * F.col("n")).select("item", "count"))
