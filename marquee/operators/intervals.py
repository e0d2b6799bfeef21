"""Date-interval operators: expansion to days or months, overlapping pairs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_days(df: DataFrame, start: str, end: str, name: str,
                 clip: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """One row per calendar day of each inclusive ``[start, end]`` range."""
    lo, hi = F.col(start), F.col(end)
    if clip is not None:
        lo, hi = F.greatest(lo, F.lit(clip[0])), F.least(hi, F.lit(clip[1]))
    keep = [c for c in df.columns]
    return (df.where(lo <= hi)
            .select(*keep, F.explode(F.sequence(lo, hi)).alias(name)))


def explode_months(df: DataFrame, start: str, end: str, name: str,
                   clip: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """One row per month (its first day) that a ``[start, end]`` range touches."""
    lo, hi = F.trunc(F.col(start), "MM"), F.trunc(F.col(end), "MM")
    if clip is not None:
        lo, hi = F.greatest(lo, F.lit(clip[0])), F.least(hi, F.lit(clip[1]))
    return (df.where(lo <= hi)
            .select(*df.columns, F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH")))
                    .alias(name)))


def overlapping_pairs(df: DataFrame, partition: Sequence[str], id_col: str,
                      start: str, end: str) -> DataFrame:
    """Unordered pairs of rows in one partition whose date ranges intersect.

    A range join: rows are bucketed by the months they touch and joined on
    (partition, month), so only rows running in the same month are
    compared -- never all pairs of a large partition.  A pair is emitted
    only in the month where its overlap begins, hence exactly once.
    Output: partition columns, ``id_a < id_b`` and ``overlap_days``.
    """
    keys = list(partition)
    b = explode_months(df.select(*keys, id_col, start, end), start, end, "__bucket")
    a = b.select(*keys, "__bucket", F.col(id_col).alias("id_a"),
                 F.col(start).alias("s_a"), F.col(end).alias("e_a"))
    c = b.select(*keys, "__bucket", F.col(id_col).alias("id_b"),
                 F.col(start).alias("s_b"), F.col(end).alias("e_b"))
    j = a.join(c, keys + ["__bucket"])
    ov_start = F.greatest("s_a", "s_b")
    ov_end = F.least("e_a", "e_b")
    return (j.where((F.col("id_a") < F.col("id_b")) & (ov_start <= ov_end)
                    & (F.trunc(ov_start, "MM") == F.col("__bucket")))
            .select(*keys, "id_a", "id_b",
                    (F.datediff(ov_end, ov_start) + 1).alias("overlap_days")))
