"""Feed files whose corrected copies land later: append what is new, read what is current.

A folder holds two append-only Parquet tables.  ``rows`` has the typed rows of every
loaded file copy, ``copies`` names the copies that are completely stored.  The current
content is the rows of each file's latest copy.  A newer copy thus replaces a file's rows
without rewriting anything, also when it has no rows at all, and a load that stopped
before its copies were named leaves nothing visible.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sinks.fs import path_exists

COPY = ["file_name", "delivered_at"]


def loaded_copies(spark: SparkSession, root: str) -> DataFrame:
    """``(file_name, delivered_at, load)`` of every completely stored file copy."""
    if path_exists(spark, f"{root}/copies"):
        return spark.read.parquet(f"{root}/copies").select(*COPY, F.col("load").cast("long").alias("load"))
    return spark.createDataFrame([], "file_name string, delivered_at timestamp_ntz, load long")


def pending_copies(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """The latest copy of each landed file, where it is not stored yet."""
    latest = lines.groupBy("file_name").agg(F.max("delivered_at").alias("delivered_at"))
    return latest.join(loaded_copies(spark, root), COPY, "left_anti")


def stage_copies(spark: SparkSession, lines: DataFrame, root: str,
                 loader: Callable[[DataFrame], DataFrame], pending: DataFrame) -> int | None:
    """Store the rows of the ``pending`` copies; returns the load's number, None without any.

    The rows stay invisible until :func:`commit_copies`.
    """
    if pending.isEmpty():
        return None
    load = time.time_ns()
    # The copies are fixed first: more files may land while this load runs.
    pending.write.parquet(f"{root}/staged/load={load}")
    staged = spark.read.parquet(f"{root}/staged/load={load}")
    loader(lines.join(staged, COPY, "left_semi")).write.parquet(f"{root}/rows/load={load}")
    return load


def commit_copies(spark: SparkSession, root: str, load: int) -> None:
    """Name the copies of a staged load as stored."""
    spark.read.parquet(f"{root}/staged/load={load}").coalesce(1).write.parquet(
        f"{root}/copies/load={load}")


def load_copies(spark: SparkSession, lines: DataFrame, root: str,
                loader: Callable[[DataFrame], DataFrame]) -> int | None:
    """Load every file copy that is new.

    ``loader`` turns landed lines into typed rows that keep ``file_name`` and
    ``delivered_at``.  Returns the load's number, or None if nothing was new, in which
    case nothing is written.
    """
    load = stage_copies(spark, lines, root, loader, pending_copies(spark, lines, root))
    if load is not None:
        commit_copies(spark, root, load)
    return load


def load_in_batches(spark: SparkSession, lines: DataFrame, root: str,
                    loader: Callable[[DataFrame], DataFrame], batches: int) -> Iterator[int]:
    """The same, a share of the files at a time; yields each committed load's number.

    Started again after a stop at any point, it goes on with the files still missing.
    """
    for batch in range(batches):
        mine = F.pmod(F.hash("file_name"), F.lit(batches)) == batch
        load = load_copies(spark, lines.where(mine), root, loader)
        if load is not None:
            yield load


def current_sql(root: str, columns: list[str], upto: int | None = None) -> str:
    """A query for the rows of each file's latest copy, as of load ``upto`` (default: now)."""
    until = "" if upto is None else f"WHERE load <= {upto}"
    return f"""
        SELECT {', '.join(f'r.`{c}`' for c in columns)} FROM parquet.`{root}/rows` r JOIN (
            SELECT file_name, max(struct(delivered_at, load)) AS copy
            FROM parquet.`{root}/copies` {until} GROUP BY file_name) latest
        ON r.file_name = latest.file_name AND r.delivered_at = latest.copy.delivered_at
            AND r.load = latest.copy.load"""
