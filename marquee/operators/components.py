"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import shared_dir


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link each vertex's neighbours (its larger or smaller ones) to its smallest."""
    if larger:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = links.groupBy("a").agg(F.min("b").alias("low")).select(
        "a", F.least("a", "low").alias("low"))
    moved = links.join(low, "a")
    if larger:
        moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"),
                                                            F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            low.select("a", F.col("low").alias("b")))
    return moved.where(F.col("a") > F.col("b"))


def _is_settled(links: DataFrame) -> bool:
    """Whether every vertex is either the smallest of its component or linked to it alone."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("a").alias("vertex"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("b").alias("vertex"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("x"))
    return ends.groupBy("x.vertex").agg(F.sum("x.up").alias("up"), F.max("x.down").alias("down")) \
        .agg(F.count_if(F.col("up") + F.col("down") > 1)).first()[0] == 0


def link_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(vertex, component)`` for every linked vertex but the components' smallest.

    ``component`` is the smallest vertex reachable.  Alternates large-star and
    small-star steps until all links lead to the smallest vertex, so a chain of n
    vertices takes about log n rounds.  Each round is cut with ``checkpoint()``.
    """
    shared_dir(links.sparkSession)
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        F.col("a") > F.col("b")).distinct().checkpoint()
    while not _is_settled(links):
        links = _star(_star(links, larger=True), larger=False).distinct().checkpoint()
    return links.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
