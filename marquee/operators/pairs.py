"""Co-occurrence pairs and per-key top-k selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def co_occurrence_pairs(df: DataFrame, group: str, item: str) -> DataFrame:
    """Unordered pairs of distinct items sharing groups, with the count.

    Items are de-duplicated within a group first; pairs are formed inside
    each group by a join on the group key (groups are cast lists, bounded
    in size) and counted with a partial aggregation.  ``item_a < item_b``.
    """
    d = df.select(group, item).where(F.col(item).isNotNull()).distinct()
    a = d.select(group, F.col(item).alias("item_a"))
    b = d.select(group, F.col(item).alias("item_b"))
    return (a.join(b, group).where(F.col("item_a") < F.col("item_b"))
            .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("shared")))


def top_k_per_key(df: DataFrame, key: str, order: Sequence[Column], k: int,
                  position: str = "position", salt_by: str | None = None,
                  salts: int = 16) -> DataFrame:
    """The first ``k`` rows per ``key`` by ``order``, numbered 1..k.

    With ``salt_by`` the selection runs in two rounds: first per
    ``(key, hash(salt_by) mod salts)``, then per key over at most
    ``k * salts`` survivors, so a hot key is spread over ``salts`` tasks.
    """
    if salt_by is not None:
        w1 = Window.partitionBy(key, F.pmod(F.hash(salt_by), F.lit(salts))).orderBy(*order)
        df = df.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= k).drop("__r")
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)


def top_rank_per_group(df: DataFrame, group: str, value: str, k: int, salt_by: str,
                       rank_col: str = "rank", salts: int = 16) -> DataFrame:
    """Rows whose rank by ``value`` (descending, ties sharing a rank) within
    ``group`` is at most ``k``.

    A row's rank inside a salted sub-group can only be smaller than its rank
    in the whole group, and every row that beats a top-k row is itself in
    the top k of its sub-group.  So the first round keeps the sub-group top k
    (spreading a large group over ``salts`` tasks) and the exact rank is
    taken over the few survivors.
    """
    sub = Window.partitionBy(group, F.pmod(F.hash(salt_by), F.lit(salts))) \
        .orderBy(F.col(value).desc())
    survivors = df.withColumn("__r", F.rank().over(sub)).where(F.col("__r") <= k).drop("__r")
    w = Window.partitionBy(group).orderBy(F.col(value).desc())
    return survivors.withColumn(rank_col, F.rank().over(w).cast("int")) \
        .where(F.col(rank_col) <= k)
