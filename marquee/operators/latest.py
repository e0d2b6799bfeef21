"""Latest-row-per-key selection and key-based merges (upserts).

Both are hash-partitioned aggregations with a map-side partial step: each
task keeps only its latest row per key before the shuffle, so a key that
repeats many times costs one row per task, not one row per repeat.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  keep_earliest: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """One row per key: the row with the largest ``order`` tuple.

    ``keep_earliest`` adds ``(source_column, alias)`` minima over all rows of
    the key (for example the first time a key was seen).  Ties on the whole
    ``order`` tuple are broken by the remaining columns, so the choice is
    deterministic.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload
                                                       if c not in order])
    aggs = [F.max_by(F.struct(*payload), ordering).alias("__row")]
    aggs += [F.min(src).alias(alias) for src, alias in keep_earliest]
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, "__row.*", *[a for _, a in keep_earliest])


def upsert_latest(current: DataFrame, updates: DataFrame, keys: Sequence[str],
                  order: Sequence[str], first_seen: tuple[str, str] | None = None
                  ) -> DataFrame:
    """Merge ``updates`` into ``current`` by key: newer rows replace older ones.

    Rows are compared by ``order``; a key absent from ``updates`` keeps its
    row, a new key is inserted.  Merging the same batch again changes
    nothing, and merge order does not matter, because the result is the
    latest row per key of the union.  ``first_seen = (column, alias)`` keeps
    the minimum of ``column`` across all merges in ``alias``; ``current``
    must then already carry ``alias``.
    """
    if first_seen is not None:
        src, alias = first_seen
        if alias not in updates.columns:
            updates = updates.withColumn(alias, F.col(src))
    both = current.unionByName(updates.select(*current.columns))
    if first_seen is None:
        return latest_by_key(both, keys, order)
    src, alias = first_seen
    merged = latest_by_key(both.withColumnRenamed(alias, "__first"), keys, order,
                           keep_earliest=[("__first", alias)])
    return merged.drop("__first")
