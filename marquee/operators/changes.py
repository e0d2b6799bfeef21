"""What changed between two states of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_changes(before: DataFrame, after: DataFrame) -> tuple[int, int]:
    """``(added, removed)`` rows, compared over all columns with repeats counted.

    A row that ``before`` has ``a`` times and ``after`` ``b`` times adds ``b - a`` to one of
    the two numbers.  Null equals null.  A changed row counts once in each.
    """
    columns = before.columns
    both = before.select("*", F.lit(-1).alias("__n")).unionByName(
        after.select(*columns, F.lit(1).alias("__n")))
    # Grouping treats nulls as equal and sums each task's repeats before the shuffle.
    n = both.groupBy(*columns).agg(F.sum("__n").alias("__n"))
    row = n.agg(F.sum(F.greatest("__n", F.lit(0))), F.sum(F.greatest(-F.col("__n"), F.lit(0)))).first()
    return row[0] or 0, row[1] or 0
