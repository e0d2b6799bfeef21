"""Landed CSV files held as one row per line (file_name, line_no, line, delivered_at).

A file may land more than once: identical copies, or a later corrected copy.
``latest_copy_lines`` keeps, per file, only the lines of its latest copy,
each once.  ``parse_lines`` splits the record lines (line 1 is a header with
a byte-order mark) as RFC 4180 CSV and binds them to a declared schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.csvline import csv_fields


def latest_copy_lines(lines: DataFrame) -> DataFrame:
    """Lines of each file's latest delivered copy, equal rows counted once.

    One shuffle on ``file_name``: the latest delivery per file is a window
    maximum, and the de-duplication by ``(file_name, line_no,
    delivered_at)`` reuses that partitioning.  A file is small (a header
    and a few dozen records), so no window partition grows with the data.
    """
    w = Window.partitionBy("file_name")
    latest = (lines.withColumn("__latest", F.max("delivered_at").over(w))
              .where(F.col("delivered_at") == F.col("__latest")).drop("__latest"))
    return latest.dropDuplicates(["file_name", "line_no", "delivered_at"])


def split_records(lines: DataFrame) -> DataFrame:
    """Record lines (``line_no > 1``) with their CSV fields in ``fields``."""
    return (lines.where(F.col("line_no") > 1)
            .withColumn("fields", csv_fields(F.col("line"))))


INT_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def int_field(c: Column, dtype: str = "int") -> Column:
    """Integer from text: an optional sign and digits within range, else null."""
    return F.when(c.rlike(INT_TEXT), c.try_cast(dtype))


def decimal_field(c: Column) -> Column:
    """Double from decimal text: an optional sign, digits and one point, else null."""
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def bind(fields: Column, schema: T.StructType) -> list[Column]:
    """Fields in order to the schema's columns, cast to its types.

    Integers accept an optional sign and digits, decimals also a point; text is
    kept exactly.  Unreadable values and missing fields are null.
    """
    out = []
    for i, f in enumerate(schema.fields):
        v = F.get(fields, i)
        if isinstance(f.dataType, (T.IntegerType, T.LongType)):
            v = int_field(v, f.dataType.simpleString())
        elif isinstance(f.dataType, T.DoubleType):
            v = decimal_field(v)
        out.append(v.alias(f.name))
    return out
