"""Projection operators: select, flatten, conform, cast, tag, explode, union."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the named columns, in the given order."""
    return df.select(*names)


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Lift a struct's fields to the top, keeping the original columns after them."""
    return df.select(f"{column}.*", *df.columns)


class MissingField(Exception):
    pass


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Fit a table to an ordered record schema.

    Column names match ignoring case; matched columns are renamed and cast
    (a value that cannot be cast becomes null); extra columns are dropped;
    a missing field is an error, never a column of nulls.
    """
    lookup = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in lookup]
    if missing:
        raise MissingField(f"missing fields: {missing}")
    return df.select(*[F.col(lookup[f.name.lower()]).try_cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def cast_columns(df: DataFrame, types: Mapping[str, T.DataType | str]) -> DataFrame:
    """Cast the mapped columns in place (null where impossible); others untouched."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def tag_period(df: DataFrame, period: str | Column, name: str = "p_ymd") -> DataFrame:
    """Add the snapshot period as the last column."""
    value = period if isinstance(period, Column) else F.lit(period)
    return df.withColumn(name, value)


def file_period(pattern: str = r"_(\d{6})\.csv$") -> Column:
    """The period in the source file name (``_metadata.file_name``)."""
    return F.regexp_extract(F.col("_metadata.file_name"), pattern, 1)


def explode_records(df: DataFrame, column: str) -> DataFrame:
    """One row per element of an array column; none for null or empty arrays."""
    others = [c for c in df.columns if c != column]
    return df.select(*others, F.explode(column).alias(column))


def explode_bridge(df: DataFrame, tokens: Column, key: str, name: str = "name") -> DataFrame:
    """One ``(name, key)`` row per list entry, duplicates kept."""
    return df.select(F.explode(tokens).alias(name), key)


def union_all(spark: SparkSession, schema: T.StructType, frames: Sequence[DataFrame]) -> DataFrame:
    """Union that keeps duplicates, conforming each input; empty input gives
    an empty table of ``schema``."""
    out = spark.createDataFrame([], schema)
    for df in frames:
        out = out.unionByName(conform(df, schema))
    return out
