"""Parquet and catalog-table sinks.

Writers take the number of output files as a parameter instead of forcing a
single writer task; ``coalesce`` narrows without a shuffle, ``repartition``
balances with one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def _files(df: DataFrame, files: int | None, method: str) -> DataFrame:
    if files is None:
        return df
    return df.coalesce(files) if method == "coalesce" else df.repartition(files)


def parquet_append(df: DataFrame, path: str, files: int | None = None,
                   method: str = "repartition", compression: str = "snappy") -> None:
    """Append ``df`` to a Parquet folder in ``files`` Snappy files."""
    _files(df, files, method).write.mode("append").option("compression", compression).parquet(path)


def quote_ident(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def quote_text(v: str) -> str:
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_partitioned_table(spark: SparkSession, table: str, schema_ddl: str,
                             partition_col: str, location: str) -> None:
    """Create a Parquet catalog table partitioned by one text column."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_ident(table)} ({schema_ddl}) "
              f"USING parquet PARTITIONED BY ({quote_ident(partition_col)}) "
              f"LOCATION {quote_text(location)}")


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_ident(table)}").collect()
    for r in rows:
        if r.col_name == "Location":
            return r.data_type
    raise ValueError(f"no location for {table}")


def publish_partition(spark: SparkSession, table: str, partition_col: str, value: str,
                      path: str | None = None) -> None:
    """Make a written partition visible: register it at its written location."""
    loc = path or f"{table_location(spark, table).rstrip('/')}/{partition_col}={value}"
    spark.sql(f"ALTER TABLE {quote_ident(table)} ADD IF NOT EXISTS "
              f"PARTITION ({quote_ident(partition_col)}={quote_text(value)}) "
              f"LOCATION {quote_text(loc)}")
    spark.sql(f"REFRESH TABLE {quote_ident(table)}")


def publish_partitions(spark: SparkSession, table: str, partition_col: str, values: Iterable[str],
                       location: str) -> None:
    """Make many written partitions visible with one statement."""
    parts = [f"PARTITION ({quote_ident(partition_col)}={quote_text(v)}) "
             f"LOCATION {quote_text(f'{location}/{partition_col}={v}')}" for v in values]
    if parts:
        spark.sql(f"ALTER TABLE {quote_ident(table)} ADD IF NOT EXISTS {' '.join(parts)}")
        spark.sql(f"REFRESH TABLE {quote_ident(table)}")


def table_overwrite(df: DataFrame, table: str, files: int | None = None,
                    method: str = "repartition", path: str | None = None) -> None:
    """Replace a Snappy Parquet catalog table.

    Readers may miss the table while it is written; ``swap_table`` never lets them.
    """
    w = _files(df, files, method).write.mode("overwrite").format("parquet") \
        .option("compression", "snappy")
    if path is not None:
        w = w.option("path", path)
    w.saveAsTable(table)


def catalog_scan(spark: SparkSession, table: str) -> DataFrame:
    """Read a published table back through the catalog."""
    return spark.table(table)
