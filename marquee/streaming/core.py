"""Structured Streaming plumbing: landed tables as streams, appended result tables.

A landed table is read as a file stream.  In update mode a streaming
aggregation gives, with every micro-batch, the whole present row of each key
that the batch touched.  These rows are appended to Parquet with the batch's
id, and readers take each key's row of the highest id.  A batch that runs
again after a restart appends the same rows once more, which changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.latest import latest_by_key
from marquee.sinks.fs import path_exists


def read_stream(spark: SparkSession, data_dir: str, name: str, schema=None,
                files_per_batch: int | None = None) -> DataFrame:
    """Stream the landed table ``name`` (one file or a folder of files).

    New files in the folder are picked up by later runs; with
    ``files_per_batch`` each micro-batch takes at most that many files.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    local = path[5:] if path.startswith("file:") else path
    if os.path.isfile(local):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def run_update_stream(agg: DataFrame, keys: Sequence[str], path: str, checkpoint: str) -> DataFrame:
    """Run an update-mode aggregation until the input is drained.

    Returns the present row of every key in the table at ``path``, those of
    earlier runs included.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        # Dealing by key lets Spark size the files by their data.
        (batch.repartition(*keys).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("append").parquet(path))

    q = (agg.writeStream.outputMode("update").foreachBatch(sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    spark = agg.sparkSession
    if not path_exists(spark, path):
        return spark.createDataFrame([], agg.schema)
    return latest_by_key(spark.read.parquet(path), keys, ["batch_id"]).select(*agg.columns)


def run_append_stream(df: DataFrame, path: str, checkpoint: str) -> None:
    """Append a stream to Parquet files (exactly-once file sink) until drained."""
    q = (df.writeStream.format("parquet").option("path", path)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
