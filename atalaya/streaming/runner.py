"""Running streaming queries to completion and keeping their keyed results.

Aggregations run in update mode without a watermark, so every event counts in its window
however late it arrives (state is kept in the checkpointed state store).  Each micro-batch
writes its updated rows to a partition named by the batch id; a retried batch overwrites
its own partition.  The current result is the newest row per key across batches.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from atalaya import paths
from atalaya.sinks.datasets import write_partitions


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def batch_upserts(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that stores each batch's updated rows under its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_partitions(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, ["batch_id"])
    return write


def current_rows(spark: SparkSession, path: str, keys: list[str], values: list[str],
                 schema: str) -> DataFrame:
    """The newest value of every key across all stored batches."""
    if not paths.has_data_files(spark, path):
        return spark.createDataFrame([], schema)
    stored = spark.read.parquet(path)
    newest = F.max_by(F.struct(*values), "batch_id").alias("v")
    return stored.groupBy(*keys).agg(newest).select(*keys, *[f"v.{c}" for c in values])
