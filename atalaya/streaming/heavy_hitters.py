"""Heaviest games of the game-event stream with bounded memory and guaranteed error.

Each micro-batch is counted exactly per game (a distributed aggregate), then merged into a
Misra-Gries summary of at most ceil(1/eps) counters kept as a small table per batch id.
Estimates never exceed the true count and fall short by at most eps*N, so reporting
games with estimate >= (phi - eps)*N returns every game at or above phi*N and none
below (phi - eps)*N.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atalaya import paths
from atalaya.operators.approx import merge_heavy_hitters
from atalaya.sinks.datasets import write_partitions
from atalaya.sources import tables
from atalaya.streaming.runner import run_available

SUMMARY_SCHEMA = "appid bigint, count bigint"


def _previous(spark: SparkSession, path: str, batch_id: int) -> tuple[DataFrame, int]:
    """Summary and event total after the latest batch before ``batch_id``."""
    if not paths.has_data_files(spark, path):
        return spark.createDataFrame([], SUMMARY_SCHEMA), 0
    stored = spark.read.parquet(path).where(F.col("batch_id") < batch_id)
    last = stored.agg(F.max("batch_id").alias("b")).first()["b"]
    if last is None:
        return spark.createDataFrame([], SUMMARY_SCHEMA), 0
    latest = stored.where(F.col("batch_id") == last)
    total = latest.agg(F.max("total").alias("t")).first()["t"] or 0
    return latest.where(F.col("appid").isNotNull()).select("appid", "count"), int(total)


def run_heavy_hitters(spark: SparkSession, folder: str, out: str, phi: float = 0.01,
                      eps: float = 0.001) -> DataFrame:
    capacity = math.ceil(1.0 / eps)
    path = f"{out}/summary"

    def merge(batch: DataFrame, batch_id: int) -> None:
        counts = batch.where(F.col("appid").isNotNull()).groupBy("appid").agg(F.count(F.lit(1)).alias("count"))
        prev, total = _previous(spark, path, batch_id)
        counts = counts.cache()
        n = counts.agg(F.sum("count").alias("n")).first()["n"] or 0
        merged = merge_heavy_hitters(prev, counts, capacity)
        # A marker row carries the running total even when the summary is empty.
        marker = spark.createDataFrame([(None, None)], SUMMARY_SCHEMA)
        rows = merged.unionByName(marker).withColumn("total", F.lit(total + int(n)).cast("bigint"))
        write_partitions(rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, ["batch_id"])
        counts.unpersist()

    events = tables.stream_table(spark, folder, "eventos_juegos").select("appid")
    run_available(events.writeStream.foreachBatch(merge), f"{out}/_checkpoint")
    summary, total = _previous(spark, path, 1 << 62)
    return (summary.where(F.col("count") >= F.lit((phi - eps) * total))
            .select("appid", F.col("count").alias("est_events")))
