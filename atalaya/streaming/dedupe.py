"""Live de-duplication of re-delivered forum documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from atalaya.operators import feeds
from atalaya.sources import tables
from atalaya.streaming.runner import run_available


def dedupe_forum_stream(forum: DataFrame) -> DataFrame:
    """Documents once per ``_id``.  The state store keeps every seen id (no watermark), so a
    copy arriving at any delay, even after a restart, is dropped."""
    return forum.dropDuplicates(["_id"]).select(*feeds.FORUM_COLUMNS)


def run_forum_dedupe(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Append each first delivery to a Parquet dataset; the file sink commits exactly once."""
    docs = dedupe_forum_stream(tables.stream_table(spark, folder, "eventos_foro"))
    writer = docs.writeStream.format("parquet").outputMode("append").option("path", f"{out}/documents")
    run_available(writer, f"{out}/_checkpoint")
    return spark.read.schema(tables.FORUM_SCHEMA).parquet(f"{out}/documents")
