"""Ingest from the forms in which the feeds' own stores hand them over: file extracts of the relational
table, JSON documents and growing log files.

Each feed is a checkpointed stream that a run takes as far as the files reach, so the next run reads only
new files and the lines appended to known ones.  The datasets are those of the ingest from tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atalaya import paths
from atalaya.functions import times
from atalaya.operators import feeds as FD
from atalaya.plans.ingest import (ACTIVITY_FAMILIES, IngestRun, Warehouse, append_activity,
                                   append_sensor_readings, run_feeds)
from atalaya.sinks.datasets import append_daily, write_partitions
from atalaya.sources.connectors import stream_json_documents
from atalaya.sources.file_tail import stream_lines
from atalaya.sources.tables import GAME_EVENTS_SCHEMA


@dataclass(frozen=True)
class SourceFolders:
    """Where each store puts its files: Parquet extracts, JSON documents (one a line) and log files."""
    game_extracts: str
    forum_documents: str
    sensor_documents: str
    log_files: str


def _batch_instant(spark: SparkSession, wh: Warehouse, family: str, batch: str, as_of: datetime) -> datetime:
    """The ingest instant of a batch; a batch that is replayed keeps that of its first attempt."""
    path = f"{wh.root}/_instants/{family}/{batch}"
    if not paths.exists(spark, f"{path}/_SUCCESS"):
        spark.range(1).select(F.unix_micros(times.instant_literal(as_of)).alias("as_of")).write.mode("overwrite").parquet(path)
    return times.utc_instant(spark.read.parquet(path).first()["as_of"])


def _ingest_stream(spark: SparkSession, stream: DataFrame, family: str, wh: Warehouse, as_of: datetime,
                   event_rows: Callable[[DataFrame, datetime], DataFrame]) -> None:
    """Append what is new in a stream to the family's daily dataset; a replayed batch replaces its own rows."""
    def write(batch: DataFrame, number: int) -> None:
        name = f"files-{number:012d}"
        instant = _batch_instant(spark, wh, family, name, as_of)
        if family == "sensores_servidores":
            append_sensor_readings(batch, wh, name)
        elif family in ACTIVITY_FAMILIES:
            append_activity(event_rows(batch, instant), wh, family, name)
        else:
            append_daily(event_rows(batch, instant), wh.dataset(family), name)
            write_partitions(FD.quarantine_log_lines(batch).withColumn("batch_id", F.lit(name)), wh.quarantine, ["batch_id"])

    query = (stream.writeStream.foreachBatch(write).option("checkpointLocation", wh.checkpoint(f"files-{family}"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def ingest_log_files(spark: SparkSession, folder: str, wh: Warehouse, as_of: datetime) -> None:
    """Ingest the lines that a folder's log files gained since the last run, also in files renamed since."""
    _ingest_stream(spark, stream_lines(spark, folder), "logs_servidor", wh, as_of, FD.log_event_rows)


def ingest_source_files(spark: SparkSession, sources: SourceFolders, wh: Warehouse, as_of: datetime) -> IngestRun:
    """Ingest what the stores have added since the last run.

    Documents and readings delivered again count once, also in a later delivery.  Log lines count once
    their newline is written.  A feed that fails does not stop the others.
    """
    def feed(family: str, open_stream: Callable[[], DataFrame], event_rows: Callable[[DataFrame, datetime], DataFrame]):
        return lambda: _ingest_stream(spark, open_stream(), family, wh, as_of, event_rows)

    return run_feeds(spark, wh, as_of, {
        "eventos_juegos": feed("eventos_juegos", lambda: spark.readStream.schema(GAME_EVENTS_SCHEMA).parquet(sources.game_extracts),
                               FD.game_event_rows),
        "eventos_foro": feed("eventos_foro", lambda: stream_json_documents(spark, sources.forum_documents).dropDuplicates(["_id"]),
                             FD.dated_documents),
        "logs_servidor": lambda: ingest_log_files(spark, sources.log_files, wh, as_of),
        "sensores_servidores": feed("sensores_servidores",
                                    lambda: stream_json_documents(spark, sources.sensor_documents, "sensors"),
                                    lambda batch, _: FD.sensor_event_rows(batch)),
    })
