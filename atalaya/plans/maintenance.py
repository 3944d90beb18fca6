"""Care of the ingested datasets: packing the small files of closed days, and restoring lost events."""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atalaya import paths, session
from atalaya.functions import times
from atalaya.operators import feeds as FD
from atalaya.plans.common import start, table, warehouse_root
from atalaya.plans.ingest import (FORUM_ROW_COLUMNS, GAME_ROW_COLUMNS, LOG_ROW_COLUMNS, SENSOR_ROW_COLUMNS, Warehouse,
                                  with_digest)
from atalaya.sinks import packing
from atalaya.sinks.datasets import append_daily, read_daily
from atalaya.sinks.state import PositionLog
from atalaya.sources import incremental as INC

PACKING_SCHEMA = "family string, event_date date, events bigint, closed boolean, files_before bigint, files_after bigint"
REPAIR_SCHEMA = "family string, event_date date, events bigint, restored bigint"


def _union(spark: SparkSession, parts: list[DataFrame], schema: str) -> DataFrame:
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], schema))


# ---------------------------------------------------------------- packing

def unfinished_batches(spark: SparkSession, wh: Warehouse, family: str) -> set[str]:
    """Batches that were interrupted and will be written again."""
    if family != "sensores_servidores":
        state = PositionLog(spark, wh.positions(family), family).state()
        if state.pending is None:
            return set()
        # Several batches of documents may be written together, one range each.
        together = state.pending.count() if family == "eventos_foro" else 1
        return {f"{state.next_seq - i:012d}" for i in range(together)}
    planned, done = ({p.rsplit("/", 1)[1] for p in paths.matching(spark, f"{wh.checkpoint(family)}/{part}/[0-9]*")}
                     for part in ("offsets", "commits"))
    return {f"{max(map(int, planned)):012d}"} if planned and max(planned, key=int) not in done else set()


def compact_datasets(spark: SparkSession, wh: Warehouse, as_of: datetime, target_bytes: int = packing.TARGET_BYTES) -> DataFrame:
    """Pack every day before ``as_of`` of all ingested datasets, and report the files of each day before and after.

    Safe to stop and to run again; feeds may go on delivering meanwhile.
    """
    session.shared_dir(spark)
    today = times.to_utc_datetime(as_of).date()
    parts = []
    for family in FD.FAMILIES:
        before = packing.day_files(spark, wh.dataset(family))
        if before is None:
            continue
        before = before.select("event_date", F.col("files").alias("files_before")).checkpoint()
        packing.pack_days(spark, wh.dataset(family), today, target_bytes, unfinished_batches(spark, wh, family))
        after = packing.day_files(spark, wh.dataset(family))
        parts.append(after.join(before, "event_date").select(
            F.lit(family).alias("family"), "event_date", "events", (F.col("event_date") < F.lit(today)).alias("closed"),
            "files_before", F.col("files").alias("files_after")))
    return _union(spark, parts, PACKING_SCHEMA)


# ---------------------------------------------------------------- repair

def _delivered(spark: SparkSession, folder: str, wh: Warehouse, family: str, as_of: datetime) -> DataFrame | None:
    """The rows that a family's dataset should hold: its source up to the saved position."""
    source = table(spark, folder, family)
    if family == "sensores_servidores":
        # Compared by all columns, so that a choice of days is made before copies are looked for.
        return FD.dated_readings(FD.distinct_readings(with_digest(source)), "reading").select("reading", *SENSOR_ROW_COLUMNS)
    log = PositionLog(spark, wh.positions(family), family)
    if family == "logs_servidor":
        read = log.committed_parts().select(F.col("part").alias("archivo"), F.col("hi").cast("bigint").alias("_end"))
        lines = source.join(read, "archivo").where("byte_offset < _end").drop("_end")
        return FD.log_event_rows(lines, as_of).select(*LOG_ROW_COLUMNS)
    position = log.state().committed
    if position is None:
        return None
    if family == "eventos_juegos":
        return FD.game_event_rows(INC.scan_id_range(source, None, int(position)), as_of).select(*GAME_ROW_COLUMNS)
    return FD.forum_event_rows(INC.documents_after(source, None, position), as_of).select(*FORUM_ROW_COLUMNS)


def lost_rows(delivered: DataFrame, stored: DataFrame | None, as_of: datetime) -> DataFrame | None:
    """The delivered rows that are not stored, equal rows counted one by one; None when nothing is lost.

    Days are compared by their number of rows, and only those that lack some in full.  Events without a readable
    time are dated by the run that takes them in: they are compared without a date, and get that of ``as_of``.
    """
    def undated(rows: DataFrame) -> DataFrame:
        failed = F.col("ts_parse_failed") if "ts_parse_failed" in rows.columns else F.lit(False)
        return rows.withColumns({c: F.when(~failed, F.col(c)) for c in ("event_ts", "event_date")})

    delivered = undated(delivered)
    stored = delivered.limit(0) if stored is None else undated(stored.select(*delivered.columns))
    wanted = delivered.groupBy("event_date").agg(F.count(F.lit(1)).alias("wanted"))
    held = stored.groupBy(F.col("event_date").alias("day")).agg(F.count(F.lit(1)).alias("held"))
    short = wanted.join(held, F.col("event_date").eqNullSafe(F.col("day")), "left").where("wanted > coalesce(held, 0)")
    days = [row[0] for row in short.select("event_date").collect()]
    if not days:
        return None
    affected = F.col("event_date").isin([day for day in days if day]) | (F.col("event_date").isNull() & F.lit(None in days))
    event_ts = F.coalesce("event_ts", times.instant_literal(as_of))
    return delivered.where(affected).exceptAll(stored.where(affected)).withColumns(
        {"event_ts": event_ts, "event_date": times.utc_date(event_ts)})


def restore_lost_events(spark: SparkSession, folder: str, wh: Warehouse, as_of: datetime) -> DataFrame:
    """Find the events that the ingested datasets have lost, and add them again from the feeds' tables.

    What is there stays unwritten, and so do the read positions and the stored activity counts.  The events come
    back as a batch of their own; a repair that stopped midway is run again and adds the rest.  Returns the events
    of each day and how many of them were restored.
    """
    session.shared_dir(spark)
    repair = f"repair-{uuid.uuid4().hex}"
    parts = []
    for family in FD.FAMILIES:
        delivered = _delivered(spark, folder, wh, family, as_of)
        if delivered is None:
            continue
        lost = lost_rows(delivered, read_daily(spark, wh.dataset(family)), as_of)
        if lost is not None:
            append_daily(lost, wh.dataset(family), repair)
        now = read_daily(spark, wh.dataset(family), "event_date date, batch_id string")
        if now is not None:
            restored = F.count_if(F.col("batch_id").eqNullSafe(repair))
            parts.append(now.groupBy("event_date").agg(F.count(F.lit(1)).alias("events"), restored.alias("restored"))
                         .select(F.lit(family).alias("family"), "event_date", "events", "restored"))
    return _union(spark, parts, REPAIR_SCHEMA)


# ---------------------------------------------------------------- jobs of (spark, folder)

def _warehouse(spark: SparkSession) -> Warehouse:
    root = warehouse_root(spark)
    if root is None:
        raise ValueError("set atalaya.warehouse to the folder of the ingested datasets")
    return Warehouse(root)


def compact_daily_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the closed days of the configured warehouse; the folder of tables isn't read."""
    p = start(spark)
    return compact_datasets(spark, _warehouse(spark), p.as_of)


def restore_lost_days(spark: SparkSession, folder: str) -> DataFrame:
    """Restore what the configured warehouse has lost of the feeds in the folder."""
    p = start(spark)
    return restore_lost_events(spark, folder, _warehouse(spark), p.as_of)
