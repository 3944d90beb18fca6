"""When each event was ingested, found from the log of the feeds' reads.

A read took in everything up to the position it reached, so an event was ingested by the read with the
least position at or past its own.  Reads and events are ordered within short spans of positions, which
bounds a task however long a feed is; only one row per span is ordered over a whole feed or file.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atalaya.functions import times
from atalaya.operators import activity, feeds

POSITION = ("family", "file", "number", "text")
# Length of a span in each family's own unit: ids, seconds, bytes and microseconds.
SPANS = {"eventos_juegos": 1 << 20, "eventos_foro": 900, "logs_servidor": 1 << 26, "sensores_servidores": 900_000_000}


def _inserted_second(document_id: str) -> Column:
    """The insertion time in a document id; ids sort by it first."""
    return F.conv(F.substring(document_id, 1, 8), 16, 10).cast("bigint")


def positioned_events(family: str, raw: DataFrame) -> DataFrame:
    """A family's events, copies removed, with their position and ``event_ts`` (null if it does not parse)."""
    none = F.lit("")
    if family == "eventos_juegos":
        events, place = raw, (none, F.col("id"), none)
        event_ts = times.parse_local_time("fecha_evento")
    elif family == "eventos_foro":
        events, place = feeds.distinct_documents(raw), (none, _inserted_second("_id"), F.lower("_id"))
        event_ts = times.parse_iso_instant("fecha_evento")
    elif family == "logs_servidor":
        events, place = feeds.well_formed_log_lines(raw), (F.col("archivo"), F.col("byte_offset"), none)
        event_ts = times.parse_local_time("fecha_log")
    elif family == "sensores_servidores":
        events, place = feeds.sensor_event_rows(raw), (none, F.unix_micros("event_ts"), none)
        event_ts = F.col("event_ts")
    else:
        raise ValueError(f"unknown feed family {family!r}")
    return events.withColumns({"event_ts": event_ts, **dict(zip(POSITION, (F.lit(family), *place)))})


def read_positions(reads: DataFrame) -> DataFrame:
    """Each position that reads reached, with the earliest of them; failed reads have none and are left out."""
    family = F.col("familia")
    number = (F.when(family == "eventos_juegos", F.col("hasta_id"))
              .when(family == "eventos_foro", _inserted_second("hasta_documento"))
              .when(family == "logs_servidor", F.col("hasta_offset"))
              .when(family == "sensores_servidores", F.unix_micros("hasta_marca")))
    return (reads.select(family.alias("family"),
                         F.when(family == "logs_servidor", F.col("archivo")).otherwise("").alias("file"),
                         number.alias("number"),
                         F.when(family == "eventos_foro", F.lower("hasta_documento")).otherwise("").alias("text"),
                         "leido_en")
            .where("file is not null and number is not null")
            .groupBy(*POSITION).agg(F.min("leido_en").alias("leido_en")))


def with_ingest_instant(events: DataFrame, reads: DataFrame) -> DataFrame:
    """Add ``ingested_at`` to positioned events: null for those that no read has reached."""
    length = F.create_map(*[F.lit(part) for item in SPANS.items() for part in item])
    span = F.floor(F.col("number") / length[F.col("family")]).alias("span")
    marks = read_positions(reads).select("*", span)
    placed = events.select("*", span)
    where = ["family", "file", "span"]

    # From the end of a span backwards; a read comes before the events at its own position.
    backwards = Window.partitionBy(*where).orderBy(F.desc("number"), F.desc("text"), F.col("leido_en").isNull())
    both = placed.unionByName(marks.withColumn("is_read", F.lit(True)), allowMissingColumns=True)
    within = (both.withColumn("within", F.last("leido_en", ignorenulls=True).over(backwards))
              .where("is_read is null").drop("is_read", "leido_en"))

    first_reads = marks.groupBy(*where).agg(F.min(F.struct("number", "text", "leido_en"))["leido_en"].alias("first_read"))
    later = Window.partitionBy("family", "file").orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    following = (placed.select(*where).distinct().join(first_reads, where, "full")
                 .select(*where, F.last("first_read", ignorenulls=True).over(later).alias("following")))
    return (within.join(following, where, "left")
            .withColumn("ingested_at", F.coalesce("within", "following")).drop("within", "following", "span"))


def ingest_lag_by_feed(events: DataFrame, reads: DataFrame, late_seconds: int, stale_seconds: int) -> DataFrame:
    """Per feed and UTC day of the events: how many seconds ingest trails them, and how many wait for a read.

    Percentiles are exact: events are counted per lag, and only these counts are ordered.
    """
    micros = F.unix_micros("ingested_at") - F.unix_micros("event_ts")
    lag = ((micros - F.pmod(micros, F.lit(1_000_000))) / 1_000_000).cast("bigint")
    counts = (with_ingest_instant(events.where("event_ts is not null"), reads)
              .groupBy(F.col("family").alias("familia"), times.utc_date("event_ts").alias("day"), lag.alias("lag"))
              .agg(F.count(F.lit(1)).alias("n")))
    day = Window.partitionBy("familia", "day")
    known = F.when(F.col("lag").isNotNull(), F.col("n")).otherwise(0)
    ranked = counts.select("*", F.sum(known).over(day.orderBy("lag")).alias("up_to"), F.sum(known).over(day).alias("known"))

    def percentile(percent: int) -> Column:
        return F.min(F.when(100 * F.col("up_to") >= percent * F.col("known"), F.col("lag")))

    def events_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return ranked.groupBy("familia", "day").agg(
        F.sum("n").alias("events"), events_where(F.col("lag").isNull()).alias("pending"),
        percentile(50).alias("median_lag_s"), percentile(99).alias("p99_lag_s"), F.max("lag").alias("max_lag_s"),
        events_where(F.col("lag") > late_seconds).alias("late_events"),
        events_where(F.col("lag") > stale_seconds).alias("stale_events"))


def replayed_counts(ingested: DataFrame, start: datetime, end: datetime, every_minutes: int,
                    window_minutes: int) -> DataFrame:
    """Events per run, source and game, as each run from ``start`` to before ``end`` would have counted them.

    A run sees the events ingested by then whose time is in its window, which has no upper bound.  Events
    seen by the same runs are counted together before they are spread over those runs.
    """
    minute = 60_000_000
    step, origin = every_minutes * minute, times.instant_literal(start)
    runs = -((start - end) // timedelta(minutes=every_minutes))

    def since_start(column: str) -> Column:
        return F.unix_micros(column) - F.unix_micros(origin)

    first = F.greatest(F.ceil(since_start("ingested_at") / step), F.lit(0))
    last = F.least(F.floor((since_start("event_ts") + window_minutes * minute) / step), F.lit(runs - 1))
    return (ingested.where("appid is not null")
            .groupBy("source", "appid", first.alias("first"), last.alias("last")).agg(F.count(F.lit(1)).alias("n"))
            .where("first <= last").select("source", "appid", "n", F.explode(F.sequence("first", "last")).alias("run"))
            .groupBy(F.timestamp_micros(F.unix_micros(origin) + F.col("run") * step).alias("snapshot_ts"), "source", "appid")
            .agg(F.sum("n").alias("events")))


def replayed_snapshots(counts: DataFrame, catalog_one: DataFrame, window_minutes: int, k: int) -> DataFrame:
    """Each run's busiest games per source, merged and with their catalog attributes."""
    merged = activity.merge_source_counts(activity.top_k_per_source(counts, k, "snapshot_ts"), "snapshot_ts")
    return (merged.join(catalog_one, "appid", "left")
            .select("snapshot_ts", "appid", "eventos_mysql_ultimos_min", "eventos_foro_ultimos_min",
                    F.lit(window_minutes).cast("int").alias("ventana_minutos"),
                    "nombre_juego", "genero", "price", "metacritic_score", "pct_pos_total"))
