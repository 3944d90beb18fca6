"""Normalise the raw feeds into events: copies removed, log lines parsed, event time assigned.

Each feed keeps its own identity rule for copies: game events are unique by ``id``,
forum documents by ``_id``, log lines by ``(archivo, byte_offset)`` and sensor readings
by all their columns.  A redelivered copy is identical to the first delivery in every
column, so removing copies is a ``distinct`` over the columns in use: one hash
aggregation with map-side combine, keyed by the identity, so no key is hot and nothing
is sorted.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atalaya.functions import text as T
from atalaya.functions import times

# Input type labels and lineage tags each feed receives on ingest.
GAME_TYPE, GAME_FUENTE = "mysql", "mysql_eventos_juegos"
FORUM_TYPE, FORUM_FUENTE = "mongodb", "mongodb_eventos_foro"
LOG_TYPE, LOG_FUENTE = "csv_logs", "csv_logs_servidor"

# Header line of every server-log file and its seven fields in file order.
LOG_HEADER = "log_id,appid,host,ip_origen,estado_servidor,ping_ms,fecha_log"
LOG_FIELDS = ("log_id", "appid", "host", "ip_origen", "estado_servidor", "ping_ms", "fecha_log")

GAME_COLUMNS = ("id", "appid", "evento", "cantidad", "fecha_evento", "pais", "ip_origen")
FORUM_COLUMNS = ("_id", "appid", "tipo_interaccion", "usuario_id", "nombre_usuario", "fecha_evento", "comentario")
SENSOR_COLUMNS = ("appid", "nombre_juego", "servidor_id", "host", "ip_origen", "estado_servidor",
                  "jugadores_activos", "uso_cpu_pct", "latencia_ms", "fuente")

FAMILIES = ("eventos_juegos", "eventos_foro", "logs_servidor", "sensores_servidores")


# ---------------------------------------------------------------- copies

def distinct_documents(forum: DataFrame) -> DataFrame:
    """One row per forum ``_id`` (``_id`` must be among the columns); redelivered copies
    are identical."""
    return forum.distinct()


def distinct_log_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(archivo, byte_offset)``; a line read twice has the same text."""
    lines = lines.select("archivo", "byte_offset", "linea")
    # A stream must remember what it compares, so it compares the places only.
    return lines.dropDuplicates(["archivo", "byte_offset"]) if lines.isStreaming else lines.distinct()


def distinct_readings(sensors: DataFrame, digest: str | None = None) -> DataFrame:
    """One row per sensor reading; a redelivered reading is equal in every column.

    Where a column holds a ``digest`` of the others, only it is compared."""
    if digest is None:
        return sensors.distinct()
    return sensors.groupBy(digest).agg(*(F.first(c).alias(c) for c in sensors.columns if c != digest))


# ---------------------------------------------------------------- log lines

def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Split raw log lines into the seven typed fields and flag malformed lines.

    Lines are distinct by ``(archivo, byte_offset)``; one trailing carriage return is
    removed; header lines are skipped.  A line is ``corrupt`` unless it splits on commas
    into exactly seven fields, in which case every field column is null.
    """
    clean = (distinct_log_lines(lines)
             .select("archivo", "byte_offset", T.strip_one_cr("linea").alias("linea"))
             .where(F.col("linea") != F.lit(LOG_HEADER)))
    fields = T.split_commas("linea")
    ok = F.size(fields) == 7

    def part(i: int) -> Column:
        return F.when(ok, fields.getItem(i))

    return clean.select(
        "archivo", "byte_offset", "linea",
        T.parse_long(part(0)).alias("log_id"),
        T.parse_long(part(1)).alias("appid"),
        part(2).alias("host"),
        part(3).alias("ip_origen"),
        part(4).alias("estado_servidor"),
        T.parse_double(part(5)).alias("ping_ms"),
        part(6).alias("fecha_log"),
        (~ok).alias("corrupt"),
    )


def well_formed_log_lines(lines: DataFrame) -> DataFrame:
    """Distinct, non-header lines with exactly seven fields, typed."""
    return parse_log_lines(lines).where(~F.col("corrupt")).drop("corrupt")


def quarantine_log_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot become events, with the reason: 'field_count' or 'bad_number'."""
    clean = (distinct_log_lines(lines)
             .select("archivo", "byte_offset", T.strip_one_cr("linea").alias("linea"))
             .where(F.col("linea") != F.lit(LOG_HEADER)))
    fields = T.split_commas("linea")
    log_id, appid, ping = fields.getItem(0), fields.getItem(1), fields.getItem(5)
    bad_number = (~T.is_integer_text(log_id)
                  | ((appid != F.lit("")) & ~T.is_integer_text(appid))
                  | ((ping != F.lit("")) & ~T.is_number_text(ping)))
    reason = (F.when(F.size(fields) != 7, F.lit("field_count"))
              .when(bad_number, F.lit("bad_number")))
    return (clean.select("archivo", "byte_offset", "linea", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


# ---------------------------------------------------------------- event time

def with_event_time(df: DataFrame, parsed: Column, as_of: datetime) -> DataFrame:
    """Add ``event_ts`` (parsed time, or the ingest instant on failure), the failure flag
    and the UTC ``event_date``."""
    return (df.withColumn("_parsed", parsed)
            .withColumn("event_ts", F.coalesce(F.col("_parsed"), times.instant_literal(as_of)))
            .withColumn("ts_parse_failed", F.col("_parsed").isNull())
            .withColumn("event_date", times.utc_date("event_ts"))
            .drop("_parsed"))


def game_event_rows(events: DataFrame, as_of: datetime) -> DataFrame:
    """Game events as ingested: the seven source columns, tags and UTC event time."""
    tagged = events.select(*GAME_COLUMNS).withColumns(
        {"type": F.lit(GAME_TYPE), "fuente": F.lit(GAME_FUENTE)})
    return with_event_time(tagged, times.parse_local_time("fecha_evento"), as_of)


def forum_event_rows(forum: DataFrame, as_of: datetime, *others: str) -> DataFrame:
    """Forum documents as ingested: one per ``_id``, ``_id`` dropped, tags and UTC time.  ``others`` are columns to keep as well."""
    return dated_documents(distinct_documents(forum), as_of, *others)


def dated_documents(documents: DataFrame, as_of: datetime, *others: str) -> DataFrame:
    """``forum_event_rows`` of documents of which each is there once."""
    docs = documents.select(*FORUM_COLUMNS[1:], *others).withColumns(
        {"type": F.lit(FORUM_TYPE), "fuente": F.lit(FORUM_FUENTE)})
    return with_event_time(docs, times.parse_iso_instant("fecha_evento"), as_of)


def log_event_rows(lines: DataFrame, as_of: datetime) -> DataFrame:
    """Well-formed log lines as ingested: typed fields, tags and UTC time of ``fecha_log``."""
    parsed = well_formed_log_lines(lines).drop("linea").withColumns(
        {"type": F.lit(LOG_TYPE), "fuente": F.lit(LOG_FUENTE)})
    return with_event_time(parsed, times.parse_local_time("fecha_log"), as_of)


def sensor_event_rows(sensors: DataFrame) -> DataFrame:
    """Sensor readings as loaded: copies once, ``marca_tiempo`` becomes the UTC ``event_ts``;
    readings whose time does not parse are left out."""
    return dated_readings(distinct_readings(sensors))


def dated_readings(readings: DataFrame, *others: str) -> DataFrame:
    """Readings with their UTC event time, without those whose time does not parse.  ``others`` are columns to keep
    beside a reading's own."""
    return (readings.select(*SENSOR_COLUMNS, *others, times.parse_iso_instant("marca_tiempo").alias("event_ts"))
            .where(F.col("event_ts").isNotNull())
            .withColumn("event_date", times.utc_date("event_ts")))


# ---------------------------------------------------------------- one event flow

UNION_COLUMNS = ("type", "fuente", "appid", "id", "evento", "cantidad", "pais", "ip_origen",
                 "tipo_interaccion", "usuario_id", "nombre_usuario", "comentario", "log_id", "host",
                 "estado_servidor", "ping_ms", "event_ts", "ts_parse_failed", "event_date")


def union_feeds(game_rows: DataFrame, forum_rows: DataFrame, log_rows: DataFrame) -> DataFrame:
    """Stack the three polled feeds by column name; columns a feed lacks are null."""
    stacked = (game_rows.unionByName(forum_rows, allowMissingColumns=True)
               .unionByName(log_rows, allowMissingColumns=True))
    return stacked.select(*UNION_COLUMNS)


def assign_event_time(events: DataFrame, forum: DataFrame, lines: DataFrame, as_of: datetime) -> DataFrame:
    """One UTC event time per event of the three polled feeds, with failures flagged."""
    game = events.select(F.lit("eventos_juegos").alias("family"),
                         F.col("id").cast("string").alias("source_key"),
                         F.col("fecha_evento").alias("raw_time"),
                         times.parse_local_time("fecha_evento").alias("_parsed"))
    docs = distinct_documents(forum.select("_id", "fecha_evento")).select(F.lit("eventos_foro").alias("family"),
                                            F.col("_id").alias("source_key"),
                                            F.col("fecha_evento").alias("raw_time"),
                                            times.parse_iso_instant("fecha_evento").alias("_parsed"))
    logs = well_formed_log_lines(lines).select(
        F.lit("logs_servidor").alias("family"),
        F.concat_ws("#", "archivo", F.col("byte_offset").cast("string")).alias("source_key"),
        F.col("fecha_log").alias("raw_time"),
        times.parse_local_time("fecha_log").alias("_parsed"))
    stacked = game.unionByName(docs).unionByName(logs)
    return (stacked.withColumn("event_ts", F.coalesce("_parsed", times.instant_literal(as_of)))
            .withColumn("ts_parse_failed", F.col("_parsed").isNull())
            .withColumn("event_date", times.utc_date("event_ts"))
            .drop("_parsed"))


def parsed_event_times(family: str, raw: DataFrame) -> DataFrame:
    """``(appid, event_ts)`` of a family's events whose own time parses (failures dropped)."""
    if family == "eventos_juegos":
        out = raw.select("appid", times.parse_local_time("fecha_evento").alias("event_ts"))
    elif family == "eventos_foro":
        out = distinct_documents(raw.select("_id", "appid", "fecha_evento")).select(
            "appid", times.parse_iso_instant("fecha_evento").alias("event_ts"))
    elif family == "logs_servidor":
        out = well_formed_log_lines(raw).select("appid", times.parse_local_time("fecha_log").alias("event_ts"))
    elif family == "sensores_servidores":
        out = sensor_event_rows(raw).select("appid", "event_ts")
    else:
        raise ValueError(f"unknown feed family {family!r}")
    return out.where(F.col("event_ts").isNotNull())
