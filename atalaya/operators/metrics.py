"""Dashboard aggregates over the feeds: per-source panels, system health, CPU gauge, server
timelines and latest state, geography, forum engagement, error rates, load, lateness and
log clock skew.  All are grouped aggregates with map-side partial aggregation, so a hot
game or server adds rows to partial buffers, not to one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atalaya.functions import text as T
from atalaya.functions import times
from atalaya.operators import feeds

HEALTHY_STATUS = "online"
MAINTENANCE_STATUS = "mantenimiento"
ONLINE_LOG_STATUS = "ONLINE"


def _since(df: DataFrame, since: datetime | None) -> DataFrame:
    return df if since is None else df.where(F.col("event_ts") >= times.instant_literal(since))


def panel_by_source(events: DataFrame, forum: DataFrame, lines: DataFrame, sensors: DataFrame,
                    bucket_minutes: int = 60) -> DataFrame:
    """Events per feed, time bucket and category, for events whose own time parsed."""
    game = events.select(F.lit("eventos_juegos").alias("family"), F.col("evento").alias("category"),
                         times.parse_local_time("fecha_evento").alias("event_ts"))
    docs = feeds.distinct_documents(forum.select("_id", "tipo_interaccion", "fecha_evento")).select(
        F.lit("eventos_foro").alias("family"), F.col("tipo_interaccion").alias("category"),
        times.parse_iso_instant("fecha_evento").alias("event_ts"))
    logs = feeds.well_formed_log_lines(lines).select(
        F.lit("logs_servidor").alias("family"), F.col("estado_servidor").alias("category"),
        times.parse_local_time("fecha_log").alias("event_ts"))
    sens = feeds.sensor_event_rows(sensors).select(
        F.lit("sensores_servidores").alias("family"), F.col("estado_servidor").alias("category"), "event_ts")
    stacked = game.unionByName(docs).unionByName(logs).unionByName(sens).where(F.col("event_ts").isNotNull())
    return (stacked.groupBy("family", times.floor_to_minutes("event_ts", bucket_minutes).alias("bucket_start"),
                            "category")
            .agg(F.count(F.lit(1)).alias("events")))


def system_health_kpi(lines: DataFrame, sensors: DataFrame, since: datetime | None = None) -> DataFrame:
    """Share of healthy reports ('online' after trim and lower-case) per feed."""
    logs = feeds.well_formed_log_lines(lines).select(
        F.lit("logs_servidor").alias("family"), "estado_servidor",
        times.parse_local_time("fecha_log").alias("event_ts"))
    sens = feeds.sensor_event_rows(sensors).select(F.lit("sensores_servidores").alias("family"),
                                                   "estado_servidor", "event_ts")
    reports = _since(logs.unionByName(sens).where(F.col("event_ts").isNotNull()), since)
    counted = (reports.where(F.col("estado_servidor").isNotNull())
               .groupBy("family")
               .agg(F.count(F.lit(1)).alias("reports"),
                    F.count_if(T.norm_status("estado_servidor") == HEALTHY_STATUS).alias("healthy")))
    spark = lines.sparkSession
    families = spark.createDataFrame([("logs_servidor",), ("sensores_servidores",)], "family string")
    return (families.join(counted, "family", "left")
            .select("family", F.coalesce("reports", F.lit(0)).cast("bigint").alias("reports"),
                    F.coalesce("healthy", F.lit(0)).cast("bigint").alias("healthy"))
            .withColumn("healthy_share", F.when(F.col("reports") > 0,
                                                F.col("healthy").cast("double") / F.col("reports"))))


def avg_cpu_gauge(sensors: DataFrame, since: datetime | None = None) -> DataFrame:
    """Distinct readings since an instant and their mean CPU."""
    readings = _since(feeds.sensor_event_rows(sensors), since)
    return readings.agg(F.count(F.lit(1)).alias("readings"), F.avg("uso_cpu_pct").alias("avg_cpu"))


def server_status_timeline(sensors: DataFrame) -> DataFrame:
    """Hourly load, CPU, worst latency and maintenance readings per server."""
    readings = feeds.sensor_event_rows(sensors)
    return (readings.groupBy("servidor_id", F.date_trunc("hour", "event_ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg("jugadores_activos").alias("avg_players"),
                 F.avg("uso_cpu_pct").alias("avg_cpu"),
                 F.max("latencia_ms").alias("max_latencia_ms"),
                 F.count_if(T.norm_status("estado_servidor") == MAINTENANCE_STATUS).alias("maintenance_readings")))


def latest_server_state(sensors: DataFrame) -> DataFrame:
    """Each server's most recent reading; ties on time go to the greatest (host, ip_origen).

    The newest time per server is found first, so only the readings at that time are compared as
    whole rows.  Copies of a reading don't change the result and are not removed.
    """
    timed = (sensors.withColumn("event_ts", times.parse_iso_instant("marca_tiempo"))
             .where(F.col("event_ts").isNotNull()))
    newest = timed.groupBy("servidor_id").agg(F.max("event_ts").alias("event_ts"))
    greatest = F.max(F.struct("host", "ip_origen", "appid", "estado_servidor", "jugadores_activos", "uso_cpu_pct",
                              "latencia_ms"))
    return (timed.join(newest, ["servidor_id", "event_ts"]).groupBy("servidor_id", "event_ts").agg(greatest.alias("r"))
            .select("servidor_id", "r.appid", "r.estado_servidor", "r.jugadores_activos", "r.uso_cpu_pct",
                    "r.latencia_ms", "event_ts"))


def events_by_country(events: DataFrame) -> DataFrame:
    """Game events and units per country and event kind (null country is its own group)."""
    return (events.groupBy("pais", "evento")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.coalesce(F.sum("cantidad"), F.lit(0)).cast("bigint").alias("units")))


def forum_interactions_by_type(forum: DataFrame) -> DataFrame:
    """Documents, distinct users and documents with real text per game and interaction type."""
    docs = feeds.distinct_documents(forum.select("_id", "appid", "tipo_interaccion", "usuario_id", "comentario"))
    docs = docs.where(F.col("appid").isNotNull())
    return (docs.groupBy("appid", "tipo_interaccion")
            .agg(F.count(F.lit(1)).alias("interactions"),
                 F.countDistinct("usuario_id").alias("users"),
                 F.count_if(T.has_visible_text("comentario")).alias("with_text")))


def error_rate_by_game(lines: DataFrame) -> DataFrame:
    """Share of non-online log lines and mean ping of online lines per game."""
    ok = feeds.well_formed_log_lines(lines).where(F.col("appid").isNotNull())
    online = F.coalesce(F.upper(F.trim("estado_servidor")) == ONLINE_LOG_STATUS, F.lit(False))
    return (ok.groupBy("appid")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(~online).alias("non_online"),
                 F.avg(F.when(online, F.col("ping_ms"))).alias("avg_ping_online"))
            .select("appid", "lines", "non_online",
                    (F.col("non_online").cast("double") / F.col("lines")).alias("error_share"),
                    "avg_ping_online"))


def game_server_load(sensors: DataFrame) -> DataFrame:
    """Daily readings, servers, mean and peak players and mean CPU per game."""
    readings = feeds.sensor_event_rows(sensors)
    return (readings.groupBy("appid", times.utc_date("event_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.countDistinct("servidor_id").alias("servers"),
                 F.avg("jugadores_activos").alias("avg_players"),
                 F.max("jugadores_activos").alias("peak_players"),
                 F.avg("uso_cpu_pct").alias("avg_cpu")))


def _insert_instant(object_id: Column) -> Column:
    """Insertion instant encoded in the first 8 hex digits of a document id (epoch seconds)."""
    return F.timestamp_seconds(F.conv(F.substring(object_id, 1, 8), 16, 10).cast("bigint"))


def late_arrival_report(forum: DataFrame, late_seconds: int = 300) -> DataFrame:
    """Per insertion day: documents, documents inserted more than ``late_seconds`` after
    their event time, and the largest lag."""
    docs = feeds.distinct_documents(forum.select("_id", "fecha_evento"))
    timed = (docs.select(_insert_instant(F.col("_id")).alias("insert_ts"),
                         times.parse_iso_instant("fecha_evento").alias("event_ts"))
             .where(F.col("event_ts").isNotNull() & F.col("insert_ts").isNotNull()))
    lag_micros = F.unix_micros("insert_ts") - F.unix_micros("event_ts")
    lag = ((lag_micros - F.pmod(lag_micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")
    return (timed.withColumn("lag_seconds", lag)
            .groupBy(times.utc_date("insert_ts").alias("insert_date"))
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.count_if(F.col("lag_seconds") > late_seconds).alias("late_documents"),
                 F.max("lag_seconds").alias("max_lag_seconds")))


def log_clock_skew_check(lines: DataFrame, max_skew_seconds: int = 60) -> DataFrame:
    """Per log file: lines checked, lines whose local write time is more
    than ``max_skew_seconds`` away from their epoch id, and the largest skew."""
    ok = feeds.well_formed_log_lines(lines).select(
        "archivo", "log_id", times.parse_local_time("fecha_log").alias("local_utc"))
    ok = ok.where(F.col("log_id").isNotNull() & F.col("local_utc").isNotNull())
    id_seconds = ((F.col("log_id") - F.pmod("log_id", F.lit(1000))) / F.lit(1000)).cast("bigint")
    skew = F.unix_seconds("local_utc") - id_seconds
    return (ok.withColumn("abs_skew", F.abs(skew))
                .groupBy("archivo")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.count_if(F.col("abs_skew") > max_skew_seconds).alias("skewed_lines"),
                     F.max("abs_skew").cast("bigint").alias("max_abs_skew_seconds")))


def game_daily_overview(events: DataFrame, forum: DataFrame, lines: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per UTC day and game: activity from both event feeds, server-log health and sensor load.

    Each feed is reduced to one row per (day, game) before the three are merged with full
    outer joins on that key, so a hot game costs one row per day on each side.
    """
    from atalaya.operators.activity import forum_events_between
    game = (events.select("appid", "cantidad", times.parse_local_time("fecha_evento").alias("event_ts"))
            .where(F.col("event_ts").isNotNull() & F.col("appid").isNotNull())
            .groupBy(times.utc_date("event_ts").alias("day"), "appid")
            .agg(F.count(F.lit(1)).alias("game_events"), F.coalesce(F.sum("cantidad"), F.lit(0)).cast("bigint").alias("units")))
    docs = (forum_events_between(forum).where(F.col("appid").isNotNull())
            .groupBy(times.utc_date("event_ts").alias("day"), "appid")
            .agg(F.count(F.lit(1)).alias("forum_events")))
    online = F.coalesce(F.upper(F.trim("estado_servidor")) == ONLINE_LOG_STATUS, F.lit(False))
    logs = (feeds.well_formed_log_lines(lines)
            .select("appid", "estado_servidor", times.parse_local_time("fecha_log").alias("event_ts"))
            .where(F.col("event_ts").isNotNull() & F.col("appid").isNotNull())
            .groupBy(times.utc_date("event_ts").alias("day"), "appid")
            .agg(F.count(F.lit(1)).alias("log_lines"), F.count_if(~online).alias("non_online_lines")))
    sens = (feeds.sensor_event_rows(sensors)
            .groupBy(times.utc_date("event_ts").alias("day"), "appid")
            .agg(F.count(F.lit(1)).alias("sensor_readings"), F.avg("jugadores_activos").alias("avg_players")))
    merged = game.join(docs, ["day", "appid"], "full").join(logs, ["day", "appid"], "full").join(sens, ["day", "appid"], "full")
    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return merged.select("day", "appid", zero("game_events"), zero("units"), zero("forum_events"), zero("log_lines"),
                         zero("non_online_lines"), zero("sensor_readings"), "avg_players")
