"""Server summaries from the sensor and log streams in five-minute event-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atalaya.functions import text as T
from atalaya.functions import times
from atalaya.operators import feeds
from atalaya.sources import tables
from atalaya.streaming.runner import batch_upserts, current_rows, run_available

SENSOR_HEALTH_SCHEMA = ("window_start timestamp, servidor_id string, readings bigint, online_readings bigint, "
                        "avg_cpu double, max_latencia_ms int")
LOG_STATUS_SCHEMA = "window_start timestamp, estado_servidor string, lines bigint"


def sensor_health_counts(readings: DataFrame, minutes: int = 5) -> DataFrame:
    # The stream remembers a digest of each reading, not its columns.
    timed = (readings.withColumn("reading", F.sha2(F.to_json(F.struct("*")), 256)).dropDuplicates(["reading"])
             .withColumn("event_ts", times.parse_iso_instant("marca_tiempo"))
             .where(F.col("event_ts").isNotNull()))
    return (timed.groupBy(F.window("event_ts", f"{minutes} minutes").alias("w"), "servidor_id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(T.norm_status("estado_servidor") == "online").alias("online_readings"),
                 F.avg("uso_cpu_pct").alias("avg_cpu"),
                 F.max("latencia_ms").alias("max_latencia_ms"))
            .select(F.col("w.start").alias("window_start"), "servidor_id", "readings", "online_readings",
                    "avg_cpu", "max_latencia_ms"))


def run_sensor_health(spark: SparkSession, folder: str, out: str, minutes: int = 5) -> DataFrame:
    agg = sensor_health_counts(tables.stream_table(spark, folder, "sensores_servidores"), minutes)
    run_available(agg.writeStream.outputMode("update").foreachBatch(batch_upserts(f"{out}/health")),
                  f"{out}/_checkpoint")
    return current_rows(spark, f"{out}/health", ["window_start", "servidor_id"],
                        ["readings", "online_readings", "avg_cpu", "max_latencia_ms"], SENSOR_HEALTH_SCHEMA)


def log_status_counts(lines: DataFrame, minutes: int = 5) -> DataFrame:
    """Lines per status and window; each (file, offset) counts once even if read again."""
    parsed = feeds.parse_log_lines(lines)
    timed = (parsed.where(~F.col("corrupt"))
             .withColumn("event_ts", times.parse_local_time("fecha_log"))
             .where(F.col("event_ts").isNotNull()))
    return (timed.groupBy(F.window("event_ts", f"{minutes} minutes").alias("w"), "estado_servidor")
            .agg(F.count(F.lit(1)).alias("lines"))
            .select(F.col("w.start").alias("window_start"), "estado_servidor", "lines"))


def run_log_status(spark: SparkSession, folder: str, out: str, minutes: int = 5) -> DataFrame:
    agg = log_status_counts(tables.stream_table(spark, folder, "logs_servidor"), minutes)
    run_available(agg.writeStream.outputMode("update").foreachBatch(batch_upserts(f"{out}/status")),
                  f"{out}/_checkpoint")
    return current_rows(spark, f"{out}/status", ["window_start", "estado_servidor"], ["lines"], LOG_STATUS_SCHEMA)
