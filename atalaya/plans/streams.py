"""Streaming jobs of (spark, folder): each runs its query over everything available in the
feed tables and returns the result so far.  With a warehouse, the next run goes on from there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from atalaya import session
from atalaya.plans.common import start, warehouse_root
from atalaya.streaming import activity as SA
from atalaya.streaming import dedupe as SD
from atalaya.streaming import enrichment as SE
from atalaya.streaming import heavy_hitters as SH
from atalaya.streaming import servers as SS


def _progress(spark: SparkSession, name: str) -> str:
    """Where a stream keeps its checkpoint and results: in the warehouse, so that the next run goes on
    from there, or in a fresh folder without one."""
    root = warehouse_root(spark)
    return f"{root}/_streams/{name}" if root else session.new_work_dir(spark, name)


def windowed_activity_stream(spark: SparkSession, folder: str) -> DataFrame:
    p = start(spark)
    out = _progress(spark, "windowed-activity")
    return SA.run_window_rankings(spark, folder, out, p.stream_window_minutes, p.top_k)


def sliding_activity_windows(spark: SparkSession, folder: str) -> DataFrame:
    p = start(spark)
    out = _progress(spark, "sliding-activity")
    return SA.run_window_counts(spark, folder, out, p.sliding_length_minutes, p.sliding_slide_minutes)


def sensor_health_stream(spark: SparkSession, folder: str) -> DataFrame:
    start(spark)
    return SS.run_sensor_health(spark, folder, _progress(spark, "sensor-health"))


def log_status_stream(spark: SparkSession, folder: str) -> DataFrame:
    start(spark)
    return SS.run_log_status(spark, folder, _progress(spark, "log-status"))


def stream_forum_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    start(spark)
    return SD.run_forum_dedupe(spark, folder, _progress(spark, "forum-dedupe"))


def continuous_activity_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Every five-minute window's busiest games per feed, merged and enriched, late events included."""
    p = start(spark)
    return SE.run_continuous_enrichment(spark, folder, _progress(spark, "continuous-enrichment"),
                                        p.stream_window_minutes, p.top_k)


def approx_top_games_stream(spark: SparkSession, folder: str) -> DataFrame:
    p = start(spark)
    return SH.run_heavy_hitters(spark, folder, _progress(spark, "heavy-games"),
                                p.heavy_support, p.heavy_error)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _stream_sqls() -> dict[str, str]:
    from atalaya.plans import sqltext as S
    from atalaya.plans.params import RunParams
    p = RunParams()

    def bucket(length_us: int, slide_us: int | None = None) -> str:
        return f"make_timestamp((epoch_us(event_ts) // {slide_us or length_us}) * {slide_us or length_us})"

    w_us = p.stream_window_minutes * 60_000_000
    tumbling = (f"WITH {S.window_events_cte(None)}, c AS (SELECT {bucket(w_us)} AS window_start, source, appid, "
                f"count(*) AS events FROM wev WHERE appid IS NOT NULL GROUP BY ALL) "
                f"SELECT window_start, window_start + INTERVAL {p.stream_window_minutes} MINUTE AS window_end, source, "
                f"appid, events, CAST(row_number() OVER (PARTITION BY window_start, source ORDER BY events DESC, appid) "
                f"AS INTEGER) AS \"rank\" FROM c QUALIFY \"rank\" <= {p.top_k}")
    length, slide = p.sliding_length_minutes, p.sliding_slide_minutes
    l_us, s_us = length * 60_000_000, slide * 60_000_000
    sliding = (f"WITH {S.window_events_cte(None)}, e AS (SELECT * FROM wev WHERE appid IS NOT NULL), "
               f"o AS (SELECT * FROM range(0, {length // slide}) t(i)), "
               f"x AS (SELECT make_timestamp((epoch_us(event_ts) // {s_us}) * {s_us} - i * {s_us}) AS window_start, "
               f"source, appid FROM e, o) "
               f"SELECT window_start, window_start + INTERVAL {length} MINUTE AS window_end, source, appid, "
               f"count(*) AS events FROM x GROUP BY ALL")
    five = 5 * 60_000_000
    health = (f"WITH {S.SENSORS_CTE} SELECT make_timestamp((epoch_us(event_ts) // {five}) * {five}) AS window_start, "
              f"servidor_id, count(*) AS readings, count(*) FILTER (WHERE lower(trim(estado_servidor)) = 'online') "
              f"AS online_readings, avg(uso_cpu_pct) AS avg_cpu, max(latencia_ms) AS max_latencia_ms FROM sens GROUP BY ALL")
    status = (f"WITH {S.LINES_CTE}, t AS (SELECT estado_servidor, {S.local_ts('fecha_log')} AS event_ts FROM good) "
              f"SELECT make_timestamp((epoch_us(event_ts) // {five}) * {five}) AS window_start, estado_servidor, "
              f"count(*) AS lines FROM t WHERE event_ts IS NOT NULL GROUP BY ALL")
    return {"tumbling": tumbling, "sliding": sliding, "health": health, "status": status,
            "dedupe": f"WITH {S.DOCS_CTE} SELECT * FROM docs"}


_SQL = _stream_sqls()
WINDOWED_ACTIVITY_STREAM_SQL = _SQL["tumbling"]
SLIDING_ACTIVITY_WINDOWS_SQL = _SQL["sliding"]
SENSOR_HEALTH_STREAM_SQL = _SQL["health"]
LOG_STATUS_STREAM_SQL = _SQL["status"]
STREAM_FORUM_DEDUPE_SQL = _SQL["dedupe"]
