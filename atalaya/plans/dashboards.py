"""Dashboard and monitoring reports over the raw feeds: per-source panels, system health,
CPU gauge, server timelines and state, geography, forum engagement, error rates, load,
arrival lateness, log clock skew and the approximate summaries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from atalaya.functions.times import to_utc_datetime
from atalaya.operators import approx as X
from atalaya.operators import metrics as M
from atalaya.operators import outages
from atalaya.plans.common import start, table


def _since(spark: SparkSession) -> datetime | None:
    raw = spark.conf.get("atalaya.since", None)
    return to_utc_datetime(raw) if raw else None


def panel_by_source(spark: SparkSession, folder: str) -> DataFrame:
    p = start(spark)
    return M.panel_by_source(table(spark, folder, "eventos_juegos"), table(spark, folder, "eventos_foro"),
                             table(spark, folder, "logs_servidor"), table(spark, folder, "sensores_servidores"),
                             p.bucket_minutes)


def system_health_kpi(spark: SparkSession, folder: str) -> DataFrame:
    start(spark)
    return M.system_health_kpi(table(spark, folder, "logs_servidor"), table(spark, folder, "sensores_servidores"),
                               _since(spark))


def avg_cpu_gauge(spark: SparkSession, folder: str) -> DataFrame:
    start(spark)
    return M.avg_cpu_gauge(table(spark, folder, "sensores_servidores"), _since(spark))


def server_status_timeline(spark: SparkSession, folder: str) -> DataFrame:
    start(spark)
    return M.server_status_timeline(table(spark, folder, "sensores_servidores"))


def latest_server_state(spark: SparkSession, folder: str) -> DataFrame:
    start(spark)
    return M.latest_server_state(table(spark, folder, "sensores_servidores"))


def server_outage_episodes(spark: SparkSession, folder: str) -> DataFrame:
    start(spark)
    return outages.server_outage_episodes(table(spark, folder, "sensores_servidores"))


def events_by_country(spark: SparkSession, folder: str) -> DataFrame:
    start(spark)
    return M.events_by_country(table(spark, folder, "eventos_juegos"))


def forum_interactions_by_type(spark: SparkSession, folder: str) -> DataFrame:
    start(spark)
    return M.forum_interactions_by_type(table(spark, folder, "eventos_foro"))


def error_rate_by_game(spark: SparkSession, folder: str) -> DataFrame:
    start(spark)
    return M.error_rate_by_game(table(spark, folder, "logs_servidor"))


def game_server_load(spark: SparkSession, folder: str) -> DataFrame:
    start(spark)
    return M.game_server_load(table(spark, folder, "sensores_servidores"))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    p = start(spark)
    return M.late_arrival_report(table(spark, folder, "eventos_foro"), p.late_seconds)


def log_clock_skew_check(spark: SparkSession, folder: str) -> DataFrame:
    start(spark)
    return M.log_clock_skew_check(table(spark, folder, "logs_servidor"))


def game_daily_overview(spark: SparkSession, folder: str) -> DataFrame:
    start(spark)
    return M.game_daily_overview(table(spark, folder, "eventos_juegos"), table(spark, folder, "eventos_foro"),
                                 table(spark, folder, "logs_servidor"), table(spark, folder, "sensores_servidores"))


def approx_distinct_forum_users(spark: SparkSession, folder: str) -> DataFrame:
    start(spark)
    return X.approx_distinct_forum_users(table(spark, folder, "eventos_foro"))


def approx_ping_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    start(spark)
    return X.approx_ping_percentiles(table(spark, folder, "logs_servidor"))


def approx_sensor_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    start(spark)
    return X.approx_sensor_latency_percentiles(table(spark, folder, "sensores_servidores"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _dashboard_sqls() -> dict[str, str]:
    from atalaya.plans import sqltext as S
    from atalaya.plans.params import RunParams
    p = RunParams()
    step = p.bucket_minutes * 60_000_000
    lines, sens, docs = S.LINES_CTE, S.SENSORS_CTE, S.DOCS_CTE
    online = "lower(trim(estado_servidor)) = 'online'"
    return {
        "panel": (f"WITH {docs}, {lines}, {sens}, ev AS ("
                  f"SELECT 'eventos_juegos' AS family, evento AS category, {S.local_ts('fecha_evento')} AS t FROM eventos_juegos "
                  f"UNION ALL SELECT 'eventos_foro', tipo_interaccion, {S.iso_ts('fecha_evento')} FROM docs "
                  f"UNION ALL SELECT 'logs_servidor', estado_servidor, {S.local_ts('fecha_log')} FROM good "
                  f"UNION ALL SELECT 'sensores_servidores', estado_servidor, event_ts FROM sens) "
                  f"SELECT family, make_timestamp((epoch_us(t) // {step}) * {step}) AS bucket_start, category, "
                  f"count(*) AS events FROM ev WHERE t IS NOT NULL GROUP BY ALL"),
        "health": (f"WITH {lines}, {sens}, r AS ("
                   f"SELECT 'logs_servidor' AS family, estado_servidor FROM good WHERE {S.local_ts('fecha_log')} IS NOT NULL "
                   f"UNION ALL SELECT 'sensores_servidores', estado_servidor FROM sens), "
                   f"c AS (SELECT family, count(*) AS reports, count(*) FILTER (WHERE {online}) AS healthy FROM r "
                   f"WHERE estado_servidor IS NOT NULL GROUP BY family), "
                   f"fam AS (SELECT * FROM (VALUES ('logs_servidor'), ('sensores_servidores')) t(family)) "
                   f"SELECT fam.family, CAST(coalesce(reports, 0) AS BIGINT) AS reports, "
                   f"CAST(coalesce(healthy, 0) AS BIGINT) AS healthy, "
                   f"CASE WHEN coalesce(reports, 0) > 0 THEN healthy / reports END AS healthy_share "
                   f"FROM fam LEFT JOIN c ON fam.family = c.family"),
        "cpu": f"WITH {sens} SELECT count(*) AS readings, avg(uso_cpu_pct) AS avg_cpu FROM sens",
        "timeline": (f"WITH {sens} SELECT servidor_id, date_trunc('hour', event_ts) AS hour, count(*) AS readings, "
                     f"avg(jugadores_activos) AS avg_players, avg(uso_cpu_pct) AS avg_cpu, "
                     f"max(latencia_ms) AS max_latencia_ms, "
                     f"count(*) FILTER (WHERE lower(trim(estado_servidor)) = 'mantenimiento') AS maintenance_readings "
                     f"FROM sens GROUP BY ALL"),
        "latest": (f"WITH {sens} SELECT servidor_id, appid, estado_servidor, jugadores_activos, uso_cpu_pct, "
                   f"latencia_ms, event_ts FROM sens QUALIFY row_number() OVER (PARTITION BY servidor_id "
                   f"ORDER BY event_ts DESC, host DESC NULLS LAST, ip_origen DESC NULLS LAST) = 1"),
        "outages": (f"WITH {sens}, m AS (SELECT servidor_id, event_ts, bool_and(coalesce({online}, false)) AS ok, "
                    f"count(*) AS n FROM sens GROUP BY ALL), "
                    f"b AS (SELECT *, count(*) FILTER (WHERE ok) OVER w AS block, lead(event_ts) OVER w AS next_ts FROM m "
                    f"WINDOW w AS (PARTITION BY servidor_id ORDER BY event_ts)) "
                    f"SELECT servidor_id, min(event_ts) AS start_ts, max(event_ts) AS last_ts, "
                    f"CASE WHEN bool_and(next_ts IS NOT NULL) THEN max(next_ts) END AS recovered_ts, "
                    f"CAST(sum(n) AS BIGINT) AS readings, CASE WHEN bool_and(next_ts IS NOT NULL) "
                    f"THEN (epoch_us(max(next_ts)) - epoch_us(min(event_ts))) / 60000000 END AS minutes "
                    f"FROM b WHERE NOT ok GROUP BY servidor_id, block"),
        "country": ("SELECT pais, evento, count(*) AS events, CAST(coalesce(sum(cantidad), 0) AS BIGINT) AS units "
                    "FROM eventos_juegos GROUP BY ALL"),
        "forum": (f"WITH {docs} SELECT appid, tipo_interaccion, count(*) AS interactions, "
                  f"count(DISTINCT usuario_id) AS users, "
                  f"count(*) FILTER (WHERE regexp_matches(comentario, '[^\\s\\x{{85}}\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}]')) AS with_text "
                  f"FROM docs WHERE appid IS NOT NULL GROUP BY ALL"),
        "errors": (f"WITH {lines} SELECT appid, count(*) AS lines, "
                   f"count(*) FILTER (WHERE coalesce(upper(trim(estado_servidor)) = 'ONLINE', false) = false) AS non_online, "
                   f"count(*) FILTER (WHERE coalesce(upper(trim(estado_servidor)) = 'ONLINE', false) = false) / count(*) AS error_share, "
                   f"avg(ping_ms) FILTER (WHERE upper(trim(estado_servidor)) = 'ONLINE') AS avg_ping_online "
                   f"FROM good WHERE appid IS NOT NULL GROUP BY appid"),
        "load": (f"WITH {sens} SELECT appid, CAST(event_ts AS DATE) AS day, count(*) AS readings, "
                 f"count(DISTINCT servidor_id) AS servers, avg(jugadores_activos) AS avg_players, "
                 f"max(jugadores_activos) AS peak_players, avg(uso_cpu_pct) AS avg_cpu FROM sens GROUP BY ALL"),
        "late": (f"WITH {docs}, t AS (SELECT make_timestamp(CAST(('0x' || substr(_id, 1, 8)) AS BIGINT) * 1000000) AS ins, "
                 f"{S.iso_ts('fecha_evento')} AS ev FROM docs), "
                 f"l AS (SELECT ins, CAST(floor((epoch_us(ins) - epoch_us(ev)) / 1000000) AS BIGINT) AS lag FROM t "
                 f"WHERE ev IS NOT NULL) "
                 f"SELECT CAST(ins AS DATE) AS insert_date, count(*) AS documents, "
                 f"count(*) FILTER (WHERE lag > {p.late_seconds}) AS late_documents, max(lag) AS max_lag_seconds "
                 f"FROM l GROUP BY ALL"),
        "skew": (f"WITH {lines}, s AS (SELECT archivo, abs(epoch({S.local_ts('fecha_log')}) - floor(log_id / 1000)) AS a "
                 f"FROM good WHERE log_id IS NOT NULL AND {S.local_ts('fecha_log')} IS NOT NULL) "
                 f"SELECT archivo, count(*) AS lines, count(*) FILTER (WHERE a > 60) AS skewed_lines, "
                 f"CAST(max(a) AS BIGINT) AS max_abs_skew_seconds FROM s GROUP BY archivo"),
        "overview": (f"WITH {docs}, {lines}, {sens}, "
                     f"g AS (SELECT CAST({S.local_ts('fecha_evento')} AS DATE) AS day, appid, count(*) AS game_events, "
                     f"coalesce(sum(cantidad), 0) AS units FROM eventos_juegos "
                     f"WHERE {S.local_ts('fecha_evento')} IS NOT NULL AND appid IS NOT NULL GROUP BY ALL), "
                     f"f AS (SELECT CAST({S.iso_ts('fecha_evento')} AS DATE) AS day, appid, count(*) AS forum_events "
                     f"FROM docs WHERE {S.iso_ts('fecha_evento')} IS NOT NULL AND appid IS NOT NULL GROUP BY ALL), "
                     f"l AS (SELECT CAST({S.local_ts('fecha_log')} AS DATE) AS day, appid, count(*) AS log_lines, "
                     f"count(*) FILTER (WHERE coalesce(upper(trim(estado_servidor)) = 'ONLINE', false) = false) "
                     f"AS non_online_lines FROM good WHERE {S.local_ts('fecha_log')} IS NOT NULL AND appid IS NOT NULL "
                     f"GROUP BY ALL), "
                     f"s AS (SELECT CAST(event_ts AS DATE) AS day, appid, count(*) AS sensor_readings, "
                     f"avg(jugadores_activos) AS avg_players FROM sens GROUP BY ALL), "
                     f"k AS (SELECT day, appid FROM g UNION SELECT day, appid FROM f UNION SELECT day, appid FROM l "
                     f"UNION SELECT day, appid FROM s) "
                     f"SELECT k.day, k.appid, CAST(coalesce(game_events, 0) AS BIGINT) AS game_events, "
                     f"CAST(coalesce(units, 0) AS BIGINT) AS units, CAST(coalesce(forum_events, 0) AS BIGINT) AS forum_events, "
                     f"CAST(coalesce(log_lines, 0) AS BIGINT) AS log_lines, "
                     f"CAST(coalesce(non_online_lines, 0) AS BIGINT) AS non_online_lines, "
                     f"CAST(coalesce(sensor_readings, 0) AS BIGINT) AS sensor_readings, avg_players FROM k "
                     f"LEFT JOIN g ON k.day = g.day AND k.appid = g.appid LEFT JOIN f ON k.day = f.day AND k.appid = f.appid "
                     f"LEFT JOIN l ON k.day = l.day AND k.appid = l.appid LEFT JOIN s ON k.day = s.day AND k.appid = s.appid"),
    }


_SQL = _dashboard_sqls()
PANEL_BY_SOURCE_SQL = _SQL["panel"]
SYSTEM_HEALTH_KPI_SQL = _SQL["health"]
AVG_CPU_GAUGE_SQL = _SQL["cpu"]
SERVER_STATUS_TIMELINE_SQL = _SQL["timeline"]
LATEST_SERVER_STATE_SQL = _SQL["latest"]
EVENTS_BY_COUNTRY_SQL = _SQL["country"]
FORUM_INTERACTIONS_BY_TYPE_SQL = _SQL["forum"]
ERROR_RATE_BY_GAME_SQL = _SQL["errors"]
GAME_SERVER_LOAD_SQL = _SQL["load"]
LATE_ARRIVAL_REPORT_SQL = _SQL["late"]
LOG_CLOCK_SKEW_CHECK_SQL = _SQL["skew"]
GAME_DAILY_OVERVIEW_SQL = _SQL["overview"]
SERVER_OUTAGE_EPISODES_SQL = _SQL["outages"]
