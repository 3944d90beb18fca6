"""Text fragments for the reference SQL (DuckDB dialect) that the jobs are tested against.

Each job module holds its own reference queries as constants named for what they
compute; these helpers spell out the shared parsing rules once, in SQL, independently of
the Spark expressions they check.
"""

from __future__ import annotations

from datetime import date, datetime

LOCAL_SHAPE = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"
ISO_SHAPE = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?"
OFFSET_SUFFIX = r"(Z|[+-]\d{2}:\d{2})$"
INTEGER = r"[+-]?[0-9]+"
NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
LOG_HEADER = "log_id,appid,host,ip_origen,estado_servidor,ping_ms,fecha_log"


def ts(value: datetime) -> str:
    return f"TIMESTAMP '{value.strftime('%Y-%m-%d %H:%M:%S.%f')}'"


def day(value: date) -> str:
    return f"DATE '{value.isoformat()}'"


def local_ts(col: str) -> str:
    """UTC instant of strict local text in America/Guayaquil, else NULL."""
    return (f"(CASE WHEN regexp_full_match({col}, '{LOCAL_SHAPE}') THEN timezone('UTC', "
            f"timezone('America/Guayaquil', try_strptime({col}, '%Y-%m-%d %H:%M:%S'))) END)")


def iso_ts(col: str) -> str:
    """UTC instant of ISO-8601 text with optional offset (none means UTC), else NULL."""
    return (f"(CASE WHEN regexp_full_match({col}, '{ISO_SHAPE}') THEN timezone('UTC', try_cast("
            f"CASE WHEN regexp_matches({col}, '{OFFSET_SUFFIX}') THEN {col} ELSE {col} || 'Z' END "
            f"AS TIMESTAMPTZ)) END)")


def as_long(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '{INTEGER}') THEN try_cast({text} AS BIGINT) END)"


def as_double(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '{NUMBER}') THEN try_cast({text} AS DOUBLE) END)"


# Forum documents once per _id.
DOCS_CTE = "docs AS (SELECT * FROM eventos_foro QUALIFY row_number() OVER (PARTITION BY _id) = 1)"

# Distinct log lines without one trailing CR, header skipped, fields split and typed.
LINES_CTE = (
    "lines AS (SELECT archivo, byte_offset, "
    "CASE WHEN ends_with(linea, chr(13)) THEN left(linea, length(linea) - 1) ELSE linea END AS linea "
    "FROM logs_servidor QUALIFY row_number() OVER (PARTITION BY archivo, byte_offset) = 1), "
    f"body AS (SELECT *, string_split(linea, ',') AS f FROM lines WHERE linea <> '{LOG_HEADER}'), "
    "parsed AS (SELECT archivo, byte_offset, linea, "
    f"CASE WHEN len(f) = 7 THEN {as_long('f[1]')} END AS log_id, "
    f"CASE WHEN len(f) = 7 THEN {as_long('f[2]')} END AS appid, "
    "CASE WHEN len(f) = 7 THEN f[3] END AS host, CASE WHEN len(f) = 7 THEN f[4] END AS ip_origen, "
    "CASE WHEN len(f) = 7 THEN f[5] END AS estado_servidor, "
    f"CASE WHEN len(f) = 7 THEN {as_double('f[6]')} END AS ping_ms, "
    "CASE WHEN len(f) = 7 THEN f[7] END AS fecha_log, len(f) <> 7 AS corrupt FROM body), "
    "good AS (SELECT * EXCLUDE (corrupt) FROM parsed WHERE NOT corrupt)"
)

# Distinct sensor readings with a parsed UTC time.
SENSORS_CTE = (
    "readings AS (SELECT DISTINCT * FROM sensores_servidores), "
    f"sens AS (SELECT * EXCLUDE (marca_tiempo), {iso_ts('marca_tiempo')} AS event_ts FROM readings "
    f"WHERE {iso_ts('marca_tiempo')} IS NOT NULL)"
)


def window_events_cte(lower: datetime | None, upper: datetime | None = None) -> str:
    """``wev``: game and forum events with parsed time in [lower, upper)."""
    conds = ["event_ts IS NOT NULL"]
    if lower is not None:
        conds.append(f"event_ts >= {ts(lower)}")
    if upper is not None:
        conds.append(f"event_ts < {ts(upper)}")
    where = " AND ".join(conds)
    return (
        f"{DOCS_CTE}, "
        "allev AS (SELECT 'mysql' AS source, CAST(id AS VARCHAR) AS event_key, appid, "
        f"{local_ts('fecha_evento')} AS event_ts FROM eventos_juegos "
        "UNION ALL SELECT 'mongodb', _id, appid, "
        f"{iso_ts('fecha_evento')} FROM docs), "
        f"wev AS (SELECT * FROM allev WHERE {where})"
    )


def catalog_cte() -> str:
    """``star``: catalog rows; ``one``: greatest row per appid."""
    return (
        "star AS (SELECT j.appid, j.name AS nombre_juego, g.nombre_genero AS genero, "
        "CAST(f.price AS DOUBLE) AS price, f.metacritic_score, f.pct_pos_total "
        "FROM dim_juego j JOIN fact_juego_metricas f ON j.juego_key = f.juego_key "
        "JOIN dim_genero g ON f.genero_key = g.genero_key), "
        "one AS (SELECT * FROM star QUALIFY row_number() OVER (PARTITION BY appid ORDER BY "
        "price DESC NULLS LAST, metacritic_score DESC NULLS LAST, pct_pos_total DESC NULLS LAST, "
        "genero DESC NULLS LAST, nombre_juego DESC NULLS LAST) = 1)"
    )


def round_mean(scaled_sum: str, n: str, scale: int) -> str:
    """Exact mean rounded half up (away from zero) to ``scale`` places; ``scaled_sum`` is
    the sum times 10**scale as an integer."""
    q = f"(sign({scaled_sum}) * ((2 * abs({scaled_sum}) + {n}) // (2 * {n})))"
    if scale == 0:
        return f"(CASE WHEN {n} > 0 THEN CAST({q} AS BIGINT) END)"
    unit = "0." + "0" * (scale - 1) + "1"
    return f"(CASE WHEN {n} > 0 THEN CAST({q} AS DECIMAL(38,0)) * {unit} END)"
