"""Activity enrichment job and the reports built on recent activity.

One run counts the events of the trailing window per feed and game, keeps each feed's k
busiest games, merges the two feeds, restricts the catalog to those games, collapses it to
one row per game, joins, and appends the result as the snapshot of its run instant.  A
feed that cannot be read counts as having no events.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atalaya import paths, session
from atalaya.functions import times
from atalaya.operators import activity as A
from atalaya.operators import warehouse as W
from atalaya.plans.common import start, table
from atalaya.plans.ingest import SLICE_MINUTES, Warehouse
from atalaya.sinks.datasets import read_daily, write_partitions
from atalaya.sinks.snapshots import SNAPSHOT_SCHEMA, SnapshotWrite, read_snapshots, write_snapshot
from atalaya.sinks.state import run_key
from atalaya.sources import tables

EMPTY_GAME_EVENTS = tables.GAME_EVENTS_SCHEMA
EMPTY_FORUM = tables.FORUM_SCHEMA


@dataclass
class FeedRead:
    frame: DataFrame
    readable: bool
    error: str | None = None


def read_feed_tolerant(spark: SparkSession, folder: str, name: str) -> FeedRead:
    """Resolve one feed on its own; a missing or unreadable feed becomes an empty typed frame."""
    try:
        df = tables.read_table(spark, folder, name)
        df.schema  # resolves the path and footer now, inside this handler
        return FeedRead(df, True)
    except Exception as exc:
        return FeedRead(spark.createDataFrame([], tables.SCHEMAS[name]), False, str(exc).splitlines()[0])


def _catalog_star(spark: SparkSession, folder: str) -> DataFrame:
    return W.catalog_star_view(table(spark, folder, "dim_juego"), table(spark, folder, "fact_juego_metricas"),
                               table(spark, folder, "dim_genero"))


@dataclass
class EnrichmentRun:
    rows: DataFrame
    write: SnapshotWrite | None
    feeds_unreadable: list[str]


COUNTS_SCHEMA = "source string, appid bigint, events bigint"


def _materialised(spark: SparkSession, counts: Callable[[], DataFrame]) -> tuple[DataFrame, str | None]:
    """A feed's per-game counts in the window, materialised inside this handler, and its error if it has one.

    The counts are checkpointed to the shared folder, so a file that opens but fails while
    being read makes this feed count as empty instead of failing the run later.  The
    counts hold at most one row per game, so materialising them is cheap.
    """
    session.shared_dir(spark)
    try:
        return counts().checkpoint(eager=True), None
    except Exception as exc:
        return spark.createDataFrame([], COUNTS_SCHEMA), str(exc).splitlines()[0]


def ingested_counts(spark: SparkSession, wh: Warehouse, family: str, as_of: datetime, window_minutes: int) -> DataFrame:
    """A feed's per-game counts in the window, from its ingested dataset and the stored time slices."""
    source = A.GAME_SOURCE if family == "eventos_juegos" else A.FORUM_SOURCE
    slices = spark.read.schema("slice_start timestamp, appid bigint, events bigint, event_date date").parquet(wh.slices(family))
    events = read_daily(spark, wh.dataset(family), "appid bigint, event_ts timestamp, ts_parse_failed boolean, event_date date")
    return A.trailing_counts(slices, events, source, as_of, window_minutes, SLICE_MINUTES)


def run_enrichment(spark: SparkSession, folder: str, as_of: datetime, window_minutes: int, k: int | None,
                   snapshot_path: str | None, ingested: Warehouse | None = None) -> EnrichmentRun:
    """Compute one enrichment run and append it as the snapshot of ``as_of``.

    With ``ingested``, activity is counted in that warehouse's datasets, and what a run reads doesn't grow
    with their history; without it, in the raw feeds of the folder.
    """
    from datetime import timedelta
    lower = as_of - timedelta(minutes=window_minutes)

    def counts(family: str, between) -> tuple[DataFrame, str | None]:
        if ingested:
            return _materialised(spark, lambda: ingested_counts(spark, ingested, family, as_of, window_minutes))
        feed = read_feed_tolerant(spark, folder, family)
        if not feed.readable:
            return spark.createDataFrame([], COUNTS_SCHEMA), feed.error
        return _materialised(spark, lambda: A.activity_counts(between(feed.frame, lower)))

    game, game_error = counts("eventos_juegos", A.game_events_between)
    forum, forum_error = counts("eventos_foro", A.forum_events_between)
    rows = A.enrich_counts(game.unionByName(forum), table(spark, folder, "dim_juego"),
                           table(spark, folder, "fact_juego_metricas"), table(spark, folder, "dim_genero"),
                           as_of, window_minutes, k)
    errors = [(n, e) for n, e in (("eventos_juegos", game_error), ("eventos_foro", forum_error)) if e is not None]
    written = None
    if snapshot_path:
        written = write_snapshot(rows, snapshot_path, snapshot_path + "__rejected", as_of)
        if errors:
            seen = spark.createDataFrame(errors, "feed string, error string").withColumn("snapshot_ts", times.instant_literal(as_of))
            write_partitions(seen.withColumn("run", run_key("snapshot_ts")), snapshot_path + "__unreadable", ["run"])
    return EnrichmentRun(rows, written, [n for n, _ in errors])


# ---------------------------------------------------------------- jobs of (spark, folder)

def _window_events(spark: SparkSession, folder: str) -> DataFrame:
    p = start(spark)
    return A.filter_trailing_window(table(spark, folder, "eventos_juegos"), table(spark, folder, "eventos_foro"),
                                    p.activity_as_of, p.window_minutes)


def filter_trailing_window(spark: SparkSession, folder: str) -> DataFrame:
    return _window_events(spark, folder).select("source", "event_key", "appid", "event_ts")


def activity_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.activity_counts(_window_events(spark, folder))


def top_k_per_source(spark: SparkSession, folder: str) -> DataFrame:
    p = start(spark)
    return A.top_k_per_source(activity_counts(spark, folder), p.top_k)


def merge_source_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.merge_source_counts(top_k_per_source(spark, folder))


def _active(spark: SparkSession, folder: str, merged: DataFrame) -> DataFrame:
    return A.active_catalog_rows(table(spark, folder, "dim_juego"), table(spark, folder, "fact_juego_metricas"),
                                 table(spark, folder, "dim_genero"), merged)


def active_catalog_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _active(spark, folder, merge_source_counts(spark, folder))


def enrich_activity(spark: SparkSession, folder: str) -> DataFrame:
    p = start(spark)
    merged = merge_source_counts(spark, folder)
    catalog = W.catalog_one_row_per_game(_active(spark, folder, merged))
    return A.enrich_activity(merged, catalog, p.activity_as_of, p.window_minutes)


def activity_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Run the enrichment at ``as_of``, append its snapshot, and return the rows written."""
    from atalaya.plans.common import warehouse_root
    p = start(spark)
    root = warehouse_root(spark)
    path = f"{root}/actividad_enriquecida" if root else session.new_work_dir(spark, "actividad_enriquecida")
    wh = Warehouse(root) if root and paths.has_data_files(spark, Warehouse(root).slices("eventos_juegos")) else None
    run = run_enrichment(spark, folder, p.activity_as_of, p.window_minutes, p.top_k, path, wh)
    written = read_snapshots(spark, path, p.activity_as_of)
    return run.rows.limit(0) if written is None else written.select(*run.rows.columns)


def activity_snapshot_append(spark: SparkSession, folder: str) -> DataFrame:
    """Run the enrichment for a series of instants (one repeated) into one snapshot dataset."""
    p = start(spark)
    path = session.new_work_dir(spark, "actividad_enriquecida")
    for instant in p.snapshot_instants:
        run_enrichment(spark, folder, instant, p.window_minutes, p.top_k, path)
    written = read_snapshots(spark, path)
    if written is None:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    return written


def activity_backfill_windows(spark: SparkSession, folder: str) -> DataFrame:
    p = start(spark)
    lo, hi = p.backfill_period
    return A.backfill_windows(table(spark, folder, "eventos_juegos"), table(spark, folder, "eventos_foro"),
                              lo, hi, p.backfill_window_minutes)


def daily_game_activity(spark: SparkSession, folder: str) -> DataFrame:
    start(spark)
    catalog = W.catalog_one_row_per_game(_catalog_star(spark, folder))
    return A.daily_game_activity(table(spark, folder, "eventos_juegos"), table(spark, folder, "eventos_foro"),
                                 catalog)


def genre_activity_with_kpis(spark: SparkSession, folder: str) -> DataFrame:
    p = start(spark)
    return A.genre_activity_with_kpis(activity_counts(spark, folder), _catalog_star(spark, folder),
                                      table(spark, folder, "kpi_resumen_juegos"), p.activity_as_of)


def activity_snapshot_history(spark: SparkSession, folder: str) -> DataFrame:
    start(spark)
    return A.activity_snapshot_history(table(spark, folder, "instantaneas_actividad"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _enrichment_sqls(as_of: datetime, window_minutes: int, k: int):
    """Reference SQL of the enrichment steps at one run instant."""
    from datetime import timedelta
    from atalaya.plans import sqltext as S
    lower = as_of - timedelta(minutes=window_minutes)
    base = f"WITH {S.window_events_cte(lower)}, {S.catalog_cte()}"
    counts = "counts AS (SELECT source, appid, count(*) AS events FROM wev WHERE appid IS NOT NULL GROUP BY ALL)"
    top = ("top AS (SELECT source, appid, events, CAST(row_number() OVER (PARTITION BY source "
           f"ORDER BY events DESC, appid) AS INTEGER) AS \"rank\" FROM counts QUALIFY \"rank\" <= {k})")
    merged = ("merged AS (SELECT appid, CAST(sum(CASE WHEN source = 'mysql' THEN events ELSE 0 END) AS BIGINT) "
              "AS eventos_mysql_ultimos_min, CAST(sum(CASE WHEN source = 'mongodb' THEN events ELSE 0 END) "
              "AS BIGINT) AS eventos_foro_ultimos_min FROM top GROUP BY appid)")
    enriched = (f"SELECT m.appid, m.eventos_mysql_ultimos_min, m.eventos_foro_ultimos_min, "
                f"CAST({window_minutes} AS INTEGER) AS ventana_minutos, {S.ts(as_of)} AS snapshot_ts, "
                f"o.nombre_juego, o.genero, o.price, o.metacritic_score, o.pct_pos_total "
                f"FROM merged m LEFT JOIN one o ON m.appid = o.appid")
    return {
        "window": f"{base} SELECT source, event_key, appid, event_ts FROM wev",
        "counts": f"{base}, {counts} SELECT * FROM counts",
        "top": f"{base}, {counts}, {top} SELECT * FROM top",
        "merged": f"{base}, {counts}, {top}, {merged} SELECT * FROM merged",
        "active": f"{base}, {counts}, {top}, {merged} SELECT * FROM star WHERE appid IN (SELECT appid FROM merged)",
        "enriched": f"{base}, {counts}, {top}, {merged} {enriched}",
    }


def _snapshot_sql(instants: list[datetime], window_minutes: int, k: int) -> str:
    parts = []
    for t in sorted(set(instants)):
        inner = _enrichment_sqls(t, window_minutes, k)["enriched"]
        parts.append(f"SELECT CAST(snapshot_ts AS DATE) AS snapshot_date, snapshot_ts, appid, "
                     f"eventos_mysql_ultimos_min, eventos_foro_ultimos_min, ventana_minutos, nombre_juego, genero, "
                     f"price, metacritic_score, pct_pos_total FROM ({inner})")
    return " UNION ALL ".join(parts)


def _backfill_sql(start_ts: datetime, end_ts: datetime, minutes: int) -> str:
    from atalaya.plans import sqltext as S
    step = minutes * 60_000_000
    slot = f"make_timestamp(epoch_us({S.ts(start_ts)}) + ((epoch_us(event_ts) - epoch_us({S.ts(start_ts)})) // {step}) * {step})"
    return (f"WITH {S.window_events_cte(start_ts, end_ts)} "
            f"SELECT window_start, window_start + INTERVAL {minutes} MINUTE AS window_end, source, appid, events "
            f"FROM (SELECT {slot} AS window_start, source, appid, count(*) AS events FROM wev "
            f"WHERE appid IS NOT NULL GROUP BY ALL)")


def _daily_activity_sql() -> str:
    from atalaya.plans import sqltext as S
    return (f"WITH {S.window_events_cte(None)}, {S.catalog_cte()}, "
            f"g AS (SELECT CAST({S.local_ts('fecha_evento')} AS DATE) AS day, appid, cantidad FROM eventos_juegos "
            f"WHERE {S.local_ts('fecha_evento')} IS NOT NULL AND appid IS NOT NULL), "
            "f AS (SELECT CAST(event_ts AS DATE) AS day, appid FROM wev WHERE source = 'mongodb' AND appid IS NOT NULL), "
            "u AS (SELECT day, appid, 1 AS ge, cantidad AS un, 0 AS fe FROM g "
            "UNION ALL SELECT day, appid, 0, NULL, 1 FROM f) "
            "SELECT u.day, u.appid, CAST(sum(ge) AS BIGINT) AS game_events, CAST(coalesce(sum(un), 0) AS BIGINT) AS units, "
            "CAST(sum(fe) AS BIGINT) AS forum_events, any_value(o.nombre_juego) AS nombre_juego "
            "FROM u LEFT JOIN one o ON u.appid = o.appid GROUP BY u.day, u.appid")


def _genre_activity_sql(as_of: datetime, window_minutes: int) -> str:
    from datetime import timedelta
    from atalaya.plans import sqltext as S
    lower = as_of - timedelta(minutes=window_minutes)
    return (f"WITH {S.window_events_cte(lower)}, {S.catalog_cte()}, "
            "pg AS (SELECT appid, sum(CASE WHEN source = 'mysql' THEN 1 ELSE 0 END) AS m, "
            "sum(CASE WHEN source = 'mongodb' THEN 1 ELSE 0 END) AS f FROM wev WHERE appid IS NOT NULL GROUP BY appid), "
            "gg AS (SELECT DISTINCT appid, genero FROM star WHERE genero IS NOT NULL), "
            "r AS (SELECT genero, CAST(sum(m) AS BIGINT) AS eventos_mysql, CAST(sum(f) AS BIGINT) AS eventos_foro, "
            "count(DISTINCT pg.appid) AS games_active FROM pg JOIN gg ON pg.appid = gg.appid GROUP BY genero), "
            f"k AS (SELECT categoria, fecha_calculo, total_juegos, precio_promedio FROM kpi_resumen_juegos "
            f"WHERE dimension = 'genero' AND fecha_calculo <= {S.day(as_of.date())} "
            "QUALIFY row_number() OVER (PARTITION BY categoria ORDER BY fecha_calculo DESC) = 1) "
            "SELECT r.genero, r.eventos_mysql, r.eventos_foro, r.games_active, k.fecha_calculo, k.total_juegos, "
            "k.precio_promedio FROM r LEFT JOIN k ON r.genero = k.categoria")


def _reference():
    from atalaya.plans.params import RunParams
    p = RunParams()
    steps = _enrichment_sqls(p.activity_as_of, p.window_minutes, p.top_k)
    lo, hi = p.backfill_period
    return p, steps, lo, hi


_P, _STEPS, _BACKFILL_LO, _BACKFILL_HI = _reference()
FILTER_TRAILING_WINDOW_SQL = _STEPS["window"]
ACTIVITY_COUNTS_SQL = _STEPS["counts"]
TOP_K_PER_SOURCE_SQL = _STEPS["top"]
MERGE_SOURCE_COUNTS_SQL = _STEPS["merged"]
ACTIVE_CATALOG_ROWS_SQL = _STEPS["active"]
ENRICH_ACTIVITY_SQL = _STEPS["enriched"]
ACTIVITY_ENRICHMENT_SQL = _STEPS["enriched"]
ACTIVITY_SNAPSHOT_APPEND_SQL = _snapshot_sql(_P.snapshot_instants, _P.window_minutes, _P.top_k)
ACTIVITY_BACKFILL_WINDOWS_SQL = _backfill_sql(_BACKFILL_LO, _BACKFILL_HI, _P.backfill_window_minutes)
DAILY_GAME_ACTIVITY_SQL = _daily_activity_sql()
GENRE_ACTIVITY_WITH_KPIS_SQL = _genre_activity_sql(_P.activity_as_of, _P.window_minutes)

ACTIVITY_SNAPSHOT_HISTORY_SQL = """
WITH r AS (
    SELECT DISTINCT snapshot_ts, appid, nombre_juego, eventos_mysql_ultimos_min AS m, eventos_foro_ultimos_min AS f
    FROM instantaneas_actividad),
s AS (SELECT snapshot_ts, lag(snapshot_ts) OVER (ORDER BY snapshot_ts) AS earlier
      FROM (SELECT DISTINCT snapshot_ts FROM r)),
k AS (SELECT snapshot_ts, appid FROM r UNION SELECT s.snapshot_ts, r.appid FROM s JOIN r ON r.snapshot_ts = s.earlier)
SELECT k.snapshot_ts, k.appid, CASE WHEN c.appid IS NULL THEN p.nombre_juego ELSE c.nombre_juego END AS nombre_juego,
       coalesce(c.m, 0) AS eventos_mysql, coalesce(c.f, 0) AS eventos_foro, coalesce(c.m + c.f, 0) AS total,
       CASE WHEN s.earlier IS NOT NULL THEN coalesce(c.m + c.f, 0) - coalesce(p.m + p.f, 0) END AS change
FROM k JOIN s ON s.snapshot_ts = k.snapshot_ts
LEFT JOIN r c ON c.snapshot_ts = k.snapshot_ts AND c.appid = k.appid
LEFT JOIN r p ON p.snapshot_ts = s.earlier AND p.appid = k.appid
"""
