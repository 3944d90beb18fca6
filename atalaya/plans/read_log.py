"""Reports built on the log of the feeds' reads: how far ingest trails the events, and what each
scheduled enrichment run saw at its own time."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atalaya import session
from atalaya.functions import times
from atalaya.operators import activity as A
from atalaya.operators import feeds as FD
from atalaya.operators import read_log as R
from atalaya.operators import warehouse as W
from atalaya.plans import sqltext as S
from atalaya.plans.common import start, table, warehouse_root
from atalaya.plans.params import RunParams
from atalaya.sinks.datasets import append_daily, write_partitions
from atalaya.streaming import rankings as L

ACTIVITY_FEEDS = {"eventos_juegos": A.GAME_SOURCE, "eventos_foro": A.FORUM_SOURCE}


def ingest_lag_by_feed(spark: SparkSession, folder: str) -> DataFrame:
    p = start(spark)
    needed = {"eventos_juegos": ("id", "fecha_evento"), "eventos_foro": ("_id", "fecha_evento")}
    parts = [R.positioned_events(family, table(spark, folder, family).select(*needed.get(family, "*")))
             .select("event_ts", *R.POSITION) for family in FD.FAMILIES]
    return R.ingest_lag_by_feed(reduce(DataFrame.unionByName, parts), table(spark, folder, "lecturas_ingesta"),
                                p.late_seconds, p.freshness_minutes * 60)


def ingested_activity_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest both activity feeds as they were read, then enrich the recent activity of every scheduled run.

    Events go to one daily dataset per feed; the runs read those, and their snapshots are kept by UTC date.
    An event whose own time does not parse counts at the instant it was ingested.
    """
    p = start(spark)
    root = session.new_work_dir(spark, "replay")
    reads = table(spark, folder, "lecturas_ingesta")
    feeds = []
    for family, source in ACTIVITY_FEEDS.items():
        path = f"{root}/{family}"
        events = R.with_ingest_instant(R.positioned_events(family, table(spark, folder, family)), reads)
        ingested = (events.where("ingested_at is not null").drop(*R.POSITION)
                    .withColumn("event_ts", F.coalesce("event_ts", "ingested_at"))
                    .withColumn("event_date", times.utc_date("event_ts")))
        append_daily(ingested, path, "replay")
        feeds.append(spark.read.schema(ingested.schema).parquet(path)
                     .where(F.col("event_date") >= F.lit((p.replay_start - timedelta(minutes=p.window_minutes)).date()))
                     .select(F.lit(source).alias("source"), "appid", "event_ts", "ingested_at"))
    counts = R.replayed_counts(reduce(DataFrame.unionByName, feeds), p.replay_start, p.replay_end,
                               p.replay_every_minutes, p.window_minutes)
    catalog = W.catalog_one_row_per_game(W.catalog_star_view(
        table(spark, folder, "dim_juego"), table(spark, folder, "fact_juego_metricas"), table(spark, folder, "dim_genero")))
    snapshots = R.replayed_snapshots(counts, catalog, p.window_minutes, p.top_k)
    dated = snapshots.withColumn("snapshot_date", times.utc_date("snapshot_ts")).hint("rebalance", "snapshot_date")
    write_partitions(dated, f"{root}/actividad_enriquecida", ["snapshot_date"])
    return spark.read.schema(dated.schema).parquet(f"{root}/actividad_enriquecida").select(*snapshots.columns)


def live_ranking_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Every change that the live rankings published, up to the last read of the feeds."""
    p = start(spark)
    root = warehouse_root(spark)
    out = f"{root}/_streams/live-rankings" if root else session.new_work_dir(spark, "live-rankings")
    reads = table(spark, folder, "lecturas_ingesta")
    clock = L.clock_after(reads, p.stream_window_minutes)
    if clock is None:
        return spark.createDataFrame([], L.CHANGE_SCHEMA)
    L.take_in(spark, folder, reads, out, clock)
    return L.publish_rankings(spark, out, p.stream_window_minutes, p.top_k)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_P = RunParams()

# ``e``: every event with its position as text that sorts like it; ``i``: the same with the read that took it in.
_INGESTED = f"""
{S.DOCS_CTE}, {S.LINES_CTE}, {S.SENSORS_CTE},
e AS (SELECT 'eventos_juegos' AS familia, '' AS archivo, lpad(CAST(id AS VARCHAR), 20, '0') AS pos, appid,
             {S.local_ts('fecha_evento')} AS t FROM eventos_juegos
      UNION ALL SELECT 'eventos_foro', '', lower(_id), appid, {S.iso_ts('fecha_evento')} FROM docs
      UNION ALL SELECT 'logs_servidor', archivo, lpad(CAST(byte_offset AS VARCHAR), 20, '0'), appid,
                       {S.local_ts('fecha_log')} FROM good
      UNION ALL SELECT 'sensores_servidores', '', lpad(CAST(epoch_us(event_ts) AS VARCHAR), 20, '0'), appid, event_ts FROM sens),
r AS (SELECT familia, CASE WHEN familia = 'logs_servidor' THEN archivo ELSE '' END AS archivo,
             CASE familia WHEN 'eventos_foro' THEN lower(hasta_documento)
                          ELSE lpad(CAST(CASE familia WHEN 'eventos_juegos' THEN hasta_id WHEN 'logs_servidor' THEN hasta_offset
                                                      ELSE epoch_us(hasta_marca) END AS VARCHAR), 20, '0') END AS pos,
             min(leido_en) AS read_ts FROM lecturas_ingesta GROUP BY ALL HAVING pos IS NOT NULL),
i AS (SELECT e.familia, e.appid, e.t, r.read_ts FROM e ASOF LEFT JOIN r
      ON e.familia = r.familia AND e.archivo = r.archivo AND e.pos <= r.pos)"""

INGEST_LAG_BY_FEED_SQL = f"""
WITH {_INGESTED},
l AS (SELECT familia, CAST(t AS DATE) AS day, CAST(floor((epoch_us(read_ts) - epoch_us(t)) / 1000000) AS BIGINT) AS lag
      FROM i WHERE t IS NOT NULL)
SELECT familia, day, count(*) AS events, count(*) - count(lag) AS pending,
       list_sort(list(lag) FILTER (WHERE lag IS NOT NULL))[(count(lag) + 1) // 2] AS median_lag_s,
       list_sort(list(lag) FILTER (WHERE lag IS NOT NULL))[(99 * count(lag) + 99) // 100] AS p99_lag_s,
       max(lag) AS max_lag_s, count(*) FILTER (WHERE lag > 300) AS late_events, count(*) FILTER (WHERE lag > 1800) AS stale_events
FROM l GROUP BY familia, day
"""

INGESTED_ACTIVITY_REPLAY_SQL = f"""
WITH {_INGESTED}, {S.catalog_cte()},
runs AS (SELECT unnest(range({S.ts(_P.replay_start)}, {S.ts(_P.replay_end)}, INTERVAL {_P.replay_every_minutes} MINUTE)) AS run),
seen AS (SELECT familia, appid, coalesce(t, read_ts) + INTERVAL {_P.window_minutes} MINUTE AS until, read_ts FROM i
         WHERE read_ts IS NOT NULL AND appid IS NOT NULL AND familia IN ('eventos_juegos', 'eventos_foro')),
counts AS (SELECT run, familia, appid, count(*) AS n FROM runs JOIN seen ON run >= read_ts AND run <= until GROUP BY ALL),
top AS (SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY run, familia ORDER BY n DESC, appid) <= {_P.top_k}),
merged AS (SELECT run, appid, CAST(coalesce(sum(n) FILTER (WHERE familia = 'eventos_juegos'), 0) AS BIGINT) AS m,
                  CAST(coalesce(sum(n) FILTER (WHERE familia = 'eventos_foro'), 0) AS BIGINT) AS f FROM top GROUP BY ALL)
SELECT run AS snapshot_ts, merged.appid, m AS eventos_mysql_ultimos_min, f AS eventos_foro_ultimos_min,
       {_P.window_minutes} AS ventana_minutos, nombre_juego, genero, price, metacritic_score, pct_pos_total
FROM merged LEFT JOIN one ON one.appid = merged.appid
"""

_STEP = _P.stream_window_minutes * 60_000_000

LIVE_RANKING_CORRECTIONS_SQL = f"""
WITH {_INGESTED},
e5 AS (SELECT CASE familia WHEN 'eventos_juegos' THEN 'mysql' ELSE 'mongodb' END AS source, appid, epoch_us(t) // {_STEP} AS w,
              greatest(epoch_us(t) // {_STEP} + 1, (epoch_us(read_ts) + {_STEP} - 1) // {_STEP}) AS s
       FROM i WHERE t IS NOT NULL AND read_ts IS NOT NULL AND appid IS NOT NULL AND familia IN ('eventos_juegos', 'eventos_foro')),
instants AS (SELECT w, source, s, lag(s) OVER (PARTITION BY w, source ORDER BY s) AS earlier FROM (SELECT DISTINCT w, source, s FROM e5)),
counts AS (SELECT w, source, p.s, appid, count(*) AS n FROM instants p JOIN e5 USING (w, source) WHERE e5.s <= p.s GROUP BY ALL),
top AS (SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY w, source, s ORDER BY n DESC, appid) <= {_P.top_k}),
now AS (SELECT w, source, s, appid, n FROM instants JOIN top USING (w, source, s)),
before AS (SELECT w, source, p.s, appid, n FROM instants p JOIN top t USING (w, source) WHERE t.s = p.earlier)
SELECT make_timestamp(w * {_STEP}) AS window_start, source, appid, make_timestamp(s * {_STEP}) AS published_at, coalesce(now.n, 0) AS events
FROM now FULL JOIN before USING (w, source, s, appid) WHERE now.n IS DISTINCT FROM before.n
"""
