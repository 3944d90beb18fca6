"""Reports about games for people who run or sell them: outages and their effect, prices, related games and
what players talk about."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from atalaya.operators import forum, outages, prices
from atalaya.plans import sqltext as S
from atalaya.plans.common import start, table
from atalaya.plans.dashboards import SERVER_OUTAGE_EPISODES_SQL


def outage_impact(spark: SparkSession, folder: str) -> DataFrame:
    start(spark)
    return outages.outage_impact(table(spark, folder, "sensores_servidores"), table(spark, folder, "eventos_juegos"),
                                 table(spark, folder, "eventos_foro"))


def price_change_effect(spark: SparkSession, folder: str) -> DataFrame:
    start(spark)
    return prices.price_change_effect(table(spark, folder, "instantaneas_actividad"))


def related_games(spark: SparkSession, folder: str) -> DataFrame:
    start(spark)
    return forum.related_games(table(spark, folder, "eventos_foro"))


def forum_standout_words(spark: SparkSession, folder: str) -> DataFrame:
    start(spark)
    return forum.forum_standout_words(table(spark, folder, "eventos_foro"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

OUTAGE_IMPACT_SQL = f"""
WITH {S.window_events_cte(None)}, {S.SENSORS_CTE},
outage AS (SELECT * FROM ({SERVER_OUTAGE_EPISODES_SQL}) WHERE recovered_ts IS NOT NULL),
game AS (SELECT DISTINCT o.servidor_id, o.start_ts, o.recovered_ts, o.minutes, s.appid FROM outage o
         JOIN sens s ON s.servidor_id = o.servidor_id AND s.event_ts BETWEEN o.start_ts AND o.last_ts),
happened AS (SELECT appid, event_ts, source = 'mysql' AS event FROM wev
             WHERE source = 'mysql' OR event_key IN (SELECT _id FROM docs WHERE tipo_interaccion = 'reporte'))
SELECT g.servidor_id, g.start_ts, g.appid, g.minutes,
       count(*) FILTER (WHERE event AND event_ts < g.start_ts) AS events_before,
       count(*) FILTER (WHERE event AND event_ts >= g.start_ts) AS events_during,
       count(*) FILTER (WHERE NOT event AND event_ts < g.start_ts) AS reports_before,
       count(*) FILTER (WHERE NOT event AND event_ts >= g.start_ts) AS reports_during
FROM game g LEFT JOIN happened h
  ON h.appid = g.appid AND event_ts >= g.start_ts - (g.recovered_ts - g.start_ts) AND event_ts < g.recovered_ts
GROUP BY ALL"""

PRICE_CHANGE_EFFECT_SQL = """
WITH one AS (SELECT * FROM instantaneas_actividad QUALIFY row_number() OVER (PARTITION BY snapshot_ts, appid) = 1),
run AS (SELECT DISTINCT snapshot_ts FROM instantaneas_actividad),
filled AS (SELECT appid, snapshot_ts, eventos_mysql_ultimos_min + eventos_foro_ultimos_min AS n,
                  last_value(price IGNORE NULLS) OVER (PARTITION BY appid ORDER BY snapshot_ts) AS price FROM one),
marked AS (SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY appid ORDER BY snapshot_ts) AS changed
           FROM filled WHERE price IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (WHERE changed) OVER (PARTITION BY appid ORDER BY snapshot_ts) AS series FROM marked),
series AS (SELECT appid, series, min(snapshot_ts) AS valid_from, any_value(price) AS price, CAST(sum(n) AS BIGINT) AS events
           FROM numbered GROUP BY appid, series),
span AS (SELECT appid, valid_from, lead(valid_from) OVER w AS valid_to, price, lag(price) OVER w AS previous_price, events
         FROM series WINDOW w AS (PARTITION BY appid ORDER BY series))
SELECT appid, valid_from, valid_to, any_value(price) AS price, any_value(previous_price) AS previous_price, count(*) AS runs,
       any_value(events) AS events, any_value(events) / count(*) AS events_per_run
FROM span JOIN run ON snapshot_ts >= valid_from AND (valid_to IS NULL OR snapshot_ts < valid_to)
GROUP BY appid, valid_from, valid_to"""

RELATED_GAMES_SQL = """
WITH member AS (SELECT DISTINCT usuario_id, appid FROM eventos_foro WHERE appid IS NOT NULL),
size AS (SELECT appid, count(*) AS n FROM member GROUP BY appid),
pair AS (SELECT a.appid, b.appid AS related_appid, count(*) AS shared_users FROM member a
         JOIN member b ON a.usuario_id = b.usuario_id AND a.appid <> b.appid GROUP BY ALL HAVING count(*) >= 2),
rated AS (SELECT p.*, x.n + y.n - shared_users AS whole FROM pair p JOIN size x ON x.appid = p.appid
          JOIN size y ON y.appid = p.related_appid)
SELECT appid, CAST(row_number() OVER (PARTITION BY appid ORDER BY shared_users / whole DESC, related_appid) AS INTEGER) AS rank,
       related_appid, shared_users, shared_users / whole AS similarity
FROM rated QUALIFY rank <= 10"""

FORUM_STANDOUT_WORDS_SQL = f"""
WITH {S.DOCS_CTE},
comment AS (SELECT _id, appid, comentario FROM docs WHERE appid IS NOT NULL AND comentario IS NOT NULL),
word AS (SELECT DISTINCT _id, appid, unnest(regexp_extract_all(lower(comentario), '[\\pL\\pM]+')) AS word FROM comment),
size AS (SELECT appid, count(*) AS n FROM comment GROUP BY appid),
everywhere AS (SELECT word, count(*) AS n FROM word GROUP BY word),
rated AS (SELECT w.appid, w.word, count(*) AS comments, any_value(s.n) AS of_game, any_value(e.n) AS anywhere,
                 (SELECT count(*) FROM comment) AS of_all
          FROM word w JOIN size s ON s.appid = w.appid JOIN everywhere e ON e.word = w.word GROUP BY w.appid, w.word)
SELECT appid, CAST(row_number() OVER (PARTITION BY appid ORDER BY comments / anywhere DESC, comments DESC, word) AS INTEGER) AS rank,
       word, comments, (comments * of_all) / (of_game * anywhere) AS lift
FROM rated WHERE comments >= 3 AND comments * of_all > of_game * anywhere QUALIFY rank <= 10"""
