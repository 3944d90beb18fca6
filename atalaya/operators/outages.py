"""Periods in which a game server was not online.

A series of bad readings ends at the server's next good one.  Series are first closed within each
server and day, so a server that sends most readings is spread over its days; only the pieces at the
edges of a day, three at most, are then joined up per server.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atalaya.functions import text as T
from atalaya.functions import times
from atalaya.operators import activity, feeds
from atalaya.operators.metrics import HEALTHY_STATUS


def _series(moments: DataFrame, *keys: str) -> DataFrame:
    """One row per series of bad moments and the good one that ends it.

    ``block`` is the number of good moments before the series.  A good moment that follows another
    stands alone, with a null ``start_ts``; a series that has not ended has a null ``recovered_ts``.
    """
    before = Window.partitionBy(*keys).orderBy("start_ts").rowsBetween(Window.unboundedPreceding, -1)
    bad = ~F.col("healthy")

    def of_bad(column: str) -> Column:
        return F.when(bad, F.col(column))

    return (moments.withColumn("block", F.count_if("healthy").over(before))
            .groupBy(*keys, "block")
            .agg(F.min(of_bad("start_ts")).alias("start_ts"), F.max(of_bad("last_ts")).alias("last_ts"),
                 F.max(F.when(F.col("healthy"), F.col("start_ts"))).alias("recovered_ts"),
                 F.sum(of_bad("readings")).alias("readings")))


def server_outage_episodes(sensors: DataFrame) -> DataFrame:
    """Every unbroken series of moments in which a server was not online, with its recovery.

    Readings of a server at the same time form one moment, which is good only if all of them are.
    """
    online = F.coalesce(T.norm_status("estado_servidor") == HEALTHY_STATUS, F.lit(False))
    moments = (feeds.sensor_event_rows(sensors).groupBy("servidor_id", F.col("event_ts").alias("start_ts"))
               .agg(F.min(online).alias("healthy"), F.count(F.lit(1)).alias("readings"))
               .withColumn("last_ts", F.col("start_ts")).withColumn("day", times.utc_date("start_ts")))
    daily = _series(moments, "servidor_id", "day")
    at_edge = (F.col("block") == 0) | F.col("recovered_ts").isNull()
    bad = F.struct("start_ts", "last_ts", F.lit(False).alias("healthy"), "readings")
    good = F.struct(F.col("recovered_ts").alias("start_ts"), F.col("recovered_ts").alias("last_ts"),
                    F.lit(True).alias("healthy"), F.lit(0).cast("bigint").alias("readings"))
    edges = daily.where(at_edge).select("servidor_id", F.inline(F.array(bad, good))).where("start_ts is not null")
    columns = ("servidor_id", "start_ts", "last_ts", "recovered_ts", "readings")
    return (daily.where(~at_edge).select(*columns).unionByName(_series(edges, "servidor_id").select(*columns))
            .where("start_ts is not null")
            .withColumn("minutes", times.minutes_between("recovered_ts", "start_ts")))


def _games_of(episodes: DataFrame, sensors: DataFrame) -> DataFrame:
    """The episodes once for each game that their readings name; both sides meet by server and hour."""
    def hour(ts: str) -> Column:
        return F.date_trunc("hour", F.col(ts))

    spread = episodes.withColumn("hour", F.explode(F.sequence(hour("start_ts"), hour("last_ts"), F.expr("interval 1 hour"))))
    readings = feeds.sensor_event_rows(sensors).select("servidor_id", "appid", "event_ts", hour("event_ts").alias("hour"))
    return (spread.join(readings, ["servidor_id", "hour"]).where("event_ts between start_ts and last_ts")
            .select("servidor_id", "start_ts", "recovered_ts", "minutes", "appid").distinct())


def outage_impact(sensors: DataFrame, events: DataFrame, forum: DataFrame) -> DataFrame:
    """Game events and forum reports during each ended outage, and in the equally long time before it.

    The events in a span are those before its end less those before its start.  Running counts are kept within
    each hour of a game and added to the hours before it, so neither a busy game nor one with many outages is
    compared row by row.
    """
    ended = server_outage_episodes(sensors).where("recovered_ts is not null")
    start, end = F.unix_micros("start_ts"), F.unix_micros("recovered_ts")

    def point(at: Column, before: int, during: int) -> Column:
        return F.struct(at.alias("at"), F.lit(before).alias("before"), F.lit(during).alias("during"))

    key = ["servidor_id", "start_ts", "appid", "minutes"]
    points = _games_of(ended, sensors).select(
        F.struct(*key).alias("outage"), "appid", F.inline(F.array(point(2 * start - end, -1, 0), point(start, 1, -1), point(end, 0, 1))))
    reports = forum.where("tipo_interaccion = 'reporte'")
    happened = (activity.game_events_between(events).unionByName(activity.forum_events_between(reports)).where("appid is not null")
                .select("appid", F.unix_micros("event_ts").alias("at"), (F.col("source") == activity.GAME_SOURCE).cast("int").alias("event"),
                        (F.col("source") == activity.FORUM_SOURCE).cast("int").alias("report")))
    marks = points.unionByName(happened, allowMissingColumns=True).withColumn("hour", F.floor(F.col("at") / 3_600_000_000))
    in_hour = Window.partitionBy("appid", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    hours_before = Window.partitionBy("appid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hourly = (marks.groupBy("appid", "hour").agg(F.sum("event").alias("event"), F.sum("report").alias("report"))
              .select(F.col("appid").alias("game"), F.col("hour").alias("in_hour"),
                      *(F.coalesce(F.sum(c).over(hours_before), F.lit(0)).alias(f"{c}s_earlier") for c in ("event", "report"))))
    counted = (marks.withColumns({f"{c}s": F.coalesce(F.sum(c).over(in_hour), F.lit(0)) for c in ("event", "report")})
               .where("outage is not null").join(hourly, F.col("appid").eqNullSafe(F.col("game")) & (F.col("hour") == F.col("in_hour"))))
    sums = [F.sum(F.col(span) * (F.col(c) + F.col(f"{c}_earlier"))).alias(f"{c}_{span}")
            for c in ("events", "reports") for span in ("before", "during")]
    return counted.groupBy("outage").agg(*sums).select("outage.*", *(f"{c}_{span}" for c in ("events", "reports") for span in ("before", "during")))
