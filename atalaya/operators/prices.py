"""Price history of each game, from its activity snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atalaya.functions import times


def _numbered_runs(snapshots: DataFrame) -> DataFrame:
    """(snapshot_ts, run): every distinct run counted from 1; only the days' totals are ordered as a whole."""
    runs = snapshots.select("snapshot_ts").distinct().withColumn("day", times.utc_date("snapshot_ts"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = runs.groupBy("day").agg(F.count(F.lit(1)).alias("n")).select("day", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    in_day = F.row_number().over(Window.partitionBy("day").orderBy("snapshot_ts"))
    return runs.join(days, "day").select("snapshot_ts", (F.col("earlier") + in_day).alias("run"))


def price_change_effect(snapshots: DataFrame) -> DataFrame:
    """One row per unbroken series of a game's snapshots at one price, with the game's activity during it.

    A null price continues the price before it.  ``runs`` counts all runs while the price held, also those in
    which the game was not active.
    """
    runs = _numbered_runs(snapshots)
    last_run = runs.agg(F.max("run").alias("last_run"))
    events = F.col("eventos_mysql_ultimos_min") + F.col("eventos_foro_ultimos_min")
    rows = snapshots.dropDuplicates(["snapshot_ts", "appid"]).select("appid", "snapshot_ts", "price", events.alias("events"))
    by_time = Window.partitionBy("appid").orderBy("snapshot_ts")
    priced = (rows.join(runs, "snapshot_ts").withColumn("price", F.last("price", ignorenulls=True).over(by_time))
              .where("price is not null"))
    changed = (~F.col("price").eqNullSafe(F.lag("price").over(by_time))).cast("int")
    series = (priced.withColumn("changed", changed).withColumn("series", F.sum("changed").over(by_time))
              .groupBy("appid", "series").agg(F.min("snapshot_ts").alias("valid_from"), F.min("run").alias("run"),
                                              F.max("price").alias("price"), F.sum("events").alias("events")))
    in_order = Window.partitionBy("appid").orderBy("series")
    held = F.coalesce(F.lead("run").over(in_order), F.col("last_run") + 1) - F.col("run")
    return (series.join(F.broadcast(last_run))
            .select("appid", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"), "price",
                    F.lag("price").over(in_order).alias("previous_price"), held.alias("runs"), "events")
            .withColumn("events_per_run", F.col("events") / F.col("runs")))
