"""Per-game activity in event-time windows, computed continuously from the game and forum streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atalaya import paths
from atalaya.functions import times
from atalaya.operators import feeds
from atalaya.sinks.datasets import write_partitions
from atalaya.sources import tables
from atalaya.streaming.runner import batch_upserts, current_rows, run_available

COUNT_SCHEMA = "window_start timestamp, window_end timestamp, source string, appid bigint, events bigint"


def activity_event_stream(spark: SparkSession, folder: str, lateness_minutes: int | None = None) -> DataFrame:
    """Game and forum events as one stream: parsed times only, forum copies once, non-null games.

    Without a lateness bound, de-duplication state keeps every seen ``_id`` and every event
    counts however late it arrives.  With one, both streams carry an event-time watermark
    that lags the newest time by the bound: copies are dropped within it, state older than
    it is purged, and events later than it are not counted.
    """
    game = (tables.stream_table(spark, folder, "eventos_juegos")
            .select(F.lit(feeds.GAME_TYPE).alias("source"), "appid",
                    times.parse_local_time("fecha_evento").alias("event_ts"))
            .where(F.col("event_ts").isNotNull() & F.col("appid").isNotNull()))
    forum = (tables.stream_table(spark, folder, "eventos_foro")
             .select("_id", "appid", times.parse_iso_instant("fecha_evento").alias("event_ts"))
             .where(F.col("event_ts").isNotNull() & F.col("appid").isNotNull()))
    if lateness_minutes is None:
        forum = forum.dropDuplicates(["_id"])
    else:
        delay = f"{lateness_minutes} minutes"
        game = game.withWatermark("event_ts", delay)
        forum = forum.withWatermark("event_ts", delay).dropDuplicatesWithinWatermark(["_id"])
    return game.unionByName(forum.select(F.lit(feeds.FORUM_TYPE).alias("source"), "appid", "event_ts"))


def windowed_counts(events: DataFrame, length_minutes: int, slide_minutes: int | None = None) -> DataFrame:
    """Events per window, source and game; windows start at multiples of the slide from the epoch."""
    length = f"{length_minutes} minutes"
    win = F.window("event_ts", length, f"{slide_minutes} minutes") if slide_minutes else F.window("event_ts", length)
    return (events.groupBy(win.alias("w"), "source", "appid").agg(F.count(F.lit(1)).alias("events"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "source", "appid", "events"))


def run_window_counts(spark: SparkSession, folder: str, out: str, length_minutes: int,
                      slide_minutes: int | None = None, lateness_minutes: int | None = None) -> DataFrame:
    """Run the windowed count stream over everything available and return current counts.

    Without a lateness bound the query runs in update mode and a window's count is final
    when the stream ends.  With one it runs in append mode and each window is written once,
    when the watermark passes its end; windows still open are not in the result yet.
    """
    events = activity_event_stream(spark, folder, lateness_minutes)
    counts = windowed_counts(events, length_minutes, slide_minutes)
    mode = "update" if lateness_minutes is None else "append"
    writer = counts.writeStream.outputMode(mode).foreachBatch(batch_upserts(f"{out}/counts"))
    run_available(writer, f"{out}/_checkpoint")
    return current_rows(spark, f"{out}/counts", ["window_start", "window_end", "source", "appid"], ["events"],
                        COUNT_SCHEMA)


def changed_windows(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Store a micro-batch's new counts, and return all current counts of the windows that it changed.

    Counts are kept by UTC date, and only the dates that changed are read.
    """
    spark = batch.sparkSession
    dated = batch.withColumns({"window_date": times.utc_date("window_start"), "batch_id": F.lit(batch_id).cast("bigint")})
    write_partitions(dated, path, ["window_date", "batch_id"])
    stored = spark.read.schema(f"{COUNT_SCHEMA}, window_date date, batch_id bigint").parquet(path)
    changed = stored.where(F.col("batch_id") == batch_id)
    dates = [row[0] for row in changed.select("window_date").distinct().collect()]
    return (stored.where(F.col("window_date").isin(dates) & (F.col("batch_id") <= batch_id))
            .join(changed.select("window_start").distinct(), "window_start", "left_semi")
            .groupBy("window_start", "window_end", "source", "appid").agg(F.max_by("events", "batch_id").alias("events")))


def newest_windows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows that each window's last micro-batch wrote."""
    stored = spark.read.schema(f"{schema}, batch_id bigint").parquet(path)
    newest = stored.groupBy("window_start").agg(F.max("batch_id").alias("batch_id"))
    return stored.join(newest, ["window_start", "batch_id"]).drop("batch_id")


def run_window_rankings(spark: SparkSession, folder: str, out: str, length_minutes: int, k: int | None) -> DataFrame:
    """Rank every window's games while the stream runs; returns the rankings as they now stand.

    Each micro-batch saves the rankings of the windows that it changed, however late their events came.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        ranked = rank_windows(changed_windows(batch, batch_id, f"{out}/counts"), k)
        write_partitions(ranked.withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{out}/rankings", ["batch_id"])

    counts = windowed_counts(activity_event_stream(spark, folder), length_minutes)
    run_available(counts.writeStream.outputMode("update").foreachBatch(write), f"{out}/_checkpoint")
    if not paths.exists(spark, f"{out}/rankings"):
        return spark.createDataFrame([], f"{COUNT_SCHEMA}, rank int")
    return newest_windows(spark, f"{out}/rankings", f"{COUNT_SCHEMA}, rank int").select(
        "window_start", "window_end", "source", "appid", "events", "rank")


def rank_windows(counts: DataFrame, k: int | None) -> DataFrame:
    """Each window's k busiest games per feed, by events descending then appid ascending."""
    w = Window.partitionBy("window_start", "source").orderBy(F.desc("events"), F.asc("appid"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k) if k is not None else ranked
