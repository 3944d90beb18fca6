"""Each window's busiest games, published when the window closes and corrected when late events change them.

A run takes in what the feeds have delivered, with the instant at which each event was read, and then lets
the clock of the ranking stream move on.  The stream keeps each window's counts per feed as keyed
state, with a timer for every instant at which its ranking may change.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from datetime import datetime, timedelta
from heapq import nsmallest

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from atalaya.functions import times
from atalaya.operators import feeds, read_log
from atalaya.sinks.datasets import append_unseen
from atalaya.sources import tables
from atalaya.streaming.runner import batch_upserts, run_available

SOURCES = {"eventos_juegos": (feeds.GAME_TYPE, "id"), "eventos_foro": (feeds.FORUM_TYPE, "_id")}
EVENT_SCHEMA = ("source string, event_key string, appid bigint, event_ts timestamp, ingested_at timestamp, clock timestamp, "
                "event_date date, batch_id string")
CHANGE_SCHEMA = "window_start timestamp, source string, appid bigint, published_at timestamp, events bigint"


class WindowRanking(StatefulProcessor):
    """The counts of one window and feed, what was last published of them, and the events that are still due."""

    def __init__(self, k: int):
        self.k = k

    def init(self, handle) -> None:
        self.handle = handle
        self.state = handle.getValueState("window", "held binary")

    def _held(self) -> tuple[Counter, dict[int, int], dict[int, Counter]]:
        return pickle.loads(self.state.get()[0]) if self.state.exists() else (Counter(), {}, {})

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        counts, published, waiting = self._held()
        for frame in rows:
            for due, game in zip(frame["due"].tolist(), frame["appid"].tolist()):
                if due not in waiting:
                    waiting[due] = Counter()
                    # A timer fires once the clock is past it.
                    self.handle.registerTimer(due - 1)
                waiting[due][game] += 1
        self.state.update((pickle.dumps((counts, published, waiting)),))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        counts, published, waiting = self._held()
        due = expiredTimerInfo.getExpiryTimeInMs() + 1
        for instant in sorted(i for i in waiting if i <= due):
            counts += waiting.pop(instant)
            top = dict(nsmallest(self.k, counts.items(), key=lambda item: (-item[1], item[0])))
            changes = {game: n for game, n in top.items() if published.get(game) != n}
            changes |= {game: 0 for game in published if game not in top}
            published = top
            if changes:
                yield pd.DataFrame({"window_ms": key[0], "source": key[1], "appid": list(changes), "published_ms": instant,
                                    "events": list(changes.values())})
        self.state.update((pickle.dumps((counts, published, waiting)),))

    def close(self) -> None:
        pass


def take_in(spark: SparkSession, folder: str, reads: DataFrame, out: str, clock: datetime) -> None:
    """Store what is new in both feeds with the instant of the read that took it in; events no read reached are left out.

    Documents delivered again are dropped.  Every run also stores one row without a game, which moves the clock.
    """
    now = times.instant_literal(clock)

    def keep(family: str):
        source, key = SOURCES[family]

        def write(batch: DataFrame, number: int) -> None:
            events = read_log.with_ingest_instant(read_log.positioned_events(family, batch), reads)
            rows = events.where("ingested_at is not null and event_ts is not null and appid is not null").select(
                F.lit(source).alias("source"), F.col(key).cast("string").alias("event_key"), "appid", "event_ts", "ingested_at",
                now.alias("clock"), times.utc_date("event_ts").alias("event_date"))
            append_unseen(rows, f"{out}/events", f"{family}-{number:012d}", ["source", "event_key"], EVENT_SCHEMA)
        return write

    for family in SOURCES:
        run_available(tables.stream_table(spark, folder, family).writeStream.foreachBatch(keep(family)), f"{out}/_taken/{family}")
    tick = spark.range(1).select(F.lit("clock").alias("source"), now.cast("string").alias("event_key"), F.lit(0).cast("bigint").alias("appid"),
                                 now.alias("event_ts"), now.alias("ingested_at"), now.alias("clock"), times.utc_date(now).alias("event_date"))
    append_unseen(tick, f"{out}/events", f"clock-{clock:%Y%m%dT%H%M%S}", ["source", "event_key"], EVENT_SCHEMA)


def publish_rankings(spark: SparkSession, out: str, window_minutes: int, k: int) -> DataFrame:
    """Run the ranking stream up to the clock of the last run; returns every change published so far.

    All events of a run share its clock, so they are read as one micro-batch, and no later run's event is late.
    """
    step = window_minutes * 60_000
    start = F.floor(F.unix_millis("event_ts") / step) * step
    due = F.greatest(start + step, F.ceil(F.unix_micros("ingested_at") / (1000 * step)) * step)
    events = (spark.readStream.schema(EVENT_SCHEMA).parquet(f"{out}/events").withWatermark("clock", "0 seconds")
              .select(start.alias("window_ms"), "source", "appid", due.alias("due"), "clock"))
    changes = events.groupBy("window_ms", "source").transformWithStateInPandas(
        WindowRanking(k), "window_ms bigint, source string, appid bigint, published_ms bigint, events bigint", "Update", "EventTime")
    dated = changes.where("source != 'clock'").select(
        F.timestamp_millis("window_ms").alias("window_start"), "source", "appid",
        F.timestamp_millis("published_ms").alias("published_at"), "events")
    run_available(dated.writeStream.outputMode("update").foreachBatch(batch_upserts(f"{out}/changes")), f"{out}/_published")
    return spark.read.schema(f"{CHANGE_SCHEMA}, batch_id bigint").parquet(f"{out}/changes").drop("batch_id")


def clock_after(reads: DataFrame, window_minutes: int) -> datetime | None:
    """The first publication instant by which every logged read has ended."""
    newest = reads.agg(F.unix_micros(F.max("leido_en"))).first()[0]
    step = timedelta(minutes=window_minutes) // timedelta(microseconds=1)
    return None if newest is None else times.utc_instant(-(-newest // step) * step)
