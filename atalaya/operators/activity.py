"""Recent-activity operators: trailing-window events, per-feed counts and top-k, merge,
catalog enrichment, exact window backfill, daily activity and the genre roll-up.

The plan aggregates before it joins: events shrink to one row per (feed, game), the top-k
cut bounds them to at most 2k games, and only then is the catalog restricted and joined.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atalaya.functions import times
from atalaya.operators import feeds

GAME_SOURCE, FORUM_SOURCE = feeds.GAME_TYPE, feeds.FORUM_TYPE


def game_events_between(events: DataFrame, lower: datetime | None = None,
                        upper: datetime | None = None) -> DataFrame:
    """Game events with a parsed time in [lower, upper): ``source, event_key, appid, event_ts``.

    Strict local-time text sorts like its instants, so the bound is also applied to the raw
    text, which Parquet can use to skip row groups; the exact bound follows the parse.
    """
    if lower is not None:
        events = events.where(F.col("fecha_evento") >= F.lit(times.local_text_lower_bound(lower)))
    if upper is not None:
        events = events.where(F.col("fecha_evento") <= F.lit(times.local_text_upper_bound(upper)))
    out = events.select(F.lit(GAME_SOURCE).alias("source"), F.col("id").cast("string").alias("event_key"),
                        "appid", times.parse_local_time("fecha_evento").alias("event_ts"))
    return _bounded(out, lower, upper)


def forum_events_between(forum: DataFrame, lower: datetime | None = None,
                         upper: datetime | None = None) -> DataFrame:
    """Forum documents, one per ``_id``, with a parsed time in [lower, upper)."""
    # ISO text starts with a local date, which is within a day of the instant's UTC date.
    day = timedelta(days=1)
    if lower is not None:
        forum = forum.where(F.col("fecha_evento") >= F.lit((times.to_utc_datetime(lower) - day).strftime("%Y-%m-%d")))
    if upper is not None:
        forum = forum.where(F.col("fecha_evento") < F.lit((times.to_utc_datetime(upper) + 2 * day).strftime("%Y-%m-%d")))
    docs = feeds.distinct_documents(forum.select("_id", "appid", "fecha_evento"))
    out = docs.select(F.lit(FORUM_SOURCE).alias("source"), F.col("_id").alias("event_key"), "appid",
                      times.parse_iso_instant("fecha_evento").alias("event_ts"))
    return _bounded(out, lower, upper)


def _bounded(df: DataFrame, lower: datetime | None, upper: datetime | None) -> DataFrame:
    df = df.where(F.col("event_ts").isNotNull())
    if lower is not None:
        df = df.where(F.col("event_ts") >= times.instant_literal(lower))
    if upper is not None:
        df = df.where(F.col("event_ts") < times.instant_literal(upper))
    return df


def filter_trailing_window(events: DataFrame, forum: DataFrame, as_of: datetime,
                           window_minutes: int = 5) -> DataFrame:
    """Game and forum events at or after ``as_of - W``, with no upper bound."""
    lower = times.to_utc_datetime(as_of) - timedelta(minutes=window_minutes)
    return game_events_between(events, lower).unionByName(forum_events_between(forum, lower))


def activity_counts(window_events: DataFrame) -> DataFrame:
    """Events per (source, appid); events without a game are ignored."""
    return (window_events.where(F.col("appid").isNotNull())
            .groupBy("source", "appid").agg(F.count(F.lit(1)).alias("events")))


def activity_slices(events: DataFrame, minutes: int) -> DataFrame:
    """Events per game in slices of event time, from ingested events; slices of several batches add up."""
    step = minutes * 60_000_000
    start = F.unix_micros("event_ts") - F.pmod(F.unix_micros("event_ts"), F.lit(step))
    return (events.where("appid is not null and not ts_parse_failed")
            .groupBy("event_date", F.timestamp_micros(start).alias("slice_start"), "appid").agg(F.count(F.lit(1)).alias("events")))


def trailing_counts(slices: DataFrame, events: DataFrame, source: str, as_of: datetime, window_minutes: int,
                    slice_minutes: int) -> DataFrame:
    """``activity_counts`` of ingested events from ``as_of - W`` on: whole slices, and the events before the first one.

    Both tables are partitioned by ``event_date``, and only the window's own days are read.
    """
    lower = times.to_utc_datetime(as_of) - timedelta(minutes=window_minutes)
    step = timedelta(minutes=slice_minutes)
    first = lower + (times.to_utc_datetime("1970-01-01T00:00:00Z") - lower) % step
    edge = events.where((F.col("event_date") >= F.lit(lower.date())) & (F.col("event_date") <= F.lit(first.date()))
                        & (F.col("event_ts") >= times.instant_literal(lower)) & (F.col("event_ts") < times.instant_literal(first))
                        & F.col("appid").isNotNull() & ~F.col("ts_parse_failed"))
    whole = slices.where((F.col("event_date") >= F.lit(first.date())) & (F.col("slice_start") >= times.instant_literal(first)))
    return (whole.select("appid", "events").unionByName(edge.select("appid", F.lit(1).cast("bigint").alias("events")))
            .groupBy(F.lit(source).alias("source"), "appid").agg(F.sum("events").alias("events")))


def top_k_per_source(counts: DataFrame, k: int | None = 100, *within: str) -> DataFrame:
    """The k busiest games of each source (and each value of ``within``), by events descending then appid ascending.

    The rank filter is planned as a per-partition group limit before the exchange, so
    each source's ranking never sorts more than k rows per input partition.
    """
    w = Window.partitionBy(*within, "source").orderBy(F.desc("events"), F.asc("appid"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k) if k is not None else ranked


def merge_source_counts(top: DataFrame, *within: str) -> DataFrame:
    """One row per game kept by either source; a source where it was not kept shows 0."""
    return top.groupBy(*within, "appid").agg(
        F.sum(F.when(F.col("source") == GAME_SOURCE, F.col("events")).otherwise(0)).cast("bigint")
        .alias("eventos_mysql_ultimos_min"),
        F.sum(F.when(F.col("source") == FORUM_SOURCE, F.col("events")).otherwise(0)).cast("bigint")
        .alias("eventos_foro_ultimos_min"))


def active_catalog_rows(dim_juego: DataFrame, fact: DataFrame, dim_genero: DataFrame, merged: DataFrame) -> DataFrame:
    """Catalog attribute rows of active games only, repeats kept.

    The active ids restrict the game dimension before it meets the fact table, so the
    fact rows are joined against at most the active games' keys.
    """
    from atalaya.operators.warehouse import catalog_star_view
    games = dim_juego.join(merged.select("appid"), "appid", "left_semi")
    return catalog_star_view(games, fact, dim_genero)


def enrich_activity(merged: DataFrame, catalog_one: DataFrame, as_of: datetime,
                    window_minutes: int) -> DataFrame:
    """Counts of each active game with its catalog attributes (null when unknown),
    the window length and the run instant."""
    return (merged.join(catalog_one, "appid", "left")
            .select("appid", "eventos_mysql_ultimos_min", "eventos_foro_ultimos_min",
                    F.lit(window_minutes).cast("int").alias("ventana_minutos"),
                    times.instant_literal(as_of).alias("snapshot_ts"),
                    "nombre_juego", "genero", "price", "metacritic_score", "pct_pos_total"))


def enrichment_rows(events: DataFrame, forum: DataFrame, dim_juego: DataFrame, fact: DataFrame,
                    dim_genero: DataFrame, as_of: datetime, window_minutes: int = 5,
                    k: int | None = 100) -> DataFrame:
    """The whole enrichment plan: window, counts, top-k, merge, restricted catalog, lookup."""
    counts = activity_counts(filter_trailing_window(events, forum, as_of, window_minutes))
    return enrich_counts(counts, dim_juego, fact, dim_genero, as_of, window_minutes, k)


def enrich_counts(counts: DataFrame, dim_juego: DataFrame, fact: DataFrame, dim_genero: DataFrame,
                  as_of: datetime, window_minutes: int = 5, k: int | None = 100) -> DataFrame:
    """Top-k, merge, restricted catalog and lookup over per-feed counts."""
    from atalaya.operators.warehouse import catalog_one_row_per_game
    merged = merge_source_counts(top_k_per_source(counts, k))
    catalog = catalog_one_row_per_game(active_catalog_rows(dim_juego, fact, dim_genero, merged))
    return enrich_activity(merged, catalog, as_of, window_minutes)


def backfill_windows(events: DataFrame, forum: DataFrame, start: datetime, end: datetime,
                     window_minutes: int = 5) -> DataFrame:
    """Exact per-game counts for every window [t, t + W) with t = start + n*W below end."""
    start, end = times.to_utc_datetime(start), times.to_utc_datetime(end)
    evts = (game_events_between(events, start, end)
            .unionByName(forum_events_between(forum, start, end))
            .where(F.col("appid").isNotNull()))
    step = window_minutes * 60_000_000
    origin = int(start.timestamp() * 1_000_000)
    offset = F.unix_micros("event_ts") - F.lit(origin)
    slot = F.timestamp_micros(F.lit(origin) + (offset - F.pmod(offset, F.lit(step))))
    counts = (evts.withColumn("window_start", slot)
              .groupBy("window_start", "source", "appid").agg(F.count(F.lit(1)).alias("events")))
    return counts.select("window_start",
                         (F.col("window_start") + F.make_dt_interval(mins=F.lit(window_minutes))).alias("window_end"),
                         "source", "appid", "events")


def daily_game_activity(events: DataFrame, forum: DataFrame, catalog_one: DataFrame) -> DataFrame:
    """Per UTC day and game: game events, units, forum events, and the catalog name."""
    game = (events.select("appid", "cantidad", times.parse_local_time("fecha_evento").alias("event_ts"))
            .where(F.col("event_ts").isNotNull() & F.col("appid").isNotNull())
            .select(times.utc_date("event_ts").alias("day"), "appid",
                    F.lit(1).alias("g"), F.col("cantidad").cast("bigint").alias("u"), F.lit(0).alias("f")))
    docs = (forum_events_between(forum).where(F.col("appid").isNotNull())
            .select(times.utc_date("event_ts").alias("day"), "appid",
                    F.lit(0).alias("g"), F.lit(None).cast("bigint").alias("u"), F.lit(1).alias("f")))
    daily = (game.unionByName(docs).groupBy("day", "appid")
             .agg(F.sum("g").cast("bigint").alias("game_events"),
                  F.coalesce(F.sum("u"), F.lit(0)).cast("bigint").alias("units"),
                  F.sum("f").cast("bigint").alias("forum_events")))
    names = catalog_one.select("appid", "nombre_juego")
    return daily.join(names, "appid", "left").select("day", "appid", "game_events", "units",
                                                      "forum_events", "nombre_juego")


def genre_activity_with_kpis(counts: DataFrame, star: DataFrame, summary: DataFrame,
                             as_of: datetime) -> DataFrame:
    """Recent activity rolled up to every genre its games have, beside the latest genre KPIs."""
    genres = star.select("appid", "genero").where(F.col("genero").isNotNull()).distinct()
    per_game = counts.groupBy("appid").agg(
        F.sum(F.when(F.col("source") == GAME_SOURCE, F.col("events")).otherwise(0)).alias("m"),
        F.sum(F.when(F.col("source") == FORUM_SOURCE, F.col("events")).otherwise(0)).alias("f"))
    rolled = (per_game.join(genres, "appid").groupBy("genero")
              .agg(F.sum("m").cast("bigint").alias("eventos_mysql"),
                   F.sum("f").cast("bigint").alias("eventos_foro"),
                   F.countDistinct("appid").alias("games_active")))
    run_date = times.to_utc_datetime(as_of).date()
    kpis = (summary.where((F.col("dimension") == "genero") & (F.col("fecha_calculo") <= F.lit(run_date)))
            .groupBy("categoria")
            .agg(F.max(F.struct("fecha_calculo", "total_juegos", "precio_promedio")).alias("k"))
            .select(F.col("categoria").alias("genero"), "k.fecha_calculo", "k.total_juegos", "k.precio_promedio"))
    return rolled.join(kpis, "genero", "left").select(
        "genero", "eventos_mysql", "eventos_foro", "games_active", "fecha_calculo", "total_juegos",
        "precio_promedio")


def activity_snapshot_history(snapshots: DataFrame) -> DataFrame:
    """Each game's counts per snapshot and their change since the snapshot before.

    A game that drops out of the snapshots gets one closing row with zero counts; copies count once.
    Each stored row stands for its own snapshot and for the next one, so one aggregate sets
    the two side by side.  Only the first instant of each day is ordered across days.
    """
    instants = snapshots.select("snapshot_ts").distinct().withColumn("day", times.utc_date("snapshot_ts"))
    by_day = Window.orderBy("day")
    days = (instants.groupBy("day").agg(F.min("snapshot_ts").alias("day_start"))
            .select("day", F.lead("day_start").over(by_day).alias("next_day_start"),
                    F.when(F.lag("day").over(by_day).isNull(), F.col("day_start")).alias("first_ts")))
    following = F.lead("snapshot_ts").over(Window.partitionBy("day").orderBy("snapshot_ts"))
    order = instants.join(days, "day").select(
        "snapshot_ts", F.coalesce(following, "next_day_start").alias("next_ts"),
        F.coalesce(F.col("snapshot_ts") == F.col("first_ts"), F.lit(False)).alias("first"))

    counts = (F.col("eventos_mysql_ultimos_min").alias("mysql"), F.col("eventos_foro_ultimos_min").alias("foro"),
              F.col("nombre_juego").alias("name"))
    own = F.struct(F.col("snapshot_ts").alias("ts"), F.lit(True).alias("own"), "first", *counts)
    later = F.struct(F.col("next_ts").alias("ts"), F.lit(False).alias("own"), F.lit(False).alias("first"), *counts)
    both = snapshots.join(order, "snapshot_ts").select("appid", F.inline(F.array(own, later))).where("ts is not null")

    def current(column: str) -> Column:
        return F.max(F.when(F.col("own"), F.col(column)))

    total = F.col("eventos_mysql") + F.col("eventos_foro")
    return (both.groupBy(F.col("ts").alias("snapshot_ts"), "appid")
            .agg(F.max("own").alias("present"), F.max("first").alias("first"), current("name").alias("name"),
                 F.max(F.when(~F.col("own"), F.col("name"))).alias("earlier_name"),
                 F.coalesce(current("mysql"), F.lit(0)).cast("bigint").alias("eventos_mysql"),
                 F.coalesce(current("foro"), F.lit(0)).cast("bigint").alias("eventos_foro"),
                 F.coalesce(F.max(F.when(~F.col("own"), F.col("mysql") + F.col("foro"))), F.lit(0)).alias("earlier"))
            .select("snapshot_ts", "appid",
                    F.when(F.col("present"), F.col("name")).otherwise(F.col("earlier_name")).alias("nombre_juego"),
                    "eventos_mysql", "eventos_foro", total.alias("total"),
                    F.when(~F.col("first"), total - F.col("earlier")).alias("change")))
