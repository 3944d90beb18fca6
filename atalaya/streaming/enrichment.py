"""Continuous activity enrichment: every event-time window's busiest games per feed, merged and
enriched with catalog attributes as the stream runs.

Events count however late they arrive.  Each micro-batch stores the new counts of the windows that it
changed, ranks those windows again (top k per window and feed), merges the feeds with zeros for a feed
where a game was not kept, and adds the catalog attributes.  Readers take a window's newest rows.  Each
micro-batch writes its own partition, so a retried batch replaces its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atalaya import paths, session
from atalaya.operators import activity as A
from atalaya.operators import warehouse as W
from atalaya.sinks.datasets import write_partitions
from atalaya.sources import tables
from atalaya.streaming.activity import COUNT_SCHEMA, activity_event_stream, changed_windows, windowed_counts
from atalaya.streaming.runner import run_available

OUTPUT_COLUMNS = ("window_start", "window_end", "appid", "eventos_mysql_ultimos_min", "eventos_foro_ultimos_min",
                  "ventana_minutos", "nombre_juego", "genero", "price", "metacritic_score", "pct_pos_total")


def enrich_windows(counts: DataFrame, catalog: DataFrame, window_minutes: int, k: int | None) -> DataFrame:
    """Top-k per window and feed, merged per window and game, with the attributes of a one-row-per-game catalog."""
    w = Window.partitionBy("window_start", "source").orderBy(F.desc("events"), F.asc("appid"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    top = ranked.where(F.col("rank") <= k) if k is not None else ranked
    merged = top.groupBy("window_start", "window_end", "appid").agg(
        F.sum(F.when(F.col("source") == A.GAME_SOURCE, F.col("events")).otherwise(0)).cast("bigint")
        .alias("eventos_mysql_ultimos_min"),
        F.sum(F.when(F.col("source") == A.FORUM_SOURCE, F.col("events")).otherwise(0)).cast("bigint")
        .alias("eventos_foro_ultimos_min"))
    return (merged.join(catalog, "appid", "left")
            .withColumn("ventana_minutos", F.lit(window_minutes).cast("int"))
            .select(*OUTPUT_COLUMNS))


def run_continuous_enrichment(spark: SparkSession, folder: str, out: str, window_minutes: int = 5,
                              k: int | None = 100) -> DataFrame:
    """Run the continuous enrichment over everything available; return all windows as they now stand."""
    counts = windowed_counts(activity_event_stream(spark, folder), window_minutes)
    catalog = W.catalog_one_row_per_game(W.catalog_star_view(*(
        tables.read_table(spark, folder, name) for name in ("dim_juego", "fact_juego_metricas", "dim_genero"))))
    catalog_path, counts_path, path = session.new_work_dir(spark, "catalog"), f"{out}/counts", f"{out}/windows"
    catalog.write.parquet(catalog_path)
    catalog = spark.read.parquet(catalog_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = enrich_windows(changed_windows(batch, batch_id, counts_path), catalog, window_minutes, k)
        write_partitions(rows.withColumn("batch_id", F.lit(batch_id)), path, ["batch_id"])

    run_available(counts.writeStream.outputMode("update").foreachBatch(write), f"{out}/_checkpoint")
    if not paths.has_data_files(spark, path):
        return enrich_windows(spark.createDataFrame([], COUNT_SCHEMA), catalog, window_minutes, k)
    stored = spark.read.parquet(path)
    newest = stored.groupBy("window_start").agg(F.max("batch_id").alias("batch_id"))
    return stored.join(newest, ["window_start", "batch_id"]).select(*OUTPUT_COLUMNS)
