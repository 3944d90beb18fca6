"""Approximate summaries with bounded memory per group: distinct users, percentiles and
heavy hitters.  All are mergeable sketches, computed as partial aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atalaya.operators import feeds

# HLL sketch size: 2^14 buckets gives about 0.8% relative standard error.
HLL_LG_K = 14
# Estimates below this are replaced by exact counts.
COUNTED_BELOW = 200
# Percentile sketch accuracy: rank error at most n / 10,000.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_forum_users(forum: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct forum users per game, from documents counted once each.

    Games with few users by the estimate are counted exactly.
    """
    docs = feeds.distinct_documents(forum.select("_id", "appid", "usuario_id")).where(F.col("appid").isNotNull())
    sketch = F.hll_sketch_agg("usuario_id", lg_k)
    estimated = (docs.groupBy("appid").agg(sketch.alias("s"))
                 .select("appid", F.round(F.hll_sketch_estimate("s")).cast("bigint").alias("est_users")))
    small = estimated.where(F.col("est_users") < COUNTED_BELOW).select("appid")
    counted = docs.join(small, "appid", "left_semi").groupBy("appid").agg(F.count_distinct("usuario_id").alias("users"))
    return estimated.join(counted, "appid", "left").select("appid", F.coalesce("users", "est_users").alias("est_users"))


def approx_ping_percentiles(lines: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Exact line count and approximate median and 95th-percentile ping per game."""
    ok = feeds.well_formed_log_lines(lines).where(F.col("appid").isNotNull() & F.col("ping_ms").isNotNull())
    q = F.percentile_approx("ping_ms", [0.5, 0.95], accuracy)
    return (ok.groupBy("appid").agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
            .select("appid", "lines", F.col("q")[0].alias("p50_ping"), F.col("q")[1].alias("p95_ping")))


def approx_sensor_latency_percentiles(sensors: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Exact reading count and approximate 50th, 95th and 99th latency percentiles per server."""
    readings = feeds.distinct_readings(sensors).where(F.col("latencia_ms").isNotNull())
    q = F.percentile_approx("latencia_ms", [0.5, 0.95, 0.99], accuracy)
    return (readings.groupBy("servidor_id").agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
            .select("servidor_id", "readings", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p95"), F.col("q")[2].cast("int").alias("p99")))


def merge_heavy_hitters(summary: DataFrame, batch_counts: DataFrame, capacity: int) -> DataFrame:
    """Merge exact batch counts into a Misra-Gries summary of at most ``capacity`` counters.

    Counters are added per key; if more than ``capacity`` keys remain, the
    (capacity+1)-th largest counter is subtracted from all and non-positive ones dropped.
    Each estimate stays within total/(capacity+1) below the true count, never above it.
    The cut value is one scalar from a distributed top-(capacity+1), not a sort of all keys.
    """
    merged = (summary.unionByName(batch_counts).groupBy("appid")
              .agg(F.sum("count").cast("bigint").alias("count")))
    top = merged.orderBy(F.desc("count"), F.asc("appid")).limit(capacity + 1)
    cut_row = top.agg(F.count(F.lit(1)).alias("n"), F.min("count").alias("m")).first()
    cut = int(cut_row["m"]) if cut_row["n"] > capacity else 0
    return (merged.select("appid", (F.col("count") - F.lit(cut)).cast("bigint").alias("count"))
            .where(F.col("count") > 0))
