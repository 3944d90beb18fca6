"""Live rankings: reference SQL, and corrections across a restart on made-up feeds."""

import pytest
from pyspark.sql import functions as F

from atalaya import session
from atalaya.functions.times import to_utc_datetime
from atalaya.plans import read_log
from atalaya.sources.tables import FORUM_SCHEMA, GAME_EVENTS_SCHEMA
from atalaya.streaming import rankings
from conftest import assert_same, data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, folder):
    path = data_dir(folder)
    assert_same(read_log.live_ranking_corrections(spark, path), duck(path), read_log.LIVE_RANKING_CORRECTIONS_SQL)


def test_late_events_correct_a_published_ranking_after_a_restart(spark, tmp_path):
    # Made-up game events of one window, 10:00 to 10:05 UTC; an event's id names the minute of the read that took it in.
    def deliver(*events):
        rows = [(minute * 100 + i, game, "jugada", 1, "2026-09-30 05:02:00", None, "ip") for i, (minute, game) in enumerate(events)]
        spark.createDataFrame(rows, GAME_EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "eventos_juegos"))

    spark.createDataFrame([], FORUM_SCHEMA).write.parquet(str(tmp_path / "eventos_foro"))
    reads = spark.range(3, 60).select(
        F.lit("eventos_juegos").alias("familia"), F.expr("make_timestamp(2026, 9, 30, 10, int(id), 0)").alias("leido_en"),
        (F.col("id") * 100 + 99).alias("hasta_id"), F.lit(None).cast("string").alias("hasta_documento"),
        F.lit("").alias("archivo"), F.lit(None).cast("long").alias("hasta_offset"), F.lit(None).cast("timestamp").alias("hasta_marca"))
    out = session.new_work_dir(spark, "ranking-test")

    def publish(clock):
        rankings.take_in(spark, str(tmp_path), reads, out, to_utc_datetime(f"2026-09-30T10:{clock}:00Z"))
        changes = rankings.publish_rankings(spark, out, 5, 2)
        return sorted(tuple(r) for r in changes.selectExpr("minute(published_at)", "appid", "events").collect())

    deliver((3, 7), (3, 7), (4, 8), (4, 9), (4, 9), (7, 7))
    first = [(5, 7, 2), (5, 9, 2)]
    assert publish("05") == first
    assert publish("10") == first + [(10, 7, 3)]                    # taken in before, due only now
    deliver((12, 8), (12, 8), (12, 8))
    corrected = first + [(10, 7, 3), (15, 8, 4), (15, 9, 0)]        # game 9 leaves the two busiest
    assert publish("15") == corrected
    assert publish("20") == corrected                              # nothing new, nothing published again


def test_runs_in_a_session_with_default_settings(spark, tmp_path):
    # Two made-up game events and the read that took them in.
    spark.createDataFrame([(i, 7, "jugada", 1, "2026-09-30 05:02:00", None, "ip") for i in (1, 2)], GAME_EVENTS_SCHEMA).coalesce(1).write.parquet(
        str(tmp_path / "eventos_juegos"))
    spark.createDataFrame([], FORUM_SCHEMA).write.parquet(str(tmp_path / "eventos_foro"))
    spark.sql("""SELECT 'eventos_juegos' AS familia, timestamp '2026-09-30 10:04:00' AS leido_en, 2L AS hasta_id, string(null) AS hasta_documento,
                 '' AS archivo, bigint(null) AS hasta_offset, timestamp(null) AS hasta_marca""").write.parquet(str(tmp_path / "lecturas_ingesta"))
    own = spark.conf.get(session.STATE_STORE_KEY)
    spark.conf.set(session.STATE_STORE_KEY, own.replace("RocksDB", "HDFSBacked"))
    try:
        changes = read_log.live_ranking_corrections(spark, str(tmp_path)).selectExpr("minute(published_at)", "appid", "events").collect()
    finally:
        spark.conf.set(session.STATE_STORE_KEY, own)
    assert [tuple(r) for r in changes] == [(5, 7, 2)]
