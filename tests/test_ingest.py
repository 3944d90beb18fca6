"""Ingest jobs against their reference SQL, plus restart and incremental-read laws."""

import pytest
from pyspark.sql import functions as F
from atalaya.sources import incremental as INC
from conftest import data_dir


def test_scans_over_consecutive_ranges_add_up(spark):
    events = spark.read.parquet(f"{data_dir('sf0.001')}/eventos_juegos.parquet")
    whole = INC.scan_id_range(events, 10, 2000)
    parts = INC.scan_id_range(events, 10, 700).unionByName(INC.scan_id_range(events, 700, 2000))
    assert sorted(r.id for r in whole.collect()) == sorted(r.id for r in parts.collect())


def test_cursor_is_stable_when_nothing_new(spark):
    events = spark.read.parquet(f"{data_dir('sf0.001')}/eventos_juegos.parquet")
    first = INC.cursor_high_water_mark(events).first()
    again = INC.cursor_high_water_mark(events, first.cursor).first()
    assert again.rows_read == 0 and again.cursor == first.cursor


def test_tail_from_returned_offsets_is_empty(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/logs_servidor.parquet")
    tail = INC.tail_lines(lines)
    offsets = tail.select("archivo", F.col("next_offset").alias("offset")).distinct()
    assert INC.tail_lines(lines, offsets).count() == 0


def test_hot_file_is_spread_over_tasks(spark):
    """One file holding almost every line is joined in several tasks, not one."""
    # Made-up lines for this test: one hot file and one small file.
    rows = [("hot", i * 10, f"line {i}") for i in range(2000)] + [("small", 0, "x")]
    lines = spark.createDataFrame(rows, "archivo string, byte_offset bigint, linea string")
    per_file = spark.createDataFrame([("hot", 0), ("small", 0)], "archivo string, offset bigint")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = INC.join_per_file(lines, per_file).where(F.col("archivo") == "hot")
        tasks = joined.select(F.spark_partition_id().alias("p")).distinct().count()
        assert joined.count() == 2000 and tasks > 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
