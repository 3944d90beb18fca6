"""Failed and repeated runs: replays on machines in other zones, half-written tables, failing feeds, exact means.

All rows are made up for these tests.
"""

import os
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from atalaya import session
from atalaya.functions import times
from atalaya.operators import warehouse as W
from atalaya.plans import enrichment
from atalaya.sinks.snapshots import read_snapshots, write_snapshot
from atalaya.sinks.summary import SummaryRejected, SummaryTable
from conftest import data_dir

AS_OF = times.to_utc_datetime("2026-10-01T00:00:00Z")


@pytest.fixture
def guayaquil():
    """The driver's own clock in another zone than UTC."""
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/Guayaquil"
    time.tzset()
    yield
    if before is None:
        del os.environ["TZ"]
    else:
        os.environ["TZ"] = before
    time.tzset()


def test_means_are_rounded_once(spark):
    """The exact mean of 84.4949999975... is 84.49, though eight decimals of it would round up."""
    n = 2_000_099
    fact = spark.range(n).select(
        F.lit(1).alias("genero_key"), F.lit(Decimal("1.005")).cast("decimal(10,2)").alias("price"),
        F.when(F.col("id") < 989_949 + 99_999, 85).otherwise(84).alias("pct_pos_total"), F.lit(3).alias("average_playtime_forever"))
    total = fact.agg(F.sum("pct_pos_total")).first()[0]
    row = W.kpi_by_genre(fact, spark.createDataFrame([(1, "x")], "genero_key int, nombre_genero string")).first()
    assert row.pct_pos_promedio == Decimal((200 * total + n) // (2 * n)) / 100
    tie = spark.createDataFrame([(1, Decimal("0.01"), 1, 1), (1, Decimal("0.02"), 2, 2)],
                                "genero_key int, price decimal(10,2), pct_pos_total int, average_playtime_forever int")
    row = W.kpi_by_genre(tie, spark.createDataFrame([(1, "x")], "genero_key int, nombre_genero string")).first()
    assert (row.precio_promedio, row.pct_pos_promedio, row.avg_playtime_promedio) == (Decimal("0.02"), Decimal("1.50"), 2)


def test_a_broken_summary_write_leaves_the_old_table(spark):
    schema = ("dimension string, categoria string, total_juegos int, precio_promedio decimal(10,2), "
              "pct_pos_promedio decimal(5,2), avg_playtime_promedio int, fecha_calculo date")
    table = SummaryTable(spark, session.new_work_dir(spark, "summary"))
    one = spark.createDataFrame([("genero", "a", 1, None, None, None, AS_OF.date())], schema)
    table.ensure()
    table.upsert(one)
    # A later version without Spark's mark of completion, as a stopped write leaves it.
    one.unionByName(one).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table.path}/v000000099")
    assert table.read().count() == 1
    table.upsert(one.withColumn("total_juegos", F.lit(5)))
    assert [r.total_juegos for r in table.read().collect()] == [5]
    many = spark.range(30).select(F.lit("genero").alias("dimension"), F.lit(None).cast("string").alias("categoria"),
                                  *(F.lit(None).cast(t).alias(c) for c, t in one.dtypes[2:6]), F.lit(AS_OF.date()).alias("fecha_calculo"))
    with pytest.raises(SummaryRejected) as failed:
        table.upsert(many)
    assert spark.read.parquet(str(failed.value).split(" in ")[1]).count() >= 1


def test_an_empty_rerun_clears_its_instant(spark):
    path = session.new_work_dir(spark, "snapshots")
    folder = data_dir("sf0.001")
    lower = times.to_utc_datetime("2026-09-20T00:00:00Z")
    run = enrichment.run_enrichment(spark, folder, lower, 5, 100, path)
    assert read_snapshots(spark, path).count() == run.write.accepted > 0
    write_snapshot(run.rows.limit(0), path, as_of=lower)
    assert read_snapshots(spark, path).count() == 0
    enrichment.run_enrichment(spark, folder, lower, 5, 100, path)
    assert read_snapshots(spark, path).count() == run.write.accepted
