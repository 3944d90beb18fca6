"""The dated summary table: versions hold the dates that a write touched."""

import re
from datetime import date, timedelta
from decimal import Decimal

from atalaya import paths, session
from atalaya.operators import warehouse
from atalaya.sinks import summary
from atalaya.sinks.versions import complete_versions, version_path

DAY = date(2026, 9, 1)


def batch(spark, day, games):
    rows = [("genero", name, n, Decimal("1.50"), Decimal("80.00"), 10, day) for name, n in games.items()]
    return spark.createDataFrame(rows, summary.SUMMARY_SCHEMA)


def test_a_write_holds_its_own_dates_and_whole_versions_hold_all(spark, monkeypatch):
    monkeypatch.setattr(summary, "WHOLE_EVERY", 4)
    table = summary.SummaryTable(spark, session.new_work_dir(spark, "summary-versions"))
    table.ensure()
    for k in range(5):
        table.upsert(batch(spark, DAY + timedelta(k), {"rpg": k}))
    table.upsert(batch(spark, DAY, {"puzzle": 7}))
    got = {(r.fecha_calculo, r.categoria): r.total_juegos for r in table.read().collect()}
    assert got == {(DAY, "rpg"): 0, (DAY, "puzzle"): 7, **{(DAY + timedelta(k), "rpg"): k for k in range(1, 5)}}
    dates = [spark.read.parquet(version_path(table.path, n)).select("fecha_calculo").distinct().count()
             for n in complete_versions(spark, table.path)]
    assert dates == [0, 1, 1, 3, 1, 1, 1]


def test_an_unfinished_version_is_not_read(spark):
    table = summary.SummaryTable(spark, session.new_work_dir(spark, "summary-broken"))
    table.load(batch(spark, DAY, {"rpg": 1}))
    broken = version_path(table.path, complete_versions(spark, table.path)[-1] + 1)
    batch(spark, DAY, {"rpg": 99}).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(broken)
    assert not paths.exists(spark, f"{broken}/_SUCCESS")
    assert [r.total_juegos for r in table.read().collect()] == [1]


def test_rows_that_one_dimension_loses_count_in_the_other(spark):
    # Made-up facts: the second has no genre, the third an unknown date key.
    facts = spark.createDataFrame([(1, 10, Decimal("1.00"), 50, 4), (None, 10, Decimal("2.00"), None, 5), (1, 99, Decimal("4.00"), 100, 4)],
                                  "genero_key int, fecha_key int, price decimal(10,2), pct_pos_total int, average_playtime_forever int")
    genres = spark.createDataFrame([(1, "rpg")], "genero_key int, nombre_genero string")
    dates = spark.createDataFrame([(10, 1990), (0, None)], "fecha_key int, decada int")
    kpis = warehouse.stack_kpi_dimensions(facts, genres, dates, DAY)
    assert sorted(tuple(r)[:6] for r in kpis.collect()) == [
        ("decada", "1990", 2, Decimal("1.50"), Decimal("50.00"), 5), ("genero", "rpg", 2, Decimal("2.50"), Decimal("75.00"), 4)]
    plan = kpis._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"LogicalRDD \[genero_key#\d+, fecha_key#", plan)) == 1
