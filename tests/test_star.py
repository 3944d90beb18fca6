"""Star-schema build on a small hand-made flat catalog, including odd rows."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from atalaya.operators.star import build_star_schema

FLAT_SCHEMA = ("appid bigint, name string, release_date date, price decimal(10,2), pct_pos_total int, "
               "genres string, developers string, publishers string")


def test_build_from_flat_rows(spark):
    # Made-up catalog rows for this test.
    rows = [
        (1, "Alpha", date(2015, 3, 1), Decimal("9.99"), 90, "Action,Indie", "Dev A,Dev B", "Pub X"),
        (2, "Beta", None, None, None, "Indie,,", None, None),               # unknown date, empty entries
        (3, "Gamma ", date(2021, 12, 31), Decimal("0.00"), 50, None, "Dev A", "Pub X"),  # no genre
        (4, None, date(2015, 3, 1), Decimal("1.00"), 10, "  Sexual Content", None, "Pub Y"),
    ]
    star = build_star_schema(spark.createDataFrame(rows, FLAT_SCHEMA))
    genres = {r.nombre_genero for r in star.dim_genero.collect()}
    assert genres == {"Action", "Indie", "  Sexual Content"}
    assert star.dim_genero.select("genero_key").distinct().count() == 3
    fact = star.fact.collect()
    assert len(fact) == 5                                      # 2 + 1 + 1 (no genre, kept) + 1
    assert sum(1 for r in fact if r.genero_key is None) == 1
    dates = {r.fecha_key: r.decada for r in star.dim_fecha.collect()}
    assert dates == {20150301: "2010s", 20211231: "2020s", 0: None}
    assert {r.fecha_key for r in fact if r.juego_key is not None} == {20150301, 0, 20211231}
    assert star.dim_juego.count() == 4
    assert {r.nombre_desarrollador for r in star.dim_desarrollador.collect()} == {"Dev A", "Dev B"}
    assert {r.nombre_publisher for r in star.dim_publisher.collect()} == {"Pub X", "Pub Y"}


def test_keys_are_stable_across_builds(spark):
    rows = [(1, "Alpha", date(2015, 3, 1), Decimal("9.99"), 90, "Action", None, None)]
    a = build_star_schema(spark.createDataFrame(rows, FLAT_SCHEMA)).dim_genero.first().genero_key
    b = build_star_schema(spark.createDataFrame(rows * 3, FLAT_SCHEMA).repartition(3)).dim_genero.first().genero_key
    assert a == b


def test_metadata_fills_missing_measures(spark):
    rows = [(1, "Alpha", date(2015, 3, 1), None, None, "Action", None, None)]
    meta = spark.createDataFrame([(1, '{"price": "4.50", "pct_pos_total": 77}')], "appid bigint, metadata string")
    fact = build_star_schema(spark.createDataFrame(rows, FLAT_SCHEMA), meta).fact.first()
    assert fact.price == Decimal("4.50") and fact.pct_pos_total == 77
