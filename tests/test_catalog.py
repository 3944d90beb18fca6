"""Catalog jobs against their reference SQL and on small hand-made catalogs."""

import pytest
from pyspark.sql import functions as F

from atalaya.operators import star
from atalaya.plans import catalog
from atalaya.sinks.versions import complete_versions, version_path
from conftest import assert_same, data_dir, duck

CASES = [
    (catalog.star_schema_dimensions, catalog.STAR_SCHEMA_DIMENSIONS_SQL),
    (catalog.star_schema_integrity, catalog.STAR_SCHEMA_INTEGRITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    path = data_dir(folder)
    assert_same(job(spark, path), duck(path), sql)


def newest(spark, path):
    return spark.read.parquet(version_path(path, complete_versions(spark, path)[-1]))


def test_saved_facts_link_to_saved_dimensions(spark, tmp_path):
    # Made-up games: a name with a comma, one named twice, odd dates and empty lists.
    flat = spark.createDataFrame([
        (1, "A", "2020-02-29", ["x", "x", ""], ["Co, Ltd", None], ["P"], 5),
        (2, "B", "2021-02-29", None, [], ["P", "p"], None),
        (3, None, "Coming soon", ["X"], ["Co"], None, 1),
    ], "appid bigint, name string, release_date string, genres array<string>, developers array<string>, "
       "publishers array<string>, peak_ccu int")
    root = str(tmp_path / "star")
    catalog.save_star_schema(flat, root)
    fact = newest(spark, f"{root}/fact")
    assert fact.count() == 3
    for table, key, members in (("dim_juego", "juego_key", 3), ("dim_genero", "genero_key", 2), ("dim_fecha", "fecha_key", 2),
                                ("dim_desarrollador", "desarrollador_key", 2), ("dim_publisher", "publisher_key", 2)):
        saved = newest(spark, f"{root}/{table}")
        assert saved.count() == saved.select(key).distinct().count() == members
        used = fact.select(key) if key in fact.columns else fact.select(F.explode(f"{key}s").alias(key))
        assert used.where(f"{key} is not null").join(saved, key, "left_anti").count() == 0
    assert {(r.anio, r.mes, r.decada) for r in newest(spark, f"{root}/dim_fecha").collect()} == {
        (2020, 2, "2020s"), (None, None, None)}
    report = {(r.dimension, r.member): r.games for r in star.dimension_members(flat).collect()}
    assert report == {("juego", "1"): 1, ("juego", "2"): 1, ("juego", "3"): 1, ("genero", "x"): 1, ("genero", "X"): 1,
                      ("desarrollador", "Co, Ltd"): 1, ("desarrollador", "Co"): 1, ("publisher", "P"): 2,
                      ("publisher", "p"): 1, ("fecha", "2020-02-29"): 1, ("fecha", None): 2}


def test_merge_folds_old_keys_and_is_stable(spark, tmp_path):
    # Made-up catalog: game 10 has two keys, game 30 is new, game 20 is not delivered, one fact key is unknown.
    games = spark.createDataFrame([(7, 10, "ten "), (3, 10, "Ten"), (5, 20, None)], "juego_key bigint, appid bigint, name string")
    delivery = spark.createDataFrame([(10, None), (30, "Thirty"), (31, None)], "appid bigint, name string")
    fact = spark.createDataFrame([(7, 1), (7, 1), (3, 2), (99, 3)], "juego_key bigint, n int")
    root = str(tmp_path / "merge")
    merged = {r.appid: tuple(r)[1:] for r in catalog.refresh_game_dimension(games, delivery, fact, root).collect()}
    assert merged[10] == (3, "Ten", 2, True, 3)
    assert merged[20] == (5, None, 1, False, 0)
    new = {merged[30][0], merged[31][0]}
    assert len(new) == 2 and min(new) > 99 and merged[30][1:] == ("Thirty", 0, True, 0)
    saved, facts = newest(spark, f"{root}/dim_juego"), newest(spark, f"{root}/fact_juego_metricas")
    assert sorted(tuple(r) for r in facts.collect()) == [(3, 1), (3, 1), (3, 2), (99, 3)]
    again = catalog.refresh_game_dimension(saved, delivery, facts, root)
    assert {(r.appid, r.juego_key, r.name) for r in again.collect()} == {(a, m[0], m[1]) for a, m in merged.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_keeps_every_game_and_fact(spark, folder):
    merged = catalog.game_dimension_refresh(spark, data_dir(folder))
    con = duck(data_dir(folder))
    assert_same(merged.select("appid", "old_keys", "in_delivery"), con, """
        SELECT appid, (SELECT count(*) FROM dim_juego d WHERE d.appid = a.appid) AS old_keys,
               appid IN (SELECT appid FROM catalogo_plano) AS in_delivery
        FROM (SELECT appid FROM dim_juego UNION SELECT appid FROM catalogo_plano) a""")
    assert merged.select("juego_key").distinct().count() == merged.count()
    linked = con.execute("SELECT count(*) FROM fact_juego_metricas WHERE juego_key IN (SELECT juego_key FROM dim_juego)")
    assert merged.agg(F.sum("fact_rows")).first()[0] == linked.fetchone()[0]
