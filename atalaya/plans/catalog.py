"""Catalog jobs: star-schema dimensions from a flat delivery, the merge of a delivery into the game
dimension, and the check of the links between facts and dimensions."""

from __future__ import annotations

from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from atalaya import session
from atalaya.operators import star
from atalaya.plans.common import start, table, warehouse_root
from atalaya.sinks.versions import write_version


def _target(spark: SparkSession, purpose: str) -> str:
    root = warehouse_root(spark)
    return f"{root}/{purpose}" if root else session.new_work_dir(spark, purpose)


def save_star_schema(flat: DataFrame, path: str) -> None:
    """Build the star schema of a flat catalog and save each of its tables under ``path``."""
    schema = star.build_star_schema(flat.withColumn("release_date", star.real_date("release_date")))
    for part in fields(schema):
        write_version(getattr(schema, part.name), f"{path}/{part.name}")


def star_schema_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Save the star schema of the flat catalog; report every dimension member with its games."""
    start(spark)
    flat = table(spark, folder, "catalogo_plano")
    save_star_schema(flat, _target(spark, "star_schema"))
    return star.dimension_members(flat)


def star_schema_integrity(spark: SparkSession, folder: str) -> DataFrame:
    start(spark)
    return star.star_schema_integrity(*[table(spark, folder, name) for name in (
        "fact_juego_metricas", "dim_juego", "dim_genero", "dim_fecha")])


def refresh_game_dimension(dim_juego: DataFrame, delivery: DataFrame, fact: DataFrame, path: str) -> DataFrame:
    """Merge a delivery into the game dimension; save the dimension and the re-keyed facts under ``path``.

    Returns the merged games as saved, with what was folded into each.
    """
    merged = write_version(star.merge_game_dimension(dim_juego, delivery, fact), f"{path}/merged_games")
    write_version(star.with_kept_keys(fact, dim_juego, merged), f"{path}/fact_juego_metricas")
    write_version(merged.select("juego_key", "appid", "name"), f"{path}/dim_juego")
    return merged


def game_dimension_refresh(spark: SparkSession, folder: str) -> DataFrame:
    start(spark)
    return refresh_game_dimension(table(spark, folder, "dim_juego"), table(spark, folder, "catalogo_plano"),
                                  table(spark, folder, "fact_juego_metricas"), _target(spark, "game_dimension"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

STAR_SCHEMA_DIMENSIONS_SQL = r"""
WITH dates AS (
    SELECT appid, CASE WHEN regexp_full_match(release_date, '\d{4}-\d{2}-\d{2}')
                        AND try_strptime(release_date, '%Y-%m-%d') IS NOT NULL THEN release_date END AS member
    FROM catalogo_plano),
names AS (
    SELECT 'genero' AS dimension, appid, unnest(genres) AS member FROM catalogo_plano
    UNION ALL SELECT 'desarrollador', appid, unnest(developers) FROM catalogo_plano
    UNION ALL SELECT 'publisher', appid, unnest(publishers) FROM catalogo_plano)
SELECT 'juego' AS dimension, CAST(appid AS VARCHAR) AS member, count(*) AS games FROM catalogo_plano GROUP BY appid
UNION ALL SELECT 'fecha', member, count(*) FROM dates GROUP BY member
UNION ALL SELECT dimension, member, count(DISTINCT appid) FROM names WHERE member <> '' GROUP BY dimension, member
"""


def _integrity_sql(dimension: str) -> str:
    key, members = f"{dimension}_key", f"(SELECT {dimension}_key FROM dim_{dimension})"
    linked = f"{key} IS NOT NULL AND {key} IN {members}"
    return f"""
SELECT '{dimension}' AS dimension, count(*) AS fact_rows, count(*) FILTER (WHERE {key} IS NULL) AS null_keys,
       count(*) FILTER (WHERE {key} IS NOT NULL AND {key} NOT IN {members}) AS orphan_rows,
       count(DISTINCT juego_key) - count(DISTINCT juego_key) FILTER (WHERE {linked}) AS lost_games,
       (SELECT count(*) FROM dim_{dimension} d WHERE NOT EXISTS (
            SELECT 1 FROM fact_juego_metricas f WHERE f.{key} = d.{key})) AS unused_members,
       count(*) FILTER (WHERE {linked}) = count(*) AS ok
FROM fact_juego_metricas"""


STAR_SCHEMA_INTEGRITY_SQL = " UNION ALL ".join(_integrity_sql(d) for d in ("juego", "genero", "fecha"))
