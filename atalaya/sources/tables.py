"""Locate and read named tables in a folder, as batch or streaming DataFrames.

A table is either a folder ``<root>/<name>`` (a dataset, possibly partitioned) or a
single Parquet file ``<root>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from atalaya import paths

# Raw schemas of the feeds and state tables, as delivered.
GAME_EVENTS_SCHEMA = ("id bigint, appid bigint, evento string, cantidad int, fecha_evento string, "
                      "pais string, ip_origen string")
FORUM_SCHEMA = ("_id string, appid bigint, tipo_interaccion string, usuario_id bigint, "
                "nombre_usuario string, fecha_evento string, comentario string")
LOG_LINES_SCHEMA = "archivo string, byte_offset bigint, linea string"
SENSOR_SCHEMA = ("appid bigint, nombre_juego string, servidor_id string, host string, ip_origen string, "
                 "estado_servidor string, jugadores_activos int, uso_cpu_pct double, latencia_ms int, "
                 "fuente string, marca_tiempo string")
SUMMARY_SCHEMA = ("dimension string, categoria string, total_juegos int, precio_promedio decimal(10,2), "
                  "pct_pos_promedio decimal(5,2), avg_playtime_promedio int, fecha_calculo date")
COUNT_STATE_SCHEMA = "dataset string, as_of timestamp, row_count bigint"

SCHEMAS = {
    "eventos_juegos": GAME_EVENTS_SCHEMA,
    "eventos_foro": FORUM_SCHEMA,
    "logs_servidor": LOG_LINES_SCHEMA,
    "sensores_servidores": SENSOR_SCHEMA,
    "kpi_resumen_juegos": SUMMARY_SCHEMA,
    "conteos_indices": COUNT_STATE_SCHEMA,
}


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Path of table ``name`` under ``root``: its folder if present, else its Parquet file."""
    folder = f"{root.rstrip('/')}/{name}"
    if paths.is_dir(spark, folder):
        return folder
    return f"{folder}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of a table; column selection and filters are pushed to the scan."""
    return spark.read.parquet(table_path(spark, root, name))


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    return paths.exists(spark, table_path(spark, root, name))


def stream_table(spark: SparkSession, root: str, name: str, schema: str | StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a table: new files in its folder become new micro-batches."""
    reader = spark.readStream.schema(schema or SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(spark, root, name)
    if paths.is_dir(spark, path):
        return reader.parquet(path)
    # A table held as one file: watch its parent folder, restricted to that file name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
