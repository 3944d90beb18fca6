"""Readers for the feeds' original stores: the relational game-event table over JDBC and
document exports as JSON.  They return the same DataFrames the jobs take from tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atalaya.sources.tables import FORUM_SCHEMA, GAME_EVENTS_SCHEMA, SENSOR_SCHEMA

GAME_EVENT_COLUMNS = "id, appid, evento, cantidad, fecha_evento, pais, ip_origen"


def jdbc_high_water_mark(spark: SparkSession, url: str, table: str, cursor: int | None,
                         properties: dict[str, str]) -> tuple[int | None, int]:
    """(greatest id, row count) past ``cursor``, computed by the database."""
    where = f"WHERE id > {int(cursor)}" if cursor is not None else ""
    query = f"(SELECT MAX(id) AS hi, COUNT(*) AS n FROM {table} {where}) q"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return (None if row[0] is None else int(row[0])), int(row[1])


def read_game_events_jdbc(spark: SparkSession, url: str, table: str, lo: int | None, hi: int,
                          properties: dict[str, str], partitions: int = 8) -> DataFrame:
    """Game events with ``lo < id <= hi``, read in ``partitions`` parallel id ranges.

    The id bounds only split the range into partitions; the ``where`` is what limits the
    rows, and it is pushed to the database with the column list.
    """
    low = (lo or 0) + 1
    df = spark.read.jdbc(url, table, column="id", lowerBound=low, upperBound=max(hi, low) + 1,
                         numPartitions=partitions, properties=properties)
    df = df.selectExpr(*[c.strip() for c in GAME_EVENT_COLUMNS.split(",")])
    if lo is not None:
        df = df.where(F.col("id") > F.lit(int(lo)))
    return df.where(F.col("id") <= F.lit(int(hi)))


def stream_json_documents(spark: SparkSession, path: str, kind: str = "forum",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of JSON document exports (forum documents or sensor readings) with a fixed schema."""
    schema = {"forum": FORUM_SCHEMA, "sensors": SENSOR_SCHEMA, "game": GAME_EVENTS_SCHEMA}[kind]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(path)
