"""Tables that are replaced whole: each write adds a numbered version folder.

Spark marks a version as complete with its last step, and readers take the newest complete one: they
see the old table or the new one, never a part, also when a write breaks off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from atalaya import paths


def _numbers(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(n[1:]) for n in paths.folders(spark, path) if n[:1] == "v")


def complete_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the complete versions, oldest first."""
    return [n for n in _numbers(spark, path) if paths.exists(spark, f"{version_path(path, n)}/_SUCCESS")]


def version_path(path: str, number: int) -> str:
    return f"{path}/v{number:09d}"


def next_version(spark: SparkSession, path: str) -> int:
    return max(_numbers(spark, path), default=0) + 1


def write_version(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as the newest version of the table at ``path`` and read it back."""
    spark = rows.sparkSession
    target = version_path(path, next_version(spark, path))
    rows.write.parquet(target)
    return spark.read.schema(rows.schema).parquet(target)
