"""File-system helpers over Hadoop's FileSystem, so paths work on local disk, HDFS or object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when a dataset folder holds at least one data file (ignoring _ and . entries and what is in them)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return False
    if not fs.getFileStatus(jpath).isDirectory():
        return True
    it = fs.listFiles(jpath, True)
    root = fs.makeQualified(jpath).toString()
    while it.hasNext():
        below = it.next().getPath().toString()[len(root):]
        if not any(name.startswith(("_", ".")) for name in below.split("/")):
            return True
    return False


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; none when it does not exist."""
    fs, jpath = _fs_and_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()] if fs.exists(jpath) else []


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern."""
    fs, jpath = _fs_and_path(spark, pattern)
    return [s.getPath().toString() for s in fs.globStatus(jpath) or []]


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run (staging copies)."""
    fs, jpath = _fs_and_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)
