"""Daily, append-only event datasets partitioned by UTC event date and ingest batch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atalaya import paths
from atalaya.sinks import packing

# Tasks that share a date's rows where Spark can't split large dates itself.
DATE_SHARES = 4


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite exactly the partitions present in ``df``; all others stay."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path, compression=packing.COMPRESSION))


def append_daily(df: DataFrame, path: str, batch_id: str | None) -> None:
    """Append one ingest batch to a dataset partitioned by ``event_date``.

    The batch id is a second partition level, so rerunning the same batch replaces its
    own files instead of adding copies.  Rows are dealt out by date first, so the number of
    files follows the dates and the data: large dates are split, small ones share a task.
    Without a ``batch_id``, rows of several batches name theirs in a column and are dealt out by both.
    """
    if batch_id is None:
        dealt = _dealt_out(df, "event_date", "batch_id")
    else:
        dealt = _dealt_out(df, "event_date").withColumn("batch_id", F.lit(batch_id))
    write_partitions(dealt, path, ["event_date", "batch_id"])


def _dealt_out(df: DataFrame, *by: str) -> DataFrame:
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
        return df.hint("rebalance", *by)
    # Spark switches adaptive execution off in streams with state, and then ignores that hint.
    return df.repartition(*by, F.pmod(F.xxhash64(*df.columns), F.lit(DATE_SHARES)))


def _stored_by_others(dated: DataFrame, path: str, batch_id: str, schema: str) -> DataFrame | None:
    """What other batches have written for the dates of ``dated``; None when nothing was written yet."""
    stored = read_daily(dated.sparkSession, path, schema)
    if stored is None:
        return None
    dates = [row[0] for row in dated.select("event_date").distinct().collect()]
    return stored.where(F.col("event_date").isin(dates) & ~F.col("batch_id").eqNullSafe(batch_id))


def append_unseen(df: DataFrame, path: str, batch_id: str, keys: list[str], schema: str) -> None:
    """Append the rows of a batch that no earlier batch has written, judged by ``keys`` within an ``event_date``.

    Only the pieces of the batch's own dates are read, so a copy is found however late it comes and nothing
    needs to be remembered between batches.  ``schema`` is that of the stored rows, ``batch_id`` included.
    """
    df = df.dropDuplicates(["event_date", *keys])
    stored = _stored_by_others(df, path, batch_id, schema)
    if stored is not None:
        seen = stored.select(*(F.col(c).alias(f"seen_{c}") for c in ["event_date", *keys]))
        same = [df[c].eqNullSafe(seen[f"seen_{c}"]) for c in ["event_date", *keys]]
        df = df.join(seen, reduce(Column.__and__, same), "left_anti")
    append_daily(df, path, batch_id)


def append_unseen_digests(df: DataFrame, path: str, batch_id: str, digest: str, dated: DataFrame) -> None:
    """``append_unseen`` for distinct rows that one column tells apart: a ``digest``, never null, of the row and its date.

    ``dated`` holds at least the dates of ``df``.  They are taken from there, so that finding them doesn't repeat the
    search for copies; rows dealt out by their digest for that search stay where they are for the comparison.
    """
    stored = _stored_by_others(dated, path, batch_id, f"{digest} string, event_date date, batch_id string")
    if stored is not None:
        df = df.join(stored.select(digest), digest, "left_anti")
    append_daily(df, path, batch_id)


def read_daily(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """Read a daily dataset, or None when nothing was written yet.  Rows of packed days have no ``batch_id``."""
    packed = packing.packed_frames(spark, path, schema)
    if packed:
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (f.drop("pack") for f in packed))
    if not paths.has_data_files(spark, path):
        return None
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)
