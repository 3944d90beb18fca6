"""Shared plumbing of the jobs: session preparation and table access."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from atalaya import session
from atalaya.plans.params import RunParams, from_session
from atalaya.sources import tables


def start(spark: SparkSession) -> RunParams:
    """Apply the session settings the jobs rely on and return the run parameters."""
    session.prepare(spark)
    return from_session(spark)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return tables.read_table(spark, folder, name)


WAREHOUSE_KEY = "atalaya.warehouse"


def warehouse_root(spark: SparkSession) -> str | None:
    """Persistent root of ingested datasets, snapshots, the summary table and run state.

    When set, jobs keep their state there across runs (ingest resumes its positions, the
    quality job builds its own count history).  When unset, each job runs on a fresh copy
    of what it writes, under the shared folder.
    """
    root = spark.conf.get(WAREHOUSE_KEY, None)
    return root.rstrip("/") if root else None
