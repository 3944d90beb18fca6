"""Activity snapshots: one partition per UTC snapshot date, run instant and attempt.

Readers take a run's newest attempt.  A partition appears in one step, so they see the old rows of a
rerun instant or the new ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from atalaya import paths
from atalaya.functions import times
from atalaya.sinks.datasets import write_partitions
from atalaya.sinks.state import run_key

SNAPSHOT_COLUMNS = ("snapshot_date", "snapshot_ts", "appid", "eventos_mysql_ultimos_min",
                    "eventos_foro_ultimos_min", "ventana_minutos", "nombre_juego", "genero", "price",
                    "metacritic_score", "pct_pos_total")


SNAPSHOT_SCHEMA = ("snapshot_date date, snapshot_ts timestamp, appid bigint, eventos_mysql_ultimos_min bigint, "
                   "eventos_foro_ultimos_min bigint, ventana_minutos int, nombre_juego string, genero string, price double, "
                   "metacritic_score int, pct_pos_total int")


@dataclass(frozen=True)
class SnapshotWrite:
    accepted: int
    rejected: int


def _earlier_attempts(spark: SparkSession, path: str, as_of: datetime) -> int:
    instant = times.to_utc_datetime(as_of)
    run = f"{path}/snapshot_date={instant:%Y-%m-%d}/run={instant:%Y%m%dT%H%M%S%f}"
    return max((int(name.split("=")[1]) for name in paths.folders(spark, run) if name.startswith("attempt=")), default=0)


def write_snapshot(rows: DataFrame, path: str, rejects_path: str | None = None,
                   as_of: datetime | None = None) -> SnapshotWrite:
    """Write one run's enrichment rows under ``snapshot_date`` and the run instant.

    Rows without a game id are rejected to ``rejects_path`` instead of failing the run;
    both counts are gathered with an observation during the single write.  Rerunning an
    instant adds an attempt that stands for all earlier ones, so snapshots never hold copies;
    if it has no rows, a mark without a game clears the instant.  A first run with no rows
    writes nothing.
    """
    valid = F.col("appid").isNotNull()
    obs = Observation("snapshot")
    observed = rows.observe(obs, F.count_if(valid).alias("accepted"), F.count_if(~valid).alias("rejected"))
    staged = observed.withColumn("snapshot_date", F.to_date("snapshot_ts")).withColumn("run", run_key("snapshot_ts"))
    accepted = staged.where(valid).select(*SNAPSHOT_COLUMNS, "run")
    earlier = _earlier_attempts(rows.sparkSession, path, as_of) if as_of else 0
    if earlier:
        mark = rows.sparkSession.range(1).select(times.instant_literal(as_of).alias("snapshot_ts")).select(
            F.to_date("snapshot_ts").alias("snapshot_date"), "snapshot_ts", run_key("snapshot_ts").alias("run"))
        accepted = accepted.unionByName(mark, allowMissingColumns=True)
    write_partitions(accepted.withColumn("attempt", F.lit(earlier + 1)), path, ["snapshot_date", "run", "attempt"])
    metrics = obs.get
    rejected = int(metrics.get("rejected", 0) or 0)
    if rejected and rejects_path:
        write_partitions(staged.where(~valid).select(*SNAPSHOT_COLUMNS, "run"), rejects_path,
                         ["snapshot_date", "run"])
    return SnapshotWrite(int(metrics.get("accepted", 0) or 0), rejected)


def read_snapshots(spark: SparkSession, path: str, as_of: datetime | None = None) -> DataFrame | None:
    """All snapshots, or only the one of ``as_of``, which reads no other run's pieces."""
    if not paths.has_data_files(spark, path):
        return None
    stored = spark.read.schema(f"{SNAPSHOT_SCHEMA}, run string, attempt int").parquet(path)
    if as_of is not None:
        instant = times.to_utc_datetime(as_of)
        stored = stored.where((F.col("snapshot_date") == F.lit(instant.date())) & (F.col("run") == f"{instant:%Y%m%dT%H%M%S%f}"))
    newest = stored.groupBy("run").agg(F.max("attempt").alias("attempt"))
    return stored.join(newest, ["run", "attempt"]).where("appid is not null").select(*SNAPSHOT_COLUMNS)
