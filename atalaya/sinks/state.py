"""Small run-keyed state tables: the count history and the ingest position log.

State is partitioned by run, so a retried run overwrites its own entry and a reader
takes the latest committed entry.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atalaya import paths
from atalaya.functions import times
from atalaya.sinks.datasets import write_partitions

COUNT_STATE_SCHEMA = "dataset string, as_of timestamp, row_count bigint"
RUN_KEY_FORMAT = "yyyyMMdd'T'HHmmssSSSSSS"
SEED_RUN = "0-seed"


def run_key(ts_col) -> F.Column:
    return F.date_format(ts_col, RUN_KEY_FORMAT)


class CountHistory:
    """Saved row counts per (dataset, run instant), partitioned by run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def read(self) -> DataFrame:
        """One count per (dataset, run instant); a run's newest entry wins over older ones and seeded rows."""
        if not paths.has_data_files(self.spark, self.path):
            return self.spark.createDataFrame([], COUNT_STATE_SCHEMA)
        entries = self.spark.read.parquet(self.path).withColumn("run", F.col("run").cast("string"))
        newest = entries.groupBy("run").agg(F.max("attempt").alias("attempt"))
        return (entries.join(newest, ["run", "attempt"]).groupBy("dataset", "as_of")
                .agg(F.max_by("row_count", "run").alias("row_count")))

    def _save(self, rows: DataFrame, run: str) -> None:
        """Add an entry for ``run`` that stands for its earlier ones; it appears in one step."""
        attempts = [int(name.split("=")[1]) for name in paths.folders(self.spark, f"{self.path}/run={run}")]
        entry = rows.withColumn("run", F.lit(run)).withColumn("attempt", F.lit(max(attempts, default=0) + 1))
        write_partitions(entry, self.path, ["run", "attempt"])

    def seed(self, rows: DataFrame) -> None:
        """Load existing history rows (for example a table kept by an earlier system) as one
        partition that sorts before every run key."""
        self._save(rows.select("dataset", "as_of", "row_count"), SEED_RUN)

    def save_run(self, counts: DataFrame, as_of: datetime) -> None:
        """Replace the entry of run ``as_of`` with ``counts`` (dataset, row_count)."""
        rows = counts.select("dataset", times.instant_literal(as_of).alias("as_of"),
                             F.col("row_count").cast("bigint").alias("row_count"))
        self._save(rows, f"{times.to_utc_datetime(as_of):%Y%m%dT%H%M%S%f}")


@dataclass(frozen=True)
class Position:
    committed: str | None          # last committed position (text form)
    pending: DataFrame | None      # entry rows of an unfinished run, if any
    pending_as_of: datetime | None
    next_seq: int


class PositionLog:
    """Read positions of an incremental feed, logged before and after each run.

    A run first logs its planned range as pending, writes its rows, then logs the range as
    committed.  A run that stopped in between is found pending and is replayed over the
    same range with the same ingest instant, so its rows are rewritten, not duplicated.
    ``part`` distinguishes per-file positions of the log feed; other feeds use ''.
    """

    def __init__(self, spark: SparkSession, path: str, feed: str):
        self.spark, self.path, self.feed = spark, path, feed

    def _entry(self, seq: int, status: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/feed={self.feed}/entry={seq:012d}-{status}")

    def _last(self) -> dict[str, int]:
        """The newest entry of each status, from the entries' names alone."""
        names = (name.removeprefix("entry=").rsplit("-", 1) for name in paths.folders(self.spark, f"{self.path}/feed={self.feed}"))
        return {status: int(seq) for seq, status in sorted(names)}

    def state(self) -> Position:
        last = self._last()
        pending, done = last.get("pending", 0), last.get("committed", 0)
        committed = self._entry(done, "committed").agg(F.max("hi").alias("hi")).first()["hi"] if done else None
        if pending > done:
            entry = self._entry(pending, "pending")
            as_of = entry.agg(F.max(F.unix_micros("as_of"))).first()[0]
            return Position(committed, entry, times.utc_instant(as_of), pending)
        return Position(committed, None, None, done + 1)

    def committed_parts(self) -> DataFrame:
        """Latest committed ``hi`` per part (per-file offsets of the log feed), all held by the last committed entry."""
        done = self._last().get("committed", 0)
        return self._entry(done, "committed").select("part", "hi") if done else self.spark.createDataFrame([], "part string, hi string")

    def record(self, seq: int, status: str, as_of: datetime, ranges: DataFrame) -> None:
        """Write the log entry ``seq`` with ``ranges`` rows (part, lo, hi).

        A committed entry also takes over the parts of the one before, so that readers need no older entry.
        """
        rows = ranges.select(F.col("part").cast("string").alias("part"), F.col("lo").cast("string").alias("lo"),
                             F.col("hi").cast("string").alias("hi"))
        if status == "committed":
            earlier = self.committed_parts().join(rows.select("part"), "part", "left_anti")
            rows = rows.unionByName(earlier, allowMissingColumns=True)
        entry = rows.select(F.lit(self.feed).alias("feed"), F.lit(f"{seq:012d}-{status}").alias("entry"),
                            F.lit(seq).cast("bigint").alias("seq"), times.instant_literal(as_of).alias("as_of"), "lo", "hi", "part")
        write_partitions(entry, self.path, ["feed", "entry"])
