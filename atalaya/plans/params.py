"""Run parameters of the bundled jobs, overridable per session with ``atalaya.<name>`` settings.

The run instant never comes from the clock: a job is a function of its inputs and
``as_of``, so reruns give the same result.  The default instant is the close of the
September 2026 feed span, the next ten-minute quality run after the last saved count.
The enrichment has an instant of its own, a week earlier: its window has no upper bound, so a run
over a finished history ranks a full set of games.  Setting ``atalaya.as_of`` alone moves both.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace
from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession

from atalaya.functions.times import to_utc_datetime

DEFAULT_AS_OF = "2026-10-01T00:00:00Z"


@dataclass(frozen=True)
class RunParams:
    as_of: datetime = to_utc_datetime(DEFAULT_AS_OF)
    activity_as_of: datetime = to_utc_datetime(DEFAULT_AS_OF) - timedelta(days=7)
    window_minutes: int = 5                  # enrichment and genre roll-up window
    top_k: int = 100                         # busiest games kept per feed
    backfill_window_minutes: int = 5         # exact window slots of the backfill
    backfill_days: int = 7                   # backfill period ends at as_of
    stream_window_minutes: int = 5           # tumbling event-time windows
    sliding_length_minutes: int = 15
    sliding_slide_minutes: int = 5
    freshness_minutes: int = 30
    gate_threshold: int = 2
    bucket_minutes: int = 60                 # dashboard panel buckets
    late_seconds: int = 300                  # lateness threshold of the arrival report
    gap_minutes: int = 30                    # feed silence threshold
    upsert_date: date = date(2026, 9, 30)    # date the standalone upsert rewrites
    replay_start: datetime = to_utc_datetime("2026-08-01T00:00:00Z")
    replay_end: datetime = to_utc_datetime(DEFAULT_AS_OF)
    replay_every_minutes: int = 5            # time between the replayed runs
    document_batch: int = 5000               # forum documents ingested at a time from a backlog
    heavy_support: float = 0.01
    heavy_error: float = 0.001

    @property
    def run_date(self) -> date:
        return self.as_of.date()

    @property
    def backfill_period(self) -> tuple[datetime, datetime]:
        return self.as_of - timedelta(days=self.backfill_days), self.as_of

    @property
    def snapshot_instants(self) -> list[datetime]:
        """Run instants of the snapshot series: two earlier days, the run, and a rerun."""
        day = timedelta(days=1)
        return [self.activity_as_of - 2 * day, self.activity_as_of - day, self.activity_as_of, self.activity_as_of - day]


def from_session(spark: SparkSession) -> RunParams:
    """Defaults, overridden by any ``atalaya.<field>`` setting in the session."""
    params = RunParams()
    changes = {}
    for f in fields(RunParams):
        raw = spark.conf.get(f"atalaya.{f.name}", None)
        if raw is None:
            continue
        current = getattr(params, f.name)
        if isinstance(current, datetime):
            changes[f.name] = to_utc_datetime(raw)
        elif isinstance(current, date):
            changes[f.name] = date.fromisoformat(raw)
        else:
            changes[f.name] = type(current)(raw)
    if "as_of" in changes:
        changes.setdefault("activity_as_of", changes["as_of"])
    return replace(params, **changes)
