"""Data-quality operators: per-dataset counts and newest event times, growth, freshness and
batch-present checks, the consolidated report and gate, the count history and silence gaps.

Each dataset is measured by its own one-row aggregate (count and newest time in one pass),
so one unreadable dataset fails only its own checks.  Everything after measuring works on
small per-dataset tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atalaya.functions import times

# Datasets checked, in report order.
DATASETS = ("eventos_juegos", "eventos_foro", "logs_servidor", "sensores_servidores", "actividad_enriquecida")
FRESHNESS_LIMIT_MINUTES = 30
GATE_THRESHOLD = 2

# Verdict texts written into the report (the em dash is U+2014).
GROWING_TEXT = "creciendo"
UNCHANGED_TEXT = "SIN CAMBIOS desde la última corrida"
UNREADABLE_TEXT = "índice no accesible"
EMPTY_TEXT = "índice vacío"
FRESH_TEXT = "fresco"
STALE_TEXT = "DATO VIEJO — generador posiblemente detenido"
GROWTH_PREFIX = "CONTEO — "
FRESHNESS_PREFIX = "FRESCURA — "
BATCH_PROBLEM = "BATCH — dw.kpi_resumen_juegos no se actualizó hoy"

MEASURE_SCHEMA = "dataset string, position int, status string, row_count bigint, latest_event_ts timestamp"


@dataclass(frozen=True)
class Measure:
    dataset: str
    position: int
    status: str            # readable, empty or unreadable
    row_count: int | None
    latest_event_ts: datetime | None


def measure_datasets(spark: SparkSession,
                     resolvers: dict[str, Callable[[], object]],
                     datasets: tuple[str, ...] = DATASETS) -> DataFrame:
    """Measure each configured dataset separately: status, row count and newest event time.

    ``resolvers[name]()`` returns the dataset's events as ``(event_ts)`` rows (null time
    for events whose time did not parse), or an already measured ``(count, newest time)``
    pair, or None when the dataset does not exist.  Each
    dataset runs as its own one-row aggregate inside its own error handler, so a corrupt
    file fails that dataset only; the datasets are measured as concurrent Spark jobs.
    Only one small row per dataset reaches the driver.
    """
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=max(1, len(datasets))) as pool:
        futures = [pool.submit(_measure_one, name, position, resolvers.get(name))
                   for position, name in enumerate(datasets, start=1)]
        rows = [f.result() for f in futures]
    return spark.createDataFrame([(m.dataset, m.position, m.status, m.row_count, m.latest_event_ts)
                                  for m in rows], MEASURE_SCHEMA)


def _measure_one(name: str, position: int, resolver: Callable[[], object] | None) -> Measure:
    try:
        got = resolver() if resolver is not None else None
        if got is None:
            return Measure(name, position, "empty", 0, None)
        if isinstance(got, tuple):
            n, latest = got
        else:
            row = got.agg(F.count(F.lit(1)).alias("n"), F.max(F.unix_micros("event_ts")).alias("t")).first()
            n, latest = row["n"], times.utc_instant(row["t"])
    except Exception:
        return Measure(name, position, "unreadable", None, None)
    n = int(n)
    return Measure(name, position, "readable" if n > 0 else "empty", n, latest)


def dataset_row_counts(measures: DataFrame) -> DataFrame:
    return measures.select("dataset", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


def latest_event_time(measures: DataFrame) -> DataFrame:
    return measures.select("dataset", "latest_event_ts")


def previous_counts(state: DataFrame, as_of: datetime) -> DataFrame:
    """Each dataset's count saved by the latest run strictly before ``as_of``."""
    earlier = state.where(F.col("as_of") < times.instant_literal(as_of))
    return (earlier.groupBy("dataset")
            .agg(F.max_by("row_count", "as_of").alias("previous_count")))


def _growth_verdict(df: DataFrame, current: str, previous: str) -> DataFrame:
    cur, prev = F.col(current), F.col(previous)
    return (df.withColumn("ok", (cur > prev) | (prev == 0))
            .withColumn("status", F.when(cur > prev, "growing").when(cur == prev, "unchanged")
                        .otherwise("shrunk")))


def check_growth(measures: DataFrame, state: DataFrame, as_of: datetime) -> DataFrame:
    """Flag datasets whose count did not grow since the previous saved count."""
    joined = measures.join(previous_counts(state, as_of), "dataset", "left")
    unreadable = F.col("status") == "unreadable"
    base = joined.select(
        "position", "dataset", unreadable.alias("unreadable"),
        F.coalesce("previous_count", F.lit(0)).cast("bigint").alias("previous_count"),
        F.when(~unreadable, F.coalesce("row_count", F.lit(0))).cast("bigint").alias("current_count"))
    cur, prev, bad = F.col("current_count"), F.col("previous_count"), F.col("unreadable")
    return base.select(
        "position", "dataset", "previous_count", "current_count",
        F.when(bad, F.lit(False)).otherwise((cur > prev) | (prev == 0)).alias("ok"),
        F.when(bad, F.lit("unreadable")).when(cur > prev, F.lit("growing"))
        .when(cur == prev, F.lit("unchanged")).otherwise(F.lit("shrunk")).alias("status"),
        F.when(bad, F.lit(UNREADABLE_TEXT)).when(cur > prev, F.lit(GROWING_TEXT))
        .otherwise(F.lit(UNCHANGED_TEXT)).alias("detalle"))


def check_freshness(measures: DataFrame, as_of: datetime,
                    limit_minutes: int = FRESHNESS_LIMIT_MINUTES) -> DataFrame:
    """Flag datasets whose newest event is older than the limit at ``as_of``."""
    now = times.instant_literal(as_of)
    age_micros = F.unix_micros(now) - F.unix_micros("latest_event_ts")
    has_time = F.col("latest_event_ts").isNotNull()
    unreadable = F.col("status") == "unreadable"
    ok = F.when(unreadable | ~has_time, F.lit(False)).otherwise(age_micros <= F.lit(limit_minutes * 60_000_000))
    detalle = (F.when(unreadable, F.lit(UNREADABLE_TEXT)).when(~has_time, F.lit(EMPTY_TEXT))
               .when(ok, F.lit(FRESH_TEXT)).otherwise(F.lit(STALE_TEXT)))
    return measures.select("position", "dataset", "latest_event_ts",
                           F.when(has_time, times.minutes_between_rounded(now, "latest_event_ts", 1))
                           .alias("antiguedad_min"),
                           ok.alias("ok"), detalle.alias("detalle"))


def check_batch_present(summary: DataFrame | None, as_of: datetime) -> DataFrame:
    """Whether the KPI summary has rows dated the run's UTC day; unreadable counts as absent."""
    spark = SparkSession.getActiveSession()
    run_date = times.to_utc_datetime(as_of).date()
    try:
        if summary is None:
            raise FileNotFoundError("summary table")
        n = summary.where(F.col("fecha_calculo") == F.lit(run_date)).agg(F.count(F.lit(1)).alias("n")).first()["n"]
        row = (int(n), int(n) > 0)
    except Exception:
        row = (None, False)
    return spark.createDataFrame([row], "filas_hoy bigint, ok boolean")


def quality_report(growth: DataFrame, freshness: DataFrame, batch: DataFrame) -> DataFrame:
    """Failed checks as one ordered list (growth, freshness, batch; datasets in configured
    order), its size, and the one-line report ('OK' when nothing failed)."""
    problems = (growth.where(~F.col("ok")).select(
                    F.lit(1).alias("check"), "position",
                    F.concat(F.lit(GROWTH_PREFIX), "dataset", F.lit(": "), "detalle").alias("msg"))
                .unionByName(freshness.where(~F.col("ok")).select(
                    F.lit(2).alias("check"), "position",
                    F.concat(F.lit(FRESHNESS_PREFIX), "dataset", F.lit(": "), "detalle").alias("msg")))
                .unionByName(batch.where(~F.coalesce(F.col("ok"), F.lit(False))).select(
                    F.lit(3).alias("check"), F.lit(0).alias("position"), F.lit(BATCH_PROBLEM).alias("msg"))))
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("check", "position", "msg"))), lambda s: s["msg"])
    listed = problems.agg(ordered.alias("problems"))
    return listed.select(
        "problems", F.size("problems").cast("int").alias("problem_count"),
        F.when(F.size("problems") == 0, F.lit("OK")).otherwise(F.array_join("problems", "; ")).alias("report"))


def quality_gate(report: DataFrame, threshold: int = GATE_THRESHOLD) -> DataFrame:
    return report.select("problem_count", F.lit(threshold).cast("int").alias("threshold"),
                         (F.col("problem_count") >= threshold).alias("failed"))


def count_history_state(state: DataFrame, measures: DataFrame, as_of: datetime) -> DataFrame:
    """The count history after a run: earlier runs' rows plus this run's counts of readable
    (or empty) datasets; rerunning the same ``as_of`` replaces that run's rows."""
    ts = times.instant_literal(as_of)
    kept = state.where(F.col("as_of") != ts).select("dataset", "as_of", "row_count")
    new = (measures.where(F.col("status") != "unreadable")
           .select("dataset", ts.alias("as_of"), F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))
    return kept.unionByName(new)


def growth_check_replay(state: DataFrame) -> DataFrame:
    """The growth check replayed over the whole saved history, run by run."""
    w = Window.partitionBy("dataset").orderBy("as_of")
    with_prev = state.withColumn("previous_count",
                                 F.coalesce(F.lag("row_count").over(w), F.lit(0)).cast("bigint"))
    return _growth_verdict(with_prev, "row_count", "previous_count").select(
        "dataset", "as_of", "previous_count", "row_count", "ok", "status")


def feed_silence_gaps(times_by_family: DataFrame, gap_minutes: int = FRESHNESS_LIMIT_MINUTES) -> DataFrame:
    """Periods longer than ``gap_minutes`` with no event, per family, over the whole history.

    Times are bucketed by the gap length: two times in one bucket are less than a gap
    apart, so every gap lies between the last time of a non-empty bucket and the first
    time of the next one.  The exact answer thus needs only a partial aggregate per
    bucket and a window over the small per-bucket table, never a sort of all events.
    """
    step = gap_minutes * 60_000_000
    micros = F.unix_micros("event_ts")
    buckets = (times_by_family.where(F.col("event_ts").isNotNull())
               .groupBy("family", F.floor(micros / F.lit(step)).alias("bucket"))
               .agg(F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts")))
    w = Window.partitionBy("family").orderBy("bucket")
    pairs = buckets.select("family", F.col("last_ts").alias("gap_start"),
                           F.lead("first_ts").over(w).alias("gap_end"))
    gaps = pairs.where(F.col("gap_end").isNotNull()).withColumn(
        "gap_minutes", times.minutes_between("gap_end", "gap_start"))
    return gaps.where(F.col("gap_minutes") > F.lit(float(gap_minutes)))
