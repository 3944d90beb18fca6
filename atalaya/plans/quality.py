"""Quality job: growth, freshness and batch-present checks over every configured dataset,
one saved report, counts saved for the next run, and a gate that fails the run at two or
more problems (after the report is saved).

Each dataset is resolved and measured on its own, so one unreadable dataset fails only its
own checks.  Counts are saved keyed by run instant, so a retried run replaces its own
entry and never compares against itself.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atalaya import paths, session
from atalaya.operators import feeds as FD
from atalaya.operators import quality as Q
from atalaya.functions import times
from atalaya.plans.common import start, table, warehouse_root
from atalaya.sinks.datasets import read_daily, write_partitions
from atalaya.sinks.snapshots import read_snapshots
from atalaya.sinks.state import CountHistory, run_key
from atalaya.sinks.summary import SummaryTable
from atalaya.sources import tables


class QualityGateFailed(RuntimeError):
    """Two or more problems were found; the report was saved before this was raised."""


def _family_events(family: str, raw: DataFrame) -> DataFrame:
    """One row per event a family holds after ingest, with its parsed time (null on failure)."""
    if family == "eventos_juegos":
        return raw.select(times.parse_local_time("fecha_evento").alias("event_ts"))
    if family == "eventos_foro":
        return FD.distinct_documents(raw.select("_id", "fecha_evento")).select(
            times.parse_iso_instant("fecha_evento").alias("event_ts"))
    if family == "logs_servidor":
        return FD.well_formed_log_lines(raw).select(times.parse_local_time("fecha_log").alias("event_ts"))
    if family == "sensores_servidores":
        return FD.sensor_event_rows(raw).select("event_ts")
    raise ValueError(family)


def dataset_resolvers(spark: SparkSession, folder: str) -> dict[str, Callable[[], DataFrame | None]]:
    """How to read each configured dataset's events from a folder of raw tables; a dataset
    without a table resolves to None (empty)."""
    def resolver(name: str) -> Callable[[], DataFrame | None]:
        def resolve() -> DataFrame | None:
            if not tables.table_exists(spark, folder, name):
                return None
            raw = tables.read_table(spark, folder, name)
            if name in FD.FAMILIES:
                return _family_events(name, raw)
            return raw.select(F.col("snapshot_ts").alias("event_ts"))
        return resolve
    return {name: resolver(name) for name in Q.DATASETS}


def _summary_or_none(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        df = table(spark, folder, "kpi_resumen_juegos")
        df.schema
        return df
    except Exception:
        return None


@dataclass
class QualityRun:
    result: DataFrame
    report: DataFrame
    growth: DataFrame
    freshness: DataFrame
    batch: DataFrame
    failed: bool

    def raise_if_failed(self) -> None:
        if self.failed:
            raise QualityGateFailed(self.report.first()["report"])


def run_quality(spark: SparkSession, measures: DataFrame, history: CountHistory, summary: DataFrame | None,
                as_of: datetime, report_path: str | None, limit_minutes: int = Q.FRESHNESS_LIMIT_MINUTES,
                threshold: int = Q.GATE_THRESHOLD) -> QualityRun:
    """Checks, report and gate for one run; saves counts and the report before gating."""
    measures = measures.cache()
    growth = Q.check_growth(measures, history.read(), as_of).cache()
    freshness = Q.check_freshness(measures, as_of, limit_minutes).cache()
    batch = Q.check_batch_present(summary, as_of).cache()
    report = Q.quality_report(growth, freshness, batch).cache()
    row = report.first()
    history.save_run(measures.where(F.col("status") != "unreadable")
                     .select("dataset", F.coalesce("row_count", F.lit(0)).alias("row_count")), as_of)
    if report_path:
        saved = report.select(F.lit(as_of).cast("timestamp").alias("as_of"), "report", "problem_count")
        write_partitions(saved.withColumn("run", run_key("as_of")), report_path, ["run"])
    failed = row["problem_count"] >= threshold
    result = spark.createDataFrame([(as_of, row["report"], row["problem_count"], failed)],
                                   "as_of timestamp, report string, problem_count int, failed boolean")
    return QualityRun(result, report, growth, freshness, batch, failed)


# ---------------------------------------------------------------- jobs of (spark, folder)

def _measures(spark: SparkSession, folder: str) -> DataFrame:
    start(spark)
    return Q.measure_datasets(spark, dataset_resolvers(spark, folder))


def _state(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "conteos_indices").select("dataset", "as_of", "row_count")


def scan_sources_tolerant(spark: SparkSession, folder: str) -> DataFrame:
    return _measures(spark, folder).select("dataset", "position", "status",
                                           F.when(F.col("status") == "empty", F.lit(0))
                                           .otherwise(F.col("row_count")).cast("bigint").alias("row_count"))


def dataset_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.dataset_row_counts(_measures(spark, folder))


def latest_event_time(spark: SparkSession, folder: str) -> DataFrame:
    return Q.latest_event_time(_measures(spark, folder))


def check_growth(spark: SparkSession, folder: str) -> DataFrame:
    p = start(spark)
    return Q.check_growth(_measures(spark, folder), _state(spark, folder), p.as_of).drop("position")


def check_freshness(spark: SparkSession, folder: str) -> DataFrame:
    p = start(spark)
    return Q.check_freshness(_measures(spark, folder), p.as_of, p.freshness_minutes).drop("position")


def check_batch_present(spark: SparkSession, folder: str) -> DataFrame:
    p = start(spark)
    return Q.check_batch_present(_summary_or_none(spark, folder), p.as_of)


def _report(spark: SparkSession, folder: str) -> DataFrame:
    p = start(spark)
    measures = _measures(spark, folder)
    return Q.quality_report(Q.check_growth(measures, _state(spark, folder), p.as_of),
                            Q.check_freshness(measures, p.as_of, p.freshness_minutes),
                            Q.check_batch_present(_summary_or_none(spark, folder), p.as_of))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The consolidated report, saved as the latest report, and returned."""
    p = start(spark)
    report = _report(spark, folder)
    root = warehouse_root(spark)
    path = f"{root}/_state/latest_report" if root else session.new_work_dir(spark, "quality-report")
    saved = report.select(F.lit(p.as_of).cast("timestamp").alias("as_of"), "problems", "problem_count", "report")
    write_partitions(saved.withColumn("run", run_key("as_of")), path, ["run"])
    latest = spark.read.parquet(path).where(F.col("as_of") == times.instant_literal(p.as_of))
    return latest.select("problems", "problem_count", "report")


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The gate's verdict on a report that is saved first; the command line ends with a failure when it failed."""
    p = start(spark)
    return Q.quality_gate(quality_report(spark, folder), p.gate_threshold)


def count_history_state(spark: SparkSession, folder: str) -> DataFrame:
    """The count history after one run at ``as_of``, over a copy of the stored history."""
    p = start(spark)
    history = CountHistory(spark, session.new_work_dir(spark, "conteos_indices"))
    history.seed(_state(spark, folder).where(F.col("as_of") != F.lit(p.as_of).cast("timestamp")))
    measures = _measures(spark, folder)
    history.save_run(measures.where(F.col("status") != "unreadable")
                     .select("dataset", F.coalesce("row_count", F.lit(0)).alias("row_count")), p.as_of)
    return history.read()


def quality_run(spark: SparkSession, folder: str) -> QualityRun:
    """The whole quality run, with its outcome.

    With a configured warehouse it measures the ingested datasets from metadata, reads the
    warehouse's summary table and keeps its own count history and reports there.  Otherwise
    it measures the raw feeds in ``folder`` against a copy of the stored count history.
    """
    p = start(spark)
    wh = warehouse_root(spark)
    if wh:
        history = CountHistory(spark, f"{wh}/_state/conteos_indices")
        measures = Q.measure_datasets(spark, ingested_resolvers(spark, wh))
        summary_path = f"{wh}/kpi_resumen_juegos"
        summary = (SummaryTable(spark, summary_path).read() if paths.has_data_files(spark, summary_path)
                   else _summary_or_none(spark, folder))
        return run_quality(spark, measures, history, summary, p.as_of, f"{wh}/_state/reports",
                           p.freshness_minutes, p.gate_threshold)
    root = session.new_work_dir(spark, "quality")
    history = CountHistory(spark, f"{root}/conteos_indices")
    history.seed(_state(spark, folder))
    return run_quality(spark, _measures(spark, folder), history, _summary_or_none(spark, folder), p.as_of,
                       f"{root}/reports", p.freshness_minutes, p.gate_threshold)


def quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The quality run's one-row result: instant, report, problem count and gate verdict."""
    return quality_run(spark, folder).result


def growth_check_replay(spark: SparkSession, folder: str) -> DataFrame:
    start(spark)
    return Q.growth_check_replay(_state(spark, folder))


def feed_silence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    p = start(spark)
    parts = [FD.parsed_event_times(f, table(spark, folder, f)).select(F.lit(f).alias("family"), "event_ts")
             for f in FD.FAMILIES]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return Q.feed_silence_gaps(stacked, p.gap_minutes)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _quality_sqls() -> dict[str, str]:
    from atalaya.plans import sqltext as S
    from atalaya.plans.params import RunParams
    p = RunParams()
    now = S.ts(p.as_of)
    limit_us = p.freshness_minutes * 60_000_000
    measures = (
        f"{S.DOCS_CTE}, {S.LINES_CTE}, {S.SENSORS_CTE}, "
        f"m AS (SELECT 'eventos_juegos' AS dataset, 1 AS position, count(*) AS n, max({S.local_ts('fecha_evento')}) AS t "
        f"FROM eventos_juegos UNION ALL SELECT 'eventos_foro', 2, count(*), max({S.iso_ts('fecha_evento')}) FROM docs "
        f"UNION ALL SELECT 'logs_servidor', 3, count(*), max({S.local_ts('fecha_log')}) FROM good "
        f"UNION ALL SELECT 'sensores_servidores', 4, count(*), max(event_ts) FROM sens "
        f"UNION ALL SELECT 'actividad_enriquecida', 5, 0, NULL), "
        f"prev AS (SELECT dataset, arg_max(row_count, as_of) AS pc FROM conteos_indices "
        f"WHERE as_of < {now} GROUP BY dataset), "
        f"g AS (SELECT m.dataset, m.position, CAST(coalesce(pc, 0) AS BIGINT) AS previous_count, "
        f"CAST(n AS BIGINT) AS current_count FROM m LEFT JOIN prev ON m.dataset = prev.dataset), "
        f"growth AS (SELECT *, current_count > previous_count OR previous_count = 0 AS ok, "
        f"CASE WHEN current_count > previous_count THEN 'growing' WHEN current_count = previous_count THEN 'unchanged' "
        f"ELSE 'shrunk' END AS status, CASE WHEN current_count > previous_count THEN 'creciendo' "
        f"ELSE 'SIN CAMBIOS desde la última corrida' END AS detalle FROM g), "
        f"fresh AS (SELECT dataset, position, t AS latest_event_ts, "
        f"CASE WHEN t IS NOT NULL THEN CAST(round(CAST(epoch_us({now}) - epoch_us(t) AS DECIMAL(20,0)) / "
        f"CAST(60000000 AS DECIMAL(20,0)), 1) AS DOUBLE) END AS antiguedad_min, "
        f"coalesce(epoch_us({now}) - epoch_us(t) <= {limit_us}, false) AS ok, "
        f"CASE WHEN t IS NULL THEN 'índice vacío' WHEN epoch_us({now}) - epoch_us(t) <= {limit_us} THEN 'fresco' "
        f"ELSE 'DATO VIEJO — generador posiblemente detenido' END AS detalle FROM m), "
        f"batch AS (SELECT count(*) AS filas_hoy, count(*) > 0 AS ok FROM kpi_resumen_juegos "
        f"WHERE fecha_calculo = {S.day(p.run_date)}), "
        f"probs AS (SELECT 1 AS c, position, 'CONTEO — ' || dataset || ': ' || detalle AS msg FROM growth WHERE NOT ok "
        f"UNION ALL SELECT 2, position, 'FRESCURA — ' || dataset || ': ' || detalle FROM fresh WHERE NOT ok "
        f"UNION ALL SELECT 3, 0, 'BATCH — dw.kpi_resumen_juegos no se actualizó hoy' FROM batch WHERE NOT ok), "
        f"rep AS (SELECT coalesce(list(msg ORDER BY c, position), []) AS problems, CAST(count(*) AS INTEGER) AS problem_count, "
        f"CASE WHEN count(*) = 0 THEN 'OK' ELSE string_agg(msg, '; ' ORDER BY c, position) END AS report FROM probs)"
    )
    return {
        "tolerant": (f"WITH {measures} SELECT dataset, CAST(position AS INTEGER) AS position, "
                     f"CASE WHEN n > 0 THEN 'readable' ELSE 'empty' END AS status, CAST(n AS BIGINT) AS row_count FROM m"),
        "counts": f"WITH {measures} SELECT dataset, CAST(n AS BIGINT) AS row_count FROM m",
        "latest": f"WITH {measures} SELECT dataset, t AS latest_event_ts FROM m",
        "growth": f"WITH {measures} SELECT dataset, previous_count, current_count, ok, status, detalle FROM growth",
        "fresh": f"WITH {measures} SELECT dataset, latest_event_ts, antiguedad_min, ok, detalle FROM fresh",
        "batch": f"WITH {measures} SELECT filas_hoy, ok FROM batch",
        "report": f"WITH {measures} SELECT problems, problem_count, report FROM rep",
        "gate": (f"WITH {measures} SELECT problem_count, CAST({p.gate_threshold} AS INTEGER) AS threshold, "
                 f"problem_count >= {p.gate_threshold} AS failed FROM rep"),
        "checks": (f"WITH {measures} SELECT {now} AS as_of, report, problem_count, "
                   f"problem_count >= {p.gate_threshold} AS failed FROM rep"),
        "history": (f"WITH {measures} SELECT dataset, timezone('UTC', as_of) AS as_of, row_count FROM conteos_indices "
                    f"WHERE timezone('UTC', as_of) <> {now} "
                    f"UNION ALL SELECT dataset, {now}, CAST(n AS BIGINT) FROM m"),
        "replay": ("WITH h AS (SELECT dataset, timezone('UTC', as_of) AS as_of, row_count, "
                   "CAST(coalesce(lag(row_count) OVER (PARTITION BY dataset ORDER BY as_of), 0) AS BIGINT) AS previous_count "
                   "FROM conteos_indices) SELECT dataset, as_of, previous_count, row_count, "
                   "row_count > previous_count OR previous_count = 0 AS ok, CASE WHEN row_count > previous_count "
                   "THEN 'growing' WHEN row_count = previous_count THEN 'unchanged' ELSE 'shrunk' END AS status FROM h"),
        "gaps": (f"WITH {S.DOCS_CTE}, {S.LINES_CTE}, {S.SENSORS_CTE}, "
                 f"t AS (SELECT 'eventos_juegos' AS family, {S.local_ts('fecha_evento')} AS ts FROM eventos_juegos "
                 f"UNION ALL SELECT 'eventos_foro', {S.iso_ts('fecha_evento')} FROM docs "
                 f"UNION ALL SELECT 'logs_servidor', {S.local_ts('fecha_log')} FROM good "
                 f"UNION ALL SELECT 'sensores_servidores', event_ts FROM sens), "
                 f"d AS (SELECT DISTINCT family, ts FROM t WHERE ts IS NOT NULL), "
                 f"n AS (SELECT family, ts AS gap_start, lead(ts) OVER (PARTITION BY family ORDER BY ts) AS gap_end FROM d) "
                 f"SELECT family, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 AS gap_minutes "
                 f"FROM n WHERE gap_end IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > {p.gap_minutes * 60_000_000}"),
    }


_SQL = _quality_sqls()
SCAN_SOURCES_TOLERANT_SQL = _SQL["tolerant"]
DATASET_ROW_COUNTS_SQL = _SQL["counts"]
LATEST_EVENT_TIME_SQL = _SQL["latest"]
CHECK_GROWTH_SQL = _SQL["growth"]
CHECK_FRESHNESS_SQL = _SQL["fresh"]
CHECK_BATCH_PRESENT_SQL = _SQL["batch"]
QUALITY_REPORT_SQL = _SQL["report"]
QUALITY_GATE_SQL = _SQL["gate"]
QUALITY_CHECKS_SQL = _SQL["checks"]
COUNT_HISTORY_STATE_SQL = _SQL["history"]
GROWTH_CHECK_REPLAY_SQL = _SQL["replay"]
FEED_SILENCE_GAPS_SQL = _SQL["gaps"]


def _partitions_newest_first(spark: SparkSession, path: str, column: str = "event_date") -> list[str] | None:
    """Values of the ``column=value`` partition folders, newest first (listing only)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    values = [s.getPath().getName().split("=", 1)[1] for s in fs.listStatus(root)
              if s.isDirectory() and s.getPath().getName().startswith(f"{column}=")]
    return sorted(values, reverse=True) if values else None


def ingested_resolvers(spark: SparkSession, warehouse_root: str) -> dict[str, Callable[[], object]]:
    """Measure the ingested daily datasets instead of the raw feeds.

    Rows are counted with ``count()`` on Parquet, which reads row-group footers only; the
    newest event time is the maximum within the newest ``event_date`` partition, found by
    listing folders, because an event's date partition is the date of its own time.
    Events whose time failed to parse carry the ingest instant and are skipped, walking
    back a day when the newest partition holds only such events.  Each run therefore reads
    metadata plus about one day of two columns, however long the history.
    """
    def resolver(name: str) -> Callable[[], DataFrame | None]:
        day_column, time_column = (("snapshot_date", "snapshot_ts") if name == "actividad_enriquecida"
                                   else ("event_date", "event_ts"))

        def resolve() -> DataFrame | None:
            path = f"{warehouse_root}/{name}"
            days = _partitions_newest_first(spark, path, day_column)
            if days is None:
                return None
            data = read_snapshots(spark, path) if name == "actividad_enriquecida" else read_daily(spark, path)
            total = data.count()
            parsed = ~F.col("ts_parse_failed") if "ts_parse_failed" in data.columns else F.lit(True)
            latest = None
            for day in days:
                latest = (data.where((F.col(day_column) == F.lit(day).cast("date")) & parsed)
                          .agg(F.max(time_column).alias("t")).first()["t"])
                if latest is not None:
                    break
            return total, latest
        return resolve
    return {name: resolver(name) for name in Q.DATASETS}

