"""Daily KPI job and the catalog views it shares with enrichment.

The daily job computes KPIs per genre and per decade, validates each dimension's batch
against the summary table's rules, upserts each valid batch as one unit for the run
date, and reports today's rows per dimension.  A rejected dimension is not written and
fails the run after the other dimension has loaded.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atalaya import session
from atalaya.operators import warehouse as W
from atalaya.plans.common import start, table
from atalaya.sinks.summary import SummaryTable


class KpiRunFailed(RuntimeError):
    """At least one dimension's batch was rejected; the others were loaded."""


@dataclass
class KpiRun:
    table: DataFrame
    report: DataFrame
    rejected: dict[str, str] = field(default_factory=dict)

    def raise_if_failed(self) -> None:
        if self.rejected:
            raise KpiRunFailed(f"rejected dimensions: {sorted(self.rejected)}")


def run_daily_kpis(spark: SparkSession, fact: DataFrame, dim_genero: DataFrame, dim_fecha: DataFrame,
                   summary: SummaryTable, run_date: date) -> KpiRun:
    """Ensure the table, then validate and upsert the genre and decade batches for ``run_date``."""
    summary.ensure()
    rejected = summary.upsert_dimensions(W.stack_kpi_dimensions(fact, dim_genero, dim_fecha, run_date, narrow=False))
    current = summary.read()
    return KpiRun(current, W.summary_rows_by_dimension(current, run_date), rejected)


def _summary_copy(spark: SparkSession, folder: str, purpose: str) -> SummaryTable:
    """A fresh summary table seeded with the stored summary rows."""
    target = SummaryTable(spark, session.new_work_dir(spark, purpose))
    target.ensure()
    stored = table(spark, folder, "kpi_resumen_juegos")
    target.load(stored.select(*W.SUMMARY_COLUMNS))
    return target


# ---------------------------------------------------------------- jobs of (spark, folder)

def kpi_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    start(spark)
    return W.kpi_by_genre(table(spark, folder, "fact_juego_metricas"), table(spark, folder, "dim_genero"))


def kpi_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    start(spark)
    return W.kpi_by_decade(table(spark, folder, "fact_juego_metricas"), table(spark, folder, "dim_fecha"))


def _stacked(spark: SparkSession, folder: str, narrow: bool) -> DataFrame:
    p = start(spark)
    return W.stack_kpi_dimensions(table(spark, folder, "fact_juego_metricas"), table(spark, folder, "dim_genero"),
                                  table(spark, folder, "dim_fecha"), p.run_date, narrow)


def stack_kpi_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    return _stacked(spark, folder, narrow=True)


def validate_summary_rows(spark: SparkSession, folder: str) -> DataFrame:
    return W.validate_summary_rows(_stacked(spark, folder, narrow=False))


def upsert_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the genre KPIs dated ``upsert_date`` into a copy of the stored summary."""
    p = start(spark)
    target = _summary_copy(spark, folder, "upsert-summary")
    genre = W.kpi_by_genre(table(spark, folder, "fact_juego_metricas"), table(spark, folder, "dim_genero"), narrow=False)
    batch = W.as_summary_batch(genre.withColumn("dimension", F.lit("genero")), p.upsert_date)
    target.upsert(batch)
    return target.read()


def summary_rows_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    p = start(spark)
    return W.summary_rows_by_dimension(table(spark, folder, "kpi_resumen_juegos"), p.upsert_date)


def daily_kpi_run(spark: SparkSession, folder: str) -> KpiRun:
    """The daily run at ``as_of``, with its outcome: on the warehouse's summary table when a
    warehouse is configured, else on a copy of the stored summary."""
    from atalaya.plans.common import warehouse_root
    p = start(spark)
    root = warehouse_root(spark)
    target = SummaryTable(spark, f"{root}/kpi_resumen_juegos") if root else _summary_copy(spark, folder, "daily-kpis")
    return run_daily_kpis(spark, table(spark, folder, "fact_juego_metricas"), table(spark, folder, "dim_genero"),
                          table(spark, folder, "dim_fecha"), target, p.run_date)


def daily_kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The summary table after the daily run at ``as_of`` over a copy of the stored summary."""
    return daily_kpi_run(spark, folder).table


def kpi_day_over_day(spark: SparkSession, folder: str) -> DataFrame:
    start(spark)
    return W.kpi_day_over_day(table(spark, folder, "kpi_resumen_juegos"))


def catalog_star_view(spark: SparkSession, folder: str) -> DataFrame:
    start(spark)
    return W.catalog_star_view(table(spark, folder, "dim_juego"), table(spark, folder, "fact_juego_metricas"),
                               table(spark, folder, "dim_genero"))


def catalog_one_row_per_game(spark: SparkSession, folder: str) -> DataFrame:
    return W.catalog_one_row_per_game(catalog_star_view(spark, folder))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _kpi_sql(dim_table: str, key: str, category: str, narrow: bool = True) -> str:
    from atalaya.plans.sqltext import round_mean
    types = ("DECIMAL(10,2)", "DECIMAL(5,2)", "INTEGER") if narrow else ("DECIMAL(38,2)", "DECIMAL(38,2)", "BIGINT")
    return f"""SELECT CAST(categoria AS VARCHAR) AS categoria, CAST(total_juegos AS BIGINT) AS total_juegos,
  CAST({round_mean('sp', 'np', 2)} AS {types[0]}) AS precio_promedio,
  CAST({round_mean('sq', 'nq', 2)} AS {types[1]}) AS pct_pos_promedio,
  CAST({round_mean('sa', 'na', 0)} AS {types[2]}) AS avg_playtime_promedio
FROM (SELECT d.{category} AS categoria, count(*) AS total_juegos,
        CAST(sum(f.price * 100) AS HUGEINT) AS sp, count(f.price) AS np,
        CAST(sum(f.pct_pos_total) AS HUGEINT) * 100 AS sq, count(f.pct_pos_total) AS nq,
        CAST(sum(f.average_playtime_forever) AS HUGEINT) AS sa, count(f.average_playtime_forever) AS na
      FROM fact_juego_metricas f JOIN {dim_table} d ON f.{key} = d.{key}
      GROUP BY d.{category})"""


def _batch_sql(kpi_sql: str, dimension: str, run_date) -> str:
    from atalaya.plans.sqltext import day
    return (f"SELECT '{dimension}' AS dimension, categoria, CAST(total_juegos AS INTEGER) AS total_juegos, "
            f"precio_promedio, pct_pos_promedio, avg_playtime_promedio, {day(run_date)} AS fecha_calculo "
            f"FROM ({kpi_sql})")


def _violations_sql(batch_sql: str) -> str:
    return f"""WITH b AS ({batch_sql})
SELECT dimension, categoria, 'dimension_null' AS rule FROM b WHERE dimension IS NULL
UNION ALL SELECT dimension, categoria, 'dimension_length' FROM b WHERE length(dimension) > 20
UNION ALL SELECT dimension, categoria, 'categoria_null' FROM b WHERE categoria IS NULL
UNION ALL SELECT dimension, categoria, 'categoria_length' FROM b WHERE length(categoria) > 150
UNION ALL SELECT dimension, categoria, 'total_null' FROM b WHERE total_juegos IS NULL
UNION ALL SELECT dimension, categoria, 'precision' FROM b
  WHERE abs(precio_promedio) >= 100000000 OR abs(pct_pos_promedio) >= 1000
UNION ALL SELECT dimension, categoria, 'duplicate_key' FROM b
  GROUP BY dimension, categoria, fecha_calculo HAVING count(*) > 1"""


def _upsert_sql(batch_sqls: list[str]) -> str:
    """Stored summary with every batch key replaced; a batch with any violation is skipped."""
    valid = [f"SELECT * FROM ({b}) WHERE NOT EXISTS ({_violations_sql(b)})" for b in batch_sqls]
    batch = " UNION ALL ".join(valid)
    return f"""WITH batch AS ({batch})
SELECT s.dimension, s.categoria, s.total_juegos, s.precio_promedio, s.pct_pos_promedio,
       s.avg_playtime_promedio, s.fecha_calculo
FROM kpi_resumen_juegos s
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.dimension = s.dimension AND b.categoria = s.categoria
                  AND b.fecha_calculo = s.fecha_calculo)
UNION ALL SELECT * FROM batch"""


def _defaults():
    from atalaya.plans.params import RunParams
    return RunParams()


_RUN = _defaults()
KPI_BY_GENRE_SQL = _kpi_sql("dim_genero", "genero_key", "nombre_genero")
KPI_BY_DECADE_SQL = _kpi_sql("dim_fecha", "fecha_key", "decada")
STACK_KPI_DIMENSIONS_SQL = (_batch_sql(KPI_BY_GENRE_SQL, "genero", _RUN.run_date) + " UNION ALL "
                            + _batch_sql(KPI_BY_DECADE_SQL, "decada", _RUN.run_date))
VALIDATE_SUMMARY_ROWS_SQL = _violations_sql(
    _batch_sql(_kpi_sql("dim_genero", "genero_key", "nombre_genero", False), "genero", _RUN.run_date)
    + " UNION ALL " + _batch_sql(_kpi_sql("dim_fecha", "fecha_key", "decada", False), "decada", _RUN.run_date))
UPSERT_SUMMARY_SQL = _upsert_sql([_batch_sql(KPI_BY_GENRE_SQL, "genero", _RUN.upsert_date)])
DAILY_KPI_SUMMARY_SQL = _upsert_sql([_batch_sql(KPI_BY_GENRE_SQL, "genero", _RUN.run_date),
                                     _batch_sql(KPI_BY_DECADE_SQL, "decada", _RUN.run_date)])
SUMMARY_ROWS_BY_DIMENSION_SQL = (f"SELECT dimension, count(*) AS rows FROM kpi_resumen_juegos "
                                 f"WHERE fecha_calculo = DATE '{_RUN.upsert_date.isoformat()}' "
                                 f"GROUP BY dimension")
KPI_DAY_OVER_DAY_SQL = """WITH w AS (SELECT *,
    lag(fecha_calculo) OVER (PARTITION BY dimension, categoria ORDER BY fecha_calculo) AS prev_fecha,
    lag(total_juegos) OVER (PARTITION BY dimension, categoria ORDER BY fecha_calculo) AS pt,
    lag(precio_promedio) OVER (PARTITION BY dimension, categoria ORDER BY fecha_calculo) AS pp,
    lag(pct_pos_promedio) OVER (PARTITION BY dimension, categoria ORDER BY fecha_calculo) AS pq
  FROM kpi_resumen_juegos)
SELECT dimension, categoria, fecha_calculo, prev_fecha, CAST(total_juegos - pt AS INTEGER) AS total_juegos_delta,
  CAST(precio_promedio - pp AS DECIMAL(11,2)) AS precio_promedio_delta,
  CAST(pct_pos_promedio - pq AS DECIMAL(6,2)) AS pct_pos_promedio_delta
FROM w WHERE prev_fecha IS NOT NULL"""


def _catalog_sql(select: str) -> str:
    from atalaya.plans.sqltext import catalog_cte
    return f"WITH {catalog_cte()} {select}"


CATALOG_STAR_VIEW_SQL = _catalog_sql("SELECT * FROM star")
CATALOG_ONE_ROW_PER_GAME_SQL = _catalog_sql("SELECT * FROM one")
