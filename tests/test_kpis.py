"""KPI and catalog jobs against their reference SQL, on the bundled and the odd tables."""

import pytest

from atalaya.plans import kpis
from conftest import assert_same, data_dir, duck

CASES = [
    (kpis.kpi_by_genre, kpis.KPI_BY_GENRE_SQL),
    (kpis.kpi_by_decade, kpis.KPI_BY_DECADE_SQL),
    (kpis.stack_kpi_dimensions, kpis.STACK_KPI_DIMENSIONS_SQL),
    (kpis.validate_summary_rows, kpis.VALIDATE_SUMMARY_ROWS_SQL),
    (kpis.upsert_summary, kpis.UPSERT_SUMMARY_SQL),
    (kpis.daily_kpi_summary, kpis.DAILY_KPI_SUMMARY_SQL),
    (kpis.summary_rows_by_dimension, kpis.SUMMARY_ROWS_BY_DIMENSION_SQL),
    (kpis.kpi_day_over_day, kpis.KPI_DAY_OVER_DAY_SQL),
    (kpis.catalog_star_view, kpis.CATALOG_STAR_VIEW_SQL),
    (kpis.catalog_one_row_per_game, kpis.CATALOG_ONE_ROW_PER_GAME_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    path = data_dir(folder)
    assert_same(job(spark, path), duck(path), sql)
