"""Activity jobs against their reference SQL, on the bundled and the odd tables."""

import pytest

from atalaya.operators import activity as A
from atalaya.plans import enrichment as E
from conftest import assert_same, data_dir, duck

CASES = [
    (E.filter_trailing_window, E.FILTER_TRAILING_WINDOW_SQL),
    (E.activity_counts, E.ACTIVITY_COUNTS_SQL),
    (E.top_k_per_source, E.TOP_K_PER_SOURCE_SQL),
    (E.merge_source_counts, E.MERGE_SOURCE_COUNTS_SQL),
    (E.active_catalog_rows, E.ACTIVE_CATALOG_ROWS_SQL),
    (E.enrich_activity, E.ENRICH_ACTIVITY_SQL),
    (E.activity_enrichment, E.ACTIVITY_ENRICHMENT_SQL),
    (E.activity_snapshot_append, E.ACTIVITY_SNAPSHOT_APPEND_SQL),
    (E.activity_backfill_windows, E.ACTIVITY_BACKFILL_WINDOWS_SQL),
    (E.daily_game_activity, E.DAILY_GAME_ACTIVITY_SQL),
    (E.genre_activity_with_kpis, E.GENRE_ACTIVITY_WITH_KPIS_SQL),
    (E.activity_snapshot_history, E.ACTIVITY_SNAPSHOT_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    path = data_dir(folder)
    assert_same(job(spark, path), duck(path), sql)


def test_snapshot_history_closes_games_that_drop_out(spark):
    # Made-up snapshots: the second day starts after a gap, one row was appended twice, and names may be null.
    rows = [("2026-01-01 10:00:00", 1, 3, 1, "a"), ("2026-01-01 10:00:00", 2, 5, 0, None),
            ("2026-01-01 10:05:00", 1, 1, 1, "a2"), ("2026-01-01 10:05:00", 1, 1, 1, "a2"),
            ("2026-01-03 00:00:00", 2, 0, 4, "b")]
    snapshots = spark.createDataFrame(
        rows, "at string, appid bigint, eventos_mysql_ultimos_min bigint, eventos_foro_ultimos_min bigint, nombre_juego string"
    ).selectExpr("cast(at as timestamp) as snapshot_ts", "*")

    def history(df):
        return {tuple(r) for r in A.activity_snapshot_history(df).selectExpr(
            "date_format(snapshot_ts, 'dd HH:mm')", "appid", "nombre_juego", "eventos_mysql", "eventos_foro", "total",
            "change").collect()}

    earlier = {("01 10:00", 1, "a", 3, 1, 4, None), ("01 10:00", 2, None, 5, 0, 5, None),
               ("01 10:05", 1, "a2", 1, 1, 2, -2), ("01 10:05", 2, None, 0, 0, 0, -5)}
    assert history(snapshots) == earlier | {("03 00:00", 1, "a2", 0, 0, 0, -2), ("03 00:00", 2, "b", 0, 4, 4, 4)}
    assert history(snapshots.where("at < '2026-01-02'")) == earlier
    assert history(snapshots.limit(0)) == set()
