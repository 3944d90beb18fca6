"""Dashboard reports against their reference SQL, and the approximate summaries against
exact brute-force answers within their stated error."""

import math

import pytest
from pyspark.sql import functions as F

from atalaya.plans import dashboards as D
from conftest import assert_same, data_dir, duck

CASES = [
    (D.panel_by_source, D.PANEL_BY_SOURCE_SQL),
    (D.system_health_kpi, D.SYSTEM_HEALTH_KPI_SQL),
    (D.avg_cpu_gauge, D.AVG_CPU_GAUGE_SQL),
    (D.server_status_timeline, D.SERVER_STATUS_TIMELINE_SQL),
    (D.latest_server_state, D.LATEST_SERVER_STATE_SQL),
    (D.events_by_country, D.EVENTS_BY_COUNTRY_SQL),
    (D.forum_interactions_by_type, D.FORUM_INTERACTIONS_BY_TYPE_SQL),
    (D.error_rate_by_game, D.ERROR_RATE_BY_GAME_SQL),
    (D.game_server_load, D.GAME_SERVER_LOAD_SQL),
    (D.late_arrival_report, D.LATE_ARRIVAL_REPORT_SQL),
    (D.log_clock_skew_check, D.LOG_CLOCK_SKEW_CHECK_SQL),
    (D.game_daily_overview, D.GAME_DAILY_OVERVIEW_SQL),
    (D.server_outage_episodes, D.SERVER_OUTAGE_EPISODES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    path = data_dir(folder)
    assert_same(job(spark, path), duck(path), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_users_within_five_percent_and_exact_when_small(spark, folder):
    path = data_dir(folder)
    exact = dict(duck(path).execute(
        "SELECT appid, count(DISTINCT usuario_id) FROM eventos_foro WHERE appid IS NOT NULL GROUP BY appid").fetchall())
    est = {r.appid: r.est_users for r in D.approx_distinct_forum_users(spark, path).collect()}
    assert set(est) == set(exact)
    for appid, true in exact.items():
        if true < 100:
            assert est[appid] == true
        else:
            assert abs(est[appid] - true) <= 0.05 * true


def _rank_ok(values, returned, q):
    values = sorted(values)
    n = len(values)
    tol = max(1, math.ceil(0.01 * n))
    lo = sum(1 for v in values if v < returned)
    hi = sum(1 for v in values if v <= returned)
    return returned in values and lo - tol <= q * n <= hi + tol


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ping_percentiles_within_rank_error(spark, folder):
    path = data_dir(folder)
    from atalaya.operators import feeds
    lines = feeds.well_formed_log_lines(spark.read.parquet(f"{path}/logs_servidor.parquet"))
    pings = {}
    for r in lines.where(F.col("appid").isNotNull() & F.col("ping_ms").isNotNull()).select("appid", "ping_ms").collect():
        pings.setdefault(r.appid, []).append(r.ping_ms)
    got = D.approx_ping_percentiles(spark, path).collect()
    assert len(got) == len(pings)
    for r in got:
        assert r.lines == len(pings[r.appid])
        assert _rank_ok(pings[r.appid], r.p50_ping, 0.5)
        assert _rank_ok(pings[r.appid], r.p95_ping, 0.95)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latency_percentiles_within_rank_error(spark, folder):
    path = data_dir(folder)
    rows = duck(path).execute("SELECT DISTINCT * FROM sensores_servidores WHERE latencia_ms IS NOT NULL").fetchdf()
    got = D.approx_sensor_latency_percentiles(spark, path).collect()
    assert len(got) == rows["servidor_id"].nunique()
    for r in got:
        values = rows.loc[rows["servidor_id"] == r.servidor_id, "latencia_ms"].tolist()
        assert r.readings == len(values)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(values, v, q)
