"""Streaming jobs: final results against reference SQL, restarts over growing input, and
the heavy-hitter guarantees against exact counts."""

import pytest
from pyspark.sql import functions as F

from atalaya import session
from atalaya.plans import streams as ST
from atalaya.streaming import activity as SA
from atalaya.streaming import heavy_hitters as SH
from conftest import assert_same, data_dir, duck

CASES = [
    (ST.windowed_activity_stream, ST.WINDOWED_ACTIVITY_STREAM_SQL),
    (ST.sliding_activity_windows, ST.SLIDING_ACTIVITY_WINDOWS_SQL),
    (ST.sensor_health_stream, ST.SENSOR_HEALTH_STREAM_SQL),
    (ST.log_status_stream, ST.LOG_STATUS_STREAM_SQL),
    (ST.stream_forum_dedupe, ST.STREAM_FORUM_DEDUPE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    path = data_dir(folder)
    assert_same(job(spark, path), duck(path), sql)


def _halves(spark, folder, name, key):
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    keys = sorted(r[0] for r in df.select(key).distinct().collect())
    mid = keys[len(keys) // 2]
    return df, df.where(F.col(key) <= mid), df.where(F.col(key) > mid)


def test_restart_over_growing_feed_counts_each_event_once(spark, tmp_path):
    """Deliver half of each feed, run, deliver the rest (with re-delivered forum copies),
    run again from the same checkpoint: the counts equal one batch count over everything."""
    src = data_dir("sf0.001")
    feeds = tmp_path / "feeds"
    out = session.new_work_dir(spark, "restart-test")
    parts = {name: _halves(spark, src, name, key) for name, key in (("eventos_juegos", "id"), ("eventos_foro", "_id"))}
    for name, (_, first, _) in parts.items():
        first.coalesce(1).write.mode("append").parquet(str(feeds / name))
    assert SA.run_window_counts(spark, str(feeds), out, 5).count() > 0
    for name, (_, first, rest) in parts.items():
        second = rest.unionByName(first.limit(50)) if name == "eventos_foro" else rest
        second.coalesce(1).write.mode("append").parquet(str(feeds / name))
    after = SA.run_window_counts(spark, str(feeds), out, 5)
    want = duck(src).execute(
        ST.WINDOWED_ACTIVITY_STREAM_SQL.split(" SELECT window_start, window_start + INTERVAL")[0]
        + " SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, source, appid, events FROM c"
    ).fetchall()
    got = [tuple(r) for r in after.collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_guarantees(spark, folder):
    path = data_dir(folder)
    exact = dict(duck(path).execute(
        "SELECT appid, count(*) FROM eventos_juegos WHERE appid IS NOT NULL GROUP BY appid").fetchall())
    n = sum(exact.values())
    phi, eps = 0.01, 0.001
    got = {r.appid: r.est_events for r in ST.approx_top_games_stream(spark, path).collect()}
    for appid, true in exact.items():
        if true >= phi * n:
            assert appid in got
        if true < (phi - eps) * n:
            assert appid not in got
    for appid, est in got.items():
        assert exact[appid] - eps * n <= est <= exact[appid]


def test_heavy_hitter_merge_keeps_bound_with_tiny_capacity(spark):
    """Merging many batches into 3 counters still underestimates by at most N/4."""
    from atalaya.operators.approx import merge_heavy_hitters
    summary = spark.createDataFrame([], SH.SUMMARY_SCHEMA)
    truth = {}
    batches = [[1, 1, 1, 2, 3, 4], [1, 5, 5, 6, 7, 1], [8, 9, 1, 2, 2, 2]]
    for batch in batches:
        for a in batch:
            truth[a] = truth.get(a, 0) + 1
        counts = spark.createDataFrame([(a,) for a in batch], "appid bigint").groupBy("appid").agg(
            F.count(F.lit(1)).alias("count"))
        summary = spark.createDataFrame(merge_heavy_hitters(summary, counts, 3).collect(), SH.SUMMARY_SCHEMA)
    n = sum(truth.values())
    est = {r.appid: r["count"] for r in summary.collect()}
    assert len(est) <= 3
    for a, true in truth.items():
        assert true - n / 4 <= est.get(a, 0) <= true


def test_lateness_bound_emits_only_closed_windows(spark, tmp_path):
    """With a watermark, each closed window is written once with its full count; windows
    the watermark has not passed are held back.  The watermark follows the slower feed."""
    feeds_dir = tmp_path / "feeds"
    # Made-up in-order game events, three per five-minute window over one hour.
    rows = [(i, 1 + i % 2, "jugada", 1, f"2026-09-30 10:{(i * 20) // 60:02d}:{(i * 20) % 60:02d}", None, "ip")
            for i in range(180)]
    events = spark.createDataFrame(rows, "id bigint, appid bigint, evento string, cantidad int, fecha_evento string, "
                                         "pais string, ip_origen string")
    events.coalesce(1).write.parquet(str(feeds_dir / "eventos_juegos"))
    # Made-up forum documents, one per minute, each delivered twice.
    docs = [(f"{i:024x}", 3, "share", 1, "u", f"2026-09-30T15:{i:02d}:30Z", None) for i in range(60)]
    spark.createDataFrame(docs * 2, "_id string, appid bigint, tipo_interaccion string, usuario_id bigint, "
                                    "nombre_usuario string, fecha_evento string, comentario string"
                          ).coalesce(1).write.parquet(str(feeds_dir / "eventos_foro"))
    exact = {tuple(r[:4]): r.events for r in
             SA.run_window_counts(spark, str(feeds_dir), session.new_work_dir(spark, "w-exact"), 5).collect()}
    closed = {tuple(r[:4]): r.events for r in
              SA.run_window_counts(spark, str(feeds_dir), session.new_work_dir(spark, "w-late"), 5,
                                   lateness_minutes=10).collect()}
    assert closed and set(closed) < set(exact)
    assert all(exact[k] == v for k, v in closed.items())
    newest_end = max(k[1] for k in exact)
    assert all((newest_end - k[1]).total_seconds() >= 10 * 60 for k in closed)


def test_continuous_enrichment_matches_exact_window_counts(spark, tmp_path):
    """Windows' merged counts equal exact per-window counts (k above the game count),
    and games are enriched from the catalog or left without attributes."""
    from datetime import datetime
    from decimal import Decimal
    from atalaya.operators import activity as A
    from atalaya.streaming import enrichment as SE
    feeds_dir = tmp_path / "feeds"
    # Made-up in-order feeds and a one-game catalog for this test.
    rows = [(i, 1 + i % 3, "jugada", 1, f"2026-09-30 10:{(i * 20) // 60:02d}:{(i * 20) % 60:02d}", None, "ip")
            for i in range(150)]
    game_schema = "id bigint, appid bigint, evento string, cantidad int, fecha_evento string, pais string, ip_origen string"
    spark.createDataFrame(rows, game_schema).coalesce(1).write.parquet(str(feeds_dir / "eventos_juegos"))
    docs = [(f"{i:024x}", 2, "share", 1, "u", f"2026-09-30T15:{i:02d}:30Z", None) for i in range(50)]
    forum_schema = ("_id string, appid bigint, tipo_interaccion string, usuario_id bigint, nombre_usuario string, "
                    "fecha_evento string, comentario string")
    spark.createDataFrame(docs, forum_schema).coalesce(1).write.parquet(str(feeds_dir / "eventos_foro"))
    spark.createDataFrame([(10, 2, "Two")], "juego_key bigint, appid bigint, name string").write.parquet(
        str(feeds_dir / "dim_juego"))
    spark.createDataFrame([(10, 1, 1, Decimal("5.00"), 70, 1, 80)],
                          "juego_key bigint, genero_key int, fecha_key int, price decimal(10,2), "
                          "pct_pos_total int, average_playtime_forever int, metacritic_score int").write.parquet(
        str(feeds_dir / "fact_juego_metricas"))
    spark.createDataFrame([(1, "Indie")], "genero_key int, nombre_genero string").write.parquet(
        str(feeds_dir / "dim_genero"))
    got = SE.run_continuous_enrichment(spark, str(feeds_dir), session.new_work_dir(spark, "cont"), 5, 100).collect()
    assert got
    events = spark.read.parquet(str(feeds_dir / "eventos_juegos"))
    forum = spark.read.parquet(str(feeds_dir / "eventos_foro"))
    exact = {}
    for r in A.backfill_windows(events, forum, datetime(2026, 9, 30), datetime(2026, 10, 1), 5).collect():
        key = (r.window_start, r.appid)
        m, f = exact.get(key, (0, 0))
        exact[key] = (m + r.events, f) if r.source == "mysql" else (m, f + r.events)
    for r in got:
        assert exact[(r.window_start, r.appid)] == (r.eventos_mysql_ultimos_min, r.eventos_foro_ultimos_min)
        assert (r.nombre_juego, r.genero) == (("Two", "Indie") if r.appid == 2 else (None, None))
    assert {(r.window_start, r.appid) for r in got} == set(exact)


def test_continuous_enrichment_counts_older_deliveries(spark, tmp_path):
    """The newer half of the feeds arrives first; the older half still counts in its windows."""
    from atalaya.streaming import enrichment as SE
    src, feeds_dir, out = data_dir("sf0.001"), tmp_path / "feeds", session.new_work_dir(spark, "late")
    for name in ("dim_juego", "fact_juego_metricas", "dim_genero"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(str(feeds_dir / name))
    events, forum = (spark.read.parquet(f"{src}/{n}.parquet") for n in ("eventos_juegos", "eventos_foro"))
    for newer in (True, False):
        for name, rows in (("eventos_juegos", events), ("eventos_foro", forum)):
            later = F.coalesce(F.col("fecha_evento") >= "2026-09-01", F.lit(True))
            rows.where(later if newer else ~later).coalesce(1).write.mode("append").parquet(str(feeds_dir / name))
        got = SE.run_continuous_enrichment(spark, str(feeds_dir), out, 5, None)
    total = got.agg(F.sum("eventos_mysql_ultimos_min") + F.sum("eventos_foro_ultimos_min")).first()[0]
    want = duck(src).execute(f"SELECT sum(events) FROM ({ST.WINDOWED_ACTIVITY_STREAM_SQL.replace('<= 100', '<= 1000000')})").fetchone()[0]
    assert total == want


def test_stream_jobs_go_on_in_a_warehouse(spark, tmp_path):
    """A second run over a grown feed counts the new lines once and the old ones no second time."""
    src, feeds_dir = data_dir("sf0.001"), tmp_path / "feeds"
    lines = spark.read.parquet(f"{src}/logs_servidor.parquet").distinct()
    early = F.pmod(F.xxhash64("archivo", "byte_offset"), F.lit(2)) == 0
    spark.conf.set("atalaya.warehouse", session.new_work_dir(spark, "stream-warehouse"))
    try:
        for part in (early, ~early):
            lines.where(part).coalesce(1).write.mode("append").parquet(str(feeds_dir / "logs_servidor"))
            got = ST.log_status_stream(spark, str(feeds_dir))
        assert_same(got, duck(src), ST.LOG_STATUS_STREAM_SQL)
    finally:
        spark.conf.unset("atalaya.warehouse")
