"""Operators on small hand-built rows, including nulls, ties, orphan keys and odd text."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from atalaya.functions import times
from atalaya import session
from atalaya.operators import activity as A
from atalaya.operators import feeds
from atalaya.operators import warehouse as W
from atalaya.plans import enrichment as E
from atalaya.sinks.snapshots import read_snapshots, write_snapshot
from atalaya.sinks.summary import SummaryRejected, SummaryTable

FACT = "juego_key bigint, genero_key int, fecha_key int, price decimal(10,2), pct_pos_total int, average_playtime_forever int"
GAME = "id bigint, appid bigint, evento string, cantidad int, fecha_evento string, pais string, ip_origen string"
FORUM = ("_id string, appid bigint, tipo_interaccion string, usuario_id bigint, nombre_usuario string, "
         "fecha_evento string, comentario string")
AS_OF = datetime(2026, 10, 1)


def test_kpi_nulls_ties_and_orphans(spark):
    fact = spark.createDataFrame([
        (1, 1, 1, Decimal("10.00"), 80, 2), (2, 1, 2, Decimal("10.01"), 81, 3), (3, 2, 2, None, None, None),
        (4, 9, 2, Decimal("5.00"), 50, 10), (5, 1, None, None, None, None)], FACT)
    genres = spark.createDataFrame([(1, "g1"), (2, "g2")], "genero_key int, nombre_genero string")
    dates = spark.createDataFrame([(1, "1990s"), (2, "2000s")], "fecha_key int, decada string")
    g = {r.categoria: tuple(r)[1:] for r in W.kpi_by_genre(fact, genres).collect()}
    assert g == {"g1": (3, Decimal("10.01"), Decimal("80.50"), 3), "g2": (1, None, None, None)}
    d = {r.categoria: tuple(r)[1:] for r in W.kpi_by_decade(fact, dates).collect()}
    assert d == {"1990s": (1, Decimal("10.00"), Decimal("80.00"), 2), "2000s": (3, Decimal("7.51"), Decimal("65.50"), 7)}


def test_mean_rounds_once_half_up(spark):
    # 10,000 prices of 0.01 and 10,001 of 0.00: the exact mean 0.004999... rounds to 0.00.
    rows = [(i, 1, 1, Decimal("0.01"), 1, 1) for i in range(10_000)] + [(i, 1, 1, Decimal("0.00"), 0, 0)
                                                                       for i in range(10_001)]
    fact = spark.createDataFrame(rows, FACT)
    genres = spark.createDataFrame([(1, "g")], "genero_key int, nombre_genero string")
    r = W.kpi_by_genre(fact, genres).first()
    assert r.precio_promedio == Decimal("0.00") and r.avg_playtime_promedio == 0


def test_genre_names_merge_and_keep_case(spark):
    fact = spark.createDataFrame([(1, 1, 1, Decimal("1.00"), 1, 1), (2, 2, 1, Decimal("3.00"), 1, 1),
                                  (3, 3, 1, Decimal("5.00"), 1, 1)], FACT)
    genres = spark.createDataFrame([(1, "Indie"), (2, "Indie"), (3, "indie ")], "genero_key int, nombre_genero string")
    got = {r.categoria: (r.total_juegos, r.precio_promedio) for r in W.kpi_by_genre(fact, genres).collect()}
    assert got == {"Indie": (2, Decimal("2.00")), "indie ": (1, Decimal("5.00"))}


def test_upsert_replaces_conflicts_and_keeps_absent_keys(spark):
    schema = ("dimension string, categoria string, total_juegos int, precio_promedio decimal(10,2), "
              "pct_pos_promedio decimal(5,2), avg_playtime_promedio int, fecha_calculo date")
    d, other = date(2026, 9, 30), date(2026, 9, 29)
    table = SummaryTable(spark, session.new_work_dir(spark, "upsert-test"))
    table.ensure()
    table.load(spark.createDataFrame([("genero", "a", 1, None, None, 1, d), ("genero", "b", 1, None, None, 1, d),
                                      ("genero", "a", 7, None, None, 7, other)], schema))
    batch = spark.createDataFrame([("genero", "a", 2, None, None, 2, d), ("genero", "c", 2, None, None, 2, d)], schema)
    table.upsert(batch)
    table.upsert(batch)  # applying the same batch twice changes nothing
    got = sorted((r.categoria, r.total_juegos, r.fecha_calculo) for r in table.read().collect())
    assert got == [("a", 2, d), ("a", 7, other), ("b", 1, d), ("c", 2, d)]
    bad = spark.createDataFrame([("genero", None, 2, None, None, 2, d), ("x" * 21, "z", 1, None, None, 1, d)], schema)
    with pytest.raises(SummaryRejected):
        table.upsert(bad)
    assert table.read().count() == 4
    rules = {(r.categoria, r.rule) for r in W.validate_summary_rows(bad.unionByName(bad.limit(1))).collect()}
    assert rules == {(None, "categoria_null"), ("z", "dimension_length"), (None, "duplicate_key")}


def test_log_line_parsing(spark):
    # Made-up log lines for this test: header, valid CRLF line, old five-field line, cut line,
    # empty numbers, a non-numeric ping, and a line read twice.
    lines = spark.createDataFrame([
        ("f", 0, feeds.LOG_HEADER + "\r"),
        ("f", 63, "1,5,h,1.2.3.4,ONLINE,12,2026-09-10 21:00:00\r"),
        ("f", 100, "2,5,ONLINE,12,2026-09-10 21:00:00\r"),
        ("f", 140, "3,5,h"),
        ("f", 150, "4,,h,ip,ERROR,,2026-09-10 21:00:00\r\r"),
        ("f", 190, "5,6,h,ip,WARNING,abc,bad time"),
        ("f", 190, "5,6,h,ip,WARNING,abc,bad time"),
    ], "archivo string, byte_offset bigint, linea string")
    parsed = {r.byte_offset: r for r in feeds.parse_log_lines(lines).collect()}
    assert set(parsed) == {63, 100, 140, 150, 190}
    assert not parsed[63].corrupt and parsed[63].ping_ms == 12.0 and parsed[63].linea.endswith(":00")
    assert parsed[100].corrupt and parsed[100].log_id is None and parsed[140].corrupt
    assert parsed[150].appid is None and parsed[150].ping_ms is None and parsed[150].fecha_log.endswith("\r")
    assert parsed[190].ping_ms is None
    reasons = {r.byte_offset: r.reason for r in feeds.quarantine_log_lines(lines).collect()}
    assert reasons == {100: "field_count", 140: "field_count", 190: "bad_number"}
    events = {r.byte_offset: r for r in feeds.log_event_rows(lines, AS_OF).collect()}
    assert events[63].event_ts == datetime(2026, 9, 11, 2, 0) and events[63].event_date == date(2026, 9, 11)
    assert events[150].ts_parse_failed and events[150].event_ts == AS_OF
    assert events[190].ts_parse_failed


def test_event_time_rules(spark):
    events = spark.createDataFrame([
        (1, 1, "jugada", 1, "2026-09-10 21:00:00", None, "ip"), (2, 1, "jugada", 1, "0000-00-00 00:00:00", None, "ip"),
        (3, 1, "jugada", 1, "2026-09-10T21:00:00", None, "ip"), (4, None, "jugada", None, None, None, "ip")], GAME)
    got = {r.id: (r.event_ts, r.ts_parse_failed) for r in feeds.game_event_rows(events, AS_OF).collect()}
    assert got == {1: (datetime(2026, 9, 11, 2), False), 2: (AS_OF, True), 3: (AS_OF, True), 4: (AS_OF, True)}
    forum = spark.createDataFrame([
        ("a", 1, "share", 1, "u", "2026-09-10T21:00:00Z", None), ("b", 1, "share", 1, "u", "2026-09-10T21:00:00-05:00", None),
        ("c", 1, "share", 1, "u", "2026-09-10T21:00:00.5", None), ("d", 1, "share", 1, "u", "fecha-no-valida", None),
        ("d", 1, "share", 1, "u", "fecha-no-valida", None)], FORUM)
    got = sorted((r.event_ts, r.ts_parse_failed) for r in feeds.forum_event_rows(forum, AS_OF).collect())
    assert got == [(datetime(2026, 9, 10, 21), False), (datetime(2026, 9, 10, 21, 0, 0, 500000), False),
                   (datetime(2026, 9, 11, 2), False), (AS_OF, True)]


def _forum(spark, rows):
    return spark.createDataFrame([(i, a, "share", 1, "u", t, None) for i, a, t in rows], FORUM)


def test_window_bounds_and_future_events(spark):
    lower = AS_OF - timedelta(minutes=5)
    def local(t):
        return (t - timedelta(hours=5)).strftime("%Y-%m-%d %H:%M:%S")

    events = spark.createDataFrame([
        (1, 1, "e", 1, local(lower), None, "ip"), (2, 1, "e", 1, local(lower - timedelta(seconds=1)), None, "ip"),
        (3, 1, "e", 1, local(AS_OF + timedelta(days=3)), None, "ip")], GAME)
    forum = _forum(spark, [("x", 2, "2026-09-30T23:55:00+00:00"), ("y", 2, "2026-09-30T18:54:59-05:00")])
    keys = {r.event_key for r in A.filter_trailing_window(events, forum, AS_OF, 5).collect()}
    assert keys == {"1", "3", "x"}


def test_top_k_cut_shows_zero_for_the_cut_feed(spark):
    t = "2026-09-30 18:59:00"
    events = spark.createDataFrame([(i, 100 + i, "e", 1, t, None, "ip") for i in range(101)], GAME)
    forum = _forum(spark, [("f1", 200, "2026-09-30T23:59:00Z")])
    counts = A.activity_counts(A.filter_trailing_window(events, forum, AS_OF, 5))
    merged = {r.appid: (r.eventos_mysql_ultimos_min, r.eventos_foro_ultimos_min)
              for r in A.merge_source_counts(A.top_k_per_source(counts, 100)).collect()}
    assert len(merged) == 101 and merged[200] == (0, 1) and merged[199] == (1, 0)


def test_unknown_game_is_kept_without_attributes(spark):
    events = spark.createDataFrame([(1, 7, "e", 1, "2026-09-30 18:59:00", None, "ip"),
                                    (2, 8, "e", 1, "2026-09-30 18:59:00", None, "ip")], GAME)
    forum = spark.createDataFrame([], FORUM)
    dim_juego = spark.createDataFrame([(70, 7, "Seven")], "juego_key bigint, appid bigint, name string")
    fact = spark.createDataFrame([(70, 1, 1, Decimal("2.50"), 90, 1), (70, 1, 1, Decimal("3.50"), None, 1)], FACT)
    fact = fact.withColumn("metacritic_score", F.lit(0))
    genres = spark.createDataFrame([(1, "g")], "genero_key int, nombre_genero string")
    rows = {r.appid: r for r in A.enrichment_rows(events, forum, dim_juego, fact, genres, AS_OF, 5, 100).collect()}
    assert rows[7].nombre_juego == "Seven" and rows[7].price == 3.5 and rows[7].snapshot_ts == AS_OF
    assert rows[8].nombre_juego is None and rows[8].eventos_mysql_ultimos_min == 1


def test_unreadable_feed_counts_as_empty(spark, tmp_path):
    folder = tmp_path / "feeds"
    folder.mkdir()
    (folder / "eventos_juegos.parquet").write_bytes(b"broken")  # made-up corrupt file for this test
    src = f"{__import__('os').environ['TEST_DATA_DIR']}/sf0.001"
    for t in ("eventos_foro", "dim_juego", "fact_juego_metricas", "dim_genero"):
        spark.read.parquet(f"{src}/{t}.parquet").write.parquet(str(folder / f"{t}.parquet"))
    run = E.run_enrichment(spark, str(folder), AS_OF, 7 * 24 * 60, 100, None)
    assert run.feeds_unreadable == ["eventos_juegos"]
    rows = run.rows.collect()
    assert rows and all(r.eventos_mysql_ultimos_min == 0 for r in rows)


def test_no_activity_writes_nothing_and_reruns_replace(spark):
    schema = ("appid bigint, eventos_mysql_ultimos_min bigint, eventos_foro_ultimos_min bigint, ventana_minutos int, "
              "snapshot_ts timestamp, nombre_juego string, genero string, price double, metacritic_score int, "
              "pct_pos_total int")
    path = session.new_work_dir(spark, "snap-test")
    assert write_snapshot(spark.createDataFrame([], schema), path).accepted == 0
    assert read_snapshots(spark, path) is None
    rows = spark.createDataFrame([(1, 2, 0, 5, AS_OF, None, None, None, None, None),
                                  (None, 1, 0, 5, AS_OF, None, None, None, None, None)], schema)
    first = write_snapshot(rows, path, path + "__rejected")
    assert (first.accepted, first.rejected) == (1, 1)
    write_snapshot(rows, path)
    assert read_snapshots(spark, path).count() == 1


def test_feed_failing_mid_read_counts_as_empty(spark, tmp_path):
    """A feed whose file opens but fails while its rows are read counts as having no events."""
    import os
    folder = tmp_path / "feeds"
    src = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    for t in ("eventos_foro", "dim_juego", "fact_juego_metricas", "dim_genero"):
        spark.read.parquet(f"{src}/{t}.parquet").write.parquet(str(folder / f"{t}.parquet"))
    game_file = folder / "eventos_juegos.parquet" / "part-0.parquet"
    game_file.parent.mkdir()
    original = open(f"{src}/eventos_juegos.parquet", "rb").read()
    game_file.write_bytes(original)
    before = E.run_enrichment(spark, str(folder), AS_OF, 7 * 24 * 60, 100, None)
    assert before.feeds_unreadable == []
    assert any(r.eventos_mysql_ultimos_min > 0 for r in before.rows.collect())
    # Deliberately corrupted file for this test: data pages overwritten, footer kept, so the
    # schema still reads and the failure only shows while rows are read.
    data = bytearray(original)
    footer = int.from_bytes(data[-8:-4], "little")
    data[4:len(data) - 8 - footer] = b"\xff" * (len(data) - 12 - footer)
    game_file.write_bytes(bytes(data))
    spark.read.parquet(str(folder / "eventos_juegos.parquet")).schema
    run = E.run_enrichment(spark, str(folder), AS_OF, 7 * 24 * 60, 100, None)
    rows = run.rows.collect()
    assert run.feeds_unreadable == ["eventos_juegos"]
    assert rows and all(r.eventos_mysql_ultimos_min == 0 for r in rows)


def test_times_followed_by_a_line_feed_do_not_parse(spark):
    rows = spark.createDataFrame([("2026-09-01T00:00:00Z", "2026-09-01 00:00:00")], "iso string, local string")
    parsed = rows.select(*(parse(F.concat(c, F.lit(end))).isNotNull() for end in ("", "\n", "\r\n")
                           for c, parse in (("iso", times.parse_iso_instant), ("local", times.parse_local_time)))).first()
    assert tuple(parsed) == (True, True, False, False, False, False)
