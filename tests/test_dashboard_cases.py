"""Dashboard reports on made-up rows with known answers: nulls, copies, ties and times that don't parse."""

from datetime import date, datetime, timezone

import pytest

from atalaya.operators import feeds
from atalaya.operators import metrics as M
from atalaya.sources import tables

DAY = date(2026, 8, 1)


def at(hour, minute=0):
    return datetime(2026, 8, 1, hour, minute)


def seconds(hour, minute=0):
    return int(at(hour, minute).replace(tzinfo=timezone.utc).timestamp())


@pytest.fixture(scope="module")
def raw(spark):
    def line(hour, minute, appid, status, ping, local):
        return f"{seconds(hour, minute)}000,{appid},h,ip,{status},{ping},2026-08-01 {local}:00\r"

    def document(hour, minute, kind, user, when, text=None):
        return (f"{seconds(hour, minute):08x}{user:016x}", 1, kind, user, "u", when, text)

    late = document(5, 10, "share", 1, "2026-08-01T05:00:00Z")
    first = (1, "g", "s1", "h", "ip", "online", 10, 20.0, 5, "f", "2026-08-01T05:00:00+00:00")
    lines = [feeds.LOG_HEADER, line(5, 0, 1, "ONLINE", 10, "00:00"), line(5, 0, 1, " online ", 30, "00:00"),
             line(5, 10, 1, "ERROR", 500, "00:10"), line(5, 10, "", "ERROR", "", "00:10"),
             line(5, 0, 1, "WARNING", 9, "05:00"), "cut,short"]
    return {
        "events": spark.createDataFrame([
            (1, 1, "jugada", 2, "2026-08-01 00:10:00", "EC", "ip"), (2, 1, "jugada", None, "2026-08-01 00:59:59", "EC", "ip"),
            (3, None, "compra", 5, "2026-08-01 01:00:00", None, "ip"), (4, 2, "compra", 1, "bad", None, "ip")],
            tables.GAME_EVENTS_SCHEMA),
        "forum": spark.createDataFrame([
            late, late, document(5, 5, "comentario", 1, "2026-08-01T00:00:00-05:00", " \n"),
            document(5, 5, "comentario", 2, None, "hola")], tables.FORUM_SCHEMA),
        "lines": spark.createDataFrame([("f", i, text) for i, text in enumerate(lines)] + [("f", 1, lines[1])],
                                       tables.LOG_LINES_SCHEMA),
        "sensors": spark.createDataFrame([
            first, first, (1, "g", "s1", "z", "ip", "mantenimiento", 0, 60.0, None, "f", "2026-08-01T05:30:00+00:00"),
            (1, "g", "s1", "h", "ip", "mantenimiento", 0, 40.0, None, "f", "2026-08-01T05:30:00+00:00"),
            (2, "g", "s2", "h", "ip", "Online ", None, None, 7, "f", "2026-08-01T06:00:00+00:00"),
            (2, "g", "s2", "h", "ip", "online", 1, 1.0, 1, "f", "soon")], tables.SENSOR_SCHEMA),
    }


MEAN = pytest.approx(10 / 3)
CASES = {
    M.panel_by_source: [
        ("eventos_juegos", at(5), "jugada", 2), ("eventos_juegos", at(6), "compra", 1), ("eventos_foro", at(5), "share", 1),
        ("eventos_foro", at(5), "comentario", 1), ("logs_servidor", at(5), "ONLINE", 1), ("logs_servidor", at(5), " online ", 1),
        ("logs_servidor", at(5), "ERROR", 2), ("logs_servidor", at(10), "WARNING", 1), ("sensores_servidores", at(5), "online", 1),
        ("sensores_servidores", at(5), "mantenimiento", 2), ("sensores_servidores", at(6), "Online ", 1)],
    M.system_health_kpi: [("logs_servidor", 5, 2, 0.4), ("sensores_servidores", 4, 2, 0.5)],
    M.avg_cpu_gauge: [(4, 40.0)],
    M.server_status_timeline: [("s1", at(5), 3, MEAN, 40.0, 5, 2), ("s2", at(6), 1, None, None, 7, 0)],
    M.latest_server_state: [("s1", 1, "mantenimiento", 0, 60.0, None, at(5, 30)), ("s2", 2, "Online ", None, None, 7, at(6))],
    M.events_by_country: [("EC", "jugada", 2, 2), (None, "compra", 2, 6)],
    M.forum_interactions_by_type: [(1, "share", 1, 1, 0), (1, "comentario", 2, 2, 1)],
    M.error_rate_by_game: [(1, 4, 2, 0.5, 20.0)],
    M.game_server_load: [(1, DAY, 3, 1, MEAN, 10, 40.0), (2, DAY, 1, 1, None, None, None)],
    M.late_arrival_report: [(DAY, 2, 1, 600)],
    M.log_clock_skew_check: [("f", 5, 1, 5 * 3600)],
    M.game_daily_overview: [(DAY, 1, 2, 2, 2, 4, 2, 3, MEAN), (DAY, 2, 0, 0, 0, 0, 0, 1, None)],
}


@pytest.mark.parametrize("report", CASES, ids=lambda f: f.__name__)
def test_known_answers(raw, report):
    names = [n for n in report.__code__.co_varnames[:report.__code__.co_argcount] if n in raw]
    got = [tuple(r) for r in report(*(raw[n] for n in names)).collect()]
    assert len(got) == len(CASES[report])
    assert all(row in got for row in CASES[report]), got
