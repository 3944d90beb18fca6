"""Outage episodes on hand-made sensor readings."""

from atalaya.operators.outages import server_outage_episodes
from atalaya.sources.tables import SENSOR_SCHEMA


def test_episodes_cross_days_and_end_at_the_next_good_moment(spark):
    # Made-up readings; "!" stands for a bad state.
    def reading(server, at, state, load=1):
        return (1, "g", server, "h", "1.1.1.1", "degradado" if state == "!" else state, load, 1.0, 5, "f", f"2026-01-{at}:00+00:00")

    rows = [
        reading("a", "01T10:00", "!"), reading("a", "01T11:00", " ONLINE "), reading("a", "01T12:00", "!"),
        reading("a", "01T13:00", "online"), reading("a", "01T13:00", "!"), reading("a", "01T13:00", "!"),   # one bad moment
        reading("a", "02T05:00", "!"), reading("a", "04T00:00", "!"), reading("a", "05T00:00", "online"),
        reading("a", "05T01:00", "!"), reading("a", "05T02:00", "online"), reading("a", "05T03:00", "!"),
        reading("b", "01T00:00", "online"), reading("b", "01T01:00", None),
        reading("A", "01T00:00", "online"), reading("c", "xx", "!"),
    ]
    got = {tuple(r) for r in server_outage_episodes(spark.createDataFrame(rows, SENSOR_SCHEMA)).selectExpr(
        "servidor_id", "date_format(start_ts, 'dd HH')", "date_format(last_ts, 'dd HH')",
        "date_format(recovered_ts, 'dd HH')", "readings", "minutes").collect()}
    assert got == {
        ("a", "01 10", "01 10", "01 11", 1, 60.0), ("a", "01 12", "04 00", "05 00", 5, 84 * 60.0),
        ("a", "05 01", "05 01", "05 02", 1, 60.0), ("a", "05 03", "05 03", None, 1, None), ("b", "01 01", "01 01", None, 1, None)}
