"""Quality jobs against their reference SQL, plus the verdict edge cases on hand-built rows."""

from datetime import datetime, timedelta

import pytest

from atalaya.operators import quality as Q
from atalaya.plans import quality as QP
from conftest import assert_same, data_dir, duck

CASES = [
    (QP.scan_sources_tolerant, QP.SCAN_SOURCES_TOLERANT_SQL),
    (QP.dataset_row_counts, QP.DATASET_ROW_COUNTS_SQL),
    (QP.latest_event_time, QP.LATEST_EVENT_TIME_SQL),
    (QP.check_growth, QP.CHECK_GROWTH_SQL),
    (QP.check_freshness, QP.CHECK_FRESHNESS_SQL),
    (QP.check_batch_present, QP.CHECK_BATCH_PRESENT_SQL),
    (QP.quality_report, QP.QUALITY_REPORT_SQL),
    (QP.quality_gate, QP.QUALITY_GATE_SQL),
    (QP.quality_checks, QP.QUALITY_CHECKS_SQL),
    (QP.count_history_state, QP.COUNT_HISTORY_STATE_SQL),
    (QP.growth_check_replay, QP.GROWTH_CHECK_REPLAY_SQL),
    (QP.feed_silence_gaps, QP.FEED_SILENCE_GAPS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    path = data_dir(folder)
    assert_same(job(spark, path), duck(path), sql)


AS_OF = datetime(2026, 10, 1)


def _measures(spark, rows):
    return spark.createDataFrame(rows, Q.MEASURE_SCHEMA)


def test_growth_verdicts(spark):
    state = spark.createDataFrame([("b", AS_OF - timedelta(minutes=10), 0), ("c", AS_OF - timedelta(minutes=10), 5),
                                   ("d", AS_OF - timedelta(minutes=10), 5), ("e", AS_OF - timedelta(minutes=10), 5),
                                   ("f", AS_OF - timedelta(minutes=10), 5), ("c", AS_OF, 99)],
                                  "dataset string, as_of timestamp, row_count bigint")
    m = _measures(spark, [("a", 1, "readable", 5, None), ("b", 2, "empty", 0, None), ("c", 3, "readable", 6, None),
                          ("d", 4, "readable", 5, None), ("e", 5, "readable", 4, None),
                          ("f", 6, "unreadable", None, None)])
    got = {r.dataset: (r.ok, r.status) for r in Q.check_growth(m, state, AS_OF).collect()}
    assert got == {"a": (True, "growing"), "b": (True, "unchanged"), "c": (True, "growing"),
                   "d": (False, "unchanged"), "e": (False, "shrunk"), "f": (False, "unreadable")}


def test_freshness_verdicts(spark):
    m = _measures(spark, [("a", 1, "readable", 1, AS_OF - timedelta(minutes=30)),
                          ("b", 2, "readable", 1, AS_OF - timedelta(minutes=30, seconds=1)),
                          ("c", 3, "readable", 1, AS_OF + timedelta(hours=1)),
                          ("d", 4, "empty", 0, None), ("e", 5, "unreadable", None, None)])
    got = {r.dataset: (r.ok, r.antiguedad_min, r.detalle) for r in Q.check_freshness(m, AS_OF).collect()}
    assert got["a"] == (True, 30.0, Q.FRESH_TEXT)
    assert got["b"] == (False, 30.0, Q.STALE_TEXT)
    assert got["c"][0] is True and got["c"][1] == -60.0
    assert got["d"] == (False, None, Q.EMPTY_TEXT)
    assert got["e"] == (False, None, Q.UNREADABLE_TEXT)


def test_report_and_gate(spark):
    ok_growth = spark.createDataFrame([(1, "a", True, "creciendo")], "position int, dataset string, ok boolean, detalle string")
    ok_fresh = spark.createDataFrame([(1, "a", True, "fresco")], "position int, dataset string, ok boolean, detalle string")
    ok_batch = spark.createDataFrame([(3, True)], "filas_hoy bigint, ok boolean")
    bad_batch = spark.createDataFrame([(0, False)], "filas_hoy bigint, ok boolean")
    zero = Q.quality_report(ok_growth, ok_fresh, ok_batch).first()
    assert (zero.report, zero.problem_count) == ("OK", 0)
    one = Q.quality_report(ok_growth, ok_fresh, bad_batch)
    assert one.first().problem_count == 1 and not Q.quality_gate(one).first().failed
    bad_growth = spark.createDataFrame([(2, "b", False, "x"), (1, "a", False, "y")],
                                       "position int, dataset string, ok boolean, detalle string")
    three = Q.quality_report(bad_growth, ok_fresh, bad_batch).first()
    assert three.problems == ["CONTEO — a: y", "CONTEO — b: x", Q.BATCH_PROBLEM]
    assert Q.quality_gate(Q.quality_report(bad_growth, ok_fresh, bad_batch)).first().failed


def test_unreadable_dataset_is_isolated(spark, tmp_path):
    bad = tmp_path / "broken.parquet"
    bad.write_bytes(b"not parquet at all")  # made-up corrupt file for this test
    resolvers = {"eventos_juegos": lambda: spark.read.parquet(str(bad)).select("event_ts"),
                 "eventos_foro": lambda: spark.createDataFrame([(AS_OF,)], "event_ts timestamp")}
    m = {r.dataset: (r.status, r.row_count) for r in Q.measure_datasets(spark, resolvers).collect()}
    assert m["eventos_juegos"] == ("unreadable", None)
    assert m["eventos_foro"] == ("readable", 1)
    assert m["logs_servidor"] == ("empty", 0)
