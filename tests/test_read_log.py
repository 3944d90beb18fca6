"""Ingest instants from the read log: reference SQL, and hand-made reads with known answers."""

import pytest

from atalaya.operators import read_log as R
from atalaya.plans import read_log as P
from atalaya.sources.tables import GAME_EVENTS_SCHEMA
from conftest import assert_same, data_dir, duck

READS = ("lectura_id bigint, familia string, leido_en timestamp, hasta_id bigint, hasta_documento string, archivo string, "
         "hasta_offset bigint, hasta_marca timestamp")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(P.ingest_lag_by_feed, P.INGEST_LAG_BY_FEED_SQL),
                                     (P.ingested_activity_replay, P.INGESTED_ACTIVITY_REPLAY_SQL)])
def test_matches_reference_sql(spark, folder, job, sql):
    path = data_dir(folder)
    assert_same(job(spark, path), duck(path), sql)


def test_an_event_belongs_to_the_first_read_at_or_past_it(spark):
    # Made-up events and reads; ids lie in three spans, the middle one without a read.
    far = R.SPANS["eventos_juegos"]
    ids = [1, 5, 6, far + 1, 2 * far + 3, 2 * far + 4]
    events = spark.createDataFrame([(i, 1, "jugada", 1, "2026-08-01 00:00:00", "x", "y") for i in ids], GAME_EVENTS_SCHEMA)
    reads = spark.createDataFrame([], READS).unionByName(spark.sql(f"""
        SELECT * FROM VALUES (5L, 7), (5L, 6), (null, 1), ({2 * far + 3}L, 9) AS t(hasta_id, minute)""").selectExpr(
        "0L lectura_id", "'eventos_juegos' familia", "make_timestamp(2026, 8, 1, 5, minute, 0) leido_en", "hasta_id",
        "'' hasta_documento", "'' archivo", "0L hasta_offset", "timestamp '2030-01-01' hasta_marca"))
    placed = R.positioned_events("eventos_juegos", events)
    got = {r[0]: r[1] for r in R.with_ingest_instant(placed, reads).selectExpr("id", "minute(ingested_at)").collect()}
    assert got == dict(zip(ids, [6, 6, 9, 9, 9, None]))
    report = R.ingest_lag_by_feed(placed, reads, 400, 500).drop("familia", "day").first()
    assert tuple(report) == (6, 1, 540, 540, 540, 3, 3)
