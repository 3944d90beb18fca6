"""Packing of closed days, and restoring lost events."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from atalaya import session
from atalaya.functions.times import to_utc_datetime
from atalaya.plans import maintenance
from atalaya.sinks import packing, versions
from atalaya.sinks.datasets import append_daily, read_daily

AS_OF = to_utc_datetime("2026-10-01T00:00:00Z")
SCHEMA = "event_date date, n int, late string"


def _rows(spark, start, end):
    """Made-up events of three days."""
    return spark.range(start, end).select(F.date_add(F.lit(date(2026, 1, 1)), (F.col("id") % 3).cast("int")).alias("event_date"),
                                          F.col("id").cast("int").alias("n"), F.lit(None).cast("string").alias("late"))


def _seen(spark, path):
    return sorted(r[0] for r in read_daily(spark, path, SCHEMA).select("n").collect())


def _files(spark, path):
    return {str(r["event_date"])[-2:]: r["files"] for r in packing.day_files(spark, path).collect()}


def test_closed_days_are_packed_once_and_take_late_events(spark):
    path = session.new_work_dir(spark, "packing")
    for batch in range(3):
        append_daily(_rows(spark, 30 * batch, 30 * batch + 30), path, f"{batch:012d}")
    reader = read_daily(spark, path, SCHEMA)
    assert packing.pack_days(spark, path, date(2026, 1, 3), unfinished={"000000000007"}) == 2
    assert _files(spark, path) == {"01": 1, "02": 1, "03": 3}
    assert _seen(spark, path) == sorted(r["n"] for r in reader.collect()) == list(range(90))
    assert packing.pack_days(spark, path, date(2026, 1, 3)) == 0
    append_daily(_rows(spark, 90, 91), path, "000000000003")
    assert _files(spark, path) == {"01": 2, "02": 1, "03": 3} and _seen(spark, path) == list(range(91))
    assert packing.pack_days(spark, path, date(2026, 1, 3), unfinished={"000000000003"}) == 0
    assert packing.pack_days(spark, path, date(2026, 1, 3)) == 1
    assert _files(spark, path) == {"01": 1, "02": 1, "03": 3} and _seen(spark, path) == list(range(91))
    assert len(packing.replaced_folders(spark, path)) == 7


def test_packing_that_breaks_off_changes_nothing(spark, monkeypatch):
    path = session.new_work_dir(spark, "packing")
    for batch in range(2):
        append_daily(_rows(spark, 30 * batch, 30 * batch + 30), path, f"{batch:012d}")

    def stop(*args):
        raise RuntimeError("stopped before the new files took effect")

    with monkeypatch.context() as patched:
        patched.setattr(versions, "write_version", stop)
        with pytest.raises(RuntimeError):
            packing.pack_days(spark, path, date(2026, 2, 1))
    assert _seen(spark, path) == list(range(60)) and set(_files(spark, path).values()) == {2}
    assert packing.pack_days(spark, path, date(2026, 2, 1)) == 3
    assert _seen(spark, path) == list(range(60)) and set(_files(spark, path).values()) == {1}


def test_large_days_keep_several_files(spark):
    path = session.new_work_dir(spark, "packing")
    for batch in range(6):
        append_daily(_rows(spark, 3000 * batch, 3000 * batch + 3000), path, f"{batch:012d}")
    size = packing.day_files(spark, path).agg(F.max("bytes")).first()[0]
    packing.pack_days(spark, path, date(2026, 2, 1), target_bytes=size // 2)
    assert set(_files(spark, path).values()) <= {2, 3} and _seen(spark, path) == list(range(18000))
    assert packing.pack_days(spark, path, date(2026, 2, 1), target_bytes=size // 2) == 0


def test_lost_rows_count_equal_events_one_by_one(spark):
    # Made-up events: two equal ones of which one is lost, and one without a readable time.
    schema = "n int, event_ts timestamp, ts_parse_failed boolean, event_date date"
    day = to_utc_datetime("2026-01-05T10:00:00Z")
    delivered = spark.createDataFrame([(1, day, False, day.date())] * 2 + [(2, AS_OF, True, AS_OF.date())], schema)
    stored = spark.createDataFrame([(1, day, False, day.date())], schema)
    lost = maintenance.lost_rows(delivered, stored, AS_OF)
    assert sorted((r["n"], str(r["event_date"])) for r in lost.collect()) == [(1, "2026-01-05"), (2, "2026-10-01")]
    assert maintenance.lost_rows(delivered, delivered, AS_OF) is None


def test_packing_moves_no_rows_between_tasks(spark, monkeypatch):
    path = session.new_work_dir(spark, "packing")
    for batch in range(3):
        append_daily(_rows(spark, 30 * batch, 30 * batch + 30), path, f"{batch:012d}")

    def dealt(*args):
        raise AssertionError("the rows were dealt out again")

    with monkeypatch.context() as patched:
        for name in ("repartition", "repartitionById", "repartitionByRange", "hint"):
            patched.setattr(type(spark.range(1)), name, dealt)
        assert packing.pack_days(spark, path, date(2026, 1, 4)) == 3
    assert _seen(spark, path) == list(range(90)) and set(_files(spark, path).values()) == {1}
