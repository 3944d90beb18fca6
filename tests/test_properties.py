"""Property tests: parsing rules against plain-Python statements of the same rules, and the
laws of the upsert and the log-line quarantine, on generated rows (Hypothesis)."""

import re
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from atalaya.functions import text as T
from atalaya.functions import times
from atalaya.operators import feeds
from atalaya.operators import warehouse as W

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
UTC_MINUS_5 = timezone(timedelta(hours=-5))


def python_local(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", text):
        return None
    try:
        local = datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC_MINUS_5)
    except ValueError:
        return None
    return local.astimezone(timezone.utc).replace(tzinfo=None)


digits = st.text(alphabet="0123456789", min_size=1, max_size=2)
local_texts = st.one_of(
    st.builds(lambda y, mo, d, h, mi, s: f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
              st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
              st.integers(0, 61), st.integers(0, 61)),
    st.builds(lambda a, b: f"2026-0{a[:1]}-1{b[:1]}T10:00:00", digits, digits),
    st.text(max_size=20), st.none())


@SETTINGS
@given(st.lists(local_texts, min_size=1, max_size=40))
def test_local_time_parse_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.ts for r in df.select(times.parse_local_time("t").alias("ts")).collect()]
    assert got == [python_local(v) for v in values]


fields = st.text(alphabet="0123456789abc.-+", max_size=6)


@SETTINGS
@given(st.lists(st.lists(fields, min_size=1, max_size=9), min_size=1, max_size=30))
def test_log_line_rules_match_python_and_account_for_every_line(spark, field_lists):
    rows = [("f", i * 100, ",".join(fs) + ("\r" if i % 2 else "")) for i, fs in enumerate(field_lists)]
    lines = spark.createDataFrame(rows, "archivo string, byte_offset bigint, linea string")
    parsed = {r.byte_offset: r for r in feeds.parse_log_lines(lines).collect()}
    bad = {r.byte_offset: r.reason for r in feeds.quarantine_log_lines(lines).collect()}
    good = 0
    for _, off, text in rows:
        body = text[:-1] if text.endswith("\r") else text
        parts = body.split(",")
        r = parsed[off]
        assert r.corrupt == (len(parts) != 7)
        if len(parts) == 7:
            as_int = parts[0] if re.fullmatch(r"[+-]?[0-9]+", parts[0]) else None
            assert r.log_id == (int(as_int) if as_int is not None and abs(int(as_int)) < 2 ** 63 else None)
            integer = re.fullmatch(r"[+-]?[0-9]+", parts[1]) is not None
            number = re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", parts[5]) is not None
            if r.log_id is not None and (parts[1] == "" or integer) and (parts[5] == "" or number):
                good += 1
                assert off not in bad
            else:
                assert bad[off] == "bad_number"
        else:
            assert bad[off] == "field_count"
    assert good + len(bad) == len(rows)


summary_rows = st.lists(st.tuples(st.sampled_from(["genero", "decada"]), st.sampled_from(["a", "b", "c", "d"]),
                                  st.integers(0, 50), st.sampled_from([1, 2, 3])), max_size=12)


@SETTINGS
@given(summary_rows, summary_rows)
def test_upsert_is_idempotent_and_keeps_absent_keys(spark, stored_rows, batch_rows):
    schema = ("dimension string, categoria string, total_juegos int, precio_promedio decimal(10,2), "
              "pct_pos_promedio decimal(5,2), avg_playtime_promedio int, fecha_calculo date")

    def frame(rows):
        unique = {(d, c, day): n for d, c, n, day in rows}
        data = [(d, c, n, None, None, n, datetime(2026, 9, day).date()) for (d, c, day), n in unique.items()]
        return spark.createDataFrame(data, schema), unique

    stored, stored_keys = frame(stored_rows)
    batch, batch_keys = frame(batch_rows)
    once = W.upsert_summary(stored, batch)
    twice = W.upsert_summary(once, batch)
    got = {(r.dimension, r.categoria, r.fecha_calculo.day): r.total_juegos for r in once.collect()}
    assert got == {**stored_keys, **batch_keys}
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" \t\n\r  x", max_size=5)), min_size=1, max_size=30))
def test_visible_text_matches_python_strip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r.v for r in df.select(T.has_visible_text("c").alias("v")).collect()]
    assert got == [v is not None and v.strip() != "" for v in values]
