"""Reports about games: given tables against SQL, and small made-up cases with known answers."""

import re

import pytest
from pyspark.sql import functions as F

from atalaya.operators import forum, outages, prices
from atalaya.plans import insights
from atalaya.sources.tables import FORUM_SCHEMA, GAME_EVENTS_SCHEMA, SENSOR_SCHEMA
from conftest import assert_same, data_dir, duck

JOBS = {
    insights.outage_impact: insights.OUTAGE_IMPACT_SQL,
    insights.price_change_effect: insights.PRICE_CHANGE_EFFECT_SQL,
    insights.related_games: insights.RELATED_GAMES_SQL,
    insights.forum_standout_words: insights.FORUM_STANDOUT_WORDS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_equals_its_sql(spark, folder, job):
    assert_same(job(spark, data_dir(folder)), duck(data_dir(folder)), JOBS[job])


def _document(number, appid, user=1, kind="comentario", text=None, at="2026-01-01T00:00:00Z"):
    # Made-up forum documents.
    return (f"{number:024x}", appid, kind, user, "u", at, text)


def test_an_outage_is_set_beside_the_time_before_it(spark):
    # Made-up readings: down from 10:00 to 12:00, so the span before it starts at 08:00.
    readings = [(7, "g", "s", "h", "1.1.1.1", state, 1, 1.0, 5, "f", f"2026-01-01T{hour}:00:00+00:00")
                for hour, state in ((9, "online"), (10, "degradado"), (11, "degradado"), (12, "online"))]
    readings = [r[:-1] + (r[-1].replace("T9:", "T09:"),) for r in readings]
    local = ["02:59:59", "03:00:00", "04:59:59", "05:00:00", "06:30:00", "06:59:59", "07:00:00"]       # five hours behind UTC
    events = [(i, 7, "jugada", 1, f"2026-01-01 {at}", "x", "i") for i, at in enumerate(local)]
    reports = [_document(1, 7, kind="reporte", at="2026-01-01T11:00:00Z"), _document(1, 7, kind="reporte", at="2026-01-01T11:00:00Z"),
               _document(2, 7, kind="upvote", at="2026-01-01T11:00:00Z"), _document(3, 8, kind="reporte", at="2026-01-01T11:00:00Z")]
    got = outages.outage_impact(spark.createDataFrame(readings, SENSOR_SCHEMA), spark.createDataFrame(events, GAME_EVENTS_SCHEMA),
                                spark.createDataFrame(reports, FORUM_SCHEMA)).drop("start_ts").collect()
    assert [tuple(r) for r in got] == [("s", 7, 120.0, 2, 3, 0, 1)]


def test_a_price_that_returns_starts_a_new_series(spark):
    history = [(1, None, 1), (2, 5.0, 2), (3, None, 3), (5, 4.0, 4), (5, 4.0, 4), (6, 5.0, 5)]
    rows = [(f"2026-01-0{day} 00:00:00", 1, n, 0, price) for day, price, n in history] + [("2026-01-04 00:00:00", 2, 0, 0, None)]
    snapshots = spark.createDataFrame(rows, "snapshot_ts string, appid long, eventos_mysql_ultimos_min long, "
                                            "eventos_foro_ultimos_min long, price double").withColumn("snapshot_ts", F.to_timestamp("snapshot_ts"))
    got = prices.price_change_effect(snapshots).selectExpr("day(valid_from)", "day(valid_to)", "price", "previous_price", "runs", "events")
    assert sorted(tuple(r) for r in got.collect()) == [(2, 5, 5.0, None, 3, 5), (5, 6, 4.0, 5.0, 1, 4), (6, None, 5.0, 4.0, 1, 5)]


def test_games_are_related_by_shared_users(spark):
    members = {1: [1, 2, 3], 2: [1, 2, 3, 4], 3: [2, 3], 4: [9], None: [1, 2]}
    rows = [_document(10 * (game or 0) + user, game, user) for game, users in members.items() for user in users] * 2
    got = forum.related_games(spark.createDataFrame(rows, FORUM_SCHEMA), k=1).collect()
    assert sorted(tuple(r) for r in got) == [(1, 1, 2, 3, 0.75), (2, 1, 1, 3, 0.75), (3, 1, 1, 2, 2 / 3)]


def test_pairs_of_games_are_counted_where_they_arise(spark):
    # Made-up users who know 400 games each: their 79,800 pairs of games are never joined or shuffled as rows.
    members = spark.range(3).join(spark.range(400).withColumnRenamed("id", "appid")).select(F.col("id").alias("usuario_id"), "appid")
    related = forum.related_games(members.where("usuario_id < 2 or appid < 2"))
    assert not re.search(r"Join Inner, .*usuario_id", related._jdf.queryExecution().optimizedPlan().toString())
    rows = related.collect()
    assert len(rows) == 4000 and {(r.shared_users, r.similarity) for r in rows if r.appid == 0} == {(3, 1.0), (2, 2 / 3)}
    assert [r.related_appid for r in sorted(rows, key=lambda r: r.rank) if r.appid == 1] == [0, *range(2, 11)]


def test_standout_words_count_comments_not_occurrences(spark):
    texts = [(1, "Lag, lag LAG!"), (1, "el lag"), (1, "EL mapa"), (2, "el mapa"), (2, "el\nmapa"), (2, ""), (2, None)]
    rows = [_document(i, game, text=text) for i, (game, text) in enumerate(texts)] * 2
    got = forum.forum_standout_words(spark.createDataFrame(rows, FORUM_SCHEMA), m=2).collect()
    assert sorted((r[0], r[1], r[2], r[3], round(r[4], 6)) for r in got) == [(1, 1, "lag", 2, 2.0), (2, 1, "mapa", 2, round(4 / 3, 6))]
