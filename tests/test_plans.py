"""Physical-plan checks: filters and column lists reach the scan, top-k is limited before
its exchange, the catalog is restricted before the fact join, and no Python runs per row."""

import pytest

from atalaya.plans import dashboards, enrichment, kpis, quality
from conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_window_bound_and_columns_reach_the_game_event_scan(spark, folder):
    text = plan(enrichment.filter_trailing_window(spark, folder))
    assert "GreaterThanOrEqual(fecha_evento," in text
    assert "ReadSchema: struct<id:bigint,appid:bigint,fecha_evento:string>" in text


def test_top_k_is_limited_before_the_exchange(spark, folder):
    text = plan(enrichment.top_k_per_source(spark, folder))
    assert "WindowGroupLimit" in text


def test_catalog_is_restricted_before_the_fact_join(spark, folder):
    text = optimized(enrichment.active_catalog_rows(spark, folder))
    semi = text.find("LeftSemi")
    inner = text.find("Join Inner")
    assert semi != -1 and inner != -1 and semi > inner  # deeper in the tree, so printed later


@pytest.mark.parametrize("job", [enrichment.enrich_activity, kpis.kpi_by_genre, dashboards.panel_by_source,
                                 dashboards.forum_interactions_by_type,
                                 quality.feed_silence_gaps, dashboards.approx_distinct_forum_users])
def test_no_python_evaluation_in_plans(spark, folder, job):
    text = plan(job(spark, folder))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_latest_server_state_is_an_aggregate_not_a_window(spark, folder):
    text = plan(dashboards.latest_server_state(spark, folder))
    assert "Window" not in text and "Aggregate" in text


def test_kpi_scan_reads_only_needed_columns(spark, folder):
    text = plan(kpis.kpi_by_genre(spark, folder))
    assert ("ReadSchema: struct<genero_key:int,price:decimal(10,2),pct_pos_total:int,"
            "average_playtime_forever:int>") in text
