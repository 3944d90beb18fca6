"""Shared fixtures: one local Spark session, the bundled table folders, and a DuckDB
connection with the same tables registered as views."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from atalaya.session import build_session

TABLES = ("fact_juego_metricas", "dim_juego", "dim_genero", "dim_fecha", "eventos_juegos", "eventos_foro",
          "logs_servidor", "sensores_servidores", "kpi_resumen_juegos", "conteos_indices",
          "catalogo_plano", "instantaneas_actividad", "lecturas_ingesta")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    s = build_session("atalaya-tests", master="local[4]", shuffle_partitions=4,
                      extra={"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(v):
    if isinstance(v, float):
        return (False, f"{v:.4f}")
    return (v is None, str(v))


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple(_sort_key(x) for x in r))


def same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (math.isnan(a) and math.isnan(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, con, sql: str) -> None:
    got = normalized([tuple(r) for r in spark_df.collect()])
    res = con.execute(sql)
    want = normalized(res.fetchall())
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    cols = [d[0] for d in res.description]
    assert list(spark_df.columns) == cols, f"columns {spark_df.columns} != {cols}"
    for a, b in zip(got, want):
        assert same_value(a, b), f"{a} != {b}"
