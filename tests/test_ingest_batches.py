"""Bounded document batches, readings delivered again, and activity counted from stored time slices."""

import pytest
from atalaya.functions.times import to_utc_datetime
from atalaya.operators import activity
from atalaya.sources import incremental
from conftest import data_dir

AS_OF = to_utc_datetime("2026-10-01T00:00:00Z")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_backlog_is_cut_at_every_nth_document(spark, folder):
    forum = spark.read.parquet(f"{data_dir(folder)}/eventos_foro.parquet")
    ids = sorted({r[0].lower() for r in forum.select("_id").collect()})
    got = incremental.document_batches(forum, ids[9], 70).orderBy("batch").collect()
    parts = [ids[i:i + 70] for i in range(10, len(ids), 70)]
    assert [(r[0], r[1], r[2].lower(), r[3].lower()) for r in got] == [(i, len(p), p[0], p[-1]) for i, p in enumerate(parts, 1)]
