"""Learned partitions against brute force.  All vectors but the bundled ones are made up."""

import os

import numpy as np
from pyspark.sql import functions as F

from atalaya.llm import vector_partitions

SCHEMA = "vec_id long, embedding array<double>, label string, part string, score string"


def frame(spark, rows):
    """Vectors with extra columns whose names clash with the search's own."""
    return spark.createDataFrame([(i, v, None, "x", "y") for i, v in rows], SCHEMA)


def by_brute_force(rows, asked, k):
    sound = [(i, np.array(v, float)) for i, v in rows
             if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    out = {}
    for q, x in sound:
        if q in asked:
            near = sorted((float(np.sqrt(((v - x) ** 2).sum())), i) for i, v in sound if i != q and len(v) == len(x))
            out[q] = near[:k]
    return out


def found(result):
    out = {}
    for q, rank, i, score in sorted(tuple(r) for r in result.collect()):
        out.setdefault(q, []).append((score, i))
        assert rank == len(out[q])
    return out


def test_small_tables_give_exact_neighbours(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-3, 4, 4).astype(float).tolist()) for i in range(90)]
    rows += [(100, None), (101, []), (102, [0.0] * 4), (103, [1.0, None, 0.0, 0.0]), (104, [float("nan"), 1.0, 1.0, 1.0]),
             (105, [float("inf")] * 4), (106, [1.0, 2.0]), (107, [2.0, 2.0]), (108, [7.0]), (None, [1.0] * 4), (109, [1e200] * 4)]
    vectors = frame(spark, rows)
    got = found(vector_partitions.near_vectors(vectors, vectors.where("vec_id % 2 = 0"), 7))
    want = {q: n for q, n in by_brute_force(rows, set(range(0, 200, 2)), 7).items() if n}
    assert got == want


def test_recall_on_the_bundled_vectors(spark):
    vectors = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    rows = [(r[0], r[1]) for r in vectors.select("vec_id", "embedding").collect()]
    want = by_brute_force(rows, {i for i, _ in rows if i % 100 == 0}, 10)
    got = found(vector_partitions.vector_neighbours(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")))
    assert got.keys() == want.keys() and all(len(n) == 10 for n in got.values())
    hits = sum(len({i for _, i in got[q]} & {i for _, i in n}) for q, n in want.items())
    assert hits >= 0.9 * 10 * len(want)


def test_a_third_of_equal_vectors_and_parts_without_enough_others(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = [(i, [5.0, 5.0, 5.0] if i % 3 == 0 else (rng.normal(0, 1, 3) + 9 * (i % 5)).tolist()) for i in range(1500)]
    vectors = frame(spark, rows)
    got = found(vector_partitions.near_vectors(vectors, vectors.where("vec_id < 30"), 400))
    want = by_brute_force(rows, set(range(30)), 400)
    assert all(len(got[q]) == 400 for q in want)
    assert [i for _, i in got[0]] == [i for _, i in want[0]]


def test_parts_are_balanced_and_follow_the_clusters():
    rng = np.random.default_rng(3)
    middles = rng.normal(0, 10, (8, 6))
    vectors = np.concatenate([m + rng.normal(0, 1, (100, 6)) for m in middles])
    graph = vector_partitions.neighbour_graph(vectors, np.arange(800), 10)
    part = vector_partitions.balanced_parts(vectors, graph, 8)
    assert np.bincount(part, minlength=8).max() <= 105
    assert (part[graph] == part[:, None]).mean() > 0.9


def test_no_vectors_give_no_rows(spark):
    vectors = frame(spark, [(1, [1.0])])
    assert vector_partitions.near_vectors(vectors.where(F.lit(False)), vectors).count() == 0
    assert vector_partitions.near_vectors(vectors, vectors.where(F.lit(False))).count() == 0
    assert vector_partitions.near_vectors(vectors, vectors).count() == 0
