"""Exact nearest vectors by integer inner product.

Vectors and queries are packed into blocks, and every query block meets every vector block.  A task keeps
the k best vectors of the queries at hand while vector blocks pass by, so it returns few rows however many
it has scored; a last ranking takes the best of all tasks.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atalaya.llm.tables import read_corpus, store

NEIGHBOURS = 5
QUERY_EVERY = 50
SCALE = 256
# Vectors and queries in a block.
VECTOR_BLOCK, QUERY_BLOCK = 4096, 2048
# Queries scored at once, and the most vector blocks of a slot on average.
SCORED, SLOT_BLOCKS = 256, 16


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector): components as floor(256 * x), without vectors that hold null or non-finite ones."""
    scaled = F.transform(F.col("embedding"), lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(vectors["vec_id"].cast("long").alias("vec_id"), vectors["embedding"].alias("embedding"))
            .where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable).select("vec_id", scaled.alias("vector")))


def _pack(vectors: DataFrame, rows: int, names: str) -> DataFrame:
    """Up to ``rows`` vectors of one length per row: the length, their ids and their values."""
    size, ids, values = names.split()

    def run(batches):
        held: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            vector = batch.column("vector")
            starts, flat = vector.offsets.to_numpy(), vector.values.to_numpy(zero_copy_only=False)
            vec_ids, lengths = batch.column("vec_id").to_numpy(zero_copy_only=False), np.diff(starts)
            for n in np.unique(lengths).tolist():
                at = np.flatnonzero(lengths == n)
                new = [vec_ids[at], flat[starts[at][:, None] + np.arange(n)]]
                new = [np.concatenate(x) for x in zip(held[n], new)] if n in held else new
                while len(new[0]) >= rows:
                    yield packed(n, [x[:rows] for x in new])
                    new = [x[rows:] for x in new]
                held[n] = new
        for n, rest in held.items():
            if len(rest[0]):
                yield packed(n, rest)

    def packed(n: int, columns: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([n], pa.int32()), *(pa.array([x.tobytes()]) for x in columns)], [size, ids, values])

    return vectors.mapInArrow(run, f"{size} int, {ids} binary, {values} binary")


def _meet(blocks: DataFrame, queries: DataFrame) -> DataFrame:
    """Every query block beside every vector block of the same vector length.

    Vector blocks are dealt into slots, and the query blocks are copied to each slot.  The copies outgrow a
    broadcast, whatever the size of the queries suggests.  A merge join passes a slot's vector blocks by one
    query block after another.
    """
    partitions, n = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")), blocks.count()
    slots = max(1, min(2 * partitions, n), ceil(n / SLOT_BLOCKS))
    dealt = blocks.withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(slots)).cast("int"))
    copies = queries.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    return copies.hint("merge").join(dealt, ["size", "slot"]).select("query_ids", "queries", "ids", "values")


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact scores, in the smallest type that holds every partial sum: no sum exceeds the product of the norms."""
    bound = np.prod([max(1, np.sqrt((x ** 2).sum(1).max())) for x in (queries, vectors)])
    kind = np.float32 if bound < 2 ** 23 else np.float64 if bound < 2 ** 52 else np.int64
    return queries.astype(kind) @ vectors.astype(kind).T


class _Best:
    """The k best vectors so far of some queries; equal scores go to the smaller id."""

    def __init__(self, k: int, query_ids: np.ndarray, queries: np.ndarray):
        self.k, self.query_ids, self.queries = k, query_ids, queries
        self.row, self.ids, self.scores = (np.empty(0, np.int64) for _ in range(3))
        # What a vector must reach: the score and id of the kth best.
        self.low, self.last = (np.full(len(query_ids), limit) for limit in (np.iinfo(np.int64).min, np.iinfo(np.int64).max))

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = _inner_products(self.queries, vectors)
        low = self.low.astype(scores.dtype)
        if len(self.row) < self.k * len(low) and len(ids) > self.k + 1:
            # One more than k, since a query may meet itself.
            low = np.maximum(low, np.partition(scores, -self.k - 1, axis=1)[:, -self.k - 1])
        row, column = np.nonzero(scores >= low[:, None])
        new, found = ids[column], scores[row, column].astype(np.int64)
        better = (new != self.query_ids[row]) & ((found > self.low[row]) | (new < self.last[row]))
        if not better.any():
            return
        row, new, found = (np.concatenate(x) for x in ((self.row, row[better]), (self.ids, new[better]), (self.scores, found[better])))
        order = np.lexsort((new, -found, row))
        place = np.arange(len(row)) - np.searchsorted(row[order], row[order])
        self.row, self.ids, self.scores = (x[order][place < self.k] for x in (row, new, found))
        kth = order[place == self.k - 1]
        self.low[row[kth]], self.last[row[kth]] = found[kth], new[kth]

    def rows(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (self.query_ids[self.row], self.ids, self.scores)],
                                          ["query_id", "vec_id", "score"])


def _best(k: int):
    """The k best vectors of every query among the blocks that its block meets in a row."""
    def run(batches):
        block, parts = None, []
        for batch in batches:
            for i in range(batch.num_rows):
                met = {name: batch.column(name)[i].as_buffer() for name in ("query_ids", "queries", "ids", "values")}
                if block is None or not met["query_ids"].equals(block):
                    yield from (part.rows() for part in parts)
                    block = pa.py_buffer(met["query_ids"].to_pybytes())
                    query_ids = np.frombuffer(block, np.int64)
                    queries = np.frombuffer(met["queries"].to_pybytes()).reshape(len(query_ids), -1)
                    parts = [_Best(k, query_ids[at:at + SCORED], queries[at:at + SCORED]) for at in range(0, len(query_ids), SCORED)]
                ids = np.frombuffer(met["ids"], np.int64)
                vectors = np.frombuffer(met["values"]).reshape(len(ids), -1)
                for part in parts:
                    part.add(ids, vectors)
        yield from (part.rows() for part in parts)
    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """query_id, rank, vec_id and score of the k best other vectors of every query.

    Both tables have vec_id and embedding.  Vectors that are null or empty or hold null or non-finite
    components take no part, and only vectors of equal length are compared.  Equal scores go to the
    smaller vec_id; a query with fewer than k others returns them all.  Repeated ids count as rows.
    """
    blocks = store(_pack(whole_vectors(vectors), VECTOR_BLOCK, "size ids values"), "vector-blocks")
    asked = _pack(whole_vectors(queries).dropDuplicates(["vec_id"]), QUERY_BLOCK, "size query_ids queries")
    found = _meet(blocks, asked).mapInArrow(_best(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest vectors of every vector whose id is divisible by QUERY_EVERY, among all vectors of a folder."""
    vectors = read_corpus(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
