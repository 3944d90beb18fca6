"""Approximate nearest vectors through learned partitions.

A bounded sample of the vectors is linked to its nearest neighbours, and that graph is cut into parts
of equal size with few links between them.  A small network learns to tell from a vector which parts
hold its neighbours.  Every vector is then filed under its likeliest part, and a query is compared
exactly with the vectors of its few likeliest parts.  How many parts that takes is measured on sample
vectors that the network has not seen.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atalaya.llm.tables import fit_in_task, read_corpus, store

NEIGHBOURS = 10
QUERY_EVERY = 100
# The index learns from at most this many vectors, picked by a hash of their id.
SAMPLE_ROWS = 12_000
PARTS = 32
# Small samples are cut into fewer parts, of at least this many vectors each.
LEAST_PART = 100
HIDDEN = 64
# Share of the true neighbours that the sample's held-out queries must find.
RECALL = 0.97
# Vectors and queries in a block, and vector blocks that one copy of the queries meets.
VECTOR_BLOCK, QUERY_BLOCK, SLOT_BLOCKS = 4096, 256, 16


# ---- the learned partition --------------------------------------------------------------

@dataclass
class PartitionModel:
    """Routes vectors of one length; ``probes`` is the number of parts that a query visits."""

    middle: np.ndarray
    scale: float
    layers: list[np.ndarray]
    probes: int = 1

    @property
    def parts(self) -> int:
        return len(self.layers[3])

    def likelihoods(self, vectors: np.ndarray) -> np.ndarray:
        return _forward(self.layers, (vectors - self.middle) / self.scale)[1]

    def route(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        """The ``probes`` likeliest parts of each vector, best first."""
        return np.argsort(-self.likelihoods(vectors), axis=1, kind="stable")[:, :probes]


def _forward(layers: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = np.maximum(x @ w1 + b1, 0)
    logits = hidden @ w2 + b2
    odds = np.exp(logits - logits.max(1, keepdims=True))
    return hidden, odds / odds.sum(1, keepdims=True)


def neighbour_graph(vectors: np.ndarray, asked: np.ndarray, k: int) -> np.ndarray:
    """Row numbers of the k nearest other vectors of the asked rows."""
    squares, found = (vectors ** 2).sum(1), []
    for at in range(0, len(asked), 512):
        rows = asked[at:at + 512]
        distance = squares[None] - 2 * vectors[rows] @ vectors.T
        distance[np.arange(len(rows)), rows] = np.inf
        found.append(np.argpartition(distance, k - 1, axis=1)[:, :k])
    return np.concatenate(found)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, sweeps: int = 12, slack: float = 1.05) -> np.ndarray:
    """A part for each vector such that few graph links run between parts.

    Starts from halves, halves of these and so on, cut at the median of the widest direction, and then
    moves vectors to the part that holds most of their neighbours while that part has room.
    """
    part = np.zeros(len(vectors), np.int64)
    pending = [(np.arange(len(vectors)), 0, parts)]
    while pending:
        rows, first, n = pending.pop()
        part[rows] = first
        if n > 1:
            own = vectors[rows] - vectors[rows].mean(0)
            direction = np.linalg.eigh(own.T @ own)[1][:, -1]
            order = rows[np.argsort(own @ direction, kind="stable")]
            cut = len(rows) * (n // 2) // n
            pending += [(order[:cut], first, n // 2), (order[cut:], first + n // 2, n - n // 2)]
    ends = np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()
    source, target = np.concatenate(ends), np.concatenate(ends[::-1])
    sizes, room = np.bincount(part, minlength=parts), int(np.ceil(slack * len(vectors) / parts))
    for _ in range(sweeps):
        links = np.bincount(source * parts + part[target], minlength=len(vectors) * parts).reshape(-1, parts)
        gain = links - links[np.arange(len(part)), part][:, None]
        moved = 0
        for row in np.argsort(-gain.max(1), kind="stable"):
            best = int(gain[row].argmax())
            if gain[row, best] <= 0:
                break
            if sizes[best] < room:
                sizes[part[row]] -= 1
                sizes[best] += 1
                part[row] = best
                moved += 1
        if not moved:
            break
    return part


def _descend(layers: list[np.ndarray], x: np.ndarray, wanted: np.ndarray, rng, epochs: int = 12, rate: float = 3e-3) -> None:
    """Fit the network to the wanted shares of parts by Adam."""
    means, squares, step = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers], 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(order), 128):
            rows = order[at:at + 128]
            hidden, shares = _forward(layers, x[rows])
            error = (shares - wanted[rows]) / len(rows)
            back = (error @ layers[2].T) * (hidden > 0)
            step += 1
            for p, m, s, g in zip(layers, means, squares, (x[rows].T @ back, back.sum(0), hidden.T @ error, error.sum(0))):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)


def train(vectors: np.ndarray, k: int = NEIGHBOURS, seed: int = 11) -> PartitionModel:
    """Learn the parts of a sample, and how many of them a query must visit to find RECALL of its k neighbours."""
    rng = np.random.default_rng(seed)
    middle, scale = vectors.mean(0), float(vectors.std()) or 1.0
    x = (vectors - middle) / scale
    parts = max(1, min(PARTS, len(x) // LEAST_PART))
    sizes = [(x.shape[1], HIDDEN), (HIDDEN,), (HIDDEN, parts), (parts,)]
    layers = [rng.normal(0, np.sqrt(2 / s[0]), s) if len(s) == 2 else np.zeros(s) for s in sizes]
    model = PartitionModel(middle, scale, layers)
    if parts == 1:
        return model
    k = min(k, len(x) - 1)
    unseen = rng.random(len(x)) < 0.1
    unseen[:2] = True, False
    known = np.flatnonzero(~unseen)
    graph = neighbour_graph(x[known], np.arange(len(known)), min(k, len(known) - 1))
    part = balanced_parts(x[known], graph, parts)
    near = np.concatenate([part[graph], part[:, None]], 1)
    wanted = np.stack([(near == p).mean(1) for p in range(parts)], 1)
    _descend(layers, x[known], wanted, rng)

    filed = model.route(vectors, 1)[:, 0]
    asked = np.flatnonzero(unseen)
    place = np.argsort(np.argsort(-model.likelihoods(vectors[asked]), axis=1, kind="stable"), axis=1)
    visited = np.take_along_axis(place, filed[neighbour_graph(x, asked, k)], 1)
    model.probes = 1 + int(np.quantile(visited, RECALL, method="higher"))
    return model


# ---- the search -------------------------------------------------------------------------

def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) as doubles, without vectors that are null, empty or zero or hold null or non-finite components."""
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(vectors["vec_id"].cast("long").alias("vec_id"), vectors["embedding"].cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & sound & F.exists("vector", lambda x: x != 0)))


def fit(vectors: DataFrame) -> PartitionModel | None:
    """Learn from at most SAMPLE_ROWS of the (vec_id, vector) rows; the commonest vector length of the sample counts."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(SAMPLE_ROWS)

    def learn(rows: pa.Table) -> bytes:
        arrays = [np.array(v) for v in rows.column("vector").to_pylist()]
        lengths = np.array([len(v) for v in arrays])
        return pickle.dumps(train(np.stack([v for v in arrays if len(v) == np.bincount(lengths).argmax()])))

    made = fit_in_task(sample, ["vec_id", "vector"], learn)
    return made and pickle.loads(made)


def _file(vectors: DataFrame, model: PartitionModel, probes: int, rows: int) -> DataFrame:
    """Blocks of up to ``rows`` vectors of one part: part, ids and values.

    A vector lies in its ``probes`` likeliest parts.  Vectors of a length the model doesn't know form a part of
    their own, named by the negative length.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], list[np.ndarray]] = {}
        for batch in batches:
            column = batch.column("vector")
            starts, flat = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
            ids, lengths = batch.column("vec_id").to_numpy(), np.diff(starts)
            for n in np.unique(lengths).tolist():
                at = np.flatnonzero(lengths == n)
                own = flat[starts[at][:, None] + np.arange(n)]
                known = n == len(shared.value.middle)
                parts = shared.value.route(own, probes) if known else np.full((len(at), 1), -n)
                for part in np.unique(parts).tolist():
                    here = (parts == part).any(1)
                    new = [ids[at][here], own[here]]
                    new = [np.concatenate(x) for x in zip(held[part], new)] if part in held else new
                    while len(new[0]) >= rows:
                        yield packed(part, [x[:rows] for x in new])
                        new = [x[rows:] for x in new]
                    held[part] = new
        for part, rest in held.items():
            if len(rest[0]):
                yield packed(part, rest)

    def packed(part: int, columns: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *(pa.array([x.tobytes()]) for x in columns)],
                                          ["part", "ids", "values"])

    return vectors.mapInArrow(run, "part int, ids binary, values binary")


def _nearest_in_blocks(k: int):
    """The k nearest other vectors of each query of a block within one vector block."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, asked = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                vectors = np.frombuffer(row["values"]).reshape(len(ids), -1)
                queries = np.frombuffer(row["queries"]).reshape(len(asked), -1)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in _nearest(ids, vectors, asked, queries, k)],
                                                 ["query_id", "vec_id", "score"])
    return run


def _nearest(ids, vectors, asked, queries, k: int) -> list[np.ndarray]:
    """Products give distances up to rounding; whatever may be among the k nearest is measured exactly."""
    squares, own = (vectors ** 2).sum(1), (queries ** 2).sum(1)
    with np.errstate(all="ignore"):
        rough = np.nan_to_num(own[:, None] + squares[None] - 2 * queries @ vectors.T, nan=np.inf)
        rough[asked[:, None] == ids[None]] = np.inf
        kth = np.partition(rough, k - 1, axis=1)[:, k - 1] if len(ids) > k else np.full(len(asked), np.inf)
        limit = kth + 1e-9 * (own + squares.max())
    found = []
    for q in range(len(asked)):
        near = np.flatnonzero((rough[q] <= limit[q]) & (ids != asked[q]))
        score = np.sqrt(((vectors[near] - queries[q]) ** 2).sum(1))
        best = np.lexsort((ids[near], score))[:k]
        found.append((np.full(len(best), asked[q]), ids[near][best], score[best]))
    return [np.concatenate(x) for x in zip(*found)]


def _search(blocks: DataFrame, slots: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Every query block meets the vector blocks of its part; large parts are dealt into slots that each get a copy."""
    left = blocks.join(slots, "part").withColumn("slot", F.pmod(F.xxhash64("ids"), "slots").cast("int"))
    right = (queries.withColumnsRenamed({"ids": "query_ids", "values": "queries"}).join(slots, "part")
             .withColumn("slot", F.explode(F.expr("sequence(0, slots - 1)"))).drop("slots"))
    near = left.join(right, ["part", "slot"]).select("ids", "values", "query_ids", "queries").mapInArrow(
        _nearest_in_blocks(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def near_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """query_id, rank, vec_id and score (Euclidean distance) of about the k nearest other vectors of every query.

    Both tables have vec_id and embedding.  Vectors that are null, empty or zero or hold null or non-finite
    components take no part, and only vectors of equal length are compared.  Equal distances go to the
    smaller vec_id.  A query whose parts hold fewer than k others is compared with all vectors, and gets
    all of them if there are fewer.  Repeated vectors count as rows; of queries with one id, one is asked.
    """
    rows, asked = usable_vectors(vectors), usable_vectors(queries).dropDuplicates(["vec_id"])
    model = fit(rows)
    if model is None:
        return rows.limit(0).selectExpr("vec_id as query_id", "1 as rank", "vec_id", "double(0) as score")
    blocks = store(_file(rows, model, 1, VECTOR_BLOCK), "filed-vectors")
    slots = blocks.groupBy("part").agg(F.ceil(F.count("*") / SLOT_BLOCKS).cast("int").alias("slots"))
    found = store(_search(blocks, slots, _file(asked, model, model.probes, QUERY_BLOCK), k), "near-vectors")
    if model.probes == model.parts:
        return found
    short = asked.join(found.where(F.col("rank") == k), F.col("query_id") == asked["vec_id"], "left_anti")
    return found.join(short, F.col("query_id") == short["vec_id"], "left_anti").unionByName(
        _search(blocks, slots, _file(short, model, model.parts, QUERY_BLOCK), k))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The near vectors of every vector whose id is divisible by QUERY_EVERY, among all vectors of a folder."""
    vectors = read_corpus(spark, folder, "embeddings")
    return near_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
