"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in few bits are found by the generalised pigeonhole principle: the
64 bits are dealt into parts, correlated bits together, and each part gets a distance
threshold of its own.  If the thresholds sum to (bound - parts + 1), any two fingerprints
within the bound agree on at least one part to within that part's threshold.  Which parts
and thresholds are cheapest depends on how the fingerprints are spread, so both follow from
counts over all of them; every choice finds the same links.
"""

from __future__ import annotations

from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atalaya.llm.graph import connected_components
from atalaya.llm.tables import read_corpus, store, words_of

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Members of one probe key that are compared in one piece; longer lists are dealt out in pairs of pieces.
PIECE = 4096
_SLICE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text, as a signed 64-bit number; 0 for a text without words."""
    words = words_of(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    last = ends[shingle_words - 1:] or ends[-1:]
    starts = [0, *(e + 1 for e in ends[:len(last) - 1])]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(last), _SLICE):
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in
                              zip(starts[at:at + _SLICE], last[at:at + _SLICE])), ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(last)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) of every row of ``docs`` (doc_id, text); a null text has no words."""
    def run(batches):
        for batch in batches:
            fps = [fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fps, pa.int64())], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(run, "doc_id long, fp long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: doc_id, fingerprint (hex) and component_id.

    component_id is the smallest doc_id that can be reached over links between fingerprints
    within ``max_distance`` bits.  Texts without words share fingerprint zero.  Repeated rows
    give repeated results; a group with no known doc_id has a null component_id.
    """
    prints = store(fingerprints(docs, shingle_words), "fingerprints")
    distinct = store(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    components = connected_components(close_pairs(distinct.select("fp"), max_distance))
    labelled = distinct.join(components, distinct.fp == components.node, "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = labelled.join(smallest, "component").select("fp", "component_id")
    return prints.join(by_print, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def close_pairs(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all fingerprints of ``distinct`` (fp) within the distance.

    Every pair within the distance is connected through returned links, each of which is itself
    within the distance.  Among many fingerprints that are all close, a spanning tree is
    returned instead of all pairs.
    """
    parts = choose_parts(distinct, max_distance)
    return _verify(_probe_keys(distinct, parts), max_distance).distinct()


# ---- parts and thresholds -------------------------------------------------------------

def choose_parts(distinct: DataFrame, max_distance: int) -> list[tuple[list[int], int]]:
    """The cheapest (bits of a part, threshold) list over two to four parts."""
    related = _bit_correlation(distinct)
    plans = {m: _group_bits(related, m) for m in (2, 3, 4)}
    rows = distinct.mapInArrow(_part_values(plans), "plan int, part int, value long")
    sizes = rows.groupBy("plan", "part", "value").count()
    counts = {(r["plan"], r["part"]): (r["n"], float(r["pairs"])) for r in sizes.groupBy("plan", "part").agg(
        F.sum("count").alias("n"), F.sum(F.col("count").cast("double") * (F.col("count") - 1)).alias("pairs")).collect()}
    best = None
    for m, parts in plans.items():
        cost = [[_cost(len(bits), t, *counts.get((m, i), (0, 0.0))) for t in range(-1, max_distance + 1)]
                for i, bits in enumerate(parts)]
        total, thresholds = allocate(cost, max_distance - m + 1)
        if best is None or total < best[0]:
            best = total, list(zip(parts, thresholds))
    return [(bits, t) for bits, t in best[1] if t >= 0]


def allocate(cost: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds (from -1, which skips a part) with the given sum and the least summed cost.

    ``cost[i][t + 1]`` is the cost of threshold t in part i; solved part by part.
    """
    states = {0: (0.0, [])}
    for options in cost:
        following = {}
        for spent, (so_far, chosen) in states.items():
            for k, c in enumerate(options):
                option = (so_far + c, [*chosen, k - 1])
                if spent + k - 1 not in following or option < following[spent + k - 1]:
                    following[spent + k - 1] = option
        states = following
    return states[total]


def _cost(width: int, threshold: int, n: int, pairs: float) -> float:
    """Keys written plus comparisons expected, in units of one key."""
    if threshold < 0:
        return 0.0
    ball = sum(comb(width, k) for k in range(threshold + 1))
    return n * _variants(width, threshold) + 0.1 * ball * max(pairs, float(n) * n / 2 ** width)


def _variants(width: int, threshold: int) -> int:
    return sum(comb(width, k) for k in range((threshold + 1) // 2 + 1))


def _bit_correlation(distinct: DataFrame) -> np.ndarray:
    """64 x 64 absolute correlations of the bits over all fingerprints."""
    def run(batches):
        total, n = np.zeros((BITS + 1, BITS + 1), np.int64), 0
        for batch in batches:
            bits = _bits(batch.column("fp").to_numpy(zero_copy_only=False))
            bits = np.hstack([bits, np.ones((len(bits), 1))])
            total += (bits.T @ bits).astype(np.int64)
            n += len(bits)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["cell", "n"])

    sums = np.zeros((BITS + 1) ** 2)
    for r in distinct.mapInArrow(run, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        sums[r["cell"]] = r["n"]
    sums = sums.reshape(BITS + 1, BITS + 1)
    n = max(sums[-1, -1], 1)
    mean = sums[-1, :-1] / n
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    return np.abs(sums[:-1, :-1] / n - np.outer(mean, mean)) / np.outer(spread, spread)


def _group_bits(related: np.ndarray, m: int) -> list[list[int]]:
    """Deal the bits into m parts of nearly equal width; each part takes the bits most
    correlated with those it already has."""
    free, parts = set(range(BITS)), []
    for k in range(m):
        width = (BITS - k - 1) // m + 1
        part = [max(sorted(free), key=lambda b: related[b, sorted(free)].sum())]
        free.discard(part[0])
        while len(part) < width:
            part.append(max(sorted(free), key=lambda b: related[b, part].sum()))
            free.discard(part[-1])
        parts.append(sorted(part))
    return parts


def _bits(fps: np.ndarray) -> np.ndarray:
    """Rows of 64 zeros and ones, the most significant bit first."""
    return np.unpackbits(fps.astype(">i8").view(np.uint8).reshape(-1, 8), axis=1).astype(np.float64)


def _gather(fps: np.ndarray, bits: list[int]) -> np.ndarray:
    """The given bits of each fingerprint, packed into one number."""
    out = np.zeros(len(fps), np.uint64)
    for b in bits:
        out = (out << np.uint64(1)) | ((fps >> np.uint64(BITS - 1 - b)) & np.uint64(1))
    return out


def _part_values(plans: dict[int, list[list[int]]]):
    def run(batches):
        for batch in batches:
            fps = batch.column("fp").to_numpy(zero_copy_only=False).view(np.uint64)
            for m, parts in plans.items():
                for i, bits in enumerate(parts):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(fps), m, np.int32)), pa.array(np.full(len(fps), i, np.int32)),
                         pa.array(_gather(fps, bits).view(np.int64))], ["plan", "part", "value"])
    return run


# ---- probing and checking -------------------------------------------------------------

def _probe_keys(distinct: DataFrame, parts: list[tuple[list[int], int]]) -> DataFrame:
    """(part, value, fp): each part's value with up to half its threshold of bits flipped.

    Both sides of a pair write such keys, so values that differ in t bits meet in the middle.
    """
    masks = []
    for bits, threshold in parts:
        width = len(bits)
        masks.append([sum(1 << b for b in flips) for k in range((threshold + 1) // 2 + 1)
                      for flips in combinations(range(width), k)])

    def run(batches):
        for batch in batches:
            fps = batch.column("fp").to_numpy(zero_copy_only=False)
            for i, (bits, _) in enumerate(parts):
                values = _gather(fps.view(np.uint64), bits)
                for mask in masks[i]:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(fps), i, np.int32)),
                         pa.array((values ^ np.uint64(mask)).view(np.int64)), pa.array(fps)], ["part", "value", "fp"])

    return distinct.mapInArrow(run, "part int, value long, fp long")


def _verify(keys: DataFrame, max_distance: int) -> DataFrame:
    """Compare the fingerprints that share a key.

    Keys arrive sorted.  A key with more than PIECE fingerprints is not compared where it is
    found: it is cut into pieces, and all pairs of pieces are dealt out over the cluster.
    """
    def run(batches):
        for part, value, fps in _whole_runs(batches):
            edge = np.flatnonzero((part[1:] != part[:-1]) | (value[1:] != value[:-1])) + 1
            starts, ends = np.r_[0, edge], np.r_[edge, len(fps)]
            length = ends - starts
            found = [_links_of_short_runs(fps, starts, length, max_distance)]
            for s, e in zip(starts[length > 8], ends[length > 8]):
                if e - s <= PIECE:
                    found.append(spanning_links(fps[s:e], max_distance))
                    continue
                pieces = [fps[i:i + PIECE // 2] for i in range(s, e, PIECE // 2)]
                for x, y in combinations(range(len(pieces)), 2):
                    yield _found(np.zeros((0, 2), np.int64), [np.r_[pieces[x], pieces[y]].tobytes()])
            yield _found(np.concatenate(found), [])

    def compare(batches):
        for batch in batches:
            for piece in batch.column("piece").to_pylist():
                links = spanning_links(np.frombuffer(piece, np.int64), max_distance)
                yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    checked = store(keys.repartition(partitions, "part", "value").sortWithinPartitions("part", "value")
                    .mapInArrow(run, "a long, b long, piece binary"), "checked-keys")
    dealt = checked.where("piece is not null").select("piece").repartition(partitions)
    return checked.where("piece is null").select("a", "b").unionByName(dealt.mapInArrow(compare, "a long, b long"))


def _found(links: np.ndarray, pieces: list[bytes]) -> pa.RecordBatch:
    none = [None] * len(pieces)
    return pa.RecordBatch.from_arrays(
        [pa.concat_arrays([pa.array(links[:, k]), pa.array(none, pa.int64())]) for k in (0, 1)]
        + [pa.array([None] * len(links) + pieces, pa.binary())], ["a", "b", "piece"])


def _whole_runs(batches):
    """The sorted columns, cut only between keys."""
    held = None
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if held is not None:
            columns = [np.concatenate(pair) for pair in zip(held, columns)]
        if not len(columns[0]):
            continue
        last = (columns[0] == columns[0][-1]) & (columns[1] == columns[1][-1])
        cut = int(np.argmax(last))
        if cut:
            yield [c[:cut] for c in columns]
        held = [c[cut:] for c in columns]
    if held is not None:
        yield held


def _links_of_short_runs(fps: np.ndarray, starts: np.ndarray, length: np.ndarray, max_distance: int) -> np.ndarray:
    """All links within runs of two to eight fingerprints, compared at one offset after another."""
    links = []
    for offset in range(1, 8):
        for shift in range(8 - offset):
            at = starts[(length <= 8) & (length > offset + shift)] + shift
            near = np.bitwise_count((fps[at] ^ fps[at + offset]).view(np.uint64)) <= max_distance
            links.append(np.stack([fps[at[near]], fps[at[near] + offset]], 1))
    return np.concatenate(links)


def spanning_links(fps: np.ndarray, max_distance: int) -> np.ndarray:
    """A spanning forest of the links among the given fingerprints."""
    left, links = np.unique(fps), []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count((left ^ at).view(np.uint64)) <= max_distance
            links += [(at, x) for x in left[near]]
            reached += list(left[near])
            left = left[~near]
    return np.array(links, np.int64).reshape(-1, 2)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all documents of a folder."""
    return near_duplicate_groups(read_corpus(spark, folder, "documents"))


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                       max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id.

    Rows without a doc_id are kept, as nothing tells them apart; of rows that repeat the kept
    doc_id with different texts, all stay.  Columns are unchanged.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    extra = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_extra_id")).distinct()
    return docs.join(extra, docs["doc_id"] == extra["_extra_id"], "left_anti")
