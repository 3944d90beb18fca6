"""Benchmark items that leaked into documents, also when their passages were reordered.

Seeds, the hashed runs of five words, are joined between items and documents.  A document and an item
that share one are compared by greedy string tiling: the longest common run that isn't marked yet is
marked, again and again.  An item has leaked when the tiles cover at least four fifths of its words.
Items under five words leak only as a whole run.

Documents write only seeds that may occur in the benchmark.  A bitmap of fixed size tells which; the
larger the benchmark, the more seeds pass it, and the join still decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atalaya.llm.tables import read_corpus, store, text_slices

SEED_WORDS = 5
MIN_COVERAGE = 0.8
# The bitmap holds 2 ** BITMAP bits, two megabytes.
BITMAP = 24
_NO_MARKS = bytes(32 if chr(c) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else c for c in range(256))
_BASE = np.uint64(0x9E3779B97F4A7C15)


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return text.lower().encode("utf-8", "surrogatepass").translate(_NO_MARKS).split() if text else []


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = code = xxhash.xxh64_intdigest(word)
        return code

    def of(self, text: str | None) -> np.ndarray:
        words = plain_words(text)
        codes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        if len(self) > 500_000:
            self.clear()
        return codes


def _rolling(codes: np.ndarray, width: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``width`` words; runs of different widths differ too."""
    n = max(len(codes) - width + 1, 0)
    return reduce(lambda h, k: h * _BASE + codes[k:k + n], range(width), np.full(n, width, np.uint64))


def greedy_tiles(item: list[int] | np.ndarray, text: list[int] | np.ndarray, least: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Non-overlapping common runs (start in item, start in text, length), the longest first.

    Ties go to the earlier run in the item, then in the text.
    """
    item, text = np.asarray(item, np.uint64), np.asarray(text, np.uint64)
    # Only words in shared runs can be part of a tile; one word after each such stretch keeps them apart.
    shared = np.zeros(len(text) + 1, bool)
    at = np.flatnonzero(np.isin(_rolling(text, least), _rolling(item, least)))
    for k in range(least):
        shared[at + k] = True
    place = np.flatnonzero(shared | np.r_[False, shared[:-1]])
    words, free_text, free_item = np.r_[text, np.uint64(0)][place], shared[place], np.ones(len(item), bool)
    tiles: list[tuple[int, int, int]] = []
    while free_text.any():
        longest, matches = least, []
        run = np.zeros(len(words) + 1, np.int32)
        for i in range(len(item) - 1, -1, -1):
            run[:-1] = np.where(free_text & (words == item[i]), run[1:] + 1, 0) if free_item[i] else 0
            top = int(run.max())
            if top > longest:
                longest, matches = top, []
            if top == longest:
                matches.append((i, np.flatnonzero(run == top)))
        if not matches:
            break
        for i, starts in reversed(matches):
            if not free_item[i:i + longest].all():
                continue
            for j in starts.tolist():
                if free_text[j:j + longest].all():
                    free_item[i:i + longest] = free_text[j:j + longest] = False
                    tiles.append((i, int(place[j]), longest))
                    break
    return tiles


@F.arrow_udf(T.StructType([T.StructField("words", T.IntegerType()), T.StructField("seeds", T.ArrayType(T.LongType()))]))
def _item_seeds(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The number of words of an item and its seeds in order; an item under five words is one seed."""
    hashes = _WordHashes()
    for texts in batches:
        codes = [hashes.of(t) for t in texts.to_pylist()]
        seeds = [_rolling(c, min(len(c), SEED_WORDS)).view(np.int64) if len(c) else [] for c in codes]
        yield pa.StructArray.from_arrays([pa.array([len(c) for c in codes], pa.int32()), pa.array(seeds, pa.list_(pa.int64()))],
                                         ["words", "seeds"])


@F.arrow_udf(T.StructType([T.StructField("coverage", T.DoubleType()), T.StructField("tiles", T.IntegerType())]))
def _tiled(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The share of an item (second column) that a text (first column) covers, and the number of tiles."""
    hashes = _WordHashes()
    for texts, items in batches:
        rows, text, codes = [], None, None
        for now, item in zip(texts, items.to_pylist()):
            now = now.as_py()
            if codes is None or now != text:
                text, codes = now, hashes.of(now)
            wanted = hashes.of(item)
            tiles = greedy_tiles(wanted, codes, min(len(wanted), SEED_WORDS))
            rows.append({"coverage": sum(n for _, _, n in tiles) / len(wanted), "tiles": len(tiles)})
        yield pa.array(rows, pa.struct([("coverage", pa.float64()), ("tiles", pa.int32())]))


def _seeds_of_items(items: DataFrame, min_coverage: float, least_words: int) -> DataFrame:
    """(seed, item, width) of those seeds of each item that a leak can't do without.

    Tiles that cover enough of an item hold at least a fifth as many of its seeds as words.  So its most
    frequent seeds, one fewer than that, are left out: a document with a leak shares one of the others.
    """
    split = items.select("item", _item_seeds("item_text").alias("split")).where(F.col("split.words") >= max(least_words, 1))
    seeds = split.select("item", F.col("split.words").alias("words"), F.size("split.seeds").alias("n"), F.posexplode("split.seeds").alias("at", "seed"))
    frequency = seeds.groupBy("seed").agg(F.count(F.lit(1)).alias("frequency"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy("frequency", "seed", "at"))
    spare = F.greatest(F.ceil(F.col("words") * (min_coverage / SEED_WORDS) - 1e-9), F.lit(1)) - 1
    return (seeds.join(frequency, "seed").withColumn("rank", rank).where(F.col("rank") <= F.col("n") - spare)
            .select("seed", "item", F.least("words", F.lit(SEED_WORDS)).alias("width")).distinct())


def _bitmap(seeds: DataFrame) -> np.ndarray:
    """One bit for each value of a seed's first BITMAP bits: whether any seed has it."""
    slot = F.shiftrightunsigned("seed", 64 - BITMAP)
    words = (seeds.select(F.shiftrightunsigned(slot, 6).alias("at"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - BITMAP}) & 63 as int))").alias("bit"))
             .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow())
    bitmap = np.zeros(2 ** (BITMAP - 6), np.int64)
    bitmap[words.column("at").to_numpy()] = words.column("bits").to_numpy()
    return bitmap.view(np.uint64)


def _shared_seeds(text: Column, seeds: DataFrame) -> Column:
    """The distinct seeds of a text that may be among ``seeds``."""
    widths = sorted(r["width"] for r in seeds.select("width").distinct().collect())
    shared = seeds.sparkSession.sparkContext.broadcast(_bitmap(seeds))

    @F.arrow_udf("array<long>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes, bitmap = _WordHashes(), shared.value
        for texts in batches:
            yield pa.chunked_array([_known_seeds([hashes.of(t) for t in part], widths, bitmap) for part in text_slices(texts)],
                                   pa.list_(pa.int64())).combine_chunks()

    return find(text)


def _known_seeds(codes: list[np.ndarray], widths: list[int], bitmap: np.ndarray) -> pa.Array:
    row = np.concatenate(codes)
    owner = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
    owners, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for width in widths:
        seeds = _rolling(row, width)
        slot = seeds >> np.uint64(64 - BITMAP)
        hit = (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0
        hit &= owner[:len(seeds)] == owner[width - 1:][:len(seeds)]
        owners.append(owner[:len(seeds)][hit])
        found.append(seeds[hit])
    owner, seed = np.concatenate(owners), np.concatenate(found).view(np.int64)
    order = np.lexsort((seed, owner))
    owner, seed = owner[order], seed[order]
    new = np.r_[True, (np.diff(owner) != 0) | (np.diff(seed) != 0)][:len(seed)]
    owner, seed = owner[new], seed[new]
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(codes) + 1)), pa.int32()), pa.array(seed, pa.int64()))


def _key(text: str) -> list[Column]:
    return [F.xxhash64(text).alias("text_id"), F.hash(text).alias("text_check")]


def _leaks(docs: DataFrame, items: DataFrame, min_coverage: float, least_words: int) -> DataFrame:
    """``docs`` (text and others) with each item (item, item_text) that a text contains, its coverage and tiles."""
    seeds = store(_seeds_of_items(items, min_coverage, least_words), "benchmark-seeds")
    pairs = docs.select(*_key("text"), F.explode(_shared_seeds(docs["text"], seeds)).alias("seed")).join(seeds, "seed")
    # Once stored, the pairs have a known size: if they are few, the join needs no shuffle of the texts.
    pairs = store(pairs.select("text_id", "text_check", "item").distinct(), "seed-pairs")
    return (docs.select("*", *_key("text")).join(pairs, ["text_id", "text_check"]).join(items, "item")
            .withColumn("leak", _tiled("text", "item_text")).where(F.col("leak.coverage") >= min_coverage))


def _items(benchmark: DataFrame) -> DataFrame:
    return benchmark.select(F.xxhash64(benchmark["text"]).alias("item"), benchmark["text"].alias("item_text")).where(
        "item_text is not null").dropDuplicates(["item"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """doc_id, item_id, coverage and tiles for every document that contains an item.

    Null and empty texts and items never match; repeated documents and items are reported each.
    """
    leaks = _leaks(docs.select(docs["doc_id"].alias("doc_id"), docs["text"].alias("text")), _items(benchmark), min_coverage, 1)
    named = benchmark.select(benchmark["item_id"].alias("item_id"), F.xxhash64(benchmark["text"]).alias("item"))
    return leaks.join(named, "item").select("doc_id", "item_id", "leak.*")


def without_leaks(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; columns are unchanged.

    Items under SEED_WORDS words occur by chance, so a document that holds one stays.
    """
    leaks = _leaks(docs.select(docs["text"].alias("text")), _items(benchmark), min_coverage, SEED_WORDS)
    leaked = store(leaks.select("text_id", "text_check").distinct(), "leaked-texts")
    same = (F.xxhash64(docs["text"]) == leaked["text_id"]) & (F.hash(docs["text"]) == leaked["text_check"])
    return docs.join(leaked, same, "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Leaks of the folder's benchmark items into its documents."""
    return find_leaks(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
