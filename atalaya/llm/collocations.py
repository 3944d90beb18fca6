"""Collocations: phrases of two to four words that occur together more than their parts do apart.

Phrases are counted in two readings of the texts.  The first counts words and pairs.  The second
writes longer phrases only where every neighbouring pair in them is frequent, looked up in a bit
table of fixed size: a pair that shares a bit with a frequent one costs work, never a result.  The
counts are then kept in two sorted streams, one in the order of a phrase's first part and one in the
order of its rest, and each is merged with the counts in the same order to find the parts' own counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atalaya.llm.tables import read_corpus, store

LONGEST = 4
LEAST = 30
REPORTED = 2000
# A phrase goes when a longer one holds it in this share of its occurrences, in per cent.
HELD_PERCENT = 80
SCORE_SCALE = 2_000_000
FILTER_BITS = 1 << 26
# Characters of text that are counted together.
BLOCK_CHARS = 4_000_000
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
_NONE, _BREAK = 0, 1


class _Vocabulary(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return self[word]


def _numbered(pieces: bytes) -> tuple[list[bytes], np.ndarray]:
    """The distinct words of some pieces, and all words in order as their numbers, with breaks between pieces."""
    vocabulary = _Vocabulary({b"": _NONE, b"\n": _BREAK})
    tokens = pieces.replace(b"\n", b" \n ").split(b" ")
    ids = np.fromiter(map(vocabulary.__getitem__, tokens), np.int64, len(tokens))
    return list(vocabulary), ids[ids != _NONE]


def _pair_bits(first, second, bits: int):
    """The place of a word pair in a table of so many bits, from the CRC-32 of both words."""
    return (first * 1_000_003 + second) % bits


def _phrases(ids: np.ndarray, linked: np.ndarray, words: int) -> list[np.ndarray]:
    """For every word, itself and the words after it as long as each is linked to the next; else _NONE."""
    padded = np.concatenate([ids, np.full(words, _BREAK)])
    linked = np.concatenate([linked, np.zeros(words, bool)])
    columns, alive = [ids], ids != _BREAK
    for k in range(1, words):
        alive = alive & linked[k - 1:len(ids) + k - 1]
        columns.append(np.where(alive, padded[k:len(ids) + k], _NONE))
    return columns


def _counted(columns: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows of number columns, in order, and how often each occurs."""
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    new = np.zeros(len(order), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    starts = np.flatnonzero(new)
    return [c[starts] for c in columns], np.diff(np.append(starts, len(order)))


def _blocks(batches: Iterator[pa.RecordBatch], chars: int) -> Iterator[tuple[str, bytes]]:
    """Pieces of one language, folded and gathered up to about ``chars``; longer texts are cut between pieces."""
    held: dict[str, list[str]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column("lang"), batch.column("text")):
            held.setdefault(lang.as_py(), []).append(text.as_py())
            size += len(held[lang.as_py()][-1])
            if size >= chars:
                yield from _cut(held, chars)
                held, size = {}, 0
    yield from _cut(held, chars)


def _cut(held: dict[str, list[str]], chars: int) -> Iterator[tuple[str, bytes]]:
    for lang, texts in held.items():
        pieces, at = "\n".join(texts).encode().translate(_FOLD), 0
        while at < len(pieces):
            end = pieces.find(b"\n", at + 2 * chars)
            end = len(pieces) if end < 0 else end
            yield lang, pieces[at:end]
            at = end


def _count(texts: DataFrame, words: int, frequent=None) -> DataFrame:
    """(lang, w1 ... , n): counts of the words that follow each other, from every word on.

    Without ``frequent``, shorter rows end at the end of a piece.  With it, phrases end before the first
    pair that isn't frequent, and those under three words are left out.
    """
    names = [f"w{k + 1}" for k in range(words)]

    def run(batches):
        for lang, block in _blocks(batches, BLOCK_CHARS):
            vocabulary, ids = _numbered(block)
            linked = (ids[:-1] != _BREAK) & (ids[1:] != _BREAK)
            if frequent:
                crc = np.array([zlib.crc32(w) for w in vocabulary], np.int64)
                bits = _pair_bits(crc[ids[:-1]], crc[ids[1:]], 8 * len(frequent.value))
                linked &= (frequent.value[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)
            columns = _phrases(ids, np.append(linked, False)[:len(ids)], words)
            kept = columns[2] != _NONE if frequent else ids != _BREAK
            columns, n = _counted([c[kept] for c in columns])
            spelled = pa.array([None, None, *vocabulary[2:]], pa.binary()).cast(pa.string())
            for at in range(0, len(n), 100_000):
                part = slice(at, at + 100_000)
                rows = [spelled.take(pa.array(c[part])) for c in columns]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(rows[0]), pa.string()), *rows, pa.array(n[part])],
                                                 ["lang", *names, "n"])

    schema = ", ".join(["lang string", *(f"{w} string" for w in names), "n long"])
    return texts.mapInArrow(run, schema).groupBy("lang", *names).agg(F.sum("n").alias("n"))


def _bit_table(pairs: DataFrame) -> np.ndarray:
    """FILTER_BITS bits, set at the places of the given pairs; gathered as at most FILTER_BITS / 32 numbers."""
    crc = [F.crc32(F.col(w).cast("binary")) for w in ("w1", "w2")]
    words = (pairs.select(_pair_bits(*crc, FILTER_BITS).alias("at"))
             .groupBy(F.floor(F.col("at") / 32).cast("int").alias("slot"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(at % 32 as int)))").alias("bits")).toArrow())
    table = np.zeros(FILTER_BITS // 32, np.uint32)
    table[words.column("slot").to_numpy()] = words.column("bits").to_numpy().astype(np.uint32)
    return table.astype("<u4").view(np.uint8)


def phrase_counts(texts: DataFrame, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, n_words, f) of every phrase of up to LONGEST words with ``least`` occurrences, and (lang, n)."""
    pairs = store(_count(texts, 2), "word-pairs")
    words = pairs.groupBy("lang", "w1").agg(F.sum("n").alias("n"))
    often = pairs.where(F.col("w2").isNotNull() & (F.col("n") >= least))
    frequent = texts.sparkSession.sparkContext.broadcast(_bit_table(often))
    runs = store(_count(texts, LONGEST, frequent), "word-runs")
    levels = [words, often, runs.groupBy("lang", "w1", "w2", "w3").agg(F.sum("n").alias("n")), runs.where("w4 is not null")]
    counts = None
    for k, level in enumerate(levels, 1):
        found = level.where(F.col("n") >= least).select(
            "lang", F.concat_ws(" ", *(f"w{i}" for i in range(1, k + 1))).alias("phrase"), F.lit(k).alias("n_words"),
            F.col("n").alias("f"))
        counts = found if counts is None else counts.unionByName(found)
    return store(counts, "phrase-counts"), pairs.groupBy("lang").agg(F.sum("n").alias("n"))


def _part(words: Column, start, length) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, least: int = LEAST, reported: int = REPORTED) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``docs`` has lang (null counts as ``und``) and text (null counts as empty); other columns are ignored and
    repeated rows count each time.  A-Z are lower-cased, and punctuation and line ends cut a text into
    pieces.  a counts the phrase, l and r the two parts of its weakest cut, n all words of the language;
    the score is SCORE_SCALE * a / (l + r), rounded down.  Phrases that mostly stand inside a longer one are
    left out.  No documents give no rows.
    """
    texts = docs.select(F.coalesce(docs["lang"].cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(docs["text"], F.lit("")).alias("text"))
    counts, totals = phrase_counts(texts, least)
    phrases = counts.where("n_words > 1").withColumn("words", F.split("phrase", " ")).withColumnRenamed("f", "a")

    # A part of a phrase occurs at least as often as the phrase, so its count is among the counts kept.
    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, n_words - 1)"))).select(
        "lang", "phrase", "a", "k", _part(F.col("words"), F.lit(1), F.col("k")).alias("first"),
        _part(F.col("words"), F.col("k") + 1, F.col("n_words") - F.col("k")).alias("rest"))
    by_first = counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    by_rest = counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    scored = cuts.join(by_first.hint("merge"), ["lang", "first"]).join(by_rest.hint("merge"), ["lang", "rest"])
    score = F.expr(f"(cast({SCORE_SCALE} as decimal(10,0)) * cast(a as decimal(19,0))) div (cast(l as decimal(19,0)) + r)")
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # Any longer phrase that holds this one often enough begins or ends with one that is a single word longer.
    longer = phrases.where("n_words > 2").select(
        "lang", F.col("a").alias("held"),
        F.explode(F.array(_part(F.col("words"), F.lit(1), F.col("n_words") - 1),
                          _part(F.col("words"), F.lit(2), F.col("n_words") - 1))).alias("phrase"))
    extended = longer.groupBy("lang", "phrase").agg(F.max("held").alias("held"))
    free = weakest.join(extended.hint("merge"), ["lang", "phrase"], "left").where(
        F.expr(f"held is null or cast(held as decimal(19,0)) * 100 < cast(a as decimal(19,0)) * {HELD_PERCENT}"))

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    best = free.withColumn("rank", rank.cast("long")).where(F.col("rank") <= reported)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of a folder's documents."""
    return collocations(read_corpus(spark, folder, "documents"))
