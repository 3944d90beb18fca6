"""Scores of texts under a smoothed bigram model learnt from the same corpus.

The model is a weighted automaton.  Every word that was learnt is a state, and every learnt pair of
words is an arc from the first word's state to the second's; a failure arc leads from each state to
the start of the single-word model, at the price that smoothing gives to unseen pairs.  A text is
read once from left to right, each word choosing its arc or the failure arc.

The automaton of a large corpus fits on no machine.  So texts are dealt into blocks; each block asks
for the counts of just those words and pairs that occur in it, and gets back the totals over all
blocks.  Questions and answers are packed by ranges of the words' hashes, and every range also tells
each block its share of the corpus totals.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atalaya.llm.tables import read_corpus, words_of

# How strongly a pair's probability leans on its second word alone, in occurrences of the first word.
PRIOR = 500.0
# Text bytes that one task reads, counts and scores at a time.
BLOCK_BYTES = 12_000_000
# End and start of a text; no word holds a space.
END, START = b" ", b"  "
_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class _Vocabulary(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return self[word]


class _Block:
    """The words and pairs of a block of texts: keys in order, and each position's place among them."""

    def __init__(self, texts: list[str | None]):
        vocabulary, ids = _Vocabulary({START: 0, END: 1}), []
        for text in texts:
            words = words_of(text)
            ids.append(np.fromiter(map(vocabulary.__getitem__, words), np.int32, len(words)))
            ids.append(np.ones(1, np.int32))
        row = np.concatenate(ids)
        hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in vocabulary), np.uint64, len(vocabulary))
        self.lengths = np.array([len(x) + 1 for x in ids[::2]])
        self.starts = np.r_[0, np.cumsum(self.lengths)[:-1]]
        before = np.r_[np.int32(0), row[:-1]]
        before[self.starts] = 0
        self.words, place = np.unique(hashes, return_inverse=True)
        self.word, self.before = place[row], place[before]
        self.start, self.end = place[0], place[1]
        pairs = (hashes[before] * _MIX[0] + hashes[row]) * _MIX[1]
        self.pairs, self.pair = np.unique(pairs, return_inverse=True)

    def learnt(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of each word and pair in the given texts."""
        weight = np.repeat(rows, self.lengths).astype(np.float64)
        return tuple(np.bincount(at, weight, len(keys)).astype(np.uint32)
                     for at, keys in ((self.word, self.words), (self.pair, self.pairs)))


def _planes(values: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then their second ones, and so on: small numbers then compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).reshape(-1).view(kind)


def _steps(keys: np.ndarray) -> np.ndarray:
    return np.diff(keys, prepend=np.uint64(0))


_QUESTIONS = "block int, part int, words binary, word_counts binary, pairs binary, pair_counts binary"
_ANSWERS = "block int, part int, word_counts binary, pair_counts binary, tokens long, types long"


def _ask(parts: int):
    """A block's keys and their occurrences in its learnt texts, one row for each range of keys."""
    cuts = np.array([k * 2 ** 64 // parts for k in range(parts)], np.uint64)

    def run(table: pa.Table) -> pa.Table:
        block = _Block(table.column("text").to_pylist())
        counts = block.learnt(table.column("learnt").to_numpy())
        columns = [[table.column("block")[0].as_py()] * parts, list(range(parts))]
        for keys, n in zip((block.words, block.pairs), counts):
            at = [*np.searchsorted(keys, cuts), len(keys)]
            columns.append([_planes(_steps(keys[a:b])) for a, b in zip(at, at[1:])])
            columns.append([_planes(n[a:b]) for a, b in zip(at, at[1:])])
        return _table(columns, _QUESTIONS)

    return run


def _answer(table: pa.Table) -> pa.Table:
    """Totals over all blocks for the keys of one range, in the order in which each block asked."""
    rows, totals = table.num_rows, []
    for keys, counts in (("words", "word_counts"), ("pairs", "pair_counts")):
        asked = [np.cumsum(_from_planes(x, np.uint64), dtype=np.uint64) for x in table.column(keys).to_pylist()]
        found, place = np.unique(np.concatenate(asked), return_inverse=True)
        n = np.concatenate([_from_planes(x, np.uint32) for x in table.column(counts).to_pylist()])
        total = np.bincount(place, n, len(found)).astype(np.int64)
        answers = np.split(total[place], np.cumsum([len(x) for x in asked])[:-1])
        totals.append((total, [_planes(x) for x in answers]))
    words = totals[0][0]
    return _table([table.column("block").to_pylist(), table.column("part").to_pylist(), totals[0][1], totals[1][1],
                   [int(words.sum())] * rows, [int((words > 0).sum())] * rows], _ANSWERS)


def _score(prior: float):
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        block, answers = _Block(texts.column("text").to_pylist()), answers.sort_by("part")
        words, pairs = (np.concatenate([_from_planes(x, np.int64) for x in answers.column(c).to_pylist()])
                        for c in ("word_counts", "pair_counts"))
        tokens, types = (sum(answers.column(c).to_pylist()) for c in ("tokens", "types"))
        single = np.log10((words + 0.5) / (tokens + 0.5 * (types + 1)))
        scores = walk(block.before, block.word, pairs[block.pair], states(words, block.start, block.end), single, prior)
        add = np.add.reduceat
        return _table([texts.column("doc_id"), texts.column("held_out"), block.lengths, add((words > 0)[block.word].astype(np.int64), block.starts),
                       np.full(len(block.lengths), tokens), add(single[block.word], block.starts), add(scores, block.starts)], SCORES)
    return run


def states(words: np.ndarray, start: int, end: int) -> np.ndarray:
    """How often each state was left while learning: as often as its word occurred, and the start once a text."""
    left = words.astype(np.float64)
    left[start] = words[end]
    return left


def walk(state: np.ndarray, word: np.ndarray, seen: np.ndarray, left: np.ndarray, single: np.ndarray, prior: float) -> np.ndarray:
    """The log10 weight of each step from ``state`` on reading ``word``.

    A learnt pair (``seen`` times) has an arc of its own; any other takes the state's failure arc and
    then the single word's arc.  Either way the next state is the word read.
    """
    failure = np.log10(prior / (left + prior))
    arc = np.log10((seen + prior * 10 ** single[word]) / (left[state] + prior))
    return np.where(seen > 0, arc, failure[state] + single[word])


SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
_KINDS = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "double": pa.float64(), "boolean": pa.bool_()}


def _table(columns: list, schema: str) -> pa.Table:
    fields = [f.split() for f in schema.split(", ")]
    return pa.table({name: pa.chunked_array(c.chunks, _KINDS[kind]) if isinstance(c, pa.ChunkedArray) else pa.array(c, _KINDS[kind])
                     for (name, kind), c in zip(fields, columns)})


def score_texts(docs: DataFrame, held_out: Column, prior: float = PRIOR, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Learn from the rows of ``docs`` (doc_id, text) that aren't ``held_out``, and score them all.

    Tokens are the words of a text and one end; null and empty texts have only the end.  n_known counts
    tokens that were learnt; base_score is the text's log10 probability under single-word counts, score
    that of the automaton.  Repeated rows are counted and returned as often as they occur.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(docs["text"]))).first()[0] or 0
    blocks, parts = ceil((size + 1) / block_bytes), int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"),
                        F.coalesce(held_out, F.lit(False)).alias("held_out")).select(
        "*", (~F.col("held_out")).alias("learnt"), F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"))
    questions = dealt.groupBy("block").applyInArrow(_ask(parts), _QUESTIONS)
    answers = questions.groupBy("part").applyInArrow(_answer, _ANSWERS)
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_score(prior), SCORES)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of a folder; a fifth of them, by a hash of doc_id, is held out."""
    docs = read_corpus(spark, folder, "documents")
    return score_texts(docs, F.crc32(docs["doc_id"].cast("string").cast("binary")) % 5 == 1)
