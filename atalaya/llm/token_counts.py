"""Token counts of texts under a byte-level byte-pair vocabulary.

Most words of a text are a single token.  Which strings of the vocabulary stand alone as one
token is proved once, where the job starts; such words are counted as they are matched, and only
the others are split and merged.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from atalaya.llm.bpe_codec import vocabulary_source
from atalaya.llm.tables import read_corpus, text_slices

VOCABULARY = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
# Counted pieces kept between batches of a task; the store starts anew beyond this many.
REMEMBERED = 400_000
# A space before anything but white space always starts a new word.
_CUT = re.compile(r" (?=\S)")


def whole_tokens(source: str) -> frozenset[str]:
    """The strings of the vocabulary that the tokenizer encodes as one token."""
    library = Tokenizer.from_str(source)
    strings = {library.decode([i], skip_special_tokens=False) for i in library.get_vocab().values()}
    strings = sorted(s for s in strings if s)
    return frozenset(s for s, e in zip(strings, library.encode_batch(strings, add_special_tokens=False)) if len(e.ids) == 1)


class TokenCounter:
    """Counts tokens as the tokenizer does, special strings included."""

    def __init__(self, source: str, whole: frozenset[str]):
        self._library = Tokenizer.from_str(source)
        if self._library.normalizer is not None:
            raise ValueError("only tokenizers that leave texts as they are are supported")
        self._special = [t.content for t in self._library.get_added_tokens_decoder().values()]
        self._cut_special = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None
        self._whole = whole
        self._known: dict[str, int] = {}
        self._merged: dict[str, int] = {}

    def count(self, text: str | None) -> int:
        """Number of tokens; a null text is empty."""
        if not text:
            return 0
        if self._special and any(s in text for s in self._special):
            return sum(1 if part in self._special else self._count(part) for part in self._cut_special.split(text) if part)
        return self._count(text)

    def _count(self, text: str) -> int:
        if len(self._known) > REMEMBERED:
            self._known, self._merged = {}, {}
        first, *others = _CUT.split(text)
        known, total = self._known, self._piece(first) if first else 0
        for rest in others:
            n = known.get(rest)
            if n is None:
                n = known[rest] = self._piece(" " + rest)
            total += n
        return total

    def _piece(self, piece: str) -> int:
        """One token for a proved string, else the merged tokens of each of its words."""
        if piece in self._whole:
            return 1
        total = 0
        for word, _ in self._library.pre_tokenizer.pre_tokenize_str(piece):
            if word not in self._merged:
                self._merged[word] = len(self._library.model.tokenize(word))
            total += self._merged[word]
        return total


@lru_cache(maxsize=2)
def load_counter(source: str, whole: frozenset[str]) -> TokenCounter:
    return TokenCounter(source, whole)


def token_count(spark: SparkSession, source: str) -> Callable[[str | Column], Column]:
    """A column function: the number of tokens of a text column."""
    shared = spark.sparkContext.broadcast((source, whole_tokens(source)))

    @F.arrow_udf("long")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = load_counter(*shared.value)
        for texts in batches:
            yield pa.array([counter.count(t) for part in text_slices(texts) for t in part], pa.int64())

    return run


def count_tokens(docs: DataFrame, source: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of every row; a null text is empty."""
    count = token_count(docs.sparkSession, source)
    return docs.select(
        docs["doc_id"], F.coalesce(F.octet_length(docs["text"]), F.lit(0)).cast("long").alias("n_bytes"),
        count(docs["text"]).alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document of a folder."""
    return count_tokens(read_corpus(spark, folder, "documents"), vocabulary_source(VOCABULARY))
