"""Byte-pair encoding and decoding with a vocabulary of word ends.

The words of a batch of texts are encoded together.  In byte-pair encoding the last token of
every prefix of a word is fixed by the prefix alone, and it continues exactly one shorter
prefix.  So the distinct words are walked as a trie, in sorted order, and each prefix that
words share is worked out once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from atalaya.llm.tables import read_corpus, text_slices

VOCABULARY = "word_bpe_49k.json"
# Encoded words kept between batches of a task; the store starts anew beyond this many.
REMEMBERED = 400_000
# Texts encoded together: the more there are, the more prefixes their words share.
TOGETHER = 2048


# Characters that the byte-level alphabet writes differently, or that only some count as white space.
_CONTROL = re.compile(r"[\x00-\x08\x0e-\x1f\x7f]")


class WordCodec:
    """Encodes and decodes texts as the tokenizer described by ``source`` (JSON) does."""

    def __init__(self, source: str):
        spec, self._library = json.loads(source), Tokenizer.from_str(source)
        model = spec["model"]
        if model["type"] != "BPE" or spec["decoder"] or any(
                model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges")):
            raise ValueError("only plain byte-pair models with word ends are supported")
        self._end = model["end_of_word_suffix"] or ""
        self._ids = dict(model["vocab"])
        self._ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(model["merges"])}
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("added tokens must match as they stand")
        self._tokens = {i: t for t, i in (self._ids | self._special).items()}
        self._number = {i: str(i) for i in self._tokens}
        self._cut = re.compile("(" + "|".join(re.escape(s) for s in sorted(self._special, key=len, reverse=True)) + ")") \
            if self._special else None
        self._longest = max(len(t) for t in self._ids)
        self._pairs: dict[tuple[str, str], bool] = {}
        self._whole: dict[str, bool] = {}
        self._chunks: dict[str, tuple[int, ...]] = {}
        self._words: dict[str, tuple[int, ...]] = {}
        self._plain = _plain_words(spec)

    # -- texts

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        """Token ids of each text; a null text is empty.  Special strings in a text are single tokens."""
        pieces = [self._split(t or "") for t in texts]
        self._learn({c for text in pieces for c in text})
        known = self._chunks
        return [list(chain.from_iterable(map(known.__getitem__, text))) for text in pieces]

    def decode(self, ids: list[int]) -> str:
        """The tokens' strings, word ends included, joined by one space."""
        return " ".join(map(self._tokens.__getitem__, ids))

    def numbers(self, ids: list[int]) -> str:
        """The ids in decimal, joined by one space."""
        return " ".join(map(self._number.__getitem__, ids))

    def _split(self, text: str) -> list[str]:
        """Pieces between spaces, which no word spans, with special strings on their own."""
        if self._cut and any(s in text for s in self._special):
            return [c for part in self._cut.split(text) for c in ([part] if part in self._special else part.split(" "))]
        return text.split(" ")

    def _learn(self, chunks: set[str]) -> None:
        if len(self._chunks) > REMEMBERED:
            self._chunks, self._words = {}, {}
        new = [c for c in chunks if c not in self._chunks]
        words = [self._words_of(c) for c in new]
        self._encode_words(set(chain.from_iterable(words)).difference(self._words))
        codes = self._words
        for c, parts in zip(new, words):
            self._chunks[c] = codes[parts[0]] if len(parts) == 1 else tuple(
                chain.from_iterable(map(codes.__getitem__, parts)))
        for s, i in self._special.items():
            self._chunks[s] = (i,)

    def _words_of(self, chunk: str) -> list[str]:
        """The words that the tokenizer cuts a piece of text into; plain ASCII needs no look at its tables."""
        if self._plain and chunk.isascii() and not _CONTROL.search(chunk):
            return self._plain.findall(chunk.lower())
        normalize = self._library.normalizer
        return [w for w, _ in self._library.pre_tokenizer.pre_tokenize_str(normalize.normalize_str(chunk) if normalize else chunk)]

    # -- words

    def _encode_words(self, words: set[str]) -> None:
        """Walk the distinct words as a trie; ``last[d]`` is the last token of the current prefix of d letters."""
        codes, last, before = self._words, [""], ""
        for word in sorted(words):
            stem = word[:-1]
            shared = 0
            for a, b in zip(before, stem):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:]
            for depth in range(shared + 1, len(stem) + 1):
                last.append(self._last_token(stem[:depth], "", last))
            before = stem
            token = self._last_token(word, self._end, last)
            tokens, depth = [token], len(word) - len(token) + len(self._end)
            while depth:
                tokens.append(last[depth])
                depth -= len(last[depth])
            codes[word] = tuple(self._ids[t] for t in reversed(tokens))

    def _last_token(self, prefix: str, end: str, last: list[str]) -> str:
        """The one token that ends the encoding of ``prefix``: it must follow the last token of what is before it."""
        n, ids, pairs = len(prefix), self._ids, self._pairs
        for start in range(max(0, n - self._longest), n):
            token = prefix[start:] + end
            if token in ids:
                if not start:
                    fits = self._stands(token)
                elif (fits := pairs.get((last[start], token))) is None:
                    fits = self._follows(last[start], token)
                if fits:
                    return token
        raise ValueError(f"no token for {prefix!r}")

    def _stands(self, token: str) -> bool:
        if token not in self._whole:
            self._whole[token] = self._merge(self._symbols(token)) == [token]
        return self._whole[token]

    def _follows(self, left: str, right: str) -> bool:
        """Whether the two tokens stay apart when their letters are merged together."""
        apart = self._pairs[left, right] = self._merge([*left, *self._symbols(right)]) == [left, right]
        return apart

    def _symbols(self, token: str) -> list[str]:
        if self._end and token.endswith(self._end):
            token = token[:-len(self._end)]
            return [*token[:-1], token[-1] + self._end]
        return [*token]

    def _merge(self, symbols: list[str]) -> list[str]:
        """Plain byte-pair merging: the lowest rank first, the leftmost of equal ones."""
        ranks = self._ranks
        while len(symbols) > 1:
            rank, at = min((ranks.get(p, len(ranks)), i) for i, p in enumerate(zip(symbols, symbols[1:])))
            if rank == len(ranks):
                break
            symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2:]]
        return symbols


def _plain_words(spec: dict) -> re.Pattern | None:
    """The tokenizer's word pattern for lower-case ASCII text, if it is the usual one for word-end vocabularies."""
    steps = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
    cuts = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    usual = "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"
    if steps == ["NFC", "Replace", "Lowercase"] and cuts and cuts[0].get("pattern") == {"Regex": usual}:
        return re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")
    return None


@lru_cache(maxsize=2)
def load_codec(source: str) -> WordCodec:
    return WordCodec(source)


def vocabulary_source(name: str, folder: str | None = None) -> str:
    """The JSON of a tokenizer file, read where the job starts; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def round_trip(spark: SparkSession, source: str, with_ids: bool = False) -> Callable[[str | Column], Column]:
    """A column function: encode a text column, decode the ids, and give the count and digests of both,
    and on request the ids themselves."""
    shared = spark.sparkContext.broadcast(source)
    names = ["n_tokens", "ids_sha256", "decoded_sha256", *(["ids"] if with_ids else [])]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32())]

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string" + (", ids array<int>" if with_ids else ""))
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = load_codec(shared.value)
        for texts in batches:
            parts = [_digests(codec, part)[:len(names)] for part in text_slices(texts, TOGETHER)]
            columns = [pa.chunked_array([pa.array(c, kind) for c in column], kind).combine_chunks()
                       for kind, column in zip(kinds, zip(*parts))] or [pa.array([], k) for k in kinds[:len(names)]]
            yield pa.StructArray.from_arrays(columns, names)

    return run


def _digests(codec: WordCodec, texts: list[str | None]) -> tuple[list, list, list, list]:
    ids = codec.encode(texts)
    return ([len(x) for x in ids], [sha256(codec.numbers(x).encode()).hexdigest() for x in ids],
            [sha256(codec.decode(x).encode()).hexdigest() for x in ids], ids)


def encode_texts(spark: SparkSession, source: str) -> Callable[[str | Column], Column]:
    """A column function: the token ids of a text column."""
    shared = spark.sparkContext.broadcast(source)

    @F.arrow_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = load_codec(shared.value)
        for texts in batches:
            yield pa.array([ids for part in text_slices(texts, TOGETHER) for ids in codec.encode(part)], pa.list_(pa.int32()))

    return run


def decode_ids(spark: SparkSession, source: str) -> Callable[[str | Column], Column]:
    """A column function: the decoded text of a column of token ids."""
    shared = spark.sparkContext.broadcast(source)

    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = load_codec(shared.value)
        for rows in batches:
            yield pa.array([codec.decode(ids or []) for ids in rows.to_pylist()], pa.string())

    return run


def digest_tokens(docs: DataFrame, source: str) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 and decoded_sha256 of every row; a null text is empty."""
    coded = round_trip(docs.sparkSession, source)
    return docs.select(docs["doc_id"], coded(docs["text"]).alias("coded")).select("doc_id", "coded.*")


def tokenized(docs: DataFrame, source: str) -> DataFrame:
    """``digest_tokens`` with the token ids themselves, for training."""
    coded = round_trip(docs.sparkSession, source, with_ids=True)
    return docs.select(docs["doc_id"], coded(docs["text"]).alias("coded")).select("doc_id", "coded.*")


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document of a folder, decode it again, and return digests of both."""
    return digest_tokens(read_corpus(spark, folder, "documents"), vocabulary_source(VOCABULARY))
