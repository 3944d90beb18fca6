"""Toxicity scores by a small convolutional text classifier.

A word is the sum of the hashed embeddings of itself and of its first letters, so that new
endings of a known stem still count.  Filters one, two and three words wide run over the whole
text, each keeps its highest response, and a logistic layer turns these into one logit.  The
threshold is set per language, as guessed from the text's own function words.
"""

from __future__ import annotations

import pickle
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atalaya.llm.tables import fit_in_task, read_corpus, text_slices, words_of

BUCKETS = 1 << 17
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
REJECT_AT = 0.7
# The classifier learns from at most this many labelled documents, picked by a hash of their id, and from
# none with more characters than this; the two bound the memory of the task that trains it.
TRAINING_ROWS = 8_000
TRAINING_CHARS = 40_000
# A piece of a word must occur in this many training documents to get an embedding.
LEAST_DOCUMENTS = 4
EPOCHS = 2

FUNCTION_WORDS = {
    "en": "the of and to in is that it for was with",
    "de": "der die und das ist nicht ein zu den mit von",
    "fr": "le les des et du une est que pour dans qui",
    "es": "el los las del que y una por con para se",
}
_LANGUAGE_OF = {w.encode(): i for i, words in enumerate(FUNCTION_WORDS.values()) for w in words.split()}
_STRIP = b".,;:!?\"'()[]{}#$%&*|<>-_/\\+=~`"


@dataclass
class ToxicityModel:
    embeddings: np.ndarray
    owners: np.ndarray
    filters: dict[int, np.ndarray] = field(default_factory=dict)
    dense: np.ndarray = field(default_factory=lambda: np.zeros(len(WIDTHS) * FILTERS, np.float32))
    bias: float = 0.0
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(FUNCTION_WORDS) + 1))

    def logits(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The logit and the guessed language of each text."""
        vocabulary, ids, starts = _index(texts)
        buckets = _buckets(vocabulary, self.owners)
        words = self.embeddings[buckets].sum(1)
        pooled = np.concatenate([np.maximum.reduceat(_responses(words, ids, f), starts)
                                 for f in self.filters.values()], 1)
        return np.maximum(pooled, 0) @ self.dense + self.bias, _languages(vocabulary, ids, starts)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """0 to 1; a text at its language's threshold scores exactly REJECT_AT."""
        if not texts:
            return np.zeros(0)
        logits, language = self.logits(texts)
        x = logits - self.thresholds[language] + np.log(REJECT_AT / (1 - REJECT_AT))
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class _Vocabulary(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return self[word]


def _index(texts: list[str | None]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words, the word numbers of all texts in a row, and where each text starts.

    Two empty words follow each text, so that no filter reaches into the next one.
    """
    vocabulary, ids, starts, at = _Vocabulary({b"": 0}), [], [], 0
    for text in texts:
        words = words_of(text)
        ids.append(np.fromiter(map(vocabulary.__getitem__, words), np.int32, len(words)))
        ids.append(np.zeros(max(WIDTHS) - 1, np.int32))
        starts.append(at)
        at += len(words) + max(WIDTHS) - 1
    return list(vocabulary), np.concatenate(ids), np.array(starts)


def _pieces(word: bytes) -> tuple[int, int, int]:
    bare = word.strip(_STRIP)
    return zlib.crc32(bare), zlib.crc32(bare[:4], 1), zlib.crc32(bare[:6], 2)


def _buckets(vocabulary: list[bytes], owners: np.ndarray) -> np.ndarray:
    """Embedding rows of each word's pieces; pieces the model doesn't know get the last row."""
    hashes = np.array([_pieces(w) for w in vocabulary], np.uint32).reshape(-1, 3)
    rows = hashes % np.uint32(BUCKETS - 1)
    rows[(owners[rows] != hashes) | (np.array([not w for w in vocabulary])[:, None])] = BUCKETS - 1
    return rows


def _responses(words: np.ndarray, ids: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """One filter width over all positions: filters has the shape (width, dimensions, filters)."""
    out = (words @ filters[0])[ids]
    for k in range(1, len(filters)):
        out[:-k] += (words @ filters[k])[ids[k:]]
    return out


def _languages(vocabulary: list[bytes], ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The language with the most function words in each text; the last number if there are none."""
    flags = np.zeros((len(vocabulary), len(FUNCTION_WORDS)), np.int32)
    for i, w in enumerate(vocabulary):
        if w in _LANGUAGE_OF:
            flags[i, _LANGUAGE_OF[w]] = 1
    counts = np.stack([np.add.reduceat(flags[:, k][ids], starts) for k in range(len(FUNCTION_WORDS))], 1)
    return np.where(counts.max(1) > 0, counts.argmax(1), len(FUNCTION_WORDS))


# ---- training -------------------------------------------------------------------------

def train(texts: list[str | None], toxic: np.ndarray, seed: int = 7) -> ToxicityModel:
    """Fit the network on four fifths of the rows and the thresholds on all of them.

    With no rows, or rows of one class only, the model gives every text the same low score.
    """
    toxic = np.asarray(toxic, np.float64)
    model = ToxicityModel(np.zeros((BUCKETS, DIMENSIONS), np.float32), np.zeros(BUCKETS, np.uint32))
    rng = np.random.default_rng(seed)
    model.filters = {w: rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS}
    if not 0 < toxic.sum() < len(toxic):
        model.thresholds[:] = 10.0
        return model
    fold = rng.random(len(texts)) < 0.8
    if not 0 < toxic[fold].sum() < fold.sum():
        fold[:] = True
    _start_embeddings(model, [t for t, use in zip(texts, fold) if use], toxic[fold], rng)
    for filters in model.filters.values():
        filters[:, 0, : FILTERS // 2] += 1 / len(filters)
    model.dense[:] = rng.uniform(0.1, 0.3, len(model.dense))
    model.bias = -2.0
    _descend(model, [t for t, use in zip(texts, fold) if use], toxic[fold], rng)
    _set_thresholds(model, texts, toxic, fold)
    return model


def _start_embeddings(model: ToxicityModel, texts: list[str | None], toxic: np.ndarray, rng) -> None:
    """Give each common piece a bucket, its first component a shrunken log-odds of toxic texts."""
    seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
    memo: dict[bytes, tuple] = {}
    for text, y in zip(texts, toxic):
        pieces = set()
        for w in set(words_of(text)):
            if w not in memo:
                memo[w] = _pieces(w)
            pieces.update(memo[w])
        seen[int(y)].update(pieces)
    rate, prior = toxic.mean(), 10.0
    total = seen[0] + seen[1]
    for piece, n in sorted(total.items(), key=lambda x: (x[1], x[0])):
        if n >= LEAST_DOCUMENTS:
            row = piece % (BUCKETS - 1)
            bad = seen[1][piece]
            odds = (bad + prior * rate) / (n - bad + prior * (1 - rate)) * (1 - rate) / rate
            model.owners[row] = piece
            model.embeddings[row] = rng.normal(0, 0.01, DIMENSIONS)
            model.embeddings[row, 0] = np.clip(np.log(odds), -1, 5)


def _descend(model: ToxicityModel, texts: list[str | None], toxic: np.ndarray, rng, rate: float = 0.05) -> None:
    """Stochastic gradient descent (Adagrad); only each filter's strongest position gets a gradient."""
    squares = {"e": np.full(len(model.embeddings), 1e-2), "d": np.full(len(model.dense), 1e-2), "b": 1e-2}
    squares |= {w: np.full(f.shape, 1e-2) for w, f in model.filters.items()}
    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), 64):
            batch = order[at:at + 64]
            vocabulary, ids, starts = _index([texts[i] for i in batch])
            buckets = _buckets(vocabulary, model.owners)
            words = model.embeddings[buckets].sum(1)
            pooled, best = [], []
            for filters in model.filters.values():
                responses = _responses(words, ids, filters)
                tops = [responses[s:e].argmax(0) + s for s, e in zip(starts, [*starts[1:], len(ids)])]
                best.append(np.array(tops))
                pooled.append(np.take_along_axis(responses, best[-1], 0))
            hidden = np.concatenate(pooled, 1)
            active = hidden > 0
            error = 1 / (1 + np.exp(-(hidden * active @ model.dense + model.bias))) - toxic[batch]
            error /= len(batch)
            back = error[:, None] * model.dense * active
            step = error @ (hidden * active)
            squares["d"] += step ** 2
            model.dense -= rate * step / np.sqrt(squares["d"])
            squares["b"] += error.sum() ** 2
            model.bias -= rate * error.sum() / np.sqrt(squares["b"])
            for j, (width, filters) in enumerate(model.filters.items()):
                part = back[:, j * FILTERS:(j + 1) * FILTERS]
                for k in range(width):
                    at_word = ids[np.minimum(best[j] + k, len(ids) - 1)]
                    step = np.einsum("nf,nfd->df", part, words[at_word])
                    move = part[:, :, None] * filters[k].T[None]
                    squares[width][k] += step ** 2
                    filters[k] -= rate * step / np.sqrt(squares[width][k])
                    rows = buckets[at_word.ravel()].ravel()
                    moves = np.repeat(move.reshape(-1, DIMENSIONS), 3, 0)
                    np.add.at(squares["e"], rows, (moves ** 2).mean(1))
                    np.add.at(model.embeddings, rows, -rate * moves / np.sqrt(squares["e"][rows])[:, None])
                    model.embeddings[-1] = 0


def _set_thresholds(model: ToxicityModel, texts: list[str | None], toxic: np.ndarray, fold: np.ndarray) -> None:
    """Per language, the logit above which the most toxic texts are caught at few false alarms.

    Rows that the network has not learnt from count four times.  A language without toxic rows
    takes the threshold found over all languages.
    """
    found = [model.logits(texts[i:i + 256]) for i in range(0, len(texts), 256)]
    logits, language = (np.concatenate(x) for x in zip(*found))
    weight = np.where(fold, 1.0, 4.0)
    everywhere = _threshold(logits, toxic, weight)
    for k in range(len(model.thresholds)):
        own = language == k
        model.thresholds[k] = _threshold(logits[own], toxic[own], weight[own]) if toxic[own].sum() >= 10 else everywhere


def _threshold(logits: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> float:
    order = np.argsort(-logits, kind="stable")
    x, gain = logits[order], np.cumsum(np.where(toxic[order] == 1, 1.0, -2.0) * weight[order])
    gain[:-1][x[:-1] == x[1:]] = -np.inf
    k = int(gain.argmax())
    if gain[k] <= 0:
        return float(x[0]) + 1.0
    return float((x[k] + x[k + 1]) / 2) if k + 1 < len(x) else float(x[k]) - 1.0


def training_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """(place, text, toxic) of at most ``rows`` labelled documents; ``place`` is a hash of doc_id."""
    known = labels.where("toxic in (0, 1)").select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic"))
    chosen = known.withColumn("place", F.xxhash64("_id")).orderBy("place", "_id", "toxic").limit(rows)
    return (docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["_id"])
            .where(F.coalesce(F.char_length(docs["text"]), F.lit(0)) <= TRAINING_CHARS)
            .select(chosen["place"], docs["text"], chosen["toxic"]).orderBy("place", "text", "toxic").limit(rows))


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train in one task on a bounded sample of the labelled documents; the model doesn't depend on their order."""
    def learn(rows: pa.Table) -> bytes:
        return pickle.dumps(train(rows.column("text").to_pylist(), rows.column("toxic").to_numpy()))

    made = fit_in_task(training_sample(docs, labels), ["place", "text", "toxic"], learn)
    return pickle.loads(made) if made else train([], np.zeros(0))


def toxicity(spark: SparkSession, model: ToxicityModel) -> Callable[[str | Column], Column]:
    """A column function: the score of a text column.  Null and empty texts are scored as texts without words."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [shared.value.scores(part) for part in text_slices(texts)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score


# ---- jobs -----------------------------------------------------------------------------

def _learnt() -> Column:
    """Documents that may be learnt from; the others are held out to measure the scores."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 != 1


def fit_corpus(spark: SparkSession, docs: DataFrame, folder: str) -> ToxicityModel:
    labels = read_corpus(spark, folder, "labels").where(_learnt())
    return fit(docs, labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, held_out, score and predicted (score of REJECT_AT or more) of every document."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    score = toxicity(spark, fit_corpus(spark, docs, folder))
    return docs.select("doc_id", F.coalesce(~_learnt(), F.lit(False)).alias("held_out"), score("text").alias("score")).select(
        "*", (F.col("score") >= REJECT_AT).cast("int").alias("predicted"))


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without the documents whose text scores REJECT_AT or more; columns are unchanged."""
    score = toxicity(spark, fit_corpus(spark, docs, folder))
    return docs.where(score(docs["text"]) < REJECT_AT)
