"""Repeated and nearly repeated lines, found with DataFrame operations only.

Two lines are near when one word was put in, left out or replaced, and that is at most a fifth of
the longer line.  Every line writes its deletion neighbourhood: a hashed key for itself and one for
each way to leave out a word.  Lines that share a key are grouped by the words that are left, in their
order, and all but the earliest line of a group are repeats.

Most lines are near no other.  One edit leaves the first or the last words of a line as they were, so
only lines that share such an end with another line write their neighbourhood; no pair is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atalaya.llm.tables import read_corpus, store

# One edit in a line of fewer words is more than a fifth of it: two such lines must be equal to count.
LEAST_WORDS = 5
# A line's place in the corpus as one ordered number: doc_id times this, plus the line's number.
_LINES = 2 ** 31


def _lines(docs: DataFrame) -> DataFrame:
    """(place, line) of every line with visible characters."""
    place = F.col("doc_id").cast("decimal(20,0)") * F.lit(_LINES).cast("decimal(10,0)") + F.col("number").cast("decimal(10,0)")
    return (docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.posexplode(F.split(docs["text"], "\n")).alias("number", "line"))
            .where(F.col("doc_id").isNotNull() & (F.trim(F.translate("line", "\t\r", "  ")) != ""))
            .select(place.cast("decimal(32,0)").alias("place"), "line"))


def _doc_id(place: str) -> Column:
    return F.floor(F.col(place) / _LINES).cast("long")


def _number(place: str) -> Column:
    return (F.col(place) - _doc_id(place).cast("decimal(20,0)") * F.lit(_LINES).cast("decimal(10,0)")).cast("int")


def _identity() -> list[Column]:
    return [F.xxhash64("line").alias("id"), F.hash("line").alias("check")]


def _end_keys() -> Column:
    """Hashes of the first and last words of a line that one edit elsewhere leaves alone.

    How many words depends on the shorter line of a pair, so a line also writes the keys that a line
    one word shorter would.
    """
    def length(n: Column) -> Column:
        return F.when(n < 16, F.floor(n / 4) * 2).otherwise(F.floor(n / 8) * 4).cast("int")

    def ends(k: Column) -> list[Column]:
        return [F.xxhash64(F.slice("words", F.lit(1), k), k, F.lit("first")),
                F.xxhash64(F.slice("words", F.col("n") - k + 1, k), k, F.lit("last"))]

    own, shorter = length(F.col("n")), length(F.col("n") - 1)
    return F.when(F.col("n") < LEAST_WORDS - 1, F.array().cast("array<long>")).when(
        (own == shorter) | (F.col("n") < LEAST_WORDS), F.array(*ends(own))).otherwise(F.array(*ends(own), *ends(shorter)))


def _with_words(lines: DataFrame) -> DataFrame:
    return lines.withColumn("words", F.split("line", " ")).withColumn("n", F.size("words"))


def _edit_candidates(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """(place, line) of the distinct lines that share an end with another one."""
    ends = distinct.select("place", F.explode("ends").alias("end"))
    shared = ends.groupBy("end").agg(F.min("place").alias("a"), F.max("place").alias("b")).where("a != b").select("end")
    places = ends.join(shared, "end", "left_semi").select("place").distinct()
    wanted = places.groupBy(_doc_id("place").alias("_doc")).agg(F.collect_list(_number("place")).alias("_numbers"))
    text = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    chosen = text.join(wanted, text["doc_id"] == wanted["_doc"]).select(
        "doc_id", F.explode("_numbers").alias("number"), F.split("text", "\n").alias("lines"))
    place = F.col("doc_id").cast("decimal(20,0)") * F.lit(_LINES).cast("decimal(10,0)") + F.col("number").cast("decimal(10,0)")
    return chosen.select(place.cast("decimal(32,0)").alias("place"), F.get("lines", "number").alias("line")).where("line is not null")


def _neighbourhood(lines: DataFrame) -> DataFrame:
    """(key, gap, last, place): the line itself at gap 0, and the line without one word of each run from gap 1 on.

    A run is a word and its immediate repeats, from ``gap`` to ``last``: leaving out any of them leaves the same
    words.  A key is the sum of the hashes of the words that are left, so each takes one subtraction.
    """
    words = _with_words(lines).withColumn("starts", F.filter(
        F.sequence(F.lit(1), F.col("n")), lambda i: ~F.get("words", i - 1).eqNullSafe(F.get("words", i - 2))))
    hashed = words.select("place", "n", "starts", F.transform("words", lambda w: F.xxhash64(w).bitwiseAND(2 ** 40 - 1)).alias("hashes"))
    total = F.aggregate("hashes", F.lit(0).cast("long"), lambda s, h: s + h)
    runs = F.transform("starts", lambda start, i: F.struct(
        start.alias("gap"), F.coalesce(F.get("starts", i + 1) - 1, F.col("n")).alias("last"), F.get("hashes", start - 1).alias("hash")))
    whole = F.struct(F.lit(0).alias("gap"), F.lit(0).alias("last"), F.lit(0).cast("long").alias("hash"))
    # There is always a run to write; the outer form only keeps Spark from testing that in a filter, word by word.
    return (hashed.select("place", "n", total.alias("total"), F.concat(F.array(whole), runs).alias("runs"))
            .select("place", "n", "total", F.inline_outer("runs"))
            .select(F.xxhash64(F.col("total") - F.col("hash"), F.col("n") - (F.col("gap") > 0).cast("int")).alias("key"), "gap", "last", "place"))


def _near_repeats(lines: DataFrame) -> DataFrame:
    """(place, kept): pairs of a line and the earliest line within one edit.

    Lines with the same words in another order share a key of the neighbourhood.  Those few that share
    one are therefore grouped by the words that are left, in their order: all lines of such a group
    agree, and the earliest can stand for them.
    """
    keys = _neighbourhood(lines)
    shared = keys.groupBy("key").agg(F.min("place").alias("a"), F.max("place").alias("b")).where("a != b").select("key")
    keys = keys.join(shared, "key", "left_semi").select("place", "gap", "last").join(_with_words(lines).select("place", "words", "n"), "place")
    left = _without("words", "gap")
    keys = store(keys.select("place", "gap", "last", "n", F.xxhash64(left).alias("id"), F.hash(left).alias("check")), "shared-line-keys")
    same = ["id", "check"]
    each = keys.withColumn("gap", F.explode(F.sequence("gap", "last")))
    first = each.groupBy(*same, "gap").agg(F.min("place").alias("kept"))
    whole, part = first.where("gap = 0").drop("gap"), first.where("gap > 0").groupBy(*same).agg(F.min("kept").alias("kept"))
    replaced = each.where(f"gap > 0 and n >= {LEAST_WORDS}").join(first, [*same, "gap"])
    longer = keys.where(f"gap > 0 and n >= {LEAST_WORDS}").join(whole, same)
    shorter = keys.where(f"gap = 0 and n >= {LEAST_WORDS - 1}").join(part, same)
    pairs = [p.where("kept < place").select("place", "kept") for p in (replaced, longer, shorter)]
    return pairs[0].unionByName(pairs[1]).unionByName(pairs[2])


def _without(words: str, gap: str) -> Column:
    """The words but for the one at the gap; gap 0 leaves out none."""
    gap = F.col(gap)
    return F.when(gap == 0, F.col(words)).otherwise(
        F.concat(F.slice(words, F.lit(1), gap - 1), F.slice(words, gap + 1, F.size(words))))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Every line of ``docs`` (doc_id, text) that repeats an earlier one.

    Returns doc_id, line (counted from 0), kept_doc_id and kept_line of the earliest line that it
    equals or is near to, and edits (0 or 1).  Earlier means a smaller doc_id, then a smaller line
    number.  Blank lines are never repeats.  Rows without a doc_id or text take no part; rows that
    repeat a doc_id count as the same document.
    """
    lines = _with_words(_lines(docs)).select("place", *_identity(), _end_keys().alias("ends"))
    ends = [F.min(F.get("ends", F.lit(k))).alias(f"end{k}") for k in range(4)]
    distinct = lines.groupBy("id", "check").agg(F.min("place").alias("place"), F.max("place").alias("last"), *ends)
    distinct = store(distinct.select("id", "check", "place", "last", F.array_compact(F.array(*(f"end{k}" for k in range(4)))).alias("ends")),
                     "distinct-lines")
    several = distinct.where("place != last").select("id", "check", F.col("place").alias("kept"))
    equal = _lines(docs).select("place", *_identity()).join(several, ["id", "check"]).where("kept < place").select(
        "place", "kept", F.lit(0).alias("edits"))
    near = _near_repeats(store(_edit_candidates(docs, distinct), "line-candidates"))
    near = near.groupBy("place").agg(F.min("kept").alias("kept")).select("place", "kept", F.lit(1).alias("edits"))
    return equal.unionByName(near).distinct().select(
        _doc_id("place").alias("doc_id"), _number("place").alias("line"), _doc_id("kept").alias("kept_doc_id"),
        _number("kept").alias("kept_line"), "edits")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the lines of ``repeated_lines`` taken out of their texts.

    All rows and columns stay; a text whose lines all occur earlier becomes empty.
    """
    removed = repeated_lines(docs).groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("line").alias("_removed"))
    joined = docs.join(removed, docs["doc_id"] == removed["_doc"], "left")
    kept = F.filter(F.split(docs["text"], "\n"), lambda line, i: ~F.array_contains(removed["_removed"], i))
    text = F.when(removed["_removed"].isNull(), docs["text"]).otherwise(F.array_join(kept, "\n"))
    return joined.select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns))


def corpus_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated lines over all documents of a folder."""
    return repeated_lines(read_corpus(spark, folder, "documents"))
