"""Collocations against a brute-force count.  All texts are made up for these tests."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from atalaya.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n string"


def frame(spark, rows):
    """Documents with extra columns whose names clash with the result's."""
    return spark.createDataFrame([(i, text, lang, None, "x") for i, (lang, text) in enumerate(rows)], SCHEMA)


def by_brute_force(rows, least, reported):
    counts, totals = {}, Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        best = []
        for p, a in often.items():
            held = any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                       for q, b in often.items())
            if not held:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:reported], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


def made_up(seed, n):
    rng = random.Random(seed)
    words = ["the", "of", "New", "York", "city", "hall", "été", "ÀB", "x\x01", "\x00", "a-b", "日本", "\xa0"]
    rows = []
    for _ in range(n):
        text = ""
        for _ in range(rng.randrange(40)):
            text += rng.choice(words[:rng.choice([3, 6, 13])]) + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"])
            text += rng.choice(["", "", "in spite of ", "new york city hall "])
        rows.append((rng.choice(["en", "en", "fr", None]), text))
    return rows + [("en", None), (None, ""), ("de", " \t\n"), ("en", "the " * 500), ("zz", "only once")]


def test_phrases_equal_brute_force(spark):
    for seed, least, reported in ((1, 3, 2000), (2, 8, 7)):
        rows = made_up(seed, 150)
        got = sorted(tuple(r) for r in collocations.collocations(frame(spark, rows), least, reported).collect())
        assert got == by_brute_force(rows, least, reported)
        assert got


def test_pairs_that_share_a_bit_change_nothing(spark, monkeypatch):
    rows = made_up(3, 80)
    monkeypatch.setattr(collocations, "FILTER_BITS", 64)
    monkeypatch.setattr(collocations, "BLOCK_CHARS", 50)
    got = sorted(tuple(r) for r in collocations.collocations(frame(spark, rows), 4).collect())
    assert got == by_brute_force(rows, 4, 2000)


def test_no_documents_and_rare_words_give_no_phrases(spark):
    assert collocations.collocations(frame(spark, [("en", "a b c")]).where(F.lit(False))).count() == 0
    assert collocations.collocations(frame(spark, [("en", "a b c")])).count() == 0
