"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for these tests.
"""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from atalaya.llm import (bpe_codec, decontamination, graph, html_extraction, language_model, licenses, line_dedup, simhash,
                         token_counts, toxicity, vector_search)

DOCS = "doc_id long, text string, lang string, id string, place string, component string"
ODD_TEXTS = [None, "", " ", "\n\n", "word", "  a  b\n \nc  ", "It's 12's ÀÉ ſ İ Σ ΑΣ́ é <|endoftext|>x <|startoftext|>", "\x1c\x1fab \x85 \xa0 x",
             "日本語 テスト 😀😀", "a\r\n\t b", "don't 'S we'LL", " x ", "\n\n\n x  \n", "ha " * 3000, "x" * 5000]


def frame(spark, texts, ids=None):
    """Documents with null and clashing extra columns."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, None, "x", None, "y") for i, t in zip(ids, texts)], DOCS)


def prose(seed, n, words=400):
    rng = random.Random(seed)
    return " ".join(f"{rng.choice('bdfgklmnprst')}{rng.choice('aeiou')}{rng.randrange(words)}" for _ in range(n))


# ---- lines ----------------------------------------------------------------------------

def within_one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or max(len(a), len(b)) < 5:
        return False
    i = 0
    while i < min(len(a), len(b)) and a[i] == b[i]:
        i += 1
    return a[i + 1:] == b[i + 1:] or a[i:] == b[i + 1:] or a[i + 1:] == b[i:]


def repeats_by_brute_force(texts):
    lines = [(i, k, x) for i, t in enumerate(texts) for k, x in enumerate((t or "").split("\n")) if x.strip()]
    found, first = {}, {}
    for i, k, line in lines:
        if line in first:
            found[i, k] = (*first[line], 0)
            continue
        near = next((p for x, p in first.items() if within_one_edit(x.split(" "), line.split(" "))), None)
        if near:
            found[i, k] = (*near, 1)
        first[line] = (i, k)
    return found


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(5)
    lines = [prose(k, rng.choice([1, 3, 4, 5, 6, 7, 8, 9, 12, 15, 16, 17, 24, 25, 40])) for k in range(60)]
    for line in list(lines):
        for _ in range(3):
            words = line.split()
            at, kind = rng.randrange(len(words)), rng.randrange(4)
            if kind == 0:
                words[at] = "other"
            elif kind == 1:
                words.insert(at, "more")
            elif kind == 2 and len(words) > 1:
                del words[at]
            lines.append(" ".join(words))
    rng.shuffle(lines)
    texts = ["\n".join(lines[i:i + 3]) for i in range(0, len(lines), 3)] + ODD_TEXTS
    got = {(r[0], r[1]): tuple(r[2:]) for r in line_dedup.repeated_lines(frame(spark, texts)).collect()}
    assert got == repeats_by_brute_force(texts)


def test_reordered_lines_hide_no_repeat(spark):
    texts = ["b a c d e x", "a b c d e y", "a b c d e z", "b a c d e", "a b c d e"]
    got = {(r[0], r[1]): tuple(r[2:]) for r in line_dedup.repeated_lines(frame(spark, texts)).collect()}
    assert got == repeats_by_brute_force(texts) == {(2, 0): (1, 0, 1), (3, 0): (0, 0, 1), (4, 0): (1, 0, 1)}


def test_long_runs_of_one_word_are_compared_once(spark):
    n = 100_000
    texts = ["spam " * n + "end", "spam " * n + "fin", "spam " * n + "x spam fin", "spam " * n + "y spam fin", "spam " * (n + 1) + "fin"]
    got = {r[0]: r[2] for r in line_dedup.repeated_lines(frame(spark, texts)).collect()}
    ids = [r[0] for r in frame(spark, texts).orderBy("doc_id").select("doc_id").collect()]
    assert got == {ids[1]: ids[0], ids[3]: ids[2], ids[4]: ids[1]}


def test_removing_lines_keeps_rows_and_columns(spark):
    docs = frame(spark, ["one\n\ntwo", "two\nthree", None, "", "one", "one"], [1, 2, 3, 4, None, 2])
    got = line_dedup.without_repeated_lines(docs)
    assert got.columns == docs.columns
    assert sorted(((r["doc_id"] or 0, r["text"]) for r in got.collect()), key=str) == sorted(
        [(1, "one\n\ntwo"), (2, "three"), (2, ""), (3, None), (4, ""), (0, "one")], key=str)
    assert line_dedup.without_repeated_lines(docs.limit(0)).count() == 0


# ---- near duplicates ------------------------------------------------------------------

def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    texts = list(ODD_TEXTS)
    for k in range(40):
        base = prose(k, 30 + 6 * k).split()
        texts += [" ".join(base), " ".join([*base, "end"]), " ".join(["start", *base[1:]]), " ".join(base)]
    prints = [slow_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicate_groups(frame(spark, texts)).collect()}
    assert got == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}
    kept = simhash.keep_one_per_group(frame(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))
    assert simhash.near_duplicate_groups(frame(spark, [])).count() == 0


@pytest.mark.parametrize("parts", [[(range(0, 32), 2), (range(32, 64), 1)], [(range(0, 21), 2), (range(21, 42), 0), (range(42, 64), 0)],
                                   [(range(0, 16), 2), (range(16, 32), 0), (range(32, 48), 0)]])
def test_every_allocation_finds_all_links(spark, monkeypatch, parts):
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(60)]
    near = [b ^ sum(1 << i for i in rng.sample(range(64), rng.randint(1, 5))) for b in base for _ in range(3)]
    fps = np.array(base + near, np.uint64).view(np.int64).tolist()
    monkeypatch.setattr(simhash, "choose_parts", lambda *_: [([*bits], t) for bits, t in parts])
    monkeypatch.setattr(simhash, "PIECE", 16)
    links = simhash.close_pairs(spark.createDataFrame([(f,) for f in fps], "fp long"), 4)
    got = {r["node"]: r["component"] for r in graph.connected_components(links).collect()}
    label = {f: f for f in fps}
    for _ in range(8):
        label = {f: min(label[g] for g in label if ((f ^ g) & (2 ** 64 - 1)).bit_count() <= 4) for f in label}
    assert {f: got.get(f, f) for f in label} == label


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, k) for k in range(101, 200)] + [(7, 7), (3, 4)]
    got = dict(graph.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(51)} | {k: 100 for k in range(100, 200)}


# ---- tokens ---------------------------------------------------------------------------

def test_codec_equals_the_library(spark):
    source = bpe_codec.vocabulary_source(bpe_codec.VOCABULARY)
    library, codec = Tokenizer.from_str(source), bpe_codec.WordCodec(source)
    texts = [*ODD_TEXTS, *(prose(k, 50) for k in range(20)), "Unbelievably lowercasing UPPERCASING, antidisestablishmentarianism's end."]
    for text, ids in zip(texts, codec.encode(texts)):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert ids == want
        assert codec.decode(ids) == library.decode(want, skip_special_tokens=False)
    ids = bpe_codec.encode_texts(spark, source)
    back = bpe_codec.decode_ids(spark, source)
    row = frame(spark, ["Hello there"]).select(back(ids("text"))).first()[0]
    assert row == "hello</w> there</w>"
    rows = bpe_codec.tokenized(frame(spark, texts), source).collect()
    assert [r["n_tokens"] for r in sorted(rows)] == [len(x) for x in codec.encode(texts)]


def test_token_counts_equal_the_library(spark):
    source = token_counts.vocabulary_source(token_counts.VOCABULARY)
    library, texts = Tokenizer.from_str(source), [*ODD_TEXTS, *(prose(k, 50) for k in range(20))]
    got = token_counts.count_tokens(frame(spark, texts), source, limit=60).collect()
    want = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert sorted(tuple(r) for r in got) == [(i, len((t or "").encode()), n, n > 60) for i, (t, n) in enumerate(zip(texts, want))]


# ---- language model -------------------------------------------------------------------

def test_scores_equal_direct_counts(spark):
    texts = [*ODD_TEXTS, *(prose(k % 7, 40, 12) for k in range(20))]
    held = {i for i in range(len(texts)) if i % 3 == 0}
    docs = frame(spark, texts)
    got = language_model.score_texts(docs, docs["doc_id"] % 3 == 0, prior=20.0, block_bytes=3000).collect()
    one, two, tokens = Counter(), Counter(), {}
    for i, t in enumerate(texts):
        tokens[i] = [*(t or "").encode().lower().split(), b" "]
        if i not in held:
            one.update(tokens[i])
            two.update(zip([None, *tokens[i]], tokens[i]))
    total, types, starts = sum(one.values()), len(one), len(texts) - len(held)

    def single(w):
        return (one[w] + 0.5) / (total + 0.5 * (types + 1))

    assert len(got) == len(texts)
    for r in got:
        words = tokens[r["doc_id"]]
        pairs = [(two[h, w] + 20 * single(w)) / ((one[h] if h else starts) + 20) for h, w in zip([None, *words], words)]
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (r["doc_id"] in held, len(words), total)
        assert r["n_known"] == sum(one[w] > 0 for w in words)
        assert math.isclose(r["base_score"], sum(math.log10(single(w)) for w in words), rel_tol=1e-9)
        assert math.isclose(r["score"], sum(map(math.log10, pairs)), rel_tol=1e-9)
    assert language_model.score_texts(docs.limit(0), F.lit(False)).count() == 0


# ---- classifiers ----------------------------------------------------------------------

def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(2)
    texts, labels = [], []
    for k in range(600):
        words = prose(k, rng.randint(20, 80)).split()
        labels.append(int(k % 5 == 0))
        if labels[-1]:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), f"grumbl{rng.choice(['e', 'ing', 'er', 'ed', 'y'])}")
        texts.append("the " + " ".join(words))
    model = toxicity.train(texts[:450], np.array(labels[:450]))
    predicted = model.scores(texts[450:]) >= toxicity.REJECT_AT
    assert (predicted == (np.array(labels[450:]) == 1)).mean() > 0.97
    docs = frame(spark, [*ODD_TEXTS, texts[0], texts[1]])
    assert docs.where(toxicity.toxicity(spark, model)("text").between(0, 1)).count() == docs.count()


def test_toxicity_without_labels(spark):
    docs = frame(spark, ["a", None])
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs.where(toxicity.toxicity(spark, model)("text") < toxicity.REJECT_AT).count() == 2


def test_license_notices(spark):
    texts = [f"{prose(1, 60)}\nLicensed under the Apache License, Version 2.0.", "All rights reserved.", prose(2, 90),
             "He lost his driving license.", f"{prose(3, 9)}\n\nThis work is licensed under the GNU General Public License, version 3.",
             "Released under the MIT License.\nReleased under the MIT License.", *ODD_TEXTS]
    got = sorted((r["doc_id"], r["paragraph"], r["family"]) for r in licenses.scan_licenses(frame(spark, texts)).collect())
    assert got == [(0, 1, "Apache"), (1, 0, "All rights reserved"), (4, 2, "GPL"), (5, 0, "MIT"), (5, 1, "MIT")]


WRAPPED = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.""",
    "BSD": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    "GPL": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.

You should have received a copy of the GNU General Public License
along with this program.  If not, see <https://www.gnu.org/licenses/>.""",
}


@pytest.mark.parametrize("family", WRAPPED)
def test_wrapped_licenses(family):
    text = WRAPPED[family]
    # As it stands, without blank lines, and right below other text.
    texts = [text, text.replace("\n\n", "\n"), f"{prose(1, 60)}\n{prose(2, 60)}\n{text}"]
    found = [[(x["paragraph"], x["family"]) for x in notices if x["family"] != "unknown"] for notices in licenses.LicenseClassifier().scan(texts)]
    assert found == [[(0, family)], [(0, family)], [(2, family)]]


# ---- leaks ----------------------------------------------------------------------------

def test_leaks_are_found_in_any_order(spark):
    item = prose(9, 40).split()
    swapped = " ".join([*item[20:], prose(1, 30), *item[:20]])
    half = " ".join([prose(4, 10), *item[:20]])
    texts = [f"{prose(2, 50)} {' '.join(item).upper()}, {prose(3, 50)}", swapped, half, *ODD_TEXTS]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, prose(8, 30)), (9, None), (10, "word"), (7, " ".join(item))],
                                      "item_id long, text string")
    docs = frame(spark, texts)
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert sorted(tuple(r) for r in found) == [(0, 7, 1.0, 1)] * 2 + [(1, 7, 1.0, 2)] * 2 + [(7, 10, 1.0, 1)]
    assert decontamination.without_leaks(docs, benchmark).count() == len(texts) - 2
    assert decontamination.without_leaks(docs, benchmark.limit(0)).count() == len(texts)


def test_short_items_match_as_whole_runs(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choice("abcdef") for _ in range(rng.randrange(12))) for _ in range(60)] + [None, "", "A, b"]
    items = {i: " ".join(rng.choice("abcdefgh") for _ in range(i % 4 + 1)) for i in range(25)} | {30: "", 31: None}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = sorted((r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(frame(spark, texts), benchmark).collect())
    plain = [f" {(t or '').lower().replace(',', '')} " for t in texts]
    assert got == sorted((d, i) for d, t in enumerate(plain) for i, x in items.items() if x and f" {x} " in t)
    assert decontamination.without_leaks(frame(spark, texts), benchmark).count() == len(texts)
    assert decontamination.find_leaks(frame(spark, texts).where("false"), benchmark).count() == 0


def test_leaks_equal_tiling_every_pair(spark):
    rng = random.Random(8)
    # Made-up items over few words, so that many share seeds; texts hold reordered pieces of them.
    items = [[rng.choice("abcd") for _ in range(rng.randrange(5, 40))] for _ in range(25)]
    texts = []
    for _ in range(80):
        item = rng.choice(items)
        cut = rng.randrange(len(item))
        texts.append([*item[cut:], *rng.choices("abcdxyz", k=rng.randrange(9)), *item[:max(cut - rng.randrange(4), 0)]])
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")

    def coverage(item, text):
        """Tiles found by trying all pairs of places."""
        free, left, covered = [True] * len(item), [True] * len(text), 0
        while True:
            best = (4, 0, 0)
            for i in range(len(item)):
                for j in range(len(text)):
                    n = 0
                    while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and free[i + n] and left[j + n]:
                        n += 1
                    if n > best[0]:
                        best = (n, i, j)
            n, i, j = best
            if n < 5:
                return covered / len(item)
            free[i:i + n] = left[j:j + n] = [False] * n
            covered += n

    want = {(d, i) for d, t in enumerate(texts) for i, x in enumerate(items) if coverage(x, t) >= 0.8}
    got = decontamination.find_leaks(frame(spark, [" ".join(t) for t in texts]), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == want and len(got) == len(want) > 40


def test_tiles_of_one_repeated_word():
    assert decontamination.greedy_tiles([7] * 60, [7] * 200_000) == [(0, 0, 60)]


def test_tiles_are_longest_first():
    assert decontamination.greedy_tiles([1, 2, 3, 4, 5, 6], [9, 1, 2, 3, 9, 3, 4, 5, 6], least=2) == [(2, 5, 4), (0, 1, 2)]


# ---- pages ----------------------------------------------------------------------------

def test_main_text_of_pages(spark):
    page = """<html><head><title>T</title></head><body><header class=top><h1>Site</h1></header><div class="cookie-notice"><p>We use
      cookies here.</p></div><div class="post"><h2>The  title</h2><p>First <b>para</b>graph with <a href=x>a link</a> &amp; more words.
      <div class="ad">Buy now!</div><p>Short.</p><script>var a = "<p>";</script></div><section id="comments"><p>I like this a lot,
      thanks.</p></section><form><p>Mail</p></form><footer>Us</footer></body></html>"""
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "Only some text here."), (None, "u", "<p>")],
                                  "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_extraction.extract_pages(pages).collect()}
    assert got == {1: "The title First paragraph with a link & more words. Short.", 2: "", 3: "", 4: "Only some text here.", None: ""}


@pytest.mark.parametrize("start", ["<body>", "", "<body><img src=x>"])
def test_head_without_end_tag(start):
    page = f"<html><head><meta charset=utf-8><title>T</title><style>p {{}}</style>{start}<article><p>The text of the page.</p></article>"
    assert html_extraction.main_text(page) == "The text of the page."
    assert html_extraction.main_text("<head><title>T</title>\nOnly some text here.") == "Only some text here."


def test_labelling_is_the_best_of_all():
    rng = random.Random(4)
    for _ in range(60):
        n = rng.randint(1, 8)
        gain = [rng.uniform(-1, 1) for _ in range(n)]
        edges = [(i, j, rng.uniform(0, 1)) for i in range(n) for j in range(i) if rng.random() < 0.5]

        def value(chosen):
            return sum(g for g, c in zip(gain, chosen) if c) - sum(w for a, b, w in edges if chosen[a] != chosen[b])

        best = max(value([k >> i & 1 for i in range(n)]) for k in range(2 ** n))
        assert math.isclose(value(html_extraction.label_blocks(gain, edges)), best, abs_tol=1e-6)


# ---- vectors --------------------------------------------------------------------------

def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=6).round(1).tolist()) for i in range(300)]
    rows += [(i, rows[1][1]) for i in range(300, 340)]
    rows += [(900, None), (901, [1.0, None] * 3), (902, [math.nan] * 6), (903, []), (904, [1.0, 2.0]), (None, rows[0][1])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, ids int")
    got = vector_search.nearest_vectors(table, table.where("vec_id % 20 = 1 or vec_id > 900"), k=5).collect()
    whole = {r["vec_id"]: [math.floor(256 * x) for x in r["embedding"]] for r in table.where("vec_id < 340").collect()}
    want = []
    for q in [i for i in whole if i % 20 == 1]:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores)]
    assert sorted(tuple(r) for r in got) == sorted(want)
    assert vector_search.nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_copies_of_the_query_vectors_are_not_broadcast(spark):
    # Every group of vectors gets its own copy, so together they outgrow the memory of a driver.
    table = spark.range(300).selectExpr("id AS vec_id", "array(cast(id % 7 AS float), cast(id AS float)) AS embedding")
    plan = vector_search.nearest_vectors(table, table)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


# ---- bundled tables -------------------------------------------------------------------

@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_jobs_cover_every_row(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for job in (simhash.simhash_groups, token_counts.document_token_counts, language_model.text_scores, toxicity.toxicity_scores,
                bpe_codec.token_round_trips):
        assert job(spark, folder).count() == docs.count()
    held = {r[0] for r in docs.select("doc_id").collect() if zlib.crc32(str(r[0]).encode()) % 3 == 1}
    assert {r["doc_id"] for r in toxicity.toxicity_scores(spark, folder).where("held_out").collect()} == held


ARTICLE = "<h1>A walk</h1><p>The path by the river is open again after the long winter.</p><p>Take the bridge, then turn left at the old mill.</p>"
WHOLE = "A walk The path by the river is open again after the long winter. Take the bridge, then turn left at the old mill."


@pytest.mark.parametrize("page", [
    "{}", "<article>{}</article>", "<form action=/x><input name=q>{}<button>Send</button></form>",
    "<form><nav><a href=/>Home</a></nav><article>{}</article></form>",
    '<div class="with-sidebar"><div class="post">{}</div><div class="sidebar"><a href=/a>Old posts</a></div></div>',
    '<div class="search-enabled layout"><main>{}</main></div>', "<button>{}", "<article><button>Listen{}</article>",
    '<body class="comments-open footer-dark"><main>{}</main></body>'])
def test_wrappers_do_not_hide_the_article(page):
    assert html_extraction.main_text(page.format(ARTICLE)) == WHOLE


def test_the_title_in_an_article_header_is_kept():
    page = ARTICLE.replace("<h1>", '<header class="entry-header"><h1>').replace("</h1>", "</h1></header>")
    assert html_extraction.main_text(f"<header><p>Site</p></header><article>{page}</article>") == WHOLE
    assert html_extraction.main_text(f"<article>{ARTICLE}</article><form><p>Your mail</p><input></form>") == WHOLE
