"""Licence notices in documents, paragraph by paragraph.

A logistic regression over single words and word pairs names the licence family of a paragraph.
The prediction is confirmed by comparing the paragraph with the family's notices; a paragraph that
reads like a licence but confirms no family is reported as unknown.

Blank lines end a paragraph.  Some texts put each paragraph on a line of its own without blank lines,
so a line that is a whole notice counts by itself; all other lines of a paragraph are joined first.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atalaya.llm.decontamination import plain_words
from atalaya.llm.tables import read_corpus, text_slices

# Usual notices of each family, as authors put them into their files.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
        "Distributed under the GPL, version 2 or later.",
    ],
    "BSD": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ],
    "Creative Commons": [
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ],
    "Mozilla": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Released under the Mozilla Public License, version 2.0 (MPL).",
    ],
    "All rights reserved": [
        "All rights reserved.",
        "Copyright 2020 the authors. All rights reserved.",
        "No part of this publication may be reproduced or transmitted in any form without prior written permission of the publisher.",
    ],
}
# Licence terms that belong to none of the families, for the unknown class.
OTHER_TERMS = [
    "Licensed under the Community Terms, version 1.",
    "This file is licensed under the terms of its owner.",
    "Released under a custom license.",
    "This software is licensed, not sold, under the agreement that came with it.",
    "Use of this material is subject to the license of the provider.",
    "Distributed under the Open Data License, version 1.",
]
# Sentences that share words with notices but grant or reserve nothing.
PLAIN = [
    "He renewed his driving license under the new rules.",
    "The work of the commons committee is open to the public.",
    "The rights of the people are reserved for a later version of the law.",
    "General public opinion of the program changed over the years.",
    "The apache helicopter was released in the second version.",
    "All of the tables in the restaurant are reserved.",
    "Students of the university may copy the text of this file.",
    "The software is used in this project by the authors and the public.",
    "It is hereby noted that the foundation published the source of the report.",
    "You can find the following in the creative part of the book.",
]
FAMILIES = [*NOTICES, "unknown", ""]
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.6


class LicenseClassifier:
    """Softmax regression over the words and word pairs of the training notices."""

    def __init__(self, seed: int = 3, rounds: int = 300):
        rng = np.random.default_rng(seed)
        groups = [*NOTICES.values(), OTHER_TERMS, PLAIN]
        texts = [(plain_words(t), k) for k, group in enumerate(groups) for t in group]
        self._codes = {w: i + 1 for i, w in enumerate(sorted({w for words, _ in texts for w in words}))}
        self._size = len(self._codes) + 1
        examples = []
        for words, k in texts:
            codes = self._encode(words)
            for _ in range(12):
                # Notices stand among other words, and may lack some of their own.
                kept = codes[rng.random(len(codes)) > 0.08]
                filler = np.zeros(rng.integers(0, 6), np.int64)
                examples.append((np.r_[filler, kept, filler], k))
        everyday = self._encode([w for t in PLAIN for w in plain_words(t)])
        examples += [(rng.choice(np.r_[everyday, np.zeros(len(everyday), np.int64)], rng.integers(3, 80)), len(FAMILIES) - 1)
                     for _ in range(600)]
        self._train(examples, rounds)
        self._notices = [[_pairs(plain_words(t)) for t in group] for group in NOTICES.values()]

    def _encode(self, words: list[bytes]) -> np.ndarray:
        get = self._codes.get
        return np.fromiter((get(w, 0) for w in words), np.int64, len(words))

    def _train(self, examples: list[tuple[np.ndarray, int]], rounds: int) -> None:
        single = np.zeros((len(examples), self._size))
        features: dict[int, int] = {}
        rows = []
        for i, (codes, _) in enumerate(examples):
            np.add.at(single[i], codes, 1)
            for p in codes[:-1] * self._size + codes[1:]:
                if p % self._size and p >= self._size:
                    rows.append((i, features.setdefault(int(p), len(features))))
        double = np.zeros((len(examples), len(features)))
        np.add.at(double, tuple(np.array(rows).T), 1)
        single[:, 0] = 0
        x = np.hstack([single, double, np.ones((len(examples), 1))])
        y = np.eye(len(FAMILIES))[[k for _, k in examples]]
        weights, squares = np.zeros((x.shape[1], len(FAMILIES))), 1e-3
        for _ in range(rounds):
            gradient = x.T @ (_softmax(x @ weights) - y) / len(x) + 1e-4 * weights
            squares = squares + gradient ** 2
            weights -= 0.3 * gradient / np.sqrt(squares)
        self._single = weights[:self._size].astype(np.float32)
        self._pairs = np.array(sorted(features), np.int64)
        self._double = weights[self._size:-1][[features[p] for p in self._pairs.tolist()]].astype(np.float32)
        self._bias = weights[-1]

    def probabilities(self, paragraphs: list[np.ndarray]) -> np.ndarray:
        """Class probabilities of paragraphs given as word codes."""
        row = np.concatenate([x for p in paragraphs for x in (p, [0])]).astype(np.int64)
        starts = np.r_[0, np.cumsum([len(p) + 1 for p in paragraphs])[:-1]]
        score = self._single[row]
        pairs = row[:-1] * self._size + row[1:]
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        hit = np.flatnonzero(self._pairs[at] == pairs)
        score[hit] += self._double[at[hit]]
        return _softmax(np.add.reduceat(score, starts).astype(np.float64) + self._bias)

    def scan(self, texts: list[str | None]) -> list[list[dict]]:
        """The licence paragraphs of each text: number of the first line, family, probability, and similarity to the
        nearest notice."""
        lines = [(text or "").split("\n") for text in texts]
        at = [(i, k) for i, part in enumerate(lines) for k in range(len(part))]
        alone = dict(zip(at, self._judge([lines[i][k] for i, k in at])))
        spans = [(i, *span) for i, part in enumerate(lines) for span in self._spans(part, [alone[i, k] for k in range(len(part))])]
        joined = self._judge_spans(lines, spans)
        # Lines above a notice don't belong to it.  A notice can also be lost among the other lines of a long paragraph.
        spans = [(i, *part) for (i, a, b), whole in zip(spans, joined) for part in (
            [(a, b)] if b - a == 1 else self._around_notices(lines[i], a, b, bool(whole and whole["family"] != "unknown")))]
        joined = self._judge_spans(lines, spans)
        found: list[list[dict]] = [[] for _ in texts]
        for (i, a, b), whole in zip(spans, joined):
            single = [(k, alone[i, k]) for k in range(a, b) if alone[i, k]]
            # Lines that are licence terms of no known family keep their own places.
            if whole and (whole["family"] != "unknown" or not single):
                single = [(a, whole)]
            found[i] += [{"paragraph": k, **notice} for k, notice in single]
        return found

    def _judge_spans(self, lines: list[list[str]], spans: list[tuple[int, int, int]]) -> list[dict | None]:
        """The judgement of each run of several lines, joined; None for single lines."""
        judged = iter(self._judge(["\n".join(lines[i][a:b]) for i, a, b in spans if b - a > 1]))
        return [next(judged) if b - a > 1 else None for _, a, b in spans]

    def _around_notices(self, lines: list[str], a: int, b: int, to_end: bool = False) -> list[tuple[int, int]]:
        """The run of lines from a to b, cut before and after each notice that it holds; a notice ``to_end`` keeps all lines below."""
        if to_end:
            start = self._notice_lines(lines, a, b)[0]
            return [(a, start), (start, b)] if a < start else [(a, b)]
        parts, rest = [], [(a, b)]
        while rest:
            a, b = rest.pop()
            start, end = self._notice_lines(lines, a, b)
            parts.append((start, end))
            rest += [x for x in ((a, start), (end, b)) if x[0] < x[1]]
        return sorted(parts)

    def _notice_lines(self, lines: list[str], a: int, b: int) -> tuple[int, int]:
        """The lines from a to b that hold the notice of which most is there; all of them if there is none."""
        words = [(w, k) for k in range(a, b) for w in plain_words(lines[k])]
        pairs = {(v, w) for (v, _), (w, _) in zip(words, words[1:])}
        held, notice = max(((len(pairs & n), n) for family in self._notices for n in family if len(pairs & n) >= MIN_SIMILARITY * len(n)),
                           key=lambda x: x[0], default=(0, None))
        if not held:
            return a, b
        # The fewest lines that hold the notice, but for a tenth that other lines may share with it.
        hits = [(k, end, (v, w)) for (v, k), (w, end) in zip(words, words[1:]) if (v, w) in notice]
        best, counts, left = (a, b), Counter(), 0
        for _, end, pair in hits:
            counts[pair] += 1
            while len(counts) >= 0.9 * held:
                start, _, first = hits[left]
                if end + 1 - start < best[1] - best[0]:
                    best = (start, end + 1)
                counts[first] -= 1
                if not counts[first]:
                    del counts[first]
                left += 1
        return best

    def _spans(self, lines: list[str], alone: list[dict | None]) -> list[tuple[int, int]]:
        """(first line, line after the last) of each paragraph.

        A line that is a notice by itself is cut out, unless it and its neighbours hold a longer notice together.
        """
        spans: list[tuple[int, int]] = []
        for blank, block in groupby(range(len(lines)), lambda k: not lines[k].strip()):
            if blank:
                continue
            parts: list[tuple[int, int]] = []
            whole = False
            for k in block:
                notice = alone[k] is not None and alone[k]["family"] != "unknown"
                if parts and not notice and not whole:
                    parts[-1] = (parts[-1][0], k + 1)
                else:
                    parts.append((k, k + 1))
                whole = notice
            first = len(spans)
            for a, b in parts:
                if len(spans) > first and self._belong(lines[spans[-1][0]:a], lines[a:b]):
                    a = spans.pop()[0]
                spans.append((a, b))
        return spans

    def _belong(self, before: list[str], after: list[str]) -> bool:
        """Whether two runs of lines hold a notice together, of which each brings a quarter or more."""
        a, b, both = (_pairs(plain_words("\n".join(x))) for x in (before, after, before + after))
        return any(len(both & n) >= max(MIN_SIMILARITY * len(n), max(len(a & n), len(b & n)) + len(n) / 4)
                   for family in self._notices for n in family)

    def _judge(self, paragraphs: list[str]) -> list[dict | None]:
        """Family, probability and similarity of each paragraph that is a licence notice, None for the others."""
        found: list[dict | None] = [None] * len(paragraphs)
        coded = [(j, codes) for j, p in enumerate(paragraphs) if (codes := self._encode(plain_words(p))).any()]
        if not coded:
            return found
        chances = self.probabilities([codes for _, codes in coded])
        for row in np.flatnonzero(chances[:, :-1].sum(1) >= MIN_PROBABILITY):
            j = coded[row][0]
            pairs = _pairs(plain_words(paragraphs[j]))
            alike = [max(len(pairs & notice) / len(notice) for notice in family) for family in self._notices]
            family = int(chances[row, :-2].argmax())
            if alike[family] < MIN_SIMILARITY:
                if not _LICENSE_WORD.search(paragraphs[j]):
                    continue
                family = len(FAMILIES) - 2
            found[j] = {"family": FAMILIES[family], "probability": float(chances[row, :-1].sum()),
                        "similarity": float(max(alike) if family == len(FAMILIES) - 2 else alike[family])}
        return found


_LICENSE_WORD = re.compile(r"licen[sc]e|copyright|rights reserved", re.IGNORECASE)


def _pairs(words: list[bytes]) -> set[tuple[bytes, bytes]]:
    return set(zip(words, words[1:]))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def license_notices(spark: SparkSession) -> Callable[[Column], Column]:
    """A column function: the licence paragraphs of a text column; null and empty texts have none."""
    shared = spark.sparkContext.broadcast(LicenseClassifier())
    kind = pa.list_(pa.struct([("paragraph", pa.int32()), ("family", pa.string()), ("probability", pa.float64()),
                               ("similarity", pa.float64())]))

    @F.arrow_udf("array<struct<paragraph: int, family: string, probability: double, similarity: double>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([notices for part in text_slices(texts) for notices in shared.value.scan(part)], kind)

    return scan


def scan_licenses(docs: DataFrame) -> DataFrame:
    """doc_id, paragraph, family, probability and similarity of every licence paragraph."""
    scan = license_notices(docs.sparkSession)
    return docs.select(docs["doc_id"], F.explode(scan(docs["text"])).alias("notice")).select("doc_id", "notice.*")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence paragraphs of all documents of a folder."""
    return scan_licenses(read_corpus(spark, folder, "documents"))
