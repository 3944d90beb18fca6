"""Main text of web pages by minimum-cut labelling.

A page is cut into text blocks.  A logistic classifier gives each block a cost for being called
content or boilerplate; blocks that follow each other, or share a parent element, cost something when
they get different labels.  The cheapest labelling of the whole page is a minimum cut between
"content" and "boilerplate", found by maximum flow.
"""

from __future__ import annotations

import random
import re
from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache
from html.parser import HTMLParser
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atalaya.llm.tables import read_corpus, text_slices

# Elements whose text is never shown as reading matter.
HIDDEN = frozenset("head title script style noscript template button select option textarea svg iframe object canvas "
                   "dialog audio video map datalist".split())
# What can stand in a head; anything else ends it, since its end tag may be left out.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp "
                   "small span strike strong sub sup time tt u var wbr img".split())
BOILER_TAGS = frozenset("nav footer aside menu header".split())
MAIN_TAGS = frozenset(("article", "main"))
# Words in class, id and role attributes that tell what an element is for.
BOILER_NAMES = frozenset(
    "ad ads advert advertisement adverts advertising sponsor sponsored banner promo promotion nav navbar navigation menu "
    "sidebar side footer header masthead topbar cookie cookies consent gdpr notice notices alert popup modal overlay share "
    "sharing social related recommended breadcrumb breadcrumbs subscribe newsletter signup login search widget toolbar "
    "pagination pager copyright legal disclaimer complementary contentinfo outbrain taboola tags".split())
COMMENT_NAMES = frozenset("comment comments reply replies discussion disqus respond feedback".split())
MAIN_NAMES = frozenset("article content post entry story main body text page prose".split())
NEXT_BLOCK, SAME_PARENT = 0.4, 0.6
# A form with this many characters of text beside its fields, and most of the page's, surrounds an article.
FORM_PROSE = 100
_NAME = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")


class _Element:
    """An open element.  Whether its name speaks for boilerplate is settled when the whole page is known."""

    __slots__ = ("tag", "above", "hidden", "boiler_tag", "boiler_name", "comment", "main_tag", "main_name", "link", "prose", "marks")

    def __init__(self, tag: str, names: set[str], above: _Element | None):
        page = tag in ("body", "html")
        comment = bool(names & COMMENT_NAMES) and not page
        inside = above is not None and (above.main_tag or above.main_name)
        self.tag, self.above = tag, above
        self.hidden = tag in HIDDEN or (above is not None and above.hidden)
        self.comment = comment or (above is not None and above.comment)
        self.main_tag = tag in MAIN_TAGS or (above is not None and above.main_tag)
        self.main_name = (bool(names & MAIN_NAMES) and not comment) or (above is not None and above.main_name)
        self.link = tag == "a" or (above is not None and above.link)
        # The header of an article belongs to it.
        own = {"header"} if inside else set()
        self.boiler_tag = tag in BOILER_TAGS - own
        self.boiler_name = (bool(names & (BOILER_NAMES - own)) and not page) or tag == "form"
        # Characters of unlinked text, and marks of an article, in this element and below it.
        self.prose, self.marks = 0, int((tag in MAIN_TAGS or bool(names & MAIN_NAMES)) and not self.comment and not page)


def _settle(elements: list[_Element]) -> None:
    """Pass the signs of boilerplate down, except from names of elements that surround the page's article."""
    for e in reversed(elements[1:]):
        e.above.prose += e.prose
        e.above.marks += e.marks
    page = elements[0]
    for e in elements[1:]:
        most = 2 * e.prose >= page.prose
        around = most and (e.marks == page.marks > 0 or (e.tag == "form" and e.prose >= FORM_PROSE))
        e.boiler_tag = e.boiler_tag or e.above.boiler_tag
        e.boiler_name = (e.boiler_name and not around) or e.above.boiler_name


class _Blocks(HTMLParser):
    """Collects (text, parent element, features) for each block of text, in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._found: list[tuple[str, _Element, _Element, float]] = []
        self._open = [_Element("", set(), None)]
        self._elements = list(self._open)
        self._text: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag, attrs):
        self._end_head(tag)
        if tag not in INLINE:
            self._end_block()
            if tag != "br" and any(e.tag == "p" for e in self._open[-3:]):
                self._close("p")
            if self._open[-1].tag == "button":
                self._close("button")
        if tag in VOID:
            return
        names: set[str] = set()
        for key, value in attrs:
            if key in ("class", "id", "role") and value:
                names.update(_NAME.findall(value.lower()))
            elif key == "hidden" or (key == "aria-hidden" and value == "true") or (
                    key == "style" and value and "display:none" in value.replace(" ", "").lower()):
                names.add("hidden")
        element = _Element(tag, names, self._open[-1])
        element.hidden |= "hidden" in names
        self._open.append(element)
        self._elements.append(element)

    def handle_startendtag(self, tag, attrs):
        self._end_head(tag)
        if tag not in INLINE:
            self._end_block()

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self._end_block()
        self._close(tag)

    def _end_head(self, tag: str) -> None:
        if tag == "body" or (self._open[-1].tag == "head" and tag not in IN_HEAD):
            self._close("head")

    def _close(self, tag: str) -> None:
        for k in range(len(self._open) - 1, 0, -1):
            if self._open[k].tag == tag:
                del self._open[k:]
                return

    def handle_data(self, data):
        if self._open[-1].tag == "head" and not data.isspace():
            self._close("head")
        element = self._open[-1]
        if element.hidden:
            return
        if element.link:
            self._linked += len(data)
        self._text.append(data)

    def _end_block(self) -> None:
        if self._text:
            text = _SPACE.sub(" ", "".join(self._text)).strip()
            if text:
                holder = next((e for e in reversed(self._open) if e.tag not in INLINE), self._open[0])
                k = self._open.index(holder)
                holder.prose += max(len(text) - self._linked, 0)
                self._found.append((text, self._open[max(k - 1, 0)], holder, min(self._linked / len(text), 1.0)))
            self._text, self._linked = [], 0

    @staticmethod
    def _features(text: str, element: _Element, linked: float) -> list[float]:
        words = text.count(" ") + 1
        return [1.0, element.main_tag, element.boiler_tag, element.boiler_name, element.comment, element.main_name,
                linked, min(log(words), 5.0), text[-1] in ".!?…\"»”", element.tag[:1] == "h" and
                element.tag[1:].isdigit(), element.tag == "p", element.tag == "li"]

    def finish(self) -> list[tuple[str, _Element, list[float]]]:
        self.close()
        self._end_block()
        _settle(self._elements)
        return [(text, parent, self._features(text, holder, linked)) for text, parent, holder, linked in self._found]


def page_blocks(html: str | None) -> list[tuple[str, _Element, list[float]]]:
    parser = _Blocks()
    parser.feed(html or "")
    return parser.finish()


# ---- the classifier -------------------------------------------------------------------

def _practice_page(rng: random.Random) -> tuple[str, set[str]]:
    """A made-up page with known content, to train on; returns the html and the content's first words."""
    content: set[str] = set()
    count = iter(range(10_000))

    def words(low: int, high: int, stop: str = "") -> str:
        return " ".join([f"w{next(count)}", *(rng.choice(("lorem", "ipsum", "dolor", "amet")) for _ in range(rng.randint(low, high)))]) + stop

    def kept(text: str) -> str:
        content.add(text.split()[0])
        return text

    def links(n: int) -> str:
        return "<ul>" + "".join(f'<li><a href="/x">{words(0, 3)}</a></li>' for _ in range(n)) + "</ul>"

    def extra() -> str:
        name = rng.choice(sorted(BOILER_NAMES))
        inside = rng.choice((links(3), words(3, 30, "."), f"<p>{words(2, 25, '.')}</p>", f"<p>{words(1, 6)}</p>"))
        return f'<div class="{name}">{inside}</div>' if rng.random() < 0.7 else f"<aside>{inside}</aside>"

    def body() -> str:
        kind = rng.random()
        if kind < 0.65:
            return f"<p>{kept(words(2, 90, '.'))}</p>"
        if kind < 0.75:
            return f"<h2>{kept(words(1, 6))}</h2>"
        if kind < 0.85:
            return "<ul>" + "".join(f"<li>{kept(words(1, 12))}</li>" for _ in range(3)) + "</ul>"
        if kind < 0.93:
            return f"<div>{kept(words(5, 60, '.'))}</div>"
        return extra()

    opening, closing = rng.choice((("<article>", "</article>"), ("<main>", "</main>"), ('<div class="content">', "</div>"),
                                   ('<div id="post">', "</div>"), ("<div>", "</div>")))
    main = f"{opening}<h1>{kept(words(2, 10))}</h1>{''.join(body() for _ in range(rng.randint(1, 12)))}{closing}"
    top = rng.choice((f"<header><p>{words(1, 5)}</p></header>", "", extra())) + rng.choice((f"<nav>{links(5)}</nav>", links(6)))
    said = "".join(f"<p>{words(3, 50, '.')}</p>" for _ in range(rng.randint(0, 5)))
    comments = rng.choice((f'<section id="comments">{said}</section>', f'<div class="comment"><article>{said}</article></div>', ""))
    name = rng.choice(sorted(BOILER_NAMES))
    layout, around = rng.choice((("", ""), ("<form>", "</form>"), (f'<div class="with-{name}">', "</div>"))) if opening != "<div>" else ("", "")
    return f"<body>{layout}{top}{extra()}{main}{comments}{extra()}<footer>{words(2, 20, '.')}</footer>{around}</body>", content


@lru_cache(maxsize=1)
def block_weights(pages: int = 400, rounds: int = 400) -> np.ndarray:
    """Logistic regression on made-up pages; positive sums speak for content."""
    rng, x, y = random.Random(11), [], []
    for _ in range(pages):
        html, content = _practice_page(rng)
        for text, _, features in page_blocks(html):
            x.append(features)
            y.append(text.split()[0] in content)
    x, y = np.array(x, float), np.array(y, float)
    weights, squares = np.zeros(x.shape[1]), 1e-3
    for _ in range(rounds):
        gradient = x.T @ (1 / (1 + np.exp(-x @ weights)) - y) / len(x) + 1e-4 * weights
        squares = squares + gradient ** 2
        weights -= 0.5 * gradient / np.sqrt(squares)
    return weights


# ---- the cut --------------------------------------------------------------------------

def minimum_cut(gain: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """The labelling that maximises the gains of chosen nodes less the weights of edges between a
    chosen and an unchosen node.  A node that could go either way is left out."""
    n, capacity = len(gain), [dict() for _ in range(len(gain) + 2)]
    source, sink = n, n + 1
    for i, g in enumerate(gain):
        if g > 0:
            capacity[source][i], capacity[i][source] = g, 0.0
        else:
            capacity[i][sink], capacity[sink][i] = -g, 0.0
    for a, b, w in edges:
        capacity[a][b] = capacity[a].get(b, 0.0) + w
        capacity[b][a] = capacity[b].get(a, 0.0) + w
    while True:
        came = {source: source}
        queue = deque([source])
        while queue and sink not in came:
            at = queue.popleft()
            for to, room in capacity[at].items():
                if room > 1e-9 and to not in came:
                    came[to] = at
                    queue.append(to)
        if sink not in came:
            return [i in came for i in range(n)]
        path, at = [], sink
        while at != source:
            path.append((came[at], at))
            at = came[at]
        flow = min(capacity[a][b] for a, b in path)
        for a, b in path:
            capacity[a][b] -= flow
            capacity[b][a] += flow


def label_blocks(gain: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """``minimum_cut``, after settling the blocks whose own cost outweighs all their edges.

    Such a block keeps its label in every cheapest cut; its edges then count towards its neighbours'
    costs, which may settle them too.
    """
    near: list[list[tuple[int, float]]] = [[] for _ in gain]
    for a, b, w in edges:
        near[a].append((b, w))
        near[b].append((a, w))
    gain, pull = list(gain), [sum(w for _, w in e) for e in near]
    label: list[bool | None] = [None] * len(gain)
    queue = deque(range(len(gain)))
    while queue:
        i = queue.popleft()
        if label[i] is None and abs(gain[i]) > pull[i]:
            label[i] = gain[i] > 0
            for j, w in near[i]:
                if label[j] is None:
                    gain[j] += w if label[i] else -w
                    pull[j] -= w
                    queue.append(j)
    rest = [i for i, x in enumerate(label) if x is None]
    if rest:
        number = {i: k for k, i in enumerate(rest)}
        inner = [(number[a], number[b], w) for a, b, w in edges if a in number and b in number]
        for i, chosen in zip(rest, minimum_cut([gain[i] for i in rest], inner)):
            label[i] = chosen
    return [bool(x) for x in label]


def main_text(html: str | None, weights: np.ndarray | None = None) -> str:
    """The article of a page: content blocks in page order, joined by one space; empty if there are none."""
    blocks = page_blocks(html)
    if not blocks:
        return ""
    gain = np.clip(np.array([f for _, _, f in blocks], float) @ (block_weights() if weights is None else weights), -8, 8)
    edges, latest = [], {}
    for i, (_, parent, _) in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEXT_BLOCK))
        if parent in latest:
            edges.append((latest[parent], i, SAME_PARENT))
        latest[parent] = i
    return " ".join(text for (text, _, _), keep in zip(blocks, label_blocks(gain.tolist(), edges)) if keep)


def extracted_text(spark: SparkSession) -> Callable[[Column], Column]:
    """A column function: the main text of an html column."""
    shared = spark.sparkContext.broadcast(block_weights())

    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([main_text(html, shared.value) for part in text_slices(pages) for html in part], pa.string())

    return run


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page; a null page has an empty text."""
    text = extracted_text(pages.sparkSession)
    return pages.select(pages["page_id"], pages["url"], text(pages["html"]).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all web pages of a folder."""
    return extract_pages(read_corpus(spark, folder, "pages"))
