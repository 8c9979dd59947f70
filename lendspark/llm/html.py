"""The main text of web pages, from parser events and the density of text.

The standard library's parser streams through a page and leaves lines: the text
of one block element each, with the number of tags it took.  The ratio of text
to tags is high in an article and low in menus and teasers.  Ratios are smoothed
with a Gaussian, so short paragraphs rise with their neighbours, and lines above
a threshold form clusters.  The clusters say which part of the page is the
article: the article element that holds most of them or, without one, the
element around them.  All of that part is returned, so that its short paragraphs
survive too.

Class names and forms only hint at what is not the article: an element with such
a mark that holds nearly all the text is a wrapper, and counts as content.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup td th time tt u var wbr".split())
# Elements that are not the article, and words in class, id or role that hint at such parts.
OUTSIDE = frozenset("aside button canvas datalist dialog footer head iframe menu nav noscript object option script select style svg template textarea title".split())
OUTSIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo related replies review reviews search "
    "share sharing sidebar social sponsored subscribe toolbar widget".split())
# Words that say nothing beside one of those: "site-footer" is a footer, "share-price" is no share button.
PLAIN_NAMES = frozenset(
    "area articles bar block body bottom box btn button buttons col column container customer form global icons inner item items left links list "
    "main outer page panel posts primary reader right row secondary section site slot stories thread top unit user wrap wrapper".split())
ARTICLE = frozenset(("article", "main"))
_NAME = re.compile(r"[a-z]+")
SIGMA = 1.5
# A marked element is a wrapper with so many times the text beside it; a named one needs so many characters, too.
WRAPS, LEAST_CHARS = 10, 250


def _hints_outside(names: str) -> bool:
    """Whether one of the names in a class, id or role is that of a part beside the article."""
    words = (_NAME.findall(name) for name in names.split())
    return any(not OUTSIDE_NAMES.isdisjoint(name) and all(x in OUTSIDE_NAMES or x in PLAIN_NAMES for x in name) for name in words)


class _Part(NamedTuple):
    """A block or marked element; ``mark`` is the innermost marked one, itself included, within its article element (0: none)."""

    parent: int
    article: int
    mark: int
    enclosed: bool  # whether the article element lies in a marked one
    tag: str


class _Piece(NamedTuple):
    text: str
    part: int
    linked: bool


class _Lines(HTMLParser):
    """Collects the lines of a page: pieces of text, number of tags, and the part they lie in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[list[_Piece], int, int]] = []
        self.parts = [_Part(0, 0, 0, False, "")]
        self.open: list[tuple[str, bool, int, bool]] = []  # tag, whether outside the article, part, whether in a link
        self.n_open: Counter[str] = Counter()
        self.text: list[_Piece] = []
        self.tags = self.articles = 0
        self.closed: set[int] = set()

    def _where(self) -> tuple[bool, int, bool]:
        return self.open[-1][1:] if self.open else (False, 0, False)

    def end_line(self) -> None:
        if any(not piece.text.isspace() for piece in self.text):
            self.lines.append((self.text, self.tags, self._where()[1]))
        self.text = []
        self.tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        outside, at, linked = self._where()
        if tag not in INLINE:
            self.end_line()
        elif tag in ("br", "td", "th"):
            self.text.append(_Piece(" ", at, linked))
        self.tags += 1
        if tag in VOID:
            return
        _, article, mark, enclosed, _ = self.parts[at]
        if tag in ARTICLE and not outside:
            # An article within an article belongs to it; one within main stands for itself.
            if article not in self.closed:
                self.articles += 1
                article, mark, enclosed = self.articles, 0, enclosed or mark > 0
            if tag == "article":
                self.closed.add(article)
        outside = outside or tag in OUTSIDE or tag == "header" and not article
        names = " ".join(value for name, value in attrs if value and name in ("class", "id", "role")).lower()
        marked = tag == "form" or bool(names) and tag not in ("html", "body", *ARTICLE) and _hints_outside(names)
        if not outside and (marked or tag not in INLINE):
            self.parts.append(_Part(at, article, len(self.parts) if marked else mark, enclosed, tag))
            at = len(self.parts) - 1
        self.open.append((tag, outside, at, linked or tag == "a"))
        self.n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        # A stray end tag closes nothing.
        while self.n_open[tag]:
            last = self.open.pop()[0]
            self.n_open[last] -= 1
            if last == tag:
                break

    def handle_data(self, data: str) -> None:
        outside, at, linked = self._where()
        if data and not outside:
            self.text.append(_Piece(data, at, linked))


def dense(lengths: np.ndarray, tags: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """Which lines have a smoothed text-to-tag ratio of at least the threshold, half the mean ratio."""
    ratios = lengths / np.maximum(tags, 1)
    reach = int(3 * sigma)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    smooth = np.convolve(ratios, weights, "same" if len(ratios) >= len(weights) else "full")
    smooth = smooth if len(smooth) == len(ratios) else smooth[reach : reach + len(ratios)]
    share = np.convolve(np.ones(len(ratios)), weights, "full")[reach : reach + len(ratios)]
    return smooth / share >= ratios.mean() / 2


def _content(lines: list[tuple[list[_Piece], int, int]], parts: list[_Part], marks: list[int]) -> set[int]:
    """Which of an article element's ``marks`` are content: wrappers of nearly all the text, not within another mark."""
    sizes = dict.fromkeys((0, *marks), 0)
    for pieces, _, _ in lines:
        for piece in pieces:
            sizes[parts[piece.part].mark] += len(piece.text.strip())
    found = {0}
    while True:
        # The outermost mark around each that is not content; 0 if there is none.
        outer, within = {0: 0}, dict.fromkeys(sizes, 0)
        for mark in marks:
            outer[mark] = outer[parts[parts[mark].parent].mark] or (0 if mark in found else mark)
        for mark, size in sizes.items():
            within[outer[mark]] += size
        beside = within.pop(0)
        # The first of the large ones: comments follow the article.
        most = max(within.values(), default=0)
        large = (x for x in marks if within[x] > WRAPS * beside and 4 * within[x] >= most and (parts[x].tag == "form" or within[x] >= LEAST_CHARS))
        wrapper = next(large, None)
        if wrapper is None:
            return {mark for mark in outer if not outer[mark]}
        found.add(wrapper)


def _around(lines: list[tuple[str, int, int, bool]], parts: list[_Part]) -> list[str]:
    """The lines of the element around all dense lines and the main headings, without menus at its ends."""
    chosen = np.flatnonzero(dense(np.array([len(x[0]) for x in lines]), np.array([x[1] for x in lines])))
    first, last = chosen[0], chosen[-1]

    # Parts are numbered from the outside in, so the last one that has all of them is the innermost.
    held = np.zeros(len(parts), int)
    inner = {lines[i][2] for i in chosen} | {x[2] for x in lines if parts[x[2]].tag == "h1"}
    for part in inner:
        held[parts[part].parent] += 1
    for part in range(len(parts) - 1, 0, -1):
        held[parts[part].parent] += held[part]
    around = int(np.flatnonzero(held == len(inner))[-1])
    inside = [part == around for part in range(len(parts))]
    for part in range(around + 1, len(parts)):
        inside[part] = inside[parts[part].parent]
    # Three lines in a row that are nothing but links make a menu.
    linked = np.array([x[3] for x in lines])
    runs = np.split(np.arange(len(lines)), np.flatnonzero(np.diff(linked)) + 1)
    menus = {i for run in runs if linked[run[0]] and len(run) >= 3 for i in run.tolist() if not first <= i <= last}
    return [x[0] for i, x in enumerate(lines) if i not in menus and inside[x[2]]]


def main_text(page: str | None) -> str:
    """The article of a page, blocks joined by an empty line; an empty string if there is none."""
    parser = _Lines()
    parser.feed(page or "")
    parser.close()
    parser.end_line()
    parts = parser.parts
    regions: dict[int, list[tuple[list[_Piece], int, int]]] = {}
    for line in parser.lines:
        regions.setdefault(parts[line[2]].article, []).append(line)
    lines: list[tuple[str, int, int, bool]] = []  # text, tags, part, whether all of it is links
    marks: dict[int, list[int]] = {}
    for i, part in enumerate(parts):
        if i and part.mark == i:
            marks.setdefault(part.article, []).append(i)
    for article, region in regions.items():
        content = _content(region, parts, marks.get(article, []))
        for pieces, tags, part in region:
            seen = [piece for piece in pieces if parts[piece.part].mark in content]
            text = " ".join("".join(piece.text for piece in seen).split())
            if text:
                lines.append((text, tags, part, all(piece.linked or piece.text.isspace() for piece in seen)))
    if not lines:
        return ""
    lengths, articles = np.array([len(x[0]) for x in lines]), np.array([parts[x[2]].article for x in lines])
    # The article element that holds most of the dense text; one in a marked element, such as a comment, counts half.
    weight = np.bincount(articles, lengths * (1 + dense(lengths, np.array([x[1] for x in lines]))))
    enclosed = np.zeros(len(weight), bool)
    enclosed[articles] = [parts[x[2]].enclosed for x in lines]
    weight[enclosed] /= 2
    best = int(weight[1:].argmax()) + 1 if len(weight) > 1 else 0
    if best and not (enclosed[best] and weight[0] > weight[best]):
        return "\n\n".join(x[0] for x in lines if parts[x[2]].article == best)
    return "\n\n".join(_around([x for x in lines if not parts[x[2]].article], parts))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            rows = batch.slice(start, 500)
            texts = [main_text(page.as_py()) for page in rows.column("html")]
            yield pa.record_batch([rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` of ``html`` and its length ``n_chars``, one row per page.

    A null or empty page has an empty text.  White space within a block becomes
    one space, blocks are joined by an empty line.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id bigint, url string, text string, n_chars bigint")


def page_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
