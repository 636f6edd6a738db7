"""Main text of web pages, by the ratio of text to tags.

A streaming parser turns a page into lines, one for each block of text. Article
text has many characters for each tag; menus and link lists have few. The ratios
are smoothed over neighbouring lines with a Gaussian, so that a short paragraph
between long ones counts as text, and the lines above a threshold taken from the
page itself show which element holds the article; all text in it is kept. Elements that say what they are (``nav``,
``footer``, ``class="comments"``) count as no text at all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from clickguard.session import ship_package

#: Elements that never hold article text.
SKIPPED = frozenset("head script style noscript template nav footer aside form button select option textarea "
                    "iframe object svg canvas audio video menu dialog".split())
#: Words in class, id or role that mark an element as something beside the article.
SKIPPED_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies "
    "consent gdpr notice notices alert popup modal overlay dialog sidebar aside widget widgets menu nav navbar "
    "navigation breadcrumb breadcrumbs pagination pager toolbar comment comments disqus replies reply respond "
    "related recommended recommendations teaser teasers share sharing social newsletter subscribe subscription "
    "signup login search footer masthead copyright complementary contentinfo".split())
#: Words that mark a wrapper of the whole page or article, whatever else its class says.
WRAPPER_WORDS = frozenset("content article main wrap wrapper container page post entry body layout site".split())
#: Elements that can hold a whole article.
CONTAINERS = frozenset("article main section div center".split())
#: Elements after which a new block of text begins.
BLOCKS = frozenset("address article aside blockquote body center dd details div dl dt fieldset figcaption figure "
                   "footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody "
                   "tfoot thead tr ul caption".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose end tag is often left out: a new one ends the last.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

#: Width of the smoothing, in lines.
SIGMA = 1.0


class _Line:
    __slots__ = ("text", "tags", "linked", "path")

    def __init__(self, path: tuple[int, ...]):
        self.text, self.tags, self.linked, self.path = [], 0, 0, path


class PageParser(HTMLParser):
    """Collects the lines of a page that no skipped element holds."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.articles: set[int] = set()
        self.containers: set[int] = set()
        self._open: list[tuple[str, int, bool]] = []  # tag, number, skipped
        self._count = 0
        self._new_line = True

    def _skips(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        inside = any(n in self.articles for _, n, _ in self._open)
        if tag in SKIPPED or tag == "header" and not inside:
            return True
        if tag in ("html", "body", "main") or not attrs:
            return False
        given = dict(attrs)
        if "hidden" in given or given.get("aria-hidden") == "true":
            return True
        if re.search(r"display\s*:\s*none", given.get("style") or ""):
            return True
        words = set(re.findall(r"[a-z]+", " ".join(
            re.sub(r"([a-z])([A-Z])", r"\1 \2", given.get(k) or "") for k in ("class", "id", "role")).lower()))
        if words & SKIPPED_WORDS:
            return not words & WRAPPER_WORDS or bool(words & {"comment", "comments", "sidebar", "related"}
                                                     and not words & {"wrap", "wrapper", "layout"})
        return "header" in words and not inside and not words & WRAPPER_WORDS

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._new_line = True
        elif self.lines and not self._new_line:
            self.lines[-1].tags += 1
        if tag in ("br", "td", "th") and self.lines:
            self.lines[-1].text.append(" ")
        if tag in VOID:
            return
        if tag in SELF_CLOSING and any(t == tag for t, _, _ in self._open[-3:]):
            self._close(tag)
        self._count += 1
        skipped = bool(self._open and self._open[-1][2]) or self._skips(tag, attrs)
        if tag in ("article", "main") and not skipped:
            self.articles.add(self._count)
        if tag in CONTAINERS:
            self.containers.add(self._count)
        self._open.append((tag, self._count, skipped))

    def _close(self, tag: str) -> None:
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] == tag:
                del self._open[i:]
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._new_line = True
        elif self.lines and not self._new_line:
            self.lines[-1].tags += 1
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if self._open and self._open[-1][2]:
            return
        if self._new_line:
            if data.isspace():
                return
            self.lines.append(_Line(tuple(n for _, n, _ in self._open)))
            self._new_line = False
        line = self.lines[-1]
        line.text.append(data)
        if any(t == "a" for t, _, _ in self._open):
            line.linked += len(data)


def smooth(values: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """Gaussian mean of each value and its neighbours; at the ends, of those that exist."""
    reach = np.arange(-int(3 * sigma), int(3 * sigma) + 1)
    kernel = np.exp(-0.5 * (reach / sigma) ** 2)
    middle = slice(len(reach) // 2, len(reach) // 2 + len(values))
    return np.convolve(values, kernel)[middle] / np.convolve(np.ones(len(values)), kernel)[middle]


def main_text(html: str | None) -> str:
    """The article's text: blocks in page order, one per line; empty if the page has none."""
    if not html:
        return ""
    parser = PageParser()
    parser.feed(html)
    parser.close()
    lines = [(line, text) for line in parser.lines if (text := " ".join("".join(line.text).split()))]
    if not lines:
        return ""
    ratio = np.array([max(0, len(text) - line.linked) / (line.tags + 1) for line, text in lines])
    level = smooth(ratio)
    # two clusters: lines whose smoothed ratio reaches the page's spread of ratios are article text
    near = level >= min(level.std(), level.max() / 2)
    dense = near & (ratio > 0)
    if not dense.any():
        dense[:] = True
    weight: dict[int, int] = {}
    for (line, text), d in zip(lines, dense):
        for n in line.path if d else ():
            weight[n] = weight.get(n, 0) + len(text)
    articles = [n for n in weight if n in parser.articles]
    if articles:
        best = max(weight[n] for n in articles)
        root = max(n for n in articles if weight[n] == best)
        # the articles beside it hold text of the page too; those around it hold no more than it does
        around = next(line.path for line, _ in lines if root in line.path)
        roots = {root, *articles}.difference(around[:around.index(root)])
        return "\n".join(text for line, text in lines if roots.intersection(line.path))
    # without an article element: the smallest container of all dense lines
    shared = set.intersection(*[set(line.path) for (line, _), d in zip(lines, dense) if d]) & parser.containers
    if shared:
        return "\n".join(text for line, text in lines if max(shared) in line.path)
    # the article lies right in the page, among its menus: those are lines of links away from dense text
    return "\n".join(text for (line, text), n in zip(lines, near) if n or line.linked * 2 <= len(text))


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Replace the page source by the main text of each page.

    Null and empty pages, and pages without text, get an empty text. Markup is
    read as browsers do: unclosed and stray tags are no error. A column already
    named ``text`` is replaced; repeated rows are read each on its own.
    """
    ship_package(pages.sparkSession)
    order = [c for c in pages.columns if c == html or c != text]
    kept = [c for c in order if c != html]
    schema = T.StructType([*(pages.schema[c] for c in kept), T.StructField(text, T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [main_text(x.as_py()) for x in part.column(len(kept))]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], schema.names)

    return pages.select(*kept, html).mapInArrow(extract, schema)
