"""The main text of raw web pages by comparing each page with its nearest one.

Pages of one host that lie close to each other in URL order share a template.
All pages are range-partitioned and sorted by host and path, so a page's
nearest one stands beside it, and a host with a third of all pages is spread
over many tasks. A page is cut into text lines, one for each block. The lines
of the two pages are aligned by their longest common subsequence, and shared
lines are deleted as template. Fetches of one URL and pages with the same lines
tell nothing about each other's template. They are compared with the nearest
page beyond them.

Two things that only the markup can tell are settled with it. A line inside an
article element is kept even if the other page has it too, because articles
quote and copy each other. A line in a menu, form, advert, comment section or
the like is dropped even if no other page has it, because many of those change
from page to page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.tables import slices, table, text_of

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label "
                   "mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
ARTICLE = frozenset(("article", "main"))
NEVER_TEXT = frozenset("head title script style noscript template button select textarea "
                       "iframe object svg canvas audio video".split())
BESIDE_ARTICLE = frozenset("nav aside form dialog footer header".split())
# Names of parts that are not the article. They must fill a class name: "has-sidebar" is not a sidebar.
NAME = (r"(?:ads?|advert\w*|banners?|breadcrumbs?|comments?|consent|cookies?|disqus|footer|login|"
        r"menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|share|sharing|sidebar|"
        r"signup|social|sponsor\w*|subscribe|toolbar|widget)")
PLACE = r"(?:site|main|top|bottom|article|post|story)"
FORM = r"(?:area|articles|bar|block|box|buttons?|container|form|icons|items|links|list|posts|section|slot|unit)"
NOT_ARTICLE = re.compile(rf"(?<!\S)(?:{PLACE}[_-])?{NAME}(?:[_-]+(?:{NAME}|{FORM}))*(?!\S)", re.IGNORECASE)
COMMENTS = re.compile("comment|disqus", re.IGNORECASE)
# Elements that end an open one of the same kind.
CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())


class Line(NamedTuple):
    text: str
    in_article: bool
    dropped: bool


class Element(NamedTuple):
    """An open element, with what holds for the text in it."""

    tag: str = ""
    in_article: bool = False
    dropped: bool = False  # in an element that never holds text
    named: tuple[int, ...] = ()  # elements around it, or itself, that their kind or names would drop
    article: int = -1  # the innermost article element


class LineParser(HTMLParser):
    """Cuts a page into lines of text, however broken its markup is.

    Kinds and names of elements are only hints, so they never drop the article or
    what holds it: whole pages stand in one form, or behind a menu never closed. Which article element that is, teasers and comments being others, is known
    at the end of the page: the one with most text.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._found: list[tuple[str, Element]] = []
        self._text: list[str] = []
        self._open = [Element()]
        self._names: list[str] = []
        self._articles: list[Element] = []
        self._kept: set[int] = set()  # elements that stay in spite of their kind and names
        self._by_kind: set[int] = set()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def _end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self._found.append((text, self._open[-1]))
        self._text = []

    def lines(self) -> list[Line]:
        self._end_line()

        def judged() -> list[Line]:
            return [Line(text, e.in_article, e.dropped or not self._kept.issuperset(e.named))
                    for text, e in self._found]

        if all(line.dropped for line in judged()) and not self._articles:
            self._kept |= self._by_kind
        if not any(a.named for a in self._articles):
            return judged()
        sizes = [0] * len(self._articles)
        for text, around in self._found:
            if around.article >= 0 and not around.dropped:
                sizes[around.article] += len(text)
        stories = [a for a in self._articles if not any(COMMENTS.search(self._names[i]) for i in a.named)]
        if not stories and not any(x.in_article and not x.dropped for x in judged()):
            stories = self._articles
        if stories:
            self._kept.update(max(stories, key=lambda a: sizes[a.article]).named)
        return judged()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag in ("br", "wbr"):
                self._text.append(" " if tag == "br" else "")
            elif tag not in INLINE:
                self._end_line()
            return
        if tag not in INLINE:
            self._end_line()
            if tag in CLOSES_ITSELF:
                self._close(tag, within=ARTICLE | {"ul", "ol", "dl", "table", "div", "section"})
        _, in_article, dropped, named, article = self._open[-1]
        marks = {k: v or "" for k, v in attrs}
        names = " ".join(marks.get(k, "") for k in ("class", "id", "role"))
        main = tag == "main" or marks.get("itemprop") == "articleBody" or marks.get("role") == "main"
        in_article = in_article or main or tag in ARTICLE
        dropped = dropped or tag in NEVER_TEXT or "hidden" in marks
        by_kind = tag in BESIDE_ARTICLE and not (tag == "header" and in_article)
        if by_kind or (attrs and tag not in ("html", "body") and NOT_ARTICLE.search(names)):
            if by_kind:
                self._by_kind.add(len(self._names))
            named = (*named, len(self._names))
            self._names.append(names)
        if main:
            self._kept.update(named)
        if tag == "article":
            article = len(self._articles)
        self._open.append(Element(tag, in_article, dropped, named, article))
        if tag == "article":
            self._articles.append(self._open[-1])

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def _close(self, tag: str, within: frozenset[str] = frozenset()) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            name = self._open[depth].tag
            if name == tag:
                del self._open[depth:]
                return
            if name in within:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        self._text.append(data)


def page_lines(html: str) -> list[Line]:
    parser = LineParser()
    parser.feed(html)
    parser.close()
    return parser.lines()


def common_lengths(page: list[str], other: list[str]) -> np.ndarray:
    """Lengths of the longest common subsequences of ``other`` with each beginning of ``page``.

    A row of the dynamic programme is one integer with a bit for each line.
    """
    places: dict[str, int] = {}
    for i, line in enumerate(page):
        places[line] = places.get(line, 0) | 1 << i
    full = (1 << len(page)) - 1
    row = full
    for line in other:
        hits = row & places.get(line, 0)
        row = ((row + hits) | (row - hits)) & full
    bits = np.frombuffer(row.to_bytes(len(page) // 8 + 1, "little"), np.uint8)
    return np.append(0, np.cumsum(1 - np.unpackbits(bits, count=len(page), bitorder="little").astype(int)))


def shared_lines(page: list[str], other: list[str]) -> set[int]:
    """Indexes in ``page`` of a longest common subsequence of the two pages' lines.

    The other page is halved, and the page where both halves match best, so
    memory grows with the pages and not with their product.
    """
    both = set(page) & set(other)
    found = set()
    parts = [([i for i, line in enumerate(page) if line in both], [line for line in other if line in both])]
    while parts:
        mine, theirs = parts.pop()
        if len(theirs) == 1:
            found.update([i for i in mine if page[i] == theirs[0]][:1])
        elif mine and theirs:
            lines, half = [page[i] for i in mine], len(theirs) // 2
            together = common_lengths(lines, theirs[:half]) + \
                common_lengths(lines[::-1], theirs[half:][::-1])[::-1]
            cut = int(together.argmax())
            parts += [(mine[:cut], theirs[:half]), (mine[cut:], theirs[half:])]
    return found


def common_start(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


class Page(NamedTuple):
    page_id: object
    url: str | None
    host: str
    path: str
    lines: list[Line]


def main_text(page: Page, beside: list[Page]) -> str:
    """The lines of ``page`` that are its own, joined by line breaks."""
    if any(x.in_article and not x.dropped for x in page.lines):
        return "\n".join(x.text for x in page.lines if x.in_article and not x.dropped)
    near = [p for p in beside if p.host == page.host and page.host]
    template: set[int] = set()
    if near:
        nearest = max(near, key=lambda p: common_start(p.path, page.path))
        template = shared_lines([x.text for x in page.lines], [x.text for x in nearest.lines])
    return "\n".join(x.text for i, x in enumerate(page.lines) if not x.dropped and i not in template)


def parsed(page_id: object, url: str | None, html: str) -> Page:
    try:
        parts = urlsplit(url or "")
        return Page(page_id, url, parts.netloc.lower(), parts.path, page_lines(html))
    except ValueError:  # not a URL
        return Page(page_id, url, "", "", page_lines(html))


class Story:
    """Neighbouring pages of one host that share their URL or all their lines with another one."""

    def __init__(self, page: Page):
        self.host = page.host
        self.urls: set[str | None] = set()
        self.pages: list[tuple[object, str | None, Page]] = []
        self.versions: dict[tuple[Line, ...], Page] = {}  # a page for all with the same lines
        self.add(page)

    def includes(self, page: Page) -> bool:
        return bool(page.host) and page.host == self.host and (
            page.url in self.urls or tuple(page.lines) in self.versions)

    def add(self, page: Page) -> None:
        lines = tuple(page.lines)
        version = self.versions.setdefault(lines, page)
        self.urls.add(page.url)
        self.last = version
        self.pages.append((page.page_id, page.url, version))

    def texts(self, beside: list[Page]) -> list[tuple[object, str | None, str]]:
        """``page_id, url, text`` of every page."""
        found = {id(page): main_text(page, beside) for page in self.versions.values()}
        return [(page_id, url, found[id(version)]) for page_id, url, version in self.pages]


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
            html_col: str = "html") -> DataFrame:
    """``page_id, url, text`` of every page; null, empty and textless pages give the empty text.

    Pages without a host, and the only page of a host, have nothing to be
    compared with and are judged by their markup alone. Repeated rows are
    pages of their own, with the same text.
    """
    rows = pages.select(pages[id_col].alias("page_id"), pages[url_col].alias("url"),
                        text_of(pages, html_col).alias("html"))
    where = F.regexp_replace(F.coalesce("url", F.lit("")), r"^[^:/?#]+://|[?#].*$", "")
    ordered = (rows.withColumn("at", where).repartitionByRange("at", "page_id")
               .sortWithinPartitions("at", "page_id").drop("at"))
    id_type = rows.schema["page_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answers(done: list[tuple[object, str | None, str]]) -> pa.RecordBatch:
            ids, urls, texts = zip(*done, strict=True) if done else ((), (), ())
            return pa.RecordBatch.from_pydict({"page_id": pa.array(ids, id_arrow), "url": pa.array(urls, pa.string()),
                                               "text": pa.array(texts, pa.string())})

        before: list[Page] = []
        story: Story | None = None
        id_arrow = None
        for batch in slices(batches, "html"):
            id_arrow = batch.schema.field("page_id").type
            done = []
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                page = parsed(*row)
                if story is not None and story.includes(page):
                    story.add(page)
                    continue
                if story is not None:
                    done += story.texts([*before, page])
                    before = [story.last]
                story = Story(page)
            yield answers(done)
        if story is not None:
            yield answers(story.texts(before))

    return ordered.mapInArrow(run, f"page_id {id_type}, url string, text string")


def main_text_job(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every crawled page, ready to become a document."""
    return extract(table(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
