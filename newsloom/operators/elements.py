"""Flattening crawled HTML into element rows (the only Python stage of ingestion).

``page_elements`` runs the standard library's tokenizer inside ``mapInArrow``:
each Arrow batch of pages becomes a batch of element and text-node rows, so the
work is spread over the scan's partitions and nothing is collected. Every
later step (links, titles, bodies, times, channels) is a Spark expression,
aggregation or window over these rows.

Row layout, one per node in document order:

``pos``      1-based ordinal of the node in its page.
``end_pos``  ordinal of the node's last descendant, so node B lies inside
             element A exactly when ``A.pos < B.pos <= A.end_pos``.
``depth``    nesting depth (0 for top-level nodes).
``tag``      lower-case tag name; NULL for a text node.
``attrs``    attribute map (first occurrence of a name wins; entities decoded).
``text``     the text of a text node (entities decoded); NULL for elements.
``texts``    for elements whose tag is in ``text_tags`` and all elements with an
             ``id``: all descendant text nodes in order, so callers can join
             them with any separator.
``href``     for ``<a href>``: the href resolved against the page URL.
``tag_ord``  1-based ordinal of an element among the page's elements of the
             same tag (for ``<a>``: among anchors that have an href), so
             "the first ``<h1>``" or "the n-th link" needs no shuffle.

The tree builder follows the HTML rules that matter for broken pages: void
tags never open, a new ``<p>`` or block element closes an open ``<p>``, a new
``<li>`` closes an open ``<li>``, a stray end tag is ignored and anything still
open at the end of the page is closed there.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track "
                      "wbr".split())
# Start tags that close an open paragraph.
CLOSES_P = frozenset("address article aside blockquote details div dl fieldset figcaption "
                     "figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre "
                     "section table ul".split())
# Elements a paragraph may sit inside without being closed by a block start.
INLINE_TAGS = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp "
                        "small span strong sub sup time u var label".split())
DEFAULT_TEXT_TAGS = frozenset(("title", "h1", "h2", "h3", "p", "div", "a", "time", "span",
                               "li", "script"))

ELEMENT_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("end_pos", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("tag", T.StringType()),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
    T.StructField("text", T.StringType()),
    T.StructField("texts", T.ArrayType(T.StringType())),
    T.StructField("href", T.StringType()),
    T.StructField("tag_ord", T.IntegerType()),
])


class _Flattener(HTMLParser):
    """Builds the node rows of one page."""

    def __init__(self, base_url: str | None, text_tags: frozenset[str]):
        super().__init__(convert_charrefs=True)
        self.base_url = base_url or ""
        self.text_tags = text_tags
        # [pos, end_pos, depth, tag, attrs, text, texts, href, tag_ord]
        self.rows: list[list] = []
        self.tag_counts: dict[str, int] = {}
        self.stack: list[int] = []   # indexes into rows of open elements
        self.collecting: list[int] = []  # open elements gathering texts
        self.in_text = False  # the last event was text

    def parse_marked_section(self, i, report=1):
        """Read ``<![...`` as a comment; the tokenizer would give up on unknown ones."""
        return self.parse_bogus_comment(i)

    # -- tree maintenance ---------------------------------------------------
    def _close_top(self) -> None:
        idx = self.stack.pop()
        self.rows[idx][1] = len(self.rows)
        if self.collecting and self.collecting[-1] == idx:
            self.collecting.pop()

    def _close_through(self, tag: str, stop: frozenset[str] | None = None) -> bool:
        """Close open elements down to and including the innermost ``tag``."""
        for depth in range(len(self.stack) - 1, -1, -1):
            open_tag = self.rows[self.stack[depth]][3]
            if open_tag == tag:
                while len(self.stack) > depth:
                    self._close_top()
                return True
            if stop is not None and open_tag not in stop:
                return False
        return False

    def _open(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        amap: dict[str, str] = {}
        for k, v in attrs:
            if k not in amap:
                amap[k] = "" if v is None else v
        href = None
        if tag == "a" and "href" in amap:
            try:
                href = urljoin(self.base_url, amap["href"].strip())
            except ValueError:
                href = None
        pos = len(self.rows) + 1
        texts = [] if tag in self.text_tags or "id" in amap else None
        ordinal = None
        if tag != "a" or "href" in amap:
            ordinal = self.tag_counts.get(tag, 0) + 1
            self.tag_counts[tag] = ordinal
        self.rows.append([pos, pos, len(self.stack), tag, list(amap.items()), None, texts,
                          href, ordinal])
        if tag not in VOID_TAGS:
            idx = len(self.rows) - 1
            self.stack.append(idx)
            if texts is not None:
                self.collecting.append(idx)

    # -- parser callbacks ---------------------------------------------------
    def handle_comment(self, data):
        self.in_text = False

    def handle_starttag(self, tag, attrs):
        self.in_text = False
        if tag in CLOSES_P:
            self._close_through("p", INLINE_TAGS)
        if tag == "li":
            self._close_through("li", INLINE_TAGS | {"p", "div", "span"})
        self._open(tag, attrs)

    def handle_startendtag(self, tag, attrs):
        self.in_text = False
        if tag in CLOSES_P:
            self._close_through("p", INLINE_TAGS)
        self._open(tag, attrs)
        if tag not in VOID_TAGS:
            self._close_top()

    def handle_endtag(self, tag):
        self.in_text = False
        if tag not in VOID_TAGS:
            self._close_through(tag)

    def handle_data(self, data):
        if not data:
            return
        if self.in_text:
            # The tokenizer hands over text around a lone "<" in pieces.
            self.rows[-1][5] += data
            for idx in self.collecting:
                self.rows[idx][6][-1] += data
            return
        self.in_text = True
        pos = len(self.rows) + 1
        self.rows.append([pos, pos, len(self.stack), None, None, data, None, None, None])
        for idx in self.collecting:
            self.rows[idx][6].append(data)

    def finish(self) -> list[list]:
        self.close()
        while self.stack:
            self._close_top()
        return self.rows


def flatten_html(html: str | None, base_url: str | None = None,
                 text_tags: frozenset[str] = DEFAULT_TEXT_TAGS) -> list[list]:
    """Node rows ``[pos, end_pos, depth, tag, attrs, text, texts, href, tag_ord]``."""
    if not html:
        return []
    parser = _Flattener(base_url, text_tags)
    parser.feed(html)
    return parser.finish()


_NODE_FIELDS = [
    ("pos", pa.int32()), ("end_pos", pa.int32()), ("depth", pa.int32()),
    ("tag", pa.string()), ("attrs", pa.map_(pa.string(), pa.string())),
    ("text", pa.string()), ("texts", pa.list_(pa.string())), ("href", pa.string()),
    ("tag_ord", pa.int32()),
]


def _flatten_batches(batches: Iterator[pa.RecordBatch], text_tags: frozenset[str],
                     keep: tuple[str, ...], max_rows: int = 50_000
                     ) -> Iterator[pa.RecordBatch]:
    """Node rows of each input batch, emitted every ``max_rows`` rows.

    Rows are flushed as soon as ``max_rows`` have accumulated, so a task holds
    at most about that many node rows (plus one page's) in Python at a time,
    however many or however large the pages of its input batch are.
    """
    names = ["page_id"] + [n for n, _ in _NODE_FIELDS] + list(keep)
    for batch in batches:
        urls = batch.column("url").to_pylist()
        htmls = batch.column("html").to_pylist()
        src: list[int] = []
        cols: list[list] = [[] for _ in _NODE_FIELDS]

        def flush() -> pa.RecordBatch:
            take = pa.array(src, type=pa.int64())
            arrays = [batch.column("page_id").take(take)]
            arrays += [pa.array(c, type=t) for c, (_, t) in zip(cols, _NODE_FIELDS)]
            arrays += [batch.column(k).take(take) for k in keep]
            return pa.RecordBatch.from_arrays(arrays, names=names)

        for i, (url, html) in enumerate(zip(urls, htmls)):
            for r in flatten_html(html, url, text_tags):
                src.append(i)
                for j in range(9):
                    cols[j].append(r[j])
            if len(src) >= max_rows:
                yield flush()
                src, cols = [], [[] for _ in _NODE_FIELDS]
        if src:
            yield flush()


def page_elements(pages: DataFrame, text_tags: frozenset[str] = DEFAULT_TEXT_TAGS,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element and text node of each page (see the module docstring).

    ``pages`` needs ``page_id``, ``url`` and ``html``; only those columns and
    the page columns named in ``keep`` (copied onto every node row) enter the
    Python stage, so filter pages before calling this.
    """
    narrow = pages.select("page_id", "url", "html", *keep)
    schema = T.StructType(ELEMENT_SCHEMA.fields + [narrow.schema[k] for k in keep])
    return narrow.mapInArrow(lambda it: _flatten_batches(it, text_tags, keep), schema)
