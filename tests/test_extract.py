"""Site rules on small handmade pages (all pages below are made up for the tests)."""

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newsloom.operators import extract
from newsloom.operators.elements import _flatten_batches, flatten_html

FETCH = dt.datetime(2024, 1, 15, 12, 0, 0)
PAGE_SCHEMA = ("page_id bigint, url string, html string, source string, kind string, "
               "http_status int, fetched_at timestamp_ntz, run_id bigint")


def pages(spark, rows):
    full = [(i + 1, url, html, source, kind, 200, FETCH, 1)
            for i, (url, html, source, kind) in enumerate(rows)]
    return spark.createDataFrame(full, PAGE_SCHEMA)


def test_unclosed_paragraph_is_closed_by_the_next_one():
    rows = flatten_html("<body><p>one<p>two</body>")
    paras = [r for r in rows if r[3] == "p"]
    assert [r[6] for r in paras] == [["one"], ["two"]]
    assert paras[0][1] < paras[1][0]


def test_script_text_does_not_open_tags():
    # A literal </p> inside a script, as broken pages have it (made up for the test).
    rows = flatten_html('<p>a<script>var x = "</p><p>";</script>b</p><p>c</p>')
    assert [r[6] for r in rows if r[3] == "p"] == [["a", 'var x = "</p><p>";', "b"], ["c"]]


def test_links_by_site_rule(spark):
    listing = ('<a href="/artikel/1">x</a><a href="/artikel/12">y</a>'
               '<a href="/artikel/12-x">z</a><a href="/over">o</a>')
    df = pages(spark, [("https://omroep.example/nieuws", listing, "omroep", "listing"),
                       ("https://omroep.example/cultuur", listing, "omroep_ent", "listing")])
    els = extract.site_elements(df, "listing")
    got = sorted((r.page_id, r.pos, r.url) for r in extract.discover_links(els).collect())
    assert got == [(1, 1, "https://omroep.example/artikel/1"),
                   (1, 2, "https://omroep.example/artikel/12"),
                   (2, 2, "https://omroep.example/artikel/12"),
                   (2, 3, "https://omroep.example/artikel/12-x")]


def test_tv_links_resolve_and_keep_two_sections(spark):
    listing = ('<a href="/nieuws/artikel/5/a#top">a</a><a href="/sport/x">b</a>'
               '<a href="https://www.tv.example/boulevard/7/c">c</a>')
    df = pages(spark, [("https://www.tv.example/", listing, "tvnieuws", "listing")])
    got = [r.url for r in extract.discover_links(extract.site_elements(df, "listing"))
           .orderBy("pos").collect()]
    assert got == ["https://www.tv.example/nieuws/artikel/5/a#top",
                   "https://www.tv.example/boulevard/7/c"]


def test_regional_first_link_per_article(spark):
    listing = ('<a href="/nav">n</a><article><a href="/nieuws/1/a"><img></a>'
               '<a href="/nieuws/1/a#reacties">r</a></article>'
               '<article><a href="/nieuws/2/b?x=1">b</a></article>')
    df = pages(spark, [("https://www.regio-omroep.example/nieuws", listing, "regio",
                        "listing")])
    got = sorted((r.pos, r.url) for r in
                 extract.discover_links(extract.site_elements(df, "listing")).collect())
    assert got == [(2, "https://www.regio-omroep.example/nieuws/1/a"),
                   (4, "https://www.regio-omroep.example/nieuws/2/b")]


def test_next_time_after_each_link(spark):
    listing = ('<a href="/artikel/1">a</a><a href="/artikel/2">b</a>'
               '<time datetime="T1">t</time><a href="/artikel/3">c</a>')
    df = pages(spark, [("https://omroep.example/nieuws", listing, "omroep", "listing")])
    got = sorted((r.pos, r.time_raw) for r in extract.omroep_listing_links(df).collect())
    assert got == [(1, "T1"), (2, "T1"), (3, None)]


def test_rank_newest_first_puts_missing_times_first(spark):
    links = spark.createDataFrame([(1, 1, "a", "2024-01-02"), (1, 2, "b", None),
                                   (1, 3, "c", "2024-01-03"), (1, 4, "d", "2024-01-02")],
                                  "page_id bigint, pos int, url string, time_raw string")
    got = [r.url for r in extract.rank_newest_first(links).orderBy("rank").collect()]
    assert got == ["b", "c", "a", "d"]


def test_titles_by_site(spark):
    df = pages(spark, [
        ("https://www.tv.example/a", "<h1>  Kop &amp; staart \n</h1><h1>2</h1>", "tvnieuws",
         "article"),
        ("https://omroep.example/artikel/1", "<title> T </title>", "omroep", "article"),
        ("https://omroep.example/artikel/2", "<title> T </title>", "omroep_ent", "article"),
        ("https://www.regio-omroep.example/n/1", "<title>X - Regio Omroep</title>", "regio",
         "article"),
        ("https://www.regio-omroep.example/n/2", "<p>no title</p>", "regio", "article"),
        ("https://www.tv.example/b", "<h1>   </h1>", "tvnieuws", "article"),
    ])
    got = dict((r.page_id, r.title) for r in
               extract.extract_titles(extract.site_elements(df, "article"), df).collect())
    assert got == {1: "Kop & staart", 2: "T", 3: " T ", 4: "X", 5: "Geen titel"}


def test_boilerplate_rules(spark):
    blocks = spark.createDataFrame([
        (1, "tvnieuws", 1, "123456789"), (1, "tvnieuws", 2, "1234567890"),
        (1, "tvnieuws", 3, "Lees ook" + "x" * 41), (1, "tvnieuws", 4, "Lees ook" + "x" * 42),
        (1, "tvnieuws", 5, "Download de app nu meteen"), (2, "omroep", 1, "Deel dit artikel nu"),
        (2, "omroep", 2, "Download de app nu meteen")],
        "page_id bigint, source string, pos int, text string")
    got = sorted((r.page_id, r.pos) for r in extract.drop_boilerplate(blocks).collect())
    assert got == [(1, 2), (1, 4), (2, 2)]


def test_relative_times(spark):
    df = pages(spark, [
        ("u1", "<span>5 minuten geleden</span>", "tvnieuws", "article"),
        ("u2", "<span> 13 UUR geleden </span>", "tvnieuws", "article"),
        ("u3", "<span>2 dagen geleden</span>", "tvnieuws", "article"),
        ("u4", "<span>Gisteren</span><span>1 minuut geleden</span>", "tvnieuws", "article"),
    ])
    els = extract.site_elements(df, "article", ("tvnieuws",))
    got = dict((r.page_id, (r.pub_time, r.defaulted))
               for r in extract.relative_times(els, df).collect())
    assert got == {1: (dt.datetime(2024, 1, 15, 11, 55), False),
                   2: (dt.datetime(2024, 1, 14, 23, 0), False),
                   3: (dt.datetime(2024, 1, 13, 12, 0), False),
                   4: (FETCH, True)}


@pytest.mark.parametrize("raw,expected", [
    ("2024-01-15T09:00:00+0100", dt.datetime(2024, 1, 15, 9, 0)),
    ("2024-01-15T09:00:00+01:00", dt.datetime(2024, 1, 15, 9, 0)),
    ("2024-01-15T08:00:00Z", dt.datetime(2024, 1, 15, 9, 0)),
    ("2024-07-15T08:00:00Z", dt.datetime(2024, 7, 15, 10, 0)),
    ("2024-01-15T09:00:00.123+01:00", None),
    ("2024-01-15T09:00:00", None),
    ("gisteren", None),
    (None, None),
])
def test_iso_times(spark, raw, expected):
    df = spark.createDataFrame([(1, raw)], "page_id bigint, published_raw string")
    row = extract.iso_times(df).first()
    assert row.pub_time == expected
    assert row.ok == (expected is not None)


def test_iso_times_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(1, "2024-01-15T08:00:00Z")], "page_id bigint, published_raw string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert extract.iso_times(df).first().pub_time == dt.datetime(2024, 1, 15, 9, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_keep_fresh_uses_modified_time(spark):
    times = spark.createDataFrame([
        (1, dt.date(2024, 1, 15), dt.datetime(2024, 1, 14, 10), dt.datetime(2024, 1, 15, 9)),
        (2, dt.date(2024, 1, 15), dt.datetime(2024, 1, 14, 10), None),
        (3, dt.date(2024, 1, 15), None, None)],
        "page_id bigint, day date, pub_time timestamp_ntz, mod_time timestamp_ntz")
    got = [(r.page_id, r.kept_time) for r in extract.keep_fresh(times).collect()]
    assert got == [(1, dt.datetime(2024, 1, 15, 9))]


def test_meta_times_last_tag_wins(spark):
    html = ('<meta property="article:published_time" content="A">'
            '<meta property="article:published_time" content="B">')
    df = pages(spark, [("u", html, "regio", "article")])
    row = extract.meta_times(extract.site_elements(df, "article")).first()
    assert (row.published_raw, row.modified_raw) == ("B", None)


def test_regional_scrub(spark):
    df = spark.createDataFrame([("a\nZIE OOK:\nlink\nb",), ("x\n\n\ny\nLees ook deze verhalen\nz",)],
                               "t string")
    got = [r[0] for r in df.select(extract.scrub_regio_text(F.col("t"))).collect()]
    assert got == ["a\nb", "x\n\ny"]


def test_regional_bodies_placeholder_and_join(spark):
    df = pages(spark, [
        ("u1", '<div class="content_content__a">x<br>y</div><div class="content_content">z</div>',
         "regio", "article"),
        ("u2", "<p>nothing</p>", "regio", "article")])
    got = dict((r.page_id, r.text) for r in
               extract.regio_bodies(extract.site_elements(df, "article"), df).collect())
    assert got == {1: "x\ny\n\nz", 2: "Geen tekst"}


def test_broadcaster_bodies_fall_back_to_plain_paragraphs(spark):
    matched_boiler = '<p class="sc-ab12-0 Xyz" id="1">Deel dit artikel</p>'
    plain = "<p>Een gewone alinea met tekst</p>"
    df = pages(spark, [("u1", matched_boiler + plain, "omroep", "article"),
                       ("u2", matched_boiler + plain, "omroep_ent", "article")])
    els = extract.site_elements(df, "article")
    news = extract.omroep_bodies(els, "omroep").first()
    ent = extract.omroep_bodies(els, "omroep_ent").first()
    assert news.body == "Een gewone alinea met tekst"
    assert ent.body == "Deel dit artikel\n\n"


def test_tv_bodies_empty_container_gives_nothing(spark):
    html = "<main></main><article><p>Een alinea van genoeg lengte</p></article>"
    df = pages(spark, [("u1", html, "tvnieuws", "article")])
    assert extract.tv_bodies(extract.site_elements(df, "article")).count() == 0


def test_channel_from_metadata(spark):
    # Broken JSON-LD followed by a channel name elsewhere (made up for the test).
    broken = ('<script type="application/ld+json">{"supplyChannelName": </script>'
              '<div data-x=\'{"supplyChannelName" : "Omroep Voetbal"}\'></div>')
    good = '<script type="application/ld+json">{"supplyChannelName": "Omroep Sport"}</script>'
    df = pages(spark, [("https://omroep.example/artikel/1", broken, "omroep", "article"),
                       ("https://omroep.example/artikel/2", good, "omroep", "article"),
                       ("https://omroep.example/sport/3", "<p>x</p>", "omroep", "article")])
    got = dict((r.page_id, r.channel) for r in extract.classify_by_metadata(
        extract.site_elements(df, "article", ("omroep",)), df).collect())
    assert got == {1: "Voetbal", 2: "Sport", 3: "Sport"}


def test_rejected_fetches_have_reasons(spark):
    df = spark.createDataFrame([(1, "u", None, "s", "article", 404, FETCH, 1),
                                (2, "u", None, "s", "article", 200, FETCH, 1),
                                (3, "u", "<p>x</p>", "s", "article", 200, FETCH, 1)], PAGE_SCHEMA)
    got = sorted((r.page_id, r.accepted, r.reason)
                 for r in extract.read_crawl_pages(df).collect())
    assert got == [(1, False, "status_404"), (2, False, "no_html"), (3, True, None)]


def test_flattening_in_small_flushes_gives_the_same_rows():
    # Made-up pages for the test.
    pages = pa.RecordBatch.from_pydict({
        "page_id": pa.array([1, 2, 3], pa.int64()),
        "url": ["https://a.example/x", "https://a.example/y", None],
        "html": ["<p>een <b>twee</b></p><a href='/z'>drie</a>", None,
                 "<div><p>vier<p>vijf</div>"]})
    tags = frozenset(("p", "a", "div", "b"))
    whole = pa.Table.from_batches(list(_flatten_batches(iter([pages]), tags, ())))
    small = pa.Table.from_batches(list(_flatten_batches(iter([pages]), tags, (), max_rows=2)))
    assert small.num_rows == whole.num_rows > 0
    assert small.to_pylist() == whole.to_pylist()
