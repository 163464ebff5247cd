"""Articles of the regional listings, and the Dutch times beside links, against plain Python."""

import re
import tempfile
from datetime import datetime, timedelta

import pytest

from newsloom.functions.times import DUTCH_MONTHS
from newsloom.operators import extract
from newsloom.plans import regional
from newsloom.sources import tables


def inputs(spark, root):
    return (tables.read_table(spark, root, "link_queue"), tables.pages(spark, root),
            tables.articles(spark, root), tables.runs(spark, root))


def expected_articles(spark, root):
    links, pages, stored, runs = (t.collect() for t in inputs(spark, root))
    titles = {r.page_id: r.title for r in extract.extract_titles_job(spark, root).collect()}
    texts = {r.page_id: r.text for r in extract.regio_article_bodies_job(spark, root).collect()}
    times = {r.page_id: r.kept_time for r in extract.keep_fresh_job(spark, root).collect()}
    good = {p.page_id for p in pages if p.source == "regio" and p.kind == "article"
            and p.http_status == 200 and p.html is not None}
    known, run_ids = {a.url for a in stored}, {r.id for r in runs}
    out = {}
    for link in sorted((x for x in links if x.source == "regio" and x.page_id in good),
                       key=lambda x: (x.queued_at, x.link_id)):
        fits = (link.run_id in run_ids and len(link.category or "") <= 15 and len(link.url) <= 512
                and len(texts[link.page_id]) <= 50_000)
        if link.url not in known and link.page_id in times and fits:
            out.setdefault(link.url, (link.link_id, link.run_id, link.category, titles[link.page_id],
                                      texts[link.page_id], times[link.page_id]))
    return out


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_regional_articles(spark, data_dir, folder):
    root, store = f"{data_dir}/{folder}", tempfile.mkdtemp(prefix="regional-")
    done = regional.collect_regional_news(spark, *inputs(spark, root), store)
    rows = done.articles.collect()
    got = {r.url: (r.link_id, r.run_id, r.supply_channel, r.title, r.text, r.pub_date) for r in rows}
    assert got == expected_articles(spark, root) and len(got) == len(rows)
    top = max(r.id for r in tables.articles(spark, root).select("id").collect())
    assert sorted(r.new_id for r in rows) == list(range(top + 1, top + 1 + len(rows)))
    rejects = done.rejects.collect()
    assert all(r.reasons for r in rejects)
    assert not {r.link_id for r in rejects} & {r.link_id for r in rows}
    links = tables.read_table(spark, root, "link_queue").filter("source = 'regio'")
    assert {r.id for r in done.closures.collect()} == {r.run_id for r in links.collect()}
    again = regional.collect_regional_news(spark, *inputs(spark, root), store)
    assert sorted(again.articles.collect()) == sorted(rows)
    assert again.rejects.count() == len(rejects)


def test_a_link_that_cannot_be_stored_never_blocks_a_later_one(spark):
    day = datetime(2024, 3, 5, 12)
    html = ('<title>Kop - Regio Omroep</title><meta property="article:published_time" '
            'content="2024-03-05T10:00:00+01:00"><div class="content_content__x">Tekst</div>')
    url = "https://www.regio-omroep.example/sport/1"
    pages = spark.createDataFrame([(i, url, html, "regio", "article", 200, day, 1) for i in (1, 2)],
                                  tables.SCHEMAS["crawl_pages"])
    links = spark.createDataFrame(
        [(1, 99, "regio", "l", "Nieuws", url, None, day, 1), (2, 1, "regio", "l", "Sport", url, None, day, 2),
         (3, 1, "regio", "l", "Nieuws", url, None, day, 2), (4, 1, "regio", "l", "Nieuws", url, None, day, None)],
        tables.SCHEMAS["link_queue"])
    stored = spark.createDataFrame([], tables.SCHEMAS["news_articles"])
    runs = spark.createDataFrame([(1, day, None, "S", "C", "haal", None)], tables.SCHEMAS["crawl_runs"])
    done = regional.collect_regional_news(spark, links, pages, stored, runs, tempfile.mkdtemp())
    assert [(r.link_id, r.supply_channel, r.title, r.new_id) for r in done.articles.collect()] == \
        [(2, "Sport", "Kop", 1)]
    assert {(r.link_id, *r.reasons) for r in done.rejects.collect()} == {(1, "unknown_run"), (3, "later_link")}


def read_time(source, text, queued):
    """The time that a text beside a link stands for, or None."""
    news = source == "omroep"
    phrase = text.lower() if news else text
    if text.strip().lower() == "zojuist":
        return queued
    if ("gisteren" if news else "Gisteren") in phrase:
        return queued.replace(microsecond=0) - timedelta(days=1)
    for unit, step in (("uur", timedelta(hours=1)), ("dag", timedelta(days=1))):
        if found := re.search(rf"([0-9]+)\s*{unit} geleden", phrase):
            return queued - int(found[1]) * step
    found = re.fullmatch(r"(\d{1,2})\s+(\w+)\s+(\d{4})\s+(\d{1,2}):(\d{1,2})", text)
    if found and found[2].lower() in DUTCH_MONTHS:
        try:
            return datetime(int(found[3]), DUTCH_MONTHS.index(found[2].lower()) + 1, int(found[1]),
                            int(found[4]), int(found[5]))
        except ValueError:
            return None
    return None


def compare_times(links):
    rows = [r for r in links.collect() if r.source in ("omroep", "omroep_ent") and r.time_text is not None]
    expected = {}
    for r in rows:
        time = read_time(r.source, r.time_text, r.queued_at)
        default = r.queued_at if r.source == "omroep" else None
        expected[r.link_id] = (time or default, time is not None)
    got = {r.link_id: (r.pub_time, r.known) for r in extract.listed_times(links).collect()}
    assert got == expected and expected


def test_listed_times(spark, data_dir):
    compare_times(tables.read_table(spark, f"{data_dir}/sf0.1", "link_queue"))
    compare_times(tables.read_table(spark, f"{data_dir}/odd", "link_queue"))


def test_listed_times_of_odd_texts(spark):
    texts = ["zojuist", " ZoJuist ", "Gisteren om 9:00", "gisteren", "3 uur geleden", "3uur geleden",
             "3 UUR geleden", "1 dag geleden", "2 dagen geleden", "5 minuten geleden", "16 december 2024 15:45",
             "16 December 2024 5:4", " 16 december 2024 15:45", "31 februari 2024 10:00", "29 februari 2024 24:00",
             "1 maa 2024 10:00", "1 maart 2024", "1  maart\t2024 10:00", "", "ongeveer 12 uur geleden geplaatst",
             "001 maart 2024 10:00", "1 maart 24 10:00"]
    queued = datetime(2024, 3, 31, 2, 30, 15, 123456)
    rows = [(i * 2 + k, 1, source, "l", None, "u", text, queued, None)
            for i, text in enumerate(texts) for k, source in enumerate(("omroep", "omroep_ent"))]
    compare_times(spark.createDataFrame(rows, tables.SCHEMAS["link_queue"]))
