"""Ingestion of crawled pages into the article store: properties and stream equivalence."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from newsloom.operators import extract
from newsloom.plans import ingest
from newsloom.sources import tables
from newsloom.streaming import ingest as ingest_stream
from tests.test_streams import _deliver, _rows, _split

COLS = ["run_id", "supply_channel", "title", "url", "pub_date", "text"]


@pytest.fixture(scope="module")
def batch_run(spark, sf001):
    store = tempfile.mkdtemp(prefix="store-") + "/articles"
    out = ingest.ingest_articles(spark, tables.pages(spark, sf001),
                                 tables.articles(spark, sf001), tables.runs(spark, sf001),
                                 store)
    return store, out


def test_appended_rows_are_new_fresh_and_valid(spark, sf001, batch_run):
    _, out = batch_run
    rows = out.appended.collect()
    assert rows
    stored = tables.articles(spark, sf001)
    top = stored.agg(F.max("id")).first()[0]
    ids = [r.new_id for r in rows]
    assert len(set(ids)) == len(ids) and min(ids) > top
    urls = [r.url for r in rows]
    assert len(set(urls)) == len(urls)
    known = {r.url for r in stored.select("url").collect()}
    assert not set(urls) & known
    assert all(r.status is None and r.title is not None and r.text is not None for r in rows)
    new_links = {r.url for r in extract.unseen_links_job(spark, sf001).collect()}
    assert set(urls) <= new_links
    pages = {r.page_id: r for r in tables.pages(spark, sf001).collect()}
    kept = {r.page_id: r.kept_time for r in extract.keep_fresh_job(spark, sf001).collect()}
    for r in rows:
        page = pages[r.page_id]
        if page.source == "regio":
            # Published or modified on the fetch day; stored time is the later one.
            assert r.pub_date == kept[r.page_id]
        else:
            assert r.pub_date.date() == page.fetched_at.date()


def test_valid_plus_rejects_cover_every_candidate(spark, sf001, batch_run):
    _, out = batch_run
    links = extract.discover_links(extract.site_elements(tables.pages(spark, sf001),
                                                         "listing"))
    cands = ingest.candidate_pages(tables.pages(spark, sf001),
                                   links.select("page_id", "pos", "url"),
                                   tables.articles(spark, sf001).select("url"))
    assert out.appended.count() + out.rejects.count() == cands.count()
    reasons = {x for r in out.rejects.select("reasons").collect() for x in r.reasons}
    assert reasons and "" not in reasons


def test_replay_adds_nothing_and_next_batch_is_empty(spark, sf001, batch_run):
    store, out = batch_run
    first = _rows(out.appended.select("new_id", *COLS))
    again = ingest.ingest_articles(spark, tables.pages(spark, sf001),
                                   tables.articles(spark, sf001), tables.runs(spark, sf001),
                                   store)
    assert _rows(again.appended.select("new_id", *COLS)) == first
    history = ingest.stored_with_store(lambda: tables.articles(spark, sf001),
                                       spark.read.parquet(store))
    nxt = ingest.ingest_articles(spark, tables.pages(spark, sf001), history,
                                 tables.runs(spark, sf001), store, batch_key="1")
    assert nxt.appended.count() == 0


def test_closing_events_per_run(spark, sf001, batch_run):
    _, out = batch_run
    ev = out.run_events.collect()
    runs_in_pages = {r.run_id for r in tables.pages(spark, sf001).select("run_id").collect()}
    assert {e.id for e in ev} == runs_in_pages
    assert all(e.status in ("V", "F") and e.seq == 2 and e.type == "C" for e in ev)


def test_stream_over_split_pages_with_restart_equals_batch(spark, sf001, batch_run):
    _, out = batch_run
    work = tempfile.mkdtemp(prefix="ingest-stream-")
    src = pq.read_table(os.path.join(sf001, "crawl_pages.parquet"))
    chunks = _split(src.sort_by([("fetched_at", "ascending"), ("page_id", "ascending")]), 4)
    half = len(chunks) // 2

    def run():
        return ingest_stream.ingest_articles_stream(
            spark, f"{work}/in", lambda: tables.articles(spark, sf001),
            tables.runs(spark, sf001), f"{work}/out", files_per_trigger=1)

    _deliver(f"{work}/in", chunks[:half], 0)
    run()
    _deliver(f"{work}/in", chunks[half:], half)
    got = run()
    assert _rows(got.select(*COLS)) == _rows(out.appended.select(*COLS))
    # Running again over the same files changes nothing.
    assert _rows(run().select("id", *COLS)) == _rows(got.select("id", *COLS))


def test_odd_tables_keep_ingestion_invariants(spark, data_dir):
    odd = f"{data_dir}/odd"
    store = tempfile.mkdtemp(prefix="store-odd-") + "/articles"
    out = ingest.ingest_articles(spark, tables.pages(spark, odd), tables.articles(spark, odd),
                                 tables.runs(spark, odd), store)
    rows = out.appended.collect()
    urls = [r.url for r in rows]
    ids = [r.new_id for r in rows]
    assert len(set(urls)) == len(urls) and len(set(ids)) == len(ids)
    top = tables.articles(spark, odd).agg(F.max("id")).first()[0] or 0
    assert all(i > top for i in ids)
    stored = {r.url for r in tables.articles(spark, odd).select("url").collect()}
    assert not set(urls) & stored
