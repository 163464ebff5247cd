"""Monitoring queries without reference SQL, against brute-force computations."""

import tempfile
from collections import defaultdict

import regex

from pyspark.sql import functions as F

from newsloom.functions.text import host_of
from newsloom.operators import digest, extract, similarity, trends
from newsloom.plans import ingest, publish
from newsloom.sources import tables


def test_link_fetch_latency_matches_brute_force(spark, sf001):
    links = extract.discover_links_job(spark, sf001).collect()
    pages = {r.page_id: r for r in tables.pages(spark, sf001).collect()}
    seen = {}
    for ln in links:
        p = pages[ln.page_id]
        key = (p.fetched_at, p.source)
        if ln.url not in seen or key < seen[ln.url]:
            seen[ln.url] = key
    fetches = defaultdict(list)
    for p in pages.values():
        if p.kind == "article" and p.http_status == 200 and p.html is not None:
            fetches[p.url].append(p.fetched_at)
    per = defaultdict(list)
    for url, (at, source) in seen.items():
        later = [t for t in fetches.get(url, []) if t >= at]
        per[source].append((min(later) - at).total_seconds() if later else None)
    got = {r.source: r for r in extract.link_fetch_latency_job(spark, sf001).collect()}
    assert set(got) == set(per)
    for source, lats in per.items():
        done = [x for x in lats if x is not None]
        r = got[source]
        assert (r.n_links, r.n_fetched, r.n_unfetched) == (len(lats), len(done),
                                                           len(lats) - len(done))
        if done:
            assert abs(r.mean_latency_s - sum(done) / len(done)) < 1e-6
            assert abs(r.max_latency_s - max(done)) < 1e-6


def test_failover_depth_agrees_with_failover_choice(spark, sf001):
    chosen = digest.generate_with_failover_job(spark, sf001).collect()
    depth = digest.failover_depth_job(spark, sf001).collect()
    decided = sum(r.n_digests for r in depth if r.trial is not None)
    failed = sum(r.n_digests for r in depth if r.trial is None)
    assert decided == sum(1 for r in chosen if r.ok)
    assert failed == sum(1 for r in chosen if not r.ok)


def test_rejects_by_reason_counts_every_reason(spark, sf001):
    pages = tables.pages(spark, sf001)
    out = ingest.ingest_articles(spark, pages, tables.articles(spark, sf001),
                                 tables.runs(spark, sf001),
                                 tempfile.mkdtemp(prefix="store-") + "/a")
    meta = {r.page_id: (r.source, r.fetched_at.date()) for r in pages.collect()}
    expected = defaultdict(int)
    for r in out.rejects.select("page_id", "reasons").collect():
        for reason in r.reasons:
            expected[(*meta[r.page_id], reason)] += 1
    got = {(r.source, r.day, r.reason): r.n_pages
           for r in ingest.rejects_by_reason(out.rejects, pages).collect()}
    assert got == dict(expected)


def test_digest_reach_matches_brute_force(spark, sf001):
    arts, runs = tables.articles(spark, sf001), tables.runs(spark, sf001)
    replies = tables.read_table(spark, sf001, "model_replies")
    res = publish.publish_digests(spark, arts, runs, replies,
                                  tables.read_table(spark, sf001, "ai_providers"), None, None,
                                  tempfile.mkdtemp(prefix="reach-"))
    sched = publish.digest_schedule(replies)
    pools = publish.scheduled_pools(arts, runs, sched, ("Nieuws", "Sport", "Entertainment"))
    got = {(r.day, r.category): (r.n_pool, r.n_reached, r.n_unused)
           for r in publish.digest_reach(pools, res.selections, res.posts, sched).collect()}
    where = {r.digest_id: (r.day, r.category) for r in sched.collect()}
    posted = {p.digest_id for p in res.posts.collect()}
    reached = {(*where[r.digest_id], r.id) for r in res.selections.collect()
               if r.digest_id in posted and (r.url is None or "112-nieuws" not in r.url)}
    pool = defaultdict(set)
    for r in pools.collect():
        pool[(r.day, r.category)].add(r.id)
    exp = {k: (len(v), len({i for i in v if (*k, i) in reached}),
               len({i for i in v if (*k, i) not in reached})) for k, v in pool.items()}
    assert got == exp


def test_cluster_spread_matches_brute_force(spark, sf001):
    clusters = similarity.story_clusters_job(spark, sf001)
    arts = tables.articles(spark, sf001).select(
        "id", host_of(F.col("url")).alias("host"), "supply_channel", "pub_date")
    info = {r.id: r for r in arts.collect()}
    members = defaultdict(list)
    for r in clusters.collect():
        members[r.cluster].append(info[r.id])
    got = {r.cluster: r for r in similarity.cluster_spread(
        clusters, tables.articles(spark, sf001)).collect()}
    assert set(got) == set(members)
    for c, rows in members.items():
        g = got[c]
        dates = [x.pub_date for x in rows if x.pub_date is not None]
        assert g.size == len(rows)
        assert g.n_hosts == len({x.host for x in rows if x.host is not None})
        assert g.n_channels == len({x.supply_channel for x in rows
                                    if x.supply_channel is not None})
        assert g.first_pub == (min(dates) if dates else None)
        assert g.last_pub == (max(dates) if dates else None)


def test_trend_article_matches_brute_force(spark, sf001):
    word = regex.compile(r"[\p{L}\p{N}]+")
    terms = trends.day_terms(tables.trends(spark, sf001), tables.runs(spark, sf001)).collect()
    by_day = defaultdict(list)
    for a in tables.articles(spark, sf001).collect():
        if a.pub_date is not None:
            text = " ".join(x for x in (a.title, a.text) if x is not None)
            by_day[a.pub_date.date()].append(" " + " ".join(word.findall(text.lower())) + " ")
    expected = {}
    for t in terms:
        n = sum(1 for doc in by_day.get(t.day, []) if f" {t.phrase} " in doc)
        if n:
            expected[(t.day, t.term)] = n
    got = {(r.day, r.term): r.n_articles
           for r in trends.trend_article_matches_job(spark, sf001).collect()}
    assert got == expected
