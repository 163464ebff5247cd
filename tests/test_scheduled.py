"""Digests of scheduled runs against the rules, checked run by run in plain Python."""

import tempfile
import time
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newsloom.operators import pools, sampling
from newsloom.plans import draws, publish, scheduled
from newsloom.sources import tables


def inputs(spark, root):
    return (tables.articles(spark, root), tables.runs(spark, root),
            tables.read_table(spark, root, "section_replies"),
            tables.read_table(spark, root, "ai_providers"))


def check(spark, root, out, posts):
    """Follow the runs in order, keeping track of used articles."""
    articles, runs, replies, providers = inputs(spark, root)
    started = {r.id: r.start_datetime for r in runs.collect()}
    drawn = defaultdict(list)
    for r in spark.read.parquet(f"{out}/slots/*").orderBy("slot").collect():
        drawn[int(r.digest_id)].append(r)
    text = {r.id: (r.text or "").split() for r in articles.select("id", "text").collect()}
    good = defaultdict(dict)
    for r in replies.collect():
        if r.http_status == 200 and r.content:
            good[r.id][r.provider] = r.content
    known = {r.provider: (r.author, r.tier) for r in providers.collect()}
    posted = {p.run_id: p for p in posts}
    assert len(posted) == len(posts)
    tried = 0
    for category, rule in sampling.DIGEST_RULES.items():
        pool = pools.article_pool(articles, runs, rule.pool).collect()
        used = set()
        due = runs.filter(F.col("action") == f"maak_digest_{category}").orderBy("start_datetime", "id").collect()
        for run in due:
            mine = {a.id: a for a in pool if a.day == run.start_datetime.date()
                    and a.pub_date < run.start_datetime and started[a.run_id] < run.start_datetime
                    and not (rule.pool.unused_only and a.id in used)}
            sources = [next((s for s in rule.sources if (a.url or "").startswith(s)), None) for a in mine.values()]
            quota = sum(min(rule.quota, n) for s, n in Counter(sources).items() if s)
            picks = drawn.pop(run.id, [])
            assert len(picks) == quota + min(rule.size - quota, len(mine))
            assert {p.id for p in picks} <= set(mine)
            assert max(Counter(p.id for p in picks).values(), default=0) <= 2
            left = [p for p in picks if "112-nieuws" not in (p.url or "")]
            groups = {}
            for p in left:
                if (p.label or "").strip() and (p.url or "").strip() and text[p.id]:
                    groups.setdefault(p.label.strip(), p.id)
            able = [p for p in known if groups and all(p in good[i] for i in groups.values())]
            assert (run.id in posted) == bool(able)
            tried += len(picks) > 0
            if able:
                post = posted.pop(run.id)
                assert post.ids == [p.id for p in left] and post.category == category
                assert known[post.provider][1] == min(known[p][1] for p in able)
                assert post.author == known[post.provider][0]
                assert post.content == "".join(good[i][post.provider] + "\n" for i in groups.values())
                assert post.title.startswith(f"{category} Nieuws ")
                assert post.title.endswith(run.start_datetime.strftime("%Y %H:%M"))
                used.update(post.ids)
    assert tried and not posted and not drawn


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_run_follows_the_rules(spark, data_dir, folder):
    root, out = f"{data_dir}/{folder}", tempfile.mkdtemp(prefix="scheduled-")
    done = scheduled.publish_scheduled_runs(spark, *inputs(spark, root), out)
    posts = done.posts.collect()
    check(spark, root, out, posts)
    closed = Counter(r.status for r in done.closures.collect())
    assert closed["C"] == len(posts) and sum(closed.values()) == scheduled.scheduled_runs(
        tables.runs(spark, root)).count()
    again = scheduled.publish_scheduled_runs(spark, *inputs(spark, root), out)
    assert sorted(again.posts.collect()) == sorted(posts)
    assert spark.read.parquet(f"{out}/outbox/*").count() == len(posts)


def test_a_later_call_draws_what_earlier_ones_left(spark, sf001):
    articles, runs, replies, providers = inputs(spark, sf001)
    out = tempfile.mkdtemp(prefix="scheduled-twice-")
    is_digest = F.coalesce(F.col("action").startswith("maak_digest_"), F.lit(False))
    some = runs.filter(~is_digest | (F.col("id") % 2 == 0))
    first = scheduled.publish_scheduled_runs(spark, articles, some, replies, providers, out).posts.collect()
    used = {r.id for r in publish.consumption_log(spark, f"{out}/consumed").collect()}
    second = scheduled.publish_scheduled_runs(spark, articles, runs, replies, providers, out).posts.collect()
    assert first and second and not {p.run_id for p in first} & {p.run_id for p in second}
    assert not used & {i for p in second if p.category != "Sport" for i in p.ids}


def test_many_digests_of_one_day(spark):
    """Twenty digests share a small pool: each finds what is left, the last ones nothing."""
    ids = list(range(50))
    rows = [{"round": r, "digest_id": f"d{r:02}", "rank": k, "id": (i * 7 + r * 11) % 50, "origin": o,
             "source": s, "slot_key": f"{(i * r) % 13}", "label": f"t{(i * 7 + r * 11) % 50}", "blocked": False,
             "providers": ["p"] if r % 4 else ["p", "q"], "n_complete": None}
            for r in range(1, 21) for o, s in (("quota", "a"), ("backfill", "")) for k, i in enumerate(ids, 1)]
    found = defaultdict(list)
    for digest_id, _, article in draws.settled(rows, 2, 6, True):
        found[digest_id].append(article)
    seen = set()
    for digest_id in sorted(found):
        assert not seen & set(found[digest_id])
        seen |= set(found[digest_id])
    assert seen == set(ids) and len(found) < 20


def test_a_busy_day_costs_its_articles_and_digests_not_their_pairs():
    """Made up for the test: 3,000 digests share 20,000 articles of one day."""
    n, due = 20_000, 3_000
    rule = sampling.DIGEST_RULES["Nieuws"]
    articles = pa.table({"id": range(n), "since": [i // 10 for i in range(n)],
                         "source": [(*rule.sources, None)[i % 4] for i in range(n)],
                         "label": [f"t{i}" for i in range(n)], "blocked": [False] * n,
                         "providers": [["p"]] * n})
    digests = pa.table({"digest_id": [f"d{i:04}" for i in range(due)], "round": range(1, due + 1),
                        "started": [i + 1 for i in range(due)], "n_complete": pa.nulls(due, pa.int32())})
    began = time.process_time()
    found = draws.deal_day(articles, digests, rule, 42)
    assert time.process_time() - began < 20
    assert found == draws.deal_day(articles, digests, rule, 42)
    drawn = defaultdict(list)
    for digest_id, _, article in found:
        drawn[digest_id].append(int(article))
    used = set()
    for k in range(due):
        picks = drawn[f"d{k:04}"]
        left = min(n, 10 * (k + 1)) - len(used)
        assert not used & set(picks) and all(i // 10 <= k for i in picks)
        assert len(picks) == 6 or left < 6
        used.update(picks)
