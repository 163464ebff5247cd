"""Publishing digests: round invariants, idempotent replay and the streaming form."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from newsloom.operators import digest
from newsloom.plans import publish
from newsloom.sources import tables
from newsloom.streaming import publish as publish_stream
from tests.test_streams import _deliver, _rows, _split


def _inputs(spark, root):
    return (tables.articles(spark, root), tables.runs(spark, root),
            tables.read_table(spark, root, "model_replies"),
            tables.read_table(spark, root, "ai_providers"),
            tables.read_table(spark, root, "image_replies"),
            tables.read_table(spark, root, "media_uploads"))


@pytest.fixture(scope="module")
def published(spark, sf001):
    out = tempfile.mkdtemp(prefix="publish-")
    return out, publish.publish_digests(spark, *_inputs(spark, sf001), out)


def test_each_post_is_a_complete_digest_with_its_author(spark, sf001, published):
    _, res = published
    posts = res.posts.collect()
    assert posts
    assert len({p.digest_id for p in posts}) == len(posts)
    authors = {r.author for r in tables.read_table(spark, sf001, "ai_providers").collect()}
    assert all(p.author in authors and p.content and p.status == "publish" for p in posts)
    sched = publish.digest_schedule(tables.read_table(spark, sf001, "model_replies"))
    assert {p.digest_id for p in posts} <= {r.digest_id for r in sched.collect()}


def test_selection_sizes_follow_quota_and_backfill(published):
    _, res = published
    sizes = {}
    for r in res.selections.collect():
        sizes.setdefault(r.digest_id, []).append(r.slot)
    for slots in sizes.values():
        assert sorted(slots) == list(range(1, len(slots) + 1)) and len(slots) <= 6


def test_later_digests_skip_what_earlier_ones_posted(spark, sf001, published):
    _, res = published
    sched = {r.digest_id: r for r in publish.digest_schedule(
        tables.read_table(spark, sf001, "model_replies")).collect()}
    posted = {p.digest_id for p in res.posts.collect()}
    used = {}
    for r in digest.drop_blocked_urls(res.selections).collect():
        if r.digest_id in posted:
            used.setdefault(r.id, set()).add(sched[r.digest_id].round)
    later = [r for r in res.selections.collect() if sched[r.digest_id].category != "Sport"]
    assert not [r for r in later if min(used.get(r.id, {99})) < sched[r.digest_id].round]


def test_consumed_are_unblocked_picks_of_posted_digests(spark, published):
    out, res = published
    posted = {p.digest_id for p in res.posts.collect()}
    expected = {r.id for r in digest.drop_blocked_urls(res.selections).collect()
                if r.digest_id in posted}
    logged = {r.id for r in publish.consumption_log(spark, f"{out}/consumed").collect()}
    assert logged == expected


def test_replay_publishes_nothing_twice(spark, sf001, published):
    out, res = published
    again = publish.publish_digests(spark, *_inputs(spark, sf001), out)
    assert _rows(again.posts) == _rows(res.posts)
    stored = spark.read.schema(digest.POST_SCHEMA).json(f"{out}/outbox/*")
    assert stored.count() == res.posts.count()


def test_two_schedules_share_a_folder(spark, sf001):
    inputs = _inputs(spark, sf001)
    out = tempfile.mkdtemp(prefix="publish-twice-")
    everything = publish.digest_schedule(inputs[2])
    half = everything.filter(F.xxhash64("digest_id") % 2 == 0)
    first = publish.publish_digests(spark, *inputs, out, schedule=half)
    before = {p.digest_id for p in first.posts.collect()}
    used = {r.id for r in publish.consumption_log(spark, f"{out}/consumed").collect()}
    second = publish.publish_digests(spark, *inputs, out)
    after = {p.digest_id for p in second.posts.collect()}
    assert before and after and not before & after
    unused_only = {r.digest_id for r in everything.filter("category != 'Sport'").collect()}
    assert not used & {r.id for r in second.selections.collect() if r.digest_id in unused_only}
    again = publish.publish_digests(spark, *inputs, out, schedule=half)
    assert _rows(again.posts) == _rows(first.posts)
    stored = [r.digest_id for r in spark.read.schema(digest.POST_SCHEMA).json(f"{out}/outbox/*").collect()]
    assert sorted(stored) == sorted(before | after)


def test_stream_with_restart_publishes_each_digest_once(spark, sf001):
    work = tempfile.mkdtemp(prefix="publish-stream-")
    src = pq.read_table(os.path.join(sf001, "news_articles.parquet"))
    chunks = _split(src.sort_by([("pub_date", "ascending")]), 4)
    arts, runs, replies, providers, _, _ = _inputs(spark, sf001)

    def run():
        return publish_stream.publish_digests_stream(
            spark, f"{work}/in", runs, replies, providers, None, None, f"{work}/out",
            files_per_trigger=1)

    _deliver(f"{work}/in", chunks[:2], 0)
    run()
    _deliver(f"{work}/in", chunks[2:], 2)
    posts = run().collect()
    ids = [p.digest_id for p in posts]
    assert ids and len(ids) == len(set(ids))
    published_ids = [r.digest_id for r in
                     publish_stream.published_ids(spark, f"{work}/out").collect()]
    assert len(published_ids) == len(set(published_ids))
    assert set(ids) <= set(published_ids)
    # Each digest's picks come from articles that had arrived, within its day.
    sel = spark.read.schema(publish.SELECTION_SCHEMA).parquet(f"{work}/out/selection/*").join(
        arts.select("id", F.to_date("pub_date").alias("day")), "id")
    days = {r.digest_id: r.day for r in publish.digest_schedule(replies).collect()}
    assert all(days[r.digest_id] == r.day for r in sel.collect())
    # Consumption happened only for posted digests.
    logged = {r.id for r in publish.consumption_log(spark, f"{work}/out/consumed").collect()}
    posted_picks = {r.id for r in digest.drop_blocked_urls(
        spark.read.schema(publish.SELECTION_SCHEMA).parquet(f"{work}/out/selection/*")).collect() if r.digest_id in set(ids)}
    assert logged == posted_picks


def test_odd_tables_publish_each_digest_once(spark, data_dir):
    odd = f"{data_dir}/odd"
    out = tempfile.mkdtemp(prefix="publish-odd-")
    res = publish.publish_digests(spark, *_inputs(spark, odd), out)
    ids = [p.digest_id for p in res.posts.collect()]
    assert len(ids) == len(set(ids))
    posted = set(ids)
    expected = {r.id for r in digest.drop_blocked_urls(res.selections).collect()
                if r.digest_id in posted}
    logged = {r.id for r in publish.consumption_log(spark, f"{out}/consumed").collect()}
    assert logged == expected
