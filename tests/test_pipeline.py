"""End to end: ingest the crawl archive, then publish digests from the grown store."""

import tempfile

from pyspark.sql import functions as F

from newsloom.operators import digest
from newsloom.plans import ingest, publish
from newsloom.sources import tables


def test_ingest_then_publish(spark, sf001):
    stored = tables.articles(spark, sf001)
    runs = tables.runs(spark, sf001)
    store = tempfile.mkdtemp(prefix="pipeline-") + "/articles"
    added = ingest.ingest_articles(spark, tables.pages(spark, sf001), stored, runs, store)
    new_rows = added.appended.select(F.col("new_id").alias("id"), *ingest.ARTICLE_COLUMNS,
                                     "status")
    grown = stored.unionByName(new_rows.select(*stored.columns))
    assert grown.count() == stored.count() + added.appended.count()
    assert grown.select("id").distinct().count() == grown.count()

    out = tempfile.mkdtemp(prefix="pipeline-publish-")
    replies = tables.read_table(spark, sf001, "model_replies")
    res = publish.publish_digests(spark, grown, runs, replies,
                                  tables.read_table(spark, sf001, "ai_providers"),
                                  tables.read_table(spark, sf001, "image_replies"),
                                  tables.read_table(spark, sf001, "media_uploads"), out)
    posts = res.posts.collect()
    assert len({p.digest_id for p in posts}) == len(posts)
    picked = {r.id for r in res.selections.collect()}
    assert picked <= {r.id for r in grown.select("id").collect()}
    marked = publish.mark_consumed_articles(spark, grown, out)
    consumed = {r.id for r in publish.consumption_log(spark, f"{out}/consumed").collect()}
    assert {r.id for r in marked.filter(F.col("status") == "V").collect()} >= consumed
    posted = {p.digest_id for p in posts}
    assert consumed == {r.id for r in digest.drop_blocked_urls(res.selections).collect()
                        if r.digest_id in posted}
