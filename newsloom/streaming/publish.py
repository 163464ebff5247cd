"""Digest publishing driven by articles arriving as a stream.

Each micro-batch ``n`` appends its articles to the arrived-article table
(partitioned by publication day, so a batch reads back only the days it
touches) and then, for every publication day its articles touch and every category,
publishes the next digest of that day and category that is still due (the
lowest scheduled digest id not yet published). Pools are drawn from the
articles arrived so far, minus the consumption log; the consumption log and
the log of published digests are the state kept across restarts. A batch
replayed after a failure reads both logs without its own entries and writes
each of its folders only once, so it publishes and consumes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsloom.operators import digest
from newsloom.plans import publish
from newsloom.session import scratch_path
from newsloom.sources import tables
from newsloom.sources.store import child_names, committed, snapshot, write_once
from newsloom.streaming.common import batch_writer, run_available, table_stream

ARTICLE_SCHEMA = tables.SCHEMAS["news_articles"]


def _committed_parts(spark: SparkSession, path: str, exclude: str | None = None) -> list[str]:
    return [f"{path}/{d}" for d in child_names(spark, path)
            if d != exclude and committed(spark, f"{path}/{d}")]


ARRIVED_SCHEMA = T.StructType(list(ARTICLE_SCHEMA.fields)
                              + [T.StructField("batch", T.LongType()),
                                 T.StructField("pub_day", T.DateType())])


def arrived_articles(spark: SparkSession, out_dir: str, days: DataFrame) -> DataFrame:
    """Arrived articles of committed batches and of the publication days in ``days``.

    The table is partitioned by batch and day; ``days`` is a handful of dates,
    broadcast after a size check, and the join on the partition column lets
    Spark prune the day folders it does not need.
    """
    root = f"{out_dir}/arrived"
    done = [int(d.split("=", 1)[1]) for d in child_names(spark, root)
            if d.startswith("batch=") and committed(spark, f"{root}/{d}")]
    if not done:
        return spark.createDataFrame([], ARTICLE_SCHEMA)
    rows = spark.read.schema(ARRIVED_SCHEMA).parquet(root).filter(F.col("batch").isin(done))
    return (rows.join(days.withColumnRenamed("day", "pub_day"), "pub_day",
                        "left_semi")
            .select(*ARTICLE_SCHEMA.fieldNames()))


def published_ids(spark: SparkSession, out_dir: str, exclude: str | None = None) -> DataFrame:
    parts = _committed_parts(spark, f"{out_dir}/published", exclude)
    if not parts:
        return spark.createDataFrame([], "digest_id string")
    return spark.read.schema("digest_id string").parquet(*parts)


def publish_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str,
                  runs: DataFrame, replies: DataFrame, providers: DataFrame,
                  images: DataFrame | None, uploads: DataFrame | None, schedule: DataFrame,
                  seed: int) -> None:
    key = f"batch-{batch_id}"
    write_once(batch.withColumn("pub_day", F.to_date("pub_date")),
               f"{out_dir}/arrived/batch={batch_id}", partition_by=("pub_day",))
    days = (batch.filter(F.col("pub_date").isNotNull())
            .select(F.to_date("pub_date").alias("day")).distinct())
    # The pools and the text lookup all read these rows; narrow them once.
    articles = arrived_articles(spark, out_dir, days).persist()
    try:
        open_digests = (schedule.join(days, "day", "left_semi")
                        .join(published_ids(spark, out_dir, exclude=key), "digest_id",
                              "left_anti"))
        nxt = open_digests.groupBy("day", "category").agg(F.min("round").alias("round"))
        due = snapshot(spark, open_digests.join(nxt, ["day", "category", "round"],
                                                "left_semi"), f"due-{key}")
        consumed = publish.consumption_log(spark, f"{out_dir}/consumed", exclude=key)
        cats = tuple(publish.sampling.DIGEST_RULES)
        pool_rows = snapshot(spark, publish.scheduled_pools(articles, runs, due, cats),
                             f"pools-{key}")
        slots_path = f"{out_dir}/slots/{key}"
        write_once(publish.round_slots(pool_rows, consumed, due, seed, cats), slots_path)
        slots = spark.read.schema(publish.SLOT_SCHEMA).parquet(slots_path)
        sel_path = f"{out_dir}/selection/{key}"
        write_once(publish.with_texts(slots, articles), sel_path)
        selection = spark.read.schema(publish.SELECTION_SCHEMA).parquet(sel_path)
        publish.publish_round(spark, selection, replies, providers, images, uploads,
                              out_dir, key, seed)
        write_once(due.select("digest_id"), f"{out_dir}/published/{key}")
    finally:
        articles.unpersist()


def read_posts(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = _committed_parts(spark, f"{out_dir}/outbox")
    if not parts:
        return spark.createDataFrame([], digest.POST_SCHEMA)
    return spark.read.schema(digest.POST_SCHEMA).json(parts)


def publish_digests_stream(spark: SparkSession, articles_path: str, runs: DataFrame,
                           replies: DataFrame, providers: DataFrame,
                           images: DataFrame | None, uploads: DataFrame | None, out_dir: str,
                           files_per_trigger: int | None = None,
                           seed: int = publish.sampling.DEFAULT_SEED) -> DataFrame:
    """Run (or resume) publishing over arriving articles; return every post so far."""
    schedule = publish.digest_schedule(replies).cache()
    arts = table_stream(spark, articles_path, "news_articles", files_per_trigger)
    body = batch_writer(lambda df, bid: publish_batch(
        spark, df, bid, out_dir, runs, replies, providers, images, uploads, schedule, seed))
    run_available(arts.writeStream.foreachBatch(body), f"{out_dir}/checkpoint",
                  "publish_digests")
    return read_posts(spark, out_dir)


def publish_digests_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return publish_digests_stream(
        spark, tables.table_path(root, "news_articles"), tables.runs(spark, root),
        tables.read_table(spark, root, "model_replies"),
        tables.read_table(spark, root, "ai_providers"), None, None,
        scratch_path(spark, "publish-stream"))
