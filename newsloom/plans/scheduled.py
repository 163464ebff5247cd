"""Publishing one digest for every scheduled digest run, several a day per category.

Each run draws from what had been collected before it started and what earlier
runs of the day left. Sections are generated article by article, so any draw can
be completed. A run posts if one provider answers for all its sections.

Everything is written below one folder: an outbox of posts, a log of the articles
they used, and a closing event for each run. Publishing there again returns the
same posts for the same runs. Other runs go on from what the log says is left.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.functions.text import has_content
from newsloom.operators import digest, pools, sampling
from newsloom.plans.draws import draw_in_turn
from newsloom.plans.publish import committed_parts, consumption_log, mark_consumed_articles, schedule_key, with_texts
from newsloom.session import scratch_path
from newsloom.sources import tables
from newsloom.sources.store import snapshot, write_once

ACTION = "maak_digest_"
POST_COLUMNS = ("run_id bigint, category string, title string, provider string, author string, "
                "content string, ids array<bigint>")


@dataclass(frozen=True)
class RunPosts:
    """Outputs of publishing scheduled runs."""
    posts: DataFrame     # one post per run that succeeded
    closures: DataFrame  # one closing run event per run


def scheduled_runs(runs: DataFrame) -> DataFrame:
    """``digest_id, run_id, day, category, round, started`` of every digest run, of any status."""
    category = F.substr("action", F.lit(len(ACTION) + 1))
    due = runs.filter(F.col("action").isin([ACTION + c for c in sampling.DIGEST_RULES])).select(
        F.col("id").cast("string").alias("digest_id"), F.col("id").alias("run_id"),
        F.to_date("start_datetime").alias("day"), category.alias("category"),
        F.col("start_datetime").alias("started"))
    turn = Window.partitionBy("day", "category").orderBy("started", "run_id")
    return due.withColumn("round", F.row_number().over(turn))


def good_sections(replies: DataFrame) -> DataFrame:
    """``id, provider, content`` of every usable section reply, copies once."""
    return replies.filter(digest.good_reply()).select("id", "provider", "content").distinct()


def run_slots(articles: DataFrame, runs: DataFrame, due: DataFrame, sections: DataFrame,
              consumed: DataFrame, seed: int) -> DataFrame:
    """``digest_id, slot, id, label, url`` that each run draws."""
    spark = articles.sparkSession
    flagged = articles.withColumn("has_text", has_content(F.col("text")))
    answering = snapshot(spark, sections.groupBy("id").agg(F.collect_set("provider").alias("providers")),
                         "answering-providers")
    drawn = []
    for category, rule in sampling.DIGEST_RULES.items():
        mine = due.filter(F.col("category") == category).drop("category")
        pool = snapshot(spark, pools.article_pool(flagged, runs, rule.pool, keep=("has_text",)).join(
            mine.select("day").distinct(), "day", "left_semi"), f"pool-{category}")
        if rule.pool.unused_only:
            pool = pool.join(consumed, "id", "left_anti")
        cards = pool.dropna(subset="start_datetime").join(answering, "id", "left").withColumn(
            "since", F.greatest("pub_date", "start_datetime"))
        drawn.append(draw_in_turn(cards, mine.withColumn("n_complete", F.lit(None).cast("int")), rule, seed)
                     .join(pool.select("id", F.col("title").alias("label"), "url"), "id"))
    return drawn[0].unionByName(drawn[1]).unionByName(drawn[2])


def publish_scheduled_runs(spark: SparkSession, articles: DataFrame, runs: DataFrame,
                           replies: DataFrame, providers: DataFrame, out_dir: str,
                           seed: int = sampling.DEFAULT_SEED) -> RunPosts:
    """Make the digest of every scheduled run that has not posted yet; see the module docstring.

    A run without usable picks, or one that no provider completes, posts nothing
    and uses nothing up.
    """
    due = snapshot(spark, scheduled_runs(runs), "scheduled-runs")
    key = schedule_key(due)
    if before := committed_parts(spark, f"{out_dir}/outbox", exclude=key):
        posted = spark.read.schema(POST_COLUMNS).parquet(*before).select("run_id")
        due = due.join(posted, "run_id", "left_anti")
    sections = snapshot(spark, good_sections(replies), "good-sections")
    consumed = consumption_log(spark, f"{out_dir}/consumed", exclude=key)
    write_once(run_slots(articles, runs, due, sections, consumed, seed), f"{out_dir}/slots/{key}")
    picks = digest.drop_blocked_urls(spark.read.parquet(f"{out_dir}/slots/{key}"))
    groups = snapshot(spark, digest.group_by_label(with_texts(picks, articles)), f"groups-{key}")
    counts = digest.section_counts(groups)
    answers = groups.filter("item = 1").join(sections, "id").select(
        "digest_id", "provider", F.col("grp").alias("section"), F.lit(200).alias("http_status"), "content")
    # Sections need no image, so every provider counts as having a prompt for one.
    assembled = digest.assemble_digests(answers, counts).withColumn("image_prompt", F.lit(""))
    chosen = snapshot(spark, digest.generate_with_failover(
        assembled, providers, counts.select("digest_id"), seed,
        attempts_path=f"{out_dir}/attempts/{key}"), f"chosen-{key}")
    ids = picks.groupBy("digest_id").agg(F.array_sort(F.collect_list(F.struct("slot", "id"))).alias("picks"))
    posts = (chosen.filter("ok").join(due, "digest_id").join(ids, "digest_id")
             .join(providers.select("provider", "author"), "provider")
             .select("run_id", "category",
                     digest.digest_title(F.col("category"), F.col("started")).alias("title"), "provider",
                     "author", "content", F.transform("picks", lambda p: p["id"]).alias("ids")))
    write_once(posts, f"{out_dir}/outbox/{key}")
    posts = spark.read.schema(POST_COLUMNS).parquet(f"{out_dir}/outbox/{key}")
    write_once(posts.select(F.explode("ids").alias("id")).distinct(), f"{out_dir}/consumed/{key}")
    closures = due.join(posts.select("run_id", "provider"), "run_id", "left").select(
        F.col("run_id").alias("id"), F.when(F.col("provider").isNull(), "F").otherwise("C").alias("status"),
        F.lit("M").alias("type"), F.col("provider").alias("ai_provider"))
    write_once(closures, f"{out_dir}/closures/{key}")
    return RunPosts(posts, spark.read.schema(closures.schema).parquet(f"{out_dir}/closures/{key}"))


def publish_scheduled_runs_job(spark: SparkSession, root: str,
                               seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """Publish every scheduled digest run; write posts, used articles, closings and the article table."""
    out_dir = scratch_path(spark, "scheduled-runs")
    articles = tables.articles(spark, root)
    published = publish_scheduled_runs(
        spark, articles, tables.runs(spark, root), tables.read_table(spark, root, "section_replies"),
        tables.read_table(spark, root, "ai_providers"), out_dir, seed)
    snapshot(spark, mark_consumed_articles(spark, articles, out_dir), "articles-after-runs")
    return published.posts
