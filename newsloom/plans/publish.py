"""Publish: per day and category, articles become posted digests.

The digests to make are those the text-generation service answered: every
distinct ``digest_id`` (``<yyyymmdd>-<category>-<...>``) of the reply log.
Digests of one day and category are made in id order, and each selection comes
from the pool left by the ones before it (consumed articles leave the pools that
only take unused ones).

Steps, each a DataFrame plan over all days and categories at once:

1. select: quota draw plus backfill from the category pool, seeded per digest;
2. drop picks with blocked URLs, group the rest by label, build the prompts;
3. assemble each provider's replies into a digest, all sections or nothing,
   and choose a provider by failover (tier-1 providers in seeded random
   order, then the fallback);
4. title the digest, attach its image and uploaded media, write the post;
5. log the picks of posted digests as consumed. A digest that failed
   consumes nothing, so its articles stay available.

Step 1 settles the digests of a day in their order, since categories that take
only unused articles depend on what was posted before (``plans.draws``). Every
step runs once for all digests, however many a day has.

Publishing again into the same folder goes on from what is there: each
schedule has folders of its own, digests that were posted before are left out,
and articles that they consumed are not drawn again. Repeating a schedule
returns its posts and adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsloom.functions.text import has_content
from newsloom.operators import digest, pools, sampling
from newsloom.operators.changes import consumed_ids
from newsloom.plans.draws import draw_in_turn
from newsloom.session import scratch_path
from newsloom.sources import tables
from newsloom.sources.store import child_names, committed, snapshot, write_once

# Category field of digest ids and the digest rule it selects with.
CATEGORY_FIELDS = {"nieuws": "Nieuws", "sport": "Sport", "entertainment": "Entertainment"}

SELECTION_SCHEMA = T.StructType([
    T.StructField("digest_id", T.StringType()), T.StructField("slot", T.IntegerType()),
    T.StructField("id", T.LongType()), T.StructField("label", T.StringType()),
    T.StructField("url", T.StringType()), T.StructField("summary", T.StringType())])


@dataclass(frozen=True)
class Published:
    """Outputs of publishing."""
    posts: DataFrame        # one post per successful digest
    selections: DataFrame   # the picks of every digest tried
    closures: DataFrame     # one closing run event per digest tried


def digest_schedule(replies: DataFrame) -> DataFrame:
    """``digest_id, day, category, round`` of every answered digest of a known category."""
    ids = replies.select("digest_id").distinct()
    field = F.lower(F.split_part(F.col("digest_id"), F.lit("-"), F.lit(2)))
    category = F.element_at(F.create_map(*[x for kv in CATEGORY_FIELDS.items()
                                           for x in (F.lit(kv[0]), F.lit(kv[1]))]), field)
    day = F.try_to_date(F.split_part(F.col("digest_id"), F.lit("-"), F.lit(1)),
                        "yyyyMMdd")
    sched = (ids.select("digest_id", day.alias("day"), category.alias("category"))
             .filter(F.col("day").isNotNull() & F.col("category").isNotNull()))
    w = Window.partitionBy("day", "category").orderBy("digest_id")
    return sched.withColumn("round", F.row_number().over(w).cast("int"))


def scheduled_pools(articles: DataFrame, runs: DataFrame, schedule: DataFrame,
                    categories: tuple[str, ...]) -> DataFrame:
    """Pool rows of the scheduled days of ``categories``.

    Columns: ``category``, the pool columns and ``has_text`` (non-blank text),
    which is all a selection round needs; texts are attached once at the end.
    """
    parts = []
    for category in categories:
        rule = sampling.DIGEST_RULES[category]
        days = schedule.filter(F.col("category") == category).select("day").distinct()
        with_flag = articles.withColumn("has_text", has_content(F.col("text")))
        parts.append(pools.article_pool(with_flag, runs, rule.pool, keep=("has_text",))
                     .join(days, "day", "left_semi")
                     .select(F.lit(category).alias("category"), *pools.POOL_COLUMNS,
                             "has_text"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SLOT_SCHEMA = T.StructType([
    T.StructField("digest_id", T.StringType()), T.StructField("slot", T.IntegerType()),
    T.StructField("id", T.LongType()), T.StructField("label", T.StringType()),
    T.StructField("url", T.StringType()), T.StructField("has_text", T.BooleanType())])


def round_slots(pool_rows: DataFrame, consumed: DataFrame, digests: DataFrame, seed: int,
                categories: tuple[str, ...]) -> DataFrame:
    """Narrow selections of the given digests: ``digest_id, slot, id, label, url, has_text``.

    ``pool_rows`` are the categories' pools (``scheduled_pools``); consumed
    ids leave the pools of categories that only take unused articles.
    """
    parts = []
    for category in categories:
        rule = sampling.DIGEST_RULES[category]
        pool = pool_rows.filter(F.col("category") == category).drop("category")
        if rule.pool.unused_only:
            pool = pool.join(consumed, "id", "left_anti")
        mine = digests.filter(F.col("category") == category).select("digest_id", "day")
        keyed = pool.join(mine, "day")
        slots = sampling.draw_slots(keyed, rule, seed, by=("digest_id",))
        info = keyed.select("digest_id", "id", F.col("title").alias("label"), "url",
                            "has_text")
        parts.append(slots.join(info, ["digest_id", "id"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*SLOT_SCHEMA.fieldNames())


def with_texts(slots: DataFrame, articles: DataFrame) -> DataFrame:
    """Full selections (``SELECTION_SCHEMA``): narrow slots plus each article's text."""
    texts = articles.select("id", F.col("text").alias("summary"))
    return (texts.join(slots.select("digest_id", "slot", "id", "label", "url"), "id")
            .select(*SELECTION_SCHEMA.fieldNames()))


def reply_coverage(replies: DataFrame, providers: DataFrame) -> DataFrame:
    """Per digest and known provider: ``n_ok`` (sections 1..n_ok all good) and ``has_image``."""
    good = F.when(digest.good_reply(), F.col("section"))
    per = (replies.join(providers.select("provider"), "provider", "left_semi")
           .groupBy("digest_id", "provider").agg(F.collect_set(good).alias("_s")))
    body = F.array_sort(F.filter("_s", lambda x: x >= 1))
    prefix = F.aggregate(body, F.lit(0), lambda acc, x: F.when(x == acc + 1, acc + 1)
                         .otherwise(acc))
    return per.select("digest_id", "provider", prefix.alias("n_ok"),
                      F.array_contains("_s", 0).alias("has_image"))


def committed_parts(spark: SparkSession, path: str, exclude: str | None = None) -> list[str]:
    """The folders of every committed write under ``path`` but ``exclude``."""
    return [f"{path}/{d}" for d in child_names(spark, path)
            if d != exclude and committed(spark, f"{path}/{d}")]


def consumption_log(spark: SparkSession, path: str, exclude: str | None = None) -> DataFrame:
    """Ids consumed so far, from every committed log batch under ``path`` but ``exclude``."""
    parts = committed_parts(spark, path, exclude)
    if not parts:
        return spark.createDataFrame([], "id bigint")
    return spark.read.schema("id bigint").parquet(*parts).distinct()


def schedule_key(schedule: DataFrame) -> str:
    """A folder name that depends on which digests are scheduled, not on their order."""
    n, mixed = schedule.agg(F.count(F.lit(1)),
                            F.hex(F.bit_xor(F.xxhash64("digest_id")))).first()
    return f"{n}-{mixed or 0}"


def not_posted(spark: SparkSession, schedule: DataFrame, out_dir: str, key: str) -> DataFrame:
    """The scheduled digests that no other schedule has posted."""
    parts = committed_parts(spark, f"{out_dir}/outbox", exclude=key)
    if not parts:
        return schedule
    posted = spark.read.schema(digest.POST_SCHEMA).json(parts).select("digest_id")
    return schedule.join(posted, "digest_id", "left_anti")


def publish_round(spark: SparkSession, selection: DataFrame, replies: DataFrame,
                  providers: DataFrame, images: DataFrame | None, uploads: DataFrame | None,
                  out_dir: str, key: str, seed: int) -> Published:
    """Generate, title, illustrate and post one round's digests; log consumption.

    Without image and upload responses the posts carry no featured media.
    """
    picks = digest.drop_blocked_urls(selection)
    groups = digest.group_by_label(picks)
    snapshot(spark, digest.build_prompts(groups), f"prompts-{key}")
    counts = digest.section_counts(groups)
    assembled = digest.assemble_digests(replies, counts)
    chosen = snapshot(spark, digest.generate_with_failover(
        assembled, providers, counts.select("digest_id"), seed,
        attempts_path=f"{out_dir}/attempts/{key}"), f"chosen-{key}")
    titles = digest.title_digests(chosen, replies)
    if images is None or uploads is None:
        media = chosen.select("digest_id", F.lit(None).cast("bigint").alias("media_id"))
    else:
        media = digest.attach_media(chosen, images, uploads)
    posts = digest.build_posts(chosen, providers, titles, media)
    posted = digest.write_outbox(spark, posts, f"{out_dir}/outbox/{key}")
    used = consumed_ids(picks.join(posted.select("digest_id"), "digest_id", "left_semi"))
    write_once(used, f"{out_dir}/consumed/{key}")
    return Published(posted, selection, digest.digest_closures(chosen, replies))


def publish_digests(spark: SparkSession, articles: DataFrame, runs: DataFrame,
                    replies: DataFrame, providers: DataFrame, images: DataFrame | None,
                    uploads: DataFrame | None, out_dir: str,
                    seed: int = sampling.DEFAULT_SEED,
                    schedule: DataFrame | None = None) -> Published:
    """Make every scheduled digest; see the module docstring."""
    sched = snapshot(spark, schedule if schedule is not None else digest_schedule(replies),
                     "digest-schedule")
    run = schedule_key(sched)
    sched = not_posted(spark, sched, out_dir, run)
    complete = reply_coverage(replies, providers).filter("has_image").groupBy("digest_id").agg(
        F.max("n_ok").alias("n_complete"))
    due = snapshot(spark, sched.join(complete, "digest_id", "left").na.fill(0, ["n_complete"]),
                   "digests-due")
    slots = spark.createDataFrame([], SLOT_SCHEMA)
    consumed = consumption_log(spark, f"{out_dir}/consumed", exclude=run)
    for category, rule in sampling.DIGEST_RULES.items():
        pool = snapshot(spark, scheduled_pools(articles, runs, due, (category,)).drop("category"),
                        f"pool-{category}")
        if rule.pool.unused_only:
            pool = pool.join(consumed, "id", "left_anti")
        # All articles of a day are there for each of its digests.
        cards = pool.withColumns({"since": F.lit(0), "providers": F.lit(None).cast("array<string>")})
        turns = due.filter(F.col("category") == category).withColumn("started", F.lit(1))
        slots = slots.unionByName(
            draw_in_turn(cards, turns, rule, seed)
            .join(pool.select("id", F.col("title").alias("label"), "url", "has_text"), "id"))
    write_once(slots, f"{out_dir}/slots/{run}")
    all_slots = spark.read.schema(SLOT_SCHEMA).parquet(f"{out_dir}/slots/{run}")
    write_once(with_texts(all_slots, articles), f"{out_dir}/selection/{run}")
    selections = spark.read.schema(SELECTION_SCHEMA).parquet(f"{out_dir}/selection/{run}")
    return publish_round(spark, selections, replies, providers, images, uploads, out_dir,
                         run, seed)


def mark_consumed_articles(spark: SparkSession, articles: DataFrame, out_dir: str
                           ) -> DataFrame:
    """The article table with status ``V`` on every id in the consumption log."""
    logged = consumption_log(spark, f"{out_dir}/consumed").withColumn("_hit", F.lit(True))
    marked = articles.join(logged, "id", "left")
    return marked.withColumn("status", F.when(F.col("_hit"), F.lit("V"))
                             .otherwise(F.col("status"))).drop("_hit")


def publish_digests_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish every answered digest; write posts, the consumption log and run closures."""
    out_dir = scratch_path(spark, "publish")
    res = publish_digests(
        spark, tables.articles(spark, root), tables.runs(spark, root),
        tables.read_table(spark, root, "model_replies"),
        tables.read_table(spark, root, "ai_providers"),
        tables.read_table(spark, root, "image_replies"),
        tables.read_table(spark, root, "media_uploads"), out_dir)
    snapshot(spark, res.closures, "digest-run-closures")
    snapshot(spark, mark_consumed_articles(spark, tables.articles(spark, root), out_dir),
             "articles-after-publish")
    return res.posts


def digest_reach(pool_rows: DataFrame, selections: DataFrame, posts: DataFrame,
                 schedule: DataFrame) -> DataFrame:
    """Per day and category: pool articles, how many entered a posted digest, how many not.

    ``pool_rows`` come from ``scheduled_pools``; an article counts as reached
    when it was picked (blocked URLs excluded) for a posted digest of the
    same day and category.
    """
    posted = posts.select("digest_id").distinct().join(
        schedule.select("digest_id", "day", "category"), "digest_id")
    reached = (digest.drop_blocked_urls(selections).select("digest_id", "id")
               .join(posted, "digest_id").select("day", "category", "id").distinct()
               .withColumn("_reached", F.lit(True)))
    pool = pool_rows.select("day", "category", "id").distinct()
    return (pool.join(reached, ["day", "category", "id"], "left")
            .groupBy("day", "category")
            .agg(F.count(F.lit(1)).alias("n_pool"),
                 F.count("_reached").alias("n_reached"),
                 F.count(F.when(F.col("_reached").isNull(), 1)).alias("n_unused")))


def digest_reach_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish every answered digest, then report how much of each pool reached a post."""
    out_dir = scratch_path(spark, "publish-reach")
    replies = tables.read_table(spark, root, "model_replies")
    res = publish_digests(spark, tables.articles(spark, root), tables.runs(spark, root),
                          replies, tables.read_table(spark, root, "ai_providers"),
                          None, None, out_dir)
    sched = digest_schedule(replies)
    pools_all = scheduled_pools(tables.articles(spark, root), tables.runs(spark, root), sched,
                                tuple(sampling.DIGEST_RULES))
    return digest_reach(pools_all, res.selections, res.posts, sched)
