"""Reproducible per-day digest selection: quota draws, backfill and slots.

A digest takes up to ``quota`` random articles per site prefix (the quota
draw), tops the draw up to ``size`` rows with random articles of the whole
day pool, which may repeat a quota pick (the backfill), and shuffles the
union into numbered slots.

Every draw is ``row_number`` over a seeded md5 order key, filtered by a
literal bound. With a literal bound Spark plans a ``WindowGroupLimit`` that
keeps only the top rows per group inside each map task before the shuffle,
so a day holding a third of all articles still moves only a few rows per
task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.functions.hashing import order_key
from newsloom.operators import pools
from newsloom.session import checkpoint_root
from newsloom.sources import tables

DEFAULT_SEED = 42


@dataclass(frozen=True)
class DigestRule:
    """How one category's digest is drawn from its pool."""

    pool: pools.PoolRule
    sources: tuple[str, ...]
    quota: int
    size: int = 6


# Site prefixes with a quota of their own, per digest category.
RECENT_DIGEST = DigestRule(pools.RECENT, ("https://tvnieuws", "https://omroep.example",
                                          "https://www.regio-omroep.example"), quota=2)
SPORT_DIGEST = DigestRule(pools.SPORT, ("https://tvnieuws", "https://omroep.example",
                                        "https://www.regio-omroep.example"), quota=2)
ENTERTAINMENT_DIGEST = DigestRule(pools.ENTERTAINMENT,
                                  ("https://tvnieuws", "https://omroep.example"), quota=3)

DIGEST_RULES = {"Nieuws": RECENT_DIGEST, "Sport": SPORT_DIGEST,
                "Entertainment": ENTERTAINMENT_DIGEST}


def source_of(url_col, prefixes: tuple[str, ...]):
    """The first listed prefix the URL starts with, else NULL."""
    expr = None
    for p in prefixes:
        cond = url_col.startswith(p)
        expr = F.when(cond, F.lit(p)) if expr is None else expr.when(cond, F.lit(p))
    return expr


def quota_sample(pool: DataFrame, sources: tuple[str, ...], quota: int,
                 seed: int = DEFAULT_SEED, by: tuple[str, ...] = ("day",)) -> DataFrame:
    """Up to ``quota`` distinct random rows per group and site prefix."""
    tagged = (pool.select(*by, "id", source_of(F.col("url"), sources).alias("source"))
              .filter(F.col("source").isNotNull()))
    w = Window.partitionBy(*by, "source").orderBy(
        order_key(seed, "quota", *by, "source", "id"), "id")
    return (tagged.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") <= F.lit(quota))
            .select(*by, "source", "id"))


def backfill(pool: DataFrame, drawn: DataFrame, size: int = 6, seed: int = DEFAULT_SEED,
             by: tuple[str, ...] = ("day",)) -> DataFrame:
    """``min(size - c, N)`` distinct random rows of the whole group pool.

    ``c`` is the number of rows already drawn for the group, ``N`` the pool
    size. Picks may repeat drawn rows and rows of sites without a quota.
    """
    w = Window.partitionBy(*by).orderBy(order_key(seed, "backfill", *by, "id"), "id")
    ranked = (pool.select(*by, "id").withColumn("pick", F.row_number().over(w))
              .filter(F.col("pick") <= F.lit(size)))
    counts = drawn.groupBy(*by).agg(F.count(F.lit(1)).alias("_c"))
    return (ranked.join(counts, list(by), "left")
            .filter(F.col("pick") <= F.lit(size) - F.coalesce(F.col("_c"), F.lit(0)))
            .select(*by, "pick", "id"))


def draw_slots(pool: DataFrame, rule: DigestRule, seed: int = DEFAULT_SEED,
               by: tuple[str, ...] = ("day",)) -> DataFrame:
    """Quota draw plus backfill, shuffled into slots 1..k: ``*by, slot, id``."""
    drawn = quota_sample(pool, rule.sources, rule.quota, seed, by)
    extra = backfill(pool, drawn, rule.size, seed, by)
    union = (drawn.select(*by, "id", F.lit("quota").alias("origin"))
             .unionByName(extra.select(*by, "id", F.lit("backfill").alias("origin"))))
    w = Window.partitionBy(*by).orderBy(order_key(seed, "slot", *by, "origin", "id"),
                                        "origin", "id")
    return union.withColumn("slot", F.row_number().over(w)).select(*by, "slot", "id")


def attach_texts(slots: DataFrame, articles: DataFrame,
                 by: tuple[str, ...] = ("day",)) -> DataFrame:
    """Slots with the article's label (title), url and text (as ``summary``).

    A selection holds at most six rows per group. It is checkpointed (so its
    size check does not recompute the draws) and, when the check passes,
    broadcast: the article table with its texts is then streamed, not
    shuffled.
    """
    checkpoint_root(slots.sparkSession)
    slots = slots.checkpoint(eager=True)
    texts = articles.select("id", F.col("title").alias("label"), "url",
                            F.col("text").alias("summary"))
    return (texts.join(slots, "id")
            .select(*by, "slot", "id", "label", "url", "summary"))


def select_digest(pool: DataFrame, articles: DataFrame, rule: DigestRule,
                  seed: int = DEFAULT_SEED, by: tuple[str, ...] = ("day",)) -> DataFrame:
    """Quota draw plus backfill, shuffled into slots 1..k, with label, url and text."""
    return attach_texts(draw_slots(pool, rule, seed, by), articles, by)


def select_digest_for(articles: DataFrame, runs: DataFrame, rule: DigestRule,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    pool = pools.article_pool(articles, runs, rule.pool)
    return select_digest(pool, articles, rule, seed)


def category_selection(articles: DataFrame, runs: DataFrame, category: str,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """The digest selection of one category name; an unknown name is an error."""
    if category not in DIGEST_RULES:
        raise ValueError(f"unknown digest category {category!r}; "
                         f"expected one of {sorted(DIGEST_RULES)}")
    sel = select_digest_for(articles, runs, DIGEST_RULES[category], seed)
    return sel.select(F.lit(category).alias("category"), *sel.columns)


def quota_sample_job(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per day, up to two seeded random general-news articles per site."""
    pool = pools.recent_pool_job(spark, root)
    return quota_sample(pool, RECENT_DIGEST.sources, RECENT_DIGEST.quota, seed)


def backfill_job(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per day, the random top-up of the general-news quota draw to six rows."""
    pool = pools.recent_pool_job(spark, root)
    drawn = quota_sample(pool, RECENT_DIGEST.sources, RECENT_DIGEST.quota, seed)
    return backfill(pool, drawn, RECENT_DIGEST.size, seed)


def _select_job(spark: SparkSession, root: str, rule: DigestRule, seed: int) -> DataFrame:
    return select_digest_for(tables.articles(spark, root), tables.runs(spark, root),
                             rule, seed)


def select_recent_digest_job(spark: SparkSession, root: str,
                             seed: int = DEFAULT_SEED) -> DataFrame:
    """Per day, the general-news digest selection."""
    return _select_job(spark, root, RECENT_DIGEST, seed)


def select_sport_digest_job(spark: SparkSession, root: str,
                            seed: int = DEFAULT_SEED) -> DataFrame:
    """Per day, the sport digest selection."""
    return _select_job(spark, root, SPORT_DIGEST, seed)


def select_entertainment_digest_job(spark: SparkSession, root: str,
                                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Per day, the entertainment digest selection."""
    return _select_job(spark, root, ENTERTAINMENT_DIGEST, seed)


def category_pool_job(spark: SparkSession, root: str, category: str = "Nieuws",
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """The selection of one requested category, labelled with the category."""
    return category_selection(tables.articles(spark, root), tables.runs(spark, root),
                              category, seed)


def _key(seed: int, stage: str, *parts: str) -> str:
    inner = ", ".join([f"'{seed}'", f"'{stage}'", *parts])
    return f"md5(concat_ws(':', {inner}))"


def _case_source(prefixes: tuple[str, ...]) -> str:
    whens = " ".join(f"WHEN starts_with(url, '{p}') THEN '{p}'" for p in prefixes)
    return f"CASE {whens} END"


def quota_sample_sql(pool_sql: str, rule: DigestRule, seed: int = DEFAULT_SEED) -> str:
    return f"""
SELECT day, source, id FROM (
  SELECT day, source, id, row_number() OVER (PARTITION BY day, source ORDER BY
    {_key(seed, 'quota', 'CAST(day AS VARCHAR)', 'source', 'CAST(id AS VARCHAR)')}, id) AS rn
  FROM (SELECT day, id, {_case_source(rule.sources)} AS source FROM ({pool_sql}))
  WHERE source IS NOT NULL)
WHERE rn <= {rule.quota}
"""


def backfill_sql(pool_sql: str, rule: DigestRule, seed: int = DEFAULT_SEED) -> str:
    return f"""
WITH ranked AS (
  SELECT day, id, row_number() OVER (PARTITION BY day ORDER BY
    {_key(seed, 'backfill', 'CAST(day AS VARCHAR)', 'CAST(id AS VARCHAR)')}, id) AS pick
  FROM ({pool_sql})),
c AS (SELECT day, count(*) AS c FROM ({quota_sample_sql(pool_sql, rule, seed)}) GROUP BY day)
SELECT r.day, r.pick, r.id FROM ranked r LEFT JOIN c ON r.day = c.day
WHERE r.pick <= {rule.size} - coalesce(c.c, 0)
"""


def select_digest_sql(pool_sql: str, rule: DigestRule, seed: int = DEFAULT_SEED) -> str:
    return f"""
WITH u AS (
  SELECT day, id, 'quota' AS origin FROM ({quota_sample_sql(pool_sql, rule, seed)})
  UNION ALL
  SELECT day, id, 'backfill' AS origin FROM ({backfill_sql(pool_sql, rule, seed)})),
s AS (
  SELECT day, id, row_number() OVER (PARTITION BY day ORDER BY
    {_key(seed, 'slot', 'CAST(day AS VARCHAR)', 'origin', 'CAST(id AS VARCHAR)')},
    origin, id) AS slot FROM u)
SELECT s.day, CAST(s.slot AS INTEGER) AS slot, s.id, a.title AS label, a.url,
       a.text AS summary
FROM s JOIN news_articles a ON a.id = s.id
"""


QUOTA_SAMPLE_SQL = quota_sample_sql(pools.RECENT_POOL_SQL, RECENT_DIGEST)
BACKFILL_SQL = backfill_sql(pools.RECENT_POOL_SQL, RECENT_DIGEST)
SELECT_RECENT_DIGEST_SQL = select_digest_sql(pools.RECENT_POOL_SQL, RECENT_DIGEST)
SELECT_SPORT_DIGEST_SQL = select_digest_sql(pools.SPORT_POOL_SQL, SPORT_DIGEST)
SELECT_ENTERTAINMENT_DIGEST_SQL = select_digest_sql(pools.ENTERTAINMENT_POOL_SQL,
                                                    ENTERTAINMENT_DIGEST)
CATEGORY_POOL_SQL = (f"SELECT 'Nieuws' AS category, * FROM ({SELECT_RECENT_DIGEST_SQL})")
