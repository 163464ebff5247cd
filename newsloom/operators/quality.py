"""Integrity rules of the article store: validation, the unique URL key, orphans.

Validation collects every failed rule of a row into a sorted reasons array,
so one pass over the table both splits valid rows from rejects and says why.
Duplicate ids and unknown runs need a view of other rows; both are computed
as aggregations and joins, never by looking rows up one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.sources import tables
from newsloom.sources.store import snapshot

# Column length limits of the article store, in Unicode characters.
ARTICLE_LIMITS = {"supply_channel": ("channel_too_long", 15),
                  "url": ("url_too_long", 512),
                  "status": ("status_too_long", 1),
                  "text": ("text_too_long", 50_000),
                  "topic": ("topic_too_long", 512)}

# Site whose article URLs carry a numeric key that must be unique in the store.
URL_KEY_PREFIX = "https://tvnieuws.example"
URL_KEY_PATTERN = r"/(\d{5,10})/"


def validate_articles(articles: DataFrame, runs: DataFrame) -> DataFrame:
    """All article columns plus ``reasons`` (sorted failed rules) and ``valid``."""
    id_counts = (articles.filter(F.col("id").isNotNull()).groupBy("id")
                 .agg(F.count(F.lit(1)).alias("_n")))
    run_ids = runs.select(F.col("id").alias("run_id"), F.lit(True).alias("_run_ok")).distinct()
    joined = articles.join(id_counts, "id", "left").join(run_ids, "run_id", "left")
    checks = [F.when(F.col("id").isNull(), F.lit("id_null")),
              F.when(F.col("run_id").isNull(), F.lit("run_id_null")),
              F.when(F.col("_n") > 1, F.lit("duplicate_id")),
              F.when(F.col("run_id").isNotNull() & F.col("_run_ok").isNull(),
                     F.lit("unknown_run"))]
    for col, (reason, limit) in ARTICLE_LIMITS.items():
        checks.append(F.when(F.length(col) > limit, F.lit(reason)))
    reasons = F.array_sort(F.array_compact(F.array(*checks)))
    return (joined.withColumn("reasons", reasons)
            .withColumn("valid", F.size("reasons") == 0)
            .drop("_n", "_run_ok"))


def validate_articles_job(spark: SparkSession, root: str) -> DataFrame:
    """Split stored articles into valid rows and rejects; write both, report per row."""
    checked = validate_articles(tables.articles(spark, root), tables.runs(spark, root))
    stored = snapshot(spark, checked, "article-validation")
    article_cols = tables.SCHEMAS["news_articles"].fieldNames()
    snapshot(spark, stored.filter("valid").select(*article_cols), "articles-valid")
    snapshot(spark, stored.filter(~F.col("valid")).select(*article_cols, "reasons"),
             "articles-quarantine")
    return stored.select("id", "valid", "reasons")


def url_key(url) -> F.Column:
    """The numeric key of a keyed-site URL, else NULL."""
    key = F.nullif(F.regexp_extract(url, URL_KEY_PATTERN, 1), F.lit(""))
    return F.when(url.startswith(URL_KEY_PREFIX), key)


def dedup_by_url_key(articles: DataFrame) -> DataFrame:
    """``kept`` is false for a keyed row when a row with the same key has a smaller id.

    Keyless rows bypass the shuffle entirely; keyed rows are ranked per key.
    """
    with_key = articles.select("id", url_key(F.col("url")).alias("url_key"))
    keyless = (with_key.filter(F.col("url_key").isNull())
               .select("id", "url_key", F.lit(True).alias("kept")))
    keyed = with_key.filter(F.col("url_key").isNotNull())
    first = keyed.groupBy("url_key").agg(F.min("id").alias("_min"))
    keyed = (keyed.join(first, "url_key")
             .select("id", "url_key", (F.col("id") <= F.col("_min")).alias("kept")))
    return keyless.unionByName(keyed)


def dedup_by_url_key_job(spark: SparkSession, root: str) -> DataFrame:
    return dedup_by_url_key(tables.articles(spark, root))


def url_key_conflicts(articles: DataFrame) -> DataFrame:
    """Keys held by two or more rows, with row and URL counts and the kept id."""
    keyed = (articles.select("id", "url", url_key(F.col("url")).alias("url_key"))
             .filter(F.col("url_key").isNotNull()))
    return (keyed.groupBy("url_key")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("id").alias("kept_id"),
                 F.countDistinct("url").alias("n_urls"))
            .filter(F.col("n_rows") >= 2))


def url_key_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return url_key_conflicts(tables.articles(spark, root))


def orphan_articles(articles: DataFrame, runs: DataFrame) -> DataFrame:
    """Run ids referenced by articles but missing from the run table."""
    missing = articles.join(runs.select(F.col("id").alias("run_id")), "run_id",
                          "left_anti")
    return (missing.groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("n_articles"),
                 F.min("pub_date").alias("first_pub"), F.max("pub_date").alias("last_pub")))


def orphan_articles_job(spark: SparkSession, root: str) -> DataFrame:
    return orphan_articles(tables.articles(spark, root), tables.runs(spark, root))


def first_per_key(df: DataFrame, key: str, order: list) -> DataFrame:
    """The first row per key in ``order`` (a top-1 per group)."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn <= 1").drop("_rn")


VALIDATE_ARTICLES_SQL = """
WITH c AS (SELECT id, count(*) AS n FROM news_articles WHERE id IS NOT NULL GROUP BY id),
r AS (SELECT DISTINCT id FROM crawl_runs)
SELECT a.id, len(x.reasons) = 0 AS valid, x.reasons
FROM news_articles a LEFT JOIN c ON a.id = c.id LEFT JOIN r ON a.run_id = r.id,
LATERAL (SELECT list_sort(list_filter([
    CASE WHEN a.id IS NULL THEN 'id_null' END,
    CASE WHEN a.run_id IS NULL THEN 'run_id_null' END,
    CASE WHEN c.n > 1 THEN 'duplicate_id' END,
    CASE WHEN a.run_id IS NOT NULL AND r.id IS NULL THEN 'unknown_run' END,
    CASE WHEN length(a.supply_channel) > 15 THEN 'channel_too_long' END,
    CASE WHEN length(a.url) > 512 THEN 'url_too_long' END,
    CASE WHEN length(a.status) > 1 THEN 'status_too_long' END,
    CASE WHEN length(a.text) > 50000 THEN 'text_too_long' END,
    CASE WHEN length(a.topic) > 512 THEN 'topic_too_long' END], lambda x: x IS NOT NULL))
  AS reasons) x
"""

_KEY_SQL = ("CASE WHEN starts_with(url, 'https://tvnieuws.example') "
            "THEN nullif(regexp_extract(url, '/(\\d{5,10})/', 1), '') END")

DEDUP_BY_URL_KEY_SQL = f"""
WITH k AS (SELECT id, {_KEY_SQL} AS url_key FROM news_articles)
SELECT id, url_key,
       url_key IS NULL OR id <= min(id) OVER (PARTITION BY url_key) AS kept
FROM k
"""

URL_KEY_CONFLICTS_SQL = f"""
WITH k AS (SELECT id, url, {_KEY_SQL} AS url_key FROM news_articles)
SELECT url_key, count(*) AS n_rows, min(id) AS kept_id, count(DISTINCT url) AS n_urls
FROM k WHERE url_key IS NOT NULL GROUP BY url_key HAVING count(*) >= 2
"""

ORPHAN_ARTICLES_SQL = """
SELECT run_id, count(*) AS n_articles, min(pub_date) AS first_pub, max(pub_date) AS last_pub
FROM news_articles a WHERE NOT EXISTS (SELECT 1 FROM crawl_runs r WHERE r.id = a.run_id)
GROUP BY run_id
"""
