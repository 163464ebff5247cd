"""Monitoring aggregates over the stores: counts, sketches, lags and success rates.

All of these are single ``groupBy`` aggregations whose partial aggregates are
combined map-side, so hot groups (one listing URL is a tenth of all fetches,
one run a tenth of all articles) cost no more shuffle than cold ones.
Approximate counts and quantiles use Spark's mergeable sketches
(HyperLogLog++ and the Greenwald-Khanna summary).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.text import host_of, norm_title
from newsloom.sources import tables


def channel_daily_counts(articles: DataFrame) -> DataFrame:
    """Per publication day, host and channel: rows, consumed rows, distinct URLs."""
    return (articles.groupBy(F.to_date("pub_date").alias("day"),
                             host_of(F.col("url")).alias("host"), "supply_channel")
            .agg(F.count(F.lit(1)).alias("n_articles"),
                 F.count(F.when(F.col("status") == "V", 1)).alias("n_consumed"),
                 F.countDistinct("url").alias("n_urls")))


def channel_daily_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return channel_daily_counts(tables.articles(spark, root))


def distinct_urls_approx(articles: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct URLs per host and day."""
    return (articles.groupBy(host_of(F.col("url")).alias("host"),
                             F.to_date("pub_date").alias("day"))
            .agg(F.approx_count_distinct("url", rsd).alias("approx_urls")))


def distinct_urls_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_urls_approx(tables.articles(spark, root))


def article_length_quantiles(articles: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of text length per host.

    ``percentile_approx`` with accuracy A has a rank error of at most n / A.
    """
    lengths = articles.filter(F.col("text").isNotNull()).select(
        host_of(F.col("url")).alias("host"), F.length("text").alias("len"))
    q = F.percentile_approx("len", [0.25, 0.5, 0.75, 0.99], accuracy)
    agg = lengths.groupBy("host").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("host", "n", *[F.col("_q")[i].cast("int").alias(name)
                                     for i, name in enumerate(["p25", "p50", "p75", "p99"])])


def article_length_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return article_length_quantiles(tables.articles(spark, root))


def title_repeats_across_hosts(articles: DataFrame) -> DataFrame:
    """Normalised titles published on one day by two or more hosts."""
    rows = (articles.filter(F.col("title").isNotNull() & F.col("pub_date").isNotNull())
            .select(F.to_date("pub_date").alias("day"), norm_title(F.col("title")).alias("norm"),
                    host_of(F.col("url")).alias("host"), "id"))
    return (rows.groupBy("day", "norm")
            .agg(F.countDistinct("host").alias("n_hosts"), F.count(F.lit(1)).alias("n_articles"),
                 F.min("id").alias("min_id"))
            .filter(F.col("n_hosts") >= 2))


def title_repeats_across_hosts_job(spark: SparkSession, root: str) -> DataFrame:
    return title_repeats_across_hosts(tables.articles(spark, root))


def source_publication_lag(articles: DataFrame, runs: DataFrame) -> DataFrame:
    """Per collect action and run day: how long after publication articles were collected."""
    a = articles.filter(F.col("pub_date").isNotNull()).select("run_id", "pub_date")
    r = runs.select(F.col("id").alias("run_id"), "action", "start_datetime")
    joined = a.join(r, "run_id")
    lag_s = F.timestamp_diff("MICROSECOND", F.col("pub_date"),
                             F.col("start_datetime")) / F.lit(1_000_000.0)
    day = F.to_date("start_datetime")
    return (joined.select("action", day.alias("day"), lag_s.alias("lag"),
                          (F.to_date("pub_date") < day).alias("late"))
            .groupBy("action", "day")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("lag").alias("mean_lag_s"),
                 F.max("lag").alias("max_lag_s"),
                 F.count(F.when(F.col("late"), 1)).alias("n_late")))


def source_publication_lag_job(spark: SparkSession, root: str) -> DataFrame:
    return source_publication_lag(tables.articles(spark, root), tables.runs(spark, root))


def usable_reply():
    """A generation reply with status 200 and non-empty content."""
    return ((F.col("http_status") == 200) & F.col("content").isNotNull()
            & (F.col("content") != ""))


def provider_success_rates(replies: DataFrame) -> DataFrame:
    """Per provider and reply day: distinct calls, usable replies, rate, digests."""
    distinct = replies.distinct()
    return (distinct.groupBy("provider", F.to_date("replied_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_calls"),
                 F.count(F.when(usable_reply(), 1)).alias("n_ok"),
                 F.countDistinct("digest_id").alias("n_digests"))
            .select("provider", "day", "n_calls", "n_ok",
                    (F.col("n_ok") / F.col("n_calls")).alias("ok_rate"), "n_digests"))


def provider_success_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return provider_success_rates(tables.read_table(spark, root, "model_replies"))


def crawl_status_summary(pages: DataFrame) -> DataFrame:
    """Per source, kind, fetch day and status: fetches, empty bodies and the group's ok share."""
    ok = (F.col("http_status") == 200) & F.col("html").isNotNull()
    per_status = (pages.select("source", "kind", F.to_date("fetched_at").alias("day"),
                               "http_status", F.col("html").isNull().alias("no_html"),
                               ok.alias("ok"))
                  .groupBy("source", "kind", "day", "http_status")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.count(F.when(F.col("no_html"), 1)).alias("n_no_html"),
                       F.count(F.when(F.col("ok"), 1)).alias("_ok")))
    # The group totals come from the per-status rows, a small aggregate joined
    # back on its own keys.
    totals = (per_status.groupBy("source", "kind", "day")
              .agg((F.sum("_ok") / F.sum("n")).alias("ok_share")))
    return (per_status.join(totals, ["source", "kind", "day"])
            .select("source", "kind", "day", "http_status", "n", "n_no_html", "ok_share"))


def crawl_status_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return crawl_status_summary(tables.pages(spark, root))


def refetch_counts(pages: DataFrame) -> DataFrame:
    """Article URLs fetched at least twice: fetch counts, span, distinct versions, ok fetches."""
    art = pages.filter(F.col("kind") == "article").select(
        "url", "fetched_at", "http_status", F.md5("html").alias("_h"),
        F.col("html").isNotNull().alias("_has"))
    return (art.groupBy("url")
            .agg(F.count(F.lit(1)).alias("n_fetches"),
                 F.min("fetched_at").alias("first_fetch"),
                 F.max("fetched_at").alias("last_fetch"),
                 F.countDistinct(F.when(F.col("_has"), F.col("_h"))).alias("n_versions"),
                 F.count(F.when(F.col("http_status") == 200, 1)).alias("n_ok"))
            .filter(F.col("n_fetches") >= 2))


def refetch_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return refetch_counts(tables.pages(spark, root))


_HOST_SQL = ("CASE WHEN strpos(url, '://') > 0 THEN "
             "lower(split_part(substr(url, strpos(url, '://') + 3), '/', 1)) END")

CHANNEL_DAILY_COUNTS_SQL = f"""
SELECT CAST(pub_date AS DATE) AS day, {_HOST_SQL} AS host, supply_channel,
       count(*) AS n_articles, count(*) FILTER (WHERE status = 'V') AS n_consumed,
       count(DISTINCT url) AS n_urls
FROM news_articles GROUP BY 1, 2, 3
"""

TITLE_REPEATS_ACROSS_HOSTS_SQL = f"""
WITH t AS (
  SELECT CAST(pub_date AS DATE) AS day, id, {_HOST_SQL} AS host,
         regexp_replace(regexp_replace(lower(title), '[\\s\\pZ\\x{{85}}\\x{{0b}}]+', ' ', 'g'), '^ | $', '', 'g') AS norm
  FROM news_articles WHERE title IS NOT NULL AND pub_date IS NOT NULL)
SELECT day, norm, count(DISTINCT host) AS n_hosts, count(*) AS n_articles, min(id) AS min_id
FROM t GROUP BY day, norm HAVING count(DISTINCT host) >= 2
"""

SOURCE_PUBLICATION_LAG_SQL = """
WITH j AS (
  SELECT r.action, CAST(r.start_datetime AS DATE) AS day,
         (epoch_us(r.start_datetime) - epoch_us(a.pub_date)) / 1000000.0 AS lag,
         CAST(a.pub_date AS DATE) < CAST(r.start_datetime AS DATE) AS late
  FROM news_articles a JOIN crawl_runs r ON a.run_id = r.id WHERE a.pub_date IS NOT NULL)
SELECT action, day, count(*) AS n, avg(lag) AS mean_lag_s, max(lag) AS max_lag_s,
       count(*) FILTER (WHERE late) AS n_late
FROM j GROUP BY action, day
"""

PROVIDER_SUCCESS_RATES_SQL = """
WITH d AS (SELECT DISTINCT * FROM model_replies)
SELECT provider, CAST(replied_at AS DATE) AS day, count(*) AS n_calls,
       count(*) FILTER (WHERE http_status = 200 AND content IS NOT NULL AND content <> '') AS n_ok,
       (count(*) FILTER (WHERE http_status = 200 AND content IS NOT NULL AND content <> ''))
         / count(*) AS ok_rate,
       count(DISTINCT digest_id) AS n_digests
FROM d GROUP BY 1, 2
"""

CRAWL_STATUS_SUMMARY_SQL = """
WITH g AS (
  SELECT source, kind, CAST(fetched_at AS DATE) AS day, http_status, count(*) AS n,
         count(*) FILTER (WHERE html IS NULL) AS n_no_html,
         count(*) FILTER (WHERE http_status = 200 AND html IS NOT NULL) AS ok
  FROM crawl_pages GROUP BY 1, 2, 3, 4)
SELECT source, kind, day, http_status, n, n_no_html,
       sum(ok) OVER (PARTITION BY source, kind, day) / sum(n) OVER (PARTITION BY source, kind, day)
         AS ok_share
FROM g
"""

REFETCH_COUNTS_SQL = """
SELECT url, count(*) AS n_fetches, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch,
       count(DISTINCT html) AS n_versions, count(*) FILTER (WHERE http_status = 200) AS n_ok
FROM crawl_pages WHERE kind = 'article' GROUP BY url HAVING count(*) >= 2
"""
