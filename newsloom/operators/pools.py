"""Candidate pools for the daily digests.

Each pool inner-joins the stored articles to the run that collected them and
keeps one category's rows, dated by publication day. Pools stay narrow (no
article text): ranking works on small rows and the text is joined back only
for the handful of rows a digest selects.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.text import host_of, starts_any
from newsloom.sources import tables

POOL_COLUMNS = ["day", "id", "run_id", "url", "pub_date", "title", "start_datetime"]


@dataclass(frozen=True)
class PoolRule:
    """Which stored articles may enter one category's digest."""

    category: str
    channels: tuple[str, ...]
    unused_only: bool = True
    url_prefixes: tuple[str, ...] = ()
    url_excluded_prefixes: tuple[tuple[str, str], ...] = ()
    title_excluded_prefix: str | None = None
    require_title: bool = False

    def article_filter(self) -> Column:
        a = F.col
        cond = a("supply_channel").isin(*self.channels) & a("pub_date").isNotNull()
        if self.unused_only:
            cond = cond & a("status").isNull()
        if self.require_title:
            cond = cond & a("title").isNotNull()
        if self.title_excluded_prefix:
            cond = cond & ~F.coalesce(a("title").startswith(self.title_excluded_prefix),
                                      F.lit(False))
        if self.url_prefixes:
            url_ok = F.lit(False)
            for p in self.url_prefixes:
                ok = a("url").startswith(p)
                for base, bad in self.url_excluded_prefixes:
                    if base == p:
                        ok = ok & ~a("url").startswith(bad)
                url_ok = url_ok | ok
            cond = cond & F.coalesce(url_ok, F.lit(False))
        return cond


# General news: unused 'Nieuws' articles of the three sites, no early-morning
# briefings ('Wekdienst ...'), and no sport section of the TV site.
RECENT = PoolRule(
    category="Nieuws",
    channels=("Nieuws",),
    require_title=True,
    title_excluded_prefix="Wekdienst",
    url_prefixes=("https://omroep.example", "https://www.regio-omroep.example",
                  "https://tvnieuws.example/nieuws/"),
    url_excluded_prefixes=(("https://tvnieuws.example/nieuws/",
                            "https://tvnieuws.example/nieuws/sport/"),),
)

# Sport: the four sport channels; consumed articles stay eligible.
SPORT = PoolRule(category="Sport",
                 channels=("Sport", "Voetbal", "Wielrennen", "Schaatsen"),
                 unused_only=False)

# Entertainment: unused 'Entertainment' articles of any host.
ENTERTAINMENT = PoolRule(category="Entertainment", channels=("Entertainment",))

POOL_RULES = {r.category: r for r in (RECENT, SPORT, ENTERTAINMENT)}


def article_pool(articles: DataFrame, runs: DataFrame, rule: PoolRule,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Pool rows of one category: ``day`` plus the pool columns (and ``keep``)."""
    cols = ["id", "run_id", "url", "pub_date", "title", *keep]
    filtered = articles.filter(rule.article_filter()).select(*dict.fromkeys(cols))
    run_starts = runs.select(F.col("id").alias("run_id"), "start_datetime")
    joined = filtered.join(run_starts, "run_id")
    return joined.select(F.to_date("pub_date").alias("day"), "id", "run_id", "url",
                         "pub_date", "title", "start_datetime", *keep)


def recent_pool(articles: DataFrame, runs: DataFrame) -> DataFrame:
    return article_pool(articles, runs, RECENT)


def sport_pool(articles: DataFrame, runs: DataFrame) -> DataFrame:
    return article_pool(articles, runs, SPORT)


def entertainment_pool(articles: DataFrame, runs: DataFrame) -> DataFrame:
    return article_pool(articles, runs, ENTERTAINMENT)


def _pool_job(spark: SparkSession, root: str, rule: PoolRule) -> DataFrame:
    return article_pool(tables.articles(spark, root), tables.runs(spark, root), rule)


def recent_pool_job(spark: SparkSession, root: str) -> DataFrame:
    """Per day, unused general-news articles of the three sites."""
    return _pool_job(spark, root, RECENT)


def sport_pool_job(spark: SparkSession, root: str) -> DataFrame:
    """Per day, sport-channel articles, consumed or not."""
    return _pool_job(spark, root, SPORT)


def entertainment_pool_job(spark: SparkSession, root: str) -> DataFrame:
    """Per day, unused entertainment articles of any host."""
    return _pool_job(spark, root, ENTERTAINMENT)


def daily_pool_sizes(articles: DataFrame, runs: DataFrame) -> DataFrame:
    """Per category and day: pool rows, unused rows and distinct feeding hosts.

    The rules take different channels, so an article enters one pool at most
    and one scan serves all of them.
    """
    category = F.coalesce(*(F.when(rule.article_filter(), F.lit(rule.category))
                            for rule in POOL_RULES.values()))
    channels = {c for rule in POOL_RULES.values() for c in rule.channels}
    pooled = (articles.filter(F.col("supply_channel").isin(*sorted(channels)))
              .select(category.alias("category"), F.to_date("pub_date").alias("day"),
                      "run_id", "url", "status")
              .filter(F.col("category").isNotNull())
              .join(runs.select(F.col("id").alias("run_id")), "run_id"))
    return (pooled.groupBy("category", "day")
            .agg(F.count(F.lit(1)).alias("pool_rows"),
                 F.count(F.when(F.col("status").isNull(), 1)).alias("unused_rows"),
                 F.countDistinct(host_of(F.col("url"))).alias("n_hosts")))


def daily_pool_sizes_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_pool_sizes(tables.articles(spark, root), tables.runs(spark, root))


_POOL_SQL_BASE = """
SELECT CAST(a.pub_date AS DATE) AS day, a.id, a.run_id, a.url, a.pub_date, a.title,
       r.start_datetime
FROM news_articles a JOIN crawl_runs r ON a.run_id = r.id
WHERE a.pub_date IS NOT NULL AND {cond}
"""

RECENT_POOL_SQL = _POOL_SQL_BASE.format(cond="""a.status IS NULL
  AND a.supply_channel = 'Nieuws' AND a.title IS NOT NULL
  AND NOT starts_with(a.title, 'Wekdienst')
  AND (starts_with(a.url, 'https://omroep.example')
       OR starts_with(a.url, 'https://www.regio-omroep.example')
       OR (starts_with(a.url, 'https://tvnieuws.example/nieuws/')
           AND NOT starts_with(a.url, 'https://tvnieuws.example/nieuws/sport/')))""")

SPORT_POOL_SQL = _POOL_SQL_BASE.format(
    cond="a.supply_channel IN ('Sport', 'Voetbal', 'Wielrennen', 'Schaatsen')")

ENTERTAINMENT_POOL_SQL = _POOL_SQL_BASE.format(
    cond="a.supply_channel = 'Entertainment' AND a.status IS NULL")

DAILY_POOL_SIZES_SQL = f"""
WITH p AS (
  SELECT 'Nieuws' AS category, day, id FROM ({RECENT_POOL_SQL})
  UNION ALL SELECT 'Sport', day, id FROM ({SPORT_POOL_SQL})
  UNION ALL SELECT 'Entertainment', day, id FROM ({ENTERTAINMENT_POOL_SQL})
)
SELECT p.category, p.day, count(*) AS pool_rows,
       count(*) FILTER (WHERE a.status IS NULL) AS unused_rows,
       count(DISTINCT CASE WHEN strpos(a.url, '://') > 0
             THEN lower(split_part(substr(a.url, strpos(a.url, '://') + 3), '/', 1)) END)
         AS n_hosts
FROM p JOIN news_articles a ON a.id = p.id
GROUP BY p.category, p.day
"""
