"""Trending terms recorded by runs: first terms, daily counts, top terms and joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.functions.text import ustrip
from newsloom.operators.changes import apply_updates
from newsloom.sources import tables


def normalise_term(c: Column) -> Column:
    """Lower-cased, stripped term without a leading ``#``."""
    return F.regexp_replace(ustrip(F.lower(c)), r"^#", "")


def first_trends(trends: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` trends per run, lowest ids first (a top-n per run)."""
    w = Window.partitionBy("run_id").orderBy("id")
    return (trends.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= F.lit(n))
            .select("run_id", "rank", "id", "trend_text"))


def first_trends_job(spark: SparkSession, root: str) -> DataFrame:
    return first_trends(tables.trends(spark, root))


def trend_daily_counts(trends: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run-start day and normalised term: how many records and distinct runs."""
    run_days = runs.select(F.col("id").alias("run_id"),
                           F.to_date("start_datetime").alias("day"))
    terms = (trends.select("run_id", normalise_term(F.col("trend_text")).alias("term"))
             .filter(F.length("term") > 0))
    joined = terms.join(run_days, "run_id")
    return (joined.groupBy("day", "term")
            .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("run_id").alias("n_runs")))


def trend_daily_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return trend_daily_counts(tables.trends(spark, root), tables.runs(spark, root))


def top_trends(daily: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recorded terms per day, ties broken by term."""
    w = Window.partitionBy("day").orderBy(F.col("n").desc(), F.col("term").asc())
    return (daily.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= F.lit(n))
            .select("day", "rank", "term", "n"))


def top_trends_job(spark: SparkSession, root: str) -> DataFrame:
    return top_trends(trend_daily_counts_job(spark, root))


def trend_summaries(trends: DataFrame, articles: DataFrame, runs: DataFrame,
                    run_ids: DataFrame | None = None) -> DataFrame:
    """Trend text with the non-null summaries of articles whose ``run_id`` equals the trend id.

    This keeps the store's historical join rule (trend id to article run id).
    ``run_ids`` is a one-column frame ``id`` of requested runs; None means every run.
    """
    wanted = runs.select("id") if run_ids is None else run_ids.select("id").distinct()
    wanted = wanted.join(runs.select("id"), "id", "left_semi")
    t = trends.join(wanted.withColumnRenamed("id", "run_id"), "run_id", "left_semi")
    a = (articles.filter(F.col("summary").isNotNull())
         .select(F.col("run_id").alias("trend_id"), F.col("id").alias("article_id"),
                 "summary"))
    return (a.join(t.select(F.col("id").alias("trend_id"), "run_id", "trend_text"),
                        "trend_id")
            .select("trend_id", "run_id", "trend_text", "article_id", "summary"))


def trend_summaries_job(spark: SparkSession, root: str) -> DataFrame:
    return trend_summaries(tables.trends(spark, root), tables.articles(spark, root),
                           tables.runs(spark, root))


def trending_articles(trends: DataFrame, articles: DataFrame,
                      predicate: Column | None = None) -> DataFrame:
    """Every trend paired with every non-null-text article of the same run, then filtered."""
    t = trends.select(F.col("id").alias("trend_id"), "run_id", "trend_text")
    a = (articles.filter(F.col("text").isNotNull())
         .select(F.col("id").alias("article_id"), "run_id", "text"))
    joined = a.join(t, "run_id").select("trend_id", "article_id", "run_id",
                                                "trend_text", "text")
    return joined.filter(predicate) if predicate is not None else joined


def trending_articles_job(spark: SparkSession, root: str) -> DataFrame:
    return trending_articles(tables.trends(spark, root), tables.articles(spark, root))


WORD = r"[\p{L}\p{N}]+"


def day_terms(trends: DataFrame, runs: DataFrame) -> DataFrame:
    """``day, term, phrase, n_words``: each day's normalised terms as word phrases."""
    run_days = runs.select(F.col("id").alias("run_id"),
                           F.to_date("start_datetime").alias("day"))
    terms = (trends.select("run_id", normalise_term(F.col("trend_text"))
                                       .alias("term")).join(run_days, "run_id")
             .select("day", "term").distinct()
             .withColumn("_w", F.regexp_extract_all(F.lower("term"), F.lit(WORD), F.lit(0))))
    return (terms.filter(F.size("_w") > 0)
            .select("day", "term", F.array_join("_w", " ").alias("phrase"),
                    F.size("_w").alias("n_words")))


def trend_article_matches(terms: DataFrame, articles: DataFrame) -> DataFrame:
    """Per day and term: how many articles of that publication day mention the term.

    A term is mentioned when its words occur consecutively among the words
    of the article's title and text (lower-cased runs of letters or digits).
    Every article meets one row, with all terms of its day. Only terms whose
    first word is among the article's words are looked for in its text, and only
    mentions are shuffled.
    """
    by_day = terms.groupBy("day").agg(
        F.collect_list(F.struct("term", "phrase", F.split_part("phrase", F.lit(" "), F.lit(1)).alias("first")))
        .alias("_terms"))
    words = F.regexp_extract_all(
        F.lower(F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("text", F.lit("")))),
        F.lit(WORD), F.lit(0))
    docs = (articles.filter(F.col("pub_date").isNotNull())
            .select("id", F.to_date("pub_date").alias("day"), words.alias("_w"))
            .join(by_day, "day")
            .select("id", "day", "_terms",
                    F.array_intersect("_w", F.transform("_terms", lambda t: t["first"])).alias("_first"),
                    F.concat(F.lit(" "), F.array_join("_w", " "), F.lit(" ")).alias("_text")))
    mentioned = F.filter("_terms", lambda t: F.array_contains("_first", t["first"]) & F.contains(
        F.col("_text"), F.concat(F.lit(" "), t["phrase"], F.lit(" "))))
    return (docs.select("id", "day", F.explode(mentioned).alias("_t"))
            .groupBy("day", F.col("_t.term").alias("term"))
            .agg(F.countDistinct("id").alias("n_articles")))


def trend_article_matches_job(spark: SparkSession, root: str) -> DataFrame:
    """How many articles of each day mention each of that day's trend terms."""
    return trend_article_matches(day_terms(tables.trends(spark, root), tables.runs(spark, root)),
                                 tables.articles(spark, root))


def apply_trend_changes(trends: DataFrame, inserts: DataFrame, updates: DataFrame) -> DataFrame:
    """Overwrite ``trend_text`` of existing ids from ``updates`` and add ``inserts``.

    Unknown update ids change nothing; no stored row is lost.
    """
    updated = apply_updates(trends.select("id", "run_id", "trend_text"), updates, "id", ["trend_text"])
    return updated.unionByName(inserts.select("id", "run_id", "trend_text"))


FIRST_TRENDS_SQL = """
SELECT run_id, CAST(rank AS INTEGER) AS rank, id, trend_text FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY id) AS rank FROM trend_terms)
WHERE rank <= 10
"""

TREND_DAILY_COUNTS_SQL = """
WITH t AS (
  SELECT run_id, regexp_replace(
      regexp_replace(lower(trend_text), '^[\\s\\pZ\\x{85}\\x{0b}]+|[\\s\\pZ\\x{85}\\x{0b}]+$', '', 'g'), '^#', '') AS term
  FROM trend_terms)
SELECT CAST(r.start_datetime AS DATE) AS day, t.term, count(*) AS n,
       count(DISTINCT t.run_id) AS n_runs
FROM t JOIN crawl_runs r ON t.run_id = r.id
WHERE length(t.term) > 0
GROUP BY 1, 2
"""

TOP_TRENDS_SQL = f"""
SELECT day, CAST(rank AS INTEGER) AS rank, term, n FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, term) AS rank
  FROM ({TREND_DAILY_COUNTS_SQL}))
WHERE rank <= 10
"""

TREND_SUMMARIES_SQL = """
SELECT t.id AS trend_id, t.run_id, t.trend_text, a.id AS article_id, a.summary
FROM trend_terms t JOIN news_articles a ON t.id = a.run_id
JOIN crawl_runs r ON t.run_id = r.id
WHERE a.summary IS NOT NULL
"""

TRENDING_ARTICLES_SQL = """
SELECT t.id AS trend_id, a.id AS article_id, t.run_id, t.trend_text, a.text
FROM trend_terms t JOIN news_articles a ON t.run_id = a.run_id
WHERE a.text IS NOT NULL
"""
