"""Collecting the regional site: pages queued from its listings become articles.

A collect run starts from one listing, news or sport, and every article it finds
belongs to that listing's channel, whatever its URL says. Links are judged one by
one, so a link that cannot be stored never blocks a later link to the same URL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.times import iso_to_local
from newsloom.operators import changes, extract
from newsloom.operators.quality import ARTICLE_LIMITS
from newsloom.plans.ingest import ARTICLE_COLUMNS, closing_events
from newsloom.session import scratch_path
from newsloom.sources import tables
from newsloom.sources.store import snapshot, write_once

SOURCE = "regio"


@dataclass(frozen=True)
class Collected:
    """Outputs of collecting."""
    articles: DataFrame  # one per URL, with the link it came from
    rejects: DataFrame   # links that cannot be stored or came too late, with reasons
    closures: DataFrame  # one closing event per collect run


def read_articles(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``page_id, title, text, kept_time`` of regional article pages; a null time is not fresh."""
    pages = snapshot(spark, extract.ok_pages(pages, "article", (SOURCE,)), "regional-pages")
    els = snapshot(spark, extract.page_elements(pages, keep=("source",)), "regional-elements")
    times = extract.meta_times(els).join(pages.select("page_id", F.to_date("fetched_at").alias("day")),
                                         "page_id").select(
        "page_id", "day", iso_to_local(F.col("published_raw")).alias("pub_time"),
        iso_to_local(F.col("modified_raw")).alias("mod_time"))
    return (extract.extract_titles(els, pages).join(extract.regio_bodies(els, pages), "page_id")
            .join(extract.keep_fresh(times), "page_id", "left"))


def judged_links(spark: SparkSession, links: DataFrame, pages: DataFrame, stored: DataFrame,
                 runs: DataFrame) -> DataFrame:
    """Article columns of every served regional link, with the ``reasons`` against storing it."""
    served = links.filter((F.col("source") == SOURCE) & F.col("page_id").isNotNull())
    wanted = served.select("page_id").distinct()
    # The same page may be read again for later links, but only pages with a link are parsed.
    found = read_articles(spark, pages.join(wanted, "page_id", "left_semi"))
    rows = served.join(found, "page_id").select(
        "url", "link_id", "run_id", "queued_at", F.col("category").alias("supply_channel"), "title", "text",
        F.col("kept_time").alias("pub_date"), F.lit("").alias("topic"), F.lit("").alias("summary"))
    known_urls = stored.filter(F.col("url").isNotNull()).select("url", F.lit(True).alias("_stored")).distinct()
    known_runs = runs.select(F.col("id").alias("run_id"), F.lit(True).alias("_run")).distinct()
    checks = [F.when(F.col("_stored").isNotNull(), "already_stored"),
              F.when(F.col("pub_date").isNull(), "not_fresh"),
              F.when(F.col("run_id").isNull(), "run_id_null"),
              F.when(F.col("run_id").isNotNull() & F.col("_run").isNull(), "unknown_run")]
    checks += [F.when(F.length(column) > limit, reason)
               for column, (reason, limit) in ARTICLE_LIMITS.items() if column in rows.columns]
    return (rows.join(known_urls, "url", "left").join(known_runs, "run_id", "left")
            .withColumn("reasons", F.array_sort(F.array_compact(F.array(*checks)))).drop("_stored", "_run"))


def collect_regional_news(spark: SparkSession, links: DataFrame, pages: DataFrame, stored: DataFrame,
                          runs: DataFrame, store: str, batch_key: str = "0") -> Collected:
    """Append one article per URL to ``store``: that of its earliest link that can be stored.

    Everything is written below ``store``. Repeating a batch returns what it
    wrote and adds nothing.
    """
    judged = snapshot(spark, judged_links(spark, links, pages, stored, runs), "regional-links")
    first = judged.filter(F.size("reasons") == 0).groupBy("url").agg(
        F.min(F.struct("queued_at", "link_id"))["link_id"].alias("link_id"))
    new = judged.join(first.select("link_id"), "link_id", "left_semi").select("link_id", *ARTICLE_COLUMNS)
    articles = changes.append_articles(spark, new, stored, f"{store}/articles", batch_key)
    rejects = (judged.join(first.select("link_id"), "link_id", "left_anti")
               .select("link_id", "url", "run_id", F.when(F.size("reasons") > 0, F.col("reasons"))
                       .otherwise(F.array(F.lit("later_link"))).alias("reasons")))
    write_once(rejects, f"{store}/rejects/batch={batch_key}")
    # A run is judged by what its links fetched, so runs whose fetches all failed close as failed.
    fetched = (links.filter(F.col("source") == SOURCE).select("run_id", "page_id", "queued_at")
               .join(pages.select("page_id", "http_status", "html", "fetched_at"), "page_id", "left")
               .withColumn("fetched_at", F.coalesce("fetched_at", "queued_at")))
    closures = closing_events(fetched, runs)
    write_once(closures, f"{store}/closures/batch={batch_key}")
    return Collected(articles, spark.read.schema(rejects.schema).parquet(f"{store}/rejects/batch={batch_key}"),
                     spark.read.schema(closures.schema).parquet(f"{store}/closures/batch={batch_key}"))


def collect_regional_news_job(spark: SparkSession, root: str) -> DataFrame:
    """New articles from the regional site's news and sport listings."""
    done = collect_regional_news(
        spark, tables.read_table(spark, root, "link_queue"), tables.pages(spark, root),
        tables.articles(spark, root), tables.runs(spark, root), scratch_path(spark, "regional-news"))
    return done.articles.select("url", "link_id", "run_id", "supply_channel", "title", "text", "pub_date")
