"""Collect: crawled listing and article pages become new stored articles.

The whole flow is one set of DataFrame plans over the page archive:

1. Listing pages give article links; each URL keeps its earliest occurrence,
   and URLs already stored are dropped (the store is the URL history, so a
   URL rejected earlier is tried again).
2. Only successful article pages of those URLs are parsed, the earliest
   fetch per URL; the element table is written once and read by every rule.
3. Title, body, publication time and channel follow each site's rules.
4. A page is kept when its article was published on the day it was fetched
   (for the regional site: published or modified that day).
5. The store's insert override sets the channel of keyed TV URLs, rows are
   validated (rejects go to a quarantine table with reasons), and the unique
   numeric URL key keeps one row per key against the store and the batch.
6. Rows get fresh ids and are appended as one batch; a replayed batch is not
   written twice. Every collect run seen in the pages gets a closing event.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.times import iso_to_local
from newsloom.operators import changes, channels, extract, quality
from newsloom.session import scratch_path
from newsloom.sources import tables
from newsloom.sources.store import snapshot

ENT_CHANNEL = "Entertainment"
REGIO_CHANNEL = "Nieuws"
COLLECT_TYPE = "C"
COLLECTED = "V"
FAILED = "F"
NO_PROVIDER = "none"

ARTICLE_COLUMNS = ["run_id", "supply_channel", "title", "url", "pub_date", "text", "topic",
                   "summary"]


@dataclass(frozen=True)
class Ingested:
    """Outputs of one ingestion batch."""
    appended: DataFrame      # stored rows of the batch, with their new ids
    rejects: DataFrame       # candidate rows that failed a rule, with reasons
    run_events: DataFrame    # closing events of the collect runs of the batch


def candidate_pages(pages: DataFrame, links: DataFrame, stored_urls: DataFrame) -> DataFrame:
    """Successful article fetches of every linked URL not yet stored.

    All fetches of such a URL are candidates: a fetch whose article is stale
    or invalid does not store the URL, so a later fetch of it is tried too.
    """
    new_urls = extract.unseen_links(extract.dedup_links(links), stored_urls).select("url")
    # Match on narrow rows first, so only page ids (not page bodies) meet the URL set.
    wanted = (extract.ok_pages(pages, "article").select("page_id", "url")
              .join(new_urls, "url", "left_semi").select("page_id"))
    return extract.ok_pages(pages, "article").join(wanted, "page_id", "left_semi")


def page_times(els: DataFrame, pages: DataFrame) -> DataFrame:
    """``page_id, pub_time, fresh``: publication time by site and the freshness rule."""
    fetched = pages.select("page_id", "source", "fetched_at",
                           F.to_date("fetched_at").alias("day"))
    tv = extract.relative_times(els.filter(F.col("source") == "tvnieuws"), pages)
    iso = extract.iso_times(extract.meta_times(
        els.filter(F.col("source").isin("omroep", "omroep_ent"))))
    om = (fetched.filter(F.col("source").isin("omroep", "omroep_ent"))
          .join(iso, "page_id", "left")
          # Broadcaster news falls back to the fetch time; entertainment needs a time.
          .select("page_id", F.when(F.col("source") == "omroep",
                                    F.coalesce("pub_time", "fetched_at"))
                  .otherwise(F.col("pub_time")).alias("pub_time")))
    dated = (tv.select("page_id", "pub_time").unionByName(om)
             .join(fetched.select("page_id", "day"), "page_id")
             .select("page_id", "pub_time",
                     F.coalesce(F.to_date("pub_time") == F.col("day"), F.lit(False))
                     .alias("fresh")))
    regio_pages = fetched.filter(F.col("source") == "regio")
    regio_raw = extract.meta_times(els.filter(F.col("source") == "regio"))
    times = regio_pages.join(regio_raw, "page_id", "left").select(
        "page_id", "day", iso_to_local(F.col("published_raw")).alias("pub_time"),
        iso_to_local(F.col("modified_raw")).alias("mod_time"))
    kept = extract.keep_fresh(times)
    regio = (times.join(kept, "page_id", "left")
             .select("page_id", F.coalesce("kept_time", "pub_time", "mod_time")
                     .alias("pub_time"), F.col("kept_time").isNotNull().alias("fresh")))
    return dated.unionByName(regio)


def page_channels(els: DataFrame, pages: DataFrame) -> DataFrame:
    """``page_id, supply_channel`` by site: URL rule, page metadata or a constant."""
    by_meta = extract.classify_by_metadata(els.filter(F.col("source") == "omroep"), pages)
    url = F.col("url")
    other = pages.filter(F.col("source") != "omroep").select(
        "page_id",
        F.when(F.col("source") == "omroep_ent", F.lit(ENT_CHANNEL))
        # The archive's regional listing is the news one; see plans.regional for others.
        .when(F.col("source") == "regio", F.lit(REGIO_CHANNEL))
        .otherwise(channels.channel_from_url(url)).alias("supply_channel"))
    return by_meta.select("page_id", F.col("channel").alias("supply_channel")) \
        .unionByName(other)


def extract_articles(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Article rows (plus ``page_id``, ``fetched_at``) of fresh pages among ``pages``."""
    pages = snapshot(spark, pages.select(*tables.SCHEMAS["crawl_pages"].fieldNames()),
                     "ingest-pages")
    els = snapshot(spark, extract.page_elements(pages, keep=("source", "fetched_at")),
                   "ingest-elements")
    titles = extract.extract_titles(els, pages)
    bodies = extract.article_bodies(els, pages).select("page_id", F.col("body").alias("text"))
    rows = (pages.select("page_id", "run_id", "url", "fetched_at")
            .join(titles, "page_id", "left")
            .join(bodies, "page_id", "left")
            .join(page_times(els, pages), "page_id", "left")
            .join(page_channels(els, pages), "page_id", "left"))
    return rows.select("page_id", "fetched_at", "run_id", "supply_channel", "title", "url",
                       F.col("pub_time").alias("pub_date"), "text",
                       F.lit("").alias("topic"), F.lit("").alias("summary"),
                       F.coalesce("fresh", F.lit(False)).alias("fresh"))


def reject_reasons(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows with ``reasons``: required columns, store length limits, the run must exist."""
    known = runs.select(F.col("id").alias("run_id"), F.lit(True).alias("_run_ok"))
    j = rows.join(known, "run_id", "left")
    checks: list[Column] = [
        F.when(F.col("run_id").isNull(), F.lit("run_id_null")),
        F.when(F.col("run_id").isNotNull() & F.col("_run_ok").isNull(), F.lit("unknown_run")),
        F.when(F.col("url").isNull(), F.lit("url_null")),
        F.when(F.col("title").isNull(), F.lit("title_null")),
        F.when(F.col("text").isNull(), F.lit("text_null")),
        F.when(F.col("pub_date").isNull(), F.lit("pub_date_null")),
        F.when(~F.col("fresh"), F.lit("not_fresh"))]
    for col, (reason, limit) in quality.ARTICLE_LIMITS.items():
        if col in rows.columns:
            checks.append(F.when(F.length(col) > limit, F.lit(reason)))
    return j.withColumn("reasons", F.array_sort(F.array_compact(F.array(*checks)))) \
        .drop("_run_ok")


def first_valid(valid: DataFrame, stored: DataFrame) -> DataFrame:
    """``kept``: the earliest valid fetch per URL, and per numeric URL key not yet stored."""
    order = F.struct("fetched_at", "page_id")
    keyed_rows = valid.withColumn("_key", quality.url_key(F.col("url")))
    stored_keys = (stored.select(quality.url_key(F.col("url")).alias("_key"))
                   .filter(F.col("_key").isNotNull()).distinct()
                   .withColumn("_stored", F.lit(True)))
    first_url = keyed_rows.groupBy("url").agg(F.min(order).alias("_fu"))
    first_key = (keyed_rows.filter(F.col("_key").isNotNull()).groupBy("_key")
                 .agg(F.min(order).alias("_fk")))
    j = (keyed_rows.join(first_url, "url")
         .join(stored_keys, "_key", "left").join(first_key, "_key", "left"))
    is_first_url = F.col("_fu.page_id") == F.col("page_id")
    key_ok = F.col("_key").isNull() | (
        F.col("_stored").isNull() & (F.col("_fk.page_id") == F.col("page_id")))
    reason = (F.when(~is_first_url, F.lit("later_fetch"))
              .when(~key_ok, F.lit("duplicate_url_key")))
    return j.withColumn("kept", is_first_url & key_ok).withColumn("_why", reason) \
        .drop("_key", "_stored", "_fu", "_fk")


def closing_events(pages: DataFrame, runs: DataFrame, events_seen: DataFrame | None = None
                   ) -> DataFrame:
    """A closing event per collect run of ``pages``: ``V`` with a good page, else ``F``."""
    per_run = pages.groupBy("run_id").agg(
        F.max("fetched_at").alias("event_time"),
        F.max((F.col("http_status") == 200) & F.col("html").isNotNull()).alias("_ok"))
    meta = runs.select(F.col("id").alias("run_id"), "action")
    return (per_run.join(meta, "run_id", "left")
            .select(F.col("run_id").alias("id"), F.lit(2).alias("seq"), "event_time",
                    F.when(F.col("_ok"), F.lit(COLLECTED)).otherwise(F.lit(FAILED))
                    .alias("status"), F.lit(COLLECT_TYPE).alias("type"), "action",
                    F.lit(NO_PROVIDER).alias("ai_provider")))


def ingest_pages(spark: SparkSession, pages: DataFrame, links: DataFrame,
                 stored: DataFrame, runs: DataFrame, store: str, batch_key: str) -> Ingested:
    """Ingest one batch: ``pages`` to parse, ``links`` found so far, ``stored`` articles."""
    cands = candidate_pages(pages, links, stored.select("url"))
    rows = channels.override_channel(extract_articles(spark, cands))
    checked = snapshot(spark, reject_reasons(rows, runs), "ingest-checked")
    valid = checked.filter(F.size("reasons") == 0)
    ranked = snapshot(spark, first_valid(valid, stored), "ingest-ranked")
    good = ranked.filter("kept")
    rejects = (checked.filter(F.size("reasons") > 0)
               .unionByName(ranked.filter(~F.col("kept"))
                            .withColumn("reasons", F.array(F.col("_why")))
                            .drop("kept", "_why")))
    appended = changes.append_articles(spark, good.select("page_id", *ARTICLE_COLUMNS),
                                       stored, store, batch_key)
    return Ingested(appended, rejects, closing_events(pages, runs))


def ingest_articles(spark: SparkSession, pages: DataFrame, stored: DataFrame,
                    runs: DataFrame, store: str, batch_key: str = "0") -> Ingested:
    """Ingest a whole page archive as one batch."""
    links = extract.discover_links(extract.site_elements(pages, "listing")) \
        .select("page_id", "pos", "url")
    return ingest_pages(spark, pages, links, stored, runs, store, batch_key)


def ingest_articles_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the crawl archive into a new article store batch; log quarantine and runs."""
    out = ingest_articles(spark, tables.pages(spark, root), tables.articles(spark, root),
                          tables.runs(spark, root), scratch_path(spark, "article-store"))
    snapshot(spark, out.rejects, "ingest-quarantine")
    snapshot(spark, out.run_events, "collect-run-events")
    return out.appended.select(F.col("new_id").alias("id"), *ARTICLE_COLUMNS, "status")


def rejects_by_reason(rejects: DataFrame, pages: DataFrame) -> DataFrame:
    """Per source, fetch day and reason: how many candidate pages ingestion rejected."""
    meta = pages.select("page_id", "source", F.to_date("fetched_at").alias("day"))
    return (rejects.select("page_id", F.explode("reasons").alias("reason")).join(meta, "page_id")
            .groupBy("source", "day", "reason").agg(F.count(F.lit(1)).alias("n_pages")))


def ingest_rejects_by_reason_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the crawl archive and count its rejected candidate pages by reason."""
    pages = tables.pages(spark, root)
    out = ingest_articles(spark, pages, tables.articles(spark, root),
                          tables.runs(spark, root), scratch_path(spark, "article-store"))
    return rejects_by_reason(out.rejects, pages)


def stored_with_store(stored: Callable[[], DataFrame], store_rows: DataFrame) -> DataFrame:
    """The stored article table plus rows appended by this job, as ``id, url``."""
    return stored().select("id", "url").unionByName(
        store_rows.select(F.col("new_id").alias("id"), "url"))
