"""Article ingestion over the page table read as a stream.

Listing pages and the article pages they link to may arrive in different
micro-batches, in either order. Each micro-batch ``n``:

1. records the batch's links with the new-links step (``links/``), against
   the URL history: the stored table plus every store batch except ``n``;
2. takes as candidates the batch's successful article pages plus pages that
   arrived earlier without a link (``waiting/``), and ingests those whose URL
   is now linked and unstored, appending store batch ``n``;
3. keeps the still unlinked article pages as the next ``waiting`` snapshot
   and writes the closing events of the batch's collect runs.

Reads of history leave batch ``n`` out and store batch ``n`` is written only
once, so a batch replayed after a failure neither loses nor doubles rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.operators import extract
from newsloom.plans import ingest
from newsloom.session import scratch_path
from newsloom.sources import tables
from newsloom.sources.store import committed, child_names
from newsloom.streaming.common import (BATCH_COL, batch_writer, read_batches, run_available,
                                       table_stream, write_batch)
from newsloom.streaming.new_links import LINK_SCHEMA, new_links_batch

PAGE_SCHEMA = tables.SCHEMAS["crawl_pages"]


def store_rows(spark: SparkSession, store: str, exclude: str | None = None) -> DataFrame:
    """Committed batches of the article store, optionally without batch ``exclude``."""
    names = [d for d in child_names(spark, store) if d.startswith("batch=")
             and d != f"batch={exclude}" and committed(spark, f"{store}/{d}")]
    schema = ("new_id bigint, url string, run_id bigint, supply_channel string, "
              "title string, pub_date timestamp_ntz, text string, topic string, "
              "summary string, status string")
    if not names:
        return spark.createDataFrame([], schema)
    paths = [f"{store}/{d}" for d in names]
    full = schema + ", batch string, pub_day date"
    return (spark.read.schema(full).option("basePath", store).parquet(*paths)
            .drop("batch", "pub_day"))


def ingest_batch(spark: SparkSession, pages: DataFrame, batch_id: int, out_dir: str,
                 stored: Callable[[], DataFrame], runs: DataFrame) -> None:
    store = f"{out_dir}/store"
    key = str(batch_id)

    def history() -> DataFrame:
        return ingest.stored_with_store(stored, store_rows(spark, store, exclude=key))

    new_links_batch(spark, pages, batch_id, f"{out_dir}/links", history)
    links = read_batches(spark, f"{out_dir}/links/seen", LINK_SCHEMA).filter(
        F.col(BATCH_COL) <= batch_id).select("page_id", "pos", "url")

    before = F.col(BATCH_COL) < F.lit(batch_id)
    waiting_snaps = read_batches(spark, f"{out_dir}/waiting", PAGE_SCHEMA).filter(before)
    last = waiting_snaps.agg(F.max(BATCH_COL).alias("_last"))
    waiting = (waiting_snaps.join(last, F.col(BATCH_COL) == F.col("_last"))
               .select(*PAGE_SCHEMA.fieldNames()))
    arrived = extract.ok_pages(pages, "article").select(*PAGE_SCHEMA.fieldNames())
    candidates = arrived.unionByName(waiting)

    out = ingest.ingest_pages(spark, candidates, links, history(), runs, store, key)
    write_batch(out.rejects.select("page_id", "url", "reasons"), f"{out_dir}/rejected",
                batch_id)
    write_batch(ingest.closing_events(pages, runs), f"{out_dir}/run_events", batch_id)
    unlinked = candidates.join(links.select("url").distinct(), "url", "left_anti")
    write_batch(unlinked, f"{out_dir}/waiting", batch_id)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every article appended by the stream so far."""
    rows = store_rows(spark, f"{out_dir}/store")
    return rows.select(F.col("new_id").alias("id"), *ingest.ARTICLE_COLUMNS, "status")


def ingest_articles_stream(spark: SparkSession, pages_path: str,
                           stored: Callable[[], DataFrame], runs: DataFrame, out_dir: str,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) ingestion over ``pages_path`` and return all rows appended so far."""
    pages = table_stream(spark, pages_path, "crawl_pages", files_per_trigger)
    body = batch_writer(lambda df, bid: ingest_batch(spark, df, bid, out_dir, stored, runs))
    run_available(pages.writeStream.foreachBatch(body), f"{out_dir}/checkpoint",
                  "ingest_articles")
    return read_ingested(spark, out_dir)


def ingest_articles_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_articles_stream(spark, tables.table_path(root, "crawl_pages"),
                                  lambda: tables.articles(spark, root),
                                  tables.runs(spark, root), scratch_path(spark, "ingest"))
