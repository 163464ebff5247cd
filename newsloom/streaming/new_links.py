"""New article links over listing pages arriving as a stream.

Each micro-batch parses its listing pages, finds their article links, drops
URLs already stored (the stored article table is the URL history, which never
expires) and keeps each URL's earliest occurrence in the batch. Per batch it
writes:

* ``seen``: the batch's earliest occurrence of every unstored URL. The
  earliest occurrence overall is the minimum over all batches, so the result
  does not depend on how pages were split into batches.
* ``emitted``: URLs seen for the first time (not in any earlier batch).
* ``pending``: the current set of emitted links whose article page has not
  been fetched successfully yet, as a full snapshot; the ingest job takes its
  work from it.
* ``fetched``: URLs of article pages fetched successfully in the batch.

A replayed batch overwrites its own folders, and earlier batches are read as
``batch_id < n``, so a replay sees exactly what the first attempt saw.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsloom.operators.extract import (dedup_links, discover_links, ok_pages, site_elements,
                                        unseen_links)
from newsloom.session import scratch_path
from newsloom.sources import tables
from newsloom.streaming.common import (BATCH_COL, batch_writer, read_batches, run_available,
                                       table_stream, write_batch)

LINK_SCHEMA = T.StructType([T.StructField("url", T.StringType()),
                            T.StructField("page_id", T.LongType()),
                            T.StructField("pos", T.IntegerType())])
URL_SCHEMA = T.StructType([T.StructField("url", T.StringType())])


def read_new_links(spark: SparkSession, out_dir: str) -> DataFrame:
    """``url, page_id, pos``: each unstored link at its earliest occurrence so far."""
    return dedup_links(read_batches(spark, f"{out_dir}/seen", LINK_SCHEMA).drop(BATCH_COL))


def read_pending(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest pending snapshot."""
    snaps = read_batches(spark, f"{out_dir}/pending", LINK_SCHEMA)
    last = snaps.agg(F.max(BATCH_COL).alias("_last"))
    return snaps.join(last, F.col(BATCH_COL) == F.col("_last")).select("url", "page_id", "pos")


def new_links_batch(spark: SparkSession, pages: DataFrame, batch_id: int, out_dir: str,
                    stored: Callable[[], DataFrame]) -> None:
    """The work of one micro-batch (see the module docstring)."""
    links = discover_links(site_elements(pages, "listing")).select("page_id", "pos", "url")
    seen = unseen_links(dedup_links(links), stored()).select("url", "page_id", "pos")
    write_batch(seen, f"{out_dir}/seen", batch_id)
    fetched = (ok_pages(pages, "article").select("url").distinct())
    write_batch(fetched, f"{out_dir}/fetched", batch_id)

    before = F.col(BATCH_COL) < F.lit(batch_id)
    seen_now = read_batches(spark, f"{out_dir}/seen", LINK_SCHEMA)
    earlier = seen_now.filter(before).select("url")
    emitted = (seen_now.filter(F.col(BATCH_COL) == batch_id).drop(BATCH_COL)
               .join(earlier, "url", "left_anti"))
    write_batch(emitted, f"{out_dir}/emitted", batch_id)

    fetched_all = read_batches(spark, f"{out_dir}/fetched", URL_SCHEMA).select("url")
    pending_snaps = read_batches(spark, f"{out_dir}/pending", LINK_SCHEMA).filter(before)
    last = pending_snaps.agg(F.max(BATCH_COL).alias("_last"))
    previous = (pending_snaps.join(last, F.col(BATCH_COL) == F.col("_last"))
                .select("url", "page_id", "pos"))
    pending = (previous.unionByName(emitted.select("url", "page_id", "pos"))
               .join(fetched_all, "url", "left_anti"))
    write_batch(dedup_links(pending).select("url", "page_id", "pos"), f"{out_dir}/pending",
                batch_id)


def new_links_stream(spark: SparkSession, pages_path: str, stored: Callable[[], DataFrame],
                     out_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the stream over ``pages_path`` and return the new links so far.

    ``stored`` returns the stored article table; it is called once per
    micro-batch so that rows stored since the last batch count as known.
    """
    pages = table_stream(spark, pages_path, "crawl_pages", files_per_trigger)
    body = batch_writer(lambda df, bid: new_links_batch(spark, df, bid, out_dir, stored))
    run_available(pages.writeStream.foreachBatch(body), f"{out_dir}/checkpoint", "new_links")
    return read_new_links(spark, out_dir)


def new_links_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return new_links_stream(spark, tables.table_path(root, "crawl_pages"),
                            lambda: tables.articles(spark, root),
                            scratch_path(spark, "new-links"))
