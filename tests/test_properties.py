"""Results do not depend on partitioning, session time zone or file format."""

import tempfile

from newsloom.operators import extract, runs, sampling
from newsloom.sources import tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_digest_selection_ignores_partition_count_and_time_zone(spark, sf001):
    base = _rows(sampling.select_recent_digest_job(spark, sf001))
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert _rows(sampling.select_recent_digest_job(spark, sf001)) == base
        spark.conf.set("spark.sql.shuffle.partitions", "29")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert _rows(sampling.select_recent_digest_job(spark, sf001)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_tz)


def test_times_and_durations_ignore_time_zone(spark, sf001):
    base_t = _rows(extract.iso_times_job(spark, sf001))
    base_d = _rows(runs.run_durations_job(spark, sf001))
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        assert _rows(extract.iso_times_job(spark, sf001)) == base_t
        assert _rows(runs.run_durations_job(spark, sf001)) == base_d
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_tz)


def test_json_crawl_archive_reads_like_parquet(spark, sf001):
    pages = tables.pages(spark, sf001)
    folder = tempfile.mkdtemp(prefix="pages-json-") + "/pages"
    pages.write.json(folder)
    again = tables.read_path(spark, folder, "crawl_pages", "json")
    assert again.schema == pages.schema
    assert _rows(extract.read_crawl_pages(again).select("page_id", "accepted", "reason")) == \
        _rows(extract.read_crawl_pages(pages).select("page_id", "accepted", "reason"))
