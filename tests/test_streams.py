"""Streams over split inputs, with restarts, equal their batch counterparts.

The late-row articles built here are made up for the test.
"""

import os
import tempfile
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from newsloom.operators import extract, runs, trends
from newsloom.sources import tables
from newsloom.streaming import hourly_counts, new_links, run_ledger, trend_counts


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _deliver(folder, chunks, start):
    """Write each Arrow table as its own file, oldest first (the file source reads by age)."""
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(chunks, start):
        pq.write_table(chunk, os.path.join(folder, f"part-{i:04d}.parquet"))
        time.sleep(0.02)


def _split(table, n):
    size = -(-table.num_rows // n)
    return [table.slice(i * size, size) for i in range(n) if i * size < table.num_rows]


def _two_runs(stream, chunks, folder):
    """Deliver half the files, run; deliver the rest, run again on the same checkpoint."""
    half = len(chunks) // 2
    _deliver(folder, chunks[:half], 0)
    stream()
    _deliver(folder, chunks[half:], half)
    return stream()


def test_hourly_counts_in_time_order_with_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="hourly-")
    src = pq.read_table(os.path.join(sf001, "news_articles.parquet"))
    ordered = src.sort_by([("pub_date", "ascending")])
    got = _two_runs(lambda: hourly_counts.hourly_channel_counts_stream(
        spark, f"{work}/in", f"{work}/out", files_per_trigger=1),
        _split(ordered, 6), f"{work}/in")
    arts = tables.articles(spark, sf001).filter(F.col("pub_date").isNotNull())
    exp = arts.groupBy(F.date_trunc("hour", "pub_date").cast("timestamp_ntz").alias("hour"),
                       "supply_channel").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("status").isNull(), 1)).alias("n_unused"))
    assert _rows(got) == _rows(exp)


def test_hourly_counts_drop_only_rows_beyond_lateness(spark):
    work = tempfile.mkdtemp(prefix="hourly-late-")
    schema = tables.SCHEMAS["news_articles"]
    import datetime as dt

    def batch(ts_list):
        n = len(ts_list)
        cols = {f.name: pa.nulls(n) for f in schema.fields}
        cols["id"] = pa.array(range(n), pa.int64())
        cols["run_id"] = pa.array([1] * n, pa.int64())
        cols["supply_channel"] = pa.array(["Nieuws"] * n)
        cols["pub_date"] = pa.array(ts_list, pa.timestamp("us"))
        return pa.table({k: cols[k].cast(pa.string()) if k in (
            "supply_channel", "title", "url", "status", "text", "topic", "summary")
            else cols[k] for k in [f.name for f in schema.fields]})

    d = dt.datetime
    # Spark filters late rows with the watermark of the batch before, so the
    # row over a day late comes two batches after the newest one.
    _deliver(f"{work}/in", [batch([d(2024, 3, 10, 12, 5)]),
                            batch([d(2024, 3, 10, 1, 0)]),     # 11 h late: kept
                            batch([d(2024, 3, 8, 0, 0)])], 0)  # over a day late
    out = hourly_counts.hourly_channel_counts_stream(spark, f"{work}/in", f"{work}/out",
                                                     files_per_trigger=1)
    hours = {r.hour: r.n for r in out.collect()}
    assert hours[d(2024, 3, 10, 12)] == 1 and hours[d(2024, 3, 10, 1)] == 1
    assert d(2024, 3, 8, 0) not in hours


def test_run_ledger_any_order_duplicates_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="ledger-")
    src = pq.read_table(os.path.join(sf001, "run_events.parquet"))
    # Newest events first, and a third of the rows delivered a second time.
    shuffled = src.sort_by([("event_time", "descending")])
    chunks = _split(shuffled, 5)
    chunks.insert(3, src.filter(pc.equal(pc.bit_wise_and(src["id"], 3), 0)))
    got = _two_runs(lambda: run_ledger.run_ledger_stream(spark, f"{work}/in", f"{work}/out",
                                                         files_per_trigger=1),
                    chunks, f"{work}/in")
    exp = runs.fold_run_ledger(tables.read_table(spark, sf001, "run_events"))
    assert _rows(got) == _rows(exp)


def test_trend_counts_split_and_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="trends-")
    src = pq.read_table(os.path.join(sf001, "trend_terms.parquet"))
    chunks = _split(src.sort_by([("run_id", "descending")]), 4)
    got = _two_runs(lambda: trend_counts.trend_counts_stream(
        spark, f"{work}/in", tables.runs(spark, sf001), f"{work}/out", files_per_trigger=1),
        chunks, f"{work}/in")
    exp = trends.trend_daily_counts_job(spark, sf001)
    assert _rows(got.select("day", "term", "n", "n_runs")) == \
        _rows(exp.select("day", "term", "n", "n_runs"))


def test_new_links_any_split_with_pending(spark, sf001):
    work = tempfile.mkdtemp(prefix="links-")
    src = pq.read_table(os.path.join(sf001, "crawl_pages.parquet"))
    # Latest pages first, so earliest occurrences arrive in later batches.
    chunks = _split(src.sort_by([("page_id", "descending")]), 4)
    out = f"{work}/out"
    got = _two_runs(lambda: new_links.new_links_stream(
        spark, f"{work}/in", lambda: tables.articles(spark, sf001), out, files_per_trigger=1),
        chunks, f"{work}/in")
    exp = extract.unseen_links_job(spark, sf001).select("url", "page_id", "pos")
    assert _rows(got) == _rows(exp)
    # Pending = new links whose article page was never fetched successfully.
    fetched = extract.ok_pages(tables.pages(spark, sf001), "article").select("url")
    exp_pending = exp.join(fetched, "url", "left_anti")
    assert _rows(new_links.read_pending(spark, out)) == _rows(exp_pending)
    # Every link is emitted exactly once over all batches.
    emitted = spark.read.parquet(f"{out}/emitted")
    assert emitted.count() == emitted.select("url").distinct().count() == exp.count()


def test_stream_runs_write_their_progress(spark, sf001):
    work = tempfile.mkdtemp(prefix="progress-")
    src = pq.read_table(os.path.join(sf001, "run_events.parquet"))
    _deliver(f"{work}/in", _split(src, 3), 0)
    run_ledger.run_ledger_stream(spark, f"{work}/in", f"{work}/out", files_per_trigger=1)
    progress = spark.read.schema("query string, batch_id long, input_rows long, "
                                 "run_id string").json(f"{work}/out/progress").collect()
    assert {p.query for p in progress} == {"run_ledger"}
    assert sum(p.input_rows for p in progress) == src.num_rows
    assert sorted(p.batch_id for p in progress)[:3] == [0, 1, 2]
