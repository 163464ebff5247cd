"""Articles per publication hour and channel, over the article table as a stream.

Event time is ``pub_date``. The watermark trails the latest publication time
seen by 24 hours: rows later than that may be dropped, and an hour whose end
has fallen behind the watermark is final. Final hours are appended to a
Parquet table by the exactly-once file sink; hours still open stay in the
checkpointed state store, which is where the reader takes them from. Finished
and open hours never overlap, since an hour leaves the state when it is
written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.times import event_time_to_ntz, ntz_to_event_time
from newsloom.session import scratch_path
from newsloom.sources.store import path_exists
from newsloom.sources.tables import table_path
from newsloom.streaming.common import run_available, table_stream

LATENESS = "24 hours"
OPEN_STATE_SCHEMA = ("struct<w:struct<start:timestamp,end:timestamp>,"
                     "supply_channel:string>")
OPEN_VALUE_SCHEMA = "struct<n:bigint,n_unused:bigint>"


def hourly_counts(articles: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming aggregate: ``hour, supply_channel, n, n_unused``."""
    rows = (articles.filter(F.col("pub_date").isNotNull())
            .withColumn("_et", ntz_to_event_time(F.col("pub_date")))
            .withWatermark("_et", lateness))
    agg = rows.groupBy(F.window("_et", "1 hour"), "supply_channel").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("status").isNull(), 1)).alias("n_unused"))
    return agg.select(event_time_to_ntz(F.col("window.start")).alias("hour"),
                      "supply_channel", "n", "n_unused")


def open_hours(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Hours still held in the stream's state at its last committed batch."""
    empty = spark.createDataFrame(
        [], "hour timestamp_ntz, supply_channel string, n bigint, n_unused bigint")
    if not path_exists(spark, f"{checkpoint}/state"):
        return empty
    state = spark.read.format("statestore").load(checkpoint)
    # Key and value structs are read by position (a struct cast is positional).
    key = F.col("key").cast(OPEN_STATE_SCHEMA)
    value = F.col("value").cast(OPEN_VALUE_SCHEMA)
    return state.select(event_time_to_ntz(key["w"]["start"]).alias("hour"),
                        key["supply_channel"].alias("supply_channel"),
                        value["n"].alias("n"), value["n_unused"].alias("n_unused"))


def read_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Finished hours from the table plus the open hours from the state."""
    finished_path = f"{out_dir}/finished"
    opened = open_hours(spark, f"{out_dir}/checkpoint")
    if not path_exists(spark, finished_path):
        return opened
    finished = spark.read.schema(opened.schema).parquet(finished_path)
    return finished.unionByName(opened)


def hourly_channel_counts_stream(spark: SparkSession, articles_path: str, out_dir: str,
                                 files_per_trigger: int | None = None,
                                 lateness: str = LATENESS) -> DataFrame:
    """Run (or resume) the stream over ``articles_path`` and return the current counts."""
    counts = hourly_counts(table_stream(spark, articles_path, "news_articles",
                                        files_per_trigger), lateness)
    writer = (counts.writeStream.outputMode("append").format("parquet")
              .option("path", f"{out_dir}/finished"))
    run_available(writer, f"{out_dir}/checkpoint", "hourly_channel_counts")
    return read_hourly_counts(spark, out_dir)


def hourly_channel_counts_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return hourly_channel_counts_stream(spark, table_path(root, "news_articles"),
                                        scratch_path(spark, "hourly-channel-counts"))


# Reference SQL of the final result when every row arrives in publication order.
HOURLY_CHANNEL_COUNTS_SQL = """
SELECT date_trunc('hour', pub_date) AS hour, supply_channel, count(*) AS n,
       count(*) FILTER (WHERE status IS NULL) AS n_unused
FROM news_articles
WHERE pub_date IS NOT NULL
GROUP BY 1, 2
"""
