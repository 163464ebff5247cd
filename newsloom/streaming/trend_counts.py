"""Daily counts of normalised trend terms over the trend table read as a stream.

The stream joins each trend to its run's start day (the run table is static),
then keeps one running count per ``(day, term, run_id)`` in the state store.
Each micro-batch writes the counts it changed under its batch id; the reader
takes the latest count per key and adds them up per day and term, so the
number of distinct runs is exact however the input was split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsloom.operators.trends import normalise_term
from newsloom.session import scratch_path
from newsloom.sources import tables
from newsloom.streaming.common import (latest_per_key, read_batches, run_available,
                                       table_stream, write_batch)

COUNT_SCHEMA = T.StructType([T.StructField("day", T.DateType()),
                             T.StructField("term", T.StringType()),
                             T.StructField("run_id", T.LongType()),
                             T.StructField("n", T.LongType())])


def read_trend_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    per_run = latest_per_key(read_batches(spark, f"{out_dir}/counts", COUNT_SCHEMA),
                             ["day", "term", "run_id"])
    return per_run.groupBy("day", "term").agg(F.sum("n").alias("n"),
                                               F.count(F.lit(1)).alias("n_runs"))


def trend_counts_stream(spark: SparkSession, trends_path: str, runs: DataFrame, out_dir: str,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the stream and return ``day, term, n, n_runs``."""
    trends = table_stream(spark, trends_path, "trend_terms", files_per_trigger)
    terms = (trends.select("run_id", normalise_term(F.col("trend_text")).alias("term"))
             .filter(F.length("term") > 0))
    run_days = runs.select(F.col("id").alias("run_id"),
                           F.to_date("start_datetime").alias("day"))
    counts = (terms.join(run_days, "run_id")
              .groupBy("day", "term", "run_id").agg(F.count(F.lit(1)).alias("n")))
    table = f"{out_dir}/counts"

    def upsert(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed.select("day", "term", "run_id", "n"), table, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(upsert)
    run_available(writer, f"{out_dir}/checkpoint", "trend_counts")
    return read_trend_counts(spark, out_dir)


def trend_counts_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return trend_counts_stream(spark, tables.table_path(root, "trend_terms"),
                               tables.runs(spark, root), scratch_path(spark, "trend-counts"))
