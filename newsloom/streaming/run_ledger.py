"""The run ledger kept current from the run event log read as a stream.

Duplicate deliveries are removed in the state store on ``(id, seq)`` (copies
share that key), and each run's fold is a streaming aggregate of associative
parts (last and first event, opened flag, event count), so batch boundaries
and arrival order do not change it. Every micro-batch upserts the runs it
changed into the run table: their full current rows are written under the
batch's id, and the table reads as the latest row per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from newsloom.operators.runs import LEDGER_COLUMNS, ledger_aggregates, ledger_rows
from newsloom.session import scratch_path
from newsloom.sources.tables import table_path
from newsloom.streaming.common import (latest_per_key, read_batches, run_available,
                                       table_stream, write_batch)

LEDGER_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("opened", T.BooleanType()),
    T.StructField("start_datetime", T.TimestampNTZType()),
    T.StructField("end_datetime", T.TimestampNTZType()),
    T.StructField("status", T.StringType()), T.StructField("type", T.StringType()),
    T.StructField("action", T.StringType()), T.StructField("ai_provider", T.StringType()),
    T.StructField("n_events", T.IntegerType())])


def read_run_table(spark: SparkSession, out_dir: str) -> DataFrame:
    batches = read_batches(spark, f"{out_dir}/runs", LEDGER_SCHEMA)
    return latest_per_key(batches, ["id"]).select(*LEDGER_COLUMNS)


def run_ledger_stream(spark: SparkSession, events_path: str, out_dir: str,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the ledger stream and return the current run table."""
    events = table_stream(spark, events_path, "run_events", files_per_trigger)
    folded = ledger_aggregates(events.dropDuplicates(["id", "seq"]), distinct_events=False)
    table = f"{out_dir}/runs"

    def upsert(changed: DataFrame, batch_id: int) -> None:
        write_batch(ledger_rows(changed), table, batch_id)

    writer = folded.writeStream.outputMode("update").foreachBatch(upsert)
    run_available(writer, f"{out_dir}/checkpoint", "run_ledger")
    return read_run_table(spark, out_dir)


def run_ledger_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return run_ledger_stream(spark, table_path(root, "run_events"),
                             scratch_path(spark, "run-ledger"))
