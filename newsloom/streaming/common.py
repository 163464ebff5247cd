"""Shared pieces of the streaming jobs: table streams, batch-keyed sinks, runs.

A stored table is a Parquet file or a folder of Parquet files; ``table_stream``
reads it as a file-source stream, so every file that lands in the folder later
becomes part of a later micro-batch. Jobs run with ``availableNow``: they
process everything present, in as many micro-batches as the rate limit asks
for, and stop. Started again with the same checkpoint they resume from the
last committed batch.

Sinks written from ``foreachBatch`` put each micro-batch under
``<table>/batch_id=<n>``, written once: a batch replayed after a failure finds
its folder committed and skips the write, or, if the first attempt never
committed, writes it now. Nothing is deleted. Readers fold the batch folders
(``latest_per_key`` or an associative aggregate).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from newsloom.sources.store import committed, path_exists
from newsloom.sources.tables import SCHEMAS

BATCH_COL = "batch_id"


def stream_glob(path: str) -> str:
    """A glob matching exactly ``path``; the file source then accepts a single file too."""
    head, dot, tail = path.rpartition(".")
    return f"{head}[.]{tail}" if dot and "/" not in tail else path


def table_stream(spark: SparkSession, path: str, name: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Stream the stored table ``name`` at ``path`` (file or folder) with its fixed schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_glob(path))


PROGRESS_SCHEMA = ("query string, run_id string, batch_id long, timestamp string, "
                   "input_rows long, rows_per_second double, duration_ms long, "
                   "watermark string")


def run_available(writer: DataStreamWriter, checkpoint: str, name: str) -> None:
    """Process all available input in micro-batches, then stop; errors are raised.

    The run's micro-batch progress (one row per batch: input rows, rate,
    duration, watermark) is written next to the checkpoint, under
    ``progress/run_id=<id>``, for monitoring.
    """
    query = (writer.queryName(name).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name} failed: {query.exception()}")
    rows = [(name, str(p.get("runId")), p.get("batchId"), p.get("timestamp"),
             p.get("numInputRows"), p.get("processedRowsPerSecond"),
             (p.get("durationMs") or {}).get("triggerExecution"),
             (p.get("eventTime") or {}).get("watermark"))
            for p in query.recentProgress]
    if rows:
        spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
        base = checkpoint.rstrip("/").rsplit("/", 1)[0]
        spark.createDataFrame(rows, PROGRESS_SCHEMA).write.mode("append").json(
            f"{base}/progress/run_id={rows[0][1]}")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path/batch_id=<n>`` unless already committed."""
    target = f"{path}/{BATCH_COL}={batch_id}"
    if not committed(df.sparkSession, target):
        df.write.mode("append").parquet(target)


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batch folders under ``path`` with their ``batch_id``; empty when none exists."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def latest_per_key(batches: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest ``batch_id`` per key (an upsert read back)."""
    values = [c for c in batches.columns if c not in keys and c != BATCH_COL]
    latest = F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v")
    return batches.groupBy(*keys).agg(latest).select(*keys, "_v.*")


def batch_writer(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a ``foreachBatch`` body so the batch is evaluated once for all its writes."""
    def run(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            fn(df, batch_id)
        finally:
            df.unpersist()
    return run
