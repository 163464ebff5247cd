"""A distributed global rank.

``row_number()`` over a window without ``partitionBy`` moves every row into
one task. ``global_rank`` instead range-partitions and sorts the rows, counts
each partition (one small row per partition), turns the counts into start
offsets and adds each row's position within its partition. The annotated
rows are checkpointed first so the counts and the rows come from one
evaluation of the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.session import checkpoint_root


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based rank over the whole frame in ``order`` (ties must be broken by the caller)."""
    checkpoint_root(df.sparkSession)
    n = num_partitions or df.sparkSession.sparkContext.defaultParallelism
    sorted_df = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = (sorted_df.withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"),
                                        F.min("_mid").alias("_first"))
    # One row per partition: a window over it is tiny by construction.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    ranked = tagged.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
    return ranked.withColumn(
        rank_col, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int")
    ).drop("_pid", "_mid", "_offset", "_first")


def dense_row_ids(df: DataFrame, start: int, id_col: str = "new_id") -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in partition order, without a shuffle.

    Rows keep their scan partitions; each partition's count gives its offset.
    The numbered rows are checkpointed so a retried task cannot renumber them.
    """
    checkpoint_root(df.sparkSession)
    tagged = (df.withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"),
                                        F.min("_mid").alias("_first"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    numbered = tagged.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
    return numbered.withColumn(
        id_col, F.lit(start) + F.col("_offset") + F.col("_mid") - F.col("_first") + 1
    ).drop("_pid", "_mid", "_offset", "_first")
