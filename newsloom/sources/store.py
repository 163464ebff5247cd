"""Writing table snapshots and reading them back.

Parquet has no UPDATE or DELETE, so every change to a stored table is a new
snapshot folder. Writing a snapshot also cuts the lineage of a long plan: the
read-back DataFrame starts from files, so a lost executor recomputes nothing
upstream of the write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom.session import scratch_path


def write_snapshot(df: DataFrame, path: str, partition_by: tuple[str, ...] = (),
                   mode: str = "errorifexists") -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def snapshot(spark: SparkSession, df: DataFrame, name: str,
             partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint root and read it back."""
    path = scratch_path(spark, name)
    write_snapshot(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path) if not partition_by \
        else spark.read.parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system its scheme names."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_once(df: DataFrame, path: str, fmt: str = "parquet",
               partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` to ``path`` unless a committed write is already there.

    A job that fails after this write and runs again finds the committed
    folder and keeps it; a write that never committed left no data files, so
    writing again (in append mode) cannot double rows or remove anything.
    """
    if not committed(df.sparkSession, path):
        writer = df.write.mode("append").format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
    return path
