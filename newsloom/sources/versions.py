"""Table versions that share the files no change has touched.

A version is a manifest, the list of Parquet files that make up the table. A
change finds the files that hold affected rows, writes new files for these alone
and a new manifest. Files are never altered or removed, so readers of an older
version are not disturbed, and a failed change leaves the table as it was.

The first version can adopt the files of any Parquet table where they lie.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsloom.sources.store import child_names, committed

PREFIX = "version="


def file_names(table: DataFrame) -> list[str]:
    """The files behind a DataFrame that reads a Parquet table."""
    return [unquote(name) for name in table.inputFiles()]


def latest(spark: SparkSession, path: str) -> int | None:
    """The number of the newest committed version under ``path``; None without any."""
    numbers = [int(name.removeprefix(PREFIX)) for name in child_names(spark, path)
               if name.startswith(PREFIX) and committed(spark, f"{path}/{name}")]
    return max(numbers, default=None)


def _commit(spark: SparkSession, path: str, number: int, files: list[str]) -> None:
    # Fails if another writer has taken the number: its change would be lost.
    spark.createDataFrame([(f,) for f in files], "file string").coalesce(1) \
        .write.mode("errorifexists").parquet(f"{path}/{PREFIX}{number}")


def manifest(spark: SparkSession, path: str, version: int | None = None) -> list[str]:
    """The files of a version, the newest one by default."""
    number = latest(spark, path) if version is None else version
    rows = spark.read.schema("file string").parquet(f"{path}/{PREFIX}{number}").collect()
    return [r.file for r in rows]


def adopt(spark: SparkSession, table: DataFrame, path: str) -> None:
    """Start the versions under ``path`` with a stored table, whose files stay where they are."""
    _commit(spark, path, 0, file_names(table))


def read(spark: SparkSession, path: str, schema: T.StructType, version: int | None = None) -> DataFrame:
    files = manifest(spark, path, version)
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)


def change(spark: SparkSession, path: str, schema: T.StructType, key: str, affected: DataFrame,
           rewrite: Callable[[DataFrame], DataFrame]) -> int:
    """Apply ``rewrite`` to the files that hold rows whose ``key`` is in ``affected``.

    ``rewrite`` gets all rows of these files and must pass on those that it does
    not change. Returns the number of the version that results. If no file is
    affected, that is the newest one there is.
    """
    number = latest(spark, path)
    files = manifest(spark, path, number)
    if not files:
        return number
    table = spark.read.schema(schema).parquet(*files)
    hit = (table.select(F.col("_metadata.file_path").alias("_file"), key)
           .join(affected.select(key).distinct(), key, "left_semi").select("_file").distinct())
    touched = {unquote(r["_file"]) for r in hit.collect()}  # file names, never more than the manifest has
    if not touched:
        return number
    known = {_bare(f): f for f in files}
    old = [known[_bare(f)] for f in touched]
    folder = f"{path}/data-{uuid.uuid4().hex}"
    rewrite(spark.read.schema(schema).parquet(*old)).select(*schema.fieldNames()).write.parquet(folder)
    new = file_names(spark.read.schema(schema).parquet(folder))
    _commit(spark, path, number + 1, sorted(set(files) - set(old)) + new)
    return number + 1


def _bare(name: str) -> str:
    """A file name without the differing numbers of slashes that follow a scheme."""
    scheme, colon, rest = name.partition(":/")
    return f"{scheme}{colon}{rest.lstrip('/')}" if colon else name
