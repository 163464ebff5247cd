"""Scans of the stored tables, with explicit schemas.

Each table is read with a fixed ``StructType`` so that nothing is inferred
from the data and every scan gets column pruning and filter pushdown from the
Parquet reader. ``root`` is a folder holding one ``<name>.parquet`` file or
folder per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "crawl_pages": _schema(("page_id", _L), ("url", _S), ("html", _S), ("source", _S),
                           ("kind", _S), ("http_status", _I), ("fetched_at", _TS),
                           ("run_id", _L)),
    "news_articles": _schema(("id", _L), ("run_id", _L), ("supply_channel", _S),
                             ("title", _S), ("url", _S), ("pub_date", _TS), ("status", _S),
                             ("text", _S), ("topic", _S), ("summary", _S)),
    "crawl_runs": _schema(("id", _L), ("start_datetime", _TS), ("end_datetime", _TS),
                          ("status", _S), ("type", _S), ("action", _S), ("ai_provider", _S)),
    "run_events": _schema(("id", _L), ("seq", _I), ("event_time", _TS), ("status", _S),
                          ("type", _S), ("action", _S), ("ai_provider", _S)),
    "trend_terms": _schema(("id", _L), ("run_id", _L), ("trend_text", _S)),
    "digest_picks": _schema(("digest_id", _S), ("slot", _I), ("id", _L), ("label", _S),
                            ("url", _S), ("summary", _S)),
    "ai_providers": _schema(("provider", _S), ("tier", _I), ("model", _S), ("author", _S)),
    "model_replies": _schema(("digest_id", _S), ("provider", _S), ("section", _I),
                             ("http_status", _I), ("content", _S), ("replied_at", _TS)),
    "section_replies": _schema(("id", _L), ("provider", _S), ("http_status", _I), ("content", _S)),
    "link_queue": _schema(("link_id", _L), ("run_id", _L), ("source", _S), ("listing_url", _S),
                          ("category", _S), ("url", _S), ("time_text", _S), ("queued_at", _TS),
                          ("page_id", _L)),
    "image_replies": _schema(("digest_id", _S), ("http_status", _I), ("body", _S)),
    "media_uploads": _schema(("digest_id", _S), ("http_status", _I), ("body", _S)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan stored table ``name`` under ``root`` with its fixed schema."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown table {name!r}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_path(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` from ``path`` in any file format Spark reads (Parquet, JSON, ...).

    The fixed schema is applied, so a JSON crawl archive is read without
    inference and gets the same columns and types as the Parquet one.
    """
    if name not in SCHEMAS:
        raise ValueError(f"unknown table {name!r}")
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(path)


def articles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "news_articles")


def runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crawl_runs")


def pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crawl_pages")


def trends(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trend_terms")


def picks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "digest_picks")
