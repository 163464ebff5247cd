"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A new batch of documents
is grouped by digest, the groups that the index lacks are found by a
sort-merge anti join that reads the index without shuffling it, and these are
appended. Only digests move between tasks, never texts.

Copies are counted map-side before the shuffle, so a text that makes up a
third of all rows is one partial count per task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.hot_keys import join_groups
from newsloom.llm.tables import documents, text_of
from newsloom.session import scratch_path
from newsloom.sources.store import snapshot

INDEX_BUCKETS = 64


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text_sha256`` of every row; a null text counts as the empty one."""
    return docs.select(docs[id_col].alias("doc_id"),
                       F.sha2(F.encode(text_of(docs, text_col), "UTF-8"), 256).alias("text_sha256"))


def create_index(spark: SparkSession, table: str, id_type: str = "bigint",
                 buckets: int = INDEX_BUCKETS) -> None:
    """An empty index table; its files lie in the shared folder."""
    spark.sql(f"CREATE TABLE {table} (text_sha256 STRING, keep_id {id_type}, group_size BIGINT) "
              f"USING parquet CLUSTERED BY (text_sha256) SORTED BY (text_sha256) "
              f"INTO {buckets} BUCKETS LOCATION '{scratch_path(spark, table)}'")


def append_new(spark: SparkSession, digests: DataFrame, table: str) -> None:
    """Add the digests that the index lacks, each with the largest id of its group.

    Digests that it has keep their first keeper: a document from an earlier
    batch is never dropped in favour of a later copy.
    """
    groups = digests.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"),
                                                F.count(F.lit(1)).alias("group_size"))
    known = spark.table(table).select("text_sha256")
    fresh = groups.join(known.hint("merge"), "text_sha256", "left_anti")
    buckets = INDEX_BUCKETS
    (fresh.repartition(buckets, "text_sha256").write.mode("append").format("parquet")
     .bucketBy(buckets, "text_sha256").sortBy("text_sha256").saveAsTable(table))


def deduplicate(spark: SparkSession, docs: DataFrame, table: str | None = None,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` of every row, dropped ones too.

    Of equal texts in one batch the row with the largest id stays. ``table``
    names an index that earlier batches filled; without it the batch gets a new
    one. A text that an earlier batch had keeps the keeper and the ``group_size`` of
    that batch. Rows that repeat both id and text count in ``group_size`` and share
    their decision. If all ids of a group are null, so is ``keep_id``, and its
    rows are kept. An empty table gives an empty result.
    """
    digests = snapshot(spark, text_digests(docs, id_col, text_col), "text-digests")
    if own := table is None:
        table = f"text_index_{uuid.uuid4().hex}"
        create_index(spark, table, digests.schema["doc_id"].dataType.simpleString())
    append_new(spark, digests, table)
    groups = spark.table(table)
    if own:  # the files stay, the name in the catalog does not
        files = groups.inputFiles()
        groups = spark.read.schema(groups.schema).parquet(*files) if files else \
            spark.createDataFrame([], groups.schema)
        spark.sql(f"DROP TABLE {table}")
    return join_groups(digests, groups, "text_sha256", "group_size").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def keep_first_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that an equal text with a larger ``doc_id`` replaces.

    Rows that repeat both id and text are reduced to one.
    """
    decided = snapshot(spark, deduplicate(spark, docs), "exact-copies")
    ids = decided.groupBy("doc_id").agg(F.min("kept").alias("all_kept"),
                                        F.count(F.lit(1)).alias("rows"))
    # Ids are expected to be unique. Where one is repeated, its rows are
    # compared by text as well.
    odd = ids.filter(F.col("rows") > 1).select("doc_id")
    dropped = ids.filter(~F.col("all_kept") | (F.col("rows") > 1)).select("doc_id")
    match = docs["doc_id"].eqNullSafe(dropped["doc_id"])
    kept = docs.join(dropped, match, "left_anti")
    again = docs.join(odd, docs["doc_id"].eqNullSafe(odd["doc_id"]), "left_semi")
    digest = F.sha2(F.encode(text_of(again, "text"), "UTF-8"), 256)
    stay = decided.filter("kept").select(F.col("doc_id").alias("_id"),
                                         F.col("text_sha256").alias("_digest")).distinct()
    again = again.withColumn("_text_digest", digest)
    again = (again.join(stay, again["doc_id"].eqNullSafe(stay["_id"])
                        & (again["_text_digest"] == stay["_digest"]), "left_semi")
             .dropDuplicates(["doc_id", "_text_digest"]).select(*docs.columns))
    return kept.unionByName(again)


def exact_copies_job(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which copy of its text stays and how many copies there are."""
    return deduplicate(spark, documents(spark, root))
