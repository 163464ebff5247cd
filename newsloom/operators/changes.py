"""Changes to the stored tables, written as new snapshots.

Parquet files are immutable, so an update, a deletion or a status change makes
the next version of a table. Only files that hold changed rows are written anew
(``sources.versions``); all others belong to both versions.
Consumption of articles is also kept as an append-only log of ids, which is
the state the publishing job resumes from.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsloom.operators.digest import drop_blocked_urls
from newsloom.plans.ranking import dense_row_ids
from newsloom.session import scratch_path
from newsloom.sources import tables, versions
from newsloom.sources.store import child_names, committed, snapshot

CONSUMED = "V"


def consumed_ids(picks: DataFrame) -> DataFrame:
    """Distinct ids of picks that survive the blocked-URL rule."""
    return drop_blocked_urls(picks).select("id").distinct()


def mark_consumed(spark: SparkSession, articles: DataFrame, picks: DataFrame,
                  log_path: str) -> DataFrame:
    """Append consumed ids to the log at ``log_path`` and return the new article table.

    Marking is idempotent: ids are distinct before the join, so a pick
    repeated or logged twice changes nothing more.
    """
    ids = consumed_ids(picks)
    ids.write.mode("append").parquet(log_path)
    logged = spark.read.schema("id bigint").parquet(log_path).distinct() \
        .withColumn("_hit", F.lit(True))
    marked = articles.join(logged, "id", "left")
    return marked.withColumn(
        "status", F.when(F.col("_hit"), F.lit(CONSUMED)).otherwise(F.col("status"))
    ).drop("_hit")


def next_version(spark: SparkSession, table: DataFrame, name: str, key: str, affected: DataFrame,
                 rewrite: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A stored ``table`` with ``rewrite`` applied to the files that hold ``affected`` keys."""
    path = scratch_path(spark, name)
    versions.adopt(spark, table, path)
    versions.change(spark, path, table.schema, key, affected, rewrite)
    return versions.read(spark, path, table.schema)


def mark_consumed_job(spark: SparkSession, root: str) -> DataFrame:
    """Mark picked articles consumed; write the log and the next version of the article table."""
    picks, log = tables.picks(spark, root), scratch_path(spark, "consumed-log")
    return next_version(spark, tables.articles(spark, root), "articles-marked", "id", consumed_ids(picks),
                        lambda rows: mark_consumed(spark, rows, picks, log)).select("id", "status")


def article_texts(articles: DataFrame, ids: DataFrame) -> DataFrame:
    """Non-null text of each requested id (repeated requests give one row)."""
    return (articles.filter(F.col("text").isNotNull())
            .join(ids.select("id").distinct(), "id", "left_semi")
            .select("id", "text"))


def article_texts_job(spark: SparkSession, root: str) -> DataFrame:
    return article_texts(tables.articles(spark, root), tables.picks(spark, root))


def one_change_per_key(changes: DataFrame, key: str) -> DataFrame:
    """``changes`` marked ``_hit``, copies once; reading a key with several changes fails."""
    counted = changes.distinct().withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(key)))
    message = F.concat(F.lit("several changes for one key: "), F.col(key).cast("string"))
    return counted.withColumn("_hit", F.when(F.col("_n") > 1, F.raise_error(message).cast("boolean"))
                              .otherwise(F.lit(True))).drop("_n")


def apply_updates(table: DataFrame, changes: DataFrame, key: str,
                  columns: list[str]) -> DataFrame:
    """Overwrite ``columns`` of rows whose ``key`` is in ``changes`` (NULLs included).

    Unknown keys add nothing; the row count never changes. Two different changes
    for one key contradict each other and are an error.
    """
    renamed = one_change_per_key(changes.select(key, *[F.col(c).alias(f"_new_{c}") for c in columns]), key)
    j = table.join(renamed, key, "left")
    for c in columns:
        j = j.withColumn(c, F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)))
    return j.drop("_hit", *[f"_new_{c}" for c in columns])


def apply_article_updates(spark: SparkSession, articles: DataFrame,
                          changes: DataFrame, columns: list[str]) -> DataFrame:
    """Apply ``changes`` to the stored article table and return its next version."""
    return next_version(spark, articles, "articles-updated", "id", changes,
                        lambda rows: apply_updates(rows, changes, "id", columns))


def delete_runs(runs: DataFrame, articles: DataFrame, trends: DataFrame,
                requested: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete requested runs and their articles; a run that still has trends is blocked.

    Returns the report (``run_id, deleted, n_articles``), the remaining runs
    and the remaining articles.
    """
    req = requested.select(F.col("id").alias("run_id")).distinct()
    blocked = req.join(trends.select("run_id").distinct(), "run_id", "left_semi") \
        .withColumn("_blocked", F.lit(True))
    status = req.join(blocked, "run_id", "left").select(
        "run_id", F.col("_blocked").isNull().alias("deleted"))
    doomed = status.filter("deleted").select("run_id")
    counts = (articles.join(doomed, "run_id", "left_semi").groupBy("run_id")
              .agg(F.count(F.lit(1)).alias("_n")))
    report = status.join(counts, "run_id", "left").select(
        "run_id", "deleted",
        F.when(F.col("deleted"), F.coalesce("_n", F.lit(0))).otherwise(F.lit(0))
        .cast("long").alias("n_articles"))
    kept_runs = runs.join(doomed.withColumnRenamed("run_id", "id"), "id", "left_anti")
    kept_articles = articles.join(doomed, "run_id", "left_anti")
    return report, kept_runs, kept_articles


def delete_runs_with_snapshots(spark: SparkSession, runs: DataFrame, articles: DataFrame,
                               trends: DataFrame, requested: DataFrame) -> DataFrame:
    """Write the next versions of the stored runs and articles and a blocked-run report; return the report."""
    report, *_ = delete_runs(runs, articles, trends, requested)
    stored = snapshot(spark, report, "run-deletions")
    deleted = stored.filter("deleted").select("run_id")
    next_version(spark, runs, "runs-after-delete", "id", deleted.withColumnRenamed("run_id", "id"),
                 lambda rows: rows.join(deleted, rows["id"] == deleted["run_id"], "left_anti"))
    next_version(spark, articles, "articles-after-delete", "run_id", deleted,
                 lambda rows: rows.join(deleted, "run_id", "left_anti"))
    snapshot(spark, stored.filter(~F.col("deleted")), "runs-blocked")
    return stored


ARTICLE_STORE_COLUMNS = ["new_id", "run_id", "supply_channel", "title", "url", "pub_date",
                         "status", "text", "topic", "summary"]


def append_articles(spark: SparkSession, new: DataFrame, history: DataFrame,
                    store: str, batch_key: str) -> DataFrame:
    """Append ``new`` rows to the article store under ``store/batch=<batch_key>``.

    Rows get fresh ids above the largest id of ``history`` and of earlier
    batches in the store, numbered without a global sort, and a NULL status.
    The batch is written partitioned by publication day. A batch that is
    already committed is not written again, so a replay adds nothing.
    """
    batch_path = f"{store.rstrip('/')}/batch={batch_key}"
    numbered_schema = T.StructType(
        list(new.schema.fields) + [T.StructField("new_id", T.LongType()),
                                   T.StructField("status", T.StringType()),
                                   T.StructField("pub_day", T.DateType())])
    if not committed(spark, batch_path):
        top = history.agg(F.max("id")).first()[0] or 0
        earlier = [f"{store.rstrip('/')}/{d}" for d in child_names(spark, store)
                   if d.startswith("batch=") and committed(spark, f"{store.rstrip('/')}/{d}")]
        if earlier:
            with_batch = T.StructType(list(numbered_schema.fields)
                                      + [T.StructField("batch", T.StringType())])
            top = max(top, spark.read.schema(with_batch).option("basePath", store)
                      .parquet(*earlier).agg(F.max("new_id")).first()[0] or 0)
        numbered = dense_row_ids(new, top, "new_id").withColumn(
            "status", F.lit(None).cast("string"))
        # Append, not overwrite: a crashed attempt left no committed files, and
        # nothing already in the folder is ever removed.
        (numbered.withColumn("pub_day", F.to_date("pub_date"))
         .write.mode("append").partitionBy("pub_day").parquet(batch_path))
    return spark.read.schema(numbered_schema).parquet(batch_path)


MARK_CONSUMED_SQL = """
SELECT a.id, CASE WHEN c.id IS NOT NULL THEN 'V' ELSE a.status END AS status
FROM news_articles a LEFT JOIN (
  SELECT DISTINCT id FROM digest_picks
  WHERE url IS NULL OR NOT contains(url, '112-nieuws')) c ON a.id = c.id
"""

ARTICLE_TEXTS_SQL = """
SELECT id, text FROM news_articles
WHERE text IS NOT NULL AND id IN (SELECT id FROM digest_picks)
"""
