"""The run log: folding run events, durations, failure rates and stale runs.

Runs are logged append-only: an open event (seq 1, status ``S``) and later
updates. ``fold_run_ledger`` folds them into one current row per run in a
single aggregation (partial aggregates are combined map-side, so a run with
many events costs nothing extra in the shuffle).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.plans.ranking import global_rank
from newsloom.sources import tables
from newsloom.sources.store import snapshot

LEDGER_COLUMNS = ["id", "opened", "start_datetime", "end_datetime", "status", "type",
                  "action", "ai_provider", "n_events"]


def elapsed_us(start: str, end: str):
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})")


def ledger_aggregates(events: DataFrame, distinct_events: bool = True) -> DataFrame:
    """Per run id: the last and first event, whether it was opened, and the event count.

    ``distinct_events=False`` counts rows; use it only on events already
    deduplicated on ``(id, seq)`` (the streaming ledger does that in its state).
    """
    last = F.max(F.struct("seq", "event_time", "status", "type", "action", "ai_provider"))
    first = F.min(F.struct("seq", "event_time"))
    n = F.countDistinct("seq") if distinct_events else F.count(F.lit(1))
    return events.groupBy("id").agg(
        last.alias("_last"), first.alias("_first"),
        F.max(F.col("seq") == 1).alias("opened"), n.cast("int").alias("n_events"))


def ledger_rows(agg: DataFrame) -> DataFrame:
    """The current run row from ``ledger_aggregates``: the highest ``seq`` sets the values."""
    return agg.select(
        "id", F.coalesce("opened", F.lit(False)).alias("opened"),
        F.col("_first.event_time").alias("start_datetime"),
        F.when(F.col("_last.seq") > 1, F.col("_last.event_time")).alias("end_datetime"),
        F.col("_last.status").alias("status"), F.col("_last.type").alias("type"),
        F.col("_last.action").alias("action"),
        F.col("_last.ai_provider").alias("ai_provider"), "n_events")


def fold_run_ledger(events: DataFrame) -> DataFrame:
    """One row per run id; the highest ``seq`` sets the current values (last write wins)."""
    return ledger_rows(ledger_aggregates(events))


def fold_run_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    """Fold the run event log and write the folded runs as a new snapshot."""
    folded = fold_run_ledger(tables.read_table(spark, root, "run_events"))
    return snapshot(spark, folded, "runs-folded")


def run_durations(runs: DataFrame, action_prefix: str | None = None) -> DataFrame:
    """Runs with an action: start, end, elapsed microseconds, provider; rank 1 = newest."""
    rows = runs.filter(F.col("action").isNotNull())
    if action_prefix is not None:
        rows = rows.filter(F.col("action").startswith(action_prefix))
    rows = rows.select("id", "action", "start_datetime", "end_datetime",
                       elapsed_us("start_datetime", "end_datetime").alias("duration_us"),
                       "ai_provider")
    return global_rank(rows, [F.col("start_datetime").desc_nulls_last(), F.col("id").asc()])


def run_durations_job(spark: SparkSession, root: str) -> DataFrame:
    return run_durations(tables.runs(spark, root))


def digest_run_durations_job(spark: SparkSession, root: str) -> DataFrame:
    """Durations of digest-making runs (action starting ``maak``)."""
    return run_durations(tables.runs(spark, root), "maak")


def run_failure_rates(runs: DataFrame) -> DataFrame:
    """Per action and start day: runs, failures, open runs and mean closed duration."""
    dur_s = elapsed_us("start_datetime", "end_datetime") / F.lit(1_000_000.0)
    return (runs.groupBy("action", F.to_date("start_datetime").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_runs"),
                 F.count(F.when(F.col("status") == "F", 1)).alias("n_failed"),
                 F.count(F.when(F.col("end_datetime").isNull(), 1)).alias("n_open"),
                 F.avg(dur_s).alias("mean_duration_s")))


def run_failure_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return run_failure_rates(tables.runs(spark, root))


def stale_open_runs(runs: DataFrame, as_of: dt.datetime,
                    threshold: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Runs without an end that started at least ``threshold`` before ``as_of``."""
    # Written as text: a datetime literal would pass through the session time zone.
    as_of_col = F.lit(str(as_of)).cast("timestamp_ntz")
    limit = F.lit(str(as_of - threshold)).cast("timestamp_ntz")
    return (runs.filter(F.col("end_datetime").isNull() & (F.col("start_datetime") <= limit))
            .select("id", "action", "start_datetime",
                    F.timestamp_diff("MICROSECOND", F.col("start_datetime"), as_of_col)
                    .alias("open_us")))


# The end of the archived run log.
LOG_END = dt.datetime(2024, 4, 1)


def stale_open_runs_job(spark: SparkSession, root: str, as_of: dt.datetime = LOG_END,
                        threshold: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Open runs older than ``threshold`` as of ``as_of``."""
    return stale_open_runs(tables.runs(spark, root), as_of, threshold)


RUN_DURATIONS_SQL = """
SELECT id, action, start_datetime, end_datetime,
       epoch_us(end_datetime) - epoch_us(start_datetime) AS duration_us, ai_provider,
       CAST(row_number() OVER (ORDER BY start_datetime DESC, id) AS INTEGER) AS rank
FROM crawl_runs WHERE action IS NOT NULL
"""

DIGEST_RUN_DURATIONS_SQL = """
SELECT id, action, start_datetime, end_datetime,
       epoch_us(end_datetime) - epoch_us(start_datetime) AS duration_us, ai_provider,
       CAST(row_number() OVER (ORDER BY start_datetime DESC, id) AS INTEGER) AS rank
FROM crawl_runs WHERE starts_with(action, 'maak')
"""

RUN_FAILURE_RATES_SQL = """
SELECT action, CAST(start_datetime AS DATE) AS day, count(*) AS n_runs,
       count(*) FILTER (WHERE status = 'F') AS n_failed,
       count(*) FILTER (WHERE end_datetime IS NULL) AS n_open,
       avg((epoch_us(end_datetime) - epoch_us(start_datetime)) / 1000000.0) AS mean_duration_s
FROM crawl_runs GROUP BY action, CAST(start_datetime AS DATE)
"""

STALE_OPEN_RUNS_SQL = """
SELECT id, action, start_datetime,
       epoch_us(TIMESTAMP '2024-04-01 00:00:00') - epoch_us(start_datetime) AS open_us
FROM crawl_runs
WHERE end_datetime IS NULL AND start_datetime <= TIMESTAMP '2024-04-01 00:00:00' - INTERVAL 1 HOUR
"""

def run_article_yield(runs: DataFrame, pages: DataFrame, articles: DataFrame) -> DataFrame:
    """Per collect action and start day: runs, article fetches, good fetches, stored rows.

    Fetches and stored articles are counted per run first (partial counts
    combine map-side, so the archive-import run costs one row per task),
    then joined to the run table and summed per action and day.
    """
    fetches = (pages.filter(F.col("kind") == "article").groupBy("run_id")
               .agg(F.count(F.lit(1)).alias("_f"),
                    F.count(F.when((F.col("http_status") == 200) & F.col("html").isNotNull(),
                                   1)).alias("_ok")))
    stored = articles.groupBy("run_id").agg(F.count(F.lit(1)).alias("_s"))
    collect = runs.filter(F.col("type") == "C").select(
        F.col("id").alias("run_id"), "action", F.to_date("start_datetime").alias("day"))
    j = collect.join(fetches, "run_id", "left").join(stored, "run_id", "left")
    return j.groupBy("action", "day").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.coalesce(F.sum("_f"), F.lit(0)).alias("n_fetches"),
        F.coalesce(F.sum("_ok"), F.lit(0)).alias("n_ok_fetches"),
        F.coalesce(F.sum("_s"), F.lit(0)).alias("n_stored"))


def run_article_yield_job(spark: SparkSession, root: str) -> DataFrame:
    """How many articles each collect action stores for the pages it fetches."""
    return run_article_yield(tables.runs(spark, root), tables.pages(spark, root),
                             tables.articles(spark, root))


RUN_ARTICLE_YIELD_SQL = """
WITH r AS (SELECT id, action, CAST(start_datetime AS DATE) AS day FROM crawl_runs
           WHERE type = 'C'),
f AS (SELECT run_id, count(*) AS n_fetch,
             count(*) FILTER (WHERE http_status = 200 AND html IS NOT NULL) AS n_ok
      FROM crawl_pages WHERE kind = 'article' GROUP BY 1),
a AS (SELECT run_id, count(*) AS n_stored FROM news_articles GROUP BY 1)
SELECT r.action, r.day, count(*) AS n_runs, coalesce(sum(f.n_fetch), 0) AS n_fetches,
       coalesce(sum(f.n_ok), 0) AS n_ok_fetches, coalesce(sum(a.n_stored), 0) AS n_stored
FROM r LEFT JOIN f ON f.run_id = r.id LEFT JOIN a ON a.run_id = r.id
GROUP BY 1, 2
"""

FOLD_RUN_LEDGER_SQL = """
WITH e AS (SELECT DISTINCT * FROM run_events),
last AS (SELECT DISTINCT ON (id) id, seq, event_time, status, type, action, ai_provider
         FROM e ORDER BY id, seq DESC),
first AS (SELECT DISTINCT ON (id) id, event_time FROM e ORDER BY id, seq),
agg AS (SELECT id, bool_or(seq = 1) AS opened, CAST(count(DISTINCT seq) AS INTEGER) AS n_events
        FROM e GROUP BY id)
SELECT a.id, a.opened, f.event_time AS start_datetime,
       CASE WHEN l.seq > 1 THEN l.event_time END AS end_datetime,
       l.status, l.type, l.action, l.ai_provider, a.n_events
FROM agg a JOIN last l ON a.id = l.id JOIN first f ON a.id = f.id
"""
