"""Table changes: marking, updates, deletions and appends.

The small rows built here are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from newsloom.operators import changes, runs
from newsloom.sources.tables import SCHEMAS


def articles(spark, rows):
    return spark.createDataFrame(
        [(i, r, "Nieuws", "t", u, d, s, "x", "", "") for i, r, u, d, s in rows],
        SCHEMAS["news_articles"])


def test_mark_consumed_is_idempotent(spark, tmp_path):
    arts = articles(spark, [(1, 1, "a", None, None), (2, 1, "b/112-nieuws-x", None, None),
                            (3, 1, "c", None, "X")])
    picks = spark.createDataFrame([("d", 1, 1, "l", "a", "s"), ("d", 2, 1, "l", "a", "s"),
                                   ("d", 3, 2, "l", "b/112-nieuws-x", "s"),
                                   ("d", 4, 9, "l", "z", "s")],
                                  "digest_id string, slot int, id bigint, label string, "
                                  "url string, summary string")
    log = str(tmp_path / "log")
    first = changes.mark_consumed(spark, arts, picks, log)
    again = changes.mark_consumed(spark, arts, picks, log)
    expect = [(1, "V"), (2, None), (3, "X")]
    assert sorted((r.id, r.status) for r in first.collect()) == expect
    assert sorted((r.id, r.status) for r in again.collect()) == expect


def test_updates_keep_row_count_and_take_nulls(spark):
    arts = articles(spark, [(1, 1, "a", None, None), (2, 1, "b", None, None)])
    chg = spark.createDataFrame([(1, "T", None), (99, "Z", "Z")],
                                "id bigint, topic string, summary string")
    got = sorted((r.id, r.topic, r.summary)
                 for r in changes.apply_updates(arts, chg, "id", ["topic", "summary"]).collect())
    assert got == [(1, "T", None), (2, "", "")]


def test_delete_runs_blocks_runs_with_trends(spark):
    run_rows = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), None, "F", "C", "a", None),
                                      (2, dt.datetime(2024, 1, 1), None, "F", "C", "a", None),
                                      (3, dt.datetime(2024, 1, 1), None, "V", "C", "a", None)],
                                     SCHEMAS["crawl_runs"])
    arts = articles(spark, [(1, 1, "a", None, None), (2, 1, "b", None, None),
                            (3, 2, "c", None, None), (4, 3, "d", None, None)])
    trends = spark.createDataFrame([(1, 2, "x")], SCHEMAS["trend_terms"])
    req = spark.createDataFrame([(1,), (2,)], "id bigint")
    report, kept_runs, kept_arts = changes.delete_runs(run_rows, arts, trends, req)
    assert sorted(tuple(r) for r in report.collect()) == [(1, True, 2), (2, False, 0)]
    assert sorted(r.id for r in kept_runs.collect()) == [2, 3]
    assert sorted(r.id for r in kept_arts.collect()) == [3, 4]


def test_append_gives_fresh_ids_and_replay_adds_nothing(spark, tmp_path):
    history = articles(spark, [(5, 1, "a", None, None), (9, 1, "b", None, None)])
    new = (articles(spark, [(i, 1, f"n{i}", dt.datetime(2024, 1, 1 + i % 3), None)
                            for i in range(20)])
           .repartition(3).withColumnRenamed("id", "src_id").drop("status"))
    store = str(tmp_path / "store")
    first = changes.append_articles(spark, new, history, store, "b1")
    again = changes.append_articles(spark, new, history, store, "b1")
    ids = [r.new_id for r in first.collect()]
    assert len(ids) == 20 and len(set(ids)) == 20 and min(ids) > 9
    assert again.count() == 20
    assert first.filter(F.col("status").isNotNull()).count() == 0
    second = changes.append_articles(spark, new, history, store, "b2")
    assert min(r.new_id for r in second.collect()) > max(ids)


def test_run_ledger_fold_ignores_order_and_copies(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, 2, t.replace(hour=2), "V", "C", "a", "none"), (1, 1, t, "S", "C", "a", None),
            (1, 2, t.replace(hour=2), "V", "C", "a", "none"), (2, 2, t, "F", "M", None, None),
            (3, 1, t, "S", "C", "b", None)]
    ev = spark.createDataFrame(rows, SCHEMAS["run_events"])
    got = {r.id: tuple(r)[1:] for r in runs.fold_run_ledger(ev).collect()}
    assert got == {1: (True, t, t.replace(hour=2), "V", "C", "a", "none", 2),
                   2: (False, t, t, "F", "M", None, None, 1),
                   3: (True, t, None, "S", "C", "b", None, 1)}
