"""Digest selection properties: row counts, repeats, reproducibility, plan shape."""

import datetime as dt

from newsloom.operators import pools, sampling


def pool(spark, rows):
    return spark.createDataFrame(
        [(dt.date(2024, 1, 15), i, 1, u, dt.datetime(2024, 1, 15), "t", dt.datetime(2024, 1, 15))
         for i, u in rows],
        "day date, id bigint, run_id bigint, url string, pub_date timestamp_ntz, title string, "
        "start_datetime timestamp_ntz")


def slots(spark, p, rule, seed=1):
    arts = spark.createDataFrame([(r.id, r.title, r.url, "x") for r in p.collect()],
                                 "id bigint, title string, url string, text string")
    return sampling.select_digest(p, arts, rule, seed).collect()


def test_two_rows_of_one_site_give_four_slots(spark):
    p = pool(spark, [(1, "https://omroep.example/a"), (2, "https://omroep.example/b")])
    got = slots(spark, p, sampling.RECENT_DIGEST)
    assert len(got) == 4 and sorted(r.id for r in got) == [1, 1, 2, 2]
    assert sorted(r.slot for r in got) == [1, 2, 3, 4]


def test_unlisted_site_only_by_backfill(spark):
    p = pool(spark, [(i, f"https://www.tv.example/x/{i}") for i in range(9)])
    got = slots(spark, p, sampling.SPORT_DIGEST)
    assert len(got) == 6 and len({r.id for r in got}) == 6


def test_row_count_formula_and_seed(spark):
    rows = [(i, ["https://tvnieuws.example/nieuws/", "https://omroep.example/",
                 "https://www.regio-omroep.example/", "https://x.example/"][i % 4] + str(i))
            for i in range(11)]
    p = pool(spark, rows)
    a = slots(spark, p, sampling.RECENT_DIGEST, seed=3)
    b = slots(spark, p, sampling.RECENT_DIGEST, seed=3)
    assert sorted(a) == sorted(b)
    assert len(a) == 6 + min(0, 11)


def test_result_does_not_depend_on_partitioning(spark, sf001):
    from newsloom.sources import tables
    arts, runs_ = tables.articles(spark, sf001), tables.runs(spark, sf001)
    one = sampling.select_digest_for(arts.coalesce(1), runs_, sampling.RECENT_DIGEST).collect()
    many = sampling.select_digest_for(arts.repartition(7), runs_,
                                      sampling.RECENT_DIGEST).collect()
    assert sorted(one) == sorted(many)


def test_quota_draw_is_limited_before_the_shuffle(spark, sf001):
    plan = sampling.quota_sample_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
