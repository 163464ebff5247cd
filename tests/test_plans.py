"""Physical plans: top-k draws limit per group before the shuffle; no costly node types."""

import pytest

from newsloom.operators import analytics, extract, pools, quality, runs, sampling, trends

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [sampling.quota_sample_job, sampling.backfill_job,
                                 trends.first_trends_job])
def test_top_k_per_group_plans_a_window_group_limit(spark, sf001, job):
    df = job(spark, sf001)
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


@pytest.mark.parametrize("job", [
    pools.recent_pool_job, sampling.select_recent_digest_job, runs.run_failure_rates_job,
    trends.trend_daily_counts_job, quality.dedup_by_url_key_job, quality.orphan_articles_job,
    analytics.channel_daily_counts_job, analytics.refetch_counts_job,
    extract.unseen_links_job, extract.article_bodies_job])
def test_no_cartesian_nested_loop_or_row_python(spark, sf001, job):
    df = job(spark, sf001)
    df.collect()
    plan = _plan(df)
    assert not [f for f in FORBIDDEN if f in plan]


def test_pool_scan_pushes_filters_and_prunes_columns(spark, sf001):
    df = pools.recent_pool_job(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(supply_channel), EqualTo(supply_channel,Nieuws)" in plan
    assert "text" not in plan.split("ReadSchema: ")[1].split(">")[0]
