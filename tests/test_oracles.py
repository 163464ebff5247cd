"""Every query with an exact answer equals its reference SQL at scale 0.01."""

import pytest

from newsloom.operators import (analytics, changes, channels, digest, pools, quality, runs,
                                sampling, trends)
from newsloom.streaming import hourly_counts, run_ledger, trend_counts
from tests.oracle import assert_same

CASES = [
    (pools.recent_pool_job, pools.RECENT_POOL_SQL),
    (pools.sport_pool_job, pools.SPORT_POOL_SQL),
    (pools.entertainment_pool_job, pools.ENTERTAINMENT_POOL_SQL),
    (pools.daily_pool_sizes_job, pools.DAILY_POOL_SIZES_SQL),
    (sampling.quota_sample_job, sampling.QUOTA_SAMPLE_SQL),
    (sampling.backfill_job, sampling.BACKFILL_SQL),
    (sampling.select_recent_digest_job, sampling.SELECT_RECENT_DIGEST_SQL),
    (sampling.select_sport_digest_job, sampling.SELECT_SPORT_DIGEST_SQL),
    (sampling.select_entertainment_digest_job, sampling.SELECT_ENTERTAINMENT_DIGEST_SQL),
    (sampling.category_pool_job, sampling.CATEGORY_POOL_SQL),
    (runs.run_durations_job, runs.RUN_DURATIONS_SQL),
    (runs.digest_run_durations_job, runs.DIGEST_RUN_DURATIONS_SQL),
    (runs.run_failure_rates_job, runs.RUN_FAILURE_RATES_SQL),
    (runs.stale_open_runs_job, runs.STALE_OPEN_RUNS_SQL),
    (runs.fold_run_ledger_job, runs.FOLD_RUN_LEDGER_SQL),
    (runs.run_article_yield_job, runs.RUN_ARTICLE_YIELD_SQL),
    (trends.first_trends_job, trends.FIRST_TRENDS_SQL),
    (trends.trend_daily_counts_job, trends.TREND_DAILY_COUNTS_SQL),
    (trends.top_trends_job, trends.TOP_TRENDS_SQL),
    (trends.trend_summaries_job, trends.TREND_SUMMARIES_SQL),
    (trends.trending_articles_job, trends.TRENDING_ARTICLES_SQL),
    (quality.validate_articles_job, quality.VALIDATE_ARTICLES_SQL),
    (quality.dedup_by_url_key_job, quality.DEDUP_BY_URL_KEY_SQL),
    (quality.url_key_conflicts_job, quality.URL_KEY_CONFLICTS_SQL),
    (quality.orphan_articles_job, quality.ORPHAN_ARTICLES_SQL),
    (channels.classify_by_url_job, channels.CLASSIFY_BY_URL_SQL),
    (channels.override_channel_job, channels.OVERRIDE_CHANNEL_SQL),
    (analytics.channel_daily_counts_job, analytics.CHANNEL_DAILY_COUNTS_SQL),
    (analytics.title_repeats_across_hosts_job, analytics.TITLE_REPEATS_ACROSS_HOSTS_SQL),
    (analytics.source_publication_lag_job, analytics.SOURCE_PUBLICATION_LAG_SQL),
    (analytics.provider_success_rates_job, analytics.PROVIDER_SUCCESS_RATES_SQL),
    (analytics.crawl_status_summary_job, analytics.CRAWL_STATUS_SUMMARY_SQL),
    (analytics.refetch_counts_job, analytics.REFETCH_COUNTS_SQL),
    (digest.drop_blocked_urls_job, digest.DROP_BLOCKED_URLS_SQL),
    (digest.export_digest_records_job, digest.EXPORT_DIGEST_RECORDS_SQL),
    (digest.group_by_label_job, digest.GROUP_BY_LABEL_SQL),
    (digest.build_prompts_job, digest.BUILD_PROMPTS_SQL),
    (digest.assemble_digests_job, digest.ASSEMBLE_DIGESTS_SQL),
    (digest.generate_with_failover_job, digest.GENERATE_WITH_FAILOVER_SQL),
    (digest.generate_fixed_order_job, digest.GENERATE_FIXED_ORDER_SQL),
    (digest.title_digests_job, digest.TITLE_DIGESTS_SQL),
    (digest.failover_depth_job, digest.FAILOVER_DEPTH_SQL),
    (changes.mark_consumed_job, changes.MARK_CONSUMED_SQL),
    (changes.article_texts_job, changes.ARTICLE_TEXTS_SQL),
    (hourly_counts.hourly_channel_counts_stream_job, hourly_counts.HOURLY_CHANNEL_COUNTS_SQL),
    (run_ledger.run_ledger_stream_job, runs.FOLD_RUN_LEDGER_SQL),
    (trend_counts.trend_counts_stream_job, trends.TREND_DAILY_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)
