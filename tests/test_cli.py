"""The command-line runner finds every job and writes a job's result."""

import tempfile

import pytest

from newsloom import cli
from newsloom.operators import pools


def test_every_job_function_is_listed():
    names = cli.jobs()
    for expected in ("recent_pool", "select_recent_digest", "ingest_articles",
                     "publish_digests", "channel_classifier", "hourly_channel_counts_stream",
                     "near_duplicate_articles", "trend_article_matches"):
        assert expected in names
    assert all(callable(f) for f in names.values())


def test_runs_a_job_and_writes_its_result(spark, sf001):
    out = tempfile.mkdtemp(prefix="cli-") + "/recent_pool"
    cli.main(["recent_pool", sf001, out])
    written = spark.read.parquet(out)
    expected = pools.recent_pool_job(spark, sf001)
    assert sorted(map(tuple, written.collect()), key=str) == \
        sorted(map(tuple, expected.collect()), key=str)


def test_unknown_job_is_an_error():
    with pytest.raises(SystemExit):
        cli.main(["no_such_job", "/nowhere", "/nowhere/out"])
