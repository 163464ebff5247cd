"""Generation through a caller's function: failover order, requests and replies."""

import tempfile

import numpy as np
import pandas as pd
import pytest

from newsloom.operators import digest, generation
from newsloom.sources import tables


def fake_generate(batch: pd.DataFrame) -> pd.DataFrame:
    """Made up for the test: a stand-in model with fixed failures.

    'orakel' always fails; 'zephyr' fails on section 2; every other reply is
    a short text derived from the prompt.
    """
    bad = (batch["provider"] == "orakel") | ((batch["provider"] == "zephyr")
                                              & (batch["section"] == 2))
    return pd.DataFrame({
        "request_id": batch["request_id"], "digest_id": batch["digest_id"],
        "provider": batch["provider"], "section": batch["section"].astype("int32"),
        "http_status": np.where(bad, 500, 200).astype("int32"),
        "content": np.where(bad, None, "tekst " + batch["prompt"].str.slice(0, 12)),
        "replied_at": pd.Timestamp("2024-03-10 12:00:00")})


@pytest.fixture(scope="module")
def generated(spark, sf001):
    groups = digest.group_by_label_job(spark, sf001)
    providers = tables.read_table(spark, sf001, "ai_providers")
    out = tempfile.mkdtemp(prefix="generation-")
    res = generation.generate_with_callable(groups, providers, fake_generate, out)
    return groups, providers, out, {r.digest_id: r for r in res.collect()}


def test_winner_is_first_provider_in_trial_order_that_succeeds(spark, generated):
    groups, providers, _, got = generated
    counts = {r.digest_id: r.n for r in digest.section_counts(groups).collect()}
    order = {}
    for r in generation.provider_trials(digest.section_counts(groups), providers).collect():
        order.setdefault(r.digest_id, []).append((r.trial, r.provider))
    assert set(got) == set(counts)
    for d, n in counts.items():
        ranked = [p for _, p in sorted(order[d])]
        ok = [p for p in ranked if p != "orakel" and not (p == "zephyr" and n >= 2)]
        assert got[d].ok == bool(ok)
        if ok:
            assert got[d].provider == ok[0]
            assert got[d].content.count("\n") == n
            assert got[d].image_prompt.startswith("tekst ")


def test_decided_digests_get_no_later_requests(spark, generated):
    groups, providers, out, got = generated
    trial_of = {(r.digest_id, r.provider): r.trial for r in generation.provider_trials(
        digest.section_counts(groups), providers).collect()}
    replies = spark.read.schema(generation.REPLY_SCHEMA).parquet(
        *[f"{out}/trial={t}/sections" for t in range(1, 5)]).collect()
    ids = [r.request_id for r in replies]
    assert len(ids) == len(set(ids))
    for r in replies:
        d = got[r.digest_id]
        if d.ok:
            assert trial_of[(r.digest_id, r.provider)] <= trial_of[(r.digest_id, d.provider)]
