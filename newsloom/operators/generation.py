"""Digest generation through a caller's text-generation function, with failover.

``generate`` is any function from a pandas DataFrame of requests to a pandas
DataFrame of replies; it is where a model client is plugged in. Requests
carry ``request_id`` (``<digest>:<provider>:<section>``), the same for a
retried task, so the function can answer a repeated request from its own
cache instead of calling the model twice.

Every digest tries the known providers in its trial order (tier-1 providers
in a seeded random order per digest, then the higher tiers). Trial ``t``, for
all digests still pending at once:

1. one request per section (label group) to the digest's ``t``-th provider,
   sent through ``mapInPandas``; the replies are written before use, so a
   re-run task never changes a decided reply;
2. the sections are assembled (all good or the attempt fails) and, for
   complete digests, one image-prompt request carries the assembled text;
3. digests with a complete text and a good image prompt are decided and
   leave the pending set.

Concurrency towards the model is bounded by the number of partitions the
requests are spread over (``max_concurrent``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.hashing import order_key
from newsloom.operators import digest
from newsloom.sources.store import write_once

REQUEST_SCHEMA = ("request_id string, digest_id string, provider string, model string, "
                  "section int, prompt string")
REPLY_SCHEMA = ("request_id string, digest_id string, provider string, section int, "
                "http_status int, content string, replied_at timestamp_ntz")

# The image-prompt request sent with a digest's assembled text.
IMAGE_PROMPT_TEMPLATE = ("Beschrijf in een zin een illustratie bij dit nieuwsoverzicht:\n\n"
                         "{text}")

GenerateFn = Callable[[pd.DataFrame], pd.DataFrame]


def provider_trials(digests: DataFrame, providers: DataFrame,
                    seed: int = digest.DEFAULT_SEED) -> DataFrame:
    """``digest_id, provider, model, trial`` for every digest and known provider.

    The provider table is configuration, so it becomes a literal array
    exploded per digest: no join, and each digest's trial order is a sort of
    that array.
    """
    rows = providers.select("provider", "tier", "model").collect()
    options = F.array(*[F.struct(F.lit(r.provider).alias("provider"),
                                 F.lit(r.tier).alias("tier"),
                                 F.lit(r.model).alias("model")) for r in rows])
    per = digests.select("digest_id").distinct().select(
        "digest_id", F.explode(options).alias("_p"))
    key = F.struct(F.col("_p.tier"), order_key(seed, "provider", "digest_id",
                                               F.col("_p.provider")))
    w = F.row_number().over(Window.partitionBy("digest_id").orderBy(key))
    return per.select("digest_id", F.col("_p.provider").alias("provider"),
                      F.col("_p.model").alias("model"), w.cast("int").alias("trial"))


def _call(generate: GenerateFn) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    columns = [c.split()[0] for c in REPLY_SCHEMA.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch) == 0:
                continue
            out = generate(batch)
            yield out[columns]
    return run


def _replies(requests: DataFrame, generate: GenerateFn, path: str,
             max_concurrent: int) -> DataFrame:
    spark = requests.sparkSession
    spread = requests.repartition(max_concurrent, "request_id")
    write_once(spread.mapInPandas(_call(generate), REPLY_SCHEMA), path)
    return spark.read.schema(REPLY_SCHEMA).parquet(path)


def generate_with_callable(groups: DataFrame, providers: DataFrame, generate: GenerateFn,
                           out_dir: str, seed: int = digest.DEFAULT_SEED,
                           image_template: str = IMAGE_PROMPT_TEMPLATE,
                           max_concurrent: int = 8) -> DataFrame:
    """``digest_id, ok, provider, content, image_prompt`` per digest of ``groups``.

    ``groups`` is the output of ``group_by_label``; see the module docstring.
    """
    prompts = digest.build_prompts(groups).select("digest_id", F.col("grp").alias("section"),
                                                  "prompt")
    counts = digest.section_counts(groups)
    trials = provider_trials(counts, providers, seed)
    n_trials = trials.agg(F.max("trial")).first()[0] or 0
    pending = counts.select("digest_id")
    decided = None
    for t in range(1, n_trials + 1):
        chosen = trials.filter(F.col("trial") == t).join(pending, "digest_id", "left_semi")
        req = (prompts.join(chosen, "digest_id")
               .select(F.concat_ws(":", "digest_id", "provider", F.col("section").cast("string"))
                       .alias("request_id"), "digest_id", "provider", "model", "section",
                       "prompt"))
        sections = _replies(req, generate, f"{out_dir}/trial={t}/sections", max_concurrent)
        assembled = (digest.assemble_digests(sections, counts).filter("complete")
                     .drop("image_prompt"))
        image_req = (assembled.join(chosen.select("digest_id", "provider", "model"),
                                    ["digest_id", "provider"])
                     .select(F.concat_ws(":", "digest_id", "provider", F.lit("0"))
                             .alias("request_id"), "digest_id", "provider", "model",
                             F.lit(0).alias("section"),
                             F.replace(F.lit(image_template), F.lit("{text}"),
                                       F.col("content")).alias("prompt")))
        images = _replies(image_req, generate, f"{out_dir}/trial={t}/image", max_concurrent)
        good_image = (images.filter(digest.good_reply())
                      .groupBy("digest_id", "provider")
                      .agg(F.min("content").alias("image_prompt")))
        won = assembled.join(good_image, ["digest_id", "provider"]).select(
            "digest_id", "provider", "content", "image_prompt")
        decided = won if decided is None else decided.unionByName(won)
        pending = pending.join(won.select("digest_id"), "digest_id", "left_anti")
    result = counts.select("digest_id")
    if decided is not None:
        result = result.join(decided, "digest_id", "left")
    else:
        result = result.select("digest_id", F.lit(None).cast("string").alias("provider"),
                               F.lit(None).cast("string").alias("content"),
                               F.lit(None).cast("string").alias("image_prompt"))
    return result.select("digest_id", F.col("provider").isNotNull().alias("ok"), "provider",
                         "content", "image_prompt")
