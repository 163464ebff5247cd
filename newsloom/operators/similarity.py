"""Near-duplicate articles and story clusters.

Texts become sets of 5-word shingles (hashed to 64 bits). Articles with the
same shingle set are collapsed first, so a story copied verbatim a thousand
times is banded once. Candidate pairs come from MinHash locality-sensitive
hashing: ``bands`` bands of ``rows`` MinHash values each; two texts become
candidates when one band matches. The signature is the one vectorised step
(an Arrow-batched pandas UDF over numpy); everything else is built-in. Every candidate's Jaccard similarity is
then computed exactly from the shingle sets, so no reported pair is below
the threshold and every reported similarity is exact.

With the defaults (24 bands of 3 rows) a pair with similarity 0.8 is missed
with probability (1 - 0.8^3)^24, less than 1 in 10 million.

Story clusters are connected components of the near-duplicate pairs and of
same-day equal normalised titles, found by min-label propagation: every
round a node takes the smallest label among itself and its neighbours, then
jumps to its label's label. Each round is checkpointed, so the lineage stays
short however many rounds the graph needs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsloom.functions.text import host_of, norm_title
from newsloom.plans.joins import pairs_across_groups, pairs_within_groups
from newsloom.session import checkpoint_root
from newsloom.sources import tables
from newsloom.sources.store import snapshot

WORD = r"[\p{L}\p{N}]+"
SHINGLE_WORDS = 5
MIN_WORDS = 50
THRESHOLD = 0.8
BANDS = 24
ROWS = 3


def shingle_sets(articles: DataFrame, min_words: int = MIN_WORDS,
                 k: int = SHINGLE_WORDS) -> DataFrame:
    """``id, sh``: the distinct hashed k-word shingles of texts of at least ``min_words`` words."""
    words = F.regexp_extract_all(F.lower(F.col("text")), F.lit(WORD), F.lit(0))
    docs = (articles.filter(F.col("text").isNotNull())
            .select("id", words.alias("w")).filter(F.size("w") >= min_words))
    shingles = F.transform(F.sequence(F.lit(1), F.size("w") - (k - 1)),
                           lambda i: F.xxhash64(F.array_join(F.slice("w", i, k), " ")))
    return docs.select("id", F.array_distinct(shingles).alias("sh"))


# Per-hash-function seeds of the MinHash signature: the odd multiples of the
# 64-bit golden ratio constant, a fixed and reproducible choice.
_GOLDEN = 0x9E3779B97F4A7C15


def _mix64(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser, elementwise on unsigned 64-bit integers (wrapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def minhash_signature(n: int) -> Callable[[Column], Column]:
    """A vectorised UDF: the ``n`` MinHash values of each array of 64-bit shingle hashes.

    Hash function ``i`` is ``mix(h + seed_i)``; each row is one numpy
    ``(n, k)`` matrix minimum, so a task hashes its whole Arrow batch without
    a Python step per shingle.
    """
    seeds = (np.arange(1, 2 * n, 2, dtype=np.uint64) * np.uint64(_GOLDEN))[:, None]

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def signature(col: pd.Series) -> pd.Series:
        out = []
        with np.errstate(over="ignore"):
            for arr in col:
                h = np.asarray(arr, dtype=np.int64).view(np.uint64)[None, :]
                out.append(_mix64(h + seeds).min(axis=1).view(np.int64))
        return pd.Series(out)

    return signature


def jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def text_marks(sets: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``id, n, h, buckets``: size and hash of each shingle set and its LSH bucket of each band.

    These marks are a fraction of a set's size and are written once, so that only the
    sets of candidates ever need to be moved.
    """
    sig = sets.select("id", F.size("sh").alias("n"), F.xxhash64(F.array_sort("sh")).alias("h"),
                      minhash_signature(bands * rows)(F.col("sh")).alias("mh"))
    buckets = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                          lambda b: F.xxhash64(b, F.slice("mh", b * rows + 1, rows)))
    return snapshot(sets.sparkSession, sig.select("id", "n", "h", buckets.alias("buckets")), "text-marks")


def identical_copies(marks: DataFrame) -> DataFrame:
    """``id, rep``: every text whose shingle set a smaller id has too, with the smallest such id.

    A set copied many times is banded and verified once, for its representative.
    """
    groups = marks.groupBy("n", "h").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    copies = marks.select("id", "n", "h").join(groups, ["n", "h"]).filter("id != rep").select("id", "rep")
    return snapshot(marks.sparkSession, copies, "identical-copies")


def verified_rep_pairs(sets: DataFrame, marks: DataFrame, copies: DataFrame,
                       threshold: float = THRESHOLD) -> DataFrame:
    """``ra < rb, sim``: LSH candidates among representatives, kept when exact Jaccard passes."""
    spark = sets.sparkSession
    buckets = (marks.join(copies, "id", "left_anti")
               .select("id", F.explode(F.array_distinct("buckets")).alias("_bucket")))
    # Nearly all buckets hold one text. They are counted where they are gathered, as
    # counting them beforehand would only fill memory, and go no further.
    shared = snapshot(spark, buckets.select("_bucket").repartition("_bucket").groupBy("_bucket")
                      .agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_bucket"), "shared-buckets")
    meeting = snapshot(spark, buckets.join(shared, "_bucket", "left_semi"), "texts-that-meet")
    # Texts sharing a band value are candidates; the pairs of a large bucket
    # (a story rewritten many times) are spread over tasks by salting.
    cand = snapshot(spark, pairs_within_groups(meeting, "_bucket", "id")
                    .select(F.col("a").alias("ra"), F.col("b").alias("rb")).distinct(), "candidates")
    ids = snapshot(spark, cand.select(F.explode(F.array("ra", "rb")).alias("id")).distinct(), "candidate-ids")
    known = snapshot(spark, sets.join(ids, "id", "left_semi"), "candidate-sets")
    sa = known.select(F.col("id").alias("ra"), F.col("sh").alias("sa"))
    sb = known.select(F.col("id").alias("rb"), F.col("sh").alias("sb"))
    return (cand.join(sa, "ra").join(sb, "rb")
            .select("ra", "rb", jaccard(F.col("sa"), F.col("sb")).alias("sim"))
            .filter(F.col("sim") >= threshold))


def near_duplicate_pairs(sets: DataFrame, threshold: float = THRESHOLD, bands: int = BANDS,
                         rows: int = ROWS) -> DataFrame:
    """``id_a < id_b, sim`` for every pair with exact shingle Jaccard at least ``threshold``.

    The result lists every pair, so copies of one text yield all their pairs
    with ``sim = 1``; that part of the output is quadratic in the number of
    copies by definition. Clustering does not need it (see ``story_clusters``).
    """
    marks = text_marks(sets, bands, rows)
    copies = identical_copies(marks)
    verified = snapshot(sets.sparkSession, verified_rep_pairs(sets, marks, copies, threshold)
                        .select(F.col("ra").alias("ga"), F.col("rb").alias("gb"), "sim"), "verified-pairs")
    # Expand representatives back to every member of their identical-set
    # group; both expansions are salted so a much-copied text is spread over
    # many tasks. Texts without a copy or a near one have no pairs.
    reps = (copies.select("rep").unionByName(verified.select(F.explode(F.array("ga", "gb")).alias("rep")))
            .distinct())
    members = copies.unionByName(reps.select(F.col("rep").alias("id"), "rep"))
    across = (pairs_across_groups(verified, members, "rep", "id")
              .join(verified, ["ga", "gb"])
              .select(F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b"),
                      "sim"))
    within = (pairs_within_groups(members, "rep", "id")
              .select(F.col("a").alias("id_a"), F.col("b").alias("id_b"),
                      F.lit(1.0).alias("sim")))
    return across.unionByName(within)


def near_duplicate_articles_job(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of stored articles whose texts are nearly the same."""
    checkpoint_root(spark)
    return near_duplicate_pairs(shingle_sets(tables.articles(spark, root)))


def title_edges(articles: DataFrame) -> DataFrame:
    """Same-day equal normalised titles, as star edges to the group's smallest id."""
    t = (articles.filter(F.col("title").isNotNull() & F.col("pub_date").isNotNull())
         .select("id", F.to_date("pub_date").alias("day"),
                 norm_title(F.col("title")).alias("norm")))
    first = t.groupBy("day", "norm").agg(F.min("id").alias("root"))
    return (t.join(first, ["day", "norm"]).filter(F.col("id") != F.col("root"))
            .select(F.col("root").alias("src"), F.col("id").alias("dst")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, cluster`` (smallest id of the component) for every node of ``edges``."""
    both = (edges.select("src", "dst")
            .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .distinct().checkpoint(eager=True))
    labels = (both.select(F.col("src").alias("id")).distinct()
              .withColumn("cluster", F.col("id")).checkpoint(eager=True))
    while True:
        sent = (both.join(labels.withColumnRenamed("id", "src"), "src")
                .select(F.col("dst").alias("id"), "cluster"))
        merged = labels.unionByName(sent).groupBy("id").agg(F.min("cluster").alias("cluster"))
        hop = merged.select(F.col("id").alias("cluster"), F.col("cluster").alias("_next"))
        jumped = (merged.join(hop, "cluster", "left")
                  .select("id", F.least("cluster", F.coalesce("_next", "cluster"))
                          .alias("cluster"))
                  .checkpoint(eager=True))
        changed = (jumped.join(labels.withColumnRenamed("cluster", "_old"), "id")
                   .filter(F.col("cluster") != F.col("_old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels


def similarity_edges(sets: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``src, dst`` edges whose components equal those of all near-duplicate pairs.

    Copies of one text are linked to their representative (a star, linear in
    the number of copies) instead of pairwise; representatives are linked by
    verified LSH pairs.
    """
    marks = text_marks(sets)
    copies = identical_copies(marks)
    star = copies.select(F.col("rep").alias("src"), F.col("id").alias("dst"))
    rep_pairs = verified_rep_pairs(sets, marks, copies, threshold).select(
        F.col("ra").alias("src"), F.col("rb").alias("dst"))
    return star.unionByName(rep_pairs)


def story_clusters(articles: DataFrame, edges: DataFrame) -> DataFrame:
    """Articles in components of two or more, with the component's smallest id and size."""
    comps = connected_components(edges.select("src", "dst").unionByName(title_edges(articles)))
    sizes = comps.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "cluster").filter(F.col("size") >= 2).select("id", "cluster", "size")


def story_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of near-duplicate texts and same-day equal titles."""
    checkpoint_root(spark)
    arts = tables.articles(spark, root)
    edges = similarity_edges(shingle_sets(arts)).checkpoint(eager=True)
    return story_clusters(arts, edges)


def cluster_spread(clusters: DataFrame, articles: DataFrame) -> DataFrame:
    """Per story cluster: size, distinct hosts and channels, first and last publication."""
    rows = clusters.select("id", "cluster").join(
        articles.select("id", host_of(F.col("url")).alias("host"), "supply_channel",
                        "pub_date"), "id")
    return rows.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), F.countDistinct("host").alias("n_hosts"),
        F.countDistinct("supply_channel").alias("n_channels"),
        F.min("pub_date").alias("first_pub"), F.max("pub_date").alias("last_pub"))


def story_cluster_spread_job(spark: SparkSession, root: str) -> DataFrame:
    """How widely each story cluster spreads over hosts, channels and time."""
    return cluster_spread(story_clusters_job(spark, root), tables.articles(spark, root))
