"""Pairs within and across large groups, without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR_CHUNK = 1024


def _bucketed(members: DataFrame, group: str, ident: str, chunk: int) -> DataFrame:
    """Members with ``_B`` (bucket count of their group) and ``_k`` (their bucket)."""
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    n_buckets = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(chunk))).cast("int")
    return (members.join(sizes, group).withColumn("_B", n_buckets)
            .withColumn("_k", F.pmod(F.xxhash64(ident), F.col("_B")).cast("int")))


def pairs_within_groups(members: DataFrame, group: str, ident: str,
                        chunk: int = PAIR_CHUNK) -> DataFrame:
    """Every unordered pair ``(a < b)`` of ``ident`` values sharing a ``group``.

    A group of n members is split into ceil(n / chunk) hash buckets and each
    bucket pair (i <= j) is its own join key, so a task handles at most about
    chunk * chunk pairs however large the group; the output itself holds
    n(n - 1) / 2 rows per group.
    """
    m = _bucketed(members.select(group, ident), group, ident, chunk)
    left = m.select(group, F.col(ident).alias("_a"), F.col("_k").alias("_i"),
                    F.explode(F.sequence(F.col("_k"), F.col("_B") - 1)).alias("_j"))
    right = m.select(group, F.col(ident).alias("_b"), F.col("_k").alias("_j"),
                     F.explode(F.sequence(F.lit(0), F.col("_k"))).alias("_i"))
    joined = left.join(right, [group, "_i", "_j"])
    return (joined.filter((F.col("_i") < F.col("_j")) | (F.col("_a") < F.col("_b")))
            .select(group, F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")))


def pairs_across_groups(edges: DataFrame, members: DataFrame, group: str, ident: str,
                        chunk: int = PAIR_CHUNK) -> DataFrame:
    """For each edge ``(ga, gb)``, every pair of a member of ``ga`` with a member of ``gb``.

    Members of both groups are bucketed as in ``pairs_within_groups``; the
    copy of a ``ga`` member in bucket i goes to every key (i, j) of ``gb``'s
    buckets and vice versa, so each member pair meets in exactly one task of
    about chunk * chunk pairs. Columns: ``ga, gb, a, b`` (a from ga, b from gb).
    """
    m = _bucketed(members.select(group, ident), group, ident, chunk)
    sizes = m.select(group, "_B").distinct()
    e = (edges.select("ga", "gb")
         .join(sizes.select(F.col(group).alias("ga"), F.col("_B").alias("_Ba")), "ga")
         .join(sizes.select(F.col(group).alias("gb"), F.col("_B").alias("_Bb")), "gb"))
    left = (e.join(m.select(F.col(group).alias("ga"), F.col(ident).alias("a"),
                            F.col("_k").alias("_i")), "ga")
            .withColumn("_j", F.explode(F.sequence(F.lit(0), F.col("_Bb") - 1))))
    right = (e.join(m.select(F.col(group).alias("gb"), F.col(ident).alias("b"),
                             F.col("_k").alias("_j")), "gb")
             .withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_Ba") - 1))))
    return (left.select("ga", "gb", "_i", "_j", "a")
            .join(right.select("ga", "gb", "_i", "_j", "b"), ["ga", "gb", "_i", "_j"])
            .select("ga", "gb", "a", "b"))
