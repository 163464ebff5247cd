"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the number of copies it is worth, between 0 and a
maximum. Of all rates that give each source its target number of words, the
ones of highest entropy stay closest to one copy each. They are an exponential
tilt of the document's size, with one factor for each source. Newton's method
finds the factors as the minimum of a convex function. Each of its steps is one
aggregation over how often each size occurs in each source, so texts are read
once and no task needs a whole source.

Rates then become whole copies. A hash of the document decides which ones are
rounded up, and larger documents are settled first, so that smaller ones make up
for what is left over. Sums are taken over integers: a second run gives the
same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.hot_keys import join_groups
from newsloom.llm.tables import documents, text_of
from newsloom.plans.ranking import global_rank
from newsloom.sources.store import snapshot

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
WORD = "[^\\x20\\x09-\\x0D]+"
UNIT = 1 << 30  # fixed-point sums do not depend on their order
TOLERANCE = 1e-7
MOST_STEPS = 200
BINS = 512
MOST_TURNS = 64
EXACT = "decimal(38,0)"


def sized_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source") -> DataFrame:
    """``doc_id, source, size, draw``: words of each text and a hash that decides its rounding.

    ``source`` is marked so that null is a source of its own and sorts last.
    """
    text = text_of(docs, text_col)
    return docs.select(
        docs[id_col].alias("doc_id"),
        F.coalesce(F.concat(F.lit("="), docs[source_col].cast("string")), F.lit("~")).alias("source"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64(docs[id_col], text).alias("draw"))


def weighted_targets(spark: SparkSession, sources: DataFrame, weights: Sequence[int] = WEIGHTS,
                     share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """``sources`` with the ``target`` words of each.

    ``share`` times all words are dealt out by weight; the weights repeat over
    the sources in order of name. What exceeds ``most`` times a source's words
    is dealt out again among the others.
    """
    ranked = global_rank(sources, [F.col("source")])
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") - 1) % len(weights) + 1)
    ranked = snapshot(spark, ranked.select("source", "rows", "source_size", weight.alias("weight")),
                      "source-weights")
    level = 0.0
    while True:
        full = F.col("source_size") * most <= F.col("weight") * level
        words, taken, left = ranked.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("source_size") * most).otherwise(0)),
            F.sum(F.when(~full, F.col("weight")).otherwise(0))).first()
        risen = max(share * words - taken, 0) / left if left else level
        if risen <= level:
            break
        level = risen
    return ranked.withColumn("target", F.least(F.col("source_size") * float(most),
                                               F.col("weight") * F.lit(level)))


def rate(size: Column, tilt: Column, most: int) -> Column:
    """Copies a document is worth: one without a tilt, never more than ``most``."""
    return most / (1 + (most - 1) * F.exp(-tilt * size))


def tilted(spark: SparkSession, sizes: DataFrame, targets: DataFrame,
           most: int = MOST_COPIES) -> DataFrame:
    """``targets`` with the ``tilt`` that gives each source its target.

    ``sizes`` says how many documents (``docs``) of each ``source`` have a
    ``size``. Newton steps that leave the interval known to hold the answer are
    replaced by its middle.
    """
    sizes = sizes.filter("size > 0")
    total = F.col("source_size")
    # All or nothing lies at infinity, and needs no search.
    start = (F.when(F.col("target") >= total * most * (1 - TOLERANCE), F.lit(np.inf))
             .when(F.col("target") <= total * TOLERANCE, F.lit(-np.inf)).otherwise(0.0))
    state = targets.withColumns({"tilt": start, "low": F.lit(-np.inf), "high": F.lit(np.inf),
                                 "settled": start != 0})
    columns = state.columns
    state = snapshot(spark, state, "tilts")
    for _ in range(MOST_STEPS):
        if not state.filter("NOT settled").limit(1).count():
            return state.drop("low", "high", "settled")
        active = state.filter("NOT settled").select("source", "tilt")
        worth = rate(F.col("size"), F.col("tilt"), most)
        words = F.col("docs").cast(EXACT) * F.col("size")
        slope = F.col("size") * worth * (1 - worth / most)
        sums = (sizes.join(active, "source").groupBy("source").agg(
            (F.sum(words * F.floor(worth * UNIT).cast("decimal(20,0)")).cast("double") / UNIT)
            .alias("found"),
            (F.sum(words * F.floor(slope * UNIT).cast("decimal(20,0)")).cast("double") / UNIT)
            .alias("slope")))
        excess = F.col("found") - F.col("target")
        low = F.when(excess < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(excess >= 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - excess / F.greatest(F.col("slope"), F.lit(1e-300))
        # Without a bound on one side yet, no step more than doubles the tilt.
        reach = 2 * F.abs("tilt") + 1 / F.greatest(total.cast("double") / F.col("rows"), F.lit(1.0))
        floor = F.greatest(low, F.col("tilt") - reach)
        ceiling = F.least(high, F.col("tilt") + reach)
        inside = (step > floor) & (step < ceiling)
        moved = F.when(inside, step).when(excess < 0, F.when(high == np.inf, ceiling)
                                          .otherwise((low + high) / 2)) \
            .otherwise(F.when(low == -np.inf, floor).otherwise((low + high) / 2))
        done = F.col("settled") | (F.abs(excess) <= TOLERANCE * F.col("target"))
        state = snapshot(spark, state.join(sums, "source", "left").select(
            *columns[:-4], F.when(done, F.col("tilt")).otherwise(moved).alias("tilt"),
            F.coalesce(low, "low").alias("low"), F.coalesce(high, "high").alias("high"),
            done.alias("settled")), "tilts")
    raise ArithmeticError(f"source factors did not settle in {MOST_STEPS} steps")


def rounding(table: pa.Table, most: int) -> pa.Table:
    """For one source, the bin up to which documents of each size class are rounded up.

    Classes go from large to small, and each makes up for the error so far. Single
    bins then get a copy ``more`` or less, as long as that brings the source
    nearer to its target.
    """
    table = table.sort_by([("size_class", "descending"), ("bin", "ascending"), ("whole", "ascending")])
    classes, bins, whole, words, wanted = (table.column(c).to_numpy() for c in (
        "size_class", "bin", "whole", "words", "wanted"))
    error, upto, copies = 0.0, {}, whole.copy()
    for size_class in np.unique(classes)[::-1].tolist():
        mine = classes == size_class
        taken = np.append(0, np.cumsum(np.bincount(bins[mine], words[mine], BINS)))
        error += wanted[mine].sum()
        near = np.abs(taken - error)
        # Of equally good bounds, the one nearest to plain rounding by hash.
        good = np.flatnonzero(near == near.min())
        upto[size_class] = int(good[np.abs(good - BINS // 2).argmin()])
        error -= taken[upto[size_class]]
        copies[mine] += bins[mine] < upto[size_class]
    more = np.zeros(len(bins), np.int64)
    for _ in range(MOST_TURNS):
        sign = 1 if error > 0 else -1
        left = np.where((copies + more + sign >= 0) & (copies + more + sign <= most),
                        np.abs(error - sign * words), np.inf)
        best = left.argmin()
        if left[best] >= abs(error):
            break
        more[best] += sign
        error -= sign * words[best]
    changed = np.flatnonzero(more)
    keys = (classes * BINS + bins) * most + whole
    return pa.table({"source": table.column("source")[:1],
                     "upto": pa.array([list(upto.items())], pa.map_(pa.int32(), pa.int32())),
                     "more": pa.array([list(zip(keys[changed].tolist(), more[changed].tolist(),
                                                strict=True))], pa.map_(pa.int64(), pa.int32()))})


def mix(spark: SparkSession, sized: DataFrame, targets: DataFrame,
        most: int = MOST_COPIES) -> DataFrame:
    """``doc_id, size, source_size, target, rate, copies, taken`` of every row of ``sized``.

    ``targets`` has ``source, rows, source_size, target``. ``taken`` is the words
    that all copies of the document bring in. A target above ``most`` times a
    source's words takes just that. Documents without words are never copied.
    """
    sizes = snapshot(spark, sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs")),
                     "size-counts")
    tilts = tilted(spark, sizes, targets, most)
    rated = join_groups(sized, tilts, "source", "rows").select(
        "doc_id", "source", "size", "source_size", "target", "draw",
        F.when(F.col("size") > 0, rate(F.col("size"), F.col("tilt"), most)).otherwise(0.0).alias("rate"))
    whole = F.floor("rate")
    part = F.col("rate") - whole
    draw = F.shiftrightunsigned("draw", 33) / float(1 << 31)
    rated = snapshot(spark, rated.select(
        "doc_id", "source", "size", "source_size", "target", "rate", whole.alias("whole"),
        F.length(F.bin("size")).alias("size_class"),
        # Below the middle bin, the draw falls into the part that is rounded up.
        F.when(part > 0, F.floor((draw - part + 1) * (BINS // 2)).cast("int")).alias("bin")), "rates")
    part = F.col("rate") - F.col("whole")
    counted = (rated.groupBy("source", "size_class", "bin", "whole").agg(
        F.sum("size").alias("words"),
        (F.sum((F.floor(part * UNIT) * F.col("size")).cast(EXACT)).cast("double") / UNIT)
        .alias("wanted")).filter("bin IS NOT NULL"))
    chosen = counted.groupBy("source").applyInArrow(
        lambda table: rounding(table, most),
        "source string, upto map<int,int>, more map<bigint,int>")
    rounded = snapshot(spark, tilts.select("source", "rows").join(chosen, "source", "left"), "rounding")
    up = F.coalesce(F.col("bin") < F.element_at("upto", F.col("size_class")), F.lit(False))
    key = (F.col("size_class") * BINS + F.col("bin")) * most + F.col("whole")
    more = F.coalesce(F.element_at("more", key), F.lit(0))
    copies = (F.col("whole") + up.cast("int") + more).cast("int")
    return join_groups(rated, rounded, "source", "rows").select(
        "doc_id", "size", "source_size", "target", "rate", copies.alias("copies"),
        (copies * F.col("size")).alias("taken"))


def mix_by_weight(spark: SparkSession, docs: DataFrame, weights: Sequence[int] = WEIGHTS,
                  share: float = SHARE, most: int = MOST_COPIES, id_col: str = "doc_id",
                  text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``mix`` of all documents, with targets from ``weighted_targets``.

    Null texts have no words, and null is a source of its own. Repeated rows are
    rated alike. An empty table gives an empty result.
    """
    sized = snapshot(spark, sized_documents(docs, id_col, text_col, source_col), "sized-documents")
    sources = sized.groupBy("source").agg(F.count(F.lit(1)).alias("rows"),
                                          F.sum("size").alias("source_size"))
    return mix(spark, sized, weighted_targets(spark, sources, weights, share, most), most)


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    return mix_by_weight(spark, documents(spark, root)).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")
