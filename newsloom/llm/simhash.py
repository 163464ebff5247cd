"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A document's word shingles vote on the 64 bits of its fingerprint. Two
documents are linked when their fingerprints differ in at most
``max_distance`` bits. The fingerprint is cut into so many segments that a
linked pair differs by one bit at most in one of them. Every fingerprint is
therefore listed in a table by the value of each segment, and looked up under
all values within one bit of its own. The matches are verified on all 64 bits.

Copies share a fingerprint and are linked once. Groups are connected
components over distinct fingerprints; pairs of documents are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.hot_keys import join_groups
from newsloom.llm.tables import documents, id_and_text, slices
from newsloom.operators.similarity import connected_components
from newsloom.session import checkpoint_root
from newsloom.sources.store import snapshot

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit integer.

    Words are runs without ASCII white space, with A-Z in lower case. A bit is
    set if over half of the shingles' XXH64 hashes have it. A text with fewer
    words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words)] if len(words) < shingle_words else \
        list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)))
    votes = np.zeros(64, np.int64)
    for i in range(0, len(shingles), SHINGLES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles[i:i + SHINGLES_AT_ONCE]],
                          dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(shingles), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id, bits`` of every row."""
    narrow = id_and_text(docs, id_col, text_col)
    id_type = narrow.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").cast(pa.binary())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "bits": pa.array((fingerprint(t.as_py(), shingle_words) for t in texts),
                                 pa.int64())})

    return narrow.mapInArrow(run, f"doc_id {id_type}, bits long")


def links(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``src < dst`` for all pairs of the distinct ``bits`` that differ in few enough bits."""
    n_segments = max_distance // 2 + 1
    cuts = [64 * i // n_segments for i in range(n_segments + 1)]
    table, probes = [], []
    for s, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False)):
        mask = ((1 << high) - (1 << low) + (1 << 63)) % (1 << 64) - (1 << 63)
        value = F.col("bits").bitwiseAND(F.lit(mask))
        table.append(F.struct(F.lit(s).alias("segment"), value.alias("value")))
        flips = [0, *(1 << i for i in range(low, min(high, 63))), *([-(1 << 63)] if high == 64 else [])]
        probes += [F.struct(F.lit(s).alias("segment"),
                            value.bitwiseXOR(F.lit(flip).cast("long")).alias("value"))
                   for flip in flips]
    listed = distinct.select(F.col("bits").alias("dst"), F.inline(F.array(*table)))
    asked = distinct.select(F.col("bits").alias("src"), F.inline(F.array(*probes)))
    near = F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_distance
    return (asked.join(listed, ["segment", "value"]).filter((F.col("src") < F.col("dst")) & near)
            .select("src", "dst"))


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row.

    ``component_id`` is the smallest id that can be reached over links.
    Documents without words are linked to each other and to whatever lies near
    fingerprint zero. Repeated rows are answered row by row. A null id is
    ignored where the smallest id is sought.
    """
    checkpoint_root(spark)
    prints = snapshot(spark, fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = snapshot(spark, prints.groupBy("bits").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("rows")), "distinct-fingerprints")
    grouped = connected_components(links(distinct.select("bits"), max_distance))
    members = distinct.join(grouped.withColumnRenamed("id", "bits"), "bits", "left") \
        .withColumn("cluster", F.coalesce("cluster", "bits"))
    smallest = members.groupBy("cluster").agg(F.min("first_id").alias("component_id"))
    answers = snapshot(spark, members.join(smallest, "cluster").select(
        "bits", "component_id", "rows"), "fingerprint-groups")
    return join_groups(prints, answers, "bits", "rows").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to."""
    return near_duplicates(spark, documents(spark, root))
