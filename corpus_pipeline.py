"""Preparation of a training corpus: filter, deduplicate, decontaminate, encode.

Each stage takes the documents that the one before it kept. All but the last
return the columns of ``documents``; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm import bpe, decontaminate, exact_dedup, simhash, toxicity
from newsloom.llm.tables import documents, table, tokenizer_path
from newsloom.sources.store import snapshot


def without_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``; rows with a null id stay."""
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity."""
    model = toxicity.train(spark, docs, table(spark, sf_dir, "labels"))
    scores = snapshot(spark, toxicity.score(docs, model), "toxicity-scores")
    return without_ids(docs, scores.filter("score >= 0.5"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, the one with the largest id."""
    return exact_dedup.keep_first_copies(spark, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    groups = snapshot(spark, simhash.near_duplicates(spark, docs), "near-copies")
    return without_ids(docs, groups.filter(F.col("doc_id") != F.col("component_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = decontaminate.leaked_items(spark, docs, table(spark, sf_dir, "benchmark"))
    return without_ids(docs, snapshot(spark, leaks.select("doc_id").distinct(), "leaks"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, n_tokens, token_ids`` of the documents that are left."""
    return bpe.encode(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written before the next reads it."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = snapshot(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
