"""Toxicity scores from compression distance with two zstandard dictionaries.

A window is one word, written twice because zstandard stores inputs of a few
bytes as they are. One dictionary is made of windows typical of toxic texts,
the other of the most frequent windows of ordinary texts. A window that the
toxic dictionary compresses better than the ordinary one is evidence, also
where only the stem of the word is known. The saved bytes of a document's
windows, set against its length, are turned into a score by a logistic curve
that is calibrated on the labelled documents.

Training reads a bounded sample of labelled rows (``max_labelled``), so the
label table and the word lists can be broadcast. Scoring reads every text in
full and needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.tables import documents, id_and_text, slices, table, text_of
from newsloom.llm.word_bpe import ChunkCache
from newsloom.sources.store import snapshot

MAX_LABELLED = 20_000
MIN_TOXIC_TEXTS = 3
MIN_LOG_ODDS = 3.0
MIN_ERRORS = 2.58  # standard errors between the log-odds and zero: chance in one word of a hundred
TOXIC_WINDOWS = 1_000
ORDINARY_WINDOWS = 3_000
SAVED_BYTES = 4
LEVEL = 19
FOLDS = 5
KNOWN_WORDS = 300_000
FEATURES = ("largest", "total", "length")
WHITE = "[ \\t\\n\\x0B\\f\\r]+"


class Model(NamedTuple):
    """Contents of the two dictionaries, and the weights of a constant and the ``FEATURES``."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0)


def window(word: bytes) -> bytes:
    return b" " + word + b" " + word + b" "


class Savings:
    """Bytes that the toxic dictionary saves over the ordinary one, for each word."""

    def __init__(self, model: Model):
        self.toxic, self.ordinary = self._compressor(model.toxic), self._compressor(model.ordinary)
        self.known = ChunkCache(KNOWN_WORDS)

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(content) >= 8 else None
        bare = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, source_size=64, dict_size=len(content), format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=False, write_checksum=False, write_dict_id=False)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=bare)

    def features(self, text: str) -> tuple[float, ...]:
        """Largest saving of a word, log of all savings of ``SAVED_BYTES`` or more, log of the words."""
        words = text.lower().encode().split()
        known = self.known
        for word in known.missing([words]):
            w = window(word)
            known[word] = len(self.ordinary.compress(w)) - len(self.toxic.compress(w))
        saved = [s for s in map(known.__getitem__, words) if s > 0]
        total = sum(s for s in saved if s >= SAVED_BYTES)
        return float(max(saved, default=0)), math.log1p(total), math.log1p(len(words))


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth of all ids that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def feature_rows(docs: DataFrame, model: Model, keep: tuple[str, ...]) -> DataFrame:
    """Columns ``keep`` of ``docs`` with the features of its ``text``."""
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema if f.name in keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        savings = Savings(model)
        for batch in slices(batches):
            found = [savings.features(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in keep} | {
                name: pa.array((f[i] for f in found), pa.float64()) for i, name in enumerate(FEATURES)})

    return docs.select(*keep, "text").mapInArrow(
        run, ", ".join([fields, *(f"{name} double" for name in FEATURES)]))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[float, ...]:
    """Weights of a logistic regression by Newton's method; the first is the constant."""
    middle, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    x = np.column_stack([np.ones(len(x)), (x - middle) / spread])
    w = np.zeros(x.shape[1])
    penalty = np.diag([1e-6] + [ridge] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty + 1e-9 * np.eye(len(w)),
                             x.T @ (p - y) + penalty @ w)
    slopes = w[1:] / spread
    return (float(w[0] - slopes @ middle), *slopes.tolist())


def train(spark: SparkSession, docs: DataFrame, labels: DataFrame,
          max_labelled: int = MAX_LABELLED) -> Model:
    """Learn from up to ``max_labelled`` labelled documents, held-out ids excluded.

    The sample takes the ids with the smallest hashes, so it does not depend
    on row order. Texts that occur several times count once. Without any
    toxic text in the sample every document scores near zero.
    """
    sample = (labels.filter(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    rows = docs.select("doc_id", text_of(docs, "text").alias("text"))
    labelled = snapshot(spark, rows.join(F.broadcast(sample), "doc_id")
                        .groupBy(F.sha2(F.encode("text", "UTF-8"), 256).alias("digest"))
                        .agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
                        .select("text", "toxic"), "labelled-texts")
    sizes = labelled.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    n_toxic, n_ordinary = sizes[1], sizes[0] - sizes[1]
    words = labelled.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), WHITE)))
                            .alias("word")).filter("word != ''")
    counts = words.groupBy("word").agg(F.sum("toxic").alias("in_toxic"),
                                       F.sum(1 - F.col("toxic")).alias("in_ordinary"))
    log_odds = (F.log((F.col("in_toxic") + 0.5) / (n_toxic + 1.0))
                - F.log((F.col("in_ordinary") + 0.5) / (n_ordinary + 1.0)))
    # A share of all toxic texts would leave out the words of smaller languages.
    error = F.sqrt(1 / (F.col("in_toxic") + 0.5) + 1 / (F.col("in_ordinary") + 0.5))
    typical = (counts.withColumn("errors", log_odds / error)
               .filter((F.col("in_toxic") >= MIN_TOXIC_TEXTS) & (log_odds > MIN_LOG_ODDS)
                       & (F.col("errors") > MIN_ERRORS)))

    def content(found: DataFrame, rank: str, most: int) -> bytes:
        top = found.orderBy(F.desc(rank), "word").limit(most).select("word").collect()
        return b"".join(window(r.word.encode()) for r in reversed(top))  # the best stand last

    model = Model(content(typical, "errors", TOXIC_WINDOWS),
                  content(counts.filter("in_ordinary > 0"), "in_ordinary", ORDINARY_WINDOWS))
    known = feature_rows(labelled, model, ("toxic",)).toPandas()
    if not n_toxic:
        return model._replace(weights=(-10.0, 0.0, 0.0, 0.0))
    return model._replace(weights=fit_logistic(known[list(FEATURES)].to_numpy(),
                                               known["toxic"].to_numpy(float)))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` of every row; a null or empty text has no evidence and scores low."""
    constant, *slopes = model.weights
    z = sum((F.col(name) * w for name, w in zip(FEATURES, slopes, strict=True)), F.lit(constant))
    return (feature_rows(id_and_text(docs, id_col, text_col), model, ("doc_id",))
            .select("doc_id", (1 / (1 + F.exp(-z))).alias("score")))


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and decision for every document, with the held-out ids marked."""
    docs = documents(spark, root)
    model = train(spark, docs, table(spark, root, "labels"))
    return score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
