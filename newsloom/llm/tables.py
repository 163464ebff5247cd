"""Scans of the training-corpus tables and the column conventions the operators share.

Operators take any DataFrame and the names of its id and text columns. They
first narrow it to those columns under private names, so extra columns, even
ones called like an operator's own output, never clash.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKENIZER_FILE = "word_bpe_49k.json"
SLICE_BYTES = 4_000_000


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def text_of(docs: DataFrame, text_col: str) -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(docs[text_col].cast("string"), F.lit(""))


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text`` of every row, null texts as empty ones."""
    return docs.select(docs[id_col].alias("doc_id"), text_of(docs, text_col).alias("text"))


def tokenizer_path() -> str:
    """The default vocabulary file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           at_most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut so that ``column`` holds about ``at_most`` bytes, one row at least.

    Python objects take many times the room of the text they are made from.
    """
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0)
        upto = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = upto[start - 1] if start else 0
            stop = max(int(np.searchsorted(upto, before + at_most, side="right")), start + 1)
            yield batch.slice(start, stop - start)
            start = stop
