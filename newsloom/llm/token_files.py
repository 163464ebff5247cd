"""Writing a tokenised corpus as packed id files, and reading it back.

Documents are range-partitioned and sorted by id, encoded with the tokenizers
library and closed with an end id. Each task writes one file of blocks. A
block holds whole documents, their ids coded by ``simple8b``, and how many ids
of its file come before it. The place of every id in the whole corpus follows
from one total per file, so no task sees more than its own range.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from newsloom.llm.simple8b import pack, unpack
from newsloom.llm.tables import documents, id_and_text, slices, tokenizer_path
from newsloom.llm.word_bpe import ChunkCache, WordBpe, load
from newsloom.session import scratch_path

END_ID = 1
BLOCK_IDS = 1 << 18
WORDS_AT_ONCE = 1000
# Always a word apart from the letters before it, and in no special string.
PUNCTUATION = b".,;:!?&%*()[]{}\"#$+-=/_~@"


def library_ids(bpe: WordBpe, chunks: set[bytes]) -> dict[bytes, bytes]:
    """What the tokenizers library makes of each chunk, as packed unsigned 32-bit integers.

    Most chunks are one word of letters, perhaps with punctuation behind it.
    Such words are encoded many at a time and told apart by the ids that end a
    word. ASCII words need only lower case before the merge rules apply, so
    they skip the rest of the library's preparation. All other chunks go one
    by one.
    """
    plain, marked, ended, stems, others = set(), set(), [], [], []
    for chunk in chunks:
        word = chunk.rstrip(PUNCTUATION)
        if word.isalpha():
            plain.add(word)
        elif word.decode().isalpha():
            marked.add(word)
        else:
            others.append(chunk)
            continue
        if len(word) < len(chunk):
            ended.append(chunk)
            stems.append(word)
    ends = [c[len(w):] for c, w in zip(ended, stems, strict=True)]
    others += set(ends)
    bare = Tokenizer(bpe.library.model)
    bare.pre_tokenizer = WhitespaceSplit()
    found = {}
    for library, words in ((bare, list(plain)), (bpe.library, list(marked))):
        parts = [words[i:i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
        joined = [b" ".join(p).lower() if library is bare else b" ".join(p) for p in parts]
        for part, ids in zip(parts, _encoded(library, joined), strict=True):
            packed = ids.tobytes()
            stops = ((np.flatnonzero(bpe.ends_word[ids]) + 1) * 4).tolist()
            if len(stops) == len(part):
                found.update(zip(part, [packed[i:j] for i, j in zip([0, *stops], stops, strict=False)],
                                 strict=True))
            else:  # lower case splits some letters into a letter and a mark
                others += part
    found.update(zip(others, (ids.tobytes() for ids in _encoded(bpe.library, others)), strict=True))
    for chunk, word, end in zip(ended, stems, ends, strict=True):
        found[chunk] = found[word] + found[end]
    return {chunk: found[chunk] for chunk in chunks}


def _encoded(library: Tokenizer, texts: list[bytes]) -> Iterator[np.ndarray]:
    for encoding in library.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False):
        yield np.array(encoding.ids, "<u4")


@lru_cache(maxsize=2)
def _cache(path: str) -> ChunkCache:
    return ChunkCache()


def encode_texts(path: str, texts: pa.Array) -> list[bytes]:
    """Each text's ids as packed unsigned 32-bit integers.

    Arrow numbers the different chunks of all texts, so that Python handles
    each of them once however often it occurs.
    """
    bpe, cache = load(path), _cache(path)
    split = pc.ascii_split_whitespace(texts)
    numbered = split.flatten().dictionary_encode()
    # Many times faster than to_pylist, which makes a scalar of every value first.
    chunks = numbered.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
    if new := cache.missing([chunks]):
        cache.update(library_ids(bpe, new))
    ids = pa.array([cache[c] for c in chunks], pa.large_binary()).take(numbered.indices)
    nothing = pa.scalar(b"", pa.large_binary())
    return pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), nothing).to_pylist()


def write_token_files(docs: DataFrame, path: str, to: str, end_id: int = END_ID,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the corpus to the new folder ``to`` in ascending id order.

    A null or empty text is the end id alone. Rows with a null id come first;
    rows with equal ids follow each other in the order of their texts.
    """
    rows = id_and_text(docs, id_col, text_col)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, held_ids, held_docs = 0, [], []

        def block() -> pa.RecordBatch:
            lengths = [len(i) // 4 for i in held_ids]
            return pa.RecordBatch.from_pydict({
                "before": pa.array([before], pa.int64()),
                "n_ids": pa.array([sum(lengths)], pa.int64()),
                "doc_ids": pa.array([held_docs], pa.list_(doc_type)),
                "lengths": pa.array([lengths], pa.list_(pa.int64())),
                "ids": pa.array([pack(np.frombuffer(b"".join(held_ids), "<u4"))], pa.binary())})

        size = 0
        for batch in slices(batches):
            doc_type = batch.schema.field("doc_id").type
            for doc, ids in zip(batch.column("doc_id").to_pylist(),
                                encode_texts(path, batch.column("text")), strict=True):
                held_docs.append(doc)
                held_ids.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= BLOCK_IDS:
                    yield block()
                    before, size, held_ids, held_docs = before + size, 0, [], []
        if held_docs:
            yield block()

    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, f"before long, n_ids long, doc_ids array<{id_type}>, "
                      "lengths array<long>, ids binary")
     .select(F.spark_partition_id().alias("part"), "*")
     .write.option("compression", "zstd").parquet(to))


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, and its ids if asked for.

    ``start`` is the number of ids of all documents before it. ``token_ids``
    packs the ids as little-endian unsigned 32-bit integers; the checksum is
    taken over the same bytes.
    """
    blocks = spark.read.parquet(folder)
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    # One row per file, however many documents there are.
    files = blocks.groupBy("part").agg(F.sum("n_ids").alias("total"))
    offsets = files.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total"))
                           .alias("offset"))
    placed = blocks.join(F.broadcast(offsets), "part").select(
        (F.col("offset") + F.col("before")).alias("start"), "doc_ids", "lengths", "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                start, lengths, packed = (batch.column(c)[i].as_py()
                                          for c in ("start", "lengths", "ids"))
                ids = unpack(packed).astype("<u4").tobytes()
                stops = np.cumsum(lengths)
                each = [ids[(b - n) * 4:b * 4] for b, n in zip(stops.tolist(), lengths, strict=True)]
                columns = {"doc_id": batch.column("doc_ids")[i].values,
                           "start": pa.array(stops - lengths + start, pa.int64()),
                           "n_tokens": pa.array(lengths, pa.int64()),
                           "ids_crc32": pa.array(map(zlib.crc32, each), pa.int64())}
                if with_ids:
                    columns["token_ids"] = pa.array(each, pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    return placed.mapInArrow(run, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long"
                             + ", token_ids binary" * with_ids)


def token_file_index_job(spark: SparkSession, root: str) -> DataFrame:
    """Where each document lies in the packed token files, with a checksum of its ids.

    The files are written first and the index is read from them, so it tells
    what a training job would load.
    """
    folder = scratch_path(spark, "token-files")
    write_token_files(documents(spark, root), tokenizer_path(), folder)
    return read_token_files(spark, folder, with_ids=False)
