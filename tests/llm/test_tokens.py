"""Encoding, decoding, counting and token files against the tokenizers library."""

import gc
import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from newsloom.llm import bpe, token_counts, token_files
from newsloom.llm.simple8b import SEGMENT, pack, unpack
from newsloom.llm.word_bpe import ChunkCache

ODD = ["", None, " \t\n", "don't STOP", "naïve Éclair Straße İstanbul ΟΔΟΣ", "aaaaaaa aa a",
       "<|endoftext|>x <|startoftext|>", "漢字 カタカナ １２３ 🙂👩‍🚀", "é J̌ \x1c a\x85b",
       "word " * 5000, "x" * 3000, "same", "same"]


def made_up_texts(n=400):
    rng = random.Random(3)
    letters = list("aaabcdeehinorstuly '.,!\n") + ["ing", "the ", "é", "ß", "<|endoftext|>", "́"]
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(80))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    return ODD + made_up_texts()


@pytest.fixture(scope="module")
def expected(texts, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    return ids, [library.decode(i, skip_special_tokens=False) for i in ids]


def test_encoding_and_decoding(rows_of, texts, expected, vocabulary):
    got = {r.doc_id: r for r in bpe.encode(rows_of(texts), vocabulary, decoded=True).collect()}
    assert len(got) == len(texts)
    for i, (ids, text) in enumerate(zip(*expected, strict=True)):
        assert np.frombuffer(got[i].token_ids, "<u4").tolist() == ids
        assert (got[i].n_tokens, got[i].decoded) == (len(ids), text)


def test_counts(rows_of, texts, expected, vocabulary):
    got = {r.doc_id: r for r in token_counts.count_tokens(rows_of(texts), vocabulary).collect()}
    assert [got[i].n_tokens for i in range(len(texts))] == [len(ids) for ids in expected[0]]
    assert [got[i].n_bytes for i in range(len(texts))] == [len((t or "").encode()) for t in texts]


@pytest.mark.parametrize("block", [1, 7, 64])
def test_state_maps_compose_across_blocks(texts, expected, vocabulary, block):
    counter = token_counts.counter(vocabulary)
    for text, ids in zip(texts, expected[0], strict=True):
        if len(text or "") < 2000:
            assert counter.count((text or "").encode(), block) == len(ids)


def test_token_files_round_trip(spark, rows_of, texts, expected, vocabulary, tmp_path):
    token_files.write_token_files(rows_of(texts), vocabulary, f"file://{tmp_path}/ids")
    got = token_files.read_token_files(spark, f"file://{tmp_path}/ids").orderBy("doc_id").collect()
    start = 0
    for row, ids in zip(got, expected[0], strict=True):
        packed = np.array([*ids, 1], "<u4").tobytes()
        assert bytes(row.token_ids) == packed
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids) + 1, zlib.crc32(packed))
        start += len(ids) + 1


def test_repeated_words_are_looked_up_once(vocabulary, expected, texts, monkeypatch):
    looked_up = []

    class Watched(ChunkCache):
        def __getitem__(self, chunk):
            looked_up.append(chunk)
            return super().__getitem__(chunk)

    cache = Watched()
    monkeypatch.setattr(token_files, "_cache", lambda path: cache)
    got = token_files.encode_texts(vocabulary, pa.array([t or "" for t in texts]))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == expected[0]
    assert len(looked_up) == len(set(looked_up))


def test_empty_tables(spark, vocabulary, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode(empty, vocabulary).count() == 0
    assert token_counts.count_tokens(empty, vocabulary).count() == 0
    token_files.write_token_files(empty, vocabulary, f"file://{tmp_path}/none")
    assert token_files.read_token_files(spark, f"file://{tmp_path}/none").count() == 0


def test_packing_keeps_any_ids():
    rng = np.random.default_rng(5)
    for n in (0, 1, SEGMENT, 3 * SEGMENT + 17):
        ids = rng.integers(0, 2**63, n, dtype=np.uint64) >> rng.integers(0, 63, n).astype(np.uint64)
        if n:
            ids[n // 2], ids[-1] = 2**64 - 1, 2**60
        assert (unpack(pack(ids)) == ids).all()
    assert (unpack(pack(ids), slice(1, 3)) == ids[SEGMENT:3 * SEGMENT]).all()
    assert len(pack(np.ones(60 * 100, np.uint64))) < 60 * 100 / 4


def test_digests_follow_from_ids(rows_of, vocabulary):
    from pyspark.sql import functions as F
    row = bpe.encode(rows_of(["some words"]), vocabulary).withColumn(
        "d", F.sha2("token_ids", 256)).first()
    assert row.d == hashlib.sha256(bytes(row.token_ids)).hexdigest()


def test_workers_hold_no_words_after_encoding(spark, rows_of, vocabulary):
    assert len(bpe.encode(rows_of(["forgotten afterwards"] * 12), vocabulary).collect()) == 12

    def held(batches):
        for _ in batches:
            gc.collect()
            known = any(b"forgotten" in o for o in gc.get_objects() if type(o).__name__ == "ChunkCache")
            yield pa.RecordBatch.from_pydict({"known": pa.array([known])})

    assert {r.known for r in spark.range(8).repartition(8).mapInArrow(held, "known boolean").collect()} == {False}


def test_full_cache_keeps_the_chunks_at_hand():
    cache = ChunkCache(limit=3)
    cache.update({b"a": 1, b"b": 2, b"c": 3})
    assert cache.missing([[b"a", b"d"]]) == {b"d"}
    assert cache == {b"a": 1}
