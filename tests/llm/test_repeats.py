"""Removal of repeated passages against brute force on made-up texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from newsloom.llm import repeated_bytes, repeated_words

WORDS = ["ka", "lo", "mi", "Nu", "ré"]


def made_up_texts(seed):
    """Random texts with passages that several of them share, whole copies and odd rows."""
    rng = random.Random(seed)
    shared = [[rng.choice(WORDS) + str(rng.randrange(9)) for _ in range(rng.randrange(8, 40))]
              for _ in range(6)]
    texts = []
    for _ in range(60):
        parts = [rng.choice(shared) if rng.random() < 0.5 else
                 [rng.choice(WORDS) + str(rng.randrange(99)) for _ in range(rng.randrange(15))]
                 for _ in range(rng.randrange(5))]
        texts.append(rng.choice([" ", "\n", " \t "]).join(w for p in parts for w in p))
    return texts + texts[:4] + [None, "", " ", "one", "x " * 90]


def plain_removal(texts, n):
    seen, out = set(), []
    for text in texts:
        words = (text or "").split()
        covered = set()
        for i in range(len(words) - n + 1):
            window = tuple(words[i:i + n])
            if window in seen:
                covered.update(range(i, i + n))
            seen.add(window)
        out.append((len(words), len(covered), " ".join(w for i, w in enumerate(words) if i not in covered)))
    return out


@pytest.mark.parametrize("n", [5, 20])
def test_repeated_words(spark, rows_of, n):
    texts = made_up_texts(n)
    got = sorted(repeated_words.remove_repeats(spark, rows_of(texts), n).collect())
    assert [tuple(r)[1:] for r in got] == plain_removal(texts, n)


def test_windows_that_share_most_of_a_hash_are_different(monkeypatch):
    """The first hash of every window agrees in its lower seven bytes, or in all eight."""
    rolling, calls = repeated_words.rolling_hashes, []

    def alike(words, n):
        calls.append(n)
        whole = rolling(words, n)
        return whole if len(calls) % 2 == 0 else whole & np.uint64(mask)

    texts = [" ".join(f"{i}x{j}" for j in range(30)) for i in range(5)]
    texts.append(texts[2])
    every_word = [repeated_words.pack(np.diff(np.arange(30), prepend=0), 8)]
    for mask in (0xFF << 56, 0):
        batch = pa.RecordBatch.from_pydict({"base": [i * 1000 for i in range(6)], "text": texts,
                                            "found": [every_word] * 6})
        monkeypatch.setattr(repeated_words, "rolling_hashes", alike)
        rows = pa.Table.from_batches([b for i in range(6) for b in repeated_words.window_rows(
            [batch.slice(i, 1)], 20, 10, 1)])
        monkeypatch.undo()
        found = repeated_words.repeated_places(rows, 10 ** 6).column("found").to_pylist()
        assert np.cumsum(repeated_words.unpack(found[0], 8)).tolist() == list(range(5000, 5011))


@pytest.mark.parametrize("size", [64, 1000])
def test_any_division_into_buckets_and_pages_gives_the_same(spark, rows_of, size):
    texts = made_up_texts(1)  # with texts that lie in several pages
    got = sorted(repeated_words.remove_repeats(spark, rows_of(texts), 5, bucket_bytes=size,
                                               page_bytes=size).collect())
    assert [tuple(r)[1:] for r in got] == plain_removal(texts, 5)


def test_repeated_rows_are_one_document(spark):
    text = " ".join(map(str, range(30)))
    rows = [(1, text), (1, text), (1, "a " + text), (None, "b " + text), (None, None)]
    got = repeated_words.remove_repeats(
        spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    removed = sorted((str(r.doc_id), r.n_words, r.n_removed) for r in got)
    assert removed[-2:] == [("None", 0, 0), ("None", 31, 0)]
    assert removed[:3] == [("1", 30, 30), ("1", 30, 30), ("1", 31, 30)]


def test_no_documents(spark):
    assert repeated_words.remove_repeats(
        spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert repeated_bytes.remove_copies(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


def plain_copies(texts, length):
    encoded = [(t or "").encode() for t in texts]
    places = {}
    for d, text in enumerate(encoded):
        for i in range(len(text) - length + 1):
            places.setdefault(text[i:i + length], []).append((d, i))
    gone = [bytearray(len(t)) for t in encoded]
    for found in places.values():
        for d, i in found if len(found) > 1 else ():
            gone[d][i:i + length] = b"\1" * length
    return [(len(t), sum(g), bytes(g).replace(b"\0", b" ").decode().split().__len__(),
             bytes(b for b, x in zip(t, g, strict=True) if not x)) for t, g in zip(encoded, gone, strict=True)]


@pytest.mark.parametrize("length", [40, 90])
def test_repeated_bytes(spark, rows_of, length):
    texts = made_up_texts(length) + ["é" * 200, "ab" * 300, "Xb" + "ab" * 200]
    got = sorted(repeated_bytes.remove_copies(spark, rows_of(texts), length).collect())
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got] == plain_copies(texts, length)


def test_crowded_anchors_are_taken_apart(monkeypatch, spark, rows_of):
    monkeypatch.setattr(repeated_bytes, "CROWD", 1)
    test_repeated_bytes(spark, rows_of, 40)


def test_strings_of_a_crowd_are_spread_over_the_shards():
    rng = random.Random(7)
    line = "A line that stands in very many different texts. "
    crowd = [(1, i, (passage + line + passage[::-1]).encode()) for i in range(300)
             for passage in ["".join(rng.choice("abcdef ") for _ in range(50))]]
    shards = np.concatenate([b.column("shard").to_numpy() for b in repeated_bytes.scattered(crowd, 100, 8)])
    assert np.bincount(shards, minlength=8).max() < len(shards) / 4


@pytest.mark.parametrize("length", [40, 400, 900])
def test_pieces_of_a_huge_text_hold_each_string_once(length):
    size = (1 << repeated_bytes.INDEX_BITS) + 5_000
    starts = [(at, at + len(data) - length + 1) for _, at, data, _ in
              repeated_bytes.pieces(bytes(size), np.array([size]), length) if len(data) >= length]
    assert [a for a, _ in starts] == [0] + [b for _, b in starts[:-1]]
    assert starts[-1][1] == size - length + 1


def test_string_ranks():
    rng = random.Random(6)
    for _ in range(60):
        text = bytes(rng.choice(b"ab\0") for _ in range(rng.randrange(1, 120)))
        for length in (1, 5, 8, 11, 40):
            ranks = repeated_bytes.string_ranks(np.frombuffer(text, np.uint8), length).tolist()
            strings = [text[i:i + length] for i in range(len(text) - length + 1)]
            assert [[a < b for b in strings] for a in strings] == \
                [[a < b for b in ranks[:len(strings)]] for a in ranks[:len(strings)]]
