"""BPE encoding and decoding of whole texts with a pair occurrence index.

A batch's new words are laid out as one array of symbols. The index maps each
mergeable pair to all positions where it occurs in the batch. Merge rules are
applied in ascending rank: one rule merges all its positions at once, and
only the lists of the pairs beside them change. Words that a task has
encoded before come from its cache, so the index holds new words only.

Spark hands out the documents; there is no shuffle, and a task needs no more
than one Arrow batch, the index of its new words and a bounded cache.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.tables import documents, id_and_text, slices, tokenizer_path
from newsloom.llm.word_bpe import ChunkCache, WordBpe, load

SLICE_BYTES = 8_000_000
KNOWN_CHUNKS = 300_000


class PairIndex:
    """Positions of every mergeable pair in an array of symbols that holds many words."""

    def __init__(self, bpe: WordBpe, words: list[bytes]):
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        n = len(data)
        self.n, self.size = n, bpe.size
        self.ends = np.cumsum(lengths) - 1
        # One spare place after the last symbol stands for "no neighbour".
        self.symbols = np.append(bpe.mid[data], -1)
        self.symbols[self.ends] = bpe.end[data[self.ends]]
        self.after = np.arange(1, n + 2)
        self.after[self.ends] = n
        self.before = np.arange(-1, n)
        self.before[self.ends + 1] = n
        self.before[0] = n
        self.merges = bpe.merges
        keys = bpe.merges[:, 0] * bpe.size + bpe.merges[:, 1]
        self.rank_order = np.argsort(keys)
        self.keys = keys[self.rank_order]
        self.places: dict[int, list[np.ndarray]] = {}
        self.ranks: list[int] = []
        self._add(np.flatnonzero(self.after[:n] < n))

    def _add(self, at: np.ndarray) -> None:
        """List the pairs that start at the positions ``at``, by rank."""
        key = self.symbols[at] * self.size + self.symbols[self.after[at]]
        found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = self.keys[found] == key
        at, rank = at[known], self.rank_order[found[known]]
        if not len(at):
            return
        order = np.argsort(rank, kind="stable")
        at, rank = at[order], rank[order]
        cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
        begins = [0, *cuts.tolist(), len(at)]
        for r, i, j in zip(rank[begins[:-1]].tolist(), begins, begins[1:], strict=False):
            if r not in self.places:
                self.places[r] = []
                heapq.heappush(self.ranks, r)
            self.places[r].append(at[i:j])

    def apply_all(self) -> None:
        """Apply the active merge rule of lowest rank until none is left."""
        symbols, after, before, n = self.symbols, self.after, self.before, self.n
        while self.ranks:
            rank = heapq.heappop(self.ranks)
            lists = self.places.pop(rank)
            at = np.concatenate(lists) if len(lists) > 1 else lists[0]
            left, right, merged = self.merges[rank].tolist()
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]
            if left == right:
                at = self._without_overlap(np.unique(at))
            if not len(at):
                continue
            gone = after[at]
            beyond = after[gone]
            symbols[at], symbols[gone] = merged, -1
            after[at], before[beyond] = beyond, at
            prior = before[at]
            self._add(np.unique(np.concatenate([prior[prior < n], at[beyond < n]])))

    def _without_overlap(self, at: np.ndarray) -> np.ndarray:
        """In a run of one symbol, pairs are taken from the left."""
        kept, taken = [], -1
        for i, j in zip(at.tolist(), self.after[at].tolist(), strict=True):
            if i != taken:
                kept.append(i)
                taken = j
        return np.array(kept, dtype=np.int64)

    def ids(self) -> list[bytes]:
        """Each word's ids as little-endian unsigned 32-bit integers."""
        alive = self.symbols[:self.n] >= 0
        upto = (np.cumsum(alive)[self.ends] * 4).tolist()
        packed = self.symbols[:self.n][alive].astype("<u4").tobytes()
        return [packed[i:j] for i, j in zip([0, *upto], upto, strict=False)]


def encode_words(bpe: WordBpe, words: Iterable[bytes]) -> dict[bytes, bytes]:
    """Each distinct word's ids. Words go to the index in slices of bounded size."""
    out: dict[bytes, bytes] = {}
    waiting: list[bytes] = []
    held = 0
    for word in [*dict.fromkeys(words), None]:
        if waiting and (word is None or held + len(word) > SLICE_BYTES):
            index = PairIndex(bpe, waiting)
            index.apply_all()
            out.update(zip(waiting, index.ids(), strict=True))
            waiting, held = [], 0
        if word is not None:
            waiting.append(word)
            held += len(word)
    return out


def encode_texts(path: str, texts: list[bytes], cache: ChunkCache) -> list[bytes]:
    """Ids of each UTF-8 text, packed as little-endian unsigned 32-bit integers."""
    bpe = load(path)
    split = [text.split() for text in texts]
    new = {c: bpe.words(c) for c in cache.missing(split)}
    ids = encode_words(bpe, (w for ws in new.values() for w in ws if isinstance(w, bytes)))
    for chunk, words in new.items():
        cache[chunk] = b"".join(ids[w] if isinstance(w, bytes) else w.to_bytes(4, "little")
                                for w in words)
    return [b"".join(map(cache.__getitem__, chunks)) for chunks in split]


def decode_ids(path: str, packed: bytes) -> str:
    """The tokens of packed ids joined by spaces, which is how a file without a decoder decodes."""
    return " ".join(map(load(path).tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def encode(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
           decoded: bool = False) -> DataFrame:
    """``doc_id, n_tokens, token_ids`` of every row, and ``decoded`` if asked for.

    ``token_ids`` packs the ids as little-endian unsigned 32-bit integers. A
    null or empty text has no tokens and decodes to the empty text. Every row
    gives one row, repeated rows and null ids included.
    """
    narrow = id_and_text(docs, id_col, text_col)
    id_type = narrow.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Kept no longer than the task: the worker goes on to other jobs, which need the memory.
        cache = ChunkCache(KNOWN_CHUNKS)
        for batch in slices(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            ids = encode_texts(path, texts, cache)
            columns = {"doc_id": batch.column("doc_id"),
                       "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                       "token_ids": pa.array(ids, pa.binary())}
            if decoded:
                columns["decoded"] = pa.array((decode_ids(path, i) for i in ids), pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id {id_type}, n_tokens long, token_ids binary"
    return narrow.mapInArrow(run, schema + ", decoded string" * decoded)


def encoding_digests_job(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document.

    Two tokenizer versions that give the same digests can be exchanged without
    encoding the corpus again.
    """
    return encode(documents(spark, root), tokenizer_path(), decoded=True).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
