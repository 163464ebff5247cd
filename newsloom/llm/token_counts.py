"""Token counts of whole texts by a finite-state transducer, without making the tokens.

The merge rules of a BPE vocabulary are compiled into a deterministic
transducer over bytes. After each byte the encoding of the word so far is
known: it ends in exactly one token, and that token fits the encoding of what
stands before it. A state holds the pieces at the end of the word that a
longer token may still take up, each with the token before it and its count.
A transition carries the change in the number of tokens, so the sum along a
word is its token count. Transitions are compiled when a text first needs them.

White space returns the transducer to its start. The state map of a block of
text is therefore short: the bytes before its first white space, the tokens
emitted between, and the bytes after its last. Blocks of a long text are mapped
one by one and their maps are composed pairwise, as in a parallel prefix scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.tables import documents, id_and_text, slices, tokenizer_path
from newsloom.llm.word_bpe import ChunkCache, WordBpe, load

WHITE = b" \t\n\r\x0b\x0c"
BLOCK_BYTES = 1 << 20
MAX_TRANSITIONS = 1_500_000
MAX_TOKENS = 2048
WORD_START = -1


class CountingTransducer:
    """Emits the change in a word's token count for each of its bytes."""

    def __init__(self, bpe: WordBpe):
        self.bpe = bpe
        self.rank = {(a, b): (rank, c) for rank, (a, b, c) in enumerate(bpe.merges.tolist())}
        # The bytes of every token that the merge rules can reach.
        spelled = {int(i): bytes([b]) for ids in (bpe.mid, bpe.end) for b, i in enumerate(ids)}
        for a, b, c in bpe.merges.tolist():
            spelled[c] = spelled[a] + spelled[b]
        self.spelled = spelled
        final = set(bpe.end.tolist())
        for _, b, c in bpe.merges.tolist():
            if b in final:
                final.add(c)
        self.inside = {s: i for i, s in spelled.items() if i not in final}
        self.closing = {s: i for i, s in spelled.items() if i in final}
        self.closes = final
        self.openings = {s[:n] for s in spelled.values() for n in range(1, len(s))}
        self.fits: dict[tuple[int, int], bool] = {}
        self._reset()

    def _reset(self) -> None:
        start = ((b"", WORD_START, 0),)
        self.states, self.numbers = [start], {start: 0}
        self.steps: dict[int, tuple[int, int]] = {}

    def count(self, word: bytes) -> int:
        """Tokens of one word."""
        if len(self.steps) > MAX_TRANSITIONS:
            self._reset()
        state = total = 0
        steps, last = self.steps, len(word) - 1
        for at, byte in enumerate(word):
            key = state << 9 | byte | (at == last) << 8
            step = steps.get(key)
            if step is None:
                step = steps[key] = self._compile(state, byte, at == last)
            state = step[0]
            total += step[1]
        return total

    def _compile(self, state: int, byte: int, at_end: bool) -> tuple[int, int]:
        """Next state and change of the count for one byte, the last of its word or not."""
        tokens = self.closing if at_end else self.inside
        longer = [(piece + bytes([byte]), before, count)
                  for piece, before, count in self.states[state]]
        token, count = next((t, c + 1) for piece, before, c in longer
                            if (t := tokens.get(piece)) is not None and self._fits(before, t))
        if at_end:
            return 0, count
        after = (*((p, b, c - count) for p, b, c in longer if p in self.openings),
                 (b"", token, 0))
        if after not in self.numbers:
            self.numbers[after] = len(self.states)
            self.states.append(after)
        return self.numbers[after], count

    def _fits(self, before: int, token: int) -> bool:
        """Whether the merge rules leave the two tokens side by side as they are."""
        known = self.fits.get((before, token))
        if known is None:
            whole = [token] if before == WORD_START else [before, token]
            text = b"".join(map(self.spelled.__getitem__, whole))
            known = self.fits[before, token] = self._merged(text, token in self.closes) == whole
        return known

    def _merged(self, text: bytes, closed: bool) -> list[int]:
        symbols = self.bpe.mid[list(text)].tolist()
        if closed:
            symbols[-1] = int(self.bpe.end[text[-1]])
        while True:
            pairs = [(*self.rank[p], i) for i, p in enumerate(zip(symbols, symbols[1:], strict=False))
                     if p in self.rank]
            if not pairs:
                return symbols
            _, merged, i = min(pairs, key=lambda found: (found[0], found[2]))
            symbols[i:i + 2] = [merged]


class StateMap(NamedTuple):
    """What a block of text does to the transducer, whatever state it is entered in.

    ``head`` continues the word that is open on the left. ``tail`` is None if
    the block has no white space; else it opens the word on the right, and
    ``count`` is what the whole words between emit.
    """

    head: bytes
    count: int
    tail: bytes | None


class TokenCounter:
    """Token counts of UTF-8 texts for one vocabulary file."""

    def __init__(self, path: str):
        self.bpe = load(path)
        self.transducer = CountingTransducer(self.bpe)
        self.known = ChunkCache()

    def _chunk(self, chunk: bytes) -> int:
        """Tokens of the words between two white spaces."""
        return sum(self.transducer.count(w) if isinstance(w, bytes) else 1
                   for w in self.bpe.words(chunk))

    def _total(self, chunks: list[bytes]) -> int:
        try:
            return sum(map(self.known.__getitem__, chunks))
        except KeyError:
            for chunk in self.known.missing([chunks]):
                self.known[chunk] = self._chunk(chunk)
            return sum(map(self.known.__getitem__, chunks))

    def state_map(self, block: bytes) -> StateMap:
        chunks = block.split()
        if len(chunks) < 2 and not (block[:1].isspace() or block[-1:].isspace()):
            return StateMap(block, 0, None)
        head = b"" if block[:1].isspace() else chunks.pop(0)
        tail = b"" if block[-1:].isspace() else chunks.pop()
        return StateMap(head, self._total(chunks), tail)

    def compose(self, left: StateMap, right: StateMap) -> StateMap:
        if left.tail is None:
            return StateMap(left.head + right.head, right.count, right.tail)
        if right.tail is None:
            return StateMap(left.head, left.count, left.tail + right.head)
        middle = left.tail + right.head
        return StateMap(left.head, left.count + right.count + (self._total([middle]) if middle else 0),
                        right.tail)

    def count(self, text: bytes, block_bytes: int = BLOCK_BYTES) -> int:
        if len(text) <= block_bytes:
            return self._total(text.split())
        maps = [self.state_map(text[i:i + block_bytes]) for i in range(0, len(text), block_bytes)]
        while len(maps) > 1:
            pairs = [self.compose(*maps[i:i + 2]) for i in range(0, len(maps) - 1, 2)]
            maps = pairs + maps[len(pairs) * 2:]
        whole = maps[0]
        return whole.count + self._total([w for w in (whole.head, whole.tail) if w])


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """The compiled transducer, kept by the Python worker from task to task."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row.

    A null or empty text has no bytes and no tokens. Repeated rows and null
    ids each give a row of their own.
    """
    narrow = id_and_text(docs, id_col, text_col)
    id_type = narrow.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "n_tokens": pa.array(map(counter(path).count, texts), pa.int64())})

    return narrow.mapInArrow(run, f"doc_id {id_type}, n_bytes long, n_tokens long")


def document_lengths_job(spark: SparkSession, root: str) -> DataFrame:
    """Length of every document in bytes and tokens, and whether it exceeds one context window."""
    return count_tokens(documents(spark, root), tokenizer_path()).withColumn(
        "over_limit", F.col("n_tokens") > MAX_TOKENS)
