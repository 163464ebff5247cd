"""A word-based BPE vocabulary file, as the encoders of this package read it.

The files supported here drop white space and mark the end of every word
(``</w>``). Text can therefore be cut at ASCII white space into chunks that
are encoded on their own, and a chunk seen before need not be encoded again.
``words`` cuts a chunk into the words that the merge rules apply to, exactly
as the tokenizers library does; special strings inside a text become their
own ids, which is the library's default.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

# Latin letters, their marks, and ASCII without the four separators that only
# Python takes for white space. In this range the standard library lower-cases
# and composes one character at a time, as the tokenizers library does.
BEYOND_LATIN = re.compile("[^\x00-\x1b\x20-ͯ]")


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte value in the vocabulary."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = iter(range(256, 512))
    return [chr(b) if b in set(shown) else chr(next(hidden)) for b in range(256)]


class WordBpe:
    """Vocabulary, merge rules and word splitting of one tokenizer file.

    ``mid[b]`` and ``end[b]`` are the ids of byte ``b`` inside and at the end
    of a word. ``merges[rank]`` is ``(left id, right id, merged id)``.
    ``ends_word[id]`` tells whether a token closes a word.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, suffix = spec["model"], spec["model"].get("end_of_word_suffix")
        if model["type"] != "BPE" or not suffix:
            raise ValueError(f"{path} is not a BPE vocabulary with word ends")
        vocab = model["vocab"]
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        alphabet = byte_alphabet()
        self.mid = np.array([vocab[c] for c in alphabet], dtype=np.int64)
        self.end = np.array([vocab[c + suffix] for c in alphabet], dtype=np.int64)
        self.merges = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]],
                               dtype=np.int64)
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        self.tokens = [""] * self.size
        for token, i in vocab.items():
            self.tokens[i] = token
        for token, i in self.special.items():
            self.tokens[i] = token.decode()
        self.ends_word = np.array([t.endswith(suffix) for t in self.tokens])
        self._byte_of = {c: b for b, c in enumerate(alphabet)}
        self._special_at = re.compile(b"(" + b"|".join(map(re.escape, self.special)) + b")") \
            if self.special else None
        self._word = regex.compile(next(
            p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
            if p["type"] == "Split"))

    def words(self, chunk: bytes) -> list[bytes | int]:
        """The words of a chunk without white space; an id stands for a special string."""
        if chunk.isalpha():  # ASCII letters only: one word
            return [chunk.lower()]
        parts = self._special_at.split(chunk) if self._special_at else [chunk]
        out: list[bytes | int] = []
        for part in parts:
            if part in self.special:
                out.append(self.special[part])
            elif part:
                out += self._plain(part.decode())
        return out

    def _plain(self, text: str) -> list[bytes]:
        if BEYOND_LATIN.search(text):
            pieces = self.library.pre_tokenizer.pre_tokenize_str(
                self.library.normalizer.normalize_str(text))
            return [bytes(map(self._byte_of.__getitem__, piece)) for piece, _ in pieces]
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        return [w.encode() for w in self._word.findall(text.lower())]


@lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    """The file's rules, read once per Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return WordBpe(path)


class ChunkCache(dict):
    """Values of chunks already encoded by this worker, at most ``limit`` of them.

    When full it forgets all but the chunks at hand; results never depend on what it holds.
    """

    def __init__(self, limit: int = 600_000):
        super().__init__()
        self.limit = limit

    def missing(self, split: list[list[bytes]]) -> set[bytes]:
        """Chunks of the split texts that must be encoded now; the others stay readable."""
        chunks = set().union(*split)
        # Not a difference with keys(), which would copy all of them for every text.
        new = {c for c in chunks if c not in self}
        if len(self) + len(new) > self.limit:
            kept = {c: self[c] for c in chunks - new}
            self.clear()
            self.update(kept)
        return new
