"""A minimal acyclic transducer: a sorted word list in little room, with a number for each word.

Words with common beginnings share their first states, words with common
endings their last ones. Every edge knows how many words come before those that
pass through it, so the sum along a path is the word's place in the list. Many
words are looked up side by side, one letter at a time.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

PARTS = 4  # the 256 possible letters as four sets of 64 bits


class Transducer(NamedTuple):
    """States with the letters they go on with, in four parts; ``first`` is where a part's edges begin."""
    letters: np.ndarray
    first: np.ndarray
    final: np.ndarray
    to: np.ndarray
    before: np.ndarray
    start: int


def build(words: Iterable[bytes]) -> Transducer:
    """The transducer of distinct words in ascending order.

    A state is finished once no later word can pass through it. It is then
    replaced by an equal state, if there is one.
    """
    known: dict[tuple, int] = {}
    counts: list[int] = []
    open_: list[tuple[bytearray, list[int]]] = [(bytearray(), [])]
    ends = [False]
    last = b""

    def close(depth: int) -> None:
        while len(open_) > depth:
            letters, to = open_.pop()
            key = (ends.pop(), bytes(letters), *to)
            if key not in known:
                known[key] = len(known)
                counts.append(key[0] + sum(counts[t] for t in to))
            if open_:
                open_[-1][1].append(known[key])

    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(word, last, strict=False)) if a != b),
                      min(len(word), len(last)))
        close(shared + 1)
        for letter in word[shared:]:
            open_[-1][0].append(letter)
            open_.append((bytearray(), []))
            ends.append(False)
        ends[-1] = True
        last = word
    close(0)
    return _packed(known, np.array(counts, np.int64))


def _packed(known: dict[tuple, int], counts: np.ndarray) -> Transducer:
    final = np.array([k[0] for k in known])
    edges = np.array([len(k[1]) for k in known])
    owner = np.repeat(np.arange(len(known)), edges)
    letter = np.frombuffer(b"".join(k[1] for k in known), np.uint8)
    to = np.array([t for k in known for t in k[2:]], np.int32)
    first = np.cumsum(edges) - edges
    letters = np.zeros((len(known), PARTS), np.uint64)
    np.bitwise_or.at(letters, (owner, letter >> 6), np.uint64(1) << (letter & 63).astype(np.uint64))
    passed = np.append(0, np.cumsum(counts[to]))
    before = passed[:-1] - np.repeat(passed[first], edges) + final[owner]
    sizes = np.bitwise_count(letters).astype(np.int32)
    parts = first[:, None] + np.cumsum(sizes, axis=1) - sizes
    return Transducer(letters, parts.astype(np.int32), final, to, before.astype(np.int32),
                      len(known) - 1)


def step(fst: Transducer, states: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For states and a letter each, the edge that is taken, and whether there is one."""
    part, bit = letters >> 6, (letters & 63).astype(np.uint64)
    found = fst.letters[states, part]
    mask = np.uint64(1) << bit
    lower = np.bitwise_count(found & (mask - np.uint64(1)))
    return fst.first[states, part] + lower, found & mask != 0


def places(fst: Transducer, text: np.ndarray, starts: np.ndarray, stops: np.ndarray,
           prefix: bytes = b"") -> np.ndarray:
    """For each word ``text[start:stop]`` after ``prefix``, its place in the list, or -1."""
    out = np.full(len(starts), -1, np.int64)
    state, place = np.array([fst.start]), 0
    for letter in prefix:
        edge, there = step(fst, state, np.array([letter], np.uint8))
        if not there[0]:
            return out
        state, place = fst.to[edge], place + int(fst.before[edge[0]])
    who, at = np.arange(len(starts)), starts
    states, sums = np.repeat(state, len(starts)), np.full(len(starts), place, np.int64)
    while len(who):
        over = at == stops[who]
        ended = over & fst.final[states]
        out[who[ended]] = sums[ended]
        who, at, states, sums = (x[~over] for x in (who, at, states, sums))
        if not len(who):
            break
        edge, there = step(fst, states, text[at])
        who, at, sums, edge = who[there], at[there] + 1, sums[there], edge[there]
        states, sums = fst.to[edge], sums + fst.before[edge]
    return out
