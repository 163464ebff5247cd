"""Simple-8b word-aligned coding of token ids, vectorised in numpy.

A 64-bit word holds a 4-bit selector and 60 bits of payload. The selector says
how many ids the word packs and in how many bits each. Ids that need over 60
bits are escapes: they are stored as zero and listed with their position behind
the words. The ids are coded in segments whose word offsets are stored too, so
all segments are encoded, and any of them decoded, side by side.
"""

from __future__ import annotations

import numpy as np

# (ids in a word, bits of each), selector 0 first.
SELECTORS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10),
             (5, 12), (4, 15), (3, 20), (2, 30), (1, 60))
SEGMENT = 1024
LARGEST = np.uint64((1 << 60) - 1)


def _selectors_at(ids: np.ndarray) -> np.ndarray:
    """For each position, the selector of a word that would begin there."""
    n = len(ids)
    # One segment a row, as a word never crosses the end of its segment.
    rows = np.full((-(-n // SEGMENT), SEGMENT), LARGEST)
    rows.ravel()[:n] = ids
    chosen = np.full(rows.shape, len(SELECTORS) - 1, np.int8)
    for s in range(len(SELECTORS) - 2, -1, -1):
        count, bits = SELECTORS[s]
        fits = rows < np.uint64(1 << bits)
        if np.count_nonzero(fits) < count:
            break
        length = 1
        while length < count:  # fits[:, i] covers the ids from i to i + length
            more = min(length, count - length)
            fits = fits[:, :-more] & fits[:, more:]
            length += more
        chosen[:, :fits.shape[1]][fits] = s
    return chosen.ravel()[:n]


def pack(ids: np.ndarray) -> bytes:
    """The coded form of an array of unsigned ids."""
    ids = ids.astype(np.uint64)
    escaped = np.flatnonzero(ids > LARGEST)
    escapes = ids[escaped]
    ids[escaped] = 0
    n = len(ids)
    counts = np.array([c for c, _ in SELECTORS])
    at = np.arange(0, n, SEGMENT)
    selector = _selectors_at(ids)
    stops = np.minimum(at + SEGMENT, n)
    visited = []
    # One word of every segment is placed in each step.
    while len(at):
        visited.append(at)
        at = at + counts[selector[at]]
        going = at < stops
        at, stops = at[going], stops[going]
    begins = np.sort(np.concatenate(visited)) if visited else np.zeros(0, np.int64)
    chosen = selector[begins]
    words = chosen.astype(np.uint64) << np.uint64(60)
    if n:
        held = np.diff(begins, append=n)
        place = np.arange(n) - np.repeat(begins, held)
        bits = np.repeat(np.array([b for _, b in SELECTORS])[chosen], held)
        words |= np.bitwise_or.reduceat(ids << (place * bits).astype(np.uint64), begins)
    offsets = np.searchsorted(begins, np.arange(0, n, SEGMENT))
    head = np.array([n, len(offsets), len(words), len(escapes)], "<u8")
    return b"".join(a.astype("<u8").tobytes() for a in (head, offsets, words, escaped, escapes))


def unpack(packed: bytes, segments: slice = slice(None)) -> np.ndarray:
    """The ids of a coded array, or of some of its segments only."""
    data = np.frombuffer(packed, "<u8")
    n, n_offsets, n_words, n_escapes = data[:4].tolist()
    offsets = np.append(data[4:4 + n_offsets], n_words).astype(np.int64)
    first, last, _ = segments.indices(n_offsets)
    start, stop = first * SEGMENT, min(last * SEGMENT, n)
    if first >= last:
        return np.zeros(0, np.uint64)
    words = data[4 + n_offsets:][offsets[first]:offsets[last]]
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array([c for c, _ in SELECTORS])[selector]
    begins = np.cumsum(counts) - counts
    ids = np.zeros(stop - start, np.uint64)
    for s, (count, bits) in enumerate(SELECTORS):
        mine = np.flatnonzero(selector == s)
        if len(mine):
            word, to, mask = words[mine], begins[mine], np.uint64((1 << bits) - 1)
            for k in range(count):
                ids[to + k] = (word >> np.uint64(k * bits)) & mask
    if n_escapes:
        tail = data[4 + n_offsets + n_words:]
        at = tail[:n_escapes].astype(np.int64)
        inside = (at >= start) & (at < stop)
        ids[at[inside] - start] = tail[n_escapes:][inside]
    return ids
