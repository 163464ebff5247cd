"""Removing byte strings that occur anywhere else in the corpus, by suffix arrays.

Every string of ``length`` bytes has an anchor: the first of its lowest-hashed
k-grams. Copies of a string have the same anchor at the same offset, so only
places with a common anchor can hold copies. Neighbouring strings mostly share
their anchor and travel as one segment. Segments that occur several times are
repeats as a whole. Where an anchor is followed or preceded by different text,
one copy of each such segment goes to the shard of the anchor.

A shard sorts the suffixes of its segments by Larsson-Sadakane refinement, as
far as ``length`` bytes. Suffixes that are still tied then are copies. Since
the anchor decides the shard, copies never lie in two shards, and no shard has
to be merged with another.

An anchor amid very many different texts would overfill its shard. Its segments
are taken apart into strings, and each string goes to the shard that its own
digest names, once for each batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.hot_keys import HOT_SHARE
from newsloom.llm.repeated_words import numbered, rolling_hashes
from newsloom.llm.tables import documents, slices
from newsloom.sources.store import snapshot

LENGTH = 400
GRAM = 32
INDEX_BITS = 24
SEGMENT_BYTES = 250_000  # texts cut at a time; the arrays over them stay in the processor's cache
CROWD = 5_000  # different segments around one anchor that a shard takes, at most 4 MB
SEGMENT, KNOWN = -1, -2  # rows of a shard that are not single strings
KEY = ("place", "version")
BYTE_HASHES = np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], np.uint64)


def first_lowest(values: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` values, the index of its first lowest one.

    Values are compared by their upper bits; the index takes the lower ones.
    """
    n = len(values) - width + 1
    keys = values >> np.uint64(INDEX_BITS) << np.uint64(INDEX_BITS) | np.arange(len(values), dtype=np.uint64)
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(keys)] = keys
    blocks = padded.reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    lowest = np.minimum(onward[:n], upto[width - 1:width - 1 + n])
    return (lowest & np.uint64((1 << INDEX_BITS) - 1)).astype(np.int64)


def segments(text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, first string and number of strings of each segment.

    ``text`` joins documents that end at ``ends``; no string crosses an end.
    """
    gram = min(GRAM, length)
    if len(text) < length:
        return (np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(2)))
    hashes = rolling_hashes(BYTE_HASHES[text], gram)
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    anchors = first_lowest(hashes, length - gram + 1)
    starts = np.arange(len(anchors))
    doc = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[:len(anchors)]
    inside = starts + length <= ends[doc]
    starts, anchors, doc = starts[inside], anchors[inside], doc[inside]
    if not len(starts):
        return segments(text[:0], ends, length)
    new = np.flatnonzero(np.append(True, (np.diff(anchors) != 0) | (np.diff(doc) != 0)))
    return hashes[anchors[new]], starts[new], np.diff(new, append=len(starts))


def segment_rows(texts: DataFrame, length: int) -> DataFrame:
    """``anchor, content, place, version, first, strings`` of every segment of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, at_most=SEGMENT_BYTES):
            whole = batch.column("text").cast(pa.binary()).to_pylist()
            ends = np.cumsum([len(t) for t in whole])
            joined = b"".join(whole)
            for part, offset, data, stops in pieces(joined, ends, length):
                anchor, first, strings = segments(data, stops, length)
                doc = np.searchsorted(stops, first, side="right") + part
                content = np.array([xxhash.xxh64_intdigest(joined[i:j]) for i, j in zip(
                    (first + offset).tolist(), (first + offset + strings + length - 1).tolist(),
                    strict=True)], np.uint64)
                begins = ends[doc] - np.array([len(whole[d]) for d in doc.tolist()], np.int64)
                yield pa.RecordBatch.from_pydict({
                    "anchor": pa.array(anchor.view(np.int64)), "content": pa.array(content.view(np.int64)),
                    **{c: batch.column(c).take(pa.array(doc)) for c in KEY},
                    "first": pa.array(first + offset - begins), "strings": pa.array(strings)})

    return texts.mapInArrow(run, "anchor long, content long, place long, version long, "
                                 "first long, strings long")


def pieces(joined: bytes, ends: np.ndarray, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The joined texts, as first document, offset, bytes and ends; a huge text comes alone.

    A piece is indexed with ``INDEX_BITS`` bits. A text beyond that is taken
    whole all the same, in overlapping pieces that each string fits into.
    """
    data = np.frombuffer(joined, np.uint8)
    most = 1 << INDEX_BITS
    if len(data) <= most:
        yield 0, 0, data, ends
        return
    for doc, end in enumerate(ends.tolist()):
        begin = int(ends[doc - 1]) if doc else 0
        for at in range(begin, max(end, begin + 1), most // 2):
            stop = min(at + most // 2 + length - 1, end)
            yield doc, at, data[at:stop], np.array([stop - at])


def string_ranks(text: np.ndarray, length: int) -> np.ndarray:
    """For every place of a byte text, its rank in the suffix array sorted by ``length`` bytes.

    Suffixes start out ranked by eight bytes. Each refinement doubles that at
    most, and sorts only within groups that are still tied. The last one ends
    at ``length`` exactly, so places of one rank start the same string.
    """
    n = len(text)
    known = min(8, length)
    padded = np.append(text, np.zeros(known, np.uint8)).astype(np.uint64)
    keys = np.zeros(n, np.uint64)
    for i in range(known):
        keys = keys << np.uint64(8) | padded[i:i + n]
    order = np.argsort(keys)
    keys = keys[order]
    slots = np.arange(n)
    rank = np.full(n + 1, -1, np.int64)
    new = np.append(True, keys[1:] != keys[:-1])
    while n:
        begins = np.flatnonzero(new)
        sizes = np.diff(begins, append=len(slots))
        rank[order[slots]] = np.repeat(slots[begins], sizes)
        slots = slots[np.repeat(sizes > 1, sizes)]
        if not len(slots) or known == length:
            break
        step = min(known, length - known)
        tied = order[slots]
        # Both ranks in one number: a shard has far fewer than 2**31 bytes.
        keys = rank[tied] * (n + 1) + rank[np.minimum(tied + step, n)] + 1
        within = np.argsort(keys)
        order[slots] = tied[within]
        keys = keys[within]
        new = np.append(True, keys[1:] != keys[:-1])
        known += step
    return rank[:n]


def copies(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, which of its strings of ``length`` bytes occur in another place."""
    joined = b"".join(texts)
    rank = string_ranks(np.frombuffer(joined, np.uint8), length)
    sizes = [len(t) for t in texts]
    ends = np.cumsum(sizes)
    # A suffix cut short by the end of its text is no string.
    whole = np.repeat(ends, sizes) - np.arange(len(joined)) >= length
    members = np.bincount(rank[whole], minlength=len(joined))
    found = whole & (members[rank] > 1)
    return [found[e - len(t):e - length + 1] for t, e in zip(texts, ends.tolist(), strict=True)]


def alike(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows of two numbers, whether another row is equal, and whether an equal one came before."""
    order = np.lexsort(digests.T)
    same = (digests[order[1:]] == digests[order[:-1]]).all(axis=1)
    several, again = np.zeros((2, len(digests)), bool)
    again[order[1:]] = same
    several[order[1:]] |= same
    several[order[:-1]] |= same
    return several, again


def flag_rows(owner: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Each owner, in rising order, with the bits of its places set."""
    cuts = np.flatnonzero(np.diff(owner, prepend=-1))
    for o, places in zip(owner[cuts].tolist(), np.split(at, cuts[1:]), strict=False):
        bits = np.zeros(int(places.max()) + 1, bool)
        bits[places] = True
        yield o, np.packbits(bits).tobytes()


def scattered(crowd: list[tuple[int, int, bytes]], length: int, shards: int) -> Iterator[pa.RecordBatch]:
    """The strings of segments ``anchor, content, bytes``, each for the shard of its digest.

    Strings that occur several times here are known to be copies. One of each
    goes on, to meet those of other batches.
    """
    counts = np.array([len(data) - length + 1 for *_, data in crowd])
    owner = np.repeat(np.arange(len(crowd)), counts)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    joined = b"".join([xxhash.xxh3_128_digest(data[i:i + length])
                       for (*_, data), n in zip(crowd, counts.tolist(), strict=True) for i in range(n)])
    digests = np.frombuffer(joined, np.uint64).reshape(-1, 2)
    anchors, contents = (np.array([c[i] for c in crowd], np.int64) for i in range(2))
    several, again = alike(digests)
    known = list(flag_rows(owner[several], at[several]))
    mine = np.array([o for o, _ in known], np.int64)
    yield shard_rows(contents[mine] % shards, anchors[mine], contents[mine],
                     np.full(len(mine), KNOWN), [flags for _, flags in known])
    sent = np.flatnonzero(~again)
    yield shard_rows((digests[sent, 0] % np.uint64(shards)).astype(np.int64), anchors[owner[sent]],
                     contents[owner[sent]], at[sent], [joined[i:i + 16] for i in (sent * 16).tolist()])


def shard_rows(shard: np.ndarray, anchor: np.ndarray, content: np.ndarray, at: np.ndarray,
               data: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "shard": pa.array(shard, pa.int64()), "anchor": pa.array(anchor, pa.int64()),
        "content": pa.array(content, pa.int64()), "at": pa.array(at, pa.int64()),
        "bytes": pa.array(data, pa.binary())})


def settle_shard(shard: pa.Table, length: int) -> pa.Table:
    """``anchor, content, flags`` of a shard's segments and strings; flags of one segment add up."""
    at = shard.column("at").to_numpy()
    whole, known, single = (np.flatnonzero(x) for x in (at == SEGMENT, at == KNOWN, at >= 0))
    flags = [np.packbits(f).tobytes() for f in copies(shard.column("bytes").take(whole).to_pylist(), length)]
    flags += shard.column("bytes").take(known).to_pylist()
    rows = [whole, known]
    if len(single):
        digests = np.frombuffer(b"".join(shard.column("bytes").take(single).to_pylist()), np.uint64).reshape(-1, 2)
        found = single[alike(digests)[0]]
        names = np.column_stack([shard.column(c).to_numpy()[found] for c in ("content", "anchor")])
        order = np.lexsort(names.T)
        found, names = found[order], names[order]
        new = (np.diff(names, axis=0, prepend=names[:1]) != 0).any(axis=1)
        owned = list(flag_rows(np.cumsum(new), at[found]))
        flags += [f for _, f in owned]
        rows.append(found[np.flatnonzero(new | (np.arange(len(found)) == 0))])
    rows = np.concatenate(rows)
    return pa.table({"anchor": shard.column("anchor").take(rows), "content": shard.column("content").take(rows),
                     "flags": pa.array(flags, pa.binary())})


def partial_copies(segments_: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """``anchor, content, flags`` for segments whose anchor also occurs in other text.

    Segments of a crowded anchor may have several rows, whose flags add up.
    """
    each = segments_.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(*KEY, "first", "strings")).alias("one"))
    several = each.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1")
    asked = (each.join(several, "anchor")
             .select("one.*", "anchor", "content", (F.col("kinds") > CROWD).alias("crowded"))
             .groupBy(*KEY).agg(F.collect_list(F.struct("anchor", "content", "first", "strings", "crowded"))
                                .alias("asked")))
    shards = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            crowd = []
            for text, asked in zip(batch.column("text"), batch.column("asked"), strict=True):
                data = text.as_py().encode()
                rows = [(r["anchor"], r["content"], data[r["first"]:r["first"] + r["strings"] + length - 1],
                         r["crowded"]) for r in asked.as_py()]
                crowd += [r[:3] for r in rows if r[3]]
                rows = [r for r in rows if not r[3]]
                anchor, content = (np.array([r[i] for r in rows], np.int64) for i in range(2))
                yield shard_rows(anchor % shards, anchor, content, np.full(len(rows), SEGMENT), [r[2] for r in rows])
            if crowd:
                yield from scattered(crowd, length, shards)

    def settle(shard: pa.Table) -> pa.Table:
        return settle_shard(shard, length)

    # The same columns as in the last join of remove_copies, so that texts are shuffled once.
    return (texts.join(asked, list(KEY)).select("doc_id", "text", "asked")
            .mapInArrow(cut, "shard long, anchor long, content long, at long, bytes binary")
            .groupBy("shard").applyInArrow(settle, "anchor long, content long, flags binary"))


def remove_copies(spark: SparkSession, docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of every row.

    ``kept`` is binary, since a cut may fall inside a character. All copies of
    a string are removed, the first one too. Null, empty and short texts lose
    nothing. Rows that repeat both id and text are copies of each other.
    """
    texts = numbered(docs, id_col, text_col)
    found = snapshot(spark, segment_rows(texts, length), "segments")
    whole = snapshot(spark, found.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("n"))
                     .filter("n > 1"), "repeated-segments")
    partial = partial_copies(found, texts, length)
    marked = (whole.select("anchor", "content", F.lit(None).cast("binary").alias("flags"))
              .unionByName(partial.join(whole, ["anchor", "content"], "left_anti")))
    # A segment in a large share of all places would fill one task. There are few such segments.
    frequent = F.broadcast(whole.filter(F.col("n") > found.count() * HOT_SHARE)
                           .select("anchor", "content"))
    spans = (found.join(frequent, ["anchor", "content"]).withColumn("flags", F.lit(None).cast("binary"))
             .unionByName(found.join(frequent, ["anchor", "content"], "left_anti")
                          .join(marked, ["anchor", "content"])).groupBy(*KEY)
             .agg(F.collect_list(F.struct("first", "strings", "flags")).alias("spans")))
    joined = texts.join(spans, list(KEY), "left").select("doc_id", "text", "spans")
    id_type = joined.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [without(t, s or [], length)
                    for t, s in zip(batch.column("text").cast(pa.binary()).to_pylist(),
                                    batch.column("spans").to_pylist(), strict=True)]
            n_bytes, removed, n_spans, kept = zip(*rows, strict=True)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_bytes": pa.array(n_bytes, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(n_spans, pa.int64()),
                "kept": pa.array(kept, pa.binary())})

    return joined.mapInArrow(run, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")


def without(text: bytes, spans: list[dict], length: int) -> tuple[int, int, int, bytes]:
    """Size of a text, bytes and spans removed, and what is left."""
    copied = np.zeros(len(text) + 1, bool)
    for span in spans:
        first, strings, flags = span["first"], span["strings"], span["flags"]
        copied[first:first + strings] |= True if flags is None else \
            np.unpackbits(np.frombuffer(flags, np.uint8), count=strings).astype(bool)
    if not copied.any():
        return len(text), 0, 0, text
    # Runs of copied strings; each covers ``length - 1`` bytes beyond its last start.
    edges = np.flatnonzero(np.diff(copied, prepend=False))
    change = np.zeros(len(text) + 1, np.int32)
    change[edges[::2]] += 1
    np.subtract.at(change, edges[1::2] + length - 1, 1)
    gone = np.cumsum(change)[:-1] > 0
    begun = gone & ~np.append(False, gone[:-1])
    return (len(text), int(gone.sum()), int(begun.sum()),
            np.frombuffer(text, np.uint8)[~gone].tobytes())


def repeated_bytes_job(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes of every document occur elsewhere too, with a digest of the rest."""
    return remove_copies(spark, documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
