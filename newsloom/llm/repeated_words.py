"""Removing passages of words that an earlier document, or an earlier place, already has.

A window is ``WINDOW_WORDS`` consecutive words of one document. It is a repeat if
the same words also start earlier in the corpus. The union of all repeats is the
union of the maximal exact repeats of at least that length.

Repeats are found by fixed-block anchors. The corpus is divided into blocks of
half a window that do not overlap, so any copy of a window holds a whole block
of the place it was copied from. Every run of as many words, at every place, is
looked up among the blocks by a short hash. Only windows around a hit can be
repeats, and only these are compared in full, by hashes of 96 bits. No pair of
places is ever listed, so a passage that a thousand documents share costs a
thousand windows, not a million pairs. Later copies of a whole text are known
from its digest and take no part in the search.

A place is one number, counted through all texts in the order of their ids.
Places travel packed, a few bytes each. How many groups they are dealt to
follows from the size of the corpus, so what a task holds does not grow with it.

Among 10**12 windows, a match of different words is expected once in some 10**5
runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.llm.hot_keys import join_groups
from newsloom.llm.tables import documents, slices, text_of
from newsloom.sources.store import snapshot

WINDOW_WORDS = 20
FACTOR = 0x9E3779B97F4A7C15
CHECK_BYTES = 4  # of a second hash, beside the eight of the first
BATCH_BYTES = 12_000_000
BUCKET_BYTES = 8_000_000  # of text whose places meet in one group
PAGE_BYTES = 32_000_000  # of neighbouring text whose repeats are sorted at once
SECOND_SEED = 1
NO_ID = -(1 << 63)
KEY = ("place", "version")


def rolling_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive word hashes, by joining halves of windows."""
    whole, length = None, 0
    part, size, factor = words, 1, FACTOR
    while True:
        if n & size:
            if whole is None:
                whole = part
            else:
                ends = len(words) - length - size + 1
                whole = whole[:ends] * np.uint64(factor) + part[length:length + ends]
            length += size
        if size * 2 > n:
            return whole
        part = part[:-size] * np.uint64(factor) + part[size:]
        size, factor = size * 2, factor * factor % (1 << 64)


def pack(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of 64-bit integers, grouped by significance.

    Small numbers leave runs of zeros, which the shuffle compresses away.
    """
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def unpack(packed: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(packed) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(packed, np.uint8).reshape(width, -1).T
    return out.view("<i8").ravel()


def numbered(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, place, text``: the id as given, and as a number that puts nulls first.

    ``version`` tells rows apart that share an id but not a text.
    """
    text = text_of(docs, text_col)
    return docs.select(docs[id_col].alias("doc_id"),
                       F.coalesce(docs[id_col].cast("long"), F.lit(NO_ID)).alias("place"),
                       F.xxhash64(text).alias("version"), text.alias("text"))


def placed_documents(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """``place, version, base, bytes, copied`` of every different document.

    ``base`` is the place of its first word, and follows the order of ids.
    ``copied`` tells that an earlier document has the same text.
    """
    content = F.struct("version", F.xxhash64(F.lit(SECOND_SEED), "text").alias("second"))
    narrow = texts.select(*KEY, content.alias("content"),
                          F.octet_length("text").cast("long").alias("bytes")).distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            sizes = batch.column("bytes").to_numpy() + 1
            stops = np.cumsum(sizes) + before
            yield batch.append_column("within", pa.array(stops - sizes))
            before = int(stops[-1]) if len(stops) else before

    ordered = snapshot(spark, narrow.repartitionByRange(*KEY).sortWithinPartitions(*KEY).mapInArrow(
        run, f"{', '.join(f'{c} {t}' for c, t in narrow.dtypes)}, within long")
        .withColumn("part", F.spark_partition_id()), "document-order")
    # One row per partition, however many documents there are.
    parts = ordered.groupBy("part").agg(F.sum(F.col("bytes") + 1).alias("size"))
    offsets = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size"))
                           .alias("offset"))
    groups = snapshot(spark, ordered.groupBy("content").agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("rows")).filter("rows > 1"),
        "copied-texts")
    later = (join_groups(ordered.select(*KEY, "content"), groups, "content", "rows")
             .filter(F.col("place") > F.col("first")).select(*KEY, F.lit(True).alias("copied")))
    return snapshot(spark, ordered.join(F.broadcast(offsets), "part").join(later, list(KEY), "left")
                    .select(*KEY, (F.col("offset") + F.col("within")).alias("base"), "bytes",
                            F.coalesce("copied", F.lit(False)).alias("copied")), "placed-documents")


def word_places(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two hashes of every word, its place, and how many words its document has from there on.

    Documents come in corpus order, and a repeated one comes once.
    """
    base, order = np.unique(batch.column("base").to_numpy(), return_index=True)
    split = [batch.column("text")[i].as_py().encode().split() for i in order.tolist()]
    lengths = np.array([len(words) for words in split])
    hashes = np.frombuffer(b"".join([xxhash.xxh3_128_digest(w) for words in split for w in words]),
                           np.uint64).reshape(-1, 2)
    ends = np.cumsum(lengths)
    at = np.arange(len(hashes))
    return hashes, np.repeat(base - ends + lengths, lengths) + at, np.repeat(ends, lengths) - at


def dealt(position: np.ndarray, by: np.ndarray, buckets: int,
          **columns: tuple[np.ndarray, int]) -> pa.RecordBatch:
    """One packed row for each bucket that the hashes ``by`` of rising positions fall into.

    ``columns`` give numbers for each position and the bytes that they take.
    """
    bucket = (by >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    bucket, position = bucket[order], position[order]
    begins = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(order) else order
    steps = np.diff(position, prepend=0)
    steps[begins] = position[begins]
    parts = list(zip(begins.tolist(), [*begins[1:].tolist(), len(order)], strict=True)) if len(order) else []
    packed = {"steps": (steps, 8)} | {name: (v[order], width) for name, (v, width) in columns.items()}
    return pa.RecordBatch.from_pydict({
        "bucket": pa.array(bucket[begins].astype(np.int64)),
        **{name: pa.array([pack(v[i:j], width) for i, j in parts], pa.binary())
           for name, (v, width) in packed.items()}})


def anchor_rows(batches: Iterable[pa.RecordBatch], block: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Every run of ``block`` words, by a short hash that is enough to rule out most places."""
    for batch in slices(batches, at_most=BATCH_BYTES):
        words, position, left = word_places(batch)
        if len(words) >= block:
            hashes = rolling_hashes(words[:, 0], block)
            inside = left[:len(hashes)] >= block
            hashes = hashes[inside]
            yield dealt(position[:len(inside)][inside], hashes, buckets, marks=(hashes, 4))


def joined(rows: pa.Table, column: str, width: int) -> np.ndarray:
    return np.concatenate([unpack(v, width) for v in rows.column(column).to_pylist()])


def positions(rows: pa.Table) -> np.ndarray:
    return np.concatenate([np.cumsum(unpack(v, 8)) for v in rows.column("steps").to_pylist()])


def paged(position: np.ndarray, page_bytes: int) -> pa.Table:
    """Positions packed by the page of the corpus that they lie in."""
    position = np.sort(position)
    cuts = np.flatnonzero(np.diff(position // page_bytes, prepend=-1))
    return pa.table({
        "page": pa.array(position[cuts] // page_bytes),
        "found": pa.array([pack(np.diff(p, prepend=0), 8) for p in np.split(position, cuts[1:])
                           if len(p)], pa.binary())})


def anchored_places(rows: pa.Table, block: int, page_bytes: int) -> pa.Table:
    """Where the words of some block stand, if they stand in several places."""
    position, marks = positions(rows), joined(rows, "marks", 4)
    order = np.argsort(marks)
    position, marks = position[order], marks[order]
    group = np.cumsum(np.append(False, marks[1:] != marks[:-1]))
    several = np.bincount(group) > 1
    indexed = np.bincount(group, position % block == 0) > 0
    return paged(position[(several & indexed)[group]], page_bytes)


def repeats_in_order(hashes: np.ndarray, checks: np.ndarray) -> np.ndarray:
    """For windows in corpus order, whether the same pair of hashes came before."""
    order = np.lexsort((checks, hashes))
    same = (hashes[order[1:]] == hashes[order[:-1]]) & (checks[order[1:]] == checks[order[:-1]])
    again = np.zeros(len(hashes), bool)
    again[order[1:]] = same
    return again


def starts_in(found: list[bytes] | None, size: int) -> np.ndarray:
    """A mark for each of ``size`` words, set where a place was found."""
    marked = np.zeros(size, bool)
    for packed in found or []:
        marked[np.cumsum(unpack(packed, 8))] = True
    return marked


def window_rows(batches: Iterable[pa.RecordBatch], n: int, block: int,
                buckets: int) -> Iterator[pa.RecordBatch]:
    """Every window around an anchor. Windows seen before in the batch leave out their hashes."""
    for batch in slices(batches, at_most=BATCH_BYTES):
        words, position, left = word_places(batch)
        if len(words) < n:
            continue
        anchored = np.zeros(len(words) + 1, np.int64)
        for base, found in zip(batch.column("base").to_numpy(), batch.column("found").to_pylist(),
                               strict=True):
            first = np.searchsorted(position, base)
            for packed in found:
                anchored[first + np.cumsum(unpack(packed, 8)) + 1] = 1
        upto = np.cumsum(anchored)
        hashes = rolling_hashes(words[:, 0], n)
        # The upper bits of a rolling hash depend on all bits of the words.
        checks = rolling_hashes(words[:, 1], n) >> np.uint64(64 - 8 * CHECK_BYTES)
        begins = np.arange(len(hashes))
        inside = (left[:len(hashes)] >= n) & (upto[begins + n - block + 1] > upto[begins])
        hashes, checks, position = hashes[inside], checks[inside], position[:len(inside)][inside]
        again = repeats_in_order(hashes, checks)
        yield dealt(position[~again], hashes[~again], buckets, hashes=(hashes[~again], 8),
                    checks=(checks[~again], CHECK_BYTES))
        if again.any():
            known = dealt(position[again], hashes[again], buckets)
            for name in "hashes", "checks":
                known = known.append_column(name, pa.nulls(known.num_rows, pa.binary()))
            yield known


def repeated_places(rows: pa.Table, page_bytes: int) -> pa.Table:
    """Where windows start whose words also start earlier."""
    known = pc.is_null(rows.column("hashes"))
    asked = rows.filter(pc.invert(known))
    position, hashes, checks = positions(asked), joined(asked, "hashes", 8), joined(asked, "checks", CHECK_BYTES)
    order = np.lexsort((position, checks, hashes))
    again = (hashes[order[1:]] == hashes[order[:-1]]) & (checks[order[1:]] == checks[order[:-1]])
    found = [position[order[1:]][again]]
    if rows.num_rows > asked.num_rows:
        found.append(positions(rows.filter(known)))
    return paged(np.concatenate(found), page_bytes)


def by_document(found: DataFrame, places: DataFrame, least_bytes: int, page_bytes: int) -> DataFrame:
    """``place, version, found``: the positions of each document, counted from its first word.

    ``found`` has packed positions by page. A document that lies in several
    pages has an entry for each.
    """
    page = F.explode(F.sequence(F.floor(F.col("base") / page_bytes),
                                F.floor((F.col("base") + F.col("bytes")) / page_bytes)))
    listed = places.filter((F.col("bytes") >= least_bytes) & ~F.col("copied")).select(
        *KEY, "base", "bytes", page.alias("page"), F.lit(None).cast("binary").alias("found"))

    def run(rows: pa.Table) -> pa.Table:
        known = pc.is_null(rows.column("found"))
        docs = rows.filter(known).sort_by("base")
        packed = rows.filter(pc.invert(known)).column("found").to_pylist()
        position = np.sort(np.concatenate([np.cumsum(unpack(p, 8)) for p in packed] or [np.zeros(0, np.int64)]))
        base = docs.column("base").to_numpy()
        begins = np.searchsorted(position, base)
        ends = np.searchsorted(position, base + docs.column("bytes").to_numpy())
        mine = np.flatnonzero(ends > begins)
        return pa.table({
            **{c: docs.column(c).take(pa.array(mine)) for c in KEY},
            "found": pa.array([pack(np.diff(position[i:j] - b, prepend=0), 8) for i, j, b in zip(
                begins[mine].tolist(), ends[mine].tolist(), base[mine].tolist(), strict=True)],
                pa.binary())})

    return (listed.unionByName(found, allowMissingColumns=True).groupBy("page")
            .applyInArrow(run, "place long, version long, found binary")
            .groupBy(*KEY).agg(F.collect_list("found").alias("found")))


def remove_repeats(spark: SparkSession, docs: DataFrame, window_words: int = WINDOW_WORDS,
                   id_col: str = "doc_id", text_col: str = "text", bucket_bytes: int = BUCKET_BYTES,
                   page_bytes: int = PAGE_BYTES) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` of every row; ``kept`` joins the words left by spaces.

    Words are runs without ASCII white space. Null ids come before all others.
    A row that repeats both id and text is the same document, not a copy; a
    row that repeats the id alone is another document. Null, empty and short
    texts lose nothing.
    """
    texts = numbered(docs, id_col, text_col)
    places = placed_documents(spark, texts)
    block = (window_words + 1) // 2
    buckets = (places.agg(F.sum("bytes")).first()[0] or 0) // bucket_bytes + 1
    # The texts are shuffled once, by the same columns for all three joins.
    first = texts.join(places.filter("NOT copied").select(*KEY, "base"), list(KEY)) \
        .select("doc_id", "text", "base")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return anchor_rows(batches, block, buckets)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return window_rows(batches, window_words, block, buckets)

    def hits(rows: pa.Table) -> pa.Table:
        return anchored_places(rows, block, page_bytes)

    def again(rows: pa.Table) -> pa.Table:
        return repeated_places(rows, page_bytes)

    least_bytes = window_words * 2 - 1
    anchored = by_document(
        first.mapInArrow(anchors, "bucket long, steps binary, marks binary")
        .groupBy("bucket").applyInArrow(hits, "page long, found binary"), places, least_bytes, page_bytes)
    near = texts.join(places.select(*KEY, "base"), list(KEY)).join(anchored, list(KEY)) \
        .select("doc_id", "text", "base", "found")
    repeats = by_document(
        near.mapInArrow(windows, "bucket long, steps binary, hashes binary, checks binary")
        .groupBy("bucket").applyInArrow(again, "page long, found binary"),
        places, least_bytes, page_bytes)
    answers = texts.join(places.select(*KEY, "copied"), list(KEY)).join(repeats, list(KEY), "left") \
        .select("doc_id", "text", "copied", "found")
    id_type = answers.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, removed, kept = [], [], []
            for text, copied, found in zip(batch.column("text"), batch.column("copied").to_pylist(),
                                           batch.column("found").to_pylist(), strict=True):
                words = text.as_py().encode().split()
                covered = np.zeros(len(words) + 1, np.int64)
                if copied and len(words) >= window_words:
                    covered[0] = 1
                elif found:
                    starts = np.flatnonzero(starts_in(found, len(words)))
                    covered[starts] += 1
                    covered[starts + window_words] -= 1
                stay = np.cumsum(covered)[:-1] == 0
                counts.append(len(words))
                removed.append(len(words) - int(stay.sum()))
                kept.append(b" ".join(words if stay.all() else
                                      [words[i] for i in np.flatnonzero(stay).tolist()]))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_words": pa.array(counts, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    return answers.mapInArrow(run, f"doc_id {id_type}, n_words long, n_removed long, kept string")


def repeated_words_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document repeat earlier passages, with a digest of the rest."""
    return remove_repeats(spark, documents(spark, root)).select(
        "doc_id", "n_words", "n_removed",
        F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))
