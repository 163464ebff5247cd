"""How the sources of one language differ in their choice of words.

A first pass over the texts finds each language's vocabulary, the terms that
enough of its documents use. The sorted vocabulary becomes a minimal acyclic
transducer, which turns every occurrence of a term into its place in the list.
A second pass streams the texts through it and counts places, so no words are
shuffled and equal scores are ordered by place. A transducer holds at most
``TERMS_AT_ONCE`` terms; the texts are read once more for each further one.

Counts travel and are compared in blocks of neighbouring terms. A block is a
table of all sources of one language, and no task holds more than one.

Shares are whole numbers of a billionth, so the results are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.llm.tables import documents, slices, text_of
from newsloom.llm.vocabulary import Transducer, build, places
from newsloom.plans.ranking import global_rank
from newsloom.sources.store import snapshot

MIN_DOCUMENTS = 10
TOP_TERMS = 10
TERMS_AT_ONCE = 1 << 20  # about 100 MB for each Python worker
COUNTS_AT_ONCE = 2_000_000
CELLS_AT_ONCE = 1 << 20  # of a block's table
WIDEST_BLOCK = 1 << 13
UNIT_THOUSANDS = 3  # shares are in units of a thousandth, taken three times
AFTER_LANG = b"\xff"  # never part of a text in UTF-8

# Terms are runs of ASCII letters and of all characters beyond ASCII. Only A-Z are lower-cased.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32
                for b in range(256))


def tagged_texts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                 source_col: str = "source") -> DataFrame:
    """``lang, source, text`` of every row, nulls as the empty string."""
    return docs.select(text_of(docs, lang_col).alias("lang"), text_of(docs, source_col).alias("source"),
                       text_of(docs, text_col).alias("text"))


def kept_terms(texts: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang, term`` for the terms that at least ``min_documents`` rows of a language have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, counts in held.items():
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(counts), pa.string()),
                    "term": pa.array(counts.keys(), pa.binary()),
                    "docs": pa.array(counts.values(), pa.int64())})
            held.clear()

        for batch in slices(batches):
            for lang, text in zip(batch.column("lang").to_pylist(),
                                  batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
                held[lang].update(set(text.translate(LETTERS).split()))
            if sum(map(len, held.values())) > COUNTS_AT_ONCE:
                yield from rows()
        yield from rows()

    return (texts.select("lang", "text").mapInArrow(run, "lang string, term binary, docs long")
            .groupBy("lang", "term").agg(F.sum("docs").alias("docs"))
            .filter(F.col("docs") >= min_documents).select("lang", "term"))


def transducer_rows(ranked: DataFrame) -> DataFrame:
    """One row for each ``TERMS_AT_ONCE`` terms of ``lang, term, place``: ``part`` and the arrays."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        words = (lang.encode() + AFTER_LANG + term for lang, term in zip(
            table.column("lang").to_pylist(), table.column("term").to_pylist(), strict=True))
        fst = build(words)
        return pa.table({"part": table.column("part")[:1],
                         **{name: pa.array([getattr(fst, name).tobytes()], pa.binary())
                            for name in ("letters", "first", "final", "to", "before")}})

    part = F.floor(F.col("place") / TERMS_AT_ONCE).cast("int")
    return ranked.withColumn("part", part).groupBy("part").applyInArrow(
        run, "part int, letters binary, first binary, final binary, to binary, before binary")


def counted_places(texts: DataFrame, fst: Transducer, first_place: int, block: int) -> DataFrame:
    """``lang, source, block, at, counts``: how often each group of texts has each term, in parts.

    A row has the terms of one block of ``block`` places that some texts use.
    """
    shared = texts.sparkSession.sparkContext.broadcast(tuple(fst))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fst = Transducer(*shared.value)
        groups: dict[tuple[str, str], int] = {}
        codes, counts, pending = np.zeros(0, np.int64), np.zeros(0, np.int64), []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            found, where = np.unique(np.concatenate([codes, *(c for c, _ in pending)]),
                                     return_inverse=True)
            sums = np.zeros(len(found), np.int64)
            np.add.at(sums, where, np.concatenate([counts, *(n for _, n in pending)]))
            pending.clear()
            return found, sums

        def rows() -> pa.RecordBatch:
            begins = np.flatnonzero(np.diff(codes // block, prepend=-1))
            offsets = pa.array(np.append(begins, len(codes)), pa.int32())
            names, owner = list(groups), (codes[begins] // TERMS_AT_ONCE).tolist()
            return pa.RecordBatch.from_pydict({
                "lang": pa.array([names[o][0] for o in owner], pa.string()),
                "source": pa.array([names[o][1] for o in owner], pa.string()),
                "block": pa.array((codes[begins] % TERMS_AT_ONCE + first_place) // block),
                "at": pa.ListArray.from_arrays(offsets, pa.array(codes % block, pa.int32())),
                "counts": pa.ListArray.from_arrays(offsets, pa.array(counts))})

        for batch in slices(batches):
            by_lang = defaultdict(list)
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source")),
                                          batch.column("text").cast(pa.binary()), strict=True):
                by_lang[lang].append((groups.setdefault((lang, source), len(groups)), text.as_py()))
            for lang, members in by_lang.items():
                data = np.frombuffer(b" ".join([t for _, t in members]).translate(LETTERS), np.uint8)
                edges = np.flatnonzero(np.diff(data != 32, prepend=False, append=False))
                starts, stops = edges[::2], edges[1::2]
                place = places(fst, data, starts, stops, lang.encode() + AFTER_LANG)
                ends = np.cumsum([len(t) + 1 for _, t in members])
                group = np.array([g for g, _ in members])[np.searchsorted(ends, starts, side="right")]
                known = place >= 0
                pending.append(np.unique(group[known] * TERMS_AT_ONCE + place[known], return_counts=True))
            if sum(len(c) for c, _ in pending) > COUNTS_AT_ONCE:
                codes, counts = merged()
                if len(codes) > COUNTS_AT_ONCE:
                    yield rows()
                    codes, counts = codes[:0], counts[:0]
        codes, counts = merged()
        if len(codes):
            yield rows()

    return texts.mapInArrow(run, "lang string, source string, block long, at array<int>, "
                                 "counts array<long>")


def term_counts(spark: SparkSession, texts: DataFrame, ranked: DataFrame, block: int) -> DataFrame:
    """``lang, source, block, counts, total``: a count for every place of a block."""
    parts = snapshot(spark, transducer_rows(ranked), "vocabulary")
    schema = "lang string, source string, block long, at array<int>, counts array<long>"
    found = spark.createDataFrame([], schema)
    for part in sorted(r["part"] for r in parts.select("part").collect()):
        row = parts.filter(F.col("part") == part).first()  # never more than TERMS_AT_ONCE terms
        final = np.frombuffer(row["final"], bool)
        fst = Transducer(np.frombuffer(row["letters"], np.uint64).reshape(-1, 4),
                         np.frombuffer(row["first"], np.int32).reshape(-1, 4), final,
                         np.frombuffer(row["to"], np.int32), np.frombuffer(row["before"], np.int32),
                         len(final) - 1)
        found = found.unionByName(counted_places(texts, fst, part * TERMS_AT_ONCE, block))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            name = batch.slice(0, 1)
            for i, source in enumerate(batch.column("source").to_pylist()):
                own = sums.setdefault(source, np.zeros(block, np.int64))
                own[batch.column("at")[i].values.to_numpy()] += batch.column("counts")[i].values.to_numpy()
        yield pa.RecordBatch.from_pydict({
            "lang": pa.repeat(name.column("lang")[0], len(sums)),
            "source": pa.array(sums, pa.string()),
            "block": pa.repeat(name.column("block")[0], len(sums)),
            "counts": pa.array(list(sums.values()), pa.list_(pa.int64())),
            "total": pa.array([int(c.sum()) for c in sums.values()], pa.int64())})

    return found.groupBy("lang", "block").applyInArrow(
        add, "lang string, source string, block long, counts array<long>, total long")


def shares(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """Smoothed share of each term in its group, in whole billionths from 1 upwards.

    Long division by thousands keeps all steps within 64 bits.
    """
    parts, whole = counts + 2, totals + 2 * terms
    out, rest = np.divmod(parts, whole)
    for _ in range(UNIT_THOUSANDS):
        digit, rest = np.divmod(rest * 1000, whole)
        out = out * 1000 + digit
    return out + 1


def apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def compared_blocks(rows: DataFrame, block: int, top_terms: int) -> DataFrame:
    """``lang, number, other, place, value``: groups against each other, and terms of a group.

    ``other`` is null in a row on a term, and ``place`` in a row on a pair, whose
    value covers one block. Each block gives the best ``top_terms`` terms of a group.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("number")
        terms, begin, at = (table.column(c)[0].as_py() for c in ("terms", "first_place", "block"))
        counts = np.zeros((len(table), block), np.int64)
        for i, own in enumerate(table.column("counts")):
            if own.is_valid:
                counts[i] = own.values.to_numpy()
        low = max(begin - at * block, 0)
        counts = counts[:, low:begin + terms - at * block]
        totals = table.column("total").to_numpy()
        grid = shares(counts, totals[:, None], terms)
        mean = shares(counts.sum(axis=0), table.column("lang_total")[0].as_py(), terms)
        sums = np.array([apart(grid, row).sum(axis=1) for row in grid])
        number, other = np.indices(sums.shape, np.int32).reshape(2, -1)
        marks = np.where((counts > 0) & (grid > mean), apart(grid, mean), -1)
        best = np.argsort(-marks, axis=1, kind="stable")[:, :top_terms]
        value = np.take_along_axis(marks, best, axis=1)
        owner = np.repeat(np.arange(len(grid), dtype=np.int32), best.shape[1])[value.ravel() >= 0]
        place = (best + low + at * block)[value >= 0]
        none = pa.nulls
        return pa.table({
            "lang": pa.repeat(table.column("lang")[0], sums.size + len(owner)),
            "number": pa.array(np.append(number, owner)),
            "other": pa.concat_arrays([pa.array(other), none(len(owner), pa.int32())]),
            "place": pa.concat_arrays([none(sums.size, pa.int64()), pa.array(place)]),
            "value": pa.array(np.append(sums, value[value >= 0]))})

    return rows.groupBy("lang", "block").applyInArrow(
        run, "lang string, number int, other int, place long, value long")


def audit_sources(spark: SparkSession, docs: DataFrame, min_documents: int = MIN_DOCUMENTS,
                  top_terms: int = TOP_TERMS, text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source") -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair`` has each other source of the language by how far its use of
    words is from this one. Part ``term`` has the terms that this source uses
    more than its language does. Null text, language and source are read as
    empty strings. Sources without kept terms have only pairs, with value 0 if
    their whole language has none. An empty table gives an empty result.
    """
    texts = tagged_texts(docs, text_col, lang_col, source_col)
    numbered = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = snapshot(spark, texts.select("lang", "source").distinct()
                      .withColumn("number", numbered), "groups")
    most = groups.agg(F.max("number")).first()[0] or 0
    fitting = max(1, min(WIDEST_BLOCK, CELLS_AT_ONCE // (most + 1)))
    block = 1 << (fitting.bit_length() - 1)  # so that no block lies in two transducers
    kept = snapshot(spark, kept_terms(texts, min_documents), "kept-terms")
    entry = F.concat(F.encode("lang", "UTF-8"), F.lit(AFTER_LANG), "term")
    ranked = snapshot(spark, global_rank(kept, [entry]).select(
        "lang", "term", (F.col("rank") - 1).cast("long").alias("place")), "ranked-terms")
    counts = snapshot(spark, term_counts(spark, texts, ranked, block), "term-counts")

    totals = counts.groupBy("lang", "source").agg(F.sum("total").alias("total"))
    blocks = counts.select("lang", "block").distinct()
    vocabularies = ranked.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"),
                                              F.min("place").alias("first_place"))
    lang_totals = counts.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    rows = (groups.join(vocabularies, "lang").join(lang_totals, "lang")
            .join(totals, ["lang", "source"], "left").na.fill(0, ["total"]).join(blocks, "lang")
            .join(counts.drop("total"), ["lang", "source", "block"], "left"))
    compared = snapshot(spark, compared_blocks(rows, block, top_terms), "compared")

    others = groups.select("lang", F.col("number").alias("other"), F.col("source").alias("item"))
    sums = compared.filter("place IS NULL").groupBy("lang", "number", "other").agg(
        F.sum("value").alias("value"))
    pairs = (groups.join(others, "lang").filter(F.col("number") != F.col("other"))
             .join(sums, ["lang", "number", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     F.coalesce("value", F.lit(0)).alias("value")))
    by_item = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    by_place = Window.partitionBy("lang", "number").orderBy(F.desc("value"), "place")
    terms = (compared.filter("other IS NULL").withColumn("rank", F.row_number().over(by_place))
             .filter(F.col("rank") <= top_terms).join(groups, ["lang", "number"])
             .join(ranked.select("place", F.col("term").cast("string").alias("item")), "place")
             .select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank"))
    return pairs.withColumn("rank", F.row_number().over(by_item)).unionByName(terms)


def source_divergence_job(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that mark each source."""
    return audit_sources(spark, documents(spark, root))
