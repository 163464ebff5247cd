"""Benchmark questions inside training documents, also with other numbers, names or units.

Texts are brought to a template: every number, name and unit becomes a typed
placeholder, and the rest is compared in lower case without punctuation.
Windows of ``WINDOW_WORDS`` template words are hashed and joined with those of
the benchmark. For the documents that share enough windows with an item the
slots are compared: each value of the item must stand for one and the same
value throughout one passage of the document, as it does in a question that was
given new parameters, but not in texts that only share a phrase. A document may
hold several copies of an item, each with its own values.

An item shorter than a window is found by its exact words anywhere in a
document, since so few words of a template would fit many texts. If it stands in
many different texts it is a common word or phrase, and marks none of them. With
new parameters it is found where it is the whole document.

Everything is built-in SQL expressions. The documents are scanned and probed in
place; only matches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.tables import documents, id_and_text, table
from newsloom.sources.store import snapshot

WINDOW_WORDS = 8
MIN_SHARE = 0.5
BROADCAST_BYTES = 32 << 20  # as stored; about ten times that in memory
# A short item in more texts than this is a common phrase, not a leaked question.
COMMON_SHARE = 0.001
COMMON_TEXTS = 20

# Measures, currencies and periods that a changed question may swap.
UNITS = ("mm cm m km in ft yd mi mg g kg lb oz t ml cl l gal s sec min h hr "
         "inch inches foot feet yard yards mile miles meter meters metre metres kilometers kilometres "
         "gram grams kilogram kilograms pound pounds ounce ounces ton tons liter liters litre litres "
         "second seconds minute minutes hour hours day days week weeks month months year years "
         "cent cents dollar dollars euro euros percent").split()

NUMBER = r"\p{N}+(?:[.,:/]\p{N}+)*"
# A capitalised word that does not begin a sentence.
NAME = r"(?<=[\p{Ll}\p{N},;>] )\p{Lu}\p{Ll}+(?![\p{L}\p{M}])"
UNIT = r"(?i)(?<=<number> ?)(?:" + "|".join(UNITS) + r")(?![\p{L}\p{M}])"
TEMPLATE_WORD = r"<(?:number|name|unit)>|[\p{L}\p{M}]+"
PLAIN_WORD = NUMBER + r"|[\p{L}\p{M}]+"


def template_words(text: Column) -> Column:
    """The words of a text's template."""
    named = F.regexp_replace(text, NAME, "<name>")
    numbered = F.regexp_replace(named, NUMBER, "<number>")
    united = F.regexp_replace(numbered, UNIT, "<unit>")
    return F.regexp_extract_all(F.lower(united), F.lit(TEMPLATE_WORD), F.lit(0))


def plain_words(text: Column) -> Column:
    """The words that the template words stand for, one for one."""
    return F.regexp_extract_all(text, F.lit(PLAIN_WORD), F.lit(0))


def starts(words: Column) -> Column:
    """Where windows begin; a text shorter than a window has one, a text without words none."""
    last = F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(1))
    return F.when(F.size(words) > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def window_hashes(words: Column) -> Column:
    return F.transform(starts(words), lambda i: F.xxhash64(F.slice(words, i, WINDOW_WORDS)))


def slots(words: Column, plain: Column, i: Column) -> Column:
    """The values behind the placeholders of the window that begins at ``i``."""
    both = F.arrays_zip(F.slice(words, i, WINDOW_WORDS).alias("word"),
                        F.slice(plain, i, WINDOW_WORDS).alias("value"))
    return F.transform(F.filter(both, lambda p: p["word"].startswith("<")),
                       lambda p: F.lower(p["value"]))


def exact_hashes(plain: Column, n: int) -> Column:
    """``n, hash`` of every ``n`` consecutive words as they are."""
    begins = F.when(F.size(plain) >= n, F.sequence(F.lit(1), F.size(plain) - n + 1)
                    ).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(begins, lambda i: F.struct(
        F.lit(n).alias("n"), F.xxhash64(F.slice(plain, i, n)).alias("hash"))))


def windows_with_slots(rows: DataFrame, *key: str) -> DataFrame:
    """``key, at, hash, values`` of every window of ``rows(key, text)``; ``at`` is its first word."""
    words = rows.select(*key, template_words(F.col("text")).alias("words"),
                        plain_words(F.col("text")).alias("plain"))
    return words.select(*key, F.inline(F.transform(starts(F.col("words")), lambda i: F.struct(
        i.alias("at"), F.xxhash64(F.slice("words", i, WINDOW_WORDS)).alias("hash"),
        slots(F.col("words"), F.col("plain"), i).alias("values")))))


def passages(shift: Column, words: Column) -> Column:
    """The passages of a document that a shared window may belong to.

    ``shift`` is the window's place in the document less its place in the item.
    A verbatim passage has one shift. One with words added or left out has
    several close to each other, so shifts are also taken together in two
    rows of bands that overlap by half. A band is as wide as the item, so it
    never holds two whole copies. The last passage is the whole document.
    """
    return F.array(*(F.struct(F.lit(kind).alias("kind"), number.cast("long").alias("number"))
                     for kind, number in enumerate((
                         shift, F.floor(shift / words), F.floor(shift / words + 0.5), F.lit(0)))))


def consistent_shares(hits: DataFrame, pair: list[str]) -> DataFrame:
    """``pair, found`` for each passage where every value of the item stands for one value.

    ``hits`` has a row for each window of the item and place in the document
    where it occurs: ``pair, version, words, item_at, shift, hash, asked, given``.
    Where a window occurs several times in a passage, the place counts whose
    shift most other windows have.
    """
    passage = [*pair, "version", "passage"]
    placed = hits.withColumn("passage", F.explode(passages(F.col("shift"), F.col("words"))))
    aligned = placed.groupBy(*passage, "shift").agg(
        F.count(F.lit(1)).alias("n"), F.collect_list(F.struct("item_at", "hash", "asked", "given")).alias("hits"))
    best = (aligned.select(*passage, "n", "shift", F.inline("hits")).groupBy(*passage, "item_at")
            .agg(F.max_by(F.struct("hash", F.arrays_zip("asked", "given").alias("filled")),
                          F.struct("n", -F.col("shift"))).alias("hit")))
    filled = best.groupBy(passage).agg(
        F.size(F.collect_set("hit.hash")).alias("found"),
        F.array_distinct(F.flatten(F.collect_list("hit.filled"))).alias("filled"))
    return filled.filter(F.size("filled") == F.size(F.array_distinct("filled.asked"))).select(*pair, "found")


def small(rows: DataFrame) -> DataFrame:
    """``rows``, read from files, marked for broadcasting if they take few bytes.

    Larger ones are left to Spark, which joins them by a shuffle.
    """
    stored = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return F.broadcast(rows) if stored <= BROADCAST_BYTES else rows


def brief_leaks(spark: SparkSession, texts: DataFrame, brief: DataFrame, lengths: list[int]) -> DataFrame:
    """``doc_id, item_id`` for items of fewer words than a window, unless many texts have them."""
    plain = texts.select("doc_id", F.xxhash64("text").alias("version"),
                         plain_words(F.lower("text")).alias("plain"))
    exact = plain.select("doc_id", "version", F.inline(F.concat(
        *(exact_hashes(F.col("plain"), n) for n in lengths))))
    found = snapshot(spark, exact.join(small(brief), ["n", "hash"]).select("doc_id", "version", "item_id"),
                     "brief-leaks")
    most = max(COMMON_TEXTS, int(COMMON_SHARE * texts.count()))
    rare = (found.groupBy("item_id", "version").agg(F.lit(1)).groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("texts")).filter(F.col("texts") <= most))
    return found.join(rare, "item_id", "left_semi").select("doc_id", "item_id")


def leaked_items(spark: SparkSession, docs: DataFrame, benchmark: DataFrame,
                 min_share: float = MIN_SHARE) -> DataFrame:
    """``doc_id, item_id, share`` for each benchmark item that a document contains.

    ``share`` is the part of the item's distinct windows found in the document,
    at least ``min_share``. Null or empty texts contain nothing and are
    contained nowhere. Repeated rows of one id count as one document.
    """
    texts = id_and_text(docs)
    # An item is also listed in lower case, where names are plain words: a copy
    # may have lost its capitals.
    spellings = id_and_text(benchmark, "item_id").select(
        F.col("doc_id").alias("item_id"), F.posexplode(F.array("text", F.lower("text")))
        .alias("spelling", "text"))
    items = snapshot(spark, windows_with_slots(spellings, "item_id", "spelling"), "benchmark-windows")
    brief = snapshot(spark, id_and_text(benchmark, "item_id").select(
        F.col("doc_id").alias("item_id"), plain_words(F.lower("text")).alias("plain"))
        .filter(F.size("plain").between(1, WINDOW_WORDS - 1))
        .select("item_id", F.size("plain").alias("n"), F.xxhash64("plain").alias("hash")).distinct(),
        "brief-items")
    item = ["item_id", "spelling"]
    sizes = items.groupBy(item).agg(F.countDistinct("hash").alias("windows"),
                                    (F.max("at") + WINDOW_WORDS - 1).alias("words"))
    listed = small(snapshot(spark, items.select("hash", *item).distinct(), "benchmark-hashes"))
    probes = (texts.select("doc_id", template_words(F.col("text")).alias("words"))
              .select("doc_id", F.explode(window_hashes(F.col("words"))).alias("hash")))
    shared = (probes.join(listed, "hash").groupBy("doc_id", *item)
              .agg(F.countDistinct("hash").alias("found")).join(sizes, item)
              .filter(F.col("found") / F.col("windows") >= min_share)
              .select("doc_id", *item, "windows", "words"))
    candidates = snapshot(spark, shared, "benchmark-candidates")
    suspects = small(snapshot(spark, candidates.select("doc_id").distinct(), "suspect-documents"))
    places = windows_with_slots(
        texts.join(suspects, "doc_id", "left_semi").withColumn("version", F.xxhash64("text")).distinct(),
        "doc_id", "version")
    hits = (places.select("doc_id", "version", "hash", F.col("at").alias("doc_at"), F.col("values").alias("given"))
            .join(small(items.select("hash", *item, F.col("at").alias("item_at"),
                                     F.col("values").alias("asked"))), "hash")
            # Placeholders alone say nothing, so such windows must have the same values.
            .filter((F.size("asked") < WINDOW_WORDS) | (F.col("asked") == F.col("given")))
            .withColumn("shift", F.col("doc_at") - F.col("item_at"))
            .join(candidates, ["doc_id", *item]))
    pair = ["doc_id", *item, "windows"]
    found = (consistent_shares(hits, pair)
             .select("doc_id", "item_id", (F.col("found") / F.col("windows")).alias("share"))
             .filter(F.col("share") >= min_share))
    lengths = sorted(r.n for r in brief.select("n").distinct().collect())
    if lengths:
        found = found.unionByName(brief_leaks(spark, texts, brief, lengths)
                                  .select("doc_id", "item_id", F.lit(1.0).alias("share")))
    return found.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))


def benchmark_leaks_job(spark: SparkSession, root: str) -> DataFrame:
    """Which documents contain which benchmark items, word for word or with new parameters."""
    return leaked_items(spark, documents(spark, root), table(spark, root, "benchmark"))
