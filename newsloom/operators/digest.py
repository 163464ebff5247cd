"""From digest selections to generated digests.

A digest's picks are grouped by title (one section per label, in order of
first appearance), each group becomes a prompt, a text-generation provider
writes one section per group plus an image prompt, and the sections are
assembled in group order. Providers are tried per digest with failover:
the primaries in a seeded random order, then the fallback. One provider must
supply every section and the image prompt; a partial reply fails the
attempt.

All of this is per-digest work over at most six picks, so every window and
aggregation here is partitioned by ``digest_id`` and small per group; only
the number of digests grows with the data.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.functions.hashing import order_key
from newsloom.functions.text import has_content, ustrip
from newsloom.functions.times import dutch_datetime
from newsloom.session import scratch_path
from newsloom.sources import tables
from newsloom.sources.store import snapshot, write_once

DEFAULT_SEED = 42

# URL fragment that keeps a pick out of a digest (checked after sampling).
BLOCKED_URL_TERMS = ("112-nieuws",)

# Providers in the fixed trial order of the older single-pass generator.
FIXED_PROVIDER_ORDER = ("orakel", "zephyr", "lumen", "lokaal")

# Category field in digest ids that marks an empty digest.
EMPTY_CATEGORY_MARK = "LEEG"


@dataclass(frozen=True)
class PromptTemplate:
    """A section prompt: a header naming the label, then one block per item.

    ``{label}``, ``{text}`` and ``{url}`` are filled from the group's rows.
    """

    header: str = "Onderwerp: {label}\n\n"
    item: str = "{text}\nBron: {url}\n\n"


def _render(template: str, values: dict[str, Column]) -> Column:
    """``concat`` of literal pieces and columns for a ``{name}`` template."""
    parts: list[Column] = []
    for piece in re.split(r"(\{[a-z_]+\})", template):
        if not piece:
            continue
        if piece.startswith("{") and piece[1:-1] in values:
            parts.append(values[piece[1:-1]])
        else:
            parts.append(F.lit(piece))
    return F.concat(*parts) if parts else F.lit("")


def blocked_url(terms: tuple[str, ...] = BLOCKED_URL_TERMS) -> Column:
    """Whether ``url`` holds a blocked term; a null one never does."""
    blocked = F.lit(False)
    for t in terms:
        blocked = blocked | F.coalesce(F.col("url").contains(t), F.lit(False))
    return blocked


def drop_blocked_urls(picks: DataFrame, terms: tuple[str, ...] = BLOCKED_URL_TERMS) -> DataFrame:
    """Remove picks whose URL holds a blocked term; slots keep their numbers."""
    return picks.filter(~blocked_url(terms))


def drop_blocked_urls_job(spark: SparkSession, root: str) -> DataFrame:
    return drop_blocked_urls(tables.picks(spark, root)).select("digest_id", "slot", "id", "url")


def flatten_text(c: Column) -> Column:
    """Every run of line breaks with the white space around it becomes one space."""
    return ustrip(F.regexp_replace(c, r"(?U)\s*[\r\n]+\s*", " "))


def group_by_label(picks: DataFrame) -> DataFrame:
    """Picks grouped by stripped label: ``grp`` by first slot, ``item`` by slot."""
    label = ustrip(F.col("label"))
    kept = (picks.select("digest_id", "slot", "id", label.alias("label"), "url",
                         flatten_text(F.col("summary")).alias("text"))
            .filter((F.col("label") != "") & has_content(F.col("url")) & (F.col("text") != "")))
    by_label = Window.partitionBy("digest_id", "label")
    first = kept.withColumn("_first", F.min("slot").over(by_label))
    return (first
            .withColumn("grp", F.dense_rank().over(
                Window.partitionBy("digest_id").orderBy("_first")).cast("int"))
            .withColumn("item", F.row_number().over(by_label.orderBy("slot")).cast("int"))
            .select("digest_id", "grp", "item", "label", "slot", "id", "url", "text"))


def group_by_label_job(spark: SparkSession, root: str) -> DataFrame:
    return group_by_label(tables.picks(spark, root))


def build_prompts(groups: DataFrame, template: PromptTemplate = PromptTemplate()) -> DataFrame:
    """One prompt per digest and group, items in order."""
    item = _render(template.item, {"text": F.col("text"), "url": F.col("url"),
                                   "label": F.col("label")})
    per_group = (groups.select("digest_id", "grp", "label", "item", item.alias("_block"))
                 .groupBy("digest_id", "grp", "label")
                 .agg(F.array_sort(F.collect_list(F.struct("item", "_block"))).alias("_b")))
    header = _render(template.header, {"label": F.col("label")})
    return per_group.select(
        "digest_id", "grp", "label", F.size("_b").cast("int").alias("n_items"),
        F.concat(header, F.array_join(F.transform("_b", lambda b: b["_block"]), ""))
        .alias("prompt"))


def build_prompts_job(spark: SparkSession, root: str) -> DataFrame:
    return build_prompts(group_by_label_job(spark, root))


def section_counts(groups: DataFrame) -> DataFrame:
    """Number of sections (label groups) per digest, only digests with at least one."""
    return groups.groupBy("digest_id").agg(F.max("grp").alias("n"))


def good_reply() -> Column:
    return ((F.col("http_status") == 200) & F.col("content").isNotNull()
            & (F.col("content") != ""))


def assemble_digests(replies: DataFrame, counts: DataFrame) -> DataFrame:
    """Per digest and provider: complete when sections 1..n are good, then the text.

    Copies of a reply collapse in a ``collect_set``; the set per digest and
    provider holds at most n + 1 sections.
    """
    good = F.when(good_reply(), F.struct("section", "content"))
    per = (replies.groupBy("digest_id", "provider")
           .agg(F.collect_set(good).alias("_good")))
    j = per.join(counts, "digest_id")
    body = F.filter("_good", lambda g: (g["section"] >= 1) & (g["section"] <= F.col("n")))
    body = F.array_sort(body)
    complete = F.size(F.array_distinct(F.transform(body, lambda g: g["section"]))) == F.col("n")
    text = F.array_join(F.transform(body, lambda g: F.concat(g["content"], F.lit("\n"))), "")
    image = F.try_element_at(F.transform(F.filter("_good", lambda g: g["section"] == 0),
                                         lambda g: g["content"]), F.lit(1))
    return j.select("digest_id", "provider", complete.alias("complete"),
                    F.when(complete, text).alias("content"), image.alias("image_prompt"))


def _assembled(spark: SparkSession, root: str) -> DataFrame:
    counts = section_counts(group_by_label_job(spark, root))
    return assemble_digests(tables.read_table(spark, root, "model_replies"), counts)


def assemble_digests_job(spark: SparkSession, root: str) -> DataFrame:
    return _assembled(spark, root)


def provider_ranks(assembled: DataFrame, providers: DataFrame, seed: int = DEFAULT_SEED,
                   fixed_order: tuple[str, ...] | None = None) -> DataFrame:
    """Trial order of the providers that replied to each digest.

    Tier-1 providers come first in a seeded random order per digest (or the
    fixed order), then higher tiers. A provider without any reply to a digest
    cannot complete it, so only replying providers are ranked; a provider
    missing from the provider table is never tried. The provider table is a
    handful of rows and is joined by broadcast.
    """
    prov = providers.select("provider", "tier")
    pairs = assembled.join(prov, "provider")
    if fixed_order:
        pos = F.array_position(F.array(*[F.lit(p) for p in fixed_order]), F.col("provider"))
        key = F.struct(F.when(pos > 0, pos).otherwise(F.lit(len(fixed_order) + 1)),
                       F.col("provider"))
    else:
        key = F.struct(F.col("tier"), order_key(seed, "provider", "digest_id", "provider"))
    w = Window.partitionBy("digest_id").orderBy(key)
    return pairs.withColumn("trial", F.row_number().over(w).cast("int"))


def generate_with_failover(assembled: DataFrame, providers: DataFrame, digests: DataFrame,
                           seed: int = DEFAULT_SEED,
                           fixed_order: tuple[str, ...] | None = None,
                           attempts_path: str | None = None) -> DataFrame:
    """The first provider in each digest's trial order whose reply is complete.

    Stored replies have no side effects, so all trials are decided at once:
    the winning trial is the smallest successful one, and the attempts made
    are every trial up to it (all of them when none succeeds). The attempts
    are written to ``attempts_path`` (when given) and the choice is read
    from what was written. ``operators.generation`` runs the trials one by
    one for a live model.
    """
    outcome = assembled.select(
        "digest_id", "provider", "content", "image_prompt",
        (F.col("complete") & F.col("image_prompt").isNotNull()).alias("success"))
    trials = provider_ranks(outcome, providers, seed, fixed_order)
    wins = trials.filter("success").groupBy("digest_id").agg(F.min("trial").alias("_win"))
    attempts = (trials.join(digests.select("digest_id"), "digest_id", "left_semi")
                .join(wins, "digest_id", "left")
                .filter(F.col("_win").isNull() | (F.col("trial") <= F.col("_win")))
                .drop("_win"))
    if attempts_path:
        spark = digests.sparkSession
        write_once(attempts, attempts_path)
        attempts = spark.read.schema(attempts.schema).parquet(attempts_path)
    won = (attempts.filter("success")
           .select("digest_id", "provider", "content", "image_prompt"))
    result = digests.select("digest_id").join(won, "digest_id", "left")
    return result.select("digest_id", F.col("provider").isNotNull().alias("ok"), "provider",
                         "content", "image_prompt")


def _digests_with_sections(spark: SparkSession, root: str) -> DataFrame:
    return section_counts(group_by_label_job(spark, root)).select("digest_id")


def digest_closures(chosen: DataFrame, replies: DataFrame) -> DataFrame:
    """One closing run event per digest: ``C`` with its provider, or ``F``."""
    last_reply = replies.groupBy("digest_id").agg(F.max("replied_at").alias("event_time"))
    return (chosen.join(last_reply, "digest_id", "left")
            .select("digest_id", "event_time",
                    F.when(F.col("ok"), "C").otherwise("F").alias("status"),
                    F.lit("M").alias("type"), F.col("provider").alias("ai_provider")))


def generate_with_failover_job(spark: SparkSession, root: str,
                               seed: int = DEFAULT_SEED) -> DataFrame:
    """Failover over stored replies; attempts and run closures are written."""
    replies = tables.read_table(spark, root, "model_replies")
    digests = _digests_with_sections(spark, root)
    attempts = scratch_path(spark, "generation-attempts")
    chosen = generate_with_failover(_assembled(spark, root),
                                    tables.read_table(spark, root, "ai_providers"),
                                    digests, seed, attempts_path=attempts)
    stored = snapshot(spark, chosen, "generated-digests")
    snapshot(spark, digest_closures(stored, replies), "digest-run-closures")
    return stored


def generate_fixed_order_job(spark: SparkSession, root: str) -> DataFrame:
    """Providers tried in the fixed order of the single-pass generator."""
    return generate_with_failover(_assembled(spark, root),
                                  tables.read_table(spark, root, "ai_providers"),
                                  _digests_with_sections(spark, root),
                                  fixed_order=FIXED_PROVIDER_ORDER)


def failover_depth(assembled: DataFrame, providers: DataFrame, digests: DataFrame,
                   seed: int = DEFAULT_SEED,
                   fixed_order: tuple[str, ...] | None = None) -> DataFrame:
    """Per digest day and category: how many digests failover decided at each trial.

    ``trial`` is the position, in the digest's trial order, of the first
    provider that completes it (1 = first choice); NULL counts digests no
    provider completed. The first successful trial is the failover's choice,
    so this needs one ranking and one aggregate, not the round loop.
    """
    outcome = assembled.select(
        "digest_id", "provider",
        (F.col("complete") & F.col("image_prompt").isNotNull()).alias("success"))
    trials = provider_ranks(outcome, providers, seed, fixed_order)
    first = trials.filter("success").groupBy("digest_id").agg(F.min("trial").alias("trial"))
    per = digests.select("digest_id").distinct().join(first, "digest_id", "left")
    day = F.try_to_date(F.split_part(F.col("digest_id"), F.lit("-"), F.lit(1)), "yyyyMMdd")
    return (per.groupBy(day.alias("day"), digest_category(F.col("digest_id")).alias("category"),
                        "trial")
            .agg(F.count(F.lit(1)).alias("n_digests")))


def failover_depth_job(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """How deep into the provider order each day's digests had to go."""
    return failover_depth(_assembled(spark, root), tables.read_table(spark, root, "ai_providers"),
                          _digests_with_sections(spark, root), seed)


def digest_category(digest_id: Column) -> Column:
    """Second ``-`` field of the digest id with its first letter upper-cased."""
    field = F.split_part(digest_id, F.lit("-"), F.lit(2))
    return F.concat(F.upper(F.substring(field, 1, 1)), F.substr(field, F.lit(2)))


def digest_title(category: Column, made_at: Column) -> Column:
    when_ = dutch_datetime(made_at)
    return (F.when(category.contains(EMPTY_CATEGORY_MARK), F.concat(F.lit("Nieuws "), when_))
            .otherwise(F.concat(category, F.lit(" Nieuws "), when_)))


def title_digests(digest_ids: DataFrame, replies: DataFrame) -> DataFrame:
    """``<category> Nieuws <Dutch date and time of the first reply>``."""
    first = replies.groupBy("digest_id").agg(F.min("replied_at").alias("t"))
    j = digest_ids.select("digest_id").distinct().join(first, "digest_id")
    cat = digest_category(F.col("digest_id"))
    return j.select("digest_id", cat.alias("category"),
                    digest_title(cat, F.col("t")).alias("title"))


def title_digests_job(spark: SparkSession, root: str) -> DataFrame:
    return title_digests(tables.picks(spark, root),
                         tables.read_table(spark, root, "model_replies"))


# Standard base64: alphabet, optional padding, length a multiple of four.
BASE64_PATTERN = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"


def attach_media(digest_ids: DataFrame, images: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per digest: whether a usable image exists and the uploaded media id to feature."""
    whole = F.json_object_keys("body").isNotNull() & F.col("body").rlike(r"\}\s*\z")
    image = F.try_variant_get(F.try_parse_json("body"), "$.images[0]", "variant")
    first = F.when(F.schema_of_variant(image) == "STRING", image.cast("string"))
    usable = ((F.col("http_status") == 200) & whole & first.isNotNull()
              & first.rlike(BASE64_PATTERN)
              & F.try_to_binary(first, F.lit("base64")).isNotNull())
    img = images.groupBy("digest_id").agg(F.max(F.coalesce(usable, F.lit(False)))
                                          .alias("has_image"))
    media = uploads.select(
        "digest_id", F.when(F.col("http_status") == 201,
                            F.from_json("body", "struct<id: bigint>")["id"]).alias("media_id"))
    base = digest_ids.select("digest_id").distinct()
    return (base.join(img, "digest_id", "left").join(media, "digest_id", "left")
            .select("digest_id", F.coalesce("has_image", F.lit(False)).alias("has_image"),
                    "media_id"))


def attach_media_job(spark: SparkSession, root: str) -> DataFrame:
    return attach_media(tables.picks(spark, root),
                        tables.read_table(spark, root, "image_replies"),
                        tables.read_table(spark, root, "media_uploads"))


POST_CATEGORIES = [2]


def build_posts(generated: DataFrame, providers: DataFrame, titles: DataFrame,
                media: DataFrame) -> DataFrame:
    """One outbox post per digest whose generation succeeded with content."""
    ok = generated.filter(F.col("ok") & (F.coalesce(F.col("content"), F.lit("")) != ""))
    authors = providers.select("provider", "author")
    j = (ok.join(authors, "provider", "left")
         .join(titles.select("digest_id", "title"), "digest_id", "left")
         .join(media.select("digest_id", "media_id"), "digest_id", "left"))
    author = F.when(F.col("author").isNotNull(), F.col("author")).otherwise(
        F.raise_error(F.concat(F.lit("unknown provider: "), F.col("provider"))))
    return j.select("digest_id", author.cast("string").alias("author"), "title", "content",
                    F.lit("publish").alias("status"),
                    F.array(*[F.lit(c) for c in POST_CATEGORIES]).alias("categories"),
                    F.col("media_id").alias("featured_media"))


def posts_payload(posts: DataFrame) -> DataFrame:
    """The JSON body of each post; NULL fields (no media) are left out."""
    return posts.select("digest_id", F.to_json(F.struct(
        "author", "title", "content", "status", "categories", "featured_media"))
        .alias("payload"))


POST_SCHEMA = ("digest_id string, author string, title string, content string, "
               "status string, categories array<int>, featured_media bigint")


def write_outbox(spark: SparkSession, posts: DataFrame, path: str) -> DataFrame:
    """Write posts as JSON lines to ``path`` (once) and read them back."""
    write_once(posts, path, "json")
    return spark.read.schema(POST_SCHEMA).json(path)


def build_posts_job(spark: SparkSession, root: str) -> DataFrame:
    """Outbox posts for digests generated in the fixed provider order; marks posted picks."""
    from newsloom.operators.changes import mark_consumed

    generated = generate_fixed_order_job(spark, root)
    posts = build_posts(generated, tables.read_table(spark, root, "ai_providers"),
                        title_digests_job(spark, root), attach_media_job(spark, root))
    out = write_outbox(spark, posts, scratch_path(spark, "outbox"))
    posted_picks = tables.picks(spark, root).join(out.select("digest_id"), "digest_id",
                                                  "left_semi")
    snapshot(spark, mark_consumed(spark, tables.articles(spark, root), posted_picks,
                                  scratch_path(spark, "consumed-log")), "articles-marked")
    return out


# -- plain-text record files -------------------------------------------------

RECORD_MARKERS = ("Label: ", "URL: ", "Samenvatting: ")


def export_records(picks: DataFrame) -> DataFrame:
    """Each digest's picks as record-file text, in slot order; NULL is written ``None``."""
    def field(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit("None"))

    rec = F.concat(F.lit("Label: "), field("label"), F.lit("\nURL: "), field("url"),
                   F.lit("\nSamenvatting: "), field("summary"), F.lit("\n\n"))
    per = (picks.select("digest_id", "slot", rec.alias("_r"))
           .groupBy("digest_id")
           .agg(F.array_sort(F.collect_list(F.struct("slot", "_r"))).alias("_rs")))
    return per.select("digest_id", F.array_join(F.transform("_rs", lambda r: r["_r"]), "")
                      .alias("content"))


def write_records(records: DataFrame, path: str) -> str:
    """One text file per digest, in a folder ``digest_id=<id>`` per digest."""
    (records.repartition("digest_id").write.mode("errorifexists")
     .partitionBy("digest_id").text(path))
    return path


def export_digest_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Write record files of the surviving picks; return what the files hold."""
    recs = export_records(drop_blocked_urls(tables.picks(spark, root)))
    path = write_records(recs, scratch_path(spark, "digest-records"))
    return read_record_files(spark, path)


def read_record_files(spark: SparkSession, path: str) -> DataFrame:
    """``digest_id, content`` of each record file (the writer's final newline removed)."""
    raw = spark.read.schema("value string, digest_id string").text(path, wholetext=True)
    return raw.select("digest_id", F.regexp_replace("value", r"\n\z", "").alias("content"))


def parse_records(files: DataFrame) -> DataFrame:
    """Parse record-file text back into ``digest_id, rec, label, url, summary``.

    Lines are numbered per file; a running count of ``Label: `` lines numbers
    the records, and each record is folded from its lines by one aggregation.
    """
    lines = files.select("digest_id", F.posexplode(F.split("content", r"\r\n|\r|\n"))
                         .alias("ln", "line"))
    marker = (F.when(F.col("line").startswith("Label: "), "label")
              .when(F.col("line").startswith("URL: "), "url")
              .when(F.col("line").startswith("Samenvatting: "), "summary"))

    def after(m: str) -> Column:
        return ustrip(F.split_part(F.col("line"), F.lit(m), F.lit(2)))

    value = (F.when(marker == "label", after("Label: "))
             .when(marker == "url", after("URL: "))
             .when(marker == "summary", after("Samenvatting: "))
             .otherwise(ustrip(F.col("line"))))
    w = (Window.partitionBy("digest_id").orderBy("ln")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    tagged = (lines.select("digest_id", "ln", marker.alias("kind"), value.alias("value"))
              .filter(F.col("kind").isNotNull() | (F.col("value") != ""))
              .withColumn("rec", F.sum(F.when(F.col("kind") == "label", 1).otherwise(0)).over(w))
              .filter(F.col("rec") > 0))
    folded = tagged.groupBy("digest_id", "rec").agg(
        F.max(F.when(F.col("kind") == "label", F.struct("ln", "value"))).alias("_l"),
        F.max(F.when(F.col("kind") == "url", F.struct("ln", "value"))).alias("_u"),
        F.max(F.when(F.col("kind") == "summary", F.struct("ln", "value"))).alias("_s"),
        F.collect_list(F.when(F.col("kind").isNull(), F.struct("ln", "value"))).alias("_c"))
    s_ln = F.coalesce(F.col("_s.ln"), F.lit(-1))
    cont = F.transform(F.array_sort(F.filter("_c", lambda c: c["ln"] > s_ln)),
                       lambda c: c["value"])
    parts = F.concat(F.array(F.col("_s.value")), cont)
    summary = F.array_join(F.filter(parts, lambda p: p.isNotNull() & (p != "")), " ")
    recs = folded.select("digest_id", "rec", F.col("_l.value").alias("label"),
                         F.col("_u.value").alias("url"), summary.alias("summary"))
    kept = recs.filter((F.coalesce("label", F.lit("")) != "")
                       & (F.coalesce("url", F.lit("")) != "") & (F.col("summary") != ""))
    return kept.withColumn("rec", F.row_number().over(
        Window.partitionBy("digest_id").orderBy("rec")).cast("int"))


def read_digest_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the record files, then parse them back into records."""
    recs = export_records(drop_blocked_urls(tables.picks(spark, root)))
    path = write_records(recs, scratch_path(spark, "digest-records"))
    return parse_records(read_record_files(spark, path))


DROP_BLOCKED_URLS_SQL = """
SELECT digest_id, slot, id, url FROM digest_picks
WHERE url IS NULL OR NOT contains(url, '112-nieuws')
"""

EXPORT_DIGEST_RECORDS_SQL = """
SELECT digest_id, string_agg(
  'Label: ' || coalesce(label, 'None') || chr(10) || 'URL: ' || coalesce(url, 'None') || chr(10)
  || 'Samenvatting: ' || coalesce(summary, 'None') || chr(10) || chr(10), '' ORDER BY slot)
  AS content
FROM digest_picks WHERE url IS NULL OR NOT contains(url, '112-nieuws')
GROUP BY digest_id
"""

GROUP_BY_LABEL_SQL = """
WITH k AS (
  SELECT digest_id, slot, id, regexp_replace(label, '^[\\s\\pZ\\x{85}\\x{0b}]+|[\\s\\pZ\\x{85}\\x{0b}]+$', '', 'g') AS label, url,
         summary
  FROM digest_picks
  WHERE label IS NOT NULL AND url IS NOT NULL AND summary IS NOT NULL),
k2 AS (SELECT * FROM k WHERE label <> ''
         AND regexp_replace(url, '^[\\s\\pZ\\x{85}\\x{0b}]+|[\\s\\pZ\\x{85}\\x{0b}]+$', '', 'g') <> ''
         AND regexp_replace(summary, '^[\\s\\pZ\\x{85}\\x{0b}]+|[\\s\\pZ\\x{85}\\x{0b}]+$', '', 'g') <> ''),
f AS (SELECT *, min(slot) OVER (PARTITION BY digest_id, label) AS first FROM k2)
SELECT digest_id,
       CAST(dense_rank() OVER (PARTITION BY digest_id ORDER BY first) AS INTEGER) AS grp,
       CAST(row_number() OVER (PARTITION BY digest_id, label ORDER BY slot) AS INTEGER) AS item,
       label, slot, id, url,
       regexp_replace(regexp_replace(summary, '[\\s\\pZ\\x{85}\\x{0b}]*[\\r\\n]+[\\s\\pZ\\x{85}\\x{0b}]*', ' ', 'g'),
                      '^[\\s\\pZ\\x{85}\\x{0b}]+|[\\s\\pZ\\x{85}\\x{0b}]+$', '', 'g') AS text
FROM f
"""

BUILD_PROMPTS_SQL = f"""
SELECT digest_id, grp, label, CAST(count(*) AS INTEGER) AS n_items,
       'Onderwerp: ' || label || chr(10) || chr(10) ||
       string_agg(text || chr(10) || 'Bron: ' || url || chr(10) || chr(10), '' ORDER BY item)
         AS prompt
FROM ({GROUP_BY_LABEL_SQL}) GROUP BY digest_id, grp, label
"""

ASSEMBLE_DIGESTS_SQL = f"""
WITH n AS (SELECT digest_id, max(grp) AS n FROM ({GROUP_BY_LABEL_SQL}) GROUP BY 1),
good AS (SELECT DISTINCT digest_id, provider, section, content FROM model_replies
         WHERE http_status = 200 AND content IS NOT NULL AND content <> ''),
dp AS (SELECT DISTINCT digest_id, provider FROM model_replies),
agg AS (
  SELECT dp.digest_id, dp.provider, n.n,
         count(DISTINCT g.section) FILTER (WHERE g.section BETWEEN 1 AND n.n) AS k,
         string_agg(g.content || chr(10), '' ORDER BY g.section, g.content)
           FILTER (WHERE g.section BETWEEN 1 AND n.n) AS body,
         min(g.content) FILTER (WHERE g.section = 0) AS img
  FROM dp JOIN n ON dp.digest_id = n.digest_id
  LEFT JOIN good g ON g.digest_id = dp.digest_id AND g.provider = dp.provider
  GROUP BY 1, 2, 3)
SELECT digest_id, provider, k = n AS complete, CASE WHEN k = n THEN body END AS content,
       img AS image_prompt
FROM agg
"""


def _choice_sql(order: str) -> str:
    return f"""
WITH a AS ({ASSEMBLE_DIGESTS_SQL}),
s AS (SELECT a.*, p.tier FROM a JOIN ai_providers p ON a.provider = p.provider
      WHERE complete AND image_prompt IS NOT NULL),
best AS (SELECT DISTINCT ON (digest_id) digest_id, provider, content, image_prompt
         FROM s ORDER BY digest_id, {order}),
d AS (SELECT DISTINCT digest_id FROM ({GROUP_BY_LABEL_SQL}))
SELECT d.digest_id, best.provider IS NOT NULL AS ok, best.provider, best.content,
       best.image_prompt
FROM d LEFT JOIN best ON d.digest_id = best.digest_id
"""


GENERATE_FIXED_ORDER_SQL = _choice_sql(
    "CASE provider WHEN 'orakel' THEN 1 WHEN 'zephyr' THEN 2 WHEN 'lumen' THEN 3 "
    "WHEN 'lokaal' THEN 4 ELSE 5 END, provider")

GENERATE_WITH_FAILOVER_SQL = _choice_sql(
    f"tier, md5(concat_ws(':', '{DEFAULT_SEED}', 'provider', digest_id, provider))")

_WEEKDAYS_SQL = "['maandag', 'dinsdag', 'woensdag', 'donderdag', 'vrijdag', 'zaterdag', 'zondag']"
_MONTHS_SQL = ("['januari', 'februari', 'maart', 'april', 'mei', 'juni', 'juli', 'augustus', "
               "'september', 'oktober', 'november', 'december']")

TITLE_DIGESTS_SQL = f"""
WITH d AS (SELECT DISTINCT digest_id FROM digest_picks),
t AS (SELECT digest_id, min(replied_at) AS t FROM model_replies GROUP BY 1),
j AS (SELECT d.digest_id,
             upper(substr(split_part(d.digest_id, '-', 2), 1, 1))
               || substr(split_part(d.digest_id, '-', 2), 2) AS category, t.t
      FROM d JOIN t ON d.digest_id = t.digest_id)
SELECT digest_id, category,
       CASE WHEN contains(category, 'LEEG') THEN 'Nieuws ' ELSE category || ' Nieuws ' END
       || {_WEEKDAYS_SQL}[isodow(t)] || ' ' || strftime(t, '%d') || ' '
       || {_MONTHS_SQL}[month(t)] || ', ' || strftime(t, '%Y') || ' ' || strftime(t, '%H:%M')
         AS title
FROM j
"""

FAILOVER_DEPTH_SQL = f"""
WITH a AS ({ASSEMBLE_DIGESTS_SQL}),
r AS (SELECT a.*, row_number() OVER (
        PARTITION BY a.digest_id
        ORDER BY p.tier, md5(concat_ws(':', '{DEFAULT_SEED}', 'provider', a.digest_id,
                                       a.provider))) AS trial
      FROM a JOIN ai_providers p ON a.provider = p.provider),
best AS (SELECT digest_id, min(trial) AS trial FROM r
         WHERE complete AND image_prompt IS NOT NULL GROUP BY 1),
d AS (SELECT DISTINCT digest_id FROM ({GROUP_BY_LABEL_SQL}))
SELECT CAST(try_strptime(split_part(d.digest_id, '-', 1), '%Y%m%d') AS DATE) AS day,
       upper(substr(split_part(d.digest_id, '-', 2), 1, 1))
         || substr(split_part(d.digest_id, '-', 2), 2) AS category,
       best.trial, count(*) AS n_digests
FROM d LEFT JOIN best ON d.digest_id = best.digest_id
GROUP BY 1, 2, 3
"""
