"""Site rules over flattened pages: links, titles, times, bodies and channels.

Every function here is a Spark expression, aggregation or window over the
rows of :func:`newsloom.operators.elements.page_elements`. Page-level
columns (``source``, ``fetched_at``) ride along on the element rows, so most
rules are narrow filters; the few that relate two kinds of node on one page
(a link and the next ``<time>``, an ``<article>`` and its first link) use a
window partitioned by page, whose size is bounded by one page.

Four sites are known by their ``source`` name:

``tvnieuws``    TV news site (``https://www.tv.example`` and the older host
                ``https://tvnieuws.example``): ``<h1>`` titles, paragraphs of
                the first ``<article>``/``<main>``, relative "N minuten
                geleden" times.
``omroep``      broadcaster news: ``<title>``, paragraphs with generated
                ``sc-…`` classes and numeric ids, JSON-LD channel names,
                listing links followed by ``<time datetime>``.
``omroep_ent``  broadcaster entertainment: as ``omroep`` without filtering.
``regio``       regional broadcaster: ``content_content…`` divs and
                ``article:published_time`` / ``article:modified_time`` meta tags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.functions.text import collapse_ws, contains_any, url_path, ustrip
from newsloom.functions.times import DUTCH_MONTHS, iso_to_local
from newsloom.operators.channels import omroep_channel
from newsloom.operators.elements import page_elements
from newsloom.sources import tables
from newsloom.sources.store import snapshot

SITE_HOSTS = {"omroep": "https://omroep.example", "omroep_ent": "https://omroep.example",
              "regio": "https://www.regio-omroep.example"}

# Listing links kept on the TV site, after resolving against the page URL.
TV_LINK_PREFIXES = ("https://www.tv.example/nieuws/", "https://www.tv.example/boulevard/")
# Article paths on the broadcaster site: news articles, entertainment articles.
OMROEP_LINK_PATH = r"^/artikel/\d+$"
OMROEP_ENT_LINK_PATH = r"(?U)^/artikel/\d+[-\w]+$"

# Boilerplate phrases per site, compared with lower-cased stripped block text.
BOILERPLATE_PHRASES = {
    "tvnieuws": ["download de app", "deel artikel", "privacy beleid",
                 "ontvang wekelijks updates", "nog niet? download"],
    "omroep": ["link gekopieerd", "deel dit artikel", "cookies", "bekijk meer",
               "kijk hier live", "scorebord", "collectie"],
}
MIN_BLOCK_CHARS = 10
# The TV site also drops short "lees ook" teasers.
READ_ALSO_PREFIX = "lees ook"
READ_ALSO_MAX_CHARS = 50

# Generated class names of the broadcaster's body paragraphs, and their ids.
BODY_CLASS_PATTERN = r"^sc-[a-f0-9]+-[0-9]+ [a-zA-Z]+$"
BODY_ID_PATTERN = r"^\d+$"

REGIO_TITLE_SUFFIX = " - Regio Omroep"
REGIO_NO_TITLE = "Geen titel"
REGIO_NO_TEXT = "Geen tekst"
REGIO_CONTENT_CLASS_PREFIX = "content_content"
# Scrubbing of regional bodies: related-stories marker, all-capital headings.
REGIO_RELATED_MARKER = "Lees ook deze verhalen"

META_PUBLISHED = "article:published_time"
META_MODIFIED = "article:modified_time"

# Relative publication times in Dutch: "<N> minuten|uur|dagen geleden".
RELATIVE_TIME = r"(?i)^\s*(\d+)\s+(minuten|uur|dagen)\s+geleden\s*$"

# Times beside links: "<N> uur geleden", "<N> dag geleden", "<day> <month> <year> <hour>:<minute>".
LISTED_HOURS = r"(?U)(?<![0-9])([0-9]{1,6})\s*uur geleden"
LISTED_DAYS = r"(?U)(?<![0-9])([0-9]{1,6})\s*dag geleden"
LISTED_DATE = r"(?U)\A([0-9]{1,2})\s+(\p{L}+)\s+([0-9]{4})\s+([0-9]{1,2}):([0-9]{1,2})\z"


# -- page selection ----------------------------------------------------------

def ok_pages(pages: DataFrame, kind: str | None = None,
             sources: tuple[str, ...] | None = None) -> DataFrame:
    """Successful fetches with content, optionally of one kind and some sources."""
    cond = (F.col("http_status") == 200) & F.col("html").isNotNull()
    if kind:
        cond = cond & (F.col("kind") == kind)
    if sources:
        cond = cond & F.col("source").isin(*sources)
    return pages.filter(cond)


def site_elements(pages: DataFrame, kind: str, sources: tuple[str, ...] | None = None,
                  keep: tuple[str, ...] = ("source",)) -> DataFrame:
    """Element rows of the successful pages of one kind, with page columns ``keep``."""
    return page_elements(ok_pages(pages, kind, sources), keep=keep)


def _text_of(texts: Column, sep: str = "", strip_nodes: bool = False) -> Column:
    if strip_nodes:
        texts = F.filter(F.transform(texts, lambda t: ustrip(t)), lambda t: t != "")
    return F.array_join(texts, sep)


# -- links -------------------------------------------------------------------

def discover_links(listing_elements: DataFrame) -> DataFrame:
    """Candidate article URLs of listing pages: ``page_id, pos, url`` (+ ``_elem_pos``).

    ``pos`` is the 1-based ordinal of the anchor among the page's anchors
    with an href; ``_elem_pos`` is the anchor's node position.
    """
    a = listing_elements.filter((F.col("tag") == "a") & F.col("href").isNotNull())
    src = F.col("source")
    path = F.regexp_extract(F.col("href"), r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    host = F.coalesce(*[F.when(src == s, F.lit(h)) for s, h in SITE_HOSTS.items()])
    tv = (src == "tvnieuws") & contains_prefix(F.col("href"), TV_LINK_PREFIXES)
    om = (src == "omroep") & path.rlike(OMROEP_LINK_PATH)
    ent = (src == "omroep_ent") & path.rlike(OMROEP_ENT_LINK_PATH)
    simple = (a.filter(tv | om | ent)
              .select("page_id", F.col("tag_ord").alias("pos"),
                      F.when(src == "tvnieuws", F.col("href"))
                      .otherwise(F.concat(host, path)).alias("url"),
                      F.col("pos").alias("_elem_pos")))
    return simple.unionByName(_first_link_per_article(listing_elements, host, path))


def contains_prefix(c: Column, prefixes: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | c.startswith(p)
    return cond


def _first_link_per_article(elements: DataFrame, host: Column, path: Column) -> DataFrame:
    """Regional listings: the first anchor inside each ``<article>`` element.

    Articles and anchors of a page are merged in document order; each anchor
    carries the last article opened before it and counts only while still
    inside it. A window per page keeps this linear in the page size.
    """
    regio = elements.filter((F.col("source") == "regio") & (
        (F.col("tag") == "article")
        | ((F.col("tag") == "a") & F.col("href").isNotNull())))
    art = F.when(F.col("tag") == "article", F.struct(F.col("pos").alias("a_pos"),
                                                      F.col("end_pos").alias("a_end")))
    w = (Window.partitionBy("page_id").orderBy("pos")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    tagged = (regio.withColumn("_art", F.last(art, ignorenulls=True).over(w))
              .filter((F.col("tag") == "a") & F.col("_art").isNotNull()
                      & (F.col("pos") <= F.col("_art.a_end"))))
    first = (tagged.groupBy("page_id", F.col("_art.a_pos").alias("_a"))
             .agg(F.min(F.struct("pos", "tag_ord", "href")).alias("_f")))
    fpath = F.regexp_extract(F.col("_f.href"),
                             r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    return first.select("page_id", F.col("_f.tag_ord").alias("pos"),
                        F.concat(F.lit(SITE_HOSTS["regio"]), fpath).alias("url"),
                        F.col("_f.pos").alias("_elem_pos"))


def discover_links_job(spark: SparkSession, root: str) -> DataFrame:
    """Article links found on every successful listing page."""
    els = site_elements(tables.pages(spark, root), "listing")
    return discover_links(els).select("page_id", "pos", "url")


def attach_next_time(listing_elements: DataFrame, links: DataFrame) -> DataFrame:
    """Each link with the ``datetime`` of the first ``<time>`` starting after its anchor."""
    times = (listing_elements.filter(F.col("tag") == "time")
             .select("page_id", F.col("pos").alias("_elem_pos"),
                     F.struct(F.lit(1).alias("t"), F.col("attrs")["datetime"].alias("v"))
                     .alias("_time"), F.lit(None).cast("int").alias("pos"),
                     F.lit(None).cast("string").alias("url")))
    rows = links.select("page_id", "_elem_pos",
                        F.lit(None).cast("struct<t:int,v:string>").alias("_time"), "pos",
                        "url").unionByName(times)
    w = (Window.partitionBy("page_id").orderBy(F.col("_elem_pos").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn("_next", F.last("_time", ignorenulls=True).over(w))
            .filter(F.col("pos").isNotNull())
            .select("page_id", "pos", "url", F.col("_next.v").alias("time_raw"),
                    "_elem_pos"))


def omroep_listing_links(pages: DataFrame) -> DataFrame:
    els = site_elements(pages, "listing", ("omroep", "omroep_ent"))
    return attach_next_time(els, discover_links(els))


def attach_next_time_job(spark: SparkSession, root: str) -> DataFrame:
    """Broadcaster listing links with the time shown after each of them."""
    return omroep_listing_links(tables.pages(spark, root)).drop("_elem_pos")


def rank_newest_first(links: DataFrame) -> DataFrame:
    """Rank a listing's links by raw time string, newest first; missing times first."""
    w = Window.partitionBy("page_id").orderBy(F.col("time_raw").desc_nulls_first(),
                                              F.col("pos").asc())
    return links.withColumn("rank", F.row_number().over(w))


def rank_newest_first_job(spark: SparkSession, root: str) -> DataFrame:
    links = omroep_listing_links(tables.pages(spark, root))
    return rank_newest_first(links).select("page_id", "pos", "url", "time_raw", "rank")


def dedup_links(links: DataFrame) -> DataFrame:
    """One row per URL: its earliest occurrence by page, then position.

    ``min`` of a struct is combined map-side, so a URL listed on thousands of
    fetches of the same listing page moves one row per task.
    """
    return (links.groupBy("url").agg(F.min(F.struct("page_id", "pos")).alias("_f"))
            .select("url", F.col("_f.page_id").alias("page_id"), F.col("_f.pos").alias("pos")))


def dedup_links_job(spark: SparkSession, root: str) -> DataFrame:
    return dedup_links(discover_links_job(spark, root))


def unseen_links(links: DataFrame, articles: DataFrame) -> DataFrame:
    """Links whose exact URL is not stored yet (no normalisation of any kind)."""
    stored = articles.select("url").filter(F.col("url").isNotNull())
    return links.join(stored, "url", "left_anti")


def unseen_links_job(spark: SparkSession, root: str) -> DataFrame:
    return unseen_links(dedup_links_job(spark, root), tables.articles(spark, root))


def listing_new_link_rate(links: DataFrame, pages: DataFrame,
                          articles: DataFrame) -> DataFrame:
    """Per listing fetch: distinct links shown and how many were not stored yet."""
    per_page = links.select("page_id", "url").distinct()
    stored = articles.select("url").filter(F.col("url").isNotNull()).distinct() \
        .withColumn("_stored", F.lit(True))
    flagged = per_page.join(stored, "url", "left")
    counts = (flagged.groupBy("page_id")
              .agg(F.count(F.lit(1)).alias("n_links"),
                   F.count(F.when(F.col("_stored").isNull(), 1)).alias("n_unseen")))
    meta = pages.select("page_id", "source", "fetched_at")
    return counts.join(meta, "page_id").select("page_id", "source", "fetched_at", "n_links",
                                               "n_unseen")


def listing_new_link_rate_job(spark: SparkSession, root: str) -> DataFrame:
    pages = tables.pages(spark, root)
    return listing_new_link_rate(discover_links_job(spark, root), pages,
                                 tables.articles(spark, root))


def link_fetch_latency(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Per source: how long new links wait for their first successful article fetch.

    A link is first seen at the earliest fetch of a listing page showing it
    (its source is that listing's source). Its latency runs to the first
    successful fetch of the same URL as an article page at or after that
    moment; links never fetched after first seen count as unfetched. All
    steps are aggregates and one equi-join on the URL.
    """
    listing = pages.select("page_id", "source", F.col("fetched_at").alias("_seen_at"))
    first_seen = (links.select("page_id", "url").join(listing, "page_id")
                  .groupBy("url").agg(F.min(F.struct("_seen_at", "source")).alias("_f"))
                  .select("url", F.col("_f._seen_at").alias("seen_at"),
                          F.col("_f.source").alias("source")))
    fetches = ok_pages(pages, "article").select("url", F.col("fetched_at").alias("_at"))
    after = (first_seen.join(fetches, "url").filter(F.col("_at") >= F.col("seen_at"))
             .groupBy("url").agg(F.min("_at").alias("fetched_at")))
    waited = first_seen.join(after, "url", "left").withColumn(
        "_lat", F.expr("timestampdiff(MICROSECOND, seen_at, fetched_at)") / F.lit(1e6))
    return waited.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_links"),
        F.count("fetched_at").alias("n_fetched"),
        F.count(F.when(F.col("fetched_at").isNull(), 1)).alias("n_unfetched"),
        F.avg("_lat").alias("mean_latency_s"), F.max("_lat").alias("max_latency_s"))


def link_fetch_latency_job(spark: SparkSession, root: str) -> DataFrame:
    """Fetch latency of article links per source, from the crawl archive."""
    pages = tables.pages(spark, root)
    return link_fetch_latency(discover_links_job(spark, root), pages)


# -- titles ------------------------------------------------------------------

def extract_titles(article_elements: DataFrame, pages: DataFrame) -> DataFrame:
    """The title of each article page by its site's rule: ``page_id, title``."""
    src = F.col("source")
    first = article_elements.filter(F.col("tag_ord") == 1)
    raw = _text_of(F.col("texts"))
    tv = (first.filter((src == "tvnieuws") & (F.col("tag") == "h1"))
          .select("page_id", ustrip(raw).alias("title")).filter(F.col("title") != ""))
    om = (first.filter((src == "omroep") & (F.col("tag") == "title"))
          .select("page_id", ustrip(raw).alias("title")).filter(F.col("title") != ""))
    ent = (first.filter((src == "omroep_ent") & (F.col("tag") == "title"))
           .select("page_id", raw.alias("title")))
    regio_titles = (first.filter((src == "regio") & (F.col("tag") == "title"))
                    .select("page_id", F.replace(raw, F.lit(REGIO_TITLE_SUFFIX), F.lit(""))
                            .alias("_t")))
    regio_pages = ok_pages(pages, "article", ("regio",)).select("page_id")
    regio = (regio_pages.join(regio_titles, "page_id", "left")
             .select("page_id", F.coalesce("_t", F.lit(REGIO_NO_TITLE)).alias("title")))
    return tv.unionByName(om).unionByName(ent).unionByName(regio)


def extract_titles_job(spark: SparkSession, root: str) -> DataFrame:
    pages = tables.pages(spark, root)
    return extract_titles(site_elements(pages, "article"), pages)


# -- meta tags and times -----------------------------------------------------

def meta_times(article_elements: DataFrame) -> DataFrame:
    """Raw content of the last published and modified meta tag of each page."""
    meta = article_elements.filter((F.col("tag") == "meta") & F.col("attrs")["property"].isin(
        META_PUBLISHED, META_MODIFIED))
    prop = F.col("attrs")["property"]

    def last(name: str) -> Column:
        return F.max(F.when(prop == name, F.struct(F.col("pos"),
                                                   F.col("attrs")["content"].alias("c"))))

    return (meta.groupBy("page_id")
            .agg(last(META_PUBLISHED).alias("_p"), last(META_MODIFIED).alias("_m"))
            .select("page_id", F.col("_p.c").alias("published_raw"),
                    F.col("_m.c").alias("modified_raw")))


def meta_times_job(spark: SparkSession, root: str) -> DataFrame:
    return meta_times(site_elements(tables.pages(spark, root), "article"))


def iso_times(raw: DataFrame, column: str = "published_raw") -> DataFrame:
    """Local wall-clock time of an ISO time with offset, or NULL and ``ok`` false."""
    t = iso_to_local(F.col(column))
    return raw.select("page_id", t.alias("pub_time"), t.isNotNull().alias("ok"))


def iso_times_job(spark: SparkSession, root: str) -> DataFrame:
    return iso_times(meta_times_job(spark, root))


def keep_fresh(times: DataFrame) -> DataFrame:
    """Pages published or modified on their fetch day, with the later of the two times."""
    pub, mod = F.col("pub_time"), F.col("mod_time")
    day = F.col("day")
    kept = (F.coalesce(F.to_date(pub) == day, F.lit(False))
            | F.coalesce(F.to_date(mod) == day, F.lit(False)))
    return (times.filter(kept & (pub.isNotNull() | mod.isNotNull()))
            .select("page_id", F.greatest(pub, mod).alias("kept_time")))


def regio_times(pages: DataFrame) -> DataFrame:
    els = site_elements(pages, "article", ("regio",), keep=("source", "fetched_at"))
    raw = meta_times(els)
    days = ok_pages(pages, "article", ("regio",)).select(
        "page_id", F.to_date("fetched_at").alias("day"))
    return raw.join(days, "page_id").select(
        "page_id", "day", iso_to_local(F.col("published_raw")).alias("pub_time"),
        iso_to_local(F.col("modified_raw")).alias("mod_time"))


def keep_fresh_job(spark: SparkSession, root: str) -> DataFrame:
    return keep_fresh(regio_times(tables.pages(spark, root)))


def relative_times(article_elements: DataFrame, pages: DataFrame) -> DataFrame:
    """Publication time from the first "N minuten/uur/dagen geleden" text node."""
    nodes = article_elements.filter(F.col("tag").isNull() & F.col("text").rlike(RELATIVE_TIME))
    n = F.regexp_extract("text", RELATIVE_TIME, 1).try_cast("int")
    unit = F.lower(F.regexp_extract("text", RELATIVE_TIME, 2))
    first = (nodes.select("page_id", "pos", n.alias("n"), unit.alias("unit"))
             .filter(F.col("n").isNotNull())
             .groupBy("page_id").agg(F.min(F.struct("pos", "n", "unit")).alias("_f")))
    base = ok_pages(pages, "article", ("tvnieuws",)).select("page_id", "fetched_at")
    j = base.join(first, "page_id", "left")
    fa, n_, u = F.col("fetched_at"), F.col("_f.n"), F.col("_f.unit")
    back = (F.when(u == "minuten", F.timestamp_add("MINUTE", -n_, fa))
            .when(u == "uur", F.timestamp_add("HOUR", -n_, fa))
            .when(u == "dagen", F.timestamp_add("DAY", -n_, fa)))
    return j.select("page_id", F.coalesce(back, fa).alias("pub_time"),
                    F.col("_f").isNull().alias("defaulted"))


def relative_times_job(spark: SparkSession, root: str) -> DataFrame:
    pages = tables.pages(spark, root)
    return relative_times(site_elements(pages, "article", ("tvnieuws",)), pages)


def listed_times(links: DataFrame) -> DataFrame:
    """When the articles behind queued links were published, by the text beside the link.

    ``link_id, pub_time, known``. Texts are relative to the time of queueing or
    Dutch dates. The entertainment listing spells its phrases one way only, and
    leaves unknown texts undated; the news listing takes them for new.
    """
    text, queued = F.col("time_text"), F.col("queued_at")
    news = F.col("source") == "omroep"
    # Where case matters, it does so for the relative phrases alone.
    phrase = F.when(news, F.lower(text)).otherwise(text)
    yesterday = F.when(news, F.lit("gisteren")).otherwise(F.lit("Gisteren"))
    hours = F.regexp_extract(phrase, LISTED_HOURS, 1).try_cast("int")
    days = F.regexp_extract(phrase, LISTED_DAYS, 1).try_cast("int")
    fraction = F.date_part(F.lit("SECOND"), queued) % 1
    month = F.array_position(F.array(*map(F.lit, DUTCH_MONTHS)), F.lower(F.regexp_extract(text, LISTED_DATE, 2)))
    day, year, hour, minute = (F.regexp_extract(text, LISTED_DATE, i) for i in (1, 3, 4, 5))
    date = F.when(text.rlike(LISTED_DATE) & (month > 0), F.format_string(
        "%s-%02d-%s %s:%s:00", year, month, F.lpad(day, 2, "0"), F.lpad(hour, 2, "0"),
        F.lpad(minute, 2, "0")).try_cast("timestamp_ntz"))
    time = (F.when(F.lower(ustrip(text)) == "zojuist", queued)
            .when(phrase.contains(yesterday), F.timestamp_add("MICROSECOND", -(fraction * 1_000_000).cast("int"),
                                                              F.timestamp_add("DAY", F.lit(-1), queued)))
            .when(hours.isNotNull(), F.timestamp_add("HOUR", -hours, queued))
            .when(days.isNotNull(), F.timestamp_add("DAY", -days, queued))
            .otherwise(date))
    dated = (links.filter(F.col("source").isin("omroep", "omroep_ent") & text.isNotNull())
             .select("link_id", "source", "queued_at", time.alias("_t")))
    return dated.select("link_id", F.coalesce("_t", F.when(news, queued)).alias("pub_time"),
                        F.col("_t").isNotNull().alias("known"))


def listed_times_job(spark: SparkSession, root: str) -> DataFrame:
    return listed_times(tables.read_table(spark, root, "link_queue"))


# -- bodies ------------------------------------------------------------------

def is_boilerplate(text: Column, source: Column) -> Column:
    """Block text (stripped) that is too short or holds a phrase of its site's list."""
    low = ustrip(F.lower(text))
    rule = F.length(low) < MIN_BLOCK_CHARS
    for site, phrases in BOILERPLATE_PHRASES.items():
        site_rule = contains_any(low, phrases)
        if site == "tvnieuws":
            site_rule = site_rule | (low.startswith(READ_ALSO_PREFIX)
                                     & (F.length(low) < READ_ALSO_MAX_CHARS))
        rule = rule | ((source == site) & site_rule)
    return rule


def paragraph_blocks(article_elements: DataFrame) -> DataFrame:
    """Every ``<p>`` as a block: ``page_id, source, pos`` (ordinal), stripped ``text``."""
    return (article_elements.filter(F.col("tag") == "p")
            .select("page_id", "source", F.col("tag_ord").alias("pos"),
                    ustrip(_text_of(F.col("texts"))).alias("text")))


def drop_boilerplate(blocks: DataFrame) -> DataFrame:
    return blocks.filter(~is_boilerplate(F.col("text"), F.col("source")))


def drop_boilerplate_job(spark: SparkSession, root: str) -> DataFrame:
    els = site_elements(tables.pages(spark, root), "article", ("tvnieuws", "omroep"))
    return drop_boilerplate(paragraph_blocks(els)).select("page_id", "pos", "text")


def _ordered_join(blocks: DataFrame, sep: str, keys=("page_id",)) -> DataFrame:
    """Join each group's ``text`` in ``pos`` order with ``sep``."""
    return (blocks.groupBy(*keys)
            .agg(F.array_sort(F.collect_list(F.struct("pos", "text"))).alias("_b"))
            .select(*keys, F.array_join(F.transform("_b", lambda b: b["text"]), sep)
                    .alias("body")))


def tv_bodies(els: DataFrame) -> DataFrame:
    """Paragraphs of the first ``<article>``/``<main>`` (all paragraphs without one)."""
    tv = els.filter(F.col("source") == "tvnieuws")
    container = (tv.filter(F.col("tag").isin("article", "main"))
                 .groupBy("page_id").agg(F.min(F.struct("pos", "end_pos")).alias("_c")))
    paras = (tv.filter(F.col("tag") == "p")
             .select("page_id", "source", "pos",
                     _text_of(F.col("texts"), "", strip_nodes=True).alias("text")))
    inside = (paras.join(container, "page_id", "left")
              .filter(F.col("_c").isNull() | ((F.col("pos") > F.col("_c.pos"))
                                              & (F.col("pos") <= F.col("_c.end_pos")))))
    kept = inside.filter((F.col("text") != "") & ~is_boilerplate(F.col("text"),
                                                                  F.col("source")))
    joined = _ordered_join(kept, "\n\n")
    # Second pass line by line: strip lines, drop empty and boilerplate lines.
    lines = F.filter(F.transform(F.split("body", "\n"), lambda x: ustrip(x)),
                     lambda x: (x != "") & ~is_boilerplate(x, F.lit("tvnieuws")))
    return (joined.select("page_id", F.array_join(lines, "\n\n").alias("body"))
            .filter(F.col("body") != ""))


def omroep_bodies(els: DataFrame, source: str = "omroep") -> DataFrame:
    """Class-matched paragraphs (falling back to plain ones for news), in order."""
    om = els.filter(F.col("source") == source)
    cls, eid = F.col("attrs")["class"], F.col("attrs")["id"]
    matched = (om.filter(F.coalesce(cls.rlike(BODY_CLASS_PATTERN)
                                    & eid.rlike(BODY_ID_PATTERN), F.lit(False))
                         & F.col("texts").isNotNull())
               .select("page_id", "source", "pos", F.lit(1).alias("tier"),
                       _text_of(F.col("texts"), " ", strip_nodes=True).alias("text")))
    if source == "omroep_ent":
        body = _ordered_join(matched.withColumn("text", F.concat("text", F.lit("\n\n"))), "")
        pages = om.select("page_id").distinct()
        return (pages.join(body, "page_id", "left")
                .select("page_id", F.coalesce("body", F.lit("")).alias("body")))
    plain = (om.filter(F.col("tag") == "p")
             .select("page_id", "source", "pos", F.lit(2).alias("tier"),
                     _text_of(F.col("texts"), "", strip_nodes=True).alias("text")))
    blocks = (matched.unionByName(plain)
              .filter((F.col("text") != "") & ~is_boilerplate(F.col("text"), F.col("source"))))
    best = blocks.groupBy("page_id").agg(F.min("tier").alias("_t"))
    chosen = blocks.join(best, "page_id").filter(F.col("tier") == F.col("_t"))
    return (_ordered_join(chosen, "\n\n")
            .select("page_id", ustrip(F.col("body")).alias("body"))
            .filter(F.col("body") != ""))


def scrub_regio_text(text: Column) -> Column:
    """Cut related stories, drop capital headings with their next line, leave single blank lines."""
    cut = F.regexp_replace(text, r"(?sm)^" + REGIO_RELATED_MARKER + r".*\z", "")
    no_heading = F.regexp_replace(
        cut, r"(?m)^[A-Z0-9 ]+:[ \t]*(?:\n[ \t]*)*\n[^\n]*\S[^\n]*(?:\n|\z)", "")
    no_heading = F.regexp_replace(no_heading, r"(?m)^[A-Z0-9 ]+:[ \t]*(?:\n[ \t]*)*\z", "")
    collapsed = F.regexp_replace(no_heading, r"\n[ \t\r]*\n(?:[ \t\r]*\n)*", "\n\n")
    return ustrip(collapsed)


def regio_bodies(els: DataFrame, pages: DataFrame) -> DataFrame:
    """Content divs joined in order (text nodes by line), scrubbed; a placeholder without."""
    regio = els.filter((F.col("source") == "regio") & (F.col("tag") == "div"))
    tokens = F.split(F.coalesce(F.col("attrs")["class"], F.lit("")), r"\s+")
    divs = (regio.filter(F.exists(tokens, lambda t: t.startswith(REGIO_CONTENT_CLASS_PREFIX)))
            .select("page_id", "pos",
                    _text_of(F.col("texts"), "\n").alias("text")))
    joined = _ordered_join(divs, "\n\n")
    base = ok_pages(pages, "article", ("regio",)).select("page_id")
    return (base.join(joined, "page_id", "left")
            .select("page_id", scrub_regio_text(F.coalesce("body", F.lit(REGIO_NO_TEXT)))
                    .alias("text")))


def regio_article_bodies_job(spark: SparkSession, root: str) -> DataFrame:
    pages = tables.pages(spark, root)
    return regio_bodies(site_elements(pages, "article", ("regio",)), pages)


def article_bodies(els: DataFrame, pages: DataFrame) -> DataFrame:
    """Body text of every article page by its site's rule: ``page_id, source, body``."""
    parts = [tv_bodies(els).withColumn("source", F.lit("tvnieuws")),
             omroep_bodies(els, "omroep").withColumn("source", F.lit("omroep")),
             omroep_bodies(els, "omroep_ent").withColumn("source", F.lit("omroep_ent")),
             regio_bodies(els, pages).select("page_id", F.col("text").alias("body"))
             .withColumn("source", F.lit("regio"))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("page_id", "source", "body")


def article_bodies_job(spark: SparkSession, root: str) -> DataFrame:
    """Body text of each successful article page, boilerplate removed."""
    pages = tables.pages(spark, root)
    els = snapshot(spark, site_elements(pages, "article"), "article-elements")
    return article_bodies(els, pages)


def page_elements_job(spark: SparkSession, root: str) -> DataFrame:
    """Element and text-node rows of every successful page, written as a table."""
    pages = ok_pages(tables.pages(spark, root))
    return snapshot(spark, page_elements(pages, keep=("source", "kind")), "page-elements")


def boilerplate_lines(article_elements: DataFrame, pages: DataFrame,
                      min_share: float = 0.01, min_pages: int = 3) -> DataFrame:
    """Text lines of ``<p>``/``<div>`` elements recurring across a site's article pages."""
    lines = (article_elements.filter(F.col("tag").isin("p", "div"))
             .select("source", "page_id",
                     collapse_ws(F.lower(_text_of(F.col("texts")))).alias("line"))
             .filter(F.col("line") != "").distinct())
    per_line = lines.groupBy("source", "line").agg(F.count(F.lit(1)).alias("n_pages"))
    totals = (ok_pages(pages, "article").groupBy("source")
              .agg(F.count(F.lit(1)).alias("_total")))
    return (per_line.join(totals, "source")
            .withColumn("share", F.col("n_pages") / F.col("_total"))
            .filter((F.col("share") >= min_share) & (F.col("n_pages") >= min_pages))
            .select("source", "line", "n_pages", "share"))


def boilerplate_lines_job(spark: SparkSession, root: str) -> DataFrame:
    pages = tables.pages(spark, root)
    return boilerplate_lines(site_elements(pages, "article"), pages)


# -- channel from page metadata ---------------------------------------------

CHANNEL_IN_HTML = r'"supplyChannelName"\s*:\s*"([^"]*)"'
CHANNEL_PREFIX_TO_DROP = "Omroep "


def classify_by_metadata(article_elements: DataFrame, pages: DataFrame) -> DataFrame:
    """Channel from the first JSON-LD script, else a text match, else the URL rule."""
    ld = (article_elements.filter((F.col("tag") == "script")
                                  & (F.lower(ustrip(F.col("attrs")["type"]))
                                     == "application/ld+json"))
          .groupBy("page_id").agg(F.min(F.struct("pos", "texts")).alias("_s")))
    content = F.array_join(F.col("_s.texts"), "")
    is_object = F.expr("json_object_keys(_content)").isNotNull()
    value = F.get_json_object(F.col("_content"), "$.supplyChannelName")
    # The value's own type: a number at the top level is no channel name.
    is_string = F.schema_of_variant(F.try_variant_get(
        F.try_parse_json(F.col("_content")), "$.supplyChannelName", "variant")) == "STRING"
    from_ld = (ld.select("page_id", content.alias("_content"))
               .select("page_id", F.when(is_object & is_string, value).alias("_ld")))
    base = ok_pages(pages, "article", ("omroep",)).select(
        "page_id", "url", F.nullif(F.regexp_extract("html", CHANNEL_IN_HTML, 1),
                                   F.lit("")).alias("_rx"))

    def clean(c: Column) -> Column:
        return F.nullif(F.replace(c, F.lit(CHANNEL_PREFIX_TO_DROP), F.lit("")), F.lit(""))

    j = base.join(from_ld, "page_id", "left")
    return j.select("page_id", F.coalesce(clean(F.col("_ld")), clean(F.col("_rx")),
                                          omroep_channel(url_path(F.col("url"))))
                    .alias("channel"))


def classify_by_metadata_job(spark: SparkSession, root: str) -> DataFrame:
    pages = tables.pages(spark, root)
    return classify_by_metadata(site_elements(pages, "article", ("omroep",)), pages)


# -- the crawl archive scan --------------------------------------------------

def read_crawl_pages(pages: DataFrame) -> DataFrame:
    """Every fetch with ``accepted`` and a rejection ``reason``."""
    status = F.col("http_status")
    reason = (F.when(status.isNull() | (status != 200),
                     F.concat(F.lit("status_"), F.coalesce(status.cast("string"),
                                                          F.lit("null"))))
              .when(F.col("html").isNull(), F.lit("no_html")))
    return pages.withColumn("reason", reason).withColumn("accepted", reason.isNull())


def read_crawl_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Scan the archive; write rejected fetches to a quarantine table."""
    checked = read_crawl_pages(tables.pages(spark, root))
    report = snapshot(spark, checked.select("page_id", "url", "source", "kind", "accepted",
                                            "reason", "http_status", "fetched_at", "run_id"),
                      "crawl-scan")
    snapshot(spark, report.filter(~F.col("accepted")), "crawl-quarantine")
    return report.select("page_id", "url", "source", "kind", "accepted", "reason")
