"""Digest grouping, assembly, failover, titles and record files on small rows.

The rows built here, including the broken service replies, are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from newsloom.operators import digest

PICKS = "digest_id string, slot int, id bigint, label string, url string, summary string"
REPLIES = ("digest_id string, provider string, section int, http_status int, content string, "
           "replied_at timestamp_ntz")
PROVIDERS = "provider string, tier int, model string, author string"
T = dt.datetime(2024, 1, 15, 9, 5)


def test_group_by_label_keeps_repeats_and_orders_groups(spark):
    picks = spark.createDataFrame([
        ("d", 1, 10, " B ", "u1", "x\n\n y"), ("d", 2, 11, "A", "u2", "z"),
        ("d", 3, 10, "B", "u1", "x"), ("d", 4, 12, "  ", "u3", "w"),
        ("d", 5, 13, "C", "u4", None)], PICKS)
    got = sorted((r.slot, r.grp, r.item, r.label, r.text)
                 for r in digest.group_by_label(picks).collect())
    assert got == [(1, 1, 1, "B", "x y"), (2, 2, 1, "A", "z"), (3, 1, 2, "B", "x")]


def test_prompt_template(spark):
    groups = spark.createDataFrame([("d", 1, 1, "L", 1, 1, "u", "t")],
                                   "digest_id string, grp int, item int, label string, "
                                   "slot int, id bigint, url string, text string")
    row = digest.build_prompts(groups).first()
    assert row.prompt == "Onderwerp: L\n\nt\nBron: u\n\n"
    other = digest.build_prompts(groups, digest.PromptTemplate("# {label}\n", "- {text} ({url})\n"))
    assert other.first().prompt == "# L\n- t (u)\n"


def _replies(spark, rows):
    return spark.createDataFrame([(d, p, s, st, c, T) for d, p, s, st, c in rows], REPLIES)


def test_assembly_needs_every_section(spark):
    replies = _replies(spark, [("d1", "p", 1, 200, "a"), ("d1", "p", 2, 200, "b"),
                               ("d1", "p", 2, 200, "b"), ("d1", "p", 0, 200, "img"),
                               ("d2", "p", 1, 200, "a"), ("d2", "p", 2, 500, None)])
    counts = spark.createDataFrame([("d1", 2), ("d2", 2)], "digest_id string, n int")
    got = {r.digest_id: (r.complete, r.content, r.image_prompt)
           for r in digest.assemble_digests(replies, counts).collect()}
    assert got == {"d1": (True, "a\nb\n", "img"), "d2": (False, None, None)}


def test_failover_uses_fallback_and_reports_failure(spark):
    providers = spark.createDataFrame([("p1", 1, "m", "a1"), ("p2", 1, "m", "a2"),
                                       ("fb", 2, "m", "a3")], PROVIDERS)
    replies = _replies(spark, [
        ("d1", "p1", 1, 500, None), ("d1", "p1", 0, 200, "i"),
        ("d1", "p2", 1, 200, "x"), ("d1", "fb", 1, 200, "f"), ("d1", "fb", 0, 200, "i"),
        ("d2", "p1", 1, 500, None), ("d2", "fb", 1, 200, ""),
    ])
    counts = spark.createDataFrame([("d1", 1), ("d2", 1), ("d3", 1)], "digest_id string, n int")
    assembled = digest.assemble_digests(replies, counts)
    got = {r.digest_id: (r.ok, r.provider, r.content) for r in digest.generate_with_failover(
        assembled, providers, counts.select("digest_id")).collect()}
    assert got == {"d1": (True, "fb", "f\n"), "d2": (False, None, None),
                   "d3": (False, None, None)}


def test_failover_order_is_reproducible(spark):
    providers = spark.createDataFrame([(f"p{i}", 1, "m", "a") for i in range(3)], PROVIDERS)
    rows = [(f"d{d}", f"p{i}", s, 200, "c") for d in range(30) for i in range(3) for s in (0, 1)]
    counts = spark.createDataFrame([(f"d{d}", 1) for d in range(30)], "digest_id string, n int")
    assembled = digest.assemble_digests(_replies(spark, rows), counts)
    a = digest.generate_with_failover(assembled, providers, counts, seed=7).collect()
    b = digest.generate_with_failover(assembled, providers, counts, seed=7).collect()
    assert sorted(a) == sorted(b)
    assert len({r.provider for r in a}) > 1


def test_dutch_title(spark):
    ids = spark.createDataFrame([("20240115-sport-x",), ("20240115-LEEG-x",)], "digest_id string")
    replies = _replies(spark, [("20240115-sport-x", "p", 1, 200, "c"),
                               ("20240115-LEEG-x", "p", 1, 200, "c")])
    got = {r.digest_id: r.title for r in digest.title_digests(ids, replies).collect()}
    assert got == {"20240115-sport-x": "Sport Nieuws maandag 15 januari, 2024 09:05",
                   "20240115-LEEG-x": "Nieuws maandag 15 januari, 2024 09:05"}


def test_media(spark):
    ids = spark.createDataFrame([("a",), ("b",), ("c",)], "digest_id string")
    images = spark.createDataFrame([("a", 200, '{"images": ["aGVsbG8="]}'),
                                    ("b", 200, '{"images": []}'), ("b", 500, "error"),
                                    ("c", 200, '{"images": ["aGVsbG8=", ')],
                                   "digest_id string, http_status int, body string")
    uploads = spark.createDataFrame([("a", 201, '{"id": 7}'), ("b", 500, '{"id": 8}')],
                                    "digest_id string, http_status int, body string")
    got = {r.digest_id: (r.has_image, r.media_id)
           for r in digest.attach_media(ids, images, uploads).collect()}
    assert got == {"a": (True, 7), "b": (False, None), "c": (False, None)}


def test_record_files_round_trip(spark, tmp_path):
    picks = spark.createDataFrame([("d", 2, 2, "B", "v", "y"), ("d", 1, 1, "A", "u", "x\n\ny"),
                                   ("d", 3, 3, "C", "w", None)], PICKS)
    recs = digest.export_records(picks)
    content = recs.first().content
    assert content.startswith("Label: A\nURL: u\nSamenvatting: x\n\ny\n\nLabel: B")
    path = digest.write_records(recs, str(tmp_path / "records"))
    parsed = digest.parse_records(digest.read_record_files(spark, path))
    got = sorted((r.rec, r.label, r.url, r.summary) for r in parsed.collect())
    assert got == [(1, "A", "u", "x y"), (2, "B", "v", "y"), (3, "C", "w", "None")]


def test_record_parser_rules(spark):
    text = ("intro\nLabel: A\nURL: u\nSamenvatting: x\n\ny\nURL: u2\n"
            "Label: B\nURL: v\nSamenvatting: \n"
            "Label: C Label: D\nURL: w\nextra\nSamenvatting: s\nmore\n")
    files = spark.createDataFrame([("d", text)], "digest_id string, content string")
    got = sorted(tuple(r) for r in digest.parse_records(files).collect())
    assert got == [("d", 1, "A", "u2", "x y"), ("d", 2, "C", "w", "s more")]


def test_posts_payload_omits_missing_media(spark):
    posts = spark.createDataFrame([("d", "a", "t", "c", "publish", [2], None)],
                                  digest.POST_SCHEMA)
    payload = digest.posts_payload(posts).first().payload
    assert "featured_media" not in payload and '"categories":[2]' in payload
