"""Single rules of extraction, media, runs and trends on small made-up rows."""

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from newsloom.functions.times import iso_to_local
from newsloom.operators import digest, extract, generation, runs, trends
from newsloom.operators.elements import flatten_html, page_elements


def text_nodes(html):
    return [row[5] for row in flatten_html(html) if row[3] is None]


def test_unknown_declarations_are_comments():
    assert text_nodes("<p>een</p><![x[ y ]]><p>twee</p>") == ["een", "twee"]
    assert text_nodes("<p>een</p><![x[")[0] == "een"


def test_a_lone_angle_bracket_does_not_split_text():
    assert text_nodes("<p>a < b</p>") == ["a < b"]
    assert text_nodes("<p>a <b>b</b> c<!-- x -->d</p>") == ["a ", "b", " c", "d"]


def pages(spark, source, *htmls):
    return spark.createDataFrame(
        [(i, f"https://omroep.example/artikel/{i}", h, source, "article", 200) for i, h in enumerate(htmls)],
        "page_id long, url string, html string, source string, kind string, http_status int")


def test_body_blocks_of_any_tag(spark):
    block = '<{0} class="sc-ab12-3 Abc" id="7">Een alinea met genoeg tekst</{0}>'
    found = pages(spark, "omroep", *(block.format(t) for t in ("h4", "section", "blockquote", "p")))
    bodies = extract.omroep_bodies(page_elements(found, keep=("source",))).collect()
    assert sorted(tuple(r) for r in bodies) == [(i, "Een alinea met genoeg tekst") for i in range(4)]


def test_regional_text_keeps_one_blank_line(spark):
    text = spark.range(1).select(extract.scrub_regio_text(F.lit("een\n\n \n\ntwee\ndrie\n\n")).alias("t"))
    assert text.first().t == "een\n\ntwee\ndrie"


def test_channel_is_a_string_of_the_top_level(spark):
    script = '<script type="application/ld+json">{}</script>'
    found = pages(spark, "omroep",
                  script.format('{"supplyChannelName": 5, "a": {"supplyChannelName": "Sport"}}'),
                  script.format('{"a": {"supplyChannelName": "Sport"}, "supplyChannelName": "Omroep Cultuur"}'))
    got = extract.classify_by_metadata(page_elements(found, keep=("source",)), found).collect()
    assert {r.page_id: r.channel for r in got} == {0: "Sport", 1: "Cultuur"}


@pytest.mark.parametrize("raw, hour", [
    ("2024-03-05T10:00:00+01:00", 10), ("2024-03-05T10:00:00Z", 11), ("2024-03-05T10:00:00-0230", 13),
    ("2024-03-05T10:00:00+99:99", None), ("2024-03-05T10:00:00+01:00\n", None),
    ("2024-03-05T10:00:00.5Z", None), ("2024-03-05T10:00:00", None)])
def test_iso_times(spark, raw, hour):
    got = spark.range(1).select(iso_to_local(F.lit(raw)).alias("t")).first().t
    assert (got and got.hour) == hour


def test_usable_images(spark):
    bodies = ['{"images": ["aGk="]}', '{"images": [1234]}', '{"images": ["aGk="]} x', '{"images": ["aGk="',
              '{"images": []}', '{"images": ["aGk=", 5], "n": 1}\n', '["aGk="]', None]
    images = spark.createDataFrame([(str(i), 200, b) for i, b in enumerate(bodies)],
                                   "digest_id string, http_status int, body string")
    none = spark.createDataFrame([], images.schema)
    got = digest.attach_media(images.select("digest_id"), images, none).collect()
    assert sorted(r.digest_id for r in got if r.has_image) == ["0", "5"]


def test_open_runs_in_another_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    log = spark.sql("SELECT 1L id, 'haal' action, TIMESTAMP_NTZ'2024-03-31 22:00:00' start_datetime, "
                    "CAST(NULL AS TIMESTAMP_NTZ) end_datetime")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert runs.stale_open_runs(log, dt.datetime(2024, 4, 1)).first().open_us == 2 * 3_600_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_trend_terms_of_any_length(spark):
    term = "een twee drie vier vijf zes zeven acht negen tien elf twaalf dertien veertien"
    log = spark.sql("SELECT 1L id, TIMESTAMP_NTZ'2024-03-05 08:00:00' start_datetime")
    found = spark.createDataFrame([(1, 1, term)], "id long, run_id long, trend_text string")
    articles = spark.sql(f"SELECT 1L id, TIMESTAMP_NTZ'2024-03-05 09:00:00' pub_date, 'x' title, 'Over {term}.' text")
    terms = trends.day_terms(found, log)
    assert trends.trend_article_matches(terms, articles).first().n_articles == 1


def test_any_number_of_providers(spark):
    providers = spark.range(101).select(F.col("id").cast("string").alias("provider"), F.lit(1).alias("tier"),
                                        F.lit("m").alias("model"))
    got = generation.provider_trials(spark.sql("SELECT 'd' digest_id"), providers)
    assert sorted(r.trial for r in got.collect()) == list(range(1, 102))


def test_a_missing_checkpoint_folder_is_reported(tmp_path):
    code = ("from newsloom.session import build_session, checkpoint_root\n"
            "try:\n    checkpoint_root(build_session('local[1]'))\n"
            "except RuntimeError as e:\n    print('told:', e)")
    # Without the machine's own Spark defaults, and in a JVM of its own.
    env = {k: v for k, v in os.environ.items() if not k.startswith("PYSPARK_GATEWAY")}
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=120,
                          env=env | {"SPARK_CONF_DIR": str(tmp_path)})
    assert "told: spark.checkpoint.dir is not set" in done.stdout
