"""Supply-channel rules: by URL path, by the store's insert override."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.text import host_of, url_path
from newsloom.sources import tables

TV_HOSTS = ("www.tv.example", "tvnieuws.example")
OMROEP_HOSTS = ("omroep.example",)

# Insert override of the store for the older TV host: first matching prefix wins.
OVERRIDE_PREFIXES = (("https://tvnieuws.example/nieuws/sport", "Sport"),
                     ("https://tvnieuws.example/nieuws/", "Nieuws"),
                     ("https://tvnieuws.example/boulevard", "Entertainment"))


def tv_channel(path: Column) -> Column:
    """TV site: news section (sport inside it is Sport), showbiz, sport, else news."""
    return (F.when(path.contains("/nieuws/"),
                   F.when(path.contains("/sport/"), "Sport").otherwise("Nieuws"))
            .when(path.contains("/boulevard/") | path.contains("/entertainment/"),
                  "Entertainment")
            .when(path.contains("/sport/"), "Sport")
            .otherwise("Nieuws"))


def omroep_channel(path: Column) -> Column:
    """Broadcaster site: sport pages and collections are Sport, else news."""
    return (F.when(path.contains("/sport") | path.contains("/collectie/"), "Sport")
            .otherwise("Nieuws"))


def channel_from_url(url: Column) -> Column:
    host = host_of(url)
    path = url_path(url)
    return (F.when(host.isin(*TV_HOSTS), tv_channel(path))
            .when(host.isin(*OMROEP_HOSTS), omroep_channel(path))
            .otherwise(F.lit("Nieuws")))


def classify_by_url(df: DataFrame) -> DataFrame:
    return df.select("id", channel_from_url(F.col("url")).alias("channel"))


def classify_by_url_job(spark: SparkSession, root: str) -> DataFrame:
    return classify_by_url(tables.articles(spark, root))


def overridden_channel(url: Column, channel: Column) -> Column:
    expr = None
    for prefix, value in OVERRIDE_PREFIXES:
        cond = F.coalesce(url.startswith(prefix), F.lit(False))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(channel)


def override_channel(df: DataFrame) -> DataFrame:
    return df.withColumn("supply_channel",
                         overridden_channel(F.col("url"), F.col("supply_channel")))


def override_channel_job(spark: SparkSession, root: str) -> DataFrame:
    return override_channel(tables.articles(spark, root)).select("id", "supply_channel")


_HOST_SQL = ("CASE WHEN strpos(url, '://') > 0 THEN "
             "lower(split_part(substr(url, strpos(url, '://') + 3), '/', 1)) END")
_PATH_SQL = ("lower(coalesce(regexp_extract(url, "
             "'^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^?#]*)', 1), ''))")

CLASSIFY_BY_URL_SQL = f"""
WITH u AS (SELECT id, {_HOST_SQL} AS host, {_PATH_SQL} AS path FROM news_articles)
SELECT id, CASE
  WHEN host IN ('www.tv.example', 'tvnieuws.example') THEN CASE
    WHEN contains(path, '/nieuws/') THEN CASE WHEN contains(path, '/sport/') THEN 'Sport'
                                              ELSE 'Nieuws' END
    WHEN contains(path, '/boulevard/') OR contains(path, '/entertainment/') THEN 'Entertainment'
    WHEN contains(path, '/sport/') THEN 'Sport' ELSE 'Nieuws' END
  WHEN host = 'omroep.example' THEN CASE
    WHEN contains(path, '/sport') OR contains(path, '/collectie/') THEN 'Sport' ELSE 'Nieuws' END
  ELSE 'Nieuws' END AS channel
FROM u
"""

OVERRIDE_CHANNEL_SQL = """
SELECT id, CASE
  WHEN starts_with(url, 'https://tvnieuws.example/nieuws/sport') THEN 'Sport'
  WHEN starts_with(url, 'https://tvnieuws.example/nieuws/') THEN 'Nieuws'
  WHEN starts_with(url, 'https://tvnieuws.example/boulevard') THEN 'Entertainment'
  ELSE supply_channel END AS supply_channel
FROM news_articles
"""
