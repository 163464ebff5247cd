"""Drawing the digests of a day one after the other, in one pass over its pool.

A digest may not use what an earlier one of its day and category has posted, so
each draw depends on the ones before. The digests of a day and category are
therefore dealt in turn from the articles that are left, as from a deck of cards:
every draw takes a few random cards and used ones leave the deck. That takes time
and memory in proportion to the articles of the day plus its digests, never to the
pairs of both, and the number of Spark jobs is the same for one digest a day and
for thousands. Days are dealt side by side, on narrow rows without texts.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import groupby
from operator import itemgetter
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.text import ustrip
from newsloom.operators import digest, sampling

SLOT_COLUMNS = "digest_id string, slot int, id bigint"


def succeeds(picks: list[dict]) -> bool:
    """Whether some provider completes a digest of these picks, given in slot order.

    Providers either answer for single articles (``providers``), of which the first
    of each label counts, or have completed so many sections of the digest.
    """
    first = {}
    for pick in picks:
        if pick["label"] is not None and not pick["blocked"]:
            first.setdefault(pick["label"], pick)
    if not first:
        return False
    if picks[0]["n_complete"] is not None:
        return picks[0]["n_complete"] >= len(first)
    return bool(set.intersection(*(set(p["providers"] or ()) for p in first.values())))


def settled(rows: list[dict], quota: int, size: int, unused_only: bool,
            used: set[int] | None = None) -> list[tuple[str, int, int]]:
    """``digest_id, slot, id`` of digests of one day and category, from what each may draw.

    Articles in ``used`` are left out; those that these digests use up are added to it.
    """
    used = set() if used is None else used
    out = []
    rows.sort(key=itemgetter("round", "digest_id", "rank"))
    for (_, digest_id), mine in groupby(rows, key=itemgetter("round", "digest_id")):
        by_source = defaultdict(list)
        for row in mine:
            if row["id"] not in used:
                by_source[row["origin"], row["source"]].append(row)
        spare = by_source.pop(("backfill", ""), [])
        picks = [row for found in by_source.values() for row in found[:quota]]
        picks += spare[:max(size - len(picks), 0)]
        picks.sort(key=itemgetter("slot_key", "origin", "id"))
        out += [(digest_id, slot, row["id"]) for slot, row in enumerate(picks, 1)]
        if unused_only and picks and succeeds(picks):
            used.update(row["id"] for row in picks if not row["blocked"])
    return out


def dealt(deck: list[int], n: int, used: set[int], rng: Random) -> list[int]:
    """Up to ``n`` random cards of ``deck`` that are not in ``used``; used ones met on the way leave it."""
    found, end = [], len(deck)
    while end and len(found) < n:
        k = int(rng.random() * end)
        end -= 1
        card, deck[k] = deck[k], deck[end]
        if card in used:
            deck[end] = deck[-1]
            deck.pop()
        else:
            deck[end] = card
            found.append(card)
    return found


def deal_day(articles: pa.Table, digests: pa.Table, rule: sampling.DigestRule, seed: int
             ) -> list[tuple[str, int, int]]:
    """``digest_id, slot, id`` of all digests of one day and category; see ``draw_in_turn``."""
    articles = articles.sort_by([("since", "ascending"), ("id", "ascending")]).combine_chunks()
    digests = digests.sort_by([("round", "ascending"), ("digest_id", "ascending")])
    # A card is an article's place in the table. Those before ``ends`` are there when a digest starts.
    ends = np.searchsorted(articles["since"].to_numpy(), digests["started"].to_numpy())
    sources = articles["source"].to_pylist()
    infos = {name: articles[name].combine_chunks() for name in ("label", "blocked", "providers")}
    decks: dict[str, list[int]] = {"": [], **{source: [] for source in rule.sources}}
    used: set[int] = set()
    out, start = [], 0
    for due, end in zip(digests.select(["digest_id", "round", "n_complete"]).to_pylist(), ends, strict=True):
        for card in range(start, end):
            decks[""].append(card)
            if sources[card] is not None:
                decks[sources[card]].append(card)
        start = max(start, end)
        rng = Random(f"{seed}:{due['digest_id']}")
        hand = [{"id": card, "rank": rank, "source": source, "origin": "quota" if source else "backfill",
                 "slot_key": rng.random(), **due, **{name: column[card].as_py() for name, column in infos.items()}}
                for source, deck in decks.items()
                for rank, card in enumerate(dealt(deck, rule.quota if source else rule.size, used, rng))]
        out += settled(hand, rule.quota, rule.size, rule.pool.unused_only, used)
    ids = articles["id"].to_numpy()
    return [(digest_id, slot, ids[card]) for digest_id, slot, card in out]


def draw_in_turn(pool: DataFrame, digests: DataFrame, rule: sampling.DigestRule, seed: int) -> DataFrame:
    """``digest_id, slot, id`` of every digest; earlier rounds of a day go first.

    ``pool``: ``day, id, title, url, has_text, since, providers`` of each article.
    ``digests``: ``day, digest_id, round, started, n_complete``. A digest takes articles
    of its day whose ``since`` is below its ``started``, which never falls from round to
    round. ``providers`` are those that answer for the article; where ``n_complete`` is
    given, it is how many sections some provider has for the digest and counts instead.
    A digest that no provider completes uses up nothing.
    """
    label = F.when((ustrip(F.coalesce("url", F.lit(""))) != "") & F.col("has_text"), ustrip(F.col("title")))
    cards = pool.select("day", "id", "since", sampling.source_of(F.col("url"), rule.sources).alias("source"),
                        F.when(label != "", label).alias("label"), digest.blocked_url().alias("blocked"),
                        "providers")
    due = digests.select("day", "digest_id", "round", "started", "n_complete")

    def run(articles: pa.Table, turns: pa.Table) -> pa.Table:
        found = deal_day(articles, turns, rule, seed) if articles.num_rows and turns.num_rows else []
        ids, slots, picks = zip(*found, strict=True) if found else ((), (), ())
        return pa.table({"digest_id": pa.array(ids, pa.string()), "slot": pa.array(slots, pa.int32()),
                         "id": pa.array(picks, pa.int64())})

    # With a fixed number of partitions, days are not put together for having few bytes.
    n = int(pool.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (cards.repartition(n, "day").groupBy("day").cogroup(due.repartition(n, "day").groupBy("day"))
            .applyInArrow(run, SLOT_COLUMNS))
