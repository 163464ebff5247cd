"""Near-duplicate pairs and story clusters against a brute-force computation."""

import itertools
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
import regex

from newsloom.operators import similarity
from newsloom.plans.joins import pairs_across_groups, pairs_within_groups

WORD = regex.compile(r"[\p{L}\p{N}]+")


def _shingles(text):
    words = WORD.findall(text.lower())
    if len(words) < 50:
        return None
    return {" ".join(words[i:i + 5]) for i in range(len(words) - 4)}


def _brute_pairs(rows):
    sets = {i: s for i, s in ((r["id"], _shingles(r["text"])) for r in rows
                              if r["text"] is not None) if s}
    index = defaultdict(set)
    for i, s in sets.items():
        for sh in s:
            index[sh].add(i)
    cands = set()
    for ids in index.values():
        if len(ids) > 1:
            cands.update(itertools.combinations(sorted(ids), 2))
    out = {}
    for a, b in cands:
        inter = len(sets[a] & sets[b])
        sim = inter / (len(sets[a]) + len(sets[b]) - inter)
        if sim >= 0.8:
            out[(a, b)] = sim
    return out


@pytest.fixture(scope="module")
def article_rows(sf001):
    return pq.read_table(os.path.join(sf001, "news_articles.parquet"),
                         columns=["id", "text", "title", "pub_date"]).to_pylist()


@pytest.fixture(scope="module")
def brute(article_rows):
    return _brute_pairs(article_rows)


def test_near_duplicates_match_brute_force(spark, sf001, brute):
    got = {(r.id_a, r.id_b): r.sim
           for r in similarity.near_duplicate_articles_job(spark, sf001).collect()}
    assert all(a < b for a, b in got)
    # Every reported pair is a true pair with its exact similarity.
    for pair, sim in got.items():
        assert pair in brute
        assert abs(sim - brute[pair]) < 1e-9
    strong = [p for p, s in brute.items() if s >= 0.9]
    found = sum(1 for p in strong if p in got)
    assert found >= 0.95 * len(strong)
    assert len(got) >= 0.95 * len(brute)


def _norm_title(t):
    return " ".join(t.lower().split())


def test_story_clusters_match_brute_force(spark, sf001, article_rows, brute):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for a, b in brute:
        union(a, b)
    by_title = defaultdict(list)
    for r in article_rows:
        if r["title"] is not None and r["pub_date"] is not None:
            by_title[(r["pub_date"].date(), _norm_title(r["title"]))].append(r["id"])
    for ids in by_title.values():
        for other in ids[1:]:
            union(ids[0], other)
    comps = defaultdict(list)
    for x in list(parent):
        comps[find(x)].append(x)
    expected = {}
    for members in comps.values():
        if len(members) >= 2:
            for m in members:
                expected[m] = (min(members), len(members))
    got = {r.id: (r.cluster, r.size)
           for r in similarity.story_clusters_job(spark, sf001).collect()}
    assert got == expected


def test_identical_copies_link_through_representative(spark):
    # Made-up texts for the test: three copies of one text and one unrelated text.
    base = " ".join(f"woord{i}" for i in range(60))
    other = " ".join(f"ander{i}" for i in range(60))
    df = spark.createDataFrame([(1, base), (2, base), (3, base), (4, other)],
                               "id long, text string")
    sets = similarity.shingle_sets(df)
    pairs = {(r.id_a, r.id_b): r.sim for r in similarity.near_duplicate_pairs(sets).collect()}
    assert pairs == {(1, 2): 1.0, (1, 3): 1.0, (2, 3): 1.0}
    edges = {(r.src, r.dst) for r in similarity.similarity_edges(sets).collect()}
    assert edges == {(1, 2), (1, 3)}


def test_salted_pairs_equal_all_pairs(spark):
    # Made-up group sizes for the test: one group much larger than the chunk.
    rows = [(1, i) for i in range(60)] + [(2, 100 + i) for i in range(7)] + [(3, 200)]
    members = spark.createDataFrame(rows, "g long, id long")
    got = sorted((r.g, r.a, r.b) for r in pairs_within_groups(members, "g", "id", 8).collect())
    exp = sorted((g, a, b) for g in (1, 2, 3)
                 for a, b in itertools.combinations(sorted(i for gg, i in rows if gg == g), 2))
    assert got == exp
    edges = spark.createDataFrame([(1, 2), (2, 3)], "ga long, gb long")
    got = sorted(tuple(r) for r in pairs_across_groups(edges, members, "g", "id", 8).collect())
    exp = sorted((ga, gb, a, b) for ga, gb in ((1, 2), (2, 3))
                 for a in (i for g, i in rows if g == ga) for b in (i for g, i in rows if g == gb))
    assert got == exp


def test_only_sets_of_candidates_are_kept(spark):
    # Made-up texts for the test: two that differ in one word among 200 that share nothing.
    texts = [(i, " ".join(f"w{i}x{k}" for k in range(60))) for i in range(200)]
    texts += [(200, texts[0][1] + " slot"), (201, texts[7][1])]
    sets = similarity.shingle_sets(spark.createDataFrame(texts, "id long, text string"))
    marks = similarity.text_marks(sets)
    copies = similarity.identical_copies(marks)
    assert [tuple(r) for r in copies.collect()] == [(201, 7)]
    assert "sh" not in marks.columns
    root = spark.conf.get("spark.checkpoint.dir")
    before = set(os.listdir(root))
    pairs = [(r.ra, r.rb) for r in similarity.verified_rep_pairs(sets, marks, copies).collect()]
    kept = [d for d in set(os.listdir(root)) - before if d.startswith("candidate-sets")]
    assert pairs == [(0, 200)]
    assert sorted(r.id for r in spark.read.parquet(f"{root}/{kept[0]}").collect()) == [0, 200]
