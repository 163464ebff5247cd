import re
from collections import defaultdict

import pytest

from newsloom.llm import mixing


def filled(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Targets by dealing out the excess again and again; null comes last."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, left = {}, share * sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in full]
        target = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = [s for s in open_ if target[s] > most * sizes[s]]
        if not over:
            return full | target
        for s in over:
            full[s] = most * sizes[s]
            left -= full[s]


def compare(spark, docs, near):
    """Check the mix of all documents; each source may miss its target by the share ``near``."""
    rows = docs.select("doc_id", "source", "text").collect()
    size = {r.doc_id: len(re.findall("[^\x20\x09-\x0d]+", r.text or "")) for r in rows}
    source = {r.doc_id: r.source for r in rows}
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.source] += size[r.doc_id]
    target = filled(sizes)
    got = mixing.mix_by_weight(spark, docs).collect()
    assert len(got) == len(rows)
    taken = defaultdict(int)
    for r in got:
        assert r["size"] == size[r.doc_id]
        assert r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(target[source[r.doc_id]])
        assert r.taken == r.copies * r["size"] and 0 <= r.copies <= 2
        taken[source[r.doc_id]] += r.taken
    for s in target:
        # Whole copies come no nearer than half the smallest document.
        step = min((size[i] for i in size if source[i] == s and size[i]), default=0)
        assert taken[s] == pytest.approx(target[s], rel=near, abs=max(3, step / 2))
    again = mixing.mix_by_weight(spark, docs.repartition(5)).collect()
    assert sorted(again) == sorted(got)


def test_mix_of_stored_documents(spark, sf001):
    compare(spark, mixing.documents(spark, sf001), 0.01)


def test_odd_documents(spark):
    rows = [(i, f"s{i % 3}", "w " * (i % 40), "x") for i in range(300)]
    rows += [(300 + i, None, "a\tb\x0bc\x85d" * (i % 5), "x") for i in range(60)]
    rows += [(400, "", "word"), (401, "empty", None), (402, "long", "v " * 200_000)]
    docs = spark.createDataFrame([(*r, "x")[:4] for r in rows],
                                 "doc_id long, source string, text string, target string")
    compare(spark, docs, 0.05)


def test_repeated_rows_are_rated_alike(spark):
    docs = spark.createDataFrame([(1, "a", "one two"), (1, "a", "one two"), (None, "b", "three")],
                                 "doc_id long, source string, text string")
    got = mixing.mix_by_weight(spark, docs).collect()
    assert len(got) == 3
    assert len({r for r in got if r.doc_id == 1}) == 1


def test_nothing_to_mix(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mixing.mix_by_weight(spark, empty).count() == 0
    blank = spark.createDataFrame([(1, "a", " "), (2, None, None)], empty.schema)
    assert [r.taken for r in mixing.mix_by_weight(spark, blank).collect()] == [0, 0]


def test_rates_are_an_exponential_tilt_of_the_size(spark):
    """Longer documents of a source that must shrink are worth less, of one that grows more."""
    docs = spark.createDataFrame([(i, "ab"[i % 2], "w " * (i + 1)) for i in range(200)],
                                 "doc_id long, source string, text string")
    got = mixing.mix_by_weight(spark, docs, weights=(5, 2), share=1.0).orderBy("size").collect()
    grows = [r.rate for r in got if r.doc_id % 2 == 0]
    shrinks = [r.rate for r in got if r.doc_id % 2]
    assert grows == sorted(grows) and grows[0] > 1
    assert shrinks == sorted(shrinks, reverse=True) and shrinks[0] < 1
