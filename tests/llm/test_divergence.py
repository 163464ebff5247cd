import random
import re
from collections import Counter, defaultdict

import numpy as np

from newsloom.llm import divergence
from newsloom.llm.vocabulary import build, places

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def audited_plainly(rows, min_documents, top):
    """The audit with plain integers, from ``lang, source, text`` rows."""
    documents_with, occurrences = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        documents_with[lang or ""].update(set(terms))
        occurrences[lang or "", source or ""].update(terms)
    out = set()
    for lang, seen in documents_with.items():
        kept = [t for t, n in seen.items() if n >= min_documents]

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        own = {s: c for (of, s), c in occurrences.items() if of == lang}
        p, q = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))

        def apart(a, b):
            return (a - b) ** 2 // (a + b)

        for source in own:
            pairs = [(-sum(apart(p[source][t], p[o][t]) for t in kept), o.encode())
                     for o in own if o != source]
            terms = [(-apart(p[source][t], q[t]), t.encode()) for t in kept
                     if own[source][t] and p[source][t] > q[t]]
            for part, ranked in ("pair", sorted(pairs)), ("term", sorted(terms)[:top]):
                out |= {(lang, source, part, item.decode(), -value, rank)
                        for rank, (value, item) in enumerate(ranked, 1)}
    return out


def test_transducer_numbers_words_like_a_sorted_list():
    draw = random.Random(3)

    def word():
        return bytes(draw.choices(b"abc\x80\xff", k=draw.randint(0, 6)))

    words = sorted({word() for _ in range(2000)})
    fst = build(words)
    asked = [word() for _ in range(1000)] + words
    stops = np.cumsum([len(w) for w in asked])
    text = np.frombuffer(b"".join(asked), np.uint8)
    place = {w: i for i, w in enumerate(words)}
    for prefix in b"", b"a", b"c\xff":
        found = places(fst, text, stops - [len(w) for w in asked], stops, prefix)
        assert found.tolist() == [place.get(prefix + w, -1) for w in asked]
    assert len(fst.final) < len(words)


def test_transducer_shares_endings():
    assert len(build([b"ending", b"sending", b"spending"]).final) == len(build([b"spending"]).final)
    assert len(build([]).final) == 1


def test_audit_equals_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(divergence, "WIDEST_BLOCK", 4)  # several blocks for a language
    draw = random.Random(5)
    words = ["Ann", "ANN", "ann", "éa", "ÉA", "don't", "x1y", "zz", "日本", "a" * 3000]
    rows = [(draw.choice(["en", "de", None, ""]), draw.choice(["s1", "s2", "é", None, ""]),
             " ".join(draw.choices(words, k=draw.randint(0, 9)))) for _ in range(150)]
    # A language without kept terms, a source without terms, a null text, repeated rows.
    rows += [("fr", "s1", "un"), ("fr", "s2", "deux"), ("en", "s3", "12 34"), ("en", "s4", None)] * 2
    docs = spark.createDataFrame([(*r, "x") for r in rows],
                                 "lang string, source string, text string, place string")
    got = {tuple(r) for r in divergence.audit_sources(spark, docs, 4, 3).collect()}
    assert got == audited_plainly(rows, 4, 3)


def test_audit_equals_plain_counting_on_stored_documents(spark, sf001):
    docs = divergence.documents(spark, sf001)
    rows = [tuple(r) for r in docs.select("lang", "source", "text").collect()]
    got = divergence.source_divergence_job(spark, sf001).collect()
    assert {tuple(r) for r in got} == audited_plainly(rows, 10, 10)
    assert len(got) == len(set(got))


def test_audit_of_nothing(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert divergence.audit_sources(spark, docs).count() == 0


def test_shares_are_exact_for_huge_counts():
    counts = np.array([0, 1, 10 ** 12, 3 * 10 ** 12])
    total = int(counts.sum())
    assert divergence.shares(counts, total, 4).tolist() == \
        [1 + 10 ** 9 * (c + 2) // (total + 8) for c in counts.tolist()]
