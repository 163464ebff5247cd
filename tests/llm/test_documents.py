"""Duplicates, toxicity and benchmark leaks against brute force on made-up rows."""

import hashlib
import os
import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from newsloom.llm import decontaminate, exact_dedup, simhash, toxicity
from newsloom.llm.tables import documents, table

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so") for b in ("ta", "ve", "zi", "po", "du")]


def passage(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def plain_fingerprint(text):
    words = [w for w in text.translate({c: c + 32 for c in range(65, 91)})
             .replace("\t", " ").replace("\n", " ").split(" ") if w]
    grams = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(prints):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 3:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_near_duplicates(spark, rows_of):
    rng = random.Random(1)
    long = passage(rng, 400).split()
    edited = [" ".join(long[:i] + ["Other"] + long[i + 1:]) for i in range(0, 400, 10)]
    texts = [passage(rng, rng.randrange(1, 60)) for _ in range(60)] + edited + \
        [" ".join(long).upper(), " ".join(long), None, "", "\n", "one", "two words", "é É"]
    texts += texts[:5]
    got = {r.doc_id: r for r in simhash.near_duplicates(spark, rows_of(texts)).collect()}
    prints = [plain_fingerprint(t or "") for t in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == plain_components(prints)


def test_links_reach_every_split_of_the_changed_bits(spark):
    rng = random.Random(2)
    base = rng.getrandbits(64)
    prints = {base} | {base ^ sum(1 << b for b in rng.sample(range(64), k)) for k in (1, 2, 3, 4)
                       for _ in range(60)} | {base ^ (1 << 63), base ^ (1 << 63 | 1 << 31 | 1)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    got = {(r.src, r.dst) for r in simhash.links(spark.createDataFrame([(p,) for p in signed], "bits long")).collect()}
    assert got == {(a, b) for a in signed for b in signed
                   if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}


def test_exact_copies(spark, rows_of):
    texts = ["a", "b", "a", None, "", "a ", "A", "b", "a"] + ["hot"] * 500
    got = exact_dedup.deduplicate(spark, rows_of(texts)).collect()
    plain = [t or "" for t in texts]
    assert len(got) == len(texts)
    for r in got:
        same = [i for i, t in enumerate(plain) if t == plain[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
        assert r.text_sha256 == hashlib.sha256(plain[r.doc_id].encode()).hexdigest()


def test_index_remembers_earlier_batches(spark, rows_of):
    exact_dedup.create_index(spark, "known_texts")
    exact_dedup.deduplicate(spark, rows_of(["a", "b"]), "known_texts")
    later = {r.doc_id: r for r in
             exact_dedup.deduplicate(spark, rows_of(["b", "c", "c"], start=10), "known_texts").collect()}
    assert [later[i].kept for i in (10, 11, 12)] == [False, False, True]
    assert later[10].keep_id == 1
    spark.sql("DROP TABLE known_texts")


def test_one_row_of_each_text_stays(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (2, "a"), (3, "b"), (3, "c"), (None, "d"), (None, "d"), (5, None)]
    kept = exact_dedup.keep_first_copies(
        spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [
        (2, "a"), (3, "b"), (3, "c"), (None, "d"), (5, None)]))


def test_toxicity_on_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    labels = {r.doc_id: r.toxic for r in table(spark, root, "labels").collect()}
    got = [r for r in toxicity.toxicity_job(spark, root).collect() if r.held_out and r.doc_id in labels]
    scores, y = np.array([r.score for r in got]), np.array([labels[r.doc_id] for r in got])
    toxic, clean = scores[y == 1], scores[y == 0]
    above = (toxic[:, None] > clean[None, :]).mean() + (toxic[:, None] == clean[None, :]).mean() / 2
    assert above > 0.9
    assert (clean >= 0.5).mean() < 0.01


def test_toxic_words_of_every_language_are_known(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    docs, labels = documents(spark, root), table(spark, root, "labels")
    model = toxicity.train(spark, docs, labels)
    told = (toxicity.score(docs, model).filter(toxicity.held_out(F.col("doc_id")))
            .join(labels.filter("toxic = 1"), "doc_id").join(docs.select("doc_id", "lang"), "doc_id"))
    recall = {r.lang: r.recall for r in told.groupBy("lang").agg(
        F.avg((F.col("score") >= 0.5).cast("int")).alias("recall")).collect()}
    assert len(recall) == 4 and min(recall.values()) >= 0.5
    # Beginnings that Spanish toxic words of the table share.
    assert len({w for w in model.toxic.split() if w.startswith((b"bomente", b"boco"))}) > 20


def test_toxicity_without_labels(spark, rows_of):
    docs = rows_of(["some text", None, ""])
    model = toxicity.train(spark, docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.score < 0.5 for r in toxicity.score(docs, model).collect()] == [True] * 3


# The questions below are made up for the test.
QUESTION = ("If Anna buys 12 apples and 12 pears for 30 euros, and then Anna gives 5 apples to Ben, "
            "how many apples are left on the table")


def leaks(spark, rows_of, texts, items=(QUESTION, "too short", None, "")):
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontaminate.leaked_items(spark, rows_of(texts), benchmark).collect()
    return sorted((r.doc_id, r.item_id) for r in found)


def test_reworded_questions_are_found(spark, rows_of):
    rng = random.Random(4)
    changed = QUESTION.replace("12", "77").replace("Anna", "Maria").replace("euros", "dollars")
    mixed = QUESTION.replace("12 pears", "99 pears")
    texts = [passage(rng, 50), f"{passage(rng, 30)}. {QUESTION}! {passage(rng, 9)}", changed,
             QUESTION.lower().replace(",", " ;"), mixed, None, "", "some too short text"]
    assert leaks(spark, rows_of, texts) == [(1, 0), (2, 0), (3, 0), (7, 1)]


def test_short_questions_are_found_inside_documents(spark, rows_of):
    rng = random.Random(6)
    items = ("What is the capital of France?", "Is 7 prime?")
    texts = [f"{passage(rng, 20)}. {items[0]} {passage(rng, 20)}", f"{passage(rng, 20)}. is 7 PRIME",
             f"{passage(rng, 20)}. What is the capital of Spain? Is 8 prime? {passage(rng, 20)}",
             "What is the capital of Spain?", "prime"]
    assert leaks(spark, rows_of, texts, items) == [(0, 0), (1, 1), (3, 0)]


def test_common_words_are_no_leaks(spark, rows_of):
    """Copies of one text count as one text that has the question."""
    rng = random.Random(8)
    texts = [f"{passage(rng, 12)} the {passage(rng, 5)}" for _ in range(40)]
    texts += ["Is 7 prime? " + texts[0]] * 40
    assert leaks(spark, rows_of, texts, ("The", "Is 7 prime?")) == [(i, 1) for i in range(40, 80)]


def test_each_copy_of_a_question_has_its_own_values(spark, rows_of):
    rng = random.Random(5)
    changed = QUESTION.replace("12", "77").replace("Anna", "Maria")
    longer = QUESTION.replace("and then Anna", "and then one day Anna")
    mixed = QUESTION.replace("12 pears", "99 pears")
    series = "What number comes next in the sequence 2, 4, 6, 8, 10, 12, 14, 16, 18, 20, 22"
    texts = [f"{QUESTION}. {changed}.", f"{changed}. {passage(rng, 40)}. {changed.replace('77', '8')}.",
             f"{passage(rng, 9)}. {series}?", f"{longer}. {changed}.", f"{mixed}. {mixed}.",
             " ".join(map(str, range(50)))]
    assert leaks(spark, rows_of, texts, (QUESTION, series)) == [(0, 0), (1, 0), (2, 1), (3, 0)]


def test_no_benchmark(spark, rows_of):
    assert leaks(spark, rows_of, [QUESTION], items=(None,)) == []


def test_leaks_match_a_plain_search(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    items = {r.item_id: r.text for r in table(spark, root, "benchmark").collect()}
    docs = {r.doc_id: r.text or "" for r in documents(spark, root).collect()}
    whole = {(d, i) for d, t in docs.items() for i, q in items.items() if q in t}
    got = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_leaks_job(spark, root).collect()}
    assert whole and whole <= got
