"""Each stage of the corpus preparation on its own, over the stored tables."""

import numpy as np
import pytest

import corpus_pipeline
from newsloom.llm import decontaminate, simhash, toxicity
from newsloom.llm.tables import documents, table


@pytest.fixture(scope="module")
def docs(spark, sf001):
    return documents(spark, sf001).persist()


def kept(stage, spark, docs, root):
    """Ids that a stage keeps; what it keeps is unchanged."""
    out = stage(spark, docs, root)
    assert out.columns == docs.columns
    assert out.exceptAll(docs).count() == 0
    return {r.doc_id for r in out.select("doc_id").collect()}


def test_exact_copies_leave_one_document(spark, docs, sf001):
    last = {}
    for r in docs.orderBy("doc_id").collect():
        last[r.text] = r.doc_id
    assert kept(corpus_pipeline.drop_exact_copies, spark, docs, sf001) == set(last.values())
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("text_index_")]


def test_near_copies_leave_one_document(spark, docs, sf001):
    groups = simhash.near_duplicates(spark, docs).collect()
    assert kept(corpus_pipeline.drop_near_copies, spark, docs, sf001) == {r.component_id for r in groups}


def test_documents_with_benchmark_items_go(spark, docs, sf001):
    leaks = decontaminate.leaked_items(spark, docs, table(spark, sf001, "benchmark")).collect()
    left = kept(corpus_pipeline.drop_benchmark_leaks, spark, docs, sf001)
    assert leaks and left == {r.doc_id for r in docs.collect()} - {r.doc_id for r in leaks}


def test_toxic_documents_go(spark, docs, sf001):
    left = kept(corpus_pipeline.drop_toxic, spark, docs, sf001)
    labels = table(spark, sf001, "labels").collect()
    toxic, clean = ({r.doc_id for r in labels if r.toxic == t} for t in (1, 0))
    assert len(toxic & left) < 0.5 * len(toxic) and len(clean & left) > 0.95 * len(clean)


def test_what_is_left_is_encoded(spark, docs, sf001, vocabulary):
    out = corpus_pipeline.encode(spark, docs, sf001).collect()
    assert {r.doc_id for r in out} == {r.doc_id for r in docs.collect()}
    assert all(len(np.frombuffer(r.token_ids, "<u4")) == r.n_tokens for r in out)
