"""Channel classifier: held-out quality, output rows and the saved model."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from newsloom.operators import classifier
from newsloom.session import scratch_path
from newsloom.sources import tables


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    return classifier.train_and_predict(spark, tables.articles(spark, sf001),
                                        scratch_path(spark, "classifier-test"))


def test_held_out_quality_beats_majority_label(fitted):
    m = fitted.metrics.first()
    assert m.accuracy >= 0.5
    assert m.macro_f1 > m.baseline_macro_f1
    assert m.n_holdout > 0


def test_one_prediction_per_wanted_row(spark, sf001, fitted):
    arts = tables.articles(spark, sf001)
    wanted = arts.filter(F.col("supply_channel").isNull() | (F.col("id") % 5 == 0))
    preds = fitted.predictions.collect()
    assert sorted(p.id for p in preds) == sorted(r.id for r in wanted.select("id").collect())
    labels = {r.supply_channel for r in classifier.labelled(arts)
              .filter(F.col("id") % 5 != 0).select("supply_channel").distinct().collect()}
    assert all(p.predicted in labels and 0.0 <= p.prob <= 1.0 for p in preds)


def test_saved_model_reloads_and_predicts_the_same(spark, sf001, fitted):
    model = PipelineModel.load(fitted.model_path)
    rows = classifier.with_doc(tables.articles(spark, sf001).filter("id % 5 = 0")
                               .select("id", "title", "text", "supply_channel"))
    again = {r.id: r._pred for r in model.transform(rows).select("id", "_pred").collect()}
    labels = model.stages[3].labels
    for p in fitted.predictions.collect():
        if p.id in again:
            assert labels[int(again[p.id])] == p.predicted


def test_odd_rows_do_not_break_training(spark, data_dir):
    odd = f"{data_dir}/odd"
    out = classifier.train_and_predict(spark, tables.articles(spark, odd),
                                       scratch_path(spark, "classifier-odd"))
    preds = out.predictions.collect()
    assert all(p.predicted is not None for p in preds)
