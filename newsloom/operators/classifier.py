"""Supply-channel classifier: learn a channel from title and text, fill missing ones.

A Spark ML pipeline: title and text are lower-cased and split into Unicode
word tokens, hashed into a fixed-width term-count vector (no vocabulary to
collect, so the feature step is a map over partitions), weighted by inverse
document frequency (one aggregation) and fed to multinomial logistic
regression, trained by L-BFGS whose gradient is a tree aggregation over the
partitions. The model size is fixed by the hash width and the label count,
not by the data. Every step is distributed; nothing is collected but the
model. (Naive Bayes over raw counts was tried: on these long texts of shared
prose it predicts the most frequent channel for everything.)

Training rows have a channel of at most 15 characters and non-empty text;
rows whose id is a multiple of five are held out for evaluation. The fitted
model is saved, held-out accuracy and macro-averaged F1 (with the same
figures for always predicting the most frequent label) are written next to
it, and every held-out row and every row without a channel gets a prediction
with its probability.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.session import scratch_path
from newsloom.sources import tables
from newsloom.sources.store import write_snapshot

MAX_CHANNEL_CHARS = 15
HOLDOUT_MODULUS = 5
NUM_FEATURES = 1 << 15
MAX_ITER = 25
REG_PARAM = 0.01


@dataclass(frozen=True)
class Classified:
    predictions: DataFrame   # id, predicted, prob
    metrics: DataFrame       # one row: accuracy, macro_f1, baseline figures, counts
    model_path: str


def has_label() -> F.Column:
    """A usable label: non-NULL channel of at most 15 characters, non-empty text."""
    return (F.col("supply_channel").isNotNull()
            & (F.length("supply_channel") <= MAX_CHANNEL_CHARS)
            & F.col("text").isNotNull() & (F.length("text") > 0))


def labelled(articles: DataFrame) -> DataFrame:
    return articles.filter(has_label())


def held_out(c) -> F.Column:
    return (c % F.lit(HOLDOUT_MODULUS)) == 0


def with_doc(df: DataFrame) -> DataFrame:
    return df.withColumn("_doc", F.concat_ws(" ", F.coalesce("title", F.lit("")),
                                            F.coalesce("text", F.lit(""))))


def channel_pipeline() -> Pipeline:
    tokens = RegexTokenizer(inputCol="_doc", outputCol="_tokens", pattern=r"[\p{L}\p{N}]+",
                            gaps=False, toLowercase=True)
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=NUM_FEATURES)
    idf = IDF(inputCol="_tf", outputCol="_features", minDocFreq=2)
    label = StringIndexer(inputCol="supply_channel", outputCol="_label",
                          stringOrderType="frequencyDesc")
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", family="multinomial",
                            maxIter=MAX_ITER, regParam=REG_PARAM, predictionCol="_pred",
                            probabilityCol="_prob", rawPredictionCol="_raw")
    return Pipeline(stages=[tokens, tf, idf, label, lr])


def macro_scores(scored: DataFrame) -> dict[str, float]:
    """Accuracy, macro F1 and row count of ``predicted`` against ``supply_channel``."""
    labels = scored.select(F.col("supply_channel").alias("lab")).distinct()
    tp = scored.filter(F.col("predicted") == F.col("supply_channel")) \
        .groupBy(F.col("supply_channel").alias("lab")).agg(F.count(F.lit(1)).alias("tp"))
    pred = scored.groupBy(F.col("predicted").alias("lab")).agg(F.count(F.lit(1)).alias("np"))
    true = scored.groupBy(F.col("supply_channel").alias("lab")) \
        .agg(F.count(F.lit(1)).alias("nt"))
    per = (labels.join(tp, "lab", "left").join(pred, "lab", "left").join(true, "lab", "left")
           .fillna(0, ["tp", "np", "nt"]))
    f1 = F.when(F.col("np") + F.col("nt") > 0,
                2.0 * F.col("tp") / (F.col("np") + F.col("nt"))).otherwise(F.lit(0.0))
    macro = per.agg(F.avg(f1)).first()[0]
    acc, n = scored.agg(F.avg((F.col("predicted") == F.col("supply_channel"))
                              .cast("double")), F.count(F.lit(1))).first()
    return {"accuracy": acc, "macro_f1": macro, "n_holdout": n}


def train_and_predict(spark: SparkSession, articles: DataFrame, model_dir: str) -> Classified:
    """Fit on labelled non-held-out rows; predict held-out and unlabelled rows."""
    data = with_doc(articles.select("id", "title", "text", "supply_channel"))
    train = labelled(data).filter(~held_out(F.col("id")))
    model = channel_pipeline().fit(train)
    model_path = f"{model_dir}/model"
    model.write().save(model_path)
    model = PipelineModel.load(model_path)

    indexer = model.stages[3]
    to_label = IndexToString(inputCol="_pred", outputCol="predicted",
                             labels=indexer.labels)
    wanted = (data.filter(F.col("supply_channel").isNull() | held_out(F.col("id")))
              .withColumn("_judged", has_label() & held_out(F.col("id"))))
    scored = to_label.transform(model.transform(wanted))
    # Written once; the metrics and the result both read it, so texts are scored once.
    preds_path = write_snapshot(
        scored.select("id", "predicted", F.array_max(vector_to_array("_prob")).alias("prob"),
                      "supply_channel", "_judged"), f"{model_dir}/predictions")
    preds = spark.read.parquet(preds_path)

    eval_rows = preds.filter("_judged")
    ours = macro_scores(eval_rows)
    base = macro_scores(eval_rows.withColumn("predicted", F.lit(indexer.labels[0])))
    report = {**ours, "baseline_accuracy": base["accuracy"],
              "baseline_macro_f1": base["macro_f1"], "n_labels": len(indexer.labels)}
    spark.createDataFrame([report]).write.json(f"{model_dir}/metrics")
    return Classified(preds.select("id", "predicted", "prob"),
                      spark.read.json(f"{model_dir}/metrics"), model_path)


def channel_classifier_job(spark: SparkSession, root: str) -> DataFrame:
    """Fit, save and evaluate the channel model; predictions for held-out and missing rows."""
    out = train_and_predict(spark, tables.articles(spark, root),
                            scratch_path(spark, "channel-classifier"))
    return out.predictions
