"""Text classifiers trained on labeled landed texts, as a cheaper stand-in for
model calls.

A Spark ML pipeline: words -> hashed word presence -> IDF weights ->
multinomial logistic regression (naive Bayes on request).  Training and
scoring are distributed; the hashed feature space keeps the model size fixed
however large the vocabulary grows.

Held-out texts are those whose text_id is divisible by 5; their labels never
reach the fit.  Test accuracy is logged by :func:`report_accuracy`.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import normalize_label
from strata.plans.insights import annotator_labels, current_extractions, majority_label
from strata.sources.tables import read_table

log = logging.getLogger(__name__)

HOLD_OUT_MODULUS = 5


def is_test(text_id: str = "text_id") -> F.Column:
    """Held-out rows: text_id divisible by the hold-out modulus."""
    return F.pmod(F.col(text_id), F.lit(HOLD_OUT_MODULUS)) == 0


def text_classifier(features: int = 1 << 16, model: str = "logistic") -> Pipeline:
    """Pipeline from ``body`` and ``label`` to ``predicted`` (a training label)."""
    indexer = StringIndexer(inputCol="label", outputCol="_y", handleInvalid="keep")
    tokens = RegexTokenizer(inputCol="body", outputCol="_words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    tf = HashingTF(inputCol="_words", outputCol="_tf", numFeatures=features, binary=True)
    idf = IDF(inputCol="_tf", outputCol="_x", minDocFreq=1)
    if model == "bayes":
        clf = NaiveBayes(featuresCol="_x", labelCol="_y", predictionCol="_p", modelType="multinomial",
                         smoothing=0.5)
    else:
        clf = LogisticRegression(featuresCol="_x", labelCol="_y", predictionCol="_p", maxIter=50,
                                 regParam=0.01)
    return Pipeline(stages=[indexer, tokens, tf, idf, clf])


def train_and_predict(labeled: DataFrame, **kwargs) -> DataFrame:
    """Fit on the non-test rows of ``(text_id, body, label)``; predict the test rows.

    Returns ``(text_id, label, predicted)`` for the test rows.
    """
    train = labeled.where(~is_test())
    test = labeled.where(is_test())
    fitted = text_classifier(**kwargs).fit(train)
    labels = fitted.stages[0].labelsArray[0]
    to_label = IndexToString(inputCol="_p", outputCol="predicted", labels=list(labels))
    scored = to_label.transform(fitted.transform(test))
    return scored.select("text_id", "label", "predicted")


def report_accuracy(predictions: DataFrame, name: str) -> float:
    """Log and return the share of rows whose prediction equals the label."""
    row = predictions.agg(F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("a"),
                          F.count(F.lit(1)).alias("n")).first()
    log.info("%s: test accuracy %.3f over %d texts", name, row["a"] or 0.0, row["n"])
    return row["a"] or 0.0


def _bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_table(spark, tables_dir, "landed_texts")
    return t.where(F.length("body") > 0).select("text_id", "body")


def human_labeled_texts(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    """``(text_id, body, label)``: texts with a body and a majority human label."""
    labels = annotator_labels(spark, tables_dir)
    return _bodies(spark, tables_dir).join(majority_label(labels, column, "label"), "text_id")


def train_topic_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Majority human topic learned from the text; predictions for held-out texts."""
    p = train_and_predict(human_labeled_texts(spark, tables_dir, "topic"))
    report_accuracy(p, "topic classifier")
    return p


def train_sentiment_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Majority human sentiment learned from the text; predictions for held-out texts."""
    p = train_and_predict(human_labeled_texts(spark, tables_dir, "sentiment"))
    report_accuracy(p, "sentiment classifier")
    return p


def distill_model_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn the model's normalized topic from the text alone."""
    target = (current_extractions(spark, tables_dir)
              .select("text_id", normalize_label("topic").alias("label")).where(F.col("label").isNotNull()))
    labeled = _bodies(spark, tables_dir).join(target, "text_id")
    p = train_and_predict(labeled)
    report_accuracy(p, "distilled topic model")
    return p.select("text_id", F.col("label").alias("target"), "predicted")
