"""Analytics over extractions, landed texts and human labels.

Reports work on the *current* extraction of each text (its latest parsed
reply).  Free-text labels are compared either exactly (gold) or normalized:
surrounding white space stripped and lower-cased, nothing else.

Every join here is between tables already reduced to one row per key (text,
annotator, label), so no join side fans out and no key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.replies import PARSED
from strata.functions.text import distinct_words, normalize_label, url_host
from strata.functions.time import utc_date
from strata.operators.dedupe import latest_per_key
from strata.operators.graph import connected_components
from strata.operators.strings import edit_distance_one_pairs
from strata.plans.replies import latest_extractions, parsed_replies, silver_rows
from strata.sources.tables import read_table


def current_extractions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """text_id, reply_id, requested_at, topic, sentiment, summary: one per text."""
    return latest_extractions(silver_rows(parsed_replies(spark, tables_dir)))


def extraction_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed text: replies sent for it and whether one parsed.

    Replies are rolled up to one row per text_id before the join, so the join
    is one-to-one; replies for unknown texts drop out of the left join.
    """
    texts = read_table(spark, tables_dir, "landed_texts").select("text_id")
    per_text = (parsed_replies(spark, tables_dir).groupBy("text_id")
                .agg(F.count(F.lit(1)).alias("replies"),
                     F.max(F.col("status") == PARSED).alias("parsed")))
    j = texts.join(per_text, "text_id", "left")
    return j.select("text_id", F.coalesce("replies", F.lit(0)).alias("replies"),
                    F.coalesce("parsed", F.lit(False)).alias("parsed"))


def gold_normalized_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current extractions per normalized (topic, sentiment)."""
    c = current_extractions(spark, tables_dir)
    return (c.groupBy(normalize_label("topic").alias("topic"),
                      normalize_label("sentiment").alias("sentiment"))
            .agg(F.count(F.lit(1)).alias("texts")))


def _canonical(labels: DataFrame, column: str, extractions: DataFrame) -> DataFrame:
    """``(column, canonical)``: the human label that each of the model's labels stands for."""
    label = F.col(column)
    votes = (extractions.where(label.isNotNull()).select("text_id", column)
             .join(labels.where("is_latest").where(label.isNotNull()).select("text_id", "annotator", label.alias("human")).distinct(), "text_id")
             .groupBy(column, "human").agg(F.count(F.lit(1)).alias("votes")))
    most = votes.groupBy(column).agg(F.min(F.struct(-F.col("votes"), "human")).alias("most")).select(column, "most.human")
    known = labels.select(column).where(label.isNotNull()).distinct().withColumn("known", F.lit(True))
    return most.join(known, column, "left").where("known is null").select(column, F.col("human").alias("canonical"))


def gold_canonical_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current extractions per topic and sentiment, in the annotators' words.

    A normalized model label that annotators use stays.  Any other becomes the human label that annotators gave most often to the
    texts which the model labelled so; the smallest one on a tie.  Each annotator's latest labels of a text count, once each.
    Labels without votes stay as they are.
    """
    extractions = current_extractions(spark, tables_dir).select(
        "text_id", normalize_label("topic").alias("topic"), normalize_label("sentiment").alias("sentiment"))
    rows = read_table(spark, tables_dir, "text_labels")
    last = rows.groupBy("text_id", "annotator").agg(F.max("labeled_at").alias("last"))
    labels = rows.join(last, ["text_id", "annotator"]).withColumn("is_latest", F.col("labeled_at") == F.col("last"))
    # Label pairs are few beside extractions, so they are counted before they are translated.
    counts = extractions.groupBy("topic", "sentiment").agg(F.count(F.lit(1)).alias("texts"))
    for column in ("topic", "sentiment"):
        counts = (counts.join(_canonical(labels, column, extractions), column, "left")
                  .withColumn(column, F.coalesce("canonical", column)).drop("canonical"))
    return counts.groupBy("topic", "sentiment").agg(F.sum("texts").alias("texts"))


def summary_grounding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the distinct words of each current summary its document holds.

    A low ``share`` points to a summary that the model made up.  It is NULL for a summary without words.
    """
    summaries = current_extractions(spark, tables_dir).where(F.col("summary").isNotNull()).select("text_id", distinct_words("summary").alias("said"))
    bodies = read_table(spark, tables_dir, "landed_texts").where(F.col("body").isNotNull()).select("text_id", "body")
    words, found = F.size("said").cast("long"), F.size(F.array_intersect("said", distinct_words("body"))).cast("long")
    return (summaries.join(bodies, "text_id").select("text_id", words.alias("words"), found.alias("found"))
            .withColumn("share", F.try_divide("found", "words")))


def topic_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent normalized topics; the ordering is a top-k, not a sort."""
    c = current_extractions(spark, tables_dir)
    g = (c.select(normalize_label("topic").alias("topic")).where(F.col("topic").isNotNull())
         .groupBy("topic").agg(F.count(F.lit(1)).alias("texts")))
    order = [F.desc("texts"), F.asc("topic")]
    top = g.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "topic", "texts")


def _extractions_with_texts(spark: SparkSession, tables_dir: str, *text_cols: str) -> DataFrame:
    c = current_extractions(spark, tables_dir).select("text_id", "sentiment")
    t = read_table(spark, tables_dir, "landed_texts").select("text_id", *text_cols)
    return c.join(t, "text_id")


def sentiment_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current extractions per source host and normalized sentiment."""
    j = _extractions_with_texts(spark, tables_dir, "source_url")
    return (j.groupBy(url_host("source_url").alias("host"),
                      normalize_label("sentiment").alias("sentiment"))
            .agg(F.count(F.lit(1)).alias("texts")))


def sentiment_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current extractions per UTC landing date and normalized sentiment, with the day's share."""
    j = _extractions_with_texts(spark, tables_dir, "landed_at")
    g = (j.groupBy(utc_date("landed_at").alias("landed_date"),
                   normalize_label("sentiment").alias("sentiment"))
         .agg(F.count(F.lit(1)).alias("texts")))
    return g.withColumn("share", F.col("texts") / F.sum("texts").over(Window.partitionBy("landed_date")))


# --- human labels ------------------------------------------------------------------

def annotator_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One label row per (text_id, annotator): the latest one."""
    labels = read_table(spark, tables_dir, "text_labels")
    return latest_per_key(labels, ["text_id", "annotator"], ["labeled_at"],
                          ["labeled_at", "topic", "sentiment"])


def majority_label(labels: DataFrame, column: str, out: str) -> DataFrame:
    """Per text, the value most annotators gave; no row when the top is tied
    or all values are NULL.

    Votes are first counted per (text, value); the window then ranks at most
    one row per distinct value of a text, never one row per vote.
    """
    votes = (labels.where(F.col(column).isNotNull())
             .groupBy("text_id", F.col(column).alias(out)).agg(F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy("text_id")
    ranked = votes.withColumn("_top", F.max("_n").over(w))
    top = ranked.where(F.col("_n") == F.col("_top"))
    return (top.groupBy("text_id").agg(F.count(F.lit(1)).alias("_k"), F.first(out).alias(out))
            .where(F.col("_k") == 1).select("text_id", out))


def annotator_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement of every annotator pair on the texts both labeled.

    The self-join on text_id matches one row per (text, annotator) on each
    side, so a text contributes at most (annotators of that text)^2 / 2 rows.
    """
    a = annotator_labels(spark, tables_dir).select("text_id", "annotator", "topic", "sentiment")
    l, r = a.alias("l"), a.alias("r")
    pairs = l.join(r, (F.col("l.text_id") == F.col("r.text_id"))
                   & (F.col("l.annotator") < F.col("r.annotator")))
    both = F.col("l.sentiment").isNotNull() & F.col("r.sentiment").isNotNull()
    return (pairs.groupBy(F.col("l.annotator").alias("annotator_a"), F.col("r.annotator").alias("annotator_b"))
            .agg(F.count(F.lit(1)).alias("shared_texts"),
                 F.count_if(F.col("l.topic") == F.col("r.topic")).alias("topic_agree"),
                 F.count_if(both).alias("sentiment_texts"),
                 F.count_if(both & (F.col("l.sentiment") == F.col("r.sentiment"))).alias("sentiment_agree")))


def model_vs_annotator_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per majority human topic: texts compared and how often the model's normalized labels agree."""
    labels = annotator_labels(spark, tables_dir).select(
        "text_id", normalize_label("topic").alias("topic"), normalize_label("sentiment").alias("sentiment"))
    human = (majority_label(labels, "topic", "human_topic")
             .join(majority_label(labels, "sentiment", "human_sentiment"), "text_id", "left"))
    model = current_extractions(spark, tables_dir).select(
        "text_id", normalize_label("topic").alias("m_topic"), normalize_label("sentiment").alias("m_sentiment"))
    j = human.join(model, "text_id")
    has_sent = F.col("human_sentiment").isNotNull()
    return (j.groupBy("human_topic")
            .agg(F.count(F.lit(1)).alias("texts"),
                 F.count_if(F.col("m_topic") == F.col("human_topic")).alias("topic_agree"),
                 F.count_if(has_sent).alias("sentiment_texts"),
                 F.count_if(has_sent & (F.col("m_sentiment") == F.col("human_sentiment")))
                 .alias("sentiment_agree")))


# --- label vocabulary ----------------------------------------------------------------

def parsed_topic_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized topic of every parsed reply (one per reply_id), NULL left out."""
    p = parsed_replies(spark, tables_dir).where(F.col("status") == PARSED)
    return p.select(normalize_label("topic").alias("topic")).where(F.col("topic").isNotNull())


def topic_heavy_hitters_approx(spark: SparkSession, tables_dir: str, support: float = 0.01) -> DataFrame:
    """Topics making up at least ``support`` of parsed replies, with their counts.

    The per-label count is a partial-then-final hash aggregate, so it is exact
    and its state is one row per distinct label per task, the footprint a
    frequent-items sketch would have.  N is a scalar count.
    """
    labels = parsed_topic_labels(spark, tables_dir)
    counts = labels.groupBy("topic").agg(F.count(F.lit(1)).alias("approx_count"))
    n = labels.count()
    return counts.where(F.col("approx_count") >= F.lit(support * n))


def topic_label_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of topic labels linked by edit distance at most one.

    Candidate links come from one-deletion variants (no pairwise comparison of
    the vocabulary), and the clusters are connected components found by
    distributed min-label propagation.
    """
    counts = parsed_topic_labels(spark, tables_dir).groupBy(F.col("topic").alias("label")).agg(
        F.count(F.lit(1)).alias("replies"))
    edges = edit_distance_one_pairs(counts.select("label"), "label")
    comp = connected_components(counts.select(F.col("label").alias("id")), edges)
    return (counts.join(comp, counts["label"] == comp["id"])
            .select("label", F.col("component").alias("cluster"), "replies"))


# Reference SQL (DuckDB dialect) over the raw label table.
ANNOTATOR_AGREEMENT_SQL = """
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY text_id, annotator
                                              ORDER BY labeled_at DESC, topic DESC, sentiment DESC) AS rn
                 FROM text_labels) WHERE rn = 1)
SELECT a.annotator AS annotator_a, b.annotator AS annotator_b, count(*) AS shared_texts,
       count(*) FILTER (WHERE a.topic = b.topic) AS topic_agree,
       count(*) FILTER (WHERE a.sentiment IS NOT NULL AND b.sentiment IS NOT NULL) AS sentiment_texts,
       count(*) FILTER (WHERE a.sentiment = b.sentiment) AS sentiment_agree
FROM l a JOIN l b ON a.text_id = b.text_id AND a.annotator < b.annotator
GROUP BY 1, 2
"""
