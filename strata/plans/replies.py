"""The extraction track: stored model replies to silver records and gold counts.

A reply row is one request to the extraction model.  Deliveries can repeat (the
same ``reply_id`` twice), so every query first keeps one row per reply_id.
Cleaning and parsing are JVM expressions (:mod:`strata.functions.replies`), so
this whole track runs inside whole-stage code generation with no Python on the
executors.

Jobs take the folder of raw tables (``src``) and a lake root (``dst``).  When
``dst`` is omitted they write to a fresh lake under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.replies import (ERROR, EXTRACTION_FIELDS, PARSED, clean_reply,
                                      parse_reply, reply_outcome)
from strata.lake import Lake
from strata.operators.dedupe import latest_per_key, merge_latest
from strata.session import path_exists, work_dir
from strata.sinks.datasets import parquet_sink
from strata.sources.tables import read_table

log = logging.getLogger(__name__)

REPLY_COLUMNS = ("reply_id", "text_id", "model", "requested_at", "attempt")
SILVER_COLUMNS = REPLY_COLUMNS + EXTRACTION_FIELDS
SILVER_SCHEMA = ("reply_id bigint, text_id bigint, model string, requested_at timestamp, "
                 "attempt int, topic string, sentiment string, summary string")

# A later reply for a text replaces an earlier one in the current extractions.
REPLY_ORDER = ("requested_at", "attempt", "reply_id")


def _lake(spark: SparkSession, dst: str | None, name: str) -> Lake:
    return Lake(dst or work_dir(spark, name))


# --- operators ---------------------------------------------------------------

def unique_replies(replies: DataFrame) -> DataFrame:
    """One row per reply_id.

    Repeated deliveries of a reply are identical copies, so a plain
    ``distinct`` keeps one per reply_id.  It runs as a partial-then-final hash
    aggregate; choosing one row per id with ``dropDuplicates`` would need a
    sort-based aggregate because the kept columns include strings.
    """
    return replies.distinct()


def with_parse(replies: DataFrame, column: str = "reply") -> DataFrame:
    """Add ``cleaned``, ``status`` and the extraction fields to each reply."""
    cleaned = clean_reply(column)
    return (replies.withColumn("cleaned", cleaned)
            .withColumn("_p", parse_reply("cleaned", cleaned=True))
            .select("*", *[F.col(f"_p.{c}").alias(c) for c in ("status",) + EXTRACTION_FIELDS])
            .drop("_p"))


def parsed_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct reply with its cleaned text, status and fields."""
    return with_parse(unique_replies(read_table(spark, tables_dir, "model_replies")))


def silver_rows(parsed: DataFrame) -> DataFrame:
    """The silver extraction records: replies that parsed."""
    return parsed.where(F.col("status") == PARSED).select(*SILVER_COLUMNS)


def error_rows(parsed: DataFrame) -> DataFrame:
    """Replies that were not empty and did not parse, with the raw reply."""
    return parsed.where(F.col("status") == ERROR).select("reply_id", "text_id", "reply")


def latest_extractions(silver: DataFrame) -> DataFrame:
    """One extraction per text_id: the latest request, then attempt, then reply_id."""
    cols = ["reply_id", "requested_at", *EXTRACTION_FIELDS]
    return latest_per_key(silver, ["text_id"], REPLY_ORDER, cols).select("text_id", *cols)


def gold_counts(silver: DataFrame, keys=("topic", "sentiment"), out: str = "sentiment_count") -> DataFrame:
    """Rows per exact key pair; NULL is a group of its own."""
    return silver.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


# --- queries over stored replies ------------------------------------------------

def clean_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct reply with white space and a Markdown fence removed."""
    r = unique_replies(read_table(spark, tables_dir, "model_replies"))
    return r.select("reply_id", "text_id", clean_reply("reply").alias("cleaned"))


def drop_empty_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned replies that still hold something to parse."""
    c = clean_replies(spark, tables_dir)
    return c.where(F.length("cleaned") > 0)


def parse_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct reply's status and extracted fields."""
    p = parsed_replies(spark, tables_dir)
    return p.select("reply_id", "text_id", "status", *EXTRACTION_FIELDS)


def reply_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reply outcomes per model, with each outcome's share of the model's replies.

    The share's window runs over the rolled-up rows (models x outcomes), not
    over replies.
    """
    from pyspark.sql import Window

    p = parsed_replies(spark, tables_dir)
    g = (p.groupBy("model", reply_outcome("reply", F.col("status")).alias("outcome"))
         .agg(F.count(F.lit(1)).alias("replies")))
    return g.withColumn("share", F.col("replies") / F.sum("replies").over(Window.partitionBy("model")))


def reply_retry_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per text: requests, parsed replies, first parsed attempt and last request time."""
    p = parsed_replies(spark, tables_dir)
    ok = F.col("status") == PARSED
    return (p.groupBy("text_id")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_if(ok).alias("parsed_replies"),
                 F.min(F.when(ok, F.col("attempt"))).alias("first_parsed_attempt"),
                 F.max("requested_at").alias("last_requested_at")))


# --- jobs ---------------------------------------------------------------------

def replies_to_silver(spark: SparkSession, src: str, dst: str | None = None) -> DataFrame:
    """Load stored replies into silver, quarantining replies that fail to parse.

    Parsed replies replace ``silver/extractions``; malformed ones replace
    ``silver/extraction_errors`` (reply_id and raw reply); empty replies are
    skipped.  Returns the silver dataset read back.
    """
    lake = _lake(spark, dst, "replies_to_silver")
    parsed = parsed_replies(spark, src)
    parquet_sink(silver_rows(parsed), lake.silver_extractions)
    parquet_sink(error_rows(parsed), lake.silver_extraction_errors)
    return spark.read.schema(SILVER_SCHEMA).parquet(lake.silver_extractions)


class MalformedReplyError(RuntimeError):
    """A strict load met a reply that is neither empty nor one JSON object."""


def strict_load(replies: DataFrame, dst: str) -> DataFrame | None:
    """Load replies into silver only when every non-empty reply parses.

    All replies are checked in one aggregate pass before anything is written,
    so a failure leaves the previous silver dataset untouched.  When no reply
    is usable nothing is written.  Returns the written silver dataset, or None
    when nothing was written.
    """
    spark, path = replies.sparkSession, Lake(dst).silver_extractions
    parsed = with_parse(unique_replies(replies))
    check = parsed.agg(F.count_if(F.col("status") == ERROR).alias("errors"),
                       F.min(F.when(F.col("status") == ERROR, F.col("reply_id"))).alias("first_error"),
                       F.count_if(F.col("status") == PARSED).alias("usable")).first()
    if check["errors"]:
        raise MalformedReplyError(
            f"{check['errors']} malformed replies, for example reply_id {check['first_error']}")
    if not check["usable"]:
        log.warning("no usable replies; silver left as it is")
        return None
    parquet_sink(silver_rows(parsed), path)
    return spark.read.schema(SILVER_SCHEMA).parquet(path)


def replies_to_silver_strict(spark: SparkSession, src: str, dst: str) -> DataFrame | None:
    """:func:`strict_load` of the stored replies."""
    return strict_load(read_table(spark, src, "model_replies"), dst)


def silver_to_gold(spark: SparkSession, lake_root: str) -> DataFrame:
    """Replace ``gold/insights`` with extraction counts per exact (topic, sentiment)."""
    lake = Lake(lake_root)
    silver = spark.read.schema(SILVER_SCHEMA).parquet(lake.silver_extractions)
    parquet_sink(gold_counts(silver.select("topic", "sentiment")), lake.gold_insights)
    return spark.read.parquet(lake.gold_insights)


def replies_to_gold(spark: SparkSession, src: str, dst: str | None = None) -> DataFrame:
    """The two batch jobs in order: replies to silver, then silver to gold."""
    lake = _lake(spark, dst, "replies_to_gold")
    replies_to_silver(spark, src, lake.root)
    return silver_to_gold(spark, lake.root)


def latest_extraction_per_text(spark: SparkSession, src: str, dst: str | None = None) -> DataFrame:
    """Current extraction per text, merged into ``silver/current_extractions``."""
    lake = _lake(spark, dst, "latest_extraction_per_text")
    return merge_extractions(spark, silver_rows(parsed_replies(spark, src)), lake.root)


def merge_extractions(spark: SparkSession, incoming_silver: DataFrame, lake_root: str) -> DataFrame:
    """Merge keeping the full reply order (requested_at, attempt, reply_id).

    The current table stores ``attempt`` next to the fields, so the merge order
    is exactly the order that picks a text's latest reply.
    """
    path = Lake(lake_root).silver_current_extractions
    keep = ["text_id", "reply_id", "requested_at", "attempt", *EXTRACTION_FIELDS]
    current = spark.read.parquet(path).select(*keep) if path_exists(spark, path) else None
    incoming = incoming_silver.select(*keep)
    merged = merge_latest(current, incoming, ["text_id"], REPLY_ORDER)
    if current is not None:
        merged = merged.checkpoint(eager=True)
    parquet_sink(merged.select(*keep), path)
    return (spark.read.parquet(path)
            .select("text_id", "reply_id", "requested_at", *EXTRACTION_FIELDS))


# --- SQL over the lake -----------------------------------------------------------

def register_lake_tables(spark: SparkSession, lake_root: str, datasets=None) -> list[str]:
    """Register the lake's datasets as temporary views named after them
    (``gold_insights``, ``silver_extractions``, ...).  Missing datasets are skipped."""
    from strata.lake import DATASETS

    lake = Lake(lake_root)
    names = []
    for name in datasets or DATASETS:
        if path_exists(spark, lake.path(name)):
            spark.read.parquet(lake.path(name)).createOrReplaceTempView(name)
            names.append(name)
    return names


def gold_sql(spark: SparkSession, lake_root: str, query: str, args: dict | None = None) -> DataFrame:
    """Run standard SQL over the lake's datasets, registered as named tables."""
    register_lake_tables(spark, lake_root)
    return spark.sql(query, args or None)


# Each sentiment's share within its topic, over the gold table.
TOPIC_SHARE_SQL = """
SELECT topic, sentiment, sentiment_count,
       SUM(sentiment_count) OVER (PARTITION BY topic) AS topic_total,
       sentiment_count / SUM(sentiment_count) OVER (PARTITION BY topic) AS share
FROM gold_insights
"""

# Row counts of the layers an analyst most often starts from.
LAYER_SIZES_SQL = """
SELECT 'silver_extractions' AS dataset, COUNT(*) AS rows FROM silver_extractions
UNION ALL SELECT 'silver_extraction_errors', COUNT(*) FROM silver_extraction_errors
UNION ALL SELECT 'gold_insights', COUNT(*) FROM gold_insights
UNION ALL SELECT 'silver_trips', COUNT(*) FROM silver_trips
"""


def gold_sql_topic_share(spark: SparkSession, src: str, dst: str | None = None) -> DataFrame:
    """Build silver and gold, then each sentiment's share of its topic in SQL over the gold table."""
    lake = _lake(spark, dst, "gold_sql_topic_share")
    replies_to_gold(spark, src, lake.root)
    return gold_sql(spark, lake.root, TOPIC_SHARE_SQL)


def gold_sql_adhoc(spark: SparkSession, src: str, dst: str | None = None,
                   query: str = LAYER_SIZES_SQL) -> DataFrame:
    """Build silver and gold from the raw tables, then run an analyst's SQL."""
    from strata.plans.trip_jobs import trips_to_silver

    lake = _lake(spark, dst, "gold_sql_adhoc")
    replies_to_gold(spark, src, lake.root)
    trips_to_silver(spark, src, lake.root)
    return gold_sql(spark, lake.root, query)

