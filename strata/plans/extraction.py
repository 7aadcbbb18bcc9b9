"""Model extraction: documents to silver records and gold counts.

The model is called exactly once per document per run: replies are written to
``bronze/replies`` by a single action and everything after reads them from
there.  Parsing then runs in the JVM, and silver is replaced only after every
saved reply parsed, so a bad reply leaves the previous silver untouched.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.html import html_to_text
from strata.functions.replies import ERROR, EXTRACTION_FIELDS, PARSED
from strata.functions.text import concat_lines, drop_blank_lines
from strata.lake import Lake
from strata.operators.dedupe import latest_per_key
from strata.operators.model import Backend, llm_generate, recorded_answers, spread
from strata.plans.replies import REPLY_ORDER, MalformedReplyError, gold_counts, parsed_replies, with_parse
from strata.plans.texts import prompt_for
from strata.session import path_exists, work_dir
from strata.sinks.datasets import parquet_sink
from strata.sources.tables import read_table

log = logging.getLogger(__name__)


def page_documents(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """``(key, text)`` for pages with HTML: visible text, blank lines dropped,
    then line feeds removed, as the extraction step reads a document."""
    p = spread(pages.where(F.col(html).isNotNull()).select(key, html))
    return p.select(key, concat_lines(drop_blank_lines(html_to_text(html))).alias("text"))


def text_to_silver(spark: SparkSession, documents: DataFrame, dst: str, backend: Backend | None,
                   key: str = "text_id", text: str = "body", partitions: int | None = None,
                   on_error: str = "fail", recorded: DataFrame | None = None) -> DataFrame:
    """Extract topic, sentiment and summary from every document with text.

    1. Prompt: fixed instructions followed by the document, line breaks removed.
    2. Call the model once per document and save ``(key, reply, error)`` to
       ``bronze/replies`` (the only action that calls the model).
    3. Clean and parse the saved replies.  With ``on_error="fail"`` any failed
       call or non-empty reply that does not parse raises before silver is
       touched.  With ``"keep"`` such rows replace
       ``silver/extraction_errors`` and the rest go on.
    4. Replace ``silver/extractions`` with ``(key, topic, sentiment, summary)``.
       Empty replies are skipped; if no reply is usable, silver stays as it is.

    With ``recorded``, one ``(key, reply)`` per document, the model is a player of these recordings; a document
    without one gets an empty reply.
    """
    lake = Lake(dst)
    docs = documents.where(F.col(text).isNotNull()).select(
        key, prompt_for(concat_lines(text)).alias("prompt"))
    if recorded is not None:
        docs = docs.join(recorded.select(key, "reply"), key, "left").select(key, F.coalesce("reply", F.lit("")).alias("prompt"))
        backend = recorded_answers
    replies = llm_generate(docs, backend, partitions=partitions, on_error=on_error)
    if on_error == "fail":
        replies = replies.withColumn("error", F.lit(None).cast("string"))
    parquet_sink(replies.select(key, "reply", "error"), lake.bronze_replies)
    parsed = with_parse(spark.read.parquet(lake.bronze_replies))
    failed = F.col("error").isNotNull() | (F.col("status") == ERROR)
    if on_error == "fail":
        check = parsed.agg(F.count_if(failed).alias("errors"),
                           F.min(F.when(failed, F.col(key))).alias("first")).first()
        if check["errors"]:
            raise MalformedReplyError(
                f"{check['errors']} replies did not parse, for example {key} {check['first']}")
    else:
        parquet_sink(parsed.where(failed).select(key, "reply", "error"), lake.silver_extraction_errors)
    usable = parsed.where((F.col("status") == PARSED) & ~failed).select(key, *EXTRACTION_FIELDS)
    if not (path_exists(spark, lake.silver_extractions) and usable.isEmpty()):
        parquet_sink(usable, lake.silver_extractions)
    return spark.read.parquet(lake.silver_extractions)


def text_to_silver_replayed(spark: SparkSession, src: str, dst: str | None = None) -> DataFrame:
    """Extract every landed text from stored replies: its latest one that parses.

    Rebuilds silver after a change of the cleaning or parsing rules without asking the model again.
    """
    texts = (read_table(spark, src, "landed_texts").where(F.col("body").isNotNull())
             .select("text_id", "body").dropDuplicates(["text_id"]))
    recorded = latest_per_key(parsed_replies(spark, src).where(F.col("status") == PARSED), ["text_id"], REPLY_ORDER, [*REPLY_ORDER, "reply"])
    return text_to_silver(spark, texts, dst or work_dir(spark, "text_to_silver_replayed"), None, recorded=recorded)


def silver_extractions_to_gold(spark: SparkSession, dst: str) -> DataFrame:
    """Replace ``gold/insights`` with counts per exact (topic, sentiment)."""
    lake = Lake(dst)
    silver = spark.read.parquet(lake.silver_extractions).select("topic", "sentiment")
    parquet_sink(gold_counts(silver), lake.gold_insights)
    return spark.read.parquet(lake.gold_insights)


def documents_to_gold(spark: SparkSession, documents: DataFrame, dst: str, backend: Backend,
                      key: str, text: str = "text") -> DataFrame:
    """Extraction into silver followed by the gold counts."""
    text_to_silver(spark, documents, dst, backend, key=key, text=text)
    return silver_extractions_to_gold(spark, dst)
