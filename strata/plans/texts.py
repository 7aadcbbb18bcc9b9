"""The text track before the model: landed texts, web pages and the crawl queue.

Text cleanup runs as JVM expressions (:mod:`strata.functions.text`); only HTML
parsing runs Python, as a vectorized UDF over Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.html import html_to_text
from strata.functions.text import (char_count, concat_lines, drop_blank_lines, mojibake_count,
                                   non_blank_line_count, repair_mojibake, strip_ws, url_host,
                                   word_count)
from strata.lake import Lake
from strata.operators.dedupe import duplicate_groups
from strata.operators.model import spread
from strata.session import work_dir
from strata.sinks.datasets import parquet_sink
from strata.sinks.objects import write_object_files
from strata.sources.objects import read_object_files
from strata.sources.tables import read_table
from strata.sources.web import FetchLimits, http_fetch, replay_fetch, urllib_transport

# Instructions put before every document: ask for one JSON object with a
# topic, a sentiment and a one-sentence summary, and nothing else.
PROMPT_INSTRUCTIONS = (
    "Read the document below and describe it as a single JSON object with exactly three keys: "
    '"topic" (the main subject in one or two words), "sentiment" (negative, neutral or positive) '
    'and "summary" (one sentence). Answer with the JSON object only, for example '
    '{"topic": "travel", "sentiment": "positive", "summary": "A short trip report."}, '
    "and nothing else.\n\nDocument:\n"
)


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_texts")


def concat_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed text with its lines joined with no separator."""
    return _texts(spark, tables_dir).select("text_id", concat_lines("body").alias("text"))


def drop_blank_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed text without its empty and white-space-only lines."""
    return _texts(spark, tables_dir).select("text_id", drop_blank_lines("body").alias("text"))


def landed_text_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters, non-blank lines and words of every landed text."""
    t = _texts(spark, tables_dir)
    return t.select("text_id", char_count("body").alias("chars"),
                    non_blank_line_count("body").alias("lines"), word_count("body").alias("words"))


def mojibake_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts holding UTF-8 read as Latin-1, with the repaired body."""
    t = _texts(spark, tables_dir).select("text_id", "body", mojibake_count("body").alias("occurrences"))
    return (t.where(F.col("occurrences") > 0)
            .select("text_id", "occurrences", repair_mojibake("body").alias("repaired")))


def preview_texts(spark: SparkSession, tables_dir: str, n: int = 20, chars: int = 200) -> DataFrame:
    """The n texts with the smallest ids and their first characters (a top-n, not a sort)."""
    t = _texts(spark, tables_dir).select("text_id", "object_key", "body")
    return (t.orderBy("text_id").limit(n)
            .select("text_id", "object_key", F.substring("body", 1, chars).alias("preview")))


def build_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extraction prompt of every text with a body: instructions, then the
    document with its line breaks removed, whole."""
    t = _texts(spark, tables_dir).where(F.col("body").isNotNull())
    return t.select("text_id", prompt_for(concat_lines("body")).alias("prompt"))


def prompt_for(document) -> F.Column:
    """The extraction prompt: fixed instructions followed by the document."""
    return F.concat(F.lit(PROMPT_INSTRUCTIONS), document)


def duplicate_texts_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies shared by two or more texts, with the ids holding them."""
    t = _texts(spark, tables_dir).where(F.length("body") > 0)
    g = duplicate_groups(t, "text_id", "body")
    return g.select(F.col("canonical").alias("canonical_text_id"), "copies",
                    F.col("ids").alias("text_ids"))


def bronze_text_files_roundtrip(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land every text as its own object file, then read the folder back whole."""
    root = root or f"{work_dir(spark, 'bronze_text_files')}/bronze/texts"
    t = spread(_texts(spark, tables_dir).select("object_key", "body"))
    written = write_object_files(t, root, "object_key", "body")
    written.agg(F.count(F.lit(1))).collect()
    return read_object_files(spark, root)


# --- web pages ------------------------------------------------------------------------

def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of every stored page with HTML."""
    p = read_table(spark, tables_dir, "web_pages").where(F.col("html").isNotNull())
    return spread(p.select("page_id", "html")).select("page_id", html_to_text("html").alias("text"))


def page_refetch_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For URLs fetched successfully twice or more, whether the visible text changed.

    URLs with one good fetch are dropped with a semi-join before any HTML is
    parsed, so Python only sees pages that are compared.  Texts are compared
    by SHA-256 digest.
    """
    p = (read_table(spark, tables_dir, "web_pages")
         .where((F.col("http_status") == 200) & F.col("html").isNotNull())
         .select("url", "fetched_at", "html"))
    multi = p.groupBy("url").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("url")
    texts = p.join(multi, "url", "left_semi").withColumn("_d", F.sha2(html_to_text("html"), 256))
    g = (texts.groupBy("url")
         .agg(F.count(F.lit(1)).alias("fetches"), F.countDistinct("_d").alias("distinct_texts"),
              F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at")))
    return g.select("url", "fetches", "distinct_texts", (F.col("distinct_texts") > 1).alias("changed"),
                    "first_fetched_at", "last_fetched_at")


# --- crawl queue ------------------------------------------------------------------------

def crawl_queue_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct trimmed queue URLs with request counts, first request and top priority."""
    q = read_table(spark, tables_dir, "crawl_queue").withColumn("url", strip_ws("url"))
    return (q.where(F.length("url") > 0).groupBy("url")
            .agg(F.count(F.lit(1)).alias("requests"), F.min("queued_at").alias("first_queued_at"),
                 F.max("priority").alias("max_priority")))


def distinct_urls_per_host_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Requests and a HyperLogLog++ estimate of distinct URLs per host."""
    q = read_table(spark, tables_dir, "crawl_queue").withColumn("url", strip_ws("url"))
    return (q.where(F.length("url") > 0).groupBy(url_host("url").alias("host"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.approx_count_distinct("url", rsd).alias("distinct_urls_approx")))


def fetch_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every queued request answered from the stored responses."""
    q = read_table(spark, tables_dir, "crawl_queue").select("url_id", "url")
    pages = read_table(spark, tables_dir, "web_pages")
    return replay_fetch(q, pages).select("url_id", "url", "status", "html", "error")


def fetch_failures_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, failures and failure rate per URL host over the replayed fetches."""
    q = read_table(spark, tables_dir, "crawl_queue").select("url")
    pages = read_table(spark, tables_dir, "web_pages")  # whether there is HTML is enough here, so none is shuffled
    f = replay_fetch(q, pages.withColumn("html", F.when(F.col("html").isNotNull(), F.lit("")))).select("url", "error")
    g = (f.groupBy(url_host("url").alias("host"))
         .agg(F.count(F.lit(1)).alias("requests"), F.count("error").alias("failures")))
    return g.withColumn("failure_rate", F.col("failures") / F.col("requests"))


def pages_to_bronze(spark: SparkSession, src: str, dst: str | None = None,
                    transport: Callable[[], Callable] | None = None, connections: int = 64,
                    limits: FetchLimits = FetchLimits()) -> DataFrame:
    """Fetch each distinct queued URL once, land the clean page texts in bronze.

    With a ``transport`` (see :func:`strata.sources.web.http_fetch`) pages come live over at
    most ``connections`` connections, within ``limits`` for each host, and have no page_id; without one, stored responses answer.
    The responses are saved before anything reads them, so no URL is fetched for a second time.

    Successful fetches replace ``bronze/documents`` as ``(url, page_id, text)``;
    failed URLs and their errors replace ``reports/fetch_failures``.  When no
    fetch succeeds the previous bronze data stays.  Whether a fetch succeeded
    is known before any HTML is parsed, so that check costs no Python.
    """
    lake = Lake(dst or work_dir(spark, "pages_to_bronze"))
    urls = (read_table(spark, src, "crawl_queue").select("url")
            .where(F.length("url") > 0).distinct())
    if transport is None:
        fetched = replay_fetch(urls, read_table(spark, src, "web_pages"))
    else:
        fetched = http_fetch(urls, transport, partitions=connections, limits=limits).withColumn("page_id", F.lit(None).cast("bigint"))
    responses = work_dir(spark, "responses")
    fetched.select("url", "page_id", "html", "error").write.parquet(responses)
    fetched = spark.read.parquet(responses)
    parquet_sink(fetched.where(F.col("error").isNotNull()).select("url", "error"), lake.reports_fetch_failures)
    ok = fetched.where(F.col("error").isNull())
    if ok.isEmpty():
        return spark.read.parquet(lake.bronze_documents) if _exists(spark, lake.bronze_documents) else \
            spark.createDataFrame([], "url string, page_id bigint, text string")
    texts = spread(ok.select("url", "page_id", "html")).select("url", "page_id", drop_blank_lines(html_to_text("html")).alias("text"))
    parquet_sink(texts, lake.bronze_documents)
    return spark.read.parquet(lake.bronze_documents)


def live_pages_to_bronze(spark: SparkSession, src: str, dst: str | None = None) -> DataFrame:
    """:func:`pages_to_bronze` from the live web; returns the landed pages."""
    return pages_to_bronze(spark, src, dst, urllib_transport)


def _exists(spark: SparkSession, path: str) -> bool:
    from strata.session import path_exists

    return path_exists(spark, path)


def near_duplicate_texts(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of landed texts whose 5-word shingle sets have Jaccard index at
    least ``threshold`` (MinHash banding; see :mod:`strata.operators.similarity`)."""
    from strata.operators.similarity import near_duplicate_pairs

    t = _texts(spark, tables_dir).where(F.col("body").isNotNull()).select("text_id", "body")
    return near_duplicate_pairs(t, "text_id", "body", threshold=threshold)


# Reference SQL (DuckDB dialect) over the raw tables, stating what the queries
# above return.  Unicode white space is spelled out as in Python's str.strip().
_WS_RE2 = r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

CRAWL_QUEUE_DEDUPE_SQL = f"""
WITH q AS (SELECT regexp_replace(url, '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g') AS url, queued_at, priority
           FROM crawl_queue)
SELECT url, count(*) AS requests, min(queued_at) AS first_queued_at, max(priority) AS max_priority
FROM q WHERE url IS NOT NULL AND url <> '' GROUP BY url
"""

FETCH_PAGES_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
                 FROM web_pages WHERE url IS NOT NULL) WHERE rn = 1)
SELECT q.url_id, q.url, l.http_status AS status,
       CASE WHEN l.http_status BETWEEN 200 AND 299 THEN l.html END AS html,
       CASE WHEN l.http_status IS NULL THEN 'no_response'
            WHEN l.http_status NOT BETWEEN 200 AND 299 THEN 'http_' || l.http_status
            WHEN l.html IS NULL THEN 'empty_body' END AS error
FROM crawl_queue q LEFT JOIN latest l ON l.url = q.url
"""

FETCH_FAILURES_BY_HOST_SQL = f"""
WITH f AS ({FETCH_PAGES_SQL}),
h AS (SELECT CASE WHEN strpos(url, '://') > 0
                  THEN lower(regexp_extract(url, '://([^/]*)', 1)) END AS host, error FROM f)
SELECT host, count(*) AS requests, count(error) AS failures, count(error) / count(*) AS failure_rate
FROM h GROUP BY host
"""

DUPLICATE_TEXTS_EXACT_SQL = """
SELECT min(text_id) AS canonical_text_id, count(*) AS copies, list_sort(list(text_id)) AS text_ids
FROM landed_texts WHERE body IS NOT NULL AND body <> '' GROUP BY body HAVING count(*) >= 2
"""

PREVIEW_TEXTS_SQL = """
SELECT text_id, object_key, left(body, 200) AS preview FROM landed_texts ORDER BY text_id LIMIT 20
"""

BUILD_PROMPTS_SQL = """
SELECT text_id, $instructions || replace(replace(body, chr(13), ''), chr(10), '') AS prompt
FROM landed_texts WHERE body IS NOT NULL
"""
