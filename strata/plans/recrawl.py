"""One current extraction per URL while its pages are fetched again and again.

Most refetched pages still say the same.  The text that each URL last had is remembered
by its digest, and only pages with another one go to the model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.html import html_to_text
from strata.functions.replies import ERROR, EXTRACTION_FIELDS
from strata.functions.text import concat_lines, drop_blank_lines, url_host
from strata.lake import Lake
from strata.operators.model import Backend, llm_generate, spread
from strata.plans.replies import MalformedReplyError, with_parse
from strata.plans.texts import prompt_for
from strata.session import path_exists, work_dir
from strata.sinks.partitions import finish_replacements, in_partitions, replace_partitions

# URLs are filed by their host, so a crawl of a few sites rewrites few partitions.
SITES = 256
SCHEMA = ("url string, page_id bigint, fetched_at timestamp, text_since timestamp, digest string, topic string, "
          "sentiment string, summary string, site int")
RESULT = ["url", "page_id", "text_since", *EXTRACTION_FIELDS]


def _stored(spark: SparkSession, path: str) -> DataFrame:
    finish_replacements(spark, path)
    return spark.read.schema(SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], SCHEMA)


def recrawl_to_silver(spark: SparkSession, pages: DataFrame, dst: str, backend: Backend) -> DataFrame:
    """Merge fetched pages into ``silver/page_extractions``, one row per URL for its latest page.

    Fetches that failed change nothing, and so do pages that are not later than the one already stored for their URL: a
    run may be given old pages again.  A URL's text is what its page shows, without markup; ``text_since`` tells since which fetch
    it has been the same.  The model is asked once for each URL whose latest text differs from the one before.  Its replies
    are saved in ``bronze/page_replies`` before they are parsed, and one that does not parse stops the run before
    silver changes.  Returns the whole table.
    """
    lake = Lake(dst)
    path = lake.silver_page_extractions
    work = work_dir(spark, "recrawl")
    site = F.pmod(F.xxhash64(F.coalesce(url_host("url"), F.lit(""))), F.lit(SITES)).cast("int")
    good = (pages.where(F.col("http_status").between(200, 299) & F.col("html").isNotNull() & F.col("url").isNotNull())
            .select("url", "page_id", "fetched_at", "html").withColumn("site", site))
    sites = [number for number, in good.select("site").distinct().collect()]
    stored = in_partitions(_stored(spark, path), "site", sites)

    seen = stored.select("url", F.struct("fetched_at", "page_id").alias("seen"))
    fresh = (good.join(seen, "url", "left")
             .where(F.col("seen").isNull() | (F.struct("fetched_at", "page_id") > F.col("seen"))).drop("seen"))
    text = concat_lines(drop_blank_lines(html_to_text("html")))
    spread(fresh).select("url", "page_id", "fetched_at", "site", text.alias("text")).write.parquet(f"{work}/texts")
    texts = spark.read.parquet(f"{work}/texts").withColumn("digest", F.sha2("text", 256))

    # Each URL's texts in order, beginning with the stored one; only digests are sorted.
    steps = (texts.select("url", "page_id", "fetched_at", "site", "digest", F.col("fetched_at").alias("since"), F.lit(True).alias("is_new"))
             .unionByName(stored.select("url", "page_id", "fetched_at", "site", "digest", F.col("text_since").alias("since"), F.lit(False).alias("is_new"))))
    order = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    begins = F.coalesce(F.col("digest") != F.lag("digest").over(order), F.lit(True))
    last = F.max(F.struct("fetched_at", "page_id", "site", "digest", "is_new"))
    began = F.max(F.when(F.col("begins"), F.struct("since", "is_new")))
    latest = (steps.withColumn("begins", begins).groupBy("url").agg(last.alias("last"), began.alias("began"))
              .where("last.is_new").select("url", "last.page_id", "last.fetched_at", "last.site", "last.digest",
                                           F.col("began.since").alias("text_since"), F.col("began.is_new").alias("changed")))
    latest.write.parquet(f"{work}/latest")
    latest = spark.read.parquet(f"{work}/latest")

    asked = latest.where("changed").select("url", "page_id").join(texts.select("url", "page_id", "text"), ["url", "page_id"]).dropDuplicates(["url"])
    replies = llm_generate(asked.select("url", "page_id", prompt_for(F.col("text")).alias("prompt")), backend)
    saved = f"{lake.bronze_page_replies}/{work.rsplit('/', 1)[-1]}"
    replies.select("url", "page_id", "reply").write.parquet(saved)
    parsed = with_parse(spark.read.schema("url string, page_id bigint, reply string").parquet(saved))
    failed = parsed.where(F.col("status") == ERROR).agg(F.count(F.lit(1)), F.min("url")).first()
    if failed[0]:
        raise MalformedReplyError(f"{failed[0]} replies did not parse, for example that for {failed[1]}")

    fields = [F.when(F.col("changed"), F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in EXTRACTION_FIELDS]
    merged = (latest.alias("latest").join(parsed.select("url", *EXTRACTION_FIELDS).alias("new"), "url", "left")
              .join(stored.select("url", *EXTRACTION_FIELDS).alias("old"), "url", "left")
              .select("url", "latest.page_id", "latest.fetched_at", "text_since", "latest.digest", *fields, "latest.site"))
    kept = stored.join(latest.select("url"), "url", "left_anti").select(*merged.columns)
    if sites:
        replace_partitions(merged.unionByName(kept), path, "site", sites)
    return _stored(spark, path).select(*RESULT)
