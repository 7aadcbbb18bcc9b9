"""Streaming versions of the trip, reply and extraction loads.

All jobs read a landing folder of Parquet files as a file stream, keep their
progress in a checkpoint under the lake (shared storage) and run with
``trigger(availableNow=True)``: each run takes what landed since the previous
one and stops.  Restarting after a failure replays at most the uncommitted
batch, and every sink here is idempotent for a replayed batch.

Stateful operators keep one entry per key for as long as the stream lives,
since no row may be dropped as late.  At scale that state belongs in the
RocksDB state store, which these jobs select when the session has not chosen
a provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.replies import ERROR, EXTRACTION_FIELDS, PARSED
from strata.functions.text import concat_lines
from strata.lake import Lake
from strata.operators.dedupe import latest_per_key
from strata.operators.model import Backend, llm_generate
from strata.plans.replies import SILVER_COLUMNS, gold_counts, with_parse
from strata.plans.texts import prompt_for
from strata.session import path_exists
from strata.sinks.datasets import parquet_sink
from strata.sources.tables import SCHEMAS, TRIP_COLUMNS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Select the RocksDB state store unless a provider was configured."""
    current = spark.conf.get(_PROVIDER, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_PROVIDER, ROCKSDB)


def _checkpoint(lake: Lake, name: str, given: str | None) -> str:
    return given or f"{lake.root}/_checkpoints/{name}"


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def stream_table(spark: SparkSession, landing: str, table: str, files_per_batch: int = 100) -> DataFrame:
    """A landing folder of Parquet files of ``table`` (declared schema) as a stream."""
    return (spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def _batch_writer(path: str):
    """foreachBatch function writing each batch to ``path/batch_id=N``.

    Overwriting that one folder makes a replayed batch replace its own output.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        parquet_sink(batch, f"{path}/batch_id={batch_id}")

    return write


# --- trips ---------------------------------------------------------------------------------

def dedupe_trip_stream(spark: SparkSession, landing: str, lake_root: str,
                       checkpoint: str | None = None) -> None:
    """Pass on the first arrival of each trip_id.

    A streaming aggregate keeps the first row of each trip_id and the times of the
    first and the latest batch that held the trip.  The two are equal only in the batch
    that brings a new trip, so later corrections emit nothing.  Of several rows in that
    batch, the smallest by (ingested_at, source_file) counts as the first.
    """
    lake = Lake(lake_root)
    use_rocksdb_state(spark)
    rest = [c for c in TRIP_COLUMNS if c not in ("trip_id", "ingested_at", "source_file")]
    first = (stream_table(spark, landing, "trips").withColumn("_batch", F.current_timestamp()).groupBy("trip_id")
             .agg(F.min(F.struct("_batch", "ingested_at", "source_file", *rest)).alias("_r"), F.max("_batch").alias("_latest"))
             .where(F.col("_r._batch") == F.col("_latest")).select("trip_id", "_r.*").drop("_batch"))
    _run(first.writeStream.outputMode("update").foreachBatch(_batch_writer(lake.silver_trips_first)),
         _checkpoint(lake, "trips_stream_dedupe", checkpoint))


def first_arrivals(spark: SparkSession, lake_root: str) -> DataFrame:
    """The deduplicated trip feed, one row per trip_id."""
    return spark.read.parquet(Lake(lake_root).silver_trips_first).select(*TRIP_COLUMNS)


def zone_window_counts_stream(spark: SparkSession, landing: str, lake_root: str,
                              minutes: int = 15, checkpoint: str | None = None) -> None:
    """Rows per pickup zone and event-time window, updated as rows arrive.

    There is no watermark, because rows may arrive weeks after pickup and none
    may be dropped; the state is one count per (window, zone).
    """
    lake = Lake(lake_root)
    use_rocksdb_state(spark)
    counts = (stream_table(spark, landing, "trips")
              .groupBy(F.window("pickup_datetime", f"{minutes} minutes").start.alias("window_start"),
                       "pickup_zone_id")
              .agg(F.count(F.lit(1)).alias("rows")))
    _run(counts.writeStream.outputMode("update").foreachBatch(_batch_writer(lake.gold_zone_windows)),
         _checkpoint(lake, "trips_stream_zone_windows", checkpoint))


def zone_window_counts(spark: SparkSession, lake_root: str) -> DataFrame:
    """Current counts: per (window, zone) the value from the latest batch."""
    out = spark.read.parquet(Lake(lake_root).gold_zone_windows)
    return latest_per_key(out, ["window_start", "pickup_zone_id"], ["batch_id"], ["rows"])


# --- replies -----------------------------------------------------------------------------

def replies_stream_to_silver(spark: SparkSession, landing: str, lake_root: str,
                             checkpoint: str | None = None) -> None:
    """Parse replies as they arrive into ``silver/reply_outcomes``.

    Repeated deliveries of a reply_id are dropped by a streaming dedupe on the
    id.  Parsed and malformed replies go to one Parquet sink partitioned by
    status, whose commit log gives exactly-once output; empty replies are
    skipped.  :func:`stream_silver` and :func:`stream_errors` read it.
    """
    lake = Lake(lake_root)
    use_rocksdb_state(spark)
    replies = stream_table(spark, landing, "model_replies").dropDuplicates(["reply_id"])
    p = with_parse(replies).where(F.col("status").isin(PARSED, ERROR))
    out = p.select(*SILVER_COLUMNS, F.when(F.col("status") == ERROR, F.col("reply")).alias("reply"), "status")
    _run(out.writeStream.format("parquet").outputMode("append").partitionBy("status")
         .option("path", lake.silver_reply_outcomes),
         _checkpoint(lake, "replies_stream_to_silver", checkpoint))


def stream_silver(spark: SparkSession, lake_root: str) -> DataFrame:
    """Parsed replies loaded by :func:`replies_stream_to_silver`."""
    out = spark.read.parquet(Lake(lake_root).silver_reply_outcomes)
    return out.where(F.col("status") == PARSED).select(*SILVER_COLUMNS)


def stream_errors(spark: SparkSession, lake_root: str) -> DataFrame:
    """Malformed replies quarantined by :func:`replies_stream_to_silver`."""
    out = spark.read.parquet(Lake(lake_root).silver_reply_outcomes)
    return out.where(F.col("status") == ERROR).select("reply_id", "text_id", "reply")


def gold_counts_stream(spark: SparkSession, lake_root: str, checkpoint: str | None = None) -> None:
    """Keep ``gold/insights_stream`` equal to the gold counts of all silver rows.

    Silver rows are read as a stream from the silver sink (committed files
    only); the count per (topic, sentiment) is streaming state, and after each
    batch the complete, small gold table is republished.
    """
    lake = Lake(lake_root)
    use_rocksdb_state(spark)
    silver = (spark.readStream.schema(_OUTCOME_SCHEMA).parquet(lake.silver_reply_outcomes)
              .where(F.col("status") == PARSED))
    counts = gold_counts(silver)

    def publish(batch: DataFrame, batch_id: int) -> None:
        parquet_sink(batch, lake.gold_insights_stream)

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish),
         _checkpoint(lake, "gold_counts_stream", checkpoint))


_OUTCOME_SCHEMA = ("reply_id bigint, text_id bigint, model string, requested_at timestamp, attempt int, "
                   "topic string, sentiment string, summary string, reply string, status string")


# --- extraction ---------------------------------------------------------------------------

def extract_text_stream(spark: SparkSession, landing: str, lake_root: str, backend: Backend,
                        checkpoint: str | None = None) -> None:
    """Send newly landed texts to the model and load the extractions.

    A streaming dedupe on text_id (kept in the state store) passes each text
    on in exactly one batch.  For that batch, texts whose reply is already in
    the batch's folder (a replay after a failure) are skipped, so no text is
    sent twice; new replies are appended to ``bronze/replies_stream/batch_id=N``;
    then the batch's saved replies are parsed and replace
    ``silver/extractions_stream/batch_id=N``.  Per batch the work is
    proportional to the batch, not to everything answered so far.  Failed calls
    and malformed replies are listed in ``silver/extraction_errors_stream/batch_id=N``.
    """
    lake = Lake(lake_root)
    use_rocksdb_state(spark)
    replies_root = lake.bronze_replies_stream
    silver_root = lake.silver_extractions_stream
    texts = (stream_table(spark, landing, "landed_texts").where(F.col("body").isNotNull())
             .dropDuplicates(["text_id"]))

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        saved = s.read.schema("text_id bigint, reply string, error string")
        folder = f"{replies_root}/batch_id={batch_id}"
        docs = batch.select("text_id", prompt_for(concat_lines("body")).alias("prompt"))
        if path_exists(s, folder):
            docs = docs.join(saved.parquet(folder).select("text_id"), "text_id", "left_anti")
        (llm_generate(docs, backend, on_error="keep").select("text_id", "reply", "error")
         .write.mode("append").parquet(folder))
        parsed = with_parse(saved.parquet(folder))
        failed = F.col("error").isNotNull() | (F.col("status") == ERROR)
        parquet_sink(parsed.where((F.col("status") == PARSED) & ~failed).select("text_id", *EXTRACTION_FIELDS),
                     f"{silver_root}/batch_id={batch_id}")
        parquet_sink(parsed.where(failed).select("text_id", "reply", "error"),
                     f"{lake.silver_extraction_errors_stream}/batch_id={batch_id}")

    _run(texts.writeStream.foreachBatch(process), _checkpoint(lake, "texts_stream_extract", checkpoint))


def stream_extractions(spark: SparkSession, lake_root: str) -> DataFrame:
    """Extractions loaded by :func:`extract_text_stream`."""
    return spark.read.parquet(Lake(lake_root).silver_extractions_stream).drop("batch_id")
