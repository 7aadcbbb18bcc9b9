"""Declared schemas of the lake's raw tables and a reader that applies them.

Reading with a declared schema skips inference, keeps types stable across
files, and lets Parquet prune columns and push filters to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw tables as the bronze layer receives them.
SCHEMAS = {
    "trips": (
        "trip_id bigint, vendor_id int, pickup_datetime timestamp, dropoff_datetime timestamp, "
        "passenger_count int, trip_distance double, rate_code_id int, store_and_fwd_flag string, "
        "pickup_zone_id bigint, dropoff_zone_id bigint, payment_type int, fare_amount double, "
        "tip_amount double, tolls_amount double, total_amount double, source_file string, "
        "ingested_at timestamp"
    ),
    "taxi_zones": "zone_id bigint, borough string, zone_name string, service_zone string",
    "trip_csv_lines": "file_path string, line_no int, line string, landed_at timestamp",
    "crawl_queue": "url_id bigint, url string, queued_at timestamp, requested_by string, priority int",
    "web_pages": (
        "page_id bigint, url string, fetched_at timestamp, http_status int, content_type string, "
        "html string"
    ),
    "landed_texts": "text_id bigint, object_key string, source_url string, landed_at timestamp, body string",
    "model_replies": (
        "reply_id bigint, text_id bigint, model string, requested_at timestamp, attempt int, reply string"
    ),
    "text_labels": "text_id bigint, annotator string, topic string, sentiment string, labeled_at timestamp",
    "pages": "page_id bigint, url string, html string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}

TRIP_COLUMNS = [f.split()[0] for f in SCHEMAS["trips"].split(", ")]


def table_path(tables_dir: str, name: str) -> str:
    """Path of one table's Parquet file in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def parquet_scan(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a Parquet dataset directory (schema from the footers unless given)."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def csv_scan(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV files with a header (a file or a whole folder).

    Without a schema the types are inferred; with one, inference is skipped.
    ``enforceSchema=False`` makes Spark check each file's header against the
    schema instead of silently reading columns by position.  For uploads whose
    files order their columns differently, use the header-aware reader in
    :mod:`strata.plans.trip_csv`.
    """
    reader = spark.read.option("header", "true").option("enforceSchema", "false")
    reader = reader.schema(schema) if schema else reader.option("inferSchema", "true")
    return reader.csv(path)


def text_scan(spark: SparkSession, path: str, whole: bool = True) -> DataFrame:
    """Text files as ``(path, text)``: one row per file when ``whole``, else per line."""
    df = spark.read.text(path, wholetext=whole)
    from pyspark.sql import functions as F

    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text"))
