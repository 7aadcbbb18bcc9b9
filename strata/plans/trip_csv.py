"""Trip CSV uploads in bronze: validation, quarantine, silver load and the
headerless CSV export.

Uploaded files carry a header, but not always the same column order, so lines are
read with their numbers and every data line is matched to the names of its own
file's header.  Both would be lost with Spark's CSV reader, which maps columns by
position.  The batch jobs read a large file in many tasks
(:mod:`strata.sources.lines`); the streaming job takes each newly landed file
whole.  Everything after that is per line and runs as JVM expressions.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.lake import Lake
from strata.operators.trips import derive_increment, filter_positive
from strata.sinks.datasets import CSV_TIMESTAMP_FORMAT, csv_sink, parquet_sink
from strata.sources.lines import file_key, read_numbered_lines, without_return

log = logging.getLogger(__name__)

# The upload format's columns, in the standard header order.
CSV_COLUMNS = ("vendor_id", "passenger_count", "trip_distance", "pickup_datetime", "dropoff_datetime")
STANDARD_HEADER = ",".join(CSV_COLUMNS)
CSV_TYPES = {"vendor_id": "int", "passenger_count": "int", "trip_distance": "double",
             "pickup_datetime": "timestamp", "dropoff_datetime": "timestamp"}
TRIP_CSV_SCHEMA = ", ".join(f"{c} {CSV_TYPES[c]}" for c in CSV_COLUMNS)
SILVER_CSV_SCHEMA = f"file_path string, line_no int, {TRIP_CSV_SCHEMA}"
PROCESSED_SCHEMA = f"{TRIP_CSV_SCHEMA}, new_column int"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Whole-cell formats; \A and \z anchor at the very ends (``$`` would also
# match before a trailing line separator).
_INT = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


# --- cell parsing ---------------------------------------------------------------------

def _utc_time(cell: Column) -> Column:
    # The 'Z' makes the text an instant in UTC whatever the session time zone.
    return F.try_to_timestamp(F.concat(cell, F.lit("Z")), F.lit(TIME_FORMAT + "X"))


def parse_cell(cell: Column, column: str) -> Column:
    """A trimmed cell as its column's type; empty or invalid text is NULL."""
    kind = CSV_TYPES[column]
    if kind == "int":
        return F.when(cell.rlike(_INT), cell.try_cast("int"))
    if kind == "double":
        return F.when(cell.rlike(_DECIMAL), cell.try_cast("double"))
    return F.when(cell.rlike(_TIME), _utc_time(cell))


def cell_invalid(name: Column, cell: Column) -> Column:
    """True when a non-empty cell is not valid for the column ``name``."""
    int_ok = cell.rlike(_INT) & cell.try_cast("int").isNotNull()
    dec_ok = cell.rlike(_DECIMAL)
    time_ok = cell.rlike(_TIME) & _utc_time(cell).isNotNull()
    ok = (F.when(name.isin("vendor_id", "passenger_count"), int_ok)
          .when(name == "trip_distance", dec_ok)
          .otherwise(time_ok))
    return (F.length(cell) > 0) & ~ok


# --- lines ------------------------------------------------------------------------------

def read_csv_files(spark: SparkSession, root: str, stream: bool = False, glob: str = "*") -> DataFrame:
    """Every file under ``root`` whose name matches ``glob``, as ``(file_path, value)``;
    the path is relative to root."""
    reader = (spark.readStream if stream else spark.read).format("text").option("wholetext", "true")
    reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
    if stream:
        reader = reader.option("maxFilesPerTrigger", 1000)
    return reader.load(root).select(file_key(root).alias("file_path"), "value")


def annotate_lines(lines: DataFrame) -> DataFrame:
    """Add header analysis and field checks to ``(file_path, line_no, line)`` rows.

    The header (line 1) is attached to each line by a join on file_path, which
    holds one header row per file.  Adds: ``clean`` (line without its trailing
    carriage return), ``names`` (the file's header names), ``header``
    ('standard', 'reordered' or 'invalid'), ``fields``, ``is_data`` and
    ``reason`` (NULL for a good data line).
    """
    lines = lines.withColumn("clean", without_return())
    headers = lines.where(F.col("line_no") == 1).select(
        "file_path", F.split("clean", ",", -1).alias("names"), F.col("clean").alias("_h"))
    sorted_std = F.array_sort(F.array(*[F.lit(c) for c in CSV_COLUMNS]))
    kind = (F.when(F.col("_h") == STANDARD_HEADER, F.lit("standard"))
            .when((F.size("names") == 5) & (F.array_sort("names") == sorted_std), F.lit("reordered"))
            .otherwise(F.lit("invalid")))
    headers = headers.withColumn("header", kind).drop("_h")
    j = lines.join(headers, "file_path", "left")
    fields = F.split("clean", ",", -1)
    j = j.withColumn("fields", fields).withColumn(
        "is_data", (F.col("line_no") > 1) & (F.length("clean") > 0))
    bad_cols = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(4)),
                    lambda i: F.when(cell_invalid(F.try_element_at("names", i + 1),
                                                  F.trim(F.try_element_at("fields", i + 1))),
                                     F.try_element_at("names", i + 1))),
        lambda x: x.isNotNull())
    reason = (F.when(F.coalesce(F.col("header"), F.lit("invalid")) == "invalid", F.lit("header"))
              .when(F.size("fields") != 5, F.lit("field_count"))
              .otherwise(F.try_element_at(bad_cols, F.lit(1))))
    return j.withColumn("reason", F.when(F.col("is_data"), reason))


def is_header(line: Column) -> Column:
    """Whether a line names the five columns, in any order."""
    names = F.split(line, ",", -1)
    return (F.size(names) == len(CSV_COLUMNS)) & (F.array_sort(names) == F.array_sort(F.array(*[F.lit(c) for c in CSV_COLUMNS])))


def typed_trip_rows(lines: DataFrame) -> DataFrame:
    """Typed trip rows from ``(file_path, line_no, line, header)``.

    Files without a valid header contribute no rows; empty lines are skipped.
    """
    lines = (lines.withColumn("clean", without_return()).withColumn("names", F.split("header", ",", -1))
             .where(F.col("header").isNotNull() & (F.col("line_no") > 1) & (F.length("clean") > 0)))
    fields = F.split("clean", ",", -1)
    cells = {c: F.trim(F.try_element_at(fields, F.array_position("names", F.lit(c)).cast("int")))
             for c in CSV_COLUMNS}
    return lines.select("file_path", F.col("line_no").cast("int").alias("line_no"),
                        *[parse_cell(cells[c], c).alias(c) for c in CSV_COLUMNS])


def trip_rows_from_files(files: DataFrame) -> DataFrame:
    """Typed trip rows from whole files ``(file_path, value)``.

    Each file's header is read from its own text, so the plan is per file and
    per line with no shuffle, and works unchanged on a streaming source.
    """
    first = F.regexp_replace(F.substring_index("value", "\n", 1), "\r\\z", "")
    lines = (files.withColumn("header", first).where(is_header(F.col("header")))
             .select("file_path", "header", F.posexplode(F.split("value", "\n", -1)).alias("_pos", "line")))
    return typed_trip_rows(lines.withColumn("line_no", F.col("_pos") + 1))


# --- queries and jobs ---------------------------------------------------------------------

def trip_csv_file_check(lines: DataFrame) -> DataFrame:
    """One row per uploaded file: header kind, data lines, bad lines, copy_of.

    A file's content fingerprint is two independent 64-bit hash sums over its
    numbered lines (carriage returns ignored) plus its line count.  It is built
    by a mergeable aggregate, so no file's lines are ever gathered in one place.
    """
    a = annotate_lines(lines.select("file_path", "line_no", "line"))
    meta = lines.groupBy("file_path").agg(F.min("landed_at").alias("landed_at"))
    per_file = (a.groupBy("file_path", "header")
                .agg(F.count_if("is_data").alias("data_lines"),
                     F.count_if(F.col("reason").isNotNull()).alias("bad_lines"),
                     F.count(F.lit(1)).alias("_n"),
                     F.sum(F.xxhash64("line_no", "clean").cast("decimal(38,0)")).alias("_h1"),
                     F.sum(F.hash("clean", "line_no").cast("decimal(38,0)")).alias("_h2")))
    per_file = per_file.join(meta, "file_path")
    first = (per_file.groupBy("_n", "_h1", "_h2")
             .agg(F.min(F.struct("landed_at", "file_path")).alias("_first")))
    j = per_file.join(first, ["_n", "_h1", "_h2"])
    copy_of = F.when(F.col("_first.landed_at") < F.col("landed_at"), F.col("_first.file_path"))
    return j.select("file_path", "landed_at", "header", "data_lines", "bad_lines", copy_of.alias("copy_of"))


def trip_csv_quarantine_rows(lines: DataFrame) -> DataFrame:
    """Bad data lines with the reason: 'header', 'field_count' or the first bad column."""
    a = annotate_lines(lines.select("file_path", "line_no", "line"))
    return a.where(F.col("reason").isNotNull()).select(
        "file_path", "line_no", F.col("clean").alias("line"), "reason")


def trip_csv_quarantine(lines: DataFrame, dst: str) -> DataFrame:
    """Write quarantined lines to ``quarantine/trip_csv_lines`` and read them back."""
    path = Lake(dst).quarantine_trip_lines
    parquet_sink(trip_csv_quarantine_rows(lines), path)
    return lines.sparkSession.read.parquet(path)


def csv_trip_rows(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Typed trip rows of every CSV file under ``bronze_root``."""
    return typed_trip_rows(read_numbered_lines(spark, bronze_root, is_header))


def trips_csv_to_silver(spark: SparkSession, bronze_root: str, dst: str) -> DataFrame:
    """Load uploaded trip CSVs into silver: rows with a positive passenger count.

    Rows read and kept are observed on the write itself.  Replaces
    ``silver/trips_csv`` and returns it read back.
    """
    path = Lake(dst).silver_trips_csv
    rows = csv_trip_rows(spark, bronze_root)
    obs = Observation("trips_csv_to_silver")
    observed = rows.observe(obs, F.count(F.lit(1)).alias("rows_read"),
                            F.count_if(F.col("passenger_count") > 0).alias("rows_kept"))
    parquet_sink(filter_positive(observed, "passenger_count"), path)
    log.info("trips_csv_to_silver read %s rows, kept %s", obs.get["rows_read"], obs.get["rows_kept"])
    return spark.read.schema(SILVER_CSV_SCHEMA).parquet(path)


def trips_csv_etl(spark: SparkSession, bronze_root: str, dst: str) -> DataFrame:
    """Every uploaded trip row plus ``new_column = passenger_count + 1``, written
    as headerless CSV to ``processed/trips``; NULL stays NULL and an int
    overflow gives NULL.  Read or write errors propagate (the command-line
    entry exits non-zero).  Returns the CSV read back."""
    path = Lake(dst).processed_trips
    rows = csv_trip_rows(spark, bronze_root).select(*CSV_COLUMNS)
    out = derive_increment(rows, "passenger_count", 1, "new_column")
    csv_sink(out, path)
    return (spark.read.schema(PROCESSED_SCHEMA)
            .option("timestampFormat", CSV_TIMESTAMP_FORMAT).csv(path))


def trip_csv_file_check_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File check over the table of uploaded CSV lines."""
    from strata.sources.tables import read_table

    return trip_csv_file_check(read_table(spark, tables_dir, "trip_csv_lines"))


def trip_csv_quarantine_query(spark: SparkSession, tables_dir: str, dst: str | None = None) -> DataFrame:
    """Quarantine over the table of uploaded CSV lines, written to a lake."""
    from strata.session import work_dir
    from strata.sources.tables import read_table

    lines = read_table(spark, tables_dir, "trip_csv_lines")
    return trip_csv_quarantine(lines, dst or work_dir(spark, "trip_csv_quarantine"))
