"""Trip history delivered as large CSV files, one for each month, with all columns of a trip."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.lake import Lake
from strata.operators.trips import filter_positive, positive
from strata.sinks.datasets import CSV_TIMESTAMP_FORMAT, parquet_sink
from strata.sources.lines import read_numbered_lines, without_return
from strata.sources.tables import SCHEMAS, TRIP_COLUMNS

log = logging.getLogger(__name__)

HEADER = ",".join(TRIP_COLUMNS)
SILVER_SCHEMA = f"file_path string, line_no bigint, {SCHEMAS['trips']}"

# The files' format: nothing between two commas is NULL, two quotes are an empty text, and white space counts.
# No text holds the character that stands for NULL while a line is parsed.
CSV_FORMAT = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
              "timestampFormat": CSV_TIMESTAMP_FORMAT}
CSV_READING = CSV_FORMAT | {"nullValue": "\0", "emptyValue": "", "mode": "FAILFAST"}


def monthly_trips_to_silver(spark: SparkSession, bronze_root: str, dst: str) -> DataFrame:
    """Load the files under ``bronze_root`` into ``silver/trips_monthly``: trips with a positive passenger count.

    Each row keeps its file and its line's number, so it can be traced back.  Files with another header have no rows; a line that
    does not fit the columns stops the job before silver changes.  Rows read and kept are logged.
    """
    path = Lake(dst).silver_trips_monthly
    lines = read_numbered_lines(spark, bronze_root, lambda line: line == HEADER)
    lines = lines.where(F.col("header").isNotNull() & (F.col("line_no") > 1) & (F.length(without_return()) > 0))
    parsed = F.from_csv(without_return(), SCHEMAS["trips"], CSV_READING)
    rows = lines.select("file_path", "line_no", parsed.alias("trip")).select("file_path", "line_no", "trip.*")
    seen = Observation("monthly_trips_to_silver")
    observed = rows.observe(seen, F.count(F.lit(1)).alias("rows_read"), F.count_if(positive(rows)).alias("rows_kept"))
    parquet_sink(filter_positive(observed), path)
    log.info("monthly_trips_to_silver read %s rows, kept %s", seen.get["rows_read"], seen.get["rows_kept"])
    return spark.read.schema(SILVER_SCHEMA).parquet(path)
