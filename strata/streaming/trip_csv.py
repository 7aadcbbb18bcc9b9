"""Trip CSV files processed as they land in bronze."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from strata.lake import Lake
from strata.plans.trip_csv import read_csv_files, trip_rows_from_files


def ingest_trip_csv_stream(spark: SparkSession, bronze_root: str, lake_root: str,
                           checkpoint: str | None = None) -> None:
    """Append the positive-passenger rows of newly landed CSV files to
    ``silver/trips_stream``.

    The file source records processed files in the checkpoint, so each file is
    read once and a restart picks up exactly the files not yet committed.  The
    sink's own commit log makes a replayed batch write nothing twice.
    """
    lake = Lake(lake_root)
    checkpoint = checkpoint or f"{lake.root}/_checkpoints/trips_stream_ingest"
    rows = trip_rows_from_files(read_csv_files(spark, bronze_root, stream=True))
    q = (rows.where(F.col("passenger_count") > 0).writeStream.format("parquet")
         .option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(availableNow=True).start(lake.silver_trips_stream))
    q.awaitTermination()
