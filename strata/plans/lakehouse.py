"""The whole lake in one run: every job in its order, each reading what earlier ones stored."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from strata.lake import DATASETS, Lake
from strata.operators.model import Backend
from strata.plans.extraction import silver_extractions_to_gold, text_to_silver
from strata.plans.texts import pages_to_bronze
from strata.plans.trip_csv import PROCESSED_SCHEMA, trips_csv_etl
from strata.plans.trip_jobs import trips_to_silver

log = logging.getLogger(__name__)

# What a run writes, in the order of its jobs.
WRITTEN = ("silver_trips", "processed_trips", "bronze_documents", "silver_extractions", "gold_insights")


def refresh_lake(spark: SparkSession, src: str, uploads: str, dst: str, backend: Backend) -> DataFrame:
    """Run all jobs from the tables in ``src`` and the CSV files in ``uploads`` into the lake ``dst``.

    Trips go to silver, uploads to the processed CSV export; pages of queued URLs land in bronze, their extractions in
    silver and the counts of these in gold.  Failed URLs are listed with their error in ``reports/fetch_failures``.  The first job that
    fails ends the run with its error, and later datasets stay as they were.  A repeated run replaces each dataset.
    Returns each dataset's name and its number of rows, read back after the last job.
    """
    lake = Lake(dst)
    jobs = {
        "trips_to_silver": lambda: trips_to_silver(spark, src, dst),
        "trips_csv_etl": lambda: trips_csv_etl(spark, uploads, dst),
        "pages_to_bronze": lambda: pages_to_bronze(spark, src, dst),
        "text_to_silver": lambda: text_to_silver(spark, spark.read.parquet(lake.bronze_documents), dst, backend, key="url", text="text"),
        "silver_to_gold": lambda: silver_extractions_to_gold(spark, dst),
    }
    for name, job in jobs.items():
        log.info("%s begins", name)
        job()
    return spark.createDataFrame([(DATASETS[name], _rows(spark, name, lake)) for name in WRITTEN], "dataset string, rows bigint")


def _rows(spark: SparkSession, name: str, lake: Lake) -> int:
    reader = spark.read
    if name == "processed_trips":  # one record for each line of the headerless CSV
        return reader.schema(PROCESSED_SCHEMA).csv(lake.processed_trips).count()
    return reader.parquet(lake.path(name)).count()
