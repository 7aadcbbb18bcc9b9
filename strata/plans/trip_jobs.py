"""Trip jobs that write the lake: silver trips, silver by day, the current table.

Each job takes the folder of raw input tables (``src``) and a lake root
(``dst``), replaces its own dataset and nothing else, and returns the dataset
read back from storage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.functions.time import utc_date
from strata.lake import Lake
from strata.session import path_exists, work_dir
from strata.operators.trips import filter_positive, positive
from strata.plans.trips import trips_upsert_latest_frame
from strata.sinks.datasets import parquet_sink
from strata.sources.tables import SCHEMAS, TRIP_COLUMNS, read_table

log = logging.getLogger(__name__)


def trips_to_silver_counted(spark: SparkSession, src: str, dst: str) -> tuple[DataFrame, dict]:
    """Clean raw trips into silver: keep rows with a positive passenger count.

    The input is read once: rows read and rows kept are observed on the write
    itself instead of by separate count jobs.  Only ``silver/trips`` is
    replaced, so sibling datasets survive.  Returns the silver dataset read
    back and the counts.
    """
    lake = Lake(dst)
    raw = read_table(spark, src, "trips")
    obs = Observation("trips_to_silver")
    observed = raw.observe(obs, F.count(F.lit(1)).alias("rows_read"),
                           F.count_if(positive(raw)).alias("rows_kept"))
    parquet_sink(filter_positive(observed), lake.silver_trips)
    counts = obs.get
    log.info("trips_to_silver read %s rows, kept %s", counts["rows_read"], counts["rows_kept"])
    return spark.read.schema(SCHEMAS["trips"]).parquet(lake.silver_trips), counts


def trips_to_silver(spark: SparkSession, src: str, dst: str | None = None) -> DataFrame:
    """:func:`trips_to_silver_counted` without the counts (they are logged)."""
    return trips_to_silver_counted(spark, src, dst or work_dir(spark, "trips_to_silver"))[0]


def trips_silver_by_day(spark: SparkSession, src: str, dst: str | None = None) -> DataFrame:
    """Silver trips written as Parquet partitioned by UTC pickup date.

    A rerun replaces every partition.  Returns rows per date read back from the
    written partitions.
    """
    lake = Lake(dst or work_dir(spark, "trips_silver_by_day"))
    raw = read_table(spark, src, "trips")
    silver = raw.where(positive(raw)).withColumn("pickup_date", utc_date("pickup_datetime"))
    parquet_sink(silver, lake.silver_trips_by_day, partition_by=["pickup_date"])
    back = spark.read.parquet(lake.silver_trips_by_day)
    return back.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("rows"))


def trips_upsert_latest(spark: SparkSession, src: str, dst: str | None = None,
                        incoming: DataFrame | None = None) -> DataFrame:
    """Merge trip deliveries into the current silver table, one row per trip_id.

    The existing table (if any) and the incoming rows are reduced to the
    latest version per trip, so an older delivery never replaces a newer one.
    The merged result is checkpointed before the table is overwritten, which
    cuts its lineage to the files being replaced.
    """
    path = Lake(dst or work_dir(spark, "trips_upsert_latest")).silver_trips_current
    if incoming is None:
        incoming = read_table(spark, src, "trips")
    current = spark.read.schema(SCHEMAS["trips"]).parquet(path) if path_exists(spark, path) else None
    merged = trips_upsert_latest_frame(incoming, current)
    if current is not None:
        merged = merged.checkpoint(eager=True)
    parquet_sink(merged.select(*TRIP_COLUMNS), path)
    return spark.read.schema(SCHEMAS["trips"]).parquet(path)


def trips_gold_reports(spark: SparkSession, src: str, dst: str | None = None) -> DataFrame:
    """Refresh the current trips table once, then rebuild every gold trip report from it.

    The merge into ``silver/trips_current`` is the only step that shuffles the
    raw feed by trip_id; each report then reads just its columns of the
    current table (already one row per trip) and replaces ``gold/<report>``.
    Returns one row per report with the number of rows written.
    """
    from strata.plans import trips as reports

    lake = Lake(dst or work_dir(spark, "trips_gold_reports"))
    current = trips_upsert_latest(spark, src, lake.root)
    written = []
    for name in CURRENT_TRIP_REPORTS:
        path = f"{lake.root}/gold/{name}"
        parquet_sink(getattr(reports, name)(spark, src, current=current), path)
        written.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(written, "report string, rows bigint")


# Gold reports computed over current trips (one row per trip_id).
CURRENT_TRIP_REPORTS = (
    "trips_hourly_demand", "trips_zone_daily", "trips_enrich_zones", "trips_unknown_zones",
    "trips_top_routes", "trips_borough_flows", "trips_payment_fare_stats", "trips_tip_rate_by_hour",
    "trips_duration_outliers", "trips_speed_outliers", "trips_vendor_share_daily", "trips_running_revenue",
    "trips_zone_rank_monthly", "trips_distance_quantiles_approx", "trips_distinct_routes_approx",
    "trips_weekday_hour_profile", "trips_refunds_daily", "trips_passenger_histogram",
)
