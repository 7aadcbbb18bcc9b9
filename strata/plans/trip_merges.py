"""Trip datasets kept current load by load.

Vendors send trips late, twice and corrected.  Each job here merges one load into a
stored dataset and rewrites only the partitions that the load touches, so its work
follows the size of the load.  How trips are split into loads and in which order these
land makes no difference to the result.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.time import utc_date
from strata.lake import Lake
from strata.operators.dedupe import latest_per_key, merge_latest
from strata.operators.trips import VERSION_ORDER, current_trips
from strata.plans.trips import trips_zone_daily
from strata.session import path_exists
from strata.sinks.datasets import parquet_sink, saved
from strata.sinks.partitions import finish_replacements, in_partitions, replace_partitions
from strata.sources.tables import SCHEMAS, TRIP_COLUMNS

BY_DAY_SCHEMA = SCHEMAS["trips"] + ", pickup_date date"
ZONE_DAILY_SCHEMA = "pickup_zone_id bigint, trips bigint, passengers bigint, revenue double, pickup_date date"

# Trips in one partition of the version history.  Trip ids are given out in order, so a load's
# new trips and their corrections lie in few partitions.
HISTORY_TRIPS = 1_000_000
VERSION_COLUMNS = ["trip_id", "valid_from", "valid_to", "is_current",
                   *[c for c in TRIP_COLUMNS if c not in ("trip_id", "ingested_at")]]
HISTORY_SCHEMA = (SCHEMAS["trips"].replace("ingested_at timestamp", "valid_from timestamp")
                  + ", valid_to timestamp, is_current boolean, trip_block bigint")


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A dataset as its last complete load left it; empty before the first."""
    finish_replacements(spark, path)
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def merge_trips_by_day(spark: SparkSession, load: DataFrame, lake: Lake) -> list[date]:
    """Merge a load into the current trips, partitioned by UTC pickup date; returns the dates it touches.

    A load touches the dates of its own rows, and the former date of each trip that it moves to
    another one.  To find those, only the ids of stored trips are read; whole rows are read of touched dates alone.
    The dates are noted in ``reports/zone_daily_due`` before anything changes.
    """
    new = current_trips(load.select(*TRIP_COLUMNS)).withColumn("pickup_date", utc_date("pickup_datetime"))
    new = saved(new, "trips_load")
    stored = _stored(spark, lake.silver_trips_current_by_day, BY_DAY_SCHEMA)
    former = stored.select("trip_id", "pickup_date").join(new.select("trip_id"), "trip_id", "left_semi")
    due = new.select("pickup_date").union(former.select("pickup_date"))
    if path_exists(spark, lake.reports_zone_daily_due):
        due = due.union(spark.read.parquet(lake.reports_zone_daily_due))
    touched = [day for day, in due.distinct().collect()]  # as many as the calendar has days
    if touched:
        parquet_sink(spark.createDataFrame([(day,) for day in touched], "pickup_date date"), lake.reports_zone_daily_due)
        merged = merge_latest(in_partitions(stored, "pickup_date", touched), new, ["trip_id"], VERSION_ORDER)
        replace_partitions(merged, lake.silver_trips_current_by_day, "pickup_date", touched)
    return touched


def refresh_zone_daily(spark: SparkSession, load: DataFrame, dst: str) -> DataFrame:
    """Merge a load of trips, then recompute the daily zone totals of the dates it touches.

    ``gold/zone_daily`` is partitioned by ``pickup_date``.  After each load it holds the totals over all trips
    landed so far; the files of other dates stay.  Dates whose totals an interrupted run left open are done by the
    next one.  Returns the gold table.
    """
    lake = Lake(dst)
    touched = merge_trips_by_day(spark, load, lake)
    if touched:
        current = in_partitions(_stored(spark, lake.silver_trips_current_by_day, BY_DAY_SCHEMA), "pickup_date", touched)
        totals = trips_zone_daily(spark, "", current=current)
        replace_partitions(totals, lake.gold_zone_daily, "pickup_date", touched)
        parquet_sink(spark.createDataFrame([], "pickup_date date"), lake.reports_zone_daily_due)
    return (_stored(spark, lake.gold_zone_daily, ZONE_DAILY_SCHEMA)
            .select("pickup_date", "pickup_zone_id", "trips", "passengers", "revenue"))


def merge_trip_history(spark: SparkSession, load: DataFrame, dst: str) -> DataFrame:
    """Merge a load into the history of all trip versions; returns the whole history.

    Each version is valid from its arrival to that of the trip's next one.  A version that arrives late takes its
    place between the others.  Of versions that arrived at the same time, the one from the greatest file counts.
    """
    path = Lake(dst).silver_trip_versions
    block = F.floor(F.col("trip_id") / HISTORY_TRIPS).cast("bigint")
    new = load.select(*TRIP_COLUMNS).withColumnRenamed("ingested_at", "valid_from").withColumn("trip_block", block)
    new = saved(new, "trips_load")
    touched = [number for number, in new.select("trip_block").distinct().collect()]
    if touched:
        stored = in_partitions(_stored(spark, path, HISTORY_SCHEMA), "trip_block", touched).select(*new.columns)
        # Dealt by ranges of ids, rows are shuffled once: a trip's lie in one task, and a partition's in few.
        trip = ["trip_block", "trip_id"]
        kept = [c for c in new.columns if c not in (*trip, "valid_from")]
        versions = latest_per_key(stored.union(new).repartitionByRange(*trip), [*trip, "valid_from"], ["source_file"], kept)
        following = F.lead("valid_from").over(Window.partitionBy(*trip).orderBy("valid_from"))
        versions = versions.withColumn("valid_to", following).withColumn("is_current", F.col("valid_to").isNull())
        replace_partitions(versions, path, "trip_block", touched, arranged=True)
    return _stored(spark, path, HISTORY_SCHEMA).select(*VERSION_COLUMNS)
