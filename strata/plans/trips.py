"""The trips track: raw vendor feeds to silver trips and gold reports.

Every report over *current* trips first reduces the feed to one row per
trip_id (its latest delivery, see :func:`strata.operators.trips.current_trips`)
carrying only the columns the report needs, then aggregates.  Aggregates are
partial-then-final hash aggregates, so the airport zone that holds a tenth of
all trips is combined map-side and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.time import (hours_between, minutes_between, utc_date, utc_hour,
                                   utc_hour_of_day, utc_month)
from strata.operators.dedupe import distinct_rows, merge_latest
from strata.operators.joins import fits_broadcast, lookup_join
from strata.operators.trips import VERSION_ORDER, current_trips
from strata.sources.tables import TRIP_COLUMNS, read_table


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trips")


def _current(spark: SparkSession, tables_dir: str, *columns: str, current: DataFrame | None = None) -> DataFrame:
    """Current trips with ``columns``: from a materialized current table when
    given (one row per trip_id already), else computed from the raw feed."""
    if current is not None:
        return current.select("trip_id", *columns)
    return current_trips(_trips(spark, tables_dir), list(columns))


# --- counts over the raw feed ------------------------------------------------

def trip_filter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the silver filter reads, keeps and drops, by reason, in one pass."""
    pc = F.col("passenger_count")
    return _trips(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(pc > 0).alias("rows_out"),
        F.count_if(pc.isNull()).alias("dropped_null"),
        F.count_if(pc == 0).alias("dropped_zero"),
        F.count_if(pc < 0).alias("dropped_negative"),
    )


def trips_dedupe_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each identical row; corrections (same trip_id, other values) stay."""
    return distinct_rows(_trips(spark, tables_dir).select(*TRIP_COLUMNS))


def trips_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC arrival day: rows, rows later than 72 hours after pickup, worst delay."""
    t = _trips(spark, tables_dir).select("pickup_datetime", "ingested_at")
    delay = hours_between("pickup_datetime", "ingested_at")
    return (t.groupBy(utc_date("ingested_at").alias("ingest_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(delay > 72).alias("late_rows"),
                 F.max(delay).alias("max_delay_hours")))


def trips_file_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of each bronze trip file as received."""
    t = _trips(spark, tables_dir)
    return (t.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("passenger_count") > 0).alias("kept_rows"),
                 F.countDistinct("trip_id").alias("distinct_trips"),
                 F.min("pickup_datetime").alias("first_pickup"),
                 F.max("pickup_datetime").alias("last_pickup"),
                 F.min("ingested_at").alias("first_ingested")))


def trips_passenger_histogram(spark: SparkSession, tables_dir: str, current: DataFrame | None = None) -> DataFrame:
    """Passenger-count profile of the raw feed next to the current trips."""
    raw = (_trips(spark, tables_dir).groupBy("passenger_count")
           .agg(F.count(F.lit(1)).alias("raw_rows")))
    cur = (_current(spark, tables_dir, "passenger_count", current=current).groupBy("passenger_count")
           .agg(F.count(F.lit(1)).alias("current_trips")))
    # Both sides are already one row per value; eqNullSafe keeps the NULL row.
    j = raw.join(cur, raw["passenger_count"].eqNullSafe(cur["passenger_count"]), "left")
    return j.select(raw["passenger_count"], "raw_rows",
                    F.coalesce("current_trips", F.lit(0)).alias("current_trips"),
                    F.coalesce(raw["passenger_count"] > 0, F.lit(False)).alias("kept"))


# --- current trips -------------------------------------------------------------

def trips_upsert_latest_frame(trips: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Merge a batch of trip rows into the current table (latest delivery wins)."""
    return merge_latest(current, trips.select(*TRIP_COLUMNS), ["trip_id"], VERSION_ORDER)


def trips_hourly_demand(spark: SparkSession, tables_dir: str, current: DataFrame | None = None) -> DataFrame:
    """Current trips, passengers (counts above zero) and fares per UTC pickup hour."""
    c = _current(spark, tables_dir, "pickup_datetime", "passenger_count", "fare_amount", current=current)
    pc = F.col("passenger_count")
    return (c.groupBy(utc_hour("pickup_datetime").alias("pickup_hour"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.coalesce(F.sum(F.when(pc > 0, pc)), F.lit(0)).cast("bigint").alias("passengers"),
                 F.sum("fare_amount").alias("fare_sum")))


def trips_zone_daily(spark: SparkSession, tables_dir: str, current: DataFrame | None = None) -> DataFrame:
    """Daily gold per pickup zone: trips, passengers above zero and revenue (NULL amounts skipped)."""
    c = _current(spark, tables_dir, "pickup_datetime", "pickup_zone_id", "passenger_count",
                 "total_amount", current=current)
    pc = F.col("passenger_count")
    return (c.groupBy(utc_date("pickup_datetime").alias("pickup_date"), "pickup_zone_id")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.coalesce(F.sum(F.when(pc > 0, pc)), F.lit(0)).cast("bigint").alias("passengers"),
                 F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("revenue")))


def _zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "taxi_zones")


def trips_enrich_zones(spark: SparkSession, tables_dir: str, current: DataFrame | None = None) -> DataFrame:
    """Every current trip with pickup and dropoff borough and zone names.

    The zone list is joined as a measured lookup table (broadcast when small),
    so the skewed airport zone costs nothing extra.
    """
    c = _current(spark, tables_dir, "pickup_zone_id", "dropoff_zone_id", current=current)
    zones = _zones(spark, tables_dir).select("zone_id", "borough", "zone_name")
    small = fits_broadcast(zones)
    pu = zones.select(F.col("zone_id").alias("pickup_zone_id"),
                      F.col("borough").alias("pickup_borough"), F.col("zone_name").alias("pickup_zone"))
    do = zones.select(F.col("zone_id").alias("dropoff_zone_id"),
                      F.col("borough").alias("dropoff_borough"), F.col("zone_name").alias("dropoff_zone"))
    j = lookup_join(c, pu, "pickup_zone_id", "left", small)
    j = lookup_join(j, do, "dropoff_zone_id", "left", small)
    return j.select("trip_id", "pickup_zone_id", "pickup_borough", "pickup_zone",
                    "dropoff_zone_id", "dropoff_borough", "dropoff_zone")


def trips_unknown_zones(spark: SparkSession, tables_dir: str, current: DataFrame | None = None) -> DataFrame:
    """Zone ids used by current trips but missing from the zone list.

    Counts are aggregated per zone id before any join, so the join sides are
    one row per distinct zone id.
    """
    c = _current(spark, tables_dir, "pickup_zone_id", "dropoff_zone_id", current=current)
    pu = c.groupBy(F.col("pickup_zone_id").alias("zone_id")).agg(F.count(F.lit(1)).alias("pickup_trips"))
    do = c.groupBy(F.col("dropoff_zone_id").alias("zone_id")).agg(F.count(F.lit(1)).alias("dropoff_trips"))
    used = pu.join(do, "zone_id", "full")
    known = _zones(spark, tables_dir).select("zone_id")
    return (used.join(known, "zone_id", "left_anti")
            .select("zone_id", F.coalesce("pickup_trips", F.lit(0)).alias("pickup_trips"),
                    F.coalesce("dropoff_trips", F.lit(0)).alias("dropoff_trips")))


def trips_top_routes(spark: SparkSession, tables_dir: str, current: DataFrame | None = None, k: int = 20) -> DataFrame:
    """The k busiest zone pairs; ordering and limit run as a top-k per partition."""
    c = _current(spark, tables_dir, "pickup_zone_id", "dropoff_zone_id", "fare_amount", current=current)
    g = (c.groupBy("pickup_zone_id", "dropoff_zone_id")
         .agg(F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("avg_fare")))
    order = [F.desc("trips"), F.asc("pickup_zone_id"), F.asc("dropoff_zone_id")]
    top = g.orderBy(*order).limit(k)
    # The window sees at most k rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "pickup_zone_id", "dropoff_zone_id", "trips", "avg_fare")


def trips_borough_flows(spark: SparkSession, tables_dir: str, current: DataFrame | None = None) -> DataFrame:
    """Trips and revenue per (pickup borough, dropoff borough).

    Trips are first rolled up per zone pair (at most zones^2 rows), and only
    that small table is joined to the zone list.
    """
    c = _current(spark, tables_dir, "pickup_zone_id", "dropoff_zone_id", "total_amount", current=current)
    pairs = (c.groupBy("pickup_zone_id", "dropoff_zone_id")
             .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")))
    zones = _zones(spark, tables_dir).select("zone_id", "borough")
    pu = zones.select(F.col("zone_id").alias("pickup_zone_id"), F.col("borough").alias("pickup_borough"))
    do = zones.select(F.col("zone_id").alias("dropoff_zone_id"), F.col("borough").alias("dropoff_borough"))
    j = lookup_join(lookup_join(pairs, pu, "pickup_zone_id"), do, "dropoff_zone_id")
    return (j.groupBy("pickup_borough", "dropoff_borough")
            .agg(F.sum("trips").cast("bigint").alias("trips"),
                 F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")))


def trips_payment_fare_stats(spark: SparkSession, tables_dir: str, current: DataFrame | None = None) -> DataFrame:
    """Fare statistics per payment type, and tips as a share of fares over trips with a positive fare."""
    c = _current(spark, tables_dir, "payment_type", "fare_amount", "tip_amount", current=current)
    fare, tip = F.col("fare_amount"), F.col("tip_amount")
    return (c.groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg(fare).alias("fare_avg"),
                 F.min(fare).alias("fare_min"),
                 F.max(fare).alias("fare_max"),
                 (F.sum(F.when(fare > 0, tip)) / F.sum(F.when(fare > 0, fare))).alias("tip_share")))


def trips_tip_rate_by_hour(spark: SparkSession, tables_dir: str, current: DataFrame | None = None) -> DataFrame:
    """Card trips with a positive fare per UTC hour of day: tip rate and trips without a tip."""
    c = _current(spark, tables_dir, "pickup_datetime", "payment_type", "fare_amount", "tip_amount", current=current)
    card = c.where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0))
    return (card.groupBy(utc_hour_of_day("pickup_datetime").alias("pickup_hour_of_day"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 (F.sum("tip_amount") / F.sum("fare_amount")).alias("tip_rate"),
                 F.count_if(F.col("tip_amount") == 0).alias("zero_tip_trips")))


def trips_duration_outliers(spark: SparkSession, tables_dir: str, current: DataFrame | None = None) -> DataFrame:
    """Current trips whose dropoff is missing, before pickup, or more than 24 hours after it."""
    c = _current(spark, tables_dir, "pickup_datetime", "dropoff_datetime", current=current)
    minutes = minutes_between("pickup_datetime", "dropoff_datetime")
    issue = (F.when(F.col("dropoff_datetime").isNull(), F.lit("missing_dropoff"))
             .when(F.col("dropoff_datetime") < F.col("pickup_datetime"), F.lit("negative"))
             .when(minutes > 24 * 60, F.lit("over_24h")))
    return (c.select("trip_id", "pickup_datetime", "dropoff_datetime",
                     minutes.alias("duration_minutes"), issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def trips_speed_outliers(spark: SparkSession, tables_dir: str, current: DataFrame | None = None, max_mph: float = 100.0) -> DataFrame:
    """Current trips with a positive distance and duration whose average speed exceeds ``max_mph``."""
    c = _current(spark, tables_dir, "pickup_datetime", "dropoff_datetime", "trip_distance", current=current)
    ok = (F.col("trip_distance") > 0) & (F.col("dropoff_datetime") > F.col("pickup_datetime"))
    minutes = minutes_between("pickup_datetime", "dropoff_datetime")
    s = c.where(ok).select("trip_id", "trip_distance", minutes.alias("duration_minutes"))
    s = s.withColumn("mph", F.col("trip_distance") / (F.col("duration_minutes") / 60.0))
    return s.where(F.col("mph") > max_mph)


def trips_vendor_share_daily(spark: SparkSession, tables_dir: str, current: DataFrame | None = None) -> DataFrame:
    """Each vendor's share of the day's current trips (NULL vendor is its own group)."""
    c = _current(spark, tables_dir, "pickup_datetime", "vendor_id", current=current)
    g = (c.groupBy(utc_date("pickup_datetime").alias("pickup_date"), "vendor_id")
         .agg(F.count(F.lit(1)).alias("trips")))
    # The window runs over the rolled-up rows: a few per date.
    day = Window.partitionBy("pickup_date")
    return g.withColumn("share", F.col("trips") / F.sum("trips").over(day))


def trips_running_revenue(spark: SparkSession, tables_dir: str, current: DataFrame | None = None) -> DataFrame:
    """Per pickup zone and UTC date: the day's revenue and the running total up to that date."""
    c = _current(spark, tables_dir, "pickup_datetime", "pickup_zone_id", "total_amount", current=current)
    g = (c.groupBy("pickup_zone_id", utc_date("pickup_datetime").alias("pickup_date"))
         .agg(F.sum(F.coalesce("total_amount", F.lit(0.0))).alias("day_revenue")))
    upto = (Window.partitionBy("pickup_zone_id").orderBy("pickup_date")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return g.withColumn("cumulative_revenue", F.sum("day_revenue").over(upto))


def trips_zone_rank_monthly(spark: SparkSession, tables_dir: str, current: DataFrame | None = None, top: int = 10) -> DataFrame:
    """The busiest pickup zones of each UTC month, ranked with ties sharing a rank."""
    c = _current(spark, tables_dir, "pickup_datetime", "pickup_zone_id", current=current)
    g = (c.groupBy(utc_month("pickup_datetime").alias("month"), "pickup_zone_id")
         .agg(F.count(F.lit(1)).alias("trips")))
    w = Window.partitionBy("month").orderBy(F.desc("trips"))
    return g.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= top)


def trips_distance_quantiles_approx(spark: SparkSession, tables_dir: str, current: DataFrame | None = None,
                                    accuracy: int = 10_000) -> DataFrame:
    """Per pickup zone: exact count and approximate p50/p90/p99 distance.

    ``percentile_approx`` keeps a mergeable quantile summary per zone, so the
    hot zone is summarised map-side; rank error is at most n/accuracy.
    """
    c = _current(spark, tables_dir, "pickup_zone_id", "trip_distance", current=current)
    q = F.percentile_approx("trip_distance", [0.5, 0.9, 0.99], accuracy)
    g = (c.where(F.col("trip_distance") > 0).groupBy("pickup_zone_id")
         .agg(F.count(F.lit(1)).alias("trips"), q.alias("q")))
    return g.select("pickup_zone_id", "trips", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def trips_distinct_routes_approx(spark: SparkSession, tables_dir: str, current: DataFrame | None = None, rsd: float = 0.01) -> DataFrame:
    """Per UTC pickup date: exact trips and a HyperLogLog++ estimate of distinct routes."""
    c = _current(spark, tables_dir, "pickup_datetime", "pickup_zone_id", "dropoff_zone_id", current=current)
    return (c.groupBy(utc_date("pickup_datetime").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.approx_count_distinct(F.struct("pickup_zone_id", "dropoff_zone_id"), rsd)
                 .alias("routes_approx")))


def trips_weekday_hour_profile(spark: SparkSession, tables_dir: str, current: DataFrame | None = None) -> DataFrame:
    """Current trips per pickup zone, UTC weekday (1 = Monday) and hour of day:
    the weekly demand rhythm a dispatch dashboard plots."""
    c = _current(spark, tables_dir, "pickup_datetime", "pickup_zone_id", "total_amount", current=current)
    weekday = (F.pmod(F.dayofweek(utc_date("pickup_datetime")) + 5, F.lit(7)) + 1).cast("int")
    return (c.groupBy("pickup_zone_id", weekday.alias("weekday"),
                      utc_hour_of_day("pickup_datetime").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("revenue")))


def trips_refunds_daily(spark: SparkSession, tables_dir: str, current: DataFrame | None = None) -> DataFrame:
    """Refunds among current trips per UTC pickup date and payment type: trips
    with a negative total, their summed amount, and their share of the day's
    trips of that payment type (NULL payment type is its own group)."""
    c = _current(spark, tables_dir, "pickup_datetime", "payment_type", "total_amount", current=current)
    refund = F.col("total_amount") < 0
    return (c.groupBy(utc_date("pickup_datetime").alias("pickup_date"), "payment_type")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(refund).alias("refunds"),
                 F.coalesce(F.sum(F.when(refund, F.col("total_amount"))), F.lit(0.0)).alias("refund_amount"))
            .withColumn("refund_share", F.col("refunds") / F.col("trips")))
