"""Hourly demand per pickup zone, forecast from the weeks before.

A zone's own counts for an hour of the week are few and noisy, while all zones together
show a steady weekly rhythm.  The forecast weighs the two: the zone's own average for the
hour, and its total spread over the common rhythm.  How much the rhythm counts is learned from
how well each weight would have forecast the last weeks known.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.time import utc_hour
from strata.operators.trips import current_trips
from strata.session import checkpoint_root
from strata.sources.tables import read_table

log = logging.getLogger(__name__)

# First hour to forecast, weeks to forecast and weeks to learn from.
FORECAST_START = datetime(2024, 3, 18, tzinfo=timezone.utc)
FORECAST_WEEKS, HISTORY_WEEKS = 2, 11
# Weeks of own counts that the common rhythm may weigh as much as.
RHYTHM_WEEKS = (0.0, 0.5, 1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 64.0)
_HOURS = 168
_HOUR = 3_600_000_000


def hourly_demand(trips: DataFrame) -> DataFrame:
    """``(pickup_zone_id, pickup_hour, trips)`` of current trips; hours without trips have no row."""
    return (trips.groupBy("pickup_zone_id", utc_hour("pickup_datetime").alias("pickup_hour"))
            .agg(F.count(F.lit(1)).alias("trips")))


def _micros(at: datetime) -> int:
    return int(at.timestamp()) * 1_000_000


def _between(start: datetime, end: datetime) -> Column:
    hour = F.unix_micros("pickup_hour")
    return (hour >= _micros(start)) & (hour < _micros(end))


def _grid(zones: DataFrame, start: datetime, weeks: int) -> DataFrame:
    """Every zone in every hour of ``weeks`` weeks from ``start``."""
    hours = F.sequence(F.lit(0), F.lit(weeks * _HOURS - 1))
    grid = zones.select("pickup_zone_id", F.explode(hours).alias("hour"))
    return grid.select("pickup_zone_id", (F.col("hour") % _HOURS).alias("hour"),
                       F.timestamp_micros(F.lit(_micros(start)) + F.col("hour").cast("long") * _HOUR).alias("pickup_hour"))


def _with_rates(grid: DataFrame, demand: DataFrame, start: datetime, weeks: int) -> DataFrame:
    """Add the zone's ``own`` average for the hour over the ``weeks`` before ``start``, and the one by common ``rhythm``."""
    past = demand.where(_between(start - timedelta(weeks=weeks), start))
    hour = F.pmod((F.unix_micros("pickup_hour") - _micros(start)) / _HOUR, F.lit(_HOURS)).cast("int")
    counts = past.groupBy("pickup_zone_id", hour.alias("hour")).agg((F.sum("trips") / weeks).alias("own"))
    zones = counts.groupBy("pickup_zone_id").agg(F.sum("own").alias("zone"))
    total = zones.agg(F.sum("zone").alias("total"))
    rhythm = counts.groupBy("hour").agg(F.sum("own").alias("all")).crossJoin(total)  # 168 rows and one row
    rated = (grid.join(counts, ["pickup_zone_id", "hour"], "left").join(zones, "pickup_zone_id", "left")
             .join(F.broadcast(rhythm), "hour", "left"))
    none = F.lit(0.0)
    return rated.select(*grid.columns, F.coalesce("own", none).alias("own"),
                        F.coalesce(F.col("zone") * F.col("all") / F.col("total"), none).alias("rhythm"))


def _weighed(weeks: int, rhythm_weeks: float) -> Column:
    return (F.col("own") * weeks + F.col("rhythm") * rhythm_weeks) / (weeks + rhythm_weeks)


def _with_actual(grid: DataFrame, demand: DataFrame) -> DataFrame:
    return (grid.join(demand, ["pickup_zone_id", "pickup_hour"], "left")
            .withColumn("trips", F.coalesce("trips", F.lit(0)).cast("long")))


def forecast_demand(demand: DataFrame, start: datetime = FORECAST_START, weeks: int = FORECAST_WEEKS,
                    history: int = HISTORY_WEEKS) -> DataFrame:
    """``(pickup_zone_id, pickup_hour, trips, predicted)`` for ``weeks`` weeks from ``start``.

    There is a row for each hour and each zone with a trip before ``start``; ``trips`` is what came
    of it, 0 where nothing is known.  Only demand before ``start`` is learned from.  The squared error is logged beside that
    of repeating the demand of ``weeks`` weeks earlier.
    """
    zones = demand.where(F.unix_micros("pickup_hour") < _micros(start)).select("pickup_zone_id").distinct()
    tried = start - timedelta(weeks=weeks)
    known = _with_actual(_with_rates(_grid(zones, tried, weeks), demand, tried, history - weeks), demand)
    errors = known.agg(*[F.sum((_weighed(history - weeks, k) - F.col("trips")) ** 2) for k in RHYTHM_WEEKS]).first()
    best = min(range(len(RHYTHM_WEEKS)), key=lambda i: errors[i] or 0.0)
    rated = _with_rates(_grid(zones, start, weeks), demand, start, history)
    return _with_actual(rated.withColumn("predicted", _weighed(history, RHYTHM_WEEKS[best])), demand).select(
        "pickup_zone_id", "pickup_hour", "trips", "predicted")


def forecast_error(forecast: DataFrame, demand: DataFrame, weeks: int = FORECAST_WEEKS) -> float | None:
    """Squared error of a forecast as a share of that of repeating the demand of ``weeks`` weeks earlier."""
    earlier = demand.select("pickup_zone_id", F.timestamp_micros(F.unix_micros("pickup_hour") + weeks * _HOURS * _HOUR).alias("pickup_hour"),
                            F.col("trips").alias("earlier"))
    both = forecast.join(earlier, ["pickup_zone_id", "pickup_hour"], "left")
    ours, theirs = both.agg(F.sum((F.col("predicted") - F.col("trips")) ** 2),
                            F.sum((F.coalesce("earlier", F.lit(0)) - F.col("trips")) ** 2)).first()
    return ours / theirs if theirs else None


def zone_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast of the current trips per zone and hour; its error is logged."""
    checkpoint_root(spark)
    trips = current_trips(read_table(spark, tables_dir, "trips"), ["pickup_datetime", "pickup_zone_id"])
    demand = hourly_demand(trips).checkpoint()
    forecast = forecast_demand(demand)
    log.info("squared error: %s of that of repeating the demand of two weeks earlier", forecast_error(forecast, demand))
    return forecast
