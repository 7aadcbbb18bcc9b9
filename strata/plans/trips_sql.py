"""Reference SQL for the trips reports, in plain ANSI-style SQL over the raw
tables registered as views (``trips``, ``taxi_zones``).  They state each
report's result independently of the DataFrame code and are used to test it.

``CURRENT_TRIPS`` is the shared definition of the current version of a trip.
"""

CURRENT_TRIPS = """
current_trips AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at DESC, source_file DESC) AS rn
    FROM trips) WHERE rn = 1)
"""

TRIP_FILTER_COUNTS_SQL = """
SELECT count(*) AS rows_in,
       count(*) FILTER (WHERE passenger_count > 0) AS rows_out,
       count(*) FILTER (WHERE passenger_count IS NULL) AS dropped_null,
       count(*) FILTER (WHERE passenger_count = 0) AS dropped_zero,
       count(*) FILTER (WHERE passenger_count < 0) AS dropped_negative
FROM trips
"""

TRIPS_TO_SILVER_SQL = "SELECT * FROM trips WHERE passenger_count > 0"

TRIPS_DEDUPE_EXACT_SQL = "SELECT DISTINCT * FROM trips"

TRIPS_UPSERT_LATEST_SQL = f"WITH {CURRENT_TRIPS} SELECT * FROM current_trips"

TRIPS_LATE_ARRIVALS_SQL = """
SELECT CAST(ingested_at AS DATE) AS ingest_date, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(pickup_datetime) > 72 * 3600 * 1000000::BIGINT) AS late_rows,
       max((epoch_us(ingested_at) - epoch_us(pickup_datetime)) / 3600000000.0) AS max_delay_hours
FROM trips GROUP BY 1
"""

TRIPS_FILE_LINEAGE_SQL = """
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE passenger_count > 0) AS kept_rows,
       count(DISTINCT trip_id) AS distinct_trips, min(pickup_datetime) AS first_pickup,
       max(pickup_datetime) AS last_pickup, min(ingested_at) AS first_ingested
FROM trips GROUP BY source_file
"""

TRIPS_PASSENGER_HISTOGRAM_SQL = f"""
WITH {CURRENT_TRIPS},
raw AS (SELECT passenger_count, count(*) AS raw_rows FROM trips GROUP BY 1),
cur AS (SELECT passenger_count, count(*) AS current_trips FROM current_trips GROUP BY 1)
SELECT raw.passenger_count, raw_rows, coalesce(current_trips, 0) AS current_trips,
       coalesce(raw.passenger_count > 0, false) AS kept
FROM raw LEFT JOIN cur ON raw.passenger_count IS NOT DISTINCT FROM cur.passenger_count
"""

TRIPS_HOURLY_DEMAND_SQL = f"""
WITH {CURRENT_TRIPS}
SELECT date_trunc('hour', pickup_datetime) AS pickup_hour, count(*) AS trips,
       coalesce(sum(passenger_count) FILTER (WHERE passenger_count > 0), 0) AS passengers,
       sum(fare_amount) AS fare_sum
FROM current_trips GROUP BY 1
"""

TRIPS_ZONE_DAILY_SQL = f"""
WITH {CURRENT_TRIPS}
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, pickup_zone_id, count(*) AS trips,
       coalesce(sum(passenger_count) FILTER (WHERE passenger_count > 0), 0) AS passengers,
       coalesce(sum(total_amount), 0) AS revenue
FROM current_trips GROUP BY 1, 2
"""

TRIPS_ENRICH_ZONES_SQL = f"""
WITH {CURRENT_TRIPS}
SELECT t.trip_id, t.pickup_zone_id, p.borough AS pickup_borough, p.zone_name AS pickup_zone,
       t.dropoff_zone_id, d.borough AS dropoff_borough, d.zone_name AS dropoff_zone
FROM current_trips t
LEFT JOIN taxi_zones p ON p.zone_id = t.pickup_zone_id
LEFT JOIN taxi_zones d ON d.zone_id = t.dropoff_zone_id
"""

TRIPS_UNKNOWN_ZONES_SQL = f"""
WITH {CURRENT_TRIPS},
ids AS (SELECT pickup_zone_id AS zone_id FROM current_trips UNION SELECT dropoff_zone_id FROM current_trips)
SELECT zone_id,
       (SELECT count(*) FROM current_trips c WHERE c.pickup_zone_id = ids.zone_id) AS pickup_trips,
       (SELECT count(*) FROM current_trips c WHERE c.dropoff_zone_id = ids.zone_id) AS dropoff_trips
FROM ids WHERE zone_id NOT IN (SELECT zone_id FROM taxi_zones)
"""

TRIPS_TOP_ROUTES_SQL = f"""
WITH {CURRENT_TRIPS}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, pickup_zone_id, dropoff_zone_id) AS INT) AS rank,
       pickup_zone_id, dropoff_zone_id, count(*) AS trips, avg(fare_amount) AS avg_fare
FROM current_trips GROUP BY 2, 3
ORDER BY rank LIMIT 20
"""

TRIPS_BOROUGH_FLOWS_SQL = f"""
WITH {CURRENT_TRIPS}
SELECT p.borough AS pickup_borough, d.borough AS dropoff_borough, count(*) AS trips,
       coalesce(sum(total_amount), 0) AS revenue
FROM current_trips t
LEFT JOIN taxi_zones p ON p.zone_id = t.pickup_zone_id
LEFT JOIN taxi_zones d ON d.zone_id = t.dropoff_zone_id
GROUP BY 1, 2
"""

TRIPS_PAYMENT_FARE_STATS_SQL = f"""
WITH {CURRENT_TRIPS}
SELECT payment_type, count(*) AS trips, avg(fare_amount) AS fare_avg, min(fare_amount) AS fare_min,
       max(fare_amount) AS fare_max,
       sum(tip_amount) FILTER (WHERE fare_amount > 0) / sum(fare_amount) FILTER (WHERE fare_amount > 0) AS tip_share
FROM current_trips GROUP BY 1
"""

TRIPS_TIP_RATE_BY_HOUR_SQL = f"""
WITH {CURRENT_TRIPS}
SELECT CAST(hour(pickup_datetime) AS INT) AS pickup_hour_of_day, count(*) AS trips,
       sum(tip_amount) / sum(fare_amount) AS tip_rate, count(*) FILTER (WHERE tip_amount = 0) AS zero_tip_trips
FROM current_trips WHERE payment_type = 1 AND fare_amount > 0 GROUP BY 1
"""

TRIPS_DURATION_OUTLIERS_SQL = f"""
WITH {CURRENT_TRIPS},
d AS (SELECT trip_id, pickup_datetime, dropoff_datetime,
             (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0 AS duration_minutes
      FROM current_trips)
SELECT *, CASE WHEN dropoff_datetime IS NULL THEN 'missing_dropoff'
               WHEN dropoff_datetime < pickup_datetime THEN 'negative'
               WHEN duration_minutes > 1440 THEN 'over_24h' END AS issue
FROM d WHERE dropoff_datetime IS NULL OR dropoff_datetime < pickup_datetime OR duration_minutes > 1440
"""

TRIPS_SPEED_OUTLIERS_SQL = f"""
WITH {CURRENT_TRIPS},
d AS (SELECT trip_id, trip_distance,
             (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0 AS duration_minutes
      FROM current_trips WHERE trip_distance > 0 AND dropoff_datetime > pickup_datetime)
SELECT *, trip_distance / (duration_minutes / 60.0) AS mph FROM d
WHERE trip_distance / (duration_minutes / 60.0) > 100
"""

TRIPS_VENDOR_SHARE_DAILY_SQL = f"""
WITH {CURRENT_TRIPS},
g AS (SELECT CAST(pickup_datetime AS DATE) AS pickup_date, vendor_id, count(*) AS trips
      FROM current_trips GROUP BY 1, 2)
SELECT *, trips / sum(trips) OVER (PARTITION BY pickup_date) AS share FROM g
"""

TRIPS_RUNNING_REVENUE_SQL = f"""
WITH {CURRENT_TRIPS},
g AS (SELECT pickup_zone_id, CAST(pickup_datetime AS DATE) AS pickup_date,
             sum(coalesce(total_amount, 0)) AS day_revenue
      FROM current_trips GROUP BY 1, 2)
SELECT *, sum(day_revenue) OVER (PARTITION BY pickup_zone_id ORDER BY pickup_date) AS cumulative_revenue FROM g
"""

TRIPS_ZONE_RANK_MONTHLY_SQL = f"""
WITH {CURRENT_TRIPS},
g AS (SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, pickup_zone_id, count(*) AS trips
      FROM current_trips GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY trips DESC) AS INT) AS rank FROM g)
SELECT * FROM r WHERE rank <= 10
"""

TRIPS_SILVER_BY_DAY_SQL = """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS rows
FROM trips WHERE passenger_count > 0 GROUP BY 1
"""

TRIPS_WEEKDAY_HOUR_PROFILE_SQL = f"""
WITH {CURRENT_TRIPS}
SELECT pickup_zone_id, CAST(isodow(pickup_datetime) AS INT) AS weekday,
       CAST(hour(pickup_datetime) AS INT) AS hour_of_day, count(*) AS trips,
       coalesce(sum(total_amount), 0) AS revenue
FROM current_trips GROUP BY 1, 2, 3
"""

TRIPS_REFUNDS_DAILY_SQL = f"""
WITH {CURRENT_TRIPS}
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, payment_type, count(*) AS trips,
       count(*) FILTER (WHERE total_amount < 0) AS refunds,
       coalesce(sum(total_amount) FILTER (WHERE total_amount < 0), 0) AS refund_amount,
       count(*) FILTER (WHERE total_amount < 0) / count(*) AS refund_share
FROM current_trips GROUP BY 1, 2
"""

# Every version of each trip with the period in which it was the current one.
TRIP_VERSIONS_SQL = """
WITH versions AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id, ingested_at ORDER BY source_file DESC) AS place FROM trips)
  WHERE place = 1),
periods AS (SELECT *, lead(ingested_at) OVER (PARTITION BY trip_id ORDER BY ingested_at) AS next_at FROM versions)
SELECT trip_id, ingested_at AS valid_from, next_at AS valid_to, next_at IS NULL AS is_current, vendor_id, pickup_datetime,
       dropoff_datetime, passenger_count, trip_distance, rate_code_id, store_and_fwd_flag, pickup_zone_id, dropoff_zone_id,
       payment_type, fare_amount, tip_amount, tolls_amount, total_amount, source_file
FROM periods
"""
