"""Trip reports against their reference SQL, at sf0.01."""

import pytest
from oracle import assert_same_rows

from strata.plans import trips as T
from strata.plans import trips_sql as S

CASES = [
    ("trip_filter_counts", S.TRIP_FILTER_COUNTS_SQL),
    ("trips_dedupe_exact", S.TRIPS_DEDUPE_EXACT_SQL),
    ("trips_late_arrivals", S.TRIPS_LATE_ARRIVALS_SQL),
    ("trips_file_lineage", S.TRIPS_FILE_LINEAGE_SQL),
    ("trips_passenger_histogram", S.TRIPS_PASSENGER_HISTOGRAM_SQL),
    ("trips_hourly_demand", S.TRIPS_HOURLY_DEMAND_SQL),
    ("trips_zone_daily", S.TRIPS_ZONE_DAILY_SQL),
    ("trips_enrich_zones", S.TRIPS_ENRICH_ZONES_SQL),
    ("trips_unknown_zones", S.TRIPS_UNKNOWN_ZONES_SQL),
    ("trips_top_routes", S.TRIPS_TOP_ROUTES_SQL),
    ("trips_borough_flows", S.TRIPS_BOROUGH_FLOWS_SQL),
    ("trips_payment_fare_stats", S.TRIPS_PAYMENT_FARE_STATS_SQL),
    ("trips_tip_rate_by_hour", S.TRIPS_TIP_RATE_BY_HOUR_SQL),
    ("trips_duration_outliers", S.TRIPS_DURATION_OUTLIERS_SQL),
    ("trips_speed_outliers", S.TRIPS_SPEED_OUTLIERS_SQL),
    ("trips_vendor_share_daily", S.TRIPS_VENDOR_SHARE_DAILY_SQL),
    ("trips_running_revenue", S.TRIPS_RUNNING_REVENUE_SQL),
    ("trips_zone_rank_monthly", S.TRIPS_ZONE_RANK_MONTHLY_SQL),
    ("trips_weekday_hour_profile", S.TRIPS_WEEKDAY_HOUR_PROFILE_SQL),
    ("trips_refunds_daily", S.TRIPS_REFUNDS_DAILY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(T, name)(spark, sf001), sf001, sql)


def test_distance_quantiles_within_one_percent_of_rank(spark, sf001):
    import math

    from oracle import duck

    got = {r["pickup_zone_id"]: r for r in T.trips_distance_quantiles_approx(spark, sf001).collect()}
    _, rows = duck(sf001, f"WITH {S.CURRENT_TRIPS} SELECT pickup_zone_id, trip_distance FROM current_trips "
                          "WHERE trip_distance > 0")
    by_zone = {}
    for z, d in rows:
        by_zone.setdefault(z, []).append(d)
    assert set(got) == set(by_zone)
    for z, ds in by_zone.items():
        ds.sort()
        n = len(ds)
        r = got[z]
        assert r["trips"] == n and r["p50"] <= r["p90"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target, slack = math.ceil(q * n), 0.01 * n
            ranks = [i + 1 for i, x in enumerate(ds) if x == v]
            assert any(abs(k - target) <= slack for k in ranks), (z, q)


def test_distinct_routes_within_five_percent(spark, sf001):
    from oracle import duck

    got = {r["pickup_date"]: (r["trips"], r["routes_approx"]) for r in T.trips_distinct_routes_approx(spark, sf001).collect()}
    _, rows = duck(sf001, f"WITH {S.CURRENT_TRIPS} SELECT CAST(pickup_datetime AS DATE), count(*), "
                          "count(DISTINCT (pickup_zone_id, dropoff_zone_id)) FROM current_trips GROUP BY 1")
    assert len(got) == len(rows)
    close = sum(1 for d, n, k in rows if got[d][0] == n and abs(got[d][1] - k) <= 0.05 * k)
    assert close >= 0.95 * len(rows)
