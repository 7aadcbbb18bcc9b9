"""Trips merged load by load: any split and order, untouched files, interrupted runs."""

import datetime as dt

import pytest
from oracle import assert_same_rows
from pyspark.sql import functions as F

from strata.lake import Lake
from strata.plans import trip_merges, trips_sql
from strata.sinks import partitions
from strata.sources.tables import TRIP_COLUMNS, read_table

def _loads(trips, n, seed):
    part = F.pmod(F.xxhash64(F.lit(seed), "trip_id", "ingested_at", "total_amount"), F.lit(n))
    return [trips.where(part == k) for k in range(n)]

def _files(folder):
    return {str(p.relative_to(folder)): p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}

@pytest.mark.parametrize("loads, seed", [(2, 1), (3, 2)])
def test_zone_totals_in_any_loads(spark, sf0001, tmp_path, loads, seed):
    trips = read_table(spark, sf0001, "trips")
    for load in _loads(trips, loads, seed):
        gold = trip_merges.refresh_zone_daily(spark, load, str(tmp_path))
    assert_same_rows(gold, sf0001, trips_sql.TRIPS_ZONE_DAILY_SQL)

def _trip(trip_id, day, ingested, passengers=1, amount=10.0, file="a.csv"):
    at = dt.datetime(2024, 1, day, 12, tzinfo=dt.timezone.utc)
    row = dict.fromkeys(TRIP_COLUMNS) | {
        "trip_id": trip_id, "pickup_datetime": at, "passenger_count": passengers, "pickup_zone_id": 7, "total_amount": amount,
        "source_file": file, "ingested_at": dt.datetime(2024, 2, ingested, tzinfo=dt.timezone.utc)}
    return tuple(row[c] for c in TRIP_COLUMNS)

def _frame(spark, *rows):
    from strata.sources.tables import SCHEMAS

    return spark.createDataFrame(list(rows), SCHEMAS["trips"])

def _totals(gold):
    return {(r["pickup_date"].day, r["trips"], r["revenue"]) for r in gold.collect()}

def test_only_touched_dates_change(spark, tmp_path):
    root = str(tmp_path)
    trip_merges.refresh_zone_daily(spark, _frame(spark, _trip(1, 1, 1), _trip(2, 2, 1), _trip(3, 3, 1)), root)
    before = _files(tmp_path / "gold" / "zone_daily")
    # Trip 1 moves from the first to the second day, which leaves no trip on the first.
    gold = trip_merges.refresh_zone_daily(spark, _frame(spark, _trip(1, 2, 2, amount=5.0)), root)
    assert _totals(gold) == {(2, 2, 15.0), (3, 1, 10.0)}
    after = _files(tmp_path / "gold" / "zone_daily")
    third = {name: at for name, at in before.items() if "2024-01-03" in name}
    assert third and third.items() <= after.items()
    assert not any("2024-01-01" in name for name in after)
    # An older version and a repeated row change no total.
    gold = trip_merges.refresh_zone_daily(spark, _frame(spark, _trip(1, 3, 1, amount=9.0), _trip(2, 2, 1)), root)
    assert _totals(gold) == {(2, 2, 15.0), (3, 1, 10.0)}
    assert _totals(trip_merges.refresh_zone_daily(spark, _frame(spark), root)) == {(2, 2, 15.0), (3, 1, 10.0)}

@pytest.mark.parametrize("moves", range(5))
def test_interrupted_run_is_finished_by_the_next(spark, tmp_path, monkeypatch, moves):
    root = str(tmp_path)
    trip_merges.refresh_zone_daily(spark, _frame(spark, _trip(1, 1, 1), _trip(2, 2, 1)), root)
    files = partitions._files

    def stopping(left):
        def _stopping(spark, path):
            fs, to_path = files(spark, path)

            class Stops:
                def __getattr__(self, name):
                    return getattr(fs, name)

                def rename(self, source, target):
                    left[0] -= 1
                    return left[0] >= 0 and fs.rename(source, target)

            return Stops(), to_path
        return _stopping

    monkeypatch.setattr(partitions, "_files", stopping([moves]))
    with pytest.raises(OSError):
        trip_merges.refresh_zone_daily(spark, _frame(spark, _trip(1, 2, 2, amount=5.0)), root)
    monkeypatch.setattr(partitions, "_files", files)
    gold = trip_merges.refresh_zone_daily(spark, _frame(spark, _trip(3, 3, 1)), root)
    assert _totals(gold) == {(2, 2, 15.0), (3, 1, 10.0)}

@pytest.mark.parametrize("loads, seed", [(1, 0), (3, 3)])
def test_version_history_in_any_loads(spark, sf0001, tmp_path, monkeypatch, loads, seed):
    monkeypatch.setattr(trip_merges, "HISTORY_TRIPS", 500)
    for load in _loads(read_table(spark, sf0001, "trips"), loads, seed):
        history = trip_merges.merge_trip_history(spark, load, str(tmp_path))
    assert_same_rows(history, sf0001, trips_sql.TRIP_VERSIONS_SQL)
    current = history.where("is_current").withColumnRenamed("valid_from", "ingested_at").select(*TRIP_COLUMNS)
    assert_same_rows(current, sf0001, trips_sql.TRIPS_UPSERT_LATEST_SQL)

def test_version_history_moves_rows_once(spark, tmp_path, monkeypatch):
    plans = []

    def replace(df, path, column, values, arranged=False):
        plans.append((df._jdf.queryExecution().executedPlan().toString().count("Exchange "), arranged))

    monkeypatch.setattr(trip_merges, "replace_partitions", replace)
    trip_merges.merge_trip_history(spark, _frame(spark, _trip(1, 1, 1), _trip(1, 1, 2)), str(tmp_path))
    assert plans == [(1, True)]

def test_rows_outside_the_partitions_are_refused(spark, tmp_path):
    with pytest.raises(ValueError, match="day=2"):
        partitions.replace_partitions(spark.createDataFrame([(1, 2)], "x int, day int"), str(tmp_path / "t"), "day", [1])

def test_lake_names_are_siblings():
    assert Lake("x").gold_zone_daily == "x/gold/zone_daily"
