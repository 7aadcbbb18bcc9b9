"""Jobs that write the lake, streaming jobs with a restart, and classifiers."""

import pytest
from oracle import assert_same_rows
from pyspark.sql import functions as F

from strata.lake import Lake
from strata.operators.dedupe import earliest_per_key
from strata.plans import classify, trip_jobs
from strata.plans import trips_sql as S
from strata.sources.tables import SCHEMAS, TRIP_COLUMNS, read_table
from strata.streaming import jobs


def test_trips_to_silver_replaces_only_its_dataset(spark, sf001, tmp_path):
    lake = Lake(str(tmp_path))
    spark.range(3).write.parquet(lake.silver_extractions)
    out, counts = trip_jobs.trips_to_silver_counted(spark, sf001, lake.root)
    out2, _ = trip_jobs.trips_to_silver_counted(spark, sf001, lake.root)
    assert spark.read.parquet(lake.silver_extractions).count() == 3
    assert_same_rows(out2, sf001, S.TRIPS_TO_SILVER_SQL)
    assert counts["rows_kept"] == out2.count() and out is not out2
    assert counts["rows_read"] == read_table(spark, sf001, "trips").count()


def test_silver_by_day_partitions(spark, sf001, tmp_path):
    assert_same_rows(trip_jobs.trips_silver_by_day(spark, sf001, str(tmp_path)), sf001, S.TRIPS_SILVER_BY_DAY_SQL)
    parts = {p.name for p in (tmp_path / "silver" / "trips_by_day").iterdir() if p.name.startswith("pickup_date=")}
    assert len(parts) == trip_jobs.trips_silver_by_day(spark, sf001, str(tmp_path)).count()


def test_upsert_in_batches_ends_in_same_table(spark, sf001, tmp_path):
    trips = read_table(spark, sf001, "trips")
    late = trips.where(F.col("ingested_at") >= "2024-02-20")
    early = trips.where(F.col("ingested_at") < "2024-02-20")
    trip_jobs.trips_upsert_latest(spark, sf001, str(tmp_path), incoming=late)
    merged = trip_jobs.trips_upsert_latest(spark, sf001, str(tmp_path), incoming=early)
    assert_same_rows(merged, sf001, S.TRIPS_UPSERT_LATEST_SQL)


def _land(df, landing, batches=2):
    cut = df.agg(F.percentile_approx(F.unix_micros("ingested_at"), 0.5)).first()[0]
    yield df.where(F.unix_micros("ingested_at") <= cut)
    yield df.where(F.unix_micros("ingested_at") > cut)


def test_trip_stream_dedupe_and_windows_survive_restart(spark, sf001, tmp_path):
    lake, landing = str(tmp_path / "lake"), str(tmp_path / "landing")
    trips = read_table(spark, sf001, "trips")
    for part in _land(trips, landing):
        part.write.mode("append").parquet(landing)
        jobs.dedupe_trip_stream(spark, landing, lake)
        jobs.zone_window_counts_stream(spark, landing, lake)
    jobs.dedupe_trip_stream(spark, landing, lake)
    first = jobs.first_arrivals(spark, lake)
    assert first.count() == trips.select("trip_id").distinct().count()
    expected = earliest_per_key(trips, ["trip_id"], ["ingested_at", "source_file"]).select(*TRIP_COLUMNS)
    assert first.exceptAll(expected).count() == 0 and expected.exceptAll(first).count() == 0
    counts = jobs.zone_window_counts(spark, lake)
    exp = (trips.groupBy(F.window("pickup_datetime", "15 minutes").start.alias("window_start"), "pickup_zone_id")
           .agg(F.count(F.lit(1)).alias("rows")))
    assert counts.exceptAll(exp).count() == 0 and exp.exceptAll(counts).count() == 0


def test_reply_stream_and_gold_survive_restart(spark, sf001, tmp_path):
    from strata.plans.replies import gold_counts, parsed_replies, silver_rows

    lake, landing = str(tmp_path / "lake"), str(tmp_path / "landing")
    replies = spark.read.schema(SCHEMAS["model_replies"]).parquet(f"{sf001}/model_replies.parquet")
    ordered = replies.withColumn("_o", F.monotonically_increasing_id())
    cut = ordered.agg(F.percentile_approx("_o", 0.5)).first()[0]
    for cond in (F.col("_o") <= cut, F.col("_o") > cut):
        ordered.where(cond).drop("_o").write.mode("append").parquet(landing)
        jobs.replies_stream_to_silver(spark, landing, lake)
        jobs.gold_counts_stream(spark, lake)
    expected = silver_rows(parsed_replies(spark, sf001))
    got = jobs.stream_silver(spark, lake)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    gold = spark.read.parquet(Lake(lake).gold_insights_stream)
    exp_gold = gold_counts(expected)
    assert sorted(map(tuple, gold.collect()), key=repr) == sorted(map(tuple, exp_gold.collect()), key=repr)


@pytest.mark.parametrize("name,minimum", [("train_topic_classifier", 0.8), ("train_sentiment_classifier", 0.75),
                                          ("distill_model_topics", 0.6)])
def test_classifier_held_out_accuracy(spark, data_root, name, minimum):
    p = getattr(classify, name)(spark, f"{data_root}/sf0.1")
    label = "target" if name == "distill_model_topics" else "label"
    acc = p.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]
    assert acc >= minimum
    assert p.where(F.pmod("text_id", F.lit(5)) != 0).count() == 0


def test_gold_reports_from_materialized_current_table(spark, sf001, tmp_path):
    from strata.plans import trips

    summary = {r["report"]: r["rows"] for r in trip_jobs.trips_gold_reports(spark, sf001, str(tmp_path)).collect()}
    assert set(summary) == set(trip_jobs.CURRENT_TRIP_REPORTS)
    for name in ("trips_zone_daily", "trips_top_routes", "trips_passenger_histogram", "trips_enrich_zones"):
        direct = sorted(map(tuple, getattr(trips, name)(spark, sf001).collect()), key=repr)
        gold = sorted(map(tuple, spark.read.parquet(f"{tmp_path}/gold/{name}").collect()), key=repr)
        assert gold == direct and summary[name] == len(direct)
