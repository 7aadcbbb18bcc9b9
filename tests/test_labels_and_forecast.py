"""Canonical labels, summary grounding and the demand forecast against plain Python."""

from collections import Counter
from datetime import datetime, timedelta, timezone
from unicodedata import category

import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.plans import forecast, insights


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_canonical_labels(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    texts = [r.asDict() for r in insights.current_extractions(spark, d).collect()]
    labels = pd.read_parquet(f"{d}/text_labels.parquet").astype(object).where(lambda t: t.notna(), None)
    latest = labels.groupby(["text_id", "annotator"]).labeled_at.transform("max") == labels.labeled_at
    mapping = {}
    for column in ("topic", "sentiment"):
        humans = {}
        for text_id, annotator, label in {tuple(r) for r in labels[latest][["text_id", "annotator", column]].itertuples(index=False)}:
            if label is not None:
                humans.setdefault(text_id, []).append(label)
        votes = {}
        for row in texts:
            if row[column] is not None:
                row[column] = row[column].strip().lower()
                votes.setdefault(row[column], Counter()).update(humans.get(row["text_id"], []))
        used = set(labels[column])
        mapping[column] = {label: label if label in used or not count else min(count, key=lambda h: (-count[h], h))
                           for label, count in votes.items()} | {None: None}
    want = Counter((mapping["topic"][r["topic"]], mapping["sentiment"][r["sentiment"]]) for r in texts)
    got = insights.gold_canonical_labels(spark, d).collect()
    assert {(r["topic"], r["sentiment"]): r["texts"] for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_summary_grounding(spark, data_root, tables):
    d = f"{data_root}/{tables}"

    def words(text):
        return {w.lower() for w in "".join(c if category(c)[0] == "L" or category(c) == "Nd" else " " for c in text).split()}

    bodies = pd.read_parquet(f"{d}/landed_texts.parquet").dropna(subset="body").set_index("text_id").body
    want = {}
    for r in insights.current_extractions(spark, d).collect():
        if r["summary"] is not None and r["text_id"] in bodies.index:
            said = words(r["summary"])
            found = len(said & words(bodies[r["text_id"]]))
            want[r["text_id"]] = (len(said), found, found / len(said) if said else None)
    got = insights.summary_grounding(spark, d)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == want and want
    assert "Python" not in got._jdf.queryExecution().executedPlan().toString()


def test_forecast_beats_repeating_and_sees_only_the_past(spark, sf001):
    got = forecast.zone_demand_forecast(spark, sf001).toPandas()
    trips = pd.read_parquet(f"{sf001}/trips.parquet").sort_values(["ingested_at", "source_file"]).groupby("trip_id").tail(1)
    hour = trips.pickup_datetime.dt.tz_localize(None).dt.floor("h")
    start = pd.Timestamp("2024-03-18")
    demand = Counter(zip(trips.pickup_zone_id, hour))
    zones = set(trips.pickup_zone_id[hour < start])
    hours = pd.date_range(start, periods=336, freq="h")
    assert len(got) == len(zones) * 336 and (got.predicted >= 0).all()
    at = dict(zip(zip(got.pickup_zone_id, got.pickup_hour), zip(got.trips, got.predicted)))
    ours = theirs = 0.0
    for zone in zones:
        for when in hours:
            actual, predicted = at[zone, when]
            assert actual == demand[zone, when]
            ours += (predicted - actual) ** 2
            theirs += (demand[zone, when - pd.Timedelta(days=14)] - actual) ** 2
    assert ours <= 0.6 * theirs


def test_forecast_ignores_later_demand(spark):
    start = datetime(2024, 2, 5, tzinfo=timezone.utc)
    rows = [(zone, start + timedelta(hours=h), 1 + h % 5) for zone in (1, 2) for h in range(-336 * 2, 100, 7)]
    demand = spark.createDataFrame(rows, "pickup_zone_id long, pickup_hour timestamp, trips long")
    known = demand.where(F.unix_micros("pickup_hour") < int(start.timestamp()) * 1_000_000)
    whole, past = ({(r[0], r[1]): r["predicted"] for r in forecast.forecast_demand(d, start, 2, 4).collect()} for d in (demand, known))
    assert whole == past and len(past) == 672
    assert forecast.forecast_demand(demand.limit(0), start, 2, 4).count() == 0
