"""Properties: JVM text cleanup agrees with Python on generated strings, and
the trip and reply plans stay free of Python and read only what they use."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import reference as ref
from strata.functions.replies import clean_reply, parse_reply
from strata.functions.text import concat_lines, drop_blank_lines, strip_ws, word_count
from strata.plans import replies, trips

# Characters that stress line and white-space rules, plus fences and JSON.
ALPHABET = st.sampled_from(list("ab {}\":,[]`jsonJSON") + ["\n", "\r", "\r\n", "\t", "\x0b", "\x0c", "\x1c",
                                                          "\x85", "\xa0", " ", " ", "　", "é"])
TEXTS = st.lists(st.lists(ALPHABET, max_size=30).map("".join), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(TEXTS)
def test_cleanup_agrees_with_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", drop_blank_lines("s").alias("d"), concat_lines("s").alias("c"),
                     strip_ws("s").alias("w"), word_count("s").alias("n"),
                     drop_blank_lines(drop_blank_lines("s")).alias("dd"),
                     clean_reply("s").alias("r"), parse_reply("s").alias("p")).collect()
    for row in rows:
        s = row["s"]
        assert row["d"] == ref.drop_blank_lines(s)
        assert row["dd"] == row["d"]
        assert row["c"] == ref.concat_lines(s)
        assert row["w"] == s.strip()
        assert row["n"] == len(s.split())
        assert row["r"] == ref.clean_reply(s)
        assert tuple(row["p"]) == ref.parse_reply(ref.clean_reply(s))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_trip_and_reply_plans(spark, sf001):
    for df in (trips.trips_zone_daily(spark, sf001), trips.trips_enrich_zones(spark, sf001),
               replies.parse_replies(spark, sf001), replies.reply_failure_summary(spark, sf001)):
        plan = _plan(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "MapInPandas" not in plan


def test_gold_reads_only_its_keys(spark, sf001, tmp_path):
    lake = str(tmp_path)
    replies.replies_to_silver(spark, sf001, lake)
    silver = spark.read.parquet(f"{lake}/silver/extractions")
    plan = _plan(replies.gold_counts(silver.select("topic", "sentiment")))
    assert "ReadSchema: struct<topic:string,sentiment:string>" in plan


def test_results_do_not_depend_on_partitioning(spark, sf001):
    base = sorted(map(tuple, trips.trips_zone_daily(spark, sf001).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        again = sorted(map(tuple, trips.trips_zone_daily(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert len(base) == len(again)
    assert all(a[:4] == b[:4] and abs(a[4] - b[4]) < 1e-6 * max(1.0, abs(a[4])) for a, b in zip(base, again))


def test_gold_counts_sum_to_silver_rows(spark, sf001):
    p = replies.parsed_replies(spark, sf001)
    silver = replies.silver_rows(p)
    total = replies.gold_counts(silver).agg(F.sum("sentiment_count")).first()[0]
    assert total == silver.count()


def test_results_do_not_depend_on_session_time_zone(spark, sf001, tmp_path):
    from strata.plans import trip_jobs

    def run(tz, i):
        spark.conf.set("spark.sql.session.timeZone", tz)
        try:
            out = []
            for df in (trips.trips_hourly_demand(spark, sf001), trips.trips_late_arrivals(spark, sf001),
                       trip_jobs.trips_silver_by_day(spark, sf001, str(tmp_path / str(i)))):
                cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c).cast("string").alias(c)
                        for c, t in df.dtypes]
                out.append(sorted(map(repr, df.select(*cols).collect())))
            return out
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")

    assert run("UTC", 0) == run("America/New_York", 1)


def _formatted(df):
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_zone_lookups_are_broadcast_and_scans_pruned(spark, sf001):
    plan = _formatted(trips.trips_enrich_zones(spark, sf001))
    assert plan.count("BroadcastHashJoin") >= 2
    assert ("ReadSchema: struct<trip_id:bigint,pickup_zone_id:bigint,dropoff_zone_id:bigint,source_file:string,"
            "ingested_at:timestamp>") in plan
    hourly = _formatted(trips.trips_hourly_demand(spark, sf001))
    assert "ReadSchema: struct<trip_id:bigint,pickup_datetime:timestamp,passenger_count:int," in hourly
    assert "total_amount" not in hourly and "store_and_fwd_flag" not in hourly
