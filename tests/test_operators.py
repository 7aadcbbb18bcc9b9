"""Executor-side operators: model calls, live fetches, lookup joins, graph
components and string-similarity links."""

import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from strata.operators.graph import connected_components
from strata.operators.joins import fits_broadcast, lookup_join
from strata.operators.model import llm_generate
from strata.operators.strings import edit_distance_one_pairs
from strata.sources.web import http_fetch

# The made-up backends below run on Python workers, which cannot import this file.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def upper_backend():
    # A made-up model for the test: it answers each prompt in upper case.
    def generate(prompts):
        return [p.upper() for p in prompts]
    return generate


def failing_backend():
    # A made-up model for the test that always fails.
    def generate(prompts):
        raise RuntimeError("model unavailable")
    return generate


def test_llm_generate_keeps_rows_and_skips_null_prompts(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id long, prompt string")
    got = sorted(tuple(r) for r in llm_generate(df, upper_backend, partitions=2).collect())
    assert got == [(1, "a", "A"), (2, None, None), (3, "c", "C")]


def test_llm_generate_error_modes(spark):
    df = spark.createDataFrame([(1, "a")], "id long, prompt string")
    kept = llm_generate(df, failing_backend, on_error="keep").collect()[0]
    assert kept["reply"] is None and "model unavailable" in kept["error"]
    with pytest.raises(Exception):
        llm_generate(df, failing_backend).collect()


def fake_web():
    # Made-up responses for the test, keyed by URL.
    pages = {"http://a.example/": (200, "<p>hi</p>"), "http://b.example/": (404, None),
             "http://c.example/": (200, None)}

    def get(url):
        return pages.get(url, (None, None))
    return get


def test_http_fetch_statuses(spark):
    q = spark.createDataFrame([(1, "http://a.example/"), (2, "http://b.example/"), (3, "http://c.example/"),
                               (4, "http://d.example/"), (5, None)], "url_id long, url string")
    got = {r["url_id"]: (r["status"], r["html"], r["error"]) for r in http_fetch(q, fake_web, partitions=2).collect()}
    assert got == {1: (200, "<p>hi</p>", None), 2: (404, None, "http_404"), 3: (200, None, "empty_body"),
                   4: (None, None, "no_response"), 5: (None, None, "no_response")}


def test_lookup_join_broadcasts_only_small_sides(spark):
    fact = spark.range(100).withColumn("k", F.col("id") % 3)
    dim = spark.createDataFrame([(0, "x"), (1, "y")], "k long, name string")
    assert fits_broadcast(dim)
    assert not fits_broadcast(dim, max_rows=1)
    j = lookup_join(fact, dim, "k")
    assert j.count() == 100 and j.where(F.col("name").isNull()).count() == 33


def test_components_follow_long_chains(spark):
    n = 40
    v = spark.createDataFrame([(i,) for i in range(n)] + [(100,), (101,)], "id long")
    e = spark.createDataFrame([(i, i + 1) for i in range(n - 1)] + [(101, 100)], "src long, dst long")
    got = {r["id"]: r["component"] for r in connected_components(v, e).collect()}
    assert all(got[i] == 0 for i in range(n)) and got[100] == got[101] == 100


def test_edit_distance_links(spark):
    labels = ["sport", "sports", "spert", "food", "foods", "fod", "x", "y", "", "travel"]
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    edges = {tuple(sorted(r)) for r in edit_distance_one_pairs(df, "label").collect()}
    v = spark.createDataFrame([(x,) for x in labels], "id string")
    comp = {r["id"]: r["component"] for r in connected_components(
        v, spark.createDataFrame(sorted(edges), "src string, dst string")).collect()}
    assert comp["sports"] == comp["spert"] == "spert"
    assert comp["foods"] == comp["fod"] == "fod"
    assert comp["x"] == comp["y"] == comp[""] == ""
    assert comp["travel"] == "travel"


def picky_backend():
    # A made-up model for the test: fenced JSON for most prompts, prose for one.
    def generate(prompts):
        out = []
        for p in prompts:
            doc = p.rsplit("\n", 1)[-1]
            out.append("no idea" if doc == "bad" else '```json\n{"topic": "%s", "sentiment": "neutral"}\n```' % doc)
        return out
    return generate


def test_text_to_silver_fail_and_keep(spark, tmp_path):
    from strata.plans.extraction import text_to_silver
    from strata.plans.replies import MalformedReplyError

    docs = spark.createDataFrame([(1, "alpha"), (2, "bad"), (3, None), (4, "be\nta")], "text_id long, body string")
    lake = str(tmp_path)
    with pytest.raises(MalformedReplyError):
        text_to_silver(spark, docs, lake, picky_backend)
    kept = text_to_silver(spark, docs, lake, picky_backend, on_error="keep")
    assert sorted((r["text_id"], r["topic"]) for r in kept.collect()) == [(1, "alpha"), (4, "beta")]
    errors = spark.read.parquet(f"{lake}/silver/extraction_errors").collect()
    assert [(r["text_id"], r["reply"]) for r in errors] == [(2, "no idea")]


def test_trip_operators_on_dirty_values(spark, tmp_path):
    from strata.operators.trips import derive_increment, filter_positive, preview, row_counts
    from strata.sources.tables import csv_scan, text_scan

    # Made-up uploads for the test: typed file and a file whose passenger cell is text.
    (tmp_path / "typed").mkdir()
    (tmp_path / "typed" / "a.csv").write_text("vendor_id,passenger_count\n1,4\n1,0\n2,-1\n2,\n1,2147483647\n")
    (tmp_path / "text").mkdir()
    (tmp_path / "text" / "b.csv").write_text("vendor_id,passenger_count\n1,x\n1,2\n")
    typed = csv_scan(spark, str(tmp_path / "typed"))
    assert dict(typed.dtypes)["passenger_count"] == "int"
    kept = sorted(r[1] for r in filter_positive(typed).collect())
    assert kept == [4, 2147483647]
    inc = {r["passenger_count"]: r["new_column"] for r in derive_increment(typed).collect()}
    assert inc == {4: 5, 0: 1, -1: 0, None: None, 2147483647: None}
    counts = row_counts(typed, F.col("passenger_count") > 0).first()
    assert (counts["rows_in"], counts["rows_out"]) == (5, 2)
    text = csv_scan(spark, str(tmp_path / "text"))
    assert [r[1] for r in filter_positive(text).collect()] == ["2"]
    files = text_scan(spark, str(tmp_path / "text"))
    assert files.count() == 1 and files.first()["text"].startswith("vendor_id")
    top = preview(typed, n=2, order_by=["passenger_count"]).collect()
    assert len(top) == 2


def test_csv_scan_rejects_reordered_header_with_schema(spark, tmp_path):
    from strata.sources.tables import csv_scan

    # Made-up upload for the test with its columns in another order.
    (tmp_path / "a.csv").write_text("passenger_count,vendor_id\n1,2\n")
    with pytest.raises(Exception):
        csv_scan(spark, str(tmp_path), "vendor_id int, passenger_count int").collect()
