"""Jobs that build on earlier runs: recrawled pages, strict reply loads and the whole lake."""

import datetime as dt
import json
import uuid

import pandas as pd
import pytest
from pyspark.sql import functions as F

import reference as ref
from strata.functions.html import visible_text
from strata.lake import Lake
from strata.plans import lakehouse, recrawl, replies
from strata.plans.texts import PROMPT_INSTRUCTIONS
from strata.sinks.objects import write_object_files
from strata.sources.tables import SCHEMAS, read_table


def counting_model(folder):
    """A model made up for the tests: it answers with the document's length and notes each call in ``folder``."""
    skip = len(PROMPT_INSTRUCTIONS)

    def backend():
        def generate(prompts):
            for prompt in prompts:
                (folder / uuid.uuid4().hex).write_text(prompt[skip:])
            return [json.dumps({"topic": str(len(p) - skip), "sentiment": None, "summary": p[skip:skip + 20]}) for p in prompts]
        return generate

    folder.mkdir()
    return backend


def _document(html):
    return ref.concat_lines(ref.drop_blank_lines(visible_text(html)))


def _latest_texts(pages):
    """Per URL: the latest page, its text and since when it has been the same."""
    found = {}
    for page in sorted(pages, key=lambda p: (p["fetched_at"], p["page_id"])):
        if 200 <= page["http_status"] <= 299 and page["html"] is not None:
            text = _document(page["html"])
            _, before, since = found.get(page["url"], (None, None, None))
            found[page["url"]] = (page["page_id"], text, since if text == before else page["fetched_at"])
    return found


@pytest.mark.parametrize("runs", [1, 3])
def test_recrawl_in_any_runs(spark, sf001, tmp_path, runs):
    pages = read_table(spark, sf001, "web_pages")
    rows = sorted((r.asDict() for r in pages.collect()), key=lambda p: (p["fetched_at"], p["page_id"]))
    model = counting_model(tmp_path / "calls")
    size = -(-len(rows) // runs)
    for at in range(0, len(rows), size):
        run = pages.where(F.col("page_id").isin([p["page_id"] for p in rows[at:at + size]]))
        out = recrawl.recrawl_to_silver(spark, run, str(tmp_path / "lake"), model)
    got = {r["url"]: (r["page_id"], r["text_since"], r["topic"], r["summary"]) for r in out.collect()}
    assert got == {url: (page_id, since, str(len(text)), text[:20]) for url, (page_id, text, since) in _latest_texts(rows).items()}


def test_model_sees_only_changed_pages(spark, tmp_path):
    def fetched(*found):
        rows = [(page_id, url, dt.datetime(2024, 1, day), status, "text/html", html) for page_id, url, day, status, html in found]
        return spark.createDataFrame(rows, SCHEMAS["web_pages"])

    calls, lake = tmp_path / "calls", str(tmp_path / "lake")
    model = counting_model(calls)

    def run(*found):
        before = set(calls.iterdir())
        out = recrawl.recrawl_to_silver(spark, fetched(*found), lake, model)
        rows = {r["url"]: (r["page_id"], r["text_since"].day, r["summary"]) for r in out.collect()}
        return rows, sorted(p.read_text() for p in set(calls.iterdir()) - before)

    first = [(1, "a", 1, 200, "<p>one</p>"), (2, "b", 1, 200, "<p>two</p>")]
    assert run(*first) == ({"a": (1, 1, "one"), "b": (2, 1, "two")}, ["one", "two"])
    assert run(*first) == ({"a": (1, 1, "one"), "b": (2, 1, "two")}, [])
    # Other markup, a failed fetch and an old page ask nothing; a new text and one that comes back do.
    assert run((3, "a", 2, 200, "<b>one</b>"), (4, "b", 2, 500, "<p>gone</p>"), (5, "b", 3, 200, None)) == (
        {"a": (3, 1, "one"), "b": (2, 1, "two")}, [])
    assert run((6, "a", 3, 200, "new"), (7, "a", 4, 200, "one"), (8, "c", 4, 200, "")) == (
        {"a": (7, 4, "one"), "b": (2, 1, "two"), "c": (8, 4, "")}, ["", "one"])


def test_recrawl_keeps_silver_when_a_reply_is_malformed(spark, tmp_path):
    page = spark.createDataFrame([(1, "a", dt.datetime(2024, 1, 1), 200, None, "x")], SCHEMAS["web_pages"])
    recrawl.recrawl_to_silver(spark, page, str(tmp_path / "lake"), counting_model(tmp_path / "calls"))
    changed = page.withColumn("fetched_at", F.lit(dt.datetime(2024, 1, 2))).withColumn("html", F.lit("y"))
    with pytest.raises(replies.MalformedReplyError, match="for a"):
        recrawl.recrawl_to_silver(spark, changed, str(tmp_path / "lake"), lambda: lambda prompts: ["no JSON"] * len(prompts))
    nothing = recrawl.recrawl_to_silver(spark, page.limit(0), str(tmp_path / "lake"), None)
    assert [(r["url"], r["summary"]) for r in nothing.collect()] == [("a", "x")]


def test_whole_lake_twice_and_a_failing_job(spark, sf001, tmp_path):
    uploads, lake = str(tmp_path / "uploads"), str(tmp_path / "lake")
    file = "passenger_count,vendor_id,trip_distance,pickup_datetime,dropoff_datetime\n3,1,2.0,,\nx,1,1.0,,\n"
    write_object_files(spark.createDataFrame([("a.csv", file)], "path string, content string"), uploads, "path", "content").count()
    model = counting_model(tmp_path / "calls")
    counts = [{r["dataset"]: r["rows"] for r in lakehouse.refresh_lake(spark, sf001, uploads, lake, model).collect()} for _ in range(2)]
    assert counts[0] == counts[1]
    trips, queue, pages = (pd.read_parquet(f"{sf001}/{t}.parquet") for t in ("trips", "crawl_queue", "web_pages"))
    last = pages.sort_values(["fetched_at", "page_id"]).groupby("url").tail(1)
    landed = set(last[last.http_status.between(200, 299) & last.html.notna()].url) & set(queue.url)
    assert counts[0]["silver/trips"] == (trips.passenger_count > 0).sum()
    assert counts[0]["processed/trips"] == 2
    assert counts[0]["bronze/documents"] == counts[0]["silver/extractions"] == len(landed)
    topics = spark.read.parquet(Lake(lake).silver_extractions).select("topic", "sentiment").distinct().count()
    assert counts[0]["gold/insights"] == topics
    with pytest.raises(replies.MalformedReplyError):
        lakehouse.refresh_lake(spark, sf001, uploads, lake, lambda: lambda prompts: ["no JSON"] * len(prompts))
    assert spark.read.parquet(Lake(lake).silver_extractions).count() == len(landed)
