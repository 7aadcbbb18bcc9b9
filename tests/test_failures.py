"""What a failure, an odd name or odd markup must not lose."""

import random

import pytest
from pyspark.sql import functions as F

from strata.functions.html import visible_text
from strata.operators.graph import connected_components
from strata.operators.model import llm_generate
from strata.plans.trip_csv import read_csv_files
from strata.sinks.datasets import parquet_sink


def test_failed_write_leaves_the_old_rows(spark, tmp_path):
    path = str(tmp_path / "lake" / "trips")
    parquet_sink(spark.range(5), path)
    broken = spark.range(5).withColumn("id", F.raise_error(F.lit("made up for the test")).cast("long"))
    with pytest.raises(Exception, match="made up"):
        parquet_sink(broken, path)
    assert spark.read.parquet(path).count() == 5
    parquet_sink(spark.read.parquet(path).where("id < 3"), path)  # may read what it replaces
    assert spark.read.parquet(path).count() == 3
    assert spark.read.parquet(str(tmp_path / "lake" / "trips")).columns == ["id"]


def test_one_failing_prompt_loses_only_its_own_reply(spark):
    def fails_on_seven():
        def reply(prompts):
            if "7" in prompts:
                raise ValueError("made-up failure")
            return [f"re {p}" for p in prompts]
        return reply

    prompts = spark.range(20).select(F.col("id").cast("string").alias("prompt"))
    rows = {r["prompt"]: r for r in llm_generate(prompts, fails_on_seven, on_error="keep", partitions=1).collect()}
    assert rows["7"]["reply"] is None and "made-up failure" in rows["7"]["error"]
    assert all(r["reply"] == f"re {p}" and r["error"] is None for p, r in rows.items() if p != "7")


def test_page_goes_on_after_unknown_markup():
    assert visible_text("<p>a</p><![foo[x]]><p>b</p>") == "ab"


def test_uploads_of_any_name_are_read(spark, tmp_path):
    folder = tmp_path / "my raw"
    folder.mkdir()
    for name in ("a b.csv", "UP.CSV", "1+1=2%.txt"):
        (folder / name).write_text("vendor_id\n1\n")
    assert {r["file_path"] for r in read_csv_files(spark, str(folder)).collect()} == {"a b.csv", "UP.CSV", "1+1=2%.txt"}


def test_long_shuffled_chain_is_one_component(spark):
    ids = random.Random(4).sample(range(1000), 1000)
    edges = spark.createDataFrame(list(zip(ids, ids[1:], strict=False)), "src long, dst long")
    found = connected_components(spark.range(1001), edges).collect()
    assert {r["component"] for r in found if r["id"] < 1000} == {0}
    assert len(found) == 1001
