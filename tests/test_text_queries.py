"""Text-track and label queries against reference SQL and brute force."""

import itertools

import pytest
from oracle import assert_same_rows, duck
from pyspark.sql import functions as F

from strata.plans import insights as I
from strata.plans import texts as X

SQL_CASES = [
    ("crawl_queue_dedupe", X.crawl_queue_dedupe, X.CRAWL_QUEUE_DEDUPE_SQL),
    ("fetch_pages", X.fetch_pages, X.FETCH_PAGES_SQL),
    ("fetch_failures_by_host", X.fetch_failures_by_host, X.FETCH_FAILURES_BY_HOST_SQL),
    ("duplicate_texts_exact", X.duplicate_texts_exact, X.DUPLICATE_TEXTS_EXACT_SQL),
    ("preview_texts", X.preview_texts, X.PREVIEW_TEXTS_SQL),
    ("annotator_agreement", I.annotator_agreement, I.ANNOTATOR_AGREEMENT_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql(spark, data_root, tables, name, query, sql):
    d = f"{data_root}/{tables}"
    assert_same_rows(query(spark, d), d, sql)


def test_build_prompts(spark, sf001):
    got = X.build_prompts(spark, sf001)
    sql = X.BUILD_PROMPTS_SQL.replace("$instructions", "'" + X.PROMPT_INSTRUCTIONS.replace("'", "''") + "'")
    assert_same_rows(got, sf001, sql)


def test_bronze_roundtrip_keeps_every_character(spark, sf001, tmp_path):
    got = {r["object_key"]: r["body"] for r in X.bronze_text_files_roundtrip(spark, sf001, str(tmp_path)).collect()}
    _, rows = duck(sf001, "SELECT object_key, body FROM landed_texts WHERE body IS NOT NULL")
    assert got == dict(rows)


def test_distinct_urls_per_host_close_to_exact(spark, sf001):
    got = {r["host"]: (r["requests"], r["distinct_urls_approx"])
           for r in X.distinct_urls_per_host_approx(spark, sf001).collect()}
    exact_sql = X.CRAWL_QUEUE_DEDUPE_SQL.replace(
        "SELECT url, count(*) AS requests", "SELECT url, count(*) AS requests_per_url")
    _, rows = duck(sf001, f"""
        WITH d AS ({X.CRAWL_QUEUE_DEDUPE_SQL})
        SELECT CASE WHEN strpos(url, '://') > 0 THEN lower(regexp_extract(url, '://([^/]*)', 1)) END,
               sum(requests), count(*) FROM d GROUP BY 1""")
    assert exact_sql
    assert len(got) == len(rows)
    for host, requests, distinct in rows:
        r, approx = got[host]
        assert r == requests
        assert abs(approx - distinct) <= 0.05 * distinct


def _shingles(text):
    w = text.split()
    return {" ".join(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_near_duplicates_against_all_pairs(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    got = {(r[0], r[1]): r[2] for r in X.near_duplicate_texts(spark, d).collect()}
    _, rows = duck(d, "SELECT text_id, body FROM landed_texts WHERE body IS NOT NULL")
    sets = {i: _shingles(b) for i, b in rows if b.split()}
    exact = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        exact[(a, b)] = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    for pair, j in got.items():
        assert j >= 0.7 and abs(exact[pair] - j) < 1e-12
    assert all(p in got for p, j in exact.items() if j >= 0.9)


def test_pages_to_bronze_keeps_old_bronze_when_every_fetch_fails(spark, tmp_path):
    from datetime import datetime, timezone

    from strata.sources.tables import SCHEMAS

    t0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
    # Made-up crawl for the test: one good page, then a run where nothing can be fetched.
    good, bad = tmp_path / "good", tmp_path / "bad"
    for d, url in ((good, "http://a.example/x"), (bad, "http://nowhere.example/")):
        d.mkdir()
        spark.createDataFrame([(1, url, t0, "t", 1), (2, "", t0, "t", 1), (3, None, t0, "t", 1)],
                              SCHEMAS["crawl_queue"]).write.parquet(str(d / "crawl_queue.parquet"))
        spark.createDataFrame([(7, "http://a.example/x", t0, 200, "text/html", "<p>hi</p>\n\n<p>there</p>"),
                               (8, "http://b.example/", t0, 500, "text/html", None)],
                              SCHEMAS["web_pages"]).write.parquet(str(d / "web_pages.parquet"))
    lake = str(tmp_path / "lake")
    first = sorted(map(tuple, X.pages_to_bronze(spark, str(good), lake).collect()))
    assert first == [("http://a.example/x", 7, "hi\nthere")]
    again = sorted(map(tuple, X.pages_to_bronze(spark, str(bad), lake).collect()))
    assert again == first
    failures = spark.read.parquet(f"{lake}/reports/fetch_failures").collect()
    assert [(r["url"], r["error"]) for r in failures] == [("http://nowhere.example/", "no_response")]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_page_refetch_changes_against_python(spark, data_root, tables):
    from strata.functions.html import visible_text

    d = f"{data_root}/{tables}"
    _, rows = duck(d, "SELECT url, fetched_at, html FROM web_pages WHERE http_status = 200 AND html IS NOT NULL")
    by_url = {}
    for url, at, html in rows:
        by_url.setdefault(url, []).append((at.replace(tzinfo=None), visible_text(html)))
    exp = {u: (len(v), len({t for _, t in v}), min(a for a, _ in v), max(a for a, _ in v))
           for u, v in by_url.items() if len(v) >= 2}
    got = {r["url"]: (r["fetches"], r["distinct_texts"], r["first_fetched_at"].replace(tzinfo=None),
                      r["last_fetched_at"].replace(tzinfo=None))
           for r in X.page_refetch_changes(spark, d).collect()}
    assert got == exp
    assert all(r["changed"] == (r["distinct_texts"] > 1) for r in X.page_refetch_changes(spark, d).collect())


def test_pages_to_bronze_fetches_each_url_once(spark, tmp_path):
    from datetime import datetime, timezone

    from strata.sources.tables import SCHEMAS

    asked = tmp_path / "asked"
    asked.mkdir()

    def transport():
        # Made-up responses for the test; every request leaves a file.
        def get(url):
            import uuid

            (asked / uuid.uuid4().hex).write_text(url)
            return (200, "<p>hi</p>") if url.endswith("/x") else (404, None)
        return get

    t0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
    urls = ["http://a.example/x", "http://a.example/x", "http://b.example/", "", None]
    spark.createDataFrame([(k, u, t0, "t", 1) for k, u in enumerate(urls)],
                          SCHEMAS["crawl_queue"]).write.parquet(str(tmp_path / "crawl_queue.parquet"))
    lake = str(tmp_path / "lake")
    got = X.pages_to_bronze(spark, str(tmp_path), lake, transport, connections=2).collect()
    assert [tuple(r) for r in got] == [("http://a.example/x", None, "hi")]
    assert sorted(p.read_text() for p in asked.iterdir()) == ["http://a.example/x", "http://b.example/"]
    failures = spark.read.parquet(f"{lake}/reports/fetch_failures").collect()
    assert [tuple(r) for r in failures] == [("http://b.example/", "http_404")]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_replayed_extraction_is_the_current_one_of_landed_texts(spark, data_root, tables):
    from strata.plans.extraction import text_to_silver_replayed
    from strata.plans.replies import latest_extraction_per_text
    from strata.sources.tables import read_table

    d = f"{data_root}/{tables}"
    got = text_to_silver_replayed(spark, d).collect()
    landed = read_table(spark, d, "landed_texts").where("body is not null").select("text_id").distinct()
    want = latest_extraction_per_text(spark, d).join(landed, "text_id").select("text_id", "topic", "sentiment", "summary").collect()
    assert got and sorted(map(repr, got)) == sorted(map(repr, want))


def test_object_files_are_listed_and_read_by_tasks(spark, tmp_path):
    from strata.sinks.objects import write_object_files
    from strata.sources.objects import read_object_files

    texts = {"a.txt": "one\r\n", "b/c/d.txt": "", "b/e f%20.csv": "\u00e9\n"}
    write_object_files(spark.createDataFrame(list(texts.items()), "key string, body string"), str(tmp_path), "key", "body").count()
    (tmp_path / "b" / "_hidden").write_text("x")
    files = read_object_files(spark, str(tmp_path))
    assert {r["object_key"]: r["body"] for r in files.collect()} == texts
    assert not [f for f in files.inputFiles() if f.endswith((".txt", ".csv"))]  # the driver keeps no list of them
    assert [r["object_key"] for r in read_object_files(spark, str(tmp_path), "*.csv").collect()] == ["b/e f%20.csv"]


def test_pages_reach_python_in_small_batches(spark, monkeypatch):
    from strata.functions import html

    monkeypatch.setattr(html, "_visible_texts", lambda pages: pages.map(lambda _: str(len(pages))))
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    pages = spark.range(0, 900, 1, 1).select(F.repeat(F.lit("x"), 20_000).alias("html"))
    assert pages.select(html.html_to_text("html").cast("int").alias("n")).agg(F.max("n")).first()[0] < 200


def test_texts_are_cut_into_shingles_once_in_small_batches(spark, monkeypatch, tmp_path):
    from strata.operators import similarity

    def noted(texts, k, folder=str(tmp_path)):
        import tempfile

        with tempfile.NamedTemporaryFile("w", dir=folder, delete=False) as note:
            note.write(str(len(texts)))
        return texts.map(lambda text: [len(text)])

    monkeypatch.setattr(similarity, "_shingle_sets", noted)
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    texts = spark.range(0, 1500, 1, 1).select("id", F.repeat(F.lit("x"), 20_000 + F.col("id").cast("int")).alias("text"))
    assert similarity.near_duplicate_pairs(texts, "id", "text").count() == 0
    batches = [int(note.read_text()) for note in tmp_path.iterdir()]
    assert sum(batches) == 1500 and max(batches) < 200
