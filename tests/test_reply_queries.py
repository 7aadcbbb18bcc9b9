"""Reply, silver, gold and label-vocabulary queries against a pandas
restatement built on the plain-Python reply parser."""

import math
from collections import Counter
from datetime import datetime, timezone

import pandas as pd
import pytest

import reference as ref
from strata.plans import insights as I
from strata.plans import replies as R

TABLES = ["sf0.01", "odd"]


def _replies(d):
    r = pd.read_parquet(f"{d}/model_replies.parquet").drop_duplicates("reply_id")
    parsed = [ref.parse_reply(ref.clean_reply(x)) for x in r["reply"]]
    r["status"] = [p[0] for p in parsed]
    r["topic"] = [p[1] for p in parsed]
    r["sentiment"] = [p[2] for p in parsed]
    r["summary"] = [p[3] for p in parsed]
    return r


def _norm(x):
    return None if x is None else x.strip().lower()


def _latest(r):
    ok = r[r.status == "parsed"].sort_values(["text_id", "requested_at", "attempt", "reply_id"])
    return ok.groupby("text_id").tail(1)


def _rows(df, cols=None):
    return sorted((tuple(r) for r in df.select(*(cols or df.columns)).collect()), key=repr)


@pytest.mark.parametrize("tables", TABLES)
def test_silver_and_errors(spark, data_root, tables, tmp_path):
    d = f"{data_root}/{tables}"
    r = _replies(d)
    silver = R.replies_to_silver(spark, d, str(tmp_path))
    assert sorted(r.loc[r.status == "parsed", "reply_id"]) == sorted(x[0] for x in silver.select("reply_id").collect())
    got = {x["reply_id"]: (x["topic"], x["sentiment"], x["summary"]) for x in silver.collect()}
    for _, row in r[r.status == "parsed"].iterrows():
        assert got[row.reply_id] == (row.topic, row.sentiment, row.summary)
    errors = spark.read.parquet(f"{tmp_path}/silver/extraction_errors")
    assert sorted(x[0] for x in errors.select("reply_id").collect()) == sorted(r.loc[r.status == "error", "reply_id"])


@pytest.mark.parametrize("tables", TABLES)
def test_gold_counts_sum_to_silver(spark, data_root, tables, tmp_path):
    d = f"{data_root}/{tables}"
    r = _replies(d)
    ok = r[r.status == "parsed"]
    gold = R.replies_to_gold(spark, d, str(tmp_path))
    expected = Counter(zip(ok.topic, ok.sentiment))
    assert {(x[0], x[1]): x[2] for x in gold.collect()} == dict(expected)
    share = R.gold_sql(spark, str(tmp_path), R.TOPIC_SHARE_SQL).collect()
    per_topic = Counter()
    for x in share:
        per_topic[x["topic"]] += x["share"]
    assert all(math.isclose(v, 1.0) for v in per_topic.values())


def test_strict_load_fails_and_keeps_silver(spark, sf001, tmp_path):
    lake = str(tmp_path)
    R.replies_to_silver(spark, sf001, lake)
    before = _rows(spark.read.parquet(f"{lake}/silver/extractions"))
    with pytest.raises(R.MalformedReplyError):
        R.replies_to_silver_strict(spark, sf001, lake)
    assert _rows(spark.read.parquet(f"{lake}/silver/extractions")) == before


def test_strict_load_on_clean_replies(spark, tmp_path):
    # Made-up replies for the test: two good, one empty, no malformed one.
    src = tmp_path / "tables"
    src.mkdir()
    rows = [(1, 10, "m", datetime(2024, 1, 1, tzinfo=timezone.utc), 1, '{"topic":"a","sentiment":"b","summary":"c"}'),
            (2, 11, "m", datetime(2024, 1, 2, tzinfo=timezone.utc), 1, "```json\n{}\n```"),
            (3, 12, "m", datetime(2024, 1, 3, tzinfo=timezone.utc), 1, "   ")]
    spark.createDataFrame(rows, R.SILVER_SCHEMA.split(", topic")[0] + ", reply string") \
        .write.parquet(str(src / "model_replies.parquet"))
    out = R.replies_to_silver_strict(spark, str(src), str(tmp_path / "lake"))
    assert sorted(_rows(out, ["reply_id", "topic"])) == [(1, "a"), (2, None)]


@pytest.mark.parametrize("tables", TABLES)
def test_latest_extraction_and_merge_order(spark, data_root, tables, tmp_path):
    d = f"{data_root}/{tables}"
    exp = _latest(_replies(d))
    got = R.latest_extraction_per_text(spark, d, str(tmp_path))
    assert dict(zip(exp.text_id, exp.reply_id)) == {x[0]: x[1] for x in got.select("text_id", "reply_id").collect()}
    # Merging the parsed replies in two batches, newest first, ends in the same table.
    silver = R.silver_rows(R.parsed_replies(spark, d))
    lake = str(tmp_path / "merge")
    late = silver.where("requested_at >= '2024-02-15'")
    early = silver.where("requested_at < '2024-02-15'")
    R.merge_extractions(spark, late, lake)
    merged = R.merge_extractions(spark, early, lake)
    assert _rows(merged, ["text_id", "reply_id"]) == _rows(got, ["text_id", "reply_id"])


@pytest.mark.parametrize("tables", TABLES)
def test_outcome_reports(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    r = _replies(d)
    r["outcome"] = [("missing" if x is None else s) for x, s in zip(r.reply, r.status)]
    exp = Counter(zip(r.model, r.outcome))
    got = {(x["model"], x["outcome"]): x["replies"] for x in R.reply_failure_summary(spark, d).collect()}
    assert got == dict(exp)
    stats = {x["text_id"]: tuple(x)[1:4] for x in R.reply_retry_stats(spark, d).collect()}
    for t, g in r.groupby("text_id"):
        ok = g[g.status == "parsed"]
        first = None if ok.empty else int(ok.attempt.min())
        assert stats[t] == (len(g), len(ok), first)
    texts = pd.read_parquet(f"{d}/landed_texts.parquet")
    cov = {x["text_id"]: (x["replies"], x["parsed"]) for x in I.extraction_coverage(spark, d).collect()}
    assert set(cov) == set(texts.text_id)
    for t in texts.text_id:
        g = r[r.text_id == t]
        assert cov[t] == (len(g), bool((g.status == "parsed").any()))


@pytest.mark.parametrize("tables", TABLES)
def test_normalized_labels(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    r = _replies(d)
    latest = _latest(r)
    exp = Counter(zip(map(_norm, latest.topic), map(_norm, latest.sentiment)))
    got = {(x[0], x[1]): x[2] for x in I.gold_normalized_counts(spark, d).collect()}
    assert got == dict(exp)
    topics = Counter(t for t in map(_norm, latest.topic) if t is not None)
    order = sorted(topics.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [(x["topic"], x["texts"]) for x in I.topic_top_k(spark, d).orderBy("rank").collect()] == order
    labels = Counter(t for t, s in zip(map(_norm, r.topic), r.status) if s == "parsed" and t is not None)
    n = sum(labels.values())
    hh = {x["topic"]: x["approx_count"] for x in I.topic_heavy_hitters_approx(spark, d).collect()}
    assert all(hh.get(k) == v for k, v in labels.items() if v >= 0.01 * n)
    assert all(labels[k] >= 0.005 * n for k in hh)


def _edit1(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("tables", TABLES)
def test_label_clusters_against_all_pairs(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    r = _replies(d)
    labels = Counter(t for t, s in zip(map(_norm, r.topic), r.status) if s == "parsed" and t is not None)
    parent = {x: x for x in labels}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    names = sorted(labels)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            if _edit1(a, b):
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    got = {x["label"]: (x["cluster"], x["replies"]) for x in I.topic_label_clusters(spark, d).collect()}
    assert got == {x: (find(x), labels[x]) for x in labels}


@pytest.mark.parametrize("tables", TABLES)
def test_host_day_and_agreement_reports(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    latest = _latest(_replies(d))
    texts = pd.read_parquet(f"{d}/landed_texts.parquet")
    j = latest.merge(texts, on="text_id", suffixes=("", "_t"))
    exp_host = Counter(zip(map(ref.url_host, j.source_url), map(_norm, j.sentiment)))
    got_host = {(r[0], r[1]): r[2] for r in I.sentiment_by_host(spark, d).collect()}
    assert got_host == dict(exp_host)
    days = [ts.date() for ts in j.landed_at]
    exp_day = Counter(zip(days, map(_norm, j.sentiment)))
    got_day = {(r[0], r[1]): r[2] for r in I.sentiment_daily_trend(spark, d).collect()}
    assert got_day == dict(exp_day)
    # Human majority labels against the model's normalized labels.
    labels = pd.read_parquet(f"{d}/text_labels.parquet").drop_duplicates()
    labels = labels.sort_values(["text_id", "annotator", "labeled_at", "topic", "sentiment"]).groupby(
        ["text_id", "annotator"]).tail(1)

    def majority(values):
        c = Counter(v for v in values if v is not None)
        if not c:
            return None
        top = c.most_common()
        return None if len(top) > 1 and top[0][1] == top[1][1] else top[0][0]

    human = {t: (majority(map(_norm, g.topic)), majority(map(_norm, g.sentiment))) for t, g in labels.groupby("text_id")}
    model = {t: (_norm(a), _norm(b)) for t, a, b in zip(latest.text_id, latest.topic, latest.sentiment)}
    exp = {}
    for t, (ht, hs) in human.items():
        if ht is None or t not in model:
            continue
        row = exp.setdefault(ht, [0, 0, 0, 0])
        row[0] += 1
        row[1] += model[t][0] == ht
        if hs is not None:
            row[2] += 1
            row[3] += model[t][1] == hs
    got = {r[0]: list(r[1:]) for r in I.model_vs_annotator_agreement(spark, d).collect()}
    assert got == exp
