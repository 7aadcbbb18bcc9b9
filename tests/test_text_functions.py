"""Column functions for text and replies, on hand-made cases and against
plain-Python oracles over the landed texts and replies (odd rows included)."""

import pytest
from pyspark.sql import functions as F

import reference as ref
from strata.functions.html import visible_text
from strata.functions.replies import clean_reply, parse_reply
from strata.functions.text import (char_count, concat_lines, drop_blank_lines, mojibake_count,
                                   non_blank_line_count, repair_mojibake, strip_ws, url_host,
                                   word_count)
from strata.sources.tables import read_table

F_SEP = "```"

LINE_CASES = [
    ("a\n\n \t\nb\n", "a\nb", "a \tb"),
    (" a\n a", " a\n a", " a a"),
    ("a\r\nb\rc", "a\nb\nc", "abc"),
    ("a\x85b\x0cc", "a\nb\nc", "a\x85b\x0cc"),
    ("a\n\xa0\nb", "a\nb", "a\xa0b"),
    ("", "", ""),
    (None, None, None),
]


def _one(spark, value, expr, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("s")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,dropped,joined", LINE_CASES)
def test_line_cases(spark, text, dropped, joined):
    assert _one(spark, text, drop_blank_lines) == dropped
    assert _one(spark, text, concat_lines) == joined


@pytest.mark.parametrize("html,text", [
    ('<title>T</title><style>p{}</style><script>var t="</p>";</script><p>a</p>', "Ta"),
    ("<tr><th>SKU</th><td>x1</td></tr>", "SKUx1"),
    ("<!DOCTYPE html><!-- c -->a<br>b", "ab"),
    ("&amp;lt; &#163; &eacute; &amp x", "&lt; £ é & x"),
    ('<a title="x>y">z</a>', "z"),
    ("<p>1 < 2<b>ok", "1 < 2ok"),
    ("<SCRIPT>if (a<b) {}</SCRIPT>kept", "kept"),
    ("a<script/>x</p></script>b<STYLE />y</style>c<br/>d", "abcd"),
])
def test_visible_text(html, text):
    assert visible_text(html) == text


REPLIES = [
    (f"{F_SEP}json\n{{\"topic\":\"a\"}}\n{F_SEP}", '{"topic":"a"}'),
    ('  {"topic":"a"}\n', '{"topic":"a"}'),
    (f"{F_SEP}JSON\n{{}}", "{}"),
    (f"{{}}\n{F_SEP}", "{}"),
    (F_SEP, ""),
    (f'{F_SEP}json\n{{"summary":"x {F_SEP} y"}}\n{F_SEP}', f'{{"summary":"x {F_SEP} y"}}'),
    (None, None),
]


@pytest.mark.parametrize("raw,cleaned", REPLIES)
def test_clean_reply(spark, raw, cleaned):
    assert _one(spark, raw, clean_reply) == cleaned
    assert ref.clean_reply(raw) == cleaned


PARSES = [
    ('{"topic":"a","sentiment":"b","summary":"c"}', ("parsed", "a", "b", "c")),
    ('{"topic":"a","x":1}', ("parsed", "a", None, None)),
    ('{"Topic":"a"}', ("parsed", None, None, None)),
    ("{}", ("parsed", None, None, None)),
    ('{"topic":"a","topic":"b"}', ("parsed", "b", None, None)),
    ('{"topic":5,"sentiment":true,"summary":["a","b"]}', ("parsed", "5", "true", '["a","b"]')),
    ('{"topic":1.50,"sentiment":5.10e1,"summary":1E400}', ("parsed", "1.50", "5.10e1", "1E400")),
    ('{"topic": [1.50, {"a": -0.0}], "sentiment":"1.50", "x": 7.0, "summary": "2 \\" 3"}',
     ("parsed", '[1.50,{"a":-0.0}]', "1.50", '2 " 3')),
    ('{"topic":01}', ("error", None, None, None)), ('{"topic":1.}', ("error", None, None, None)),
    ('{"topic":+1}', ("error", None, None, None)), ('{"topic":1 2}', ("error", None, None, None)),
    ('{5:"a"}', ("error", None, None, None)), ("5", ("error", None, None, None)),
    ('{"summary":"' + "long 1 " * 30_000 + '","topic":0.10}', ("parsed", "0.10", None, "long 1 " * 30_000)),
    ("{'topic':'a'}", ("error", None, None, None)),
    ('{"topic":"a"} bye', ("error", None, None, None)),
    ('{"topic":"a"', ("error", None, None, None)),
    ('["a","b","c"]', ("error", None, None, None)),
    ('[{"topic":"a"}]', ("error", None, None, None)),
    ("null", ("error", None, None, None)),
    ('{"topic":"a"}{"topic":"b"}', ("error", None, None, None)),
    ("", ("empty", None, None, None)),
]


@pytest.mark.parametrize("cleaned,expected", PARSES)
def test_parse_reply(spark, cleaned, expected):
    got = _one(spark, cleaned, lambda c: parse_reply(c, cleaned=True))
    assert tuple(got) == expected
    assert ref.parse_reply(cleaned) == expected


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_replies_match_python(spark, data_root, tables):
    r = read_table(spark, f"{data_root}/{tables}", "model_replies")
    rows = r.select("reply", clean_reply("reply").alias("c"), parse_reply("reply").alias("p")).collect()
    for row in rows:
        c = ref.clean_reply(row["reply"])
        assert row["c"] == c, row["reply"]
        assert tuple(row["p"]) == ref.parse_reply(c), row["reply"]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_texts_match_python(spark, data_root, tables):
    t = read_table(spark, f"{data_root}/{tables}", "landed_texts")
    rows = t.select("body", drop_blank_lines("body").alias("d"), concat_lines("body").alias("c"),
                    char_count("body").alias("chars"), non_blank_line_count("body").alias("lines"),
                    word_count("body").alias("words"), mojibake_count("body").alias("m"),
                    repair_mojibake("body").alias("fixed"), strip_ws("body").alias("s"),
                    url_host("source_url").alias("h"), "source_url").collect()
    for row in rows:
        b = row["body"]
        assert row["d"] == ref.drop_blank_lines(b)
        assert row["c"] == ref.concat_lines(b)
        assert row["h"] == ref.url_host(row["source_url"])
        if b is None:
            assert row["chars"] is None and row["lines"] is None and row["words"] is None
            continue
        assert row["s"] == b.strip()
        assert row["chars"] == len(b)
        assert row["lines"] == len([x for x in b.splitlines() if x.strip()])
        assert row["words"] == len(b.split())
        assert (row["m"], row["fixed"]) == ref.repair_mojibake(b)


def test_drop_blank_lines_idempotent(spark, data_root):
    t = read_table(spark, f"{data_root}/sf0.01", "landed_texts")
    once = t.select(drop_blank_lines("body").alias("x"))
    twice = once.select(F.col("x"), drop_blank_lines("x").alias("y"))
    assert twice.where(~F.col("x").eqNullSafe(F.col("y"))).count() == 0
    assert twice.where(F.col("x").contains("\r")).count() == 0
