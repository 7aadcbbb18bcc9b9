"""Main text extraction: page trees, the choice of elements, and held-out layouts."""

from itertools import product

import numpy as np
import pytest

from strata.llm import main_text
from strata.llm.dom import MEASURES, Page
from strata.llm.layouts import MARKER, Layout

# Made-up words for pages that the tests lay out.
WORDS = ("the river runs past an old mill where nobody has ground any corn for years and visitors stop to ask what "
         "became of its wheel in winter ice").split()


def _sentences(seed):
    r = np.random.default_rng(seed)
    return [" ".join(r.choice(WORDS, r.integers(1, 16))).capitalize() + "." for _ in range(80)]


@pytest.fixture(scope="module")
def pages(spark):
    laid_out = [Layout(_sentences(k), k).page().replace(f' {MARKER}="main"', "").replace(f' {MARKER}="other"', "") for k in range(60)]
    return spark.createDataFrame(list(enumerate(laid_out)), "page_id long, html string")


@pytest.fixture(scope="module")
def trees(pages):
    return main_text.train(pages)


@pytest.mark.parametrize("html, texts", [
    ("<p>a<p>b <b>c</b>d<br>e", ["a", "b cd e"]),
    ("<div>x<p> y\n\t z&nbsp;&amp; </div>w", ["x", "y z &", "w"]),
    ("<ul><li>a<li>b<ul><li>c</ul></ul>d", ["a", "b", "c", "d"]),
    ("<script/>x</p></script>a<style>b</style><title>c</title><svg/>d<!-- e -->", ["ad"]),
    ("</div>a</p>b<hr/>c", ["a", "b", "c"]),
    ("a < b", ["a < b"]), ("", []), (" \n", []),
])
def test_blocks_of_a_page(html, texts):
    page = Page(html)
    assert [t for t in page.text if t is not None] == texts
    assert all(up < at for at, up in enumerate(page.parent))
    assert np.isfinite(page.features()).all()


def test_links_count_as_such():
    page = Page("<p>ab <a href=x>cd</a></p><p><a>ef</p><p>gh</p>")
    share = page.features()[:, MEASURES.index("link_share")]
    assert [round(float(s), 2) for s, t in zip(share, page.text) if t] == [0.4, 1.0, 0.0]


def test_choice_is_the_most_likely_consistent_one():
    r = np.random.default_rng(2)
    for _ in range(200):
        parent = [-1, *(int(r.integers(0, i)) for i in range(1, 8))]
        is_text = [i not in parent for i in range(8)]
        parent_ok = [i for i in range(8)]
        odds = r.normal(size=8) * 2
        best = max((sum(o for o, on in zip(odds, chosen) if on) for chosen in product([False, True], repeat=8)
                    if all(not chosen[i] or i == 0 or chosen[parent[i]] for i in parent_ok)
                    and all(not chosen[i] or is_text[i] or any(chosen[c] for c in range(8) if parent[c] == i) for i in parent_ok)))
        chosen = main_text.consistent(parent, is_text, odds)
        assert odds[chosen].sum() == pytest.approx(best)


def test_new_layouts_are_extracted(trees):
    right = total = 0
    for k in range(1000, 1100):
        page = Page(Layout(_sentences(k), k).page(), MARKER)
        is_text = [t is not None for t in page.text]
        kept = main_text.consistent(page.parent, is_text, trees.log_odds(page.features()))
        right += sum(keep == (mark == "main") for keep, mark, text in zip(kept, page.marked, is_text) if text)
        total += sum(is_text)
    assert right / total > 0.95


def test_extraction_of_odd_pages(spark, trees):
    article = "<article><h1>The mill</h1>" + "<p>The old mill has stood by the river for years, and nobody asks why.</p>" * 9 + "</article>"
    menu = "<nav><ul>" + "<li><a href=/>home</a></li>" * 5 + "</ul></nav>"
    rows = [(1, menu + article, "x"), (1, menu + article, "x"), (None, None, "x"), (3, "", "x"), (4, menu + article.replace("<p>", "<p>" + "long " * 200_000, 1), "x")]
    got = main_text.extract(spark.createDataFrame(rows, "page_id long, html string, text string"), trees)
    assert got.columns == ["page_id", "html", "text"]
    texts = [r["text"] for r in got.collect()]
    want = "\n\n".join(["The mill"] + ["The old mill has stood by the river for years, and nobody asks why."] * 9)
    assert texts[:4] == [want, want, "", ""]
    assert texts[4] == want.replace("The old", "long " * 200_000 + "The old", 1)


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id long, html string")
    assert main_text.train(none) is None
    assert main_text.extract(none, None).collect() == []
