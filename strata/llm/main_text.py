"""The main text of web pages, found by boosted trees over the elements of each page.

A classifier tells how likely each element and each block of text has to do with the
article.  The labels are then chosen for the page as a whole: what is kept lies in kept
elements only, and a kept element keeps something.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.dom import Page
from strata.llm.layouts import MARKER, Layout, sentences
from strata.llm.tables import read
from strata.llm.workers import prepare
from strata.session import checkpoint_root, work_dir

#: Pages that the classifier is fitted on, and how often each is laid out anew.
TRAINING_PAGES, LAYOUTS = 200, 4
#: Pages longer than this many characters teach nothing that shorter ones don't.
TRAINING_CHARS = 100_000
#: Boosted trees, their depth, and how much each adds.
TREES, TREE_DEPTH, STEP = 20, 5, 0.4
#: No single node is surer than this.
SUREST = 0.999

# Elements that hold a page's article, and those that don't though they may lie inside it.
ARTICLES, ASIDES = ("article", "main"), ("aside", "footer", "form", "nav")


@dataclass
class Trees:
    """Boosted trees as arrays of nodes; a leaf leads to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    low: np.ndarray
    high: np.ndarray
    value: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for root in self.roots:
            at = np.full(len(x), root)
            for _ in range(TREE_DEPTH):
                at = np.where(x[rows, self.feature[at]] <= self.threshold[at], self.low[at], self.high[at])
            total += self.value[at]
        return 2 * total


def _labels(page: Page) -> np.ndarray | None:
    """Whether each node has main text, by the page's markers or else its elements; None if these don't tell."""
    marked = list(page.marked)
    if not any(marked):
        if not set(ARTICLES) & set(page.tag):
            return None
        for i in range(1, len(marked)):
            tag = page.tag[i]
            marked[i] = "main" if tag in ARTICLES else "other" if tag in ASIDES else marked[page.parent[i]]
    has = np.array([text is not None and mark == "main" for text, mark in zip(page.text, marked)])
    for i in range(len(has) - 1, 0, -1):
        has[page.parent[i]] |= has[i]
    return has


def _examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for html in (html for batch in batches for html in batch["html"]):
        page = Page(html)
        said, seed = sentences(page), crc32(html.encode("utf-8", "replace"))
        pages = [page, *(Page(Layout(said, seed + i).page(), MARKER) for i in range(LAYOUTS))]
        labelled = [(one.features(), labels) for one in pages if (labels := _labels(one)) is not None]
        yield pd.DataFrame({"x": [row for x, _ in labelled for row in x],
                            "label": [float(label) for _, labels in labelled for label in labels]})


def train(pages: DataFrame, html: str = "html", most: int = TRAINING_PAGES) -> Trees | None:
    """Boosted trees from at most ``most`` pages and new layouts of their sentences; None without pages.

    The pages are those with the smallest hashes, so any order of rows gives the same ones.
    """
    spark = pages.sparkSession
    prepare(spark)
    checkpoint_root(spark)
    page = F.col(html)
    chosen = (pages.select(page.alias("html")).where(F.length("html").between(1, TRAINING_CHARS))
              .orderBy(F.xxhash64("html"), "html").limit(most))
    examples = (chosen.repartition(spark.sparkContext.defaultParallelism)
                .mapInPandas(_examples, "x array<float>, label double").checkpoint())
    if examples.isEmpty():
        return None
    fitted = GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, stepSize=STEP, seed=1).fit(
        examples.select(array_to_vector("x").alias("features"), "label"))
    path = work_dir(spark, "main_text")
    fitted.save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").orderBy("treeID", "id").toPandas()
    first = nodes.groupby("treeID").cumcount().rsub(np.arange(len(nodes))).to_numpy()  # place of the tree's root
    leaf = (nodes["leftChild"] < 0).to_numpy()
    own = np.arange(len(nodes))
    weights = np.array(fitted.treeWeights)[nodes["treeID"]]
    return Trees(np.flatnonzero(own == first),
                 np.where(leaf, 0, [s["featureIndex"] for s in nodes["split"]]),
                 np.array([0.0 if end else s["leftCategoriesOrThreshold"][0] for s, end in zip(nodes["split"], leaf)]),
                 np.where(leaf, own, first + nodes["leftChild"]), np.where(leaf, own, first + nodes["rightChild"]),
                 nodes["prediction"].to_numpy() * weights)


def consistent(parent: list[int], is_text: list[bool], log_odds: np.ndarray) -> np.ndarray:
    """The most likely choice of nodes in which each node's parent is chosen, and each element has a chosen child."""
    n = len(parent)
    sure = np.log(SUREST / (1 - SUREST))
    own = np.clip(log_odds, -sure, sure).tolist()
    # What choosing a node adds over leaving out all below it.
    gains, best = [0.0] * n, [-np.inf] * n
    for i in range(n - 1, -1, -1):
        gain = own[i] if is_text[i] else own[i] + (gains[i] if gains[i] > 0 else best[i])
        own[i] = gain
        if i:
            up = parent[i]
            gains[up] += max(gain, 0.0)
            best[up] = max(best[up], gain)
    chosen = np.zeros(n, dtype=bool)
    chosen[0] = own[0] > 0
    only = {}  # the one child of an element that would otherwise have none
    for i in range(1, n):
        up = parent[i]
        if chosen[up]:
            chosen[i] = own[i] > 0 or (gains[up] <= 0 and own[i] == best[up] and only.setdefault(up, i) == i)
    return chosen


def extract(pages: DataFrame, trees: Trees | None, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html`` in the column ``text``.

    Blocks keep the page's order, with an empty line between them; white space inside one is a single
    space.  Null and empty pages, and pages without main text, get an empty text.  An
    existing column ``text`` is replaced.
    """
    spark = pages.sparkSession
    prepare(spark)
    sent = spark.sparkContext.broadcast(trees)

    @F.pandas_udf("string")
    def main_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import pandas as pd

        for batch in batches:
            found = []
            for source in batch:
                page = Page(source or "")
                if sent.value is None or len(page.tag) == 1:
                    found.append("")
                    continue
                kept = consistent(page.parent, [t is not None for t in page.text], sent.value.log_odds(page.features()))
                found.append("\n\n".join(t for t, keep in zip(page.text, kept) if keep and t is not None))
            yield pd.Series(found)

    return pages.withColumn(text, main_text(F.col(html)))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length in characters of every stored page."""
    pages = read(spark, tables_dir, "pages")
    found = extract(pages, train(pages))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
