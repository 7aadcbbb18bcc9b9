"""Visible text of an HTML page.

HTML needs a real parser: script and style bodies may contain '</p>' or '<',
tags may be upper-case or unclosed, and character references follow HTML5
rules (including legacy names such as '&amp' without a semicolon).  The
standard library's ``html.parser`` handles all of that; it runs inside a
vectorized pandas UDF, one Arrow batch of pages at a time.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose content is not visible text.
HIDDEN_ELEMENTS = ("script", "style")


class PageParser(HTMLParser):
    """The standard parser, with two rules of browsers that it lacks."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)

    def handle_startendtag(self, tag, attrs):
        """A slash before ">" means nothing, so ``<script/>`` begins a script."""
        self.handle_starttag(tag, attrs)
        if tag in self.CDATA_CONTENT_ELEMENTS:
            self.set_cdata_mode(tag)

    def parse_marked_section(self, i, report=1):
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:  # an unknown section is markup up to its first ">"
            return self.rawdata.find(">", i) + 1 or -1


class _VisibleText(PageParser):
    def __init__(self) -> None:
        super().__init__()
        self.parts: list[str] = []
        self.hidden: str | None = None

    def handle_starttag(self, tag, attrs):
        if self.hidden is None and tag in HIDDEN_ELEMENTS:
            self.hidden = tag

    def handle_endtag(self, tag):
        if tag == self.hidden:
            self.hidden = None

    def handle_data(self, data):
        if self.hidden is None:
            self.parts.append(data)


def visible_text(html: str | None) -> str | None:
    """Character data outside markup, scripts and styles, in document order.

    Nothing is inserted between adjacent text, and white space is kept.
    """
    if html is None:
        return None
    p = _VisibleText()
    p.feed(html)
    p.close()
    return "".join(p.parts)


def _visible_texts(html: pd.Series) -> pd.Series:
    return html.map(visible_text, na_action="ignore")


def html_to_text(c) -> Column:
    """Column expression: page HTML to its visible text (NULL stays NULL)."""
    from pyspark.sql import SparkSession

    from strata.session import bound_batches, ship_package

    spark = SparkSession.getActiveSession()
    if spark is not None:
        bound_batches(spark)
        ship_package(spark)
    udf = F.pandas_udf(_visible_texts, "string")
    return udf(F.col(c) if isinstance(c, str) else c)
