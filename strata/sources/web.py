"""Fetching web pages: live over HTTP, or replayed from stored responses.

Both return one row per requested URL with ``status``, ``html`` and ``error``
(NULL on success; ``no_response``, ``http_<status>`` or ``empty_body``).

* :func:`replay_fetch` answers each URL from a table of stored responses (a
  crawl archive): the latest response for exactly that URL.  It is a join, so
  it runs at the scale of the queue with no Python.
* :func:`http_fetch` calls a transport from the executors, one client per
  partition, so the number of partitions bounds the open connections.  It tries
  again where that may help and spares each host.
"""

from __future__ import annotations

import heapq
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import url_host
from strata.operators.dedupe import latest_per_key

FETCH_SCHEMA = "status int, html string, error string"


def fetch_error(status: Column, html: Column) -> Column:
    """NULL on success, else why the fetch failed."""
    ok = status.between(200, 299)
    return (F.when(status.isNull(), F.lit("no_response"))
            .when(~ok, F.concat(F.lit("http_"), status.cast("string")))
            .when(html.isNull(), F.lit("empty_body")))


def latest_responses(responses: DataFrame) -> DataFrame:
    """One stored response per exact URL: the latest fetch, ties to the greatest page_id."""
    return latest_per_key(responses.where(F.col("url").isNotNull()), ["url"],
                          ["fetched_at", "page_id"], ["fetched_at", "page_id", "http_status", "html"])


def replay_fetch(requests: DataFrame, responses: DataFrame, url: str = "url") -> DataFrame:
    """Answer every request row from stored responses; adds page_id, status, html, error.

    The response side is one row per URL, so the join never fans out; a URL
    queued very often is a skewed key on the request side only, which adaptive
    execution splits.
    """
    resp = latest_responses(responses).select(
        F.col("url").alias("_url"), "page_id", F.col("http_status").alias("status"), F.col("html").alias("_html"))
    j = requests.join(resp, (F.col(url) == F.col("_url")) & (F.length(F.col(url)) > 0), "left")
    status = F.col("status")
    html = F.when(status.between(200, 299), F.col("_html"))
    return (j.withColumn("html", html)
            .withColumn("error", fetch_error(status, F.col("html")))
            .drop("_url", "_html"))


class UnknownHost(OSError):
    """A transport found no address for a URL's host."""


def urllib_transport(timeout: float = 30.0) -> Callable[[str], tuple[int | None, str | None]]:
    """A transport over the standard library: URL -> (status, body text).

    The body is decoded with the declared charset, falling back to UTF-8.
    """
    import socket
    import urllib.error
    import urllib.request

    def get(u: str):
        try:
            with urllib.request.urlopen(u, timeout=timeout) as r:
                charset = r.headers.get_content_charset() or "utf-8"
                return r.status, r.read().decode(charset, errors="replace")
        except urllib.error.HTTPError as e:
            return e.code, None
        except urllib.error.URLError as e:
            if isinstance(e.reason, socket.gaierror):
                raise UnknownHost(u) from e
            return None, None
        except Exception:
            return None, None

    return get


@dataclass(frozen=True)
class FetchLimits:
    """How hard a site may be asked.

    Requests to one host begin at least ``pause`` seconds apart, one at a time.  A request without a response, or with a status
    that may pass (429 and 5xx), is tried ``tries`` times in all, after ``wait`` seconds and then twice as long each time.
    """

    tries: int = 3
    wait: float = 2.0
    pause: float = 0.5


def _fetch_all(urls: list[tuple[str, str]], get: Callable, limits: FetchLimits, free_at: dict[str, float]) -> list[tuple]:
    """Responses to ``(host, url)`` pairs; while one host has to wait, others are asked."""
    found: list[tuple] = [(None, None)] * len(urls)
    due = [(0.0, row, 1) for row, (_, url) in enumerate(urls) if url]
    heapq.heapify(due)
    while due:
        at, row, tried = heapq.heappop(due)
        host, url = urls[row]
        start = max(at, free_at.get(host, 0.0))
        if start == float("inf"):
            continue  # no such host
        if start > at:
            heapq.heappush(due, (start, row, tried))
            continue
        time.sleep(max(0.0, start - time.monotonic()))
        free_at[host] = time.monotonic() + limits.pause
        try:
            found[row] = status, _ = get(url)
        except UnknownHost:
            free_at[host] = float("inf")
            continue
        if tried < limits.tries and (status is None or status == 429 or status >= 500):
            heapq.heappush(due, (time.monotonic() + limits.wait * 2 ** (tried - 1), row, tried + 1))
    return found


def http_fetch(requests: DataFrame, transport_factory: Callable[[], Callable] = urllib_transport,
               url: str = "url", partitions: int = 64, limits: FetchLimits = FetchLimits()) -> DataFrame:
    """Fetch each request's URL from the executors, within ``limits`` for each host.

    ``transport_factory`` is called once per partition and returns a function
    ``url -> (status, body)``; it must be picklable.  ``partitions`` caps the connections open at a time.  All requests to a host go to the same
    one, since no more than its limit can be done there anyway.
    """
    from strata.session import ship_package

    ship_package(requests.sparkSession)
    base = requests.withColumn("_host", F.coalesce(url_host(url), F.lit(""))).repartition(partitions, "_host")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get = transport_factory()
        free_at: dict[str, float] = {}
        for pdf in batches:
            asked = [(host, u if isinstance(u, str) else "") for host, u in zip(pdf["_host"], pdf[url])]
            got = _fetch_all(asked, get, limits, free_at)
            pdf = pdf.drop(columns="_host")
            pdf["status"] = pd.array([g[0] for g in got], dtype="Int32")
            pdf["_body"] = [g[1] for g in got]
            yield pdf

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in requests.schema.fields)
    fetched = base.mapInPandas(run, f"{schema}, status int, _body string")
    status = F.col("status")
    return (fetched.withColumn("html", F.when(status.between(200, 299), F.col("_body")))
            .withColumn("error", fetch_error(status, F.col("html"))).drop("_body"))
