"""Live fetching with a function in place of the network: retries, pauses and unknown hosts."""

import time
import uuid

from strata.sources.web import FetchLimits, UnknownHost, http_fetch


def test_retries_pauses_and_unknown_hosts(spark, tmp_path):
    def transport():
        # Made-up sites: one fails twice before it answers, one is always busy, one is missing.
        asked = {}

        def get(url):
            began = time.monotonic()
            (tmp_path / uuid.uuid4().hex).write_text(f"{url} {began}")
            asked[url] = asked.get(url, 0) + 1
            if "gone" in url:
                raise UnknownHost(url)
            if "busy" in url:
                return 503, "later"
            if "shaky" in url and asked[url] < 3:
                return None, None
            return (404, None) if url.endswith("missing") else (200, f"<p>{url}</p>")
        return get

    urls = [*(f"http://site.example/{k}" for k in range(6)), "http://SITE.example/missing", "http://shaky.example/", "http://busy.example/",
            *(f"http://gone.example/{k}" for k in range(5)), "", None]
    requests = spark.createDataFrame([(u, k) for k, u in enumerate(urls)], "url string, n int")
    limits = FetchLimits(tries=3, wait=0.05, pause=0.1)
    got = {r["url"]: (r["status"], r["html"], r["error"]) for r in http_fetch(requests, transport, partitions=3, limits=limits).collect()}
    assert len(got) == len(urls)
    assert got["http://site.example/0"] == (200, "<p>http://site.example/0</p>", None)
    assert got["http://shaky.example/"][0] == 200
    assert got["http://busy.example/"] == (503, None, "http_503")
    assert got["http://SITE.example/missing"] == (404, None, "http_404")
    assert all(got[u] == (None, None, "no_response") for u in [*urls[9:14], "", None])
    calls = sorted((float(at), url) for url, at in (p.read_text().split() for p in tmp_path.iterdir()))
    times = {}
    for at, url in calls:
        times.setdefault(url.split("/")[2].lower(), []).append(at)
    assert {host: len(at) for host, at in times.items()} == {"site.example": 7, "shaky.example": 3, "busy.example": 3, "gone.example": 1}
    assert all(later - before >= 0.1 for at in times.values() for before, later in zip(at, at[1:]))
