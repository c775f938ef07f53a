"""Revisits of a made-up archive against a plain search for the latest response."""

import datetime as dt
import random

from pyspark.sql import functions as F

from metaharvest.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "capture_id long, url string, captured_at timestamp, kind string, headers map<string,string>, content string, slice string"


def test_canonical_urls(spark):
    cases = {
        "HTTP://A.Example:80": "http://a.example/", "https://a.b:443/X?b=2&a=1#top": "https://a.b/X?a=1&b=2",
        "http://a.b:443/?": "http://a.b:443/", "http://a.b?x": "http://a.b/?x", "no url": "no url", "": "", None: None,
    }
    rows = spark.createDataFrame([(u,) for u in cases], "url string")
    assert {r.url: r.c for r in rows.select("url", canonical_url(F.col("url")).alias("c")).collect()} == cases


def test_against_plain_search(spark):
    rng = random.Random(1)
    start = dt.datetime(2024, 5, 1)
    rows = []
    for i in range(400):
        kind = rng.choice(["response", "revisit"])
        headers = {rng.choice(["ETag", "etag"]): rng.choice(['"a"', 'W/"a"', '"b"']), "Content-Length": str(i), "Date": str(i)}
        if rng.random() < 0.3:
            headers = rng.choice([None, {"Last-Modified": "x"}, {"X": "1"}])
        at = None if rng.random() < 0.02 else start + dt.timedelta(hours=rng.randrange(200))
        url = rng.choice(["http://hot.x/#a", "http://HOT.x", f"http://hot.x/{rng.randrange(9)}", None])
        rows.append((i, url, at, kind, headers, f"body {i}" if kind == "response" else None, "own"))
    rows += rows[:40]
    found = resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()
    got = {r.capture_id: r for r in found}
    assert len(found) == len(got)
    name = lambda u: None if u is None else u.split("#")[0].lower().rstrip("/")
    lower = lambda h: {k.lower(): v for k, v in (h or {}).items()}
    revisits = {r[0]: r for r in rows if r[3] == "revisit"}
    assert got.keys() == revisits.keys()
    outcomes = set()
    for i, row in revisits.items():
        earlier = [r for r in rows if r[3] == "response" and row[1] and row[2] and r[2] and name(r[1]) == name(row[1]) and r[2] < row[2]]
        best = max(earlier, key=lambda r: (r[2], r[0]), default=None)
        assert got[i].response_id == (best and best[0])
        own = lower(row[4])
        if best is None:
            want = "missing"
        elif "etag" in own:
            want = "resolved" if own["etag"].removeprefix("W/") == lower(best[4]).get("etag", "").removeprefix("W/") else "changed"
        else:
            want = "resolved" if own.get("last-modified") in (None, lower(best[4]).get("last-modified")) else "changed"
        assert got[i].outcome == want
        outcomes.add(want)
        stored = lower(best[4]) if want == "resolved" else {}
        merged = stored | {k: v for k, v in own.items() if want != "resolved" or k != "content-length"}
        assert lower(got[i].headers) == merged
        assert got[i].content == (best[5] if want == "resolved" else None)
    assert outcomes == {"missing", "resolved", "changed"}
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0
