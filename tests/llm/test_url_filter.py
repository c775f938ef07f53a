"""Host rules and vocabulary on made-up urls."""

import pytest

from metaharvest.llm.url_filter import Rule, judge_urls, split_url

RULES = [
    Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow"),
]


@pytest.mark.parametrize("url,host,path", [
    (None, "", ""), ("", "", ""), ("no scheme/x", "", ""), ("http://A.Net", "a.net", ""),
    ("http://É.Net?x=/a", "É.net".replace("N", "n"), ""), ("x://a.b/c/d?e#f", "a.b", "/c/d"),
    ("x://a.b/c#f?e", "a.b", "/c"), ("http://a/b://c", "a", "/b://c"), ("://h", "h", ""),
])
def test_split(url, host, path):
    assert split_url(url) == (host, path)


def test_verdicts(spark):
    cases = {
        "http://a.net/x": ("net/", "block"),
        "http://net/x": ("net/", "block"),
        "http://planet/x": (None, "allow"),
        "http://WWW.Example.NET/en/porn": ("example.net/en/", "allow"),
        "http://example.net/de/": ("net/", "block"),
        "http://anexample.com/de/": (None, "allow"),
        "http://m.example.com/de/1": ("example.com/de/", "block"),
        "http://a.example.org/fr/xxx": ("org/fr/", "allow"),
        "http://a.example.org/en/xxx": (None, "block"),
        "http://a.example.org/en/xxxl": (None, "allow"),
        "xxx": (None, "block"),
        "http://a.de/casino/poker": (None, "allow"),
        "http://a.de/casino/poker?q=nude": (None, "block"),
        "http://a.de/casino-casino-casino-poker": (None, "allow"),
        "http://a.de/essex/alphabet": (None, "allow"),
        None: (None, "allow"),
    }
    rows = [(i, u, "own") for i, u in enumerate(cases)] * 2
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, verdict string"), RULES).collect()
    assert len(got) == len(rows) and {r.row.verdict for r in got} == {"own"}
    assert {r.row.url: (r.rule, r.verdict) for r in got} == cases


def test_no_rows(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0
