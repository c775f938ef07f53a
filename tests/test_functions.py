"""Column functions and the flatten -> promote -> count path on edge cases."""

import json

import pytest
from pyspark.sql import functions as F

from metaharvest.functions import (
    clean_descriptions, clean_resources, clean_title, country_of_url, host_tld, url_host,
)
from metaharvest.functions.countries import country_names
from metaharvest.sources.calls import parse_calls

from builders import Calls


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("o")).first().o


def test_cleaning(spark):
    raw = "a'b \"c\"\r\nd"
    assert _one(spark, clean_title, raw) == "a b  c  \nd"
    assert _one(spark, clean_descriptions, raw) == "a'b  c   d"
    assert _one(spark, lambda c: clean_descriptions(c, weak=True), raw) == "a'b c\"  d"
    assert _one(spark, clean_resources, raw) == "a'b 'c''\nd"


@pytest.mark.parametrize(
    "url,host,label",
    [
        ("HTTP://A.DE", "", ""),
        ("ftp://a.de", "", ""),
        ("http:///x", "", ""),
        (None, "", ""),
        ("http://a.de./x", "a.de.", "de"),
        ("http://a.de?x=1", "a.de?x=1", "de?x=1"),
        ("http://u:p@a.de/", "u", "u"),
        ("shape http://a.es:80/x", "a.es", "es"),
        ("http://a.de.\r", "a.de.\r", "\r"),
    ],
)
def test_host_and_label(spark, url, host, label):
    assert _one(spark, url_host, url) == host
    assert _one(spark, lambda c: host_tld(url_host(c)), url) == label


def test_country_names(spark):
    names = country_names(spark)
    assert len(names) == 249
    assert names["ES"] == "Spain" and names["IO"] == "British Indian Ocean Territory"
    assert "UK" not in names and "EU" not in names
    got = {u: _one(spark, country_of_url, u) for u in
           ["http://x.example.es/", "http://x.example.uk/", "http://192.0.2.140/", "http://x.De/", None]}
    assert got == {"http://x.example.es/": "Spain", "http://x.example.uk/": "UK",
                   "http://192.0.2.140/": "140", "http://x.De/": "Germany", None: ""}


def test_bodies_that_fail(spark):
    c = Calls()
    c.listing(1, "http://p/", ["a"])
    c.show(1, "http://p/", "a", body='{"success": true, "result": {"id": "a-1"')  # truncated
    c.show(1, "http://p/", "a", body='{"success": "true", "result": {}}')
    c.show(1, "http://p/", "a", body="<html>maintenance</html>")
    c.show(1, "http://p/", "a", body=json.dumps({"success": False}))
    c.show(1, "http://p/", "a", status=404, body=json.dumps({"success": True, "result": {}}))
    c.show(1, "http://p/", "a", error="Read timed out")
    c.show(1, "http://p/", "a", body="{'success': true, 'result': {}}")
    c.show(1, "http://p/", "a", body='{"success": true, "result": {}} <!-- cached -->')
    c.show(1, "http://p/", "a", body='{"success": true, "result": {"id": "a-1"}}\n')
    good = [r.good for r in parse_calls(c.frame(spark)).orderBy("call_id").collect()]
    assert good == [True, False, False, False, False, False, False, False, False, True]
