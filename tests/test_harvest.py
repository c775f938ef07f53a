"""Failure isolation, pagination, landing and upserts on made-up harvests."""

import json
from itertools import product

import pytest
from pyspark.sql import functions as F

from metaharvest.operators import harvest
from metaharvest.schemas import API_CALLS
from metaharvest.sources.calls import paginate_dataset_lists, parse_calls, parse_outcomes

from builders import Calls, dataset

P = "http://portal.example/"


def _kept(spark, c, limit=None):
    kept, failures = harvest.isolate_portal_failures(parse_calls(c.frame(spark)), limit)
    return kept, failures


def test_healthy_portal_with_limit(spark):
    c = Calls()
    c.listing(1, P, ["a", "b", "c"])
    for n in "abc":
        c.show(1, P, n, dataset(f"{n}-1", []))
    kept, failures = _kept(spark, c, limit=2)
    assert sorted(r.dataset_name for r in kept.collect()) == ["a", "b"]
    assert failures.count() == 0


def test_dead_portal(spark):
    c = Calls()
    c.listing(1, P, [], status=None, ok=False)
    c.show(1, P, "a", dataset("a-1", []))
    kept, failures = _kept(spark, c)
    assert kept.count() == 0
    f = failures.collect()
    assert len(f) == 1 and f[0].action == "package_list" and f[0].pos is None and f[0].dropped == 1


def test_failure_midway_and_late_rows(spark):
    c = Calls()
    c.listing(1, P, ["a", "b", "c"])
    c.show(1, P, "c", dataset("c-1", []))  # lands before the failure it follows
    c.show(1, P, "a", dataset("a-1", []))
    c.show(1, P, "b", status=500, body="<html>error</html>")
    c.replay_last()
    kept, failures = _kept(spark, c)
    assert [r.dataset_name for r in kept.collect()] == ["a"]
    f = failures.first()
    assert (f.action, f.pos, f.status, f.dropped) == ("package_show", 1, 500, 1)


def test_empty_portal_and_other_portals_go_on(spark):
    c = Calls()
    c.listing(1, P, [])
    c.listing(1, "http://other.example/", ["x"])
    c.show(1, "http://other.example/", "x", dataset("x-1", []))
    kept, failures = _kept(spark, c)
    assert [r.portal_url for r in kept.collect()] == ["http://other.example/"]
    assert failures.count() == 0


def test_removing_a_failure_never_removes_rows(spark):
    c = Calls()
    c.listing(1, P, ["a", "b", "c"])
    c.show(1, P, "a", dataset("a-1", []))
    c.show(1, P, "b", error="timeout")
    c.show(1, P, "c", dataset("c-1", []))
    with_fail, _ = _kept(spark, c)
    c.rows = [r for r in c.rows if r[9] is None]
    without, _ = _kept(spark, c)
    assert {r.call_id for r in with_fail.collect()} <= {r.call_id for r in without.collect()}


def test_pagination_chain(spark):
    c = Calls()
    c.listing(1, P, ["a", "b"], limit=2, offset=0)
    c.listing(1, P, ["c", "d"], limit=2, offset=2)
    c.listing(1, P, ["e"], limit=2, offset=4)
    c.listing(1, P, ["z"], limit=2, offset=8)  # beyond the short page
    q = "http://q.example/"
    c.listing(1, q, ["a", "b"], limit=2, offset=0)
    c.listing(1, q, [], limit=2, offset=2, status=503, ok=False)
    rows = paginate_dataset_lists(parse_calls(c.frame(spark))).collect()
    got = sorted((r.portal_url, r.pos, r.dataset_name, r.complete) for r in rows)
    assert got == [
        (P, 0, "a", True), (P, 1, "b", True), (P, 2, "c", True), (P, 3, "d", True),
        (P, 4, "e", True), (q, 0, "a", False), (q, 1, "b", False),
    ]


def fake_transport(url, timeout):
    """Made-up portal that lists two records and serves one of them."""
    if "package_list" in url:
        return 200, json.dumps({"success": True, "result": ["a", "b"]}), None
    if url.endswith("id=a"):
        return 200, json.dumps({"success": True, "result": dataset("a-1", [])}), None
    return None, None, "connect timed out"


def test_live_harvest_load_with_fake_transport(spark, tmp_path):
    from metaharvest.plans.harvest_flows import LoadTables, live_harvest_catalog_load

    # made-up harvest list with two portals served by the fake transport
    lines = spark.createDataFrame(
        [("lists/harvest-1.txt", 1, P), ("lists/harvest-1.txt", 2, "http://two.example")],
        "path string, line_no int, line string",
    )
    tables = LoadTables("live_staging", "live_catalog", str(tmp_path / "live"))
    rows, failures = live_harvest_catalog_load(spark, lines, tables, run_id=7,
                                               transport=fake_transport, limit=5)
    got = sorted((r.run_id, r.id, r.name) for r in rows.collect())
    assert got == [(7, "a-1", "n-a-1"), (7, "a-1", "n-a-1")]
    assert {(r.portal_url, r.action, r.pos) for r in failures.collect()} == {
        (P, "package_show", 1), ("http://two.example", "package_show", 1)}
    assert spark.table("live_catalog").count() == 2


@pytest.mark.parametrize("limit", [1, 2, 5])
def test_limit_equals_unlimited_restricted(spark, limit):
    from metaharvest.sources.tables import load_table
    from conftest import data_dir

    parsed = parse_calls(load_table(spark, data_dir("odd"), "api_calls"))
    every, _ = harvest.isolate_portal_failures(parsed)
    capped, _ = harvest.isolate_portal_failures(parsed, limit)
    keys = ["run_id", "portal_url", "pos", "call_id", "dataset_name"]
    want = sorted(tuple(r) for r in every.filter(F.col("pos") < limit).select(*keys).collect())
    assert sorted(tuple(r) for r in capped.select(*keys).collect()) == want


def test_outcomes_are_those_of_fully_parsed_calls(spark):
    """Whole, damaged and wrongly typed replies, made up for the test."""
    bodies = [
        '{"success": true, "result": {"id": "a", "title": "x"}}', '{"success": true, "result": ["a", "b"]}',
        '{"success": false, "result": ["a"]}', '{"success": "true", "result": ["a"]}', '{"success": true, "result": 5}',
        '{"success": true, "result": {"id": {"deep": [1]}, "tags": 3}}', '{"success": true, "result": ["a"',
        '{"success": true} more', '{"success": true}, {"success": true}', '[{"success": true}]', "{'success': true}",
        '{"success": true, "result": [NaN]}', '{"success": true, "closing_mark": "x"}', '{"result": []}', "true", "", None,
    ]
    rows = [
        (k, 1, "p", action, None, 0, "n", status, body, None, None)
        for k, (action, status, body) in enumerate(product(("package_list", "package_show", "other"), (200, 500, None), bodies))
    ]
    calls = spark.createDataFrame(rows, API_CALLS)
    parsed, outcomes = parse_calls(calls), parse_outcomes(calls)
    assert outcomes.columns == [c for c in parsed.columns if c != "dataset"]
    assert outcomes.orderBy("call_id").collect() == parsed.drop("dataset").orderBy("call_id").collect()
    assert outcomes.filter("good").count() >= 4
