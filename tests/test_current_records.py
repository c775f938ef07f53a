"""Loosely typed replies, current records, their scorecard and ranked search.

All replies and documents are made up for the tests.
"""

import json
import math

from builders import Calls, dataset
from metaharvest.operators.ranking import rank_documents

P = "https://p.example.org/"


def example_calls():
    calls = Calls()
    calls.listing(1, P, ["a", "b", "gone"])
    for name in ["a", "b", "gone"]:
        calls.show(1, P, name, dataset(f"{name}-1", [("CSV", "HTTP://x/"), (" ", None)], author=" \n"))
    calls.listing(2, P, ["a", "b", "never"])
    newest = calls.show(2, P, "a", dataset("a-2", None, tags=[{"display_name": None}]))
    calls.replay_last()
    calls.show(2, P, "b", status=500)
    calls.listing(3, P, ["a"], limit=1)
    calls.listing(3, P, [], limit=1, offset=1, ok=False)
    calls.show(3, P, "a", dataset("a-3", []))
    calls.listing(1, "dead", [], status=404)
    calls.show(1, "dead", "a", dataset("dead", []))
    return calls, newest


def test_ranking_equals_the_formula(spark):
    texts = {
        "1": {"title": "Air AIR población", "tags": ["quality", None], "resources": [{"description": "of air"}]},
        "2": {"title": "air", "tags": None, "resources": None},
        "3": {"title": None, "tags": [], "resources": []},
    }
    index = spark.createDataFrame([(k, json.dumps(v)) for k, v in texts.items()], "doc_id string, source string")
    rows = rank_documents(index, ["quality air Air", "POBLACIÓN", "none"]).collect()
    found = {(r["query"], r.doc_id): (r.matched, r.score) for r in rows}

    def part(n, f, d):
        return math.log(1 + (3 - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * d / (7 / 3)))

    expected = {
        ("quality air Air", "1"): (2, part(2, 3, 6) + part(1, 1, 6)),
        ("quality air Air", "2"): (1, part(2, 1, 1)),
        ("POBLACIÓN", "1"): (1, part(1, 1, 6)),
    }
    assert found.keys() == expected.keys()
    for key, (matched, score) in expected.items():
        assert found[key][0] == matched and math.isclose(found[key][1], score)
    assert rank_documents(index.limit(0), ["air"]).collect() == []
