"""Live harvests against made-up portals that write down every call they get."""

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from metaharvest.operators.harvest import isolate_portal_failures
from metaharvest.plans import harvest_flows
from metaharvest.sources.calls import parse_calls


PORTALS = ["http://small/", "http://stubborn", "http://broken", "http://dead"]


@pytest.fixture
def portals(spark):
    return spark.createDataFrame([(1, p) for p in PORTALS + PORTALS[:1]], "run_id long, portal_url string")


def kept_names(responses):
    kept, _ = isolate_portal_failures(parse_calls(responses))
    out = {}
    for row in kept.collect():
        out.setdefault(row.portal_url, set()).add(row.dataset_name)
    return {portal: len(names) for portal, names in out.items()}


def test_documents_without_id_keep_their_rows(spark, tmp_path):
    schema = (
        "doc_id string, run_id long, call_id long, fetched_at timestamp, name string, title string, groups array<string>, "
        "organization string, tags array<string>, licensetitle string, author string, "
        "resources array<struct<description:string,format:string,url:string>>"
    )

    def batch(*rows):
        frame = spark.createDataFrame([(i, run, call, None, None, None, None, None, None, None, None, None) for i, run, call in rows], schema)
        return frame.withColumn("fetched_at", F.timestamp_seconds("call_id"))

    folder = str(tmp_path / "index")
    assert harvest_flows.read_index(spark, folder).count() == 0
    first = batch(("a", 1, 1), (None, 1, 2), (None, 1, 3), ("b", 1, 4))
    harvest_flows.upsert_index(spark, first, folder)
    harvest_flows.upsert_index(spark, first, folder)
    after = harvest_flows.upsert_index(spark, batch(("a", 2, 9), (None, 2, 8)), folder)
    assert sorted((r.doc_id or "", r.call_id) for r in after.collect()) == [("", 2), ("", 3), ("", 8), ("a", 9), ("b", 4)]
