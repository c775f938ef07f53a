"""What jobs do per row, page or portal stays in bounds as tables grow."""

import json
import re
import tracemalloc

from metaharvest.operators import harvest
from metaharvest.plans import harvest_flows, term_index
from metaharvest.sources.calls import parse_calls

from builders import Calls, dataset

PORTAL = "http://p.example.org"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _calls(spark):
    calls = Calls()
    calls.listing(1, PORTAL, ["a", "b"])
    for name in "ab":
        calls.show(1, PORTAL, name, dataset(f"i-{name}", [("CSV", "http://x.example.org/1")]))
    return calls.frame(spark)


def test_limited_harvest_picks_records_before_the_shuffle(spark):
    kept, _ = harvest.isolate_portal_failures(parse_calls(_calls(spark)), 1)
    assert "LeftSemi" in _plan(kept)
    assert [r.dataset_name for r in kept.collect()] == ["a"]


def test_documents_take_their_keys_along(spark):
    kept, _ = harvest.isolate_portal_failures(parse_calls(_calls(spark)))
    assert _plan(harvest_flows.documents_of(kept)).count("Join") == _plan(kept).count("Join")


def test_each_part_of_a_term_batch_is_one_file(spark, tmp_path):
    source = json.dumps({"title": " ".join(f"word{i}" for i in range(400)), "tags": [], "resources": []})
    columns = "write_id long, doc_id string, batch_id long, line_no int, pos int, source string"
    writes = spark.createDataFrame([(i, f"d{i}", 1, i, 0, source) for i in range(20)], columns)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        term_index.add_batch(writes, str(tmp_path), 1)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len([*tmp_path.glob("postings/**/*.parquet")]) == term_index.PARTS
    assert term_index.read_term_index(spark, str(tmp_path)).count() == 20 * 400
