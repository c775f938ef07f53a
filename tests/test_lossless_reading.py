"""Nothing is dropped: long files, many list pages, odd bodies, long maps, tables of many files."""

import json
import time

from pyspark.sql import functions as F

from metaharvest import queries
from metaharvest.functions.collections import resources_to_map
from metaharvest.plans.reports import export_author_report, resource_link_filter
from metaharvest.sources import calls

P = "http://portal.example/"


def test_large_file_keeps_every_line_in_order(spark, tmp_path):
    lines = spark.range(60_000).select(
        (F.col("id") + 1).cast("int").alias("line_no"), F.concat(F.lit("http://x/"), "id", F.repeat(F.lit("y"), 500)).alias("line")
    )
    got = resource_link_filter(lines, str(tmp_path / "out"))
    numbers = got.select("out_no", F.regexp_extract("line", "x/(\\d+)y", 1).cast("int").alias("n"))
    assert got.count() == 60_000 and numbers.filter("out_no != n + 1").count() == 0
    assert spark.read.text(str(tmp_path / "out")).count() == 60_000


def test_bodies_must_be_one_object(spark):
    good = '{"success": true, "result": ["a"]}'
    cases = {good: True, f"  {good}" + " " * 70: True, good + " junk }": False, good + "]": False, good + "," + good: False,
             good[:-1]: False, "[" + good + "]": False, good + "],[" + good: False, "": False}
    rows = spark.createDataFrame([(b,) for b in cases] + [(None,)], "body string")
    got = {r.body: r.ok for r in rows.select("body", calls.is_one_object(F.col("body")).alias("ok")).collect()}
    assert got == cases | {None: False}


def test_pages_off_the_chain_are_ignored(spark):
    rows = []
    for call_id, (offset, names) in enumerate([(0, "abc"), (3, "def"), (4, "xyz"), (6, "g")]):
        body = json.dumps({"success": True, "result": list(names)})
        rows.append((call_id, 1, P, "package_list", 3, offset, None, 200, None, None, body))
    schema = ("call_id long, run_id long, portal_url string, action string, page_limit int, page_offset int, "
              "dataset_name string, status int, error string, fetched_at timestamp, body string")
    got = calls.paginate_dataset_lists(calls.parse_calls(spark.createDataFrame(rows, schema))).collect()
    assert sorted((r.pos, r.dataset_name, r.complete) for r in got) == [(i, c, True) for i, c in enumerate("abcdefg")]


def test_long_maps_are_fast(spark):
    text = ",".join(f"f{i % 3999} u{i}" for i in range(4000))
    rows = spark.createDataFrame([(text,), ("",), (None,)], "r string")
    found = rows.select(F.map_entries(resources_to_map("r")).alias("m"))
    found.limit(1).collect()
    start = time.perf_counter()
    got = [r.m and [tuple(e) for e in r.m] for r in found.collect()]
    assert time.perf_counter() - start < 3
    assert got[0][0] == ("f0", "u3999") and len(got[0]) == 3999 and got[1:] == [[("", None)], None]


def test_report_keeps_line_breaks_in_one_line(spark, tmp_path):
    catalog = spark.createDataFrame([("a\nb",), ("a\nb",)], "author string")
    got = export_author_report(spark, catalog, str(tmp_path / "r")).collect()
    assert [r.line for r in got] == ["Key: a\nb, Value: 2"]


def test_stream_of_a_table_in_many_files(spark, tmp_path):
    from conftest import data_dir

    table = spark.read.parquet(f"{data_dir('odd')}/dataset_catalog.parquet")
    table.repartition(5).write.parquet(str(tmp_path / "dataset_catalog.parquet"))
    got = {tuple(r) for r in queries.stream_country_counts(spark, str(tmp_path)).collect()}
    assert got == {tuple(r) for r in queries.count_by_country(spark, data_dir("odd")).collect()}
