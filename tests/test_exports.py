"""Reports, bulk search export, quarantine and link filtering write what they return."""

import json

import pytest
from pyspark.sql import functions as F
from metaharvest.plans import reports
from metaharvest.plans.quality_jobs import quarantine_invalid_staging
from metaharvest.sources.calls import parse_calls
from conftest import data_dir


def _catalog(spark):
    rows = [("a-1", None, {"CSV": "u", " CSV": None}), ("a-2", "null", {"": None}),
            ("a-3", "", None), ("a-4", None, {"CSV": "v"})]
    return spark.createDataFrame(
        [(i, "n", "t", [], "o", [], "l", a, m, []) for i, a, m in rows],
        "id string, name string, title string, groups array<string>, organization string, "
        "tags array<string>, licensetitle string, author string, resources map<string,string>, "
        "descriptions array<string>",
    )


def test_format_and_author_reports(spark, tmp_path):
    cat = _catalog(spark)
    fmt = reports.export_format_report(spark, cat, str(tmp_path / "f"))
    assert sorted(r.line for r in fmt.collect()) == [" CSV,1", ",1", "CSV,2"]
    authors = reports.export_author_report(spark, cat, str(tmp_path / "a"))
    assert sorted(r.line for r in authors.collect()) == [
        "Key: , Value: 1", "Key: null, Value: 1", "Key: null, Value: 2"]
    again = reports.export_format_report(spark, cat, str(tmp_path / "f"))
    assert again.count() == 3


def test_quarantine(spark, tmp_path):
    staging = spark.read.parquet(f"{data_dir('odd')}/catalog_staging.parquet")
    marked, promoted = quarantine_invalid_staging(spark, staging, str(tmp_path))
    assert marked.count() == staging.count()
    rejected = spark.read.parquet(str(tmp_path / "quarantine"))
    assert rejected.count() == marked.filter(F.col("reason").isNotNull()).count()
    assert promoted.count() == marked.filter(F.col("reason").isNull()).count()


def test_resource_link_filter_output_file(spark, tmp_path):
    lines = spark.createDataFrame(
        [("f", 1, "x,http://a"), ("f", 2, "none"), ("f", 3, "HTTP://up"), ("f", 4, "https://b"),
         ("f", 5, "mid http://c end")],
        "path string, line_no int, line string",
    )
    got = reports.resource_link_filter(lines, str(tmp_path / "out")).orderBy("out_no").collect()
    assert [(r.out_no, r.line) for r in got] == [(1, "x,http://a"), (2, "https://b"), (3, "mid http://c end")]
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "out")).collect()) == sorted(
        r.line for r in got)


class FolderSender:
    """Made-up bulk endpoint: each request body is stored as one file, and id-7 is rejected."""

    def __init__(self, folder):
        self.folder = str(folder)

    def __call__(self, body):
        import os
        import uuid

        with open(os.path.join(self.folder, uuid.uuid4().hex), "w", encoding="utf-8") as f:
            f.write(body)
        ids = [json.loads(line)["index"]["_id"] for line in body.splitlines()[::2]]
        answers = [{"status": 201} if i != "id-7" else {"status": 400, "error": {"type": "made up"}} for i in ids]
        return json.dumps({"items": [{"index": answer} for answer in answers]})
