"""Jobs against rows written out by hand. All names, links and records are made up for the tests."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from metaharvest.functions import default_if_null, first_resource
from metaharvest.operators import analytics
from metaharvest.plans import delimited_jobs
from metaharvest.schemas import DATASET, DELIMITED, SOURCE_LINES, STAGING
from metaharvest.sources.lines import filter_min_fields

LINES = ["tea,Ann,3", 'a "b",,007', "x", "", "\\N,Bo,-2,extra", "rice,Cy, 4", "oil,Di,2147483648", "nut,Ed,+5"]
PARSED = [
    ("tea", "Ann", 3), ('a "b"', "", 7), ("x", None, None), ("", None, None),
    (None, "Bo", -2), ("rice", "Cy", None), ("oil", "Di", None), ("nut", "Ed", 5),
]


def tuples(df):
    return [tuple(r) for r in df.collect()]


def unordered(df):
    return sorted(tuples(df), key=repr)


def source_lines(spark, lines):
    return spark.createDataFrame([("units.csv", n, x) for n, x in enumerate(lines, 1)], SOURCE_LINES)


def test_a_delimited_load_replaces_the_rows_of_before(spark, tmp_path):
    got = delimited_jobs.load_delimited(spark, source_lines(spark, LINES), str(tmp_path))
    assert unordered(got) == sorted([("units.csv", n, *row) for n, row in enumerate(PARSED, 1)], key=repr)
    stored = lambda: unordered(spark.read.schema(DELIMITED).parquet(f"{tmp_path}/units"))
    assert stored() == sorted(PARSED, key=repr)
    delimited_jobs.load_delimited(spark, source_lines(spark, ["new,Flo,1"]), str(tmp_path))
    assert stored() == [("new", "Flo", 1)]


def test_lines_with_three_fields(spark):
    lines = ["a,b,c", "a,b", "a,b,,,", ",,c", ",,,", "", None, "a,,c,", "a,b,\n"]
    got = filter_min_fields(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert [r.line for r in got.collect()] == ["a,b,c", ",,c", "a,,c,", "a,b,\n"]


def staging_rows(spark):
    row = lambda id_, groups, tags, resources, descriptions: (id_, "n", "t", groups, "o", tags, "l", "a", resources, descriptions)
    return spark.createDataFrame([
        row("full", "g, h", "", "CSV u1,XLS u2,CSV u3", "d"),
        row("bare", None, None, "", None),
        row("text", "g", "t", "null", "d"),
        row("none", "g", "t", None, "d"),
        row("upper", "g", "t", "NULL", "d"),
    ], STAGING)


RECORD = {
    "id": "plain", "name": None, "title": "It's \"new\"\r", "author": "A", "license_title": None,
    "organization": {"name": "o", "display_name": "Org"},
    "groups": [{"display_name": "g"}, {"display_name": None}], "tags": [],
    "resources": [
        {"name": "r", "description": 'see "this"\r\nnow', "format": "CSV", "url": 'u"1'},
        {"name": None, "description": None, "format": None, "url": "u2"},
    ],
}


@pytest.fixture
def records(spark):
    schema = StructType([StructField("call_id", LongType()), StructField("run_id", LongType()),
                         StructField("pos", LongType()), StructField("dataset", DATASET)])
    return spark.createDataFrame([(1, 7, 0, RECORD), (2, 7, 1, dict.fromkeys(RECORD))], schema)


def test_missing_collections_become_empty(spark):
    rows = spark.createDataFrame([(["a", None], {"k": None}), ([], {}), (None, None)], "a array<string>, m map<string,string>")
    got = rows.select(default_if_null("a", "array"), default_if_null("m", "map"))
    assert tuples(got) == [(["a", None], {"k": None}), ([], {}), ([], {})]
    with pytest.raises(ValueError):
        default_if_null("a", "set")


def test_first_resource_follows_the_stored_order(spark):
    maps = ["map('XLS', 'u1', 'CSV', 'u2')", "map('CSV', CAST(NULL AS string))", "map()", "NULL", "map('', 'u')"]
    rows = spark.sql(" UNION ALL ".join(f"SELECT {n} AS n, CAST({m} AS map<string,string>) AS m" for n, m in enumerate(maps)))
    got = rows.orderBy("n").select(*first_resource(F.col("m")))
    assert tuples(got) == [("XLS", "XLS=u1"), ("CSV", "CSV=null"), (None, None), (None, None), ("", "=u")]


def test_rows_are_counted_with_nulls_and_copies(spark):
    rows = spark.createDataFrame([("a",), ("a",), (None,)], "x string")
    assert tuples(analytics.count_rows(rows)) == [(3,)]
    assert tuples(analytics.count_rows(rows.limit(0))) == [(0,)]
