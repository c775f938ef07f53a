"""Schemas of the recorded API payloads and of the tables the jobs write."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


ORGANIZATION = StructType(_strings("name", "display_name"))
NAMED_ITEMS = ArrayType(StructType(_strings("display_name")))
RESOURCE = StructType(_strings("name", "description", "format", "url"))

# The dataset object of a package_show response; unknown fields are pruned
# at parse time, which keeps the parsed rows far smaller than the raw body.
DATASET = StructType(
    _strings("id", "name", "title", "author", "license_title")
    + [
        StructField("organization", ORGANIZATION),
        StructField("groups", NAMED_ITEMS),
        StructField("tags", NAMED_ITEMS),
        StructField("resources", ArrayType(RESOURCE)),
    ]
)

SHOW_ENVELOPE = StructType(
    [StructField("success", BooleanType()), StructField("result", DATASET)]
)
LIST_ENVELOPE = StructType(
    [StructField("success", BooleanType()), StructField("result", ArrayType(StringType()))]
)

API_CALLS = StructType(
    [
        StructField("call_id", LongType()),
        StructField("run_id", LongType()),
        StructField("portal_url", StringType()),
        StructField("action", StringType()),
        StructField("page_limit", IntegerType()),
        StructField("page_offset", IntegerType()),
        StructField("dataset_name", StringType()),
        StructField("status", IntegerType()),
        StructField("body", StringType()),
        StructField("error", StringType()),
        StructField("fetched_at", TimestampType()),
    ]
)

STAGING_COLUMNS = [
    "id", "name", "title", "groups", "organization", "tags",
    "licensetitle", "author", "resources", "descriptions",
]
STAGING = StructType(_strings(*STAGING_COLUMNS))

CATALOG = StructType(
    _strings("id", "name", "title")
    + [StructField("groups", ArrayType(StringType()))]
    + _strings("organization")
    + [StructField("tags", ArrayType(StringType()))]
    + _strings("licensetitle", "author")
    + [
        StructField("resources", MapType(StringType(), StringType())),
        StructField("descriptions", ArrayType(StringType())),
    ]
)
CATALOG_COLUMNS = [f.name for f in CATALOG.fields]

DOCUMENT_RESOURCE = StructType(_strings("description", "format", "url"))
DOCUMENT = StructType(
    _strings("name", "title")
    + [StructField("groups", ArrayType(StringType()))]
    + _strings("organization")
    + [StructField("tags", ArrayType(StringType()))]
    + _strings("licensetitle", "author")
    + [StructField("resources", ArrayType(DOCUMENT_RESOURCE))]
)
DOCUMENT_FIELDS = [f.name for f in DOCUMENT.fields]

INDEX_WRITES = StructType(
    [
        StructField("write_id", LongType()),
        StructField("doc_id", StringType()),
        StructField("batch_id", LongType()),
        StructField("line_no", IntegerType()),
        StructField("pos", IntegerType()),
        StructField("written_at", TimestampType()),
        StructField("source", StringType()),
    ]
)

SOURCE_LINES = StructType(
    [
        StructField("path", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

DELIMITED = StructType(
    [
        StructField("name", StringType()),
        StructField("buyer", StringType()),
        StructField("units", IntegerType()),
    ]
)
