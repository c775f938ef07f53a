"""Resolve "not modified" captures of a web archive to the response they stand for.

A crawler that gets the answer 304 stores a revisit without content. Its
content is that of the latest earlier full response for the same canonical
url, provided the validators (entity tag, or else modification date) agree. The
headers of the revisit update those of the response, except the ones that
describe the stored content.

The as-of join works on slices of time: the latest response of each slice is
carried forward over slices, and rows only meet within their own slice. A url
captured millions of times is thus spread over many groups, and contents move
only once, to the revisits that need them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that belong to the stored content and that a 304 answer must not change.
CONTENT_HEADERS = (
    "connection", "content-encoding", "content-length", "content-md5", "content-range", "content-type",
    "transfer-encoding",
)


def canonical_url(url: Column) -> Column:
    """A url with lower-case scheme and host, without default port and fragment, parameters sorted.

    Text without ``://`` stays as it is; NULL stays NULL.
    """
    whole = F.regexp_replace(url, "#[\\s\\S]*$", "")
    head = F.lower(F.regexp_extract(whole, "^[^/?]*://[^/?]*", 0))
    head = F.regexp_replace(F.regexp_replace(head, "^(http://.*):80$", "$1"), "^(https://.*):443$", "$1")
    path = F.regexp_extract(whole, "^[^/?]*://[^/?]*([^?]*)", 1)
    query = F.regexp_extract(whole, "\\?([\\s\\S]*)$", 1)
    sorted_query = F.array_join(F.array_sort(F.split(query, "&")), "&")
    tail = F.when(query == "", "").otherwise(F.concat(F.lit("?"), sorted_query))
    return F.when(head == "", url).otherwise(F.concat(head, F.when(path == "", "/").otherwise(path), tail))


def _header(headers: Column, name: str) -> Column:
    """Value of a header whatever the case of its name; NULL if absent."""
    return F.get(F.map_values(F.map_filter(headers, lambda k, _: F.lower(k) == name)), 0)


def validators_agree(revisit: Column, response: Column) -> Column:
    """Entity tags are compared if the revisit has one (weakly), else dates; neither is no objection."""
    tag, date = _header(revisit, "etag"), _header(revisit, "last-modified")
    strong = lambda t: F.regexp_replace(t, "^W/", "")
    same_tag = F.coalesce(strong(tag) == strong(_header(response, "etag")), F.lit(False))
    same_date = F.coalesce(date == _header(response, "last-modified"), F.lit(False))
    return F.when(tag.isNotNull(), same_tag).when(date.isNotNull(), same_date).otherwise(True)


def merged_headers(response: Column, revisit: Column) -> Column:
    """The response's headers, updated by those of the revisit that may change."""
    new = F.map_filter(revisit, lambda k, _: ~F.lower(k).isin(*CONTENT_HEADERS))
    names = F.transform(F.map_keys(new), F.lower)
    return F.map_concat(F.map_filter(response, lambda k, _: ~F.array_contains(names, F.lower(k))), new)


def resolve_revisits(captures: DataFrame, slice_seconds: int = 86_400) -> DataFrame:
    """One row per revisit: what it shows, or why that is unknown.

    ``captures`` has ``capture_id`` (unique), ``url``, ``captured_at``,
    ``kind`` (``response`` or ``revisit``), ``headers`` (map, names unique but
    for case) and ``content``. Returns the revisit's ``capture_id``,
    ``canonical_url``, ``response_id``, ``outcome``, ``headers`` and
    ``content``. ``outcome`` is ``resolved``, ``changed`` (the validators
    disagree; headers are the revisit's own and there is no content) or
    ``missing`` (no earlier response, or no url or time). Of responses at one
    time the largest id counts. NULL headers are taken as none. Repeated rows of a
    capture count once.
    """
    none = F.create_map().cast("map<string,string>")
    rows = captures.select(
        "capture_id", canonical_url(F.col("url")).alias("canonical_url"),
        F.unix_micros(F.col("captured_at").cast("timestamp")).alias("at"), "kind",
    ).filter(F.col("capture_id").isNotNull())
    rows = rows.withColumn("slice", F.floor(F.col("at") / (slice_seconds * 1_000_000)))
    known = F.col("canonical_url").isNotNull() & F.col("at").isNotNull()
    response = F.when(F.col("kind") == "response", F.struct("at", "capture_id"))
    per_slice = rows.filter(known).groupBy("canonical_url", "slice").agg(F.max(response).alias("latest"))
    before = Window.partitionBy("canonical_url").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_slice.select("canonical_url", "slice", F.max("latest").over(before).alias("carried"))
    earlier = Window.partitionBy("canonical_url", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    paired = (
        rows.filter(known).withColumn("inside", F.max(response).over(earlier))
        .filter(F.col("kind") == "revisit")
        .join(carried, ["canonical_url", "slice"])
        .select("capture_id", "canonical_url", F.coalesce("inside", "carried")["capture_id"].alias("response_id"))
    )
    lost = rows.filter(~known & (F.col("kind") == "revisit")).select(
        "capture_id", "canonical_url", F.lit(None).cast(captures.schema["capture_id"].dataType).alias("response_id")
    )
    revisits = captures.filter(F.col("kind") == "revisit").select("capture_id", F.coalesce("headers", none).alias("own"))
    responses = captures.filter(F.col("kind") == "response").select(
        F.col("capture_id").alias("response_id"), F.coalesce("headers", none).alias("stored"), "content"
    )
    found = (
        paired.unionByName(lost).dropDuplicates(["capture_id"])
        .join(revisits.dropDuplicates(["capture_id"]), "capture_id")
        .join(responses.dropDuplicates(["response_id"]), "response_id", "left")
    )
    agree = F.col("stored").isNotNull() & validators_agree(F.col("own"), F.col("stored"))
    outcome = F.when(F.col("response_id").isNull(), "missing").when(agree, "resolved").otherwise("changed")
    return found.select(
        "capture_id", "canonical_url", "response_id", outcome.alias("outcome"),
        F.when(agree, merged_headers(F.col("stored"), F.col("own"))).otherwise(F.col("own")).alias("headers"),
        F.when(agree, F.col("content")).alias("content"),
    )
