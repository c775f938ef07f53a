"""Recorded portal API calls: replays, response parsing and dataset listings.

A landing row is one HTTP call (``package_list`` page or ``package_show``).
A call is *good* when its status is 200 and its body parses as a JSON object
whose ``success`` is true; every other call failed. Bodies are parsed once,
with a pruned schema, so only the fields the jobs use travel further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metaharvest.schemas import LIST_ENVELOPE, SHOW_ENVELOPE

PORTAL_RUN = ["run_id", "portal_url"]
LIST = "package_list"
SHOW = "package_show"

CALL_COLUMNS = [
    "call_id", "run_id", "portal_url", "action", "page_limit", "page_offset",
    "dataset_name", "status", "error", "fetched_at",
]


def dedupe_calls(calls: DataFrame) -> DataFrame:
    """One row per ``call_id``: replayed landing rows are whole-row copies."""
    return calls.dropDuplicates(["call_id"])


# Strict JSON: no single-quoted strings and no NaN/Infinity literals.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_one_object(body: Column) -> Column:
    """The whole body, outer white space aside, is one JSON object.

    The parser stops after the first value, so text after the object would go
    unnoticed. The body is therefore read as the first of two array elements:
    anything around the object breaks the array or moves the second one.
    """
    both = F.from_json(
        F.concat(F.lit("["), body, F.lit(',{"closing_mark":1}]')), "array<struct<closing_mark:int>>", JSON_OPTIONS
    )
    return F.coalesce((F.size(both) == 2) & (F.get(both, 1)["closing_mark"] == 1), F.lit(False))


def good_call(status: Column, success: Column) -> Column:
    return F.coalesce(status == 200, F.lit(False)) & F.coalesce(success, F.lit(False))


def parse_calls(calls: DataFrame) -> DataFrame:
    """Parse each body once by action into ``good``, ``names`` and ``dataset``.

    ``names`` is the result array of a ``package_list`` page and ``dataset``
    the result object of a ``package_show`` call (both NULL otherwise). A
    truncated, non-JSON or non-object body fails to parse and marks the call
    failed. The raw body is dropped.
    """
    action = F.col("action")
    whole = is_one_object(F.col("body"))
    parsed = calls.select(
        *CALL_COLUMNS,
        F.when((action == SHOW) & whole, F.from_json("body", SHOW_ENVELOPE, JSON_OPTIONS)).alias("_show"),
        F.when((action == LIST) & whole, F.from_json("body", LIST_ENVELOPE, JSON_OPTIONS)).alias("_list"),
    )
    success = F.coalesce(F.col("_show.success"), F.col("_list.success"))
    return parsed.select(
        *CALL_COLUMNS,
        good_call(F.col("status"), success).alias("good"),
        F.col("_list.result").alias("names"),
        F.col("_show.result").alias("dataset"),
    )


def parse_outcomes(calls: DataFrame) -> DataFrame:
    """:func:`parse_calls` without ``dataset``, for jobs that ask only how calls ended.

    A record's body is read once, for its ``success`` and for being one whole object.
    """
    marks = F.from_json(
        F.concat(F.lit("["), F.col("body"), F.lit(',{"closing_mark":1}]')),
        "array<struct<success:boolean,closing_mark:int>>",
        JSON_OPTIONS,
    )
    known = F.col("action").isin(LIST, SHOW)
    read = calls.select(*CALL_COLUMNS, "body", F.when(known, marks).alias("_marks"))
    whole = (F.size("_marks") == 2) & (F.get("_marks", 1)["closing_mark"] == 1)
    listed = F.from_json("body", LIST_ENVELOPE, JSON_OPTIONS)["result"]
    return read.select(
        *CALL_COLUMNS,
        good_call(F.col("status"), whole & F.get("_marks", 0)["success"]).alias("good"),
        F.when((F.col("action") == LIST) & whole, listed).alias("names"),
    )


def land_parsed_calls(calls: DataFrame, folder: str | None = None) -> DataFrame:
    """Parse every body once and land the compact typed rows as Parquet.

    Harvest jobs read the calls several times (listing, fetches, failures,
    cut-offs); without a landing each read would parse the raw bodies again.
    The landing keeps only the pruned fields, and later scans read just the
    columns and nested fields they use. It lives in ``folder`` (default: a
    new folder below the shared checkpoint folder), so a lost executor
    recovers it from storage rather than by re-parsing.
    """
    from metaharvest.workspace import scratch_dir

    spark = calls.sparkSession
    folder = folder or scratch_dir(spark, "parsed-calls")
    parse_calls(spread_small_input(calls)).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def spread_small_input(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan has fewer partitions
    than cores (a few large files or row groups), so CPU-heavy parsing runs on
    every core. Inputs of many files are left as they are: no shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def parse_records(calls: DataFrame) -> DataFrame:
    """Typed dataset rows (one per good ``package_show`` call) with their call keys."""
    parsed = calls if "dataset" in calls.columns else parse_calls(calls)
    return parsed.filter((F.col("action") == SHOW) & F.col("good")).select(
        "call_id", "run_id", "portal_url", "dataset_name", "fetched_at", "dataset"
    )


def list_dataset_names(parsed: DataFrame, limit: int | None = None) -> DataFrame:
    """Names listed per (run, portal): ``pos = page_offset + index`` of good list pages.

    A name listed at several positions keeps its smallest. With ``limit``,
    only names with ``pos < limit`` are returned.
    """
    pages = parsed.filter((F.col("action") == LIST) & F.col("good"))
    names = pages.select(
        *PORTAL_RUN,
        F.coalesce("page_offset", F.lit(0)).alias("page_offset"),
        F.posexplode("names").alias("idx", "dataset_name"),
    )
    listing = names.groupBy(*PORTAL_RUN, "dataset_name").agg(
        F.min(F.col("page_offset") + F.col("idx")).cast("int").alias("pos")
    )
    if limit is not None:
        listing = listing.filter(F.col("pos") < limit)
    return listing


def _chain(following: Column | int, is_open: bool, complete: bool, taken: Column) -> Column:
    """State of a walk along list pages: the offset it needs next and the calls it took."""
    following = F.lit(following) if isinstance(following, int) else following
    return F.struct(
        following.cast("int").alias("next"), F.lit(is_open).alias("open"), F.lit(complete).alias("complete"),
        taken.cast("array<struct<call_id:bigint,page_offset:int>>").alias("taken"),
    )


def paginate_dataset_lists(parsed: DataFrame) -> DataFrame:
    """Follow each portal's list pages from offset 0 until a short page.

    Per (run, portal) the page at offset 0 is taken, then the page at
    ``offset + page_limit`` and so on. The chain stops after a page with
    fewer than ``page_limit`` names (``complete``) or before a missing or
    failed page (incomplete); pages at other offsets are ignored. Several good calls at one offset: the smallest
    ``call_id`` wins. A page without a limit is the whole listing.

    The chain is walked over page metadata only (one small row per page);
    the names are joined back by ``call_id``, so a portal with a huge
    listing never gathers its names in one task.
    """
    lists = dedupe_calls(parsed.filter(F.col("action") == LIST))
    meta = lists.select(
        *PORTAL_RUN,
        F.coalesce("page_offset", F.lit(0)).alias("page_offset"),
        "page_limit",
        "call_id",
        "good",
        F.size(F.coalesce("names", F.array())).alias("n_names"),
    )
    best = meta.groupBy(*PORTAL_RUN, "page_offset").agg(
        F.min_by(
            F.struct("call_id", "good", "page_limit", "n_names"),
            F.struct((~F.col("good")).alias("bad"), F.col("call_id")),
        ).alias("p")
    )
    pages = best.groupBy(*PORTAL_RUN).agg(F.array_sort(F.collect_list(F.struct("page_offset", "p"))).alias("pages"))

    def follow(chain: Column, page: Column) -> Column:
        p = page["p"]
        here = chain["open"] & (page["page_offset"] == chain["next"])
        last = p["page_limit"].isNull() | (p["n_names"] < p["page_limit"])
        taken = F.concat(chain["taken"], F.array(F.struct(p["call_id"], page["page_offset"])))
        return (
            F.when(~here, chain)
            .when(~p["good"], _chain(chain["next"], False, False, chain["taken"]))
            .when(last, _chain(chain["next"], False, True, taken))
            .otherwise(_chain(chain["next"] + p["page_limit"], True, False, taken))
        )

    start = _chain(0, True, False, F.array().cast("array<struct<call_id:bigint,page_offset:int>>"))
    chains = pages.select(F.aggregate("pages", start, follow).alias("chain"))
    taken_calls = chains.select(F.col("chain.complete").alias("complete"), F.inline("chain.taken"))
    names = lists.select("call_id", *PORTAL_RUN, F.posexplode("names").alias("idx", "dataset_name"))
    return names.join(taken_calls, "call_id").select(
        *PORTAL_RUN,
        (F.col("page_offset") + F.col("idx")).cast("int").alias("pos"),
        "dataset_name",
        "complete",
    )
