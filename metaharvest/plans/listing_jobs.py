"""Listing jobs over the candidate portal lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaharvest.operators import flatten, harvest
from metaharvest.sources.calls import land_parsed_calls
from metaharvest.sources.lines import lines_under


def portal_resource_listing(
    source_lines: DataFrame, api_calls: DataFrame, limit: int = 1000,
    prefix: str = "lists/candidates-",
) -> DataFrame:
    """Resources of the first ``limit`` records of every candidate portal line.

    A line matches the calls whose ``portal_url`` equals it exactly; a line
    repeated in the lists repeats its rows.
    """
    lines = lines_under(source_lines, prefix).select(
        "path", "line_no", F.col("line").alias("portal_url")
    )
    calls = api_calls.join(lines.select("portal_url").distinct(), "portal_url", "left_semi")
    kept, _ = harvest.isolate_portal_failures(land_parsed_calls(calls), limit)
    resources = flatten.resource_listing(kept, extra=["run_id"])
    return lines.join(resources, "portal_url").select(
        "path", "line_no", "run_id", "call_id", "dataset_name", "pos",
        "description", "format", "url",
    )
