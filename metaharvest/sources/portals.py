"""Portal list files: every line as written, and the distinct portals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaharvest.sources.lines import filter_link_lines, lines_under


def read_portal_list(source_lines: DataFrame, prefix: str = "lists/") -> DataFrame:
    """One row per list line: ``path, line_no, portal_url`` (no trimming or dedup)."""
    return lines_under(source_lines, prefix).select(
        "path", "line_no", F.col("line").alias("portal_url")
    )


def distinct_portals(source_lines: DataFrame, prefix: str = "lists/") -> DataFrame:
    """Distinct link lines with their first ``(path, line_no)`` and number of copies."""
    links = filter_link_lines(lines_under(source_lines, prefix))
    per_line = links.groupBy(F.col("line").alias("portal_url")).agg(
        F.min(F.struct("path", "line_no")).alias("first"), F.count("*").alias("copies")
    )
    return per_line.select(
        "portal_url",
        F.col("first.path").alias("first_path"),
        F.col("first.line_no").alias("first_line_no"),
        "copies",
    )
