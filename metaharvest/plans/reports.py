"""Text reports and the catalog analytics job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaharvest.functions import format_key_value
from metaharvest.operators import analytics
from metaharvest.operators.positions import sequential_positions
from metaharvest.sources.lines import filter_link_lines


def format_report_lines(format_counts: DataFrame) -> DataFrame:
    """``format,count`` per group: no header, quoting or trimming (``''`` gives ``,N``)."""
    return format_counts.select(
        F.concat(F.coalesce("format", F.lit("")), F.lit(","), F.col("count").cast("string")).alias("line")
    )


def author_report_lines(author_counts: DataFrame) -> DataFrame:
    """``Key: <author>, Value: <count>`` per group, a NULL author written ``null``."""
    return author_counts.select(format_key_value("author", "count", ", Value: ").alias("line"))


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Replace the folder ``path`` with text files holding one value per line."""
    lines.select(column).write.mode("overwrite").text(path)


def export_format_report(spark: SparkSession, catalog: DataFrame, path: str) -> DataFrame:
    """Write the format report into ``path``; returns one line per group, line breaks inside included."""
    lines = format_report_lines(analytics.count_by_format(catalog))
    write_lines(lines, path)
    return lines


def export_author_report(spark: SparkSession, catalog: DataFrame, path: str) -> DataFrame:
    """Write the author report into ``path``; returns one line per group, line breaks inside included."""
    lines = author_report_lines(analytics.count_by_author(catalog))
    write_lines(lines, path)
    return lines


def catalog_country_report(catalog: DataFrame, show: int = 20) -> tuple[DataFrame, DataFrame]:
    """Format counts, then resource entries per country with the first rows printed.

    Returns ``(format_counts, country_counts)``; the format counts are
    computed (one action) as the analytics job does, and the first ``show``
    country rows, largest first, are printed.
    """
    formats = analytics.count_by_format(catalog)
    formats.count()
    countries = analytics.count_by_country(catalog)
    if show:
        analytics.preview(countries, show).show(show, truncate=False)
    return formats, countries


def resource_link_filter(lines: DataFrame, out_path: str) -> DataFrame:
    """Keep lines of one file containing ``http`` and overwrite ``out_path`` with them.

    Returns ``out_no`` (1-based position among kept lines, in line order)
    and ``line``. The written text keeps the same order.
    """
    kept = filter_link_lines(lines).select("line_no", "line")
    # line numbers are unique within a file, so the numbering is deterministic
    # and the returned rows equal the written ones without caching
    numbered = sequential_positions(kept, ["line_no"], "out_no").select("out_no", "line")
    numbered.orderBy("out_no").select("line").write.mode("overwrite").text(out_path)
    return numbered
