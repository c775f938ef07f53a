"""Text files as (path, line_no, line) rows, and the line-level filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into ``path, line_no, line`` with 1-based line numbers.

    Each file is read whole (``wholetext``) so numbering needs no global
    ordering; the empty piece after a final newline is dropped. Use for list
    and load files, which are small; large logs should be read with
    ``spark.read.text`` and numbered by their own keys.
    """
    raw = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("path"), F.split("value", "\n").alias("parts")
    )
    pieces = raw.select(
        "path", F.size("parts").alias("n"), F.posexplode("parts").alias("idx", "line")
    )
    return pieces.filter(~((F.col("idx") == F.col("n") - 1) & (F.col("line") == ""))).select(
        "path", (F.col("idx") + 1).cast("int").alias("line_no"), "line"
    )


def lines_under(source_lines: DataFrame, prefix: str) -> DataFrame:
    """Rows whose path starts with ``prefix`` (pushed to the scan as a filter)."""
    return source_lines.filter(F.col("path").startswith(prefix))


def filter_link_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Keep whole lines containing ``http`` anywhere, case-sensitively."""
    return lines.filter(F.col(column).contains("http"))


def filter_min_fields(lines: DataFrame, n: int = 3, column: str = "line") -> DataFrame:
    """Keep lines with at least ``n`` comma fields once trailing commas are removed."""
    trimmed = F.regexp_replace(F.col(column), r",+\z", "")
    return lines.filter(F.size(F.split(trimmed, ",")) >= n)
