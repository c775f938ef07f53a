"""Delimited ``name,buyer,units`` tables: load, recreate, describe, limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metaharvest.plans import tables
from metaharvest.schemas import DELIMITED
from metaharvest.sources.delimited import parse_delimited
from metaharvest.workspace import unique_table_name

COLUMNS = ["name", "buyer", "units"]


def load_delimited(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Parse every line and replace the rows of a units table stored in ``folder``.

    Returns ``path, line_no, name, buyer, units``, one row per line.
    """
    parsed = parse_delimited(lines, keep=["path", "line_no"])
    name = unique_table_name("units")
    tables.create_table_if_absent(spark, name, DELIMITED, f"{folder}/units")
    tables.replace_rows(parsed.select(*COLUMNS), name)
    return parsed


def delimited_table_roundtrip(
    spark: SparkSession, lines: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Recreate an external units table, describe it, load ``lines``, read it back.

    Returns ``(rows read back, description)``.
    """
    name = unique_table_name("units")
    tables.recreate_external_table(spark, name, DELIMITED, f"{folder}/units")
    description = tables.describe_table(spark, name)
    tables.replace_rows(parse_delimited(lines).select(*COLUMNS), name)
    return tables.scan_table(spark, name), description


def recreate_units_table(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Recreate an external units table over ``folder``, load ``lines`` and scan it."""
    rows, _ = delimited_table_roundtrip(spark, lines, folder)
    return rows


def overwrite_with_first_rows(
    spark: SparkSession, lines: DataFrame, folder: str, n: int = 2
) -> DataFrame:
    """Replace a target table with the first ``n`` parsed rows in sorted order."""
    parsed = parse_delimited(lines)
    return tables.overwrite_table_with_limit(
        spark, parsed, unique_table_name("units_top"), f"{folder}/top", COLUMNS, n
    )
