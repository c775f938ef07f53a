"""The delimited text layout of the catalog: tab between fields, comma
between items, space between map key and value, ``\\N`` for NULL.

Nothing is quoted or escaped, so tab, CR and LF inside values are written
as spaces; commas and spaces inside values are kept and split on read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metaharvest.functions.collections import last_value_map, split_entries
from metaharvest.schemas import CATALOG

NULL_TEXT = "\\N"


def _clean(c: Column) -> Column:
    return F.coalesce(F.translate(c, "\t\r\n", "   "), F.lit(NULL_TEXT))


def _field(name: str, kind: str) -> Column:
    c = F.col(name)
    if kind == "array":
        text = F.array_join(F.transform(c, _clean), ",")
    elif kind == "map":
        text = F.array_join(
            F.transform(
                F.map_entries(c),
                lambda e: F.concat(_clean(e["key"]), F.lit(" "), _clean(e["value"])),
            ),
            ",",
        )
    else:
        return _clean(c)
    return F.coalesce(text, F.lit(NULL_TEXT))


def _kind(dtype) -> str:
    name = dtype.typeName()
    return "array" if name == "array" else "map" if name == "map" else "scalar"


def catalog_text_lines(catalog: DataFrame) -> DataFrame:
    """One ``line`` per catalog row in the delimited layout."""
    fields = [_field(f.name, _kind(f.dataType)) for f in CATALOG.fields]
    return catalog.select(F.concat_ws("\t", *fields).alias("line"))


def write_catalog_text(catalog: DataFrame, path: str) -> None:
    """Write the catalog rows as text files into the table folder ``path``."""
    catalog_text_lines(catalog).write.mode("overwrite").text(path)


def _null(c: Column) -> Column:
    return F.when(c != NULL_TEXT, c)


def _list(c: Column) -> Column:
    return F.when(c.isNull(), F.lit(None)).when(c == "", F.array().cast("array<string>")).otherwise(
        F.transform(F.split(c, ","), _null)
    )


def _map(c: Column) -> Column:
    pieces = F.transform(split_entries(c), lambda p: F.struct(p["k"].alias("k"), _null(p["v"]).alias("v")))
    built = last_value_map(pieces)
    return (
        F.when(c.isNull(), F.lit(None))
        .when(c == "", F.create_map().cast("map<string,string>"))
        .otherwise(built)
    )


def parse_catalog_text(lines: DataFrame, column: str = "line") -> DataFrame:
    """Catalog rows from delimited lines (missing fields NULL, ``\\N`` NULL)."""
    parts = lines.select(F.split(F.col(column), "\t").alias("f"))
    cols = []
    for i, f in enumerate(CATALOG.fields):
        raw = _null(F.get(F.col("f"), i))
        kind = _kind(f.dataType)
        cols.append((_list(raw) if kind == "array" else _map(raw) if kind == "map" else raw).alias(f.name))
    return parts.select(*cols)


def read_catalog_text(spark: SparkSession, path: str) -> DataFrame:
    """Scan catalog rows back from the text layout at ``path``."""
    return parse_catalog_text(spark.read.text(path).withColumnRenamed("value", "line"))
