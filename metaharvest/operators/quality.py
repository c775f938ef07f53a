"""Catalog hygiene: copies left by repeated loads, duplicate ids, index drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaharvest.schemas import CATALOG_COLUMNS


def _groupable(catalog: DataFrame) -> DataFrame:
    # maps cannot be grouped on; their entry arrays keep the stored order
    return catalog.select(
        *[F.map_entries(c).alias(c) if c == "resources" else F.col(c) for c in CATALOG_COLUMNS]
    )


def dedupe_catalog_copies(catalog: DataFrame) -> DataFrame:
    """One row per class of identical rows, with ``copies`` = its size.

    Rows are copies when every column is equal (arrays element-wise, maps
    as the same entries in the same order, NULL equal to NULL). Partial
    aggregation collapses copies on each map task before the shuffle.
    """
    classes = _groupable(catalog).groupBy(*CATALOG_COLUMNS).agg(F.count("*").alias("copies"))
    return classes.select(
        *[F.map_from_entries(c).alias(c) if c == "resources" else F.col(c) for c in CATALOG_COLUMNS],
        "copies",
    )


def duplicate_catalog_ids(catalog: DataFrame) -> DataFrame:
    """Ids held by two or more rows: ``row_count`` and distinct ``versions``."""
    classes = _groupable(catalog).groupBy(*CATALOG_COLUMNS).agg(F.count("*").alias("copies"))
    per_id = classes.groupBy("id").agg(
        F.sum("copies").cast("bigint").alias("row_count"), F.count("*").alias("versions")
    )
    return per_id.filter(F.col("row_count") >= 2)


def reconcile_index_catalog(index_ids: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ids in the search index and/or the catalog: ``in_index`` and ``catalog_rows``."""
    idx = index_ids.select(F.col("doc_id").alias("id")).distinct().withColumn("in_index", F.lit(True))
    cat = catalog.groupBy("id").agg(F.count("*").alias("catalog_rows"))
    return idx.join(cat, "id", "full_outer").select(
        "id",
        F.coalesce("in_index", F.lit(False)).alias("in_index"),
        F.coalesce("catalog_rows", F.lit(0)).cast("bigint").alias("catalog_rows"),
    )
