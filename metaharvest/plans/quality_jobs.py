"""Quarantine of staging rows that promotion would reject."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaharvest.operators.promote import promote_staging, rejection_reason


def quarantine_invalid_staging(
    spark: SparkSession, staging: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Write rejected rows with their reason to ``<folder>/quarantine``; promote the rest.

    Returns ``(rows with reason, promoted accepted rows)``. A row is rejected
    for ``id`` when its id has no ``-``, else for ``resources`` when that is
    NULL or exactly ``null``.
    """
    marked = rejection_reason(staging)
    marked.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
        f"{folder}/quarantine"
    )
    accepted = marked.filter(F.col("reason").isNull()).drop("reason")
    return marked, promote_staging(accepted)
