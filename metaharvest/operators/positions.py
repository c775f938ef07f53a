"""Dense 1-based positions in a global order without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned on the order, numbered inside each
partition, and shifted by the row counts of the partitions before them. The
ranged rows are written once with their partition's number: range bounds are
sampled, so ranging them again for the counts could cut them elsewhere.
The offsets table has one row per partition, so it is tiny and is joined
by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metaharvest.workspace import store


def sequential_positions(df: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """Add ``name`` = 1-based rank of each row in ``order`` (ties broken arbitrarily)."""
    ranged = store(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "positions")
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    counts = ranged.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce("_offset", F.lit(0)) + F.col("_local")).cast("int"))
        .drop("_part", "_local", "_offset")
    )
