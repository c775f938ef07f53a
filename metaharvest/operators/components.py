"""Connected components by alternating star contraction, and mirror groups.

Each round rewires every edge towards the smallest label its end points know
(first the larger neighbours of a node, then the smaller ones), so long
chains fold in a logarithmic number of rounds whatever order their ids have.
A round costs two partially aggregated minima and joins against them; no
pairs of members are generated and no round limit can stop legal data.
Each round is written to the shared checkpoint folder, which keeps plans
short and survives the loss of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaharvest.workspace import cut_lineage


def _contract(edges: DataFrame) -> DataFrame:
    """One round: edges (``high`` > ``low``) rewired to smaller labels."""
    both = edges.select("high", "low").unionByName(
        edges.select(F.col("low").alias("high"), F.col("high").alias("low"))
    )
    least = both.groupBy("high").agg(F.min("low").alias("root")).select(
        "high", F.least("root", "high").alias("root")
    )
    wide = (
        both.join(least, "high")
        .filter(F.col("low") > F.col("high"))
        .select(F.col("low").alias("high"), F.col("root").alias("low"))
        .distinct()
    )
    least = wide.groupBy("high").agg(F.min("low").alias("root"))
    narrow = (
        wide.join(least, "high")
        .filter(F.col("low") > F.col("root"))
        .select(F.col("low").alias("high"), F.col("root").alias("low"))
    )
    return narrow.unionByName(least.select("high", F.col("root").alias("low"))).distinct()


def _signature(edges: DataFrame) -> tuple:
    """Order-free fingerprint of an edge set, to see whether a round changed it."""
    row = edges.agg(
        F.count("*"),
        F.bit_xor(F.xxhash64("high", "low")),
        F.bit_xor(F.xxhash64("low", "high")),
    ).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node``, ``component``: each linked node with the smallest one it reaches.

    ``edges`` has two columns of one orderable type; direction, repeats and
    self links do not matter and links with a NULL end are ignored. Nodes
    without any link to another node are not in the result.
    """
    a, b = (F.col(c) for c in edges.columns)
    stars = cut_lineage(
        edges.filter(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    )
    before, now = None, _signature(stars)
    while now != before:
        stars = cut_lineage(_contract(stars))
        before, now = now, _signature(stars)
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )


def mirror_links(catalog: DataFrame) -> DataFrame:
    """(``id``, ``first_id``) links between ids that list the same URL.

    Every id of a URL is linked to the URL's smallest id only: as many links
    as listings, however popular the URL. URLs are map values with ``://``.
    """
    urls = catalog.select("id", F.explode(F.map_values("resources")).alias("url"))
    listed = urls.filter(F.col("url").contains("://")).distinct()
    first = listed.groupBy("url").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    shared = first.filter(F.col("first_id") < F.col("last_id")).select("url", "first_id")
    return listed.join(shared, "url").select("id", "first_id")


def mirror_dataset_groups(catalog: DataFrame) -> DataFrame:
    """Per distinct id: ``group_id`` (smallest id in its component) and ``group_size``."""
    found = connected_components(mirror_links(catalog))
    labels = (
        catalog.select("id")
        .distinct()
        .join(found.withColumnRenamed("node", "id"), "id", "left")
        .select("id", F.coalesce("component", "id").alias("group_id"))
    )
    sizes = labels.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return labels.join(sizes, "group_id").select("id", "group_id", "group_size")
