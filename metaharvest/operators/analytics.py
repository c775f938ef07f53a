"""Counts over the catalog: by format, author, license, tag, host and country.

All counts are single-key groupBy aggregations over natively computed keys:
Spark aggregates partially on each map task before the shuffle, so the
exchange carries one row per key and task whatever the skew, and every scan
reads only the columns it needs (usually just ``resources``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaharvest.functions import country_of_url, first_resource, host_tld, tld_country, url_host


def _count(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count("*").alias("count"))


def project_resources(catalog: DataFrame) -> DataFrame:
    """The resources map column alone."""
    return catalog.select("resources")


def explode_formats(catalog: DataFrame) -> DataFrame:
    """One row per map key (NULL maps give none)."""
    return catalog.select(F.explode(F.map_keys("resources")).alias("format"))


def explode_urls(catalog: DataFrame) -> DataFrame:
    """One row per map value, NULL values included."""
    return catalog.select(F.explode(F.map_values("resources")).alias("url"))


def resource_entries(catalog: DataFrame, with_id: bool = False) -> DataFrame:
    """One row per map entry: ``format`` (key) and ``url`` (value)."""
    cols = ["id"] if with_id else []
    return catalog.select(*cols, F.explode("resources").alias("format", "url"))


def url_country_lookup(catalog: DataFrame) -> DataFrame:
    """Per map entry: id, format, URL, host and country."""
    entries = resource_entries(catalog, with_id=True)
    host = url_host("url")
    return entries.select(
        "id", "format", "url", host.alias("host"),
        tld_country(host_tld(host)).alias("country"),
    )


def count_by_format(catalog: DataFrame) -> DataFrame:
    """Catalog rows offering each format (map keys are unique per row)."""
    return _count(explode_formats(catalog), "format")


def count_by_country(catalog: DataFrame) -> DataFrame:
    """Map entries per country of their URL; ``''`` (no host) is a real group."""
    urls = explode_urls(catalog)
    return _count(urls.select(country_of_url("url").alias("country")), "country")


def count_by_host(catalog: DataFrame) -> DataFrame:
    """Map entries per URL host."""
    return _count(explode_urls(catalog).select(url_host("url").alias("host")), "host")


def format_country_matrix(catalog: DataFrame) -> DataFrame:
    """Map entries per (format, country)."""
    entries = resource_entries(catalog).select(
        "format", country_of_url("url").alias("country")
    )
    return entries.groupBy("format", "country").agg(F.count("*").alias("count"))


def unresolvable_resource_urls(catalog: DataFrame) -> DataFrame:
    """Map entries whose URL yields no host (NULL, no http(s) link)."""
    entries = resource_entries(catalog, with_id=True)
    return entries.filter(url_host("url") == "").select("id", "format", "url")


def approx_distinct_hosts_by_country(catalog: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct hosts per country (HyperLogLog++, relative error ``rsd``).

    Sketches are merged across partial aggregates, so a country holding most
    entries still costs one small sketch per map task.
    """
    entries = explode_urls(catalog).select(url_host("url").alias("host"))
    entries = entries.select("host", tld_country(host_tld("host")).alias("country"))
    return entries.groupBy("country").agg(
        F.approx_count_distinct("host", rsd).cast("double").alias("hosts")
    )


def count_by_author(catalog: DataFrame) -> DataFrame:
    """Catalog rows per author value (NULL is its own group)."""
    return _count(catalog.select("author"), "author")


def count_by_license(catalog: DataFrame) -> DataFrame:
    """Catalog rows per license title."""
    return _count(catalog.select("licensetitle"), "licensetitle")


def count_by_organization(catalog: DataFrame) -> DataFrame:
    """Catalog rows per organization display name."""
    return _count(catalog.select("organization"), "organization")


def _count_elements(catalog: DataFrame, column: str, alias: str) -> DataFrame:
    items = catalog.select(F.explode(F.array_distinct(column)).alias(alias))
    return _count(items, alias)


def count_by_tag(catalog: DataFrame) -> DataFrame:
    """Catalog rows carrying each tag (once per row)."""
    return _count_elements(catalog, "tags", "tag")


def count_by_group(catalog: DataFrame) -> DataFrame:
    """Catalog rows carrying each group (once per row)."""
    return _count_elements(catalog, "groups", "group_name")


def first_resource_pairs(catalog: DataFrame) -> DataFrame:
    """Per row: id, first map key and ``key=value`` of the first entry."""
    key, entry = first_resource("resources")
    return catalog.select("id", key.alias("first_key"), entry.alias("first_entry"))


def count_by_first_format(catalog: DataFrame) -> DataFrame:
    """Each row counted once, under the first key of its map (NULL when none)."""
    key, _ = first_resource("resources")
    return _count(catalog.select(key.alias("format")), "format")


def count_rows(df: DataFrame) -> DataFrame:
    """One row: ``row_count``."""
    return df.agg(F.count("*").alias("row_count"))


def preview(counts: DataFrame, n: int = 20, key: str = "country") -> DataFrame:
    """First ``n`` counts, largest first, then by key (a top-k, not a sample)."""
    return counts.orderBy(F.col("count").desc(), F.col(key).asc_nulls_first()).limit(n)


def count_resources_by_country(resources: DataFrame) -> DataFrame:
    """Resources per country of their URL, from the lossless resource rows."""
    return _count(resources.select(country_of_url("url").alias("country")), "country")


def count_resources_by_format(resources: DataFrame) -> DataFrame:
    """Resources per exact format value, from the lossless resource rows."""
    return _count(resources.select("format"), "format")
