"""URL host, last host label and country, as native Column expressions."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from metaharvest.functions.countries import country_names
from metaharvest.functions.text import ColumnOrName, _col

# A host follows a lower-case http(s) scheme anywhere and ends before ':', '^' or '/'.
HOST_PATTERN = r"https?://([^:/^]*)"


def url_host(url: ColumnOrName) -> Column:
    """Host of the first ``http://`` or ``https://`` match; NULL or no match gives ``''``."""
    return F.coalesce(F.regexp_extract(_col(url), HOST_PATTERN, 1), F.lit(""))


def host_tld(host: ColumnOrName) -> Column:
    """Last dot-separated label after dropping trailing dots (``''`` if none)."""
    return F.substring_index(F.regexp_replace(_col(host), r"\.+\z", ""), ".", -1)


_MAPS: dict[tuple[int, str], Column] = {}


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _country_map(spark: SparkSession | None) -> Column:
    """The code-to-name table as one literal map expression (built once per session)."""
    spark = spark or SparkSession.getActiveSession()
    key = (id(spark.sparkContext), spark.sparkContext.applicationId)
    if key not in _MAPS:
        names = country_names(spark)
        pairs = ", ".join(_sql_text(x) for x in chain.from_iterable(sorted(names.items())))
        _MAPS[key] = F.expr(f"map({pairs})")
    return _MAPS[key]


def tld_country(tld: ColumnOrName, spark: SparkSession | None = None) -> Column:
    """Upper-cased label, named when it is an assigned ISO alpha-2 code."""
    code = F.upper(_col(tld))
    return F.coalesce(F.try_element_at(_country_map(spark), code), code)


def country_of_url(url: ColumnOrName, spark: SparkSession | None = None) -> Column:
    """Country of a URL: host, then last label, then region name; ``''`` without a host."""
    return tld_country(host_tld(url_host(url)), spark)
