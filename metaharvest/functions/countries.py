"""Region names for two-letter country codes, taken from the JVM.

A URL's last host label is read as an ISO 3166-1 alpha-2 region code and
named the way ``java.util.Locale`` prints it in English. The table is built
from the running JVM's list of assigned codes (``Locale.getISOCountries``),
so it holds at most 26 * 26 entries and is embedded in the plan as a literal
map: no join and no broadcast of data that could grow.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    try:
        return spark.sparkContext._jvm
    except Exception as exc:  # Spark Connect sessions have no JVM gateway
        raise RuntimeError("country names need a classic Spark session with a JVM gateway") from exc


_CACHE: dict[int, dict[str, str]] = {}


def country_names(spark: SparkSession | None = None) -> dict[str, str]:
    """Map of assigned ISO 3166-1 alpha-2 code to its English name."""
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        raise RuntimeError("no active Spark session")
    jvm = _jvm(spark)
    key = id(jvm)
    if key not in _CACHE:
        locale = jvm.java.util.Locale
        english = locale.ENGLISH
        _CACHE[key] = {
            code: locale("", code).getDisplayCountry(english) for code in locale.getISOCountries()
        }
    return _CACHE[key]
