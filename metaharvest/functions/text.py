"""Scalar text cleaning used when records are flattened into staging strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_as_text(c: ColumnOrName) -> Column:
    """NULL becomes the text ``null``, as string concatenation writes it."""
    return F.coalesce(_col(c), F.lit("null"))


def clean_title(c: ColumnOrName) -> Column:
    """CR, apostrophe and double quote each become a space; LF and tab survive."""
    return F.translate(_col(c), "\r'\"", "   ")


def clean_descriptions(c: ColumnOrName, weak: bool = False) -> Column:
    """CR, LF and double quote each become a space.

    The weak form (one-portal loader) turns CR and LF into spaces and then
    collapses each space-quote pair into one space, leaving other quotes.
    """
    c = _col(c)
    if weak:
        return F.replace(F.translate(c, "\r\n", "  "), F.lit(' "'), F.lit(" "))
    return F.translate(c, "\r\n\"", "   ")


def clean_resources(c: ColumnOrName) -> Column:
    """CR and double quote each become an apostrophe."""
    return F.translate(_col(c), "\r\"", "''")


def format_key_value(key: ColumnOrName, count: ColumnOrName, sep: str = ",Value: ") -> Column:
    """``Key: <key><sep><count>`` with a NULL key written as ``null``."""
    return F.concat(F.lit("Key: "), null_as_text(key), F.lit(sep), _col(count).cast("string"))
