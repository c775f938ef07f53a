"""Array, map and struct expressions for groups, tags and resources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metaharvest.functions.text import ColumnOrName, _col, clean_resources, null_as_text


def display_names(items: ColumnOrName) -> Column:
    """Display names of group or tag objects, in order (NULL list stays NULL)."""
    return F.transform(_col(items), lambda x: x["display_name"])


def join_display_names(items: ColumnOrName) -> Column:
    """Comma-joined display names; NULL names read ``null``, no items give ``''``.

    A NULL list is read as empty.
    """
    return F.coalesce(F.array_join(display_names(items), ",", "null"), F.lit(""))


def encode_resources(resources: ColumnOrName, clean: bool = True) -> Column:
    """``FORMAT URL,FORMAT URL,...`` in resource order; NULL parts read ``null``.

    With ``clean`` each CR and double quote becomes an apostrophe. A NULL or
    empty list gives ``''``.
    """
    pairs = F.transform(
        _col(resources),
        lambda r: F.concat(null_as_text(r["format"]), F.lit(" "), null_as_text(r["url"])),
    )
    joined = F.coalesce(F.array_join(pairs, ","), F.lit(""))
    return clean_resources(joined) if clean else joined


def join_descriptions(resources: ColumnOrName) -> Column:
    """Comma-joined resource descriptions, NULL written as ``null``; none gives ``''``."""
    return F.coalesce(
        F.array_join(F.transform(_col(resources), lambda r: r["description"]), ",", "null"),
        F.lit(""),
    )


def organization_name(org: ColumnOrName) -> Column:
    """The organization's display name, or ``''`` when there is no organization."""
    org = _col(org)
    return F.when(org.isNull(), F.lit("")).otherwise(org["display_name"])


def split_list(c: ColumnOrName) -> Column:
    """Split on commas without trimming: ``''`` gives ``['']``, NULL stays NULL."""
    return F.split(_col(c), ",")


def last_value_map(entries: Column) -> Column:
    """A map from (``k``, ``v``) entries: first positions, last values of repeated keys.

    The entries are bound once, and each key looks its last value up in the
    reversed keys, so long lists take no repeated parsing.
    """
    bound = F.array(F.struct(entries["k"].alias("keys"), F.reverse(entries["k"]).alias("back"), F.reverse(entries["v"]).alias("values")))

    def build(e: Column) -> Column:
        value = lambda k: F.element_at(e["values"], F.array_position(e["back"], k).cast("int"))
        return F.map_from_entries(
            F.transform(F.array_distinct(e["keys"]), lambda k: F.struct(k.alias("key"), value(k).alias("value")))
        )

    return F.get(F.transform(F.filter(bound, lambda e: e["keys"].isNotNull()), build), 0)


def split_entries(c: Column) -> Column:
    """(``k``, ``v``) of each comma-separated piece, split at its first space."""
    return F.transform(
        F.transform(F.split(c, ","), lambda p: F.split(p, " ", 2)),
        lambda p: F.struct(F.get(p, 0).alias("k"), F.get(p, 1).alias("v")),
    )


def resources_to_map(c: ColumnOrName) -> Column:
    """Encoded resources to a format-to-URL map.

    Pieces are split at commas, then each piece at its first space into key
    and value (NULL value when there is no space). A repeated key keeps its
    last value at the position of its first occurrence. ``''`` gives
    ``{'': NULL}`` and NULL stays NULL.
    """
    return last_value_map(split_entries(_col(c)))


def default_if_null(c: ColumnOrName, kind: str) -> Column:
    """Replace a NULL array (``kind='array'``) or map (``kind='map'``) with an empty one."""
    c = _col(c)
    if kind == "array":
        return F.coalesce(c, F.array().cast("array<string>"))
    if kind == "map":
        return F.coalesce(c, F.create_map().cast("map<string,string>"))
    raise ValueError(f"unknown collection kind {kind!r}")


def first_resource(m: ColumnOrName) -> tuple[Column, Column]:
    """First key of a map in stored order, and ``key=value`` (NULL value as ``null``).

    A NULL or empty map gives NULL for both.
    """
    first = F.get(F.map_entries(_col(m)), 0)
    key = first["key"]
    entry = F.when(first.isNotNull(), F.concat(key, F.lit("="), null_as_text(first["value"])))
    return key, entry
