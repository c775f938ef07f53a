"""Comma-delimited ``name,buyer,units`` lines, read the way Hive text tables read them.

No quoting: quotes and tabs are ordinary characters. Missing fields and the
field ``\\N`` are NULL; extra fields are ignored; an empty field stays ``''``
for strings; ``units`` is a decimal integer of optional sign and digits that
fits in 32 bits, else NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_PATTERN = r"^[+-]?[0-9]+\z"


def _field(parts: Column, i: int) -> Column:
    v = F.get(parts, i)
    return F.when(v != "\\N", v)


def parse_int(c: Column) -> Column:
    """Strict 32-bit integer text to int, else NULL (no trimming)."""
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def parse_delimited(lines: DataFrame, column: str = "line", keep: list[str] | None = None) -> DataFrame:
    """``name, buyer, units`` per line, keeping the ``keep`` columns in front."""
    parts = F.split(F.col(column), ",")
    return lines.select(
        *(keep or []),
        _field(parts, 0).alias("name"),
        _field(parts, 1).alias("buyer"),
        parse_int(_field(parts, 2)).alias("units"),
    )
