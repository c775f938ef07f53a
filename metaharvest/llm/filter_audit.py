"""How a chain of document filters behaves in every order that it could run in.

A document's fate in any order depends only on the set of filters it fails. So
the documents are counted by that set first (at most ``2 ** filters`` cells per
part), and only the cells are folded over the orders: each one yields its counts
for every step of every order, and the cells of a part are summed element by
element. Texts are read once, whatever the number of orders.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: Column, min_words: int = 100, min_distinct: int = 80, max_capitals: int = 10) -> dict[str, Column]:
    """Four filters on a text (not NULL) by letter: whether it fails each of them.

    A: fewer than ``min_words`` words; B: under ``min_distinct`` per cent of
    the words are different; C: over ``max_capitals`` per cent of the
    characters are A-Z; D: it holds one of ``# $ % & * |``.
    """
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < min_words,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * min_distinct,
        "C": capitals * 100 > F.length(text) * max_capitals,
        "D": text.rlike("[#$%&*|]"),
    }


def failure_cells(rows: DataFrame, copies_bit: int) -> DataFrame:
    """(``part``, ``mask``, ``docs``, ``good``, ``toxic``): documents by the set of filters they fail.

    ``rows`` has ``id``, ``part``, ``mask`` (a bit per failed filter), ``good``,
    ``toxic`` (0 or 1) and ``digest`` of the text. Of rows with one digest, all
    but the one with the smallest id (a row without id comes last) also fail
    the filter ``copies_bit``. One pass counts all rows per cell and finds the
    first row per digest; the copies are the difference, so no row is joined
    back and a large group of copies is only ever counted.
    """
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", F.col("part").alias("of"), F.col("mask").alias("fails"), "good", "toxic"))
    both = rows.groupingSets([["digest"], ["part", "mask"]], "digest", "part", "mask").agg(
        F.grouping("digest").alias("total"), F.count("*").alias("docs"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"), first.alias("first")
    )
    every = F.col("total") == 1
    cells = both.groupBy(
        F.when(every, F.col("part")).otherwise(F.col("first.of")).alias("part"),
        F.when(every, F.col("mask")).otherwise(F.col("first.fails")).alias("mask"),
    ).agg(
        F.sum(F.when(~every, 1).otherwise(0)).alias("first_docs"),
        *(F.sum(F.when(~every, F.col(f"first.{c}")).otherwise(0)).alias(f"first_{c}") for c in ("good", "toxic")),
        *(F.sum(F.when(every, F.col(c)).otherwise(0)).alias(c) for c in ("docs", "good", "toxic")),
    )
    counts = ("docs", "good", "toxic")
    split = F.array(
        F.struct("mask", *(F.col(f"first_{c}").alias(c) for c in counts)),
        F.struct(F.col("mask").bitwiseOR(F.lit(1 << copies_bit)).alias("mask"), *((F.col(c) - F.col(f"first_{c}")).alias(c) for c in counts)),
    )
    return cells.select("part", F.inline(split)).filter("docs > 0")


def _steps_of(cell: Column, order: Column) -> Column:
    """The counts that one cell adds to each step of an order of filter bits."""

    def step(state: Column, bit: Column) -> Column:
        own = F.call_function("shiftleft", F.lit(1), bit)
        fails = cell["mask"].bitwiseAND(own) != 0
        gone = state["gone"]

        def count(when: Column, what: str = "docs") -> Column:
            return F.when(when, cell[what]).otherwise(F.lit(0).cast("long"))

        values = (
            count(~gone & ~fails), count(~gone & fails), count(gone & fails), count(cell["mask"] == own),
            count(~gone & fails, "good"), count(~gone & fails, "toxic"),
        )
        added = F.struct(*(v.alias(n) for v, n in zip(values, _COUNTS)))
        return F.struct((gone | fails).alias("gone"), F.concat(state["steps"], F.array(added)).alias("steps"))

    empty = F.array().cast(f"array<struct<{','.join(f'{n}:bigint' for n in _COUNTS)}>>")
    start = F.struct(F.lit(False).alias("gone"), empty.alias("steps"))
    return F.aggregate(order, start, step, lambda state: state["steps"])


def audit_orders(cells: DataFrame, letters: str) -> DataFrame:
    """Counts of every part for each step of each order of the filters.

    ``cells`` is what :func:`failure_cells` returns; bit ``k`` of a mask stands
    for ``letters[k]``. One row per ``part``, ``filter_order`` and ``step``
    (from 1): documents ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing its filter, but gone before), ``unique_fails``
    (failing no other filter), labelled documents removed by it
    (``good_lost``, ``toxic_lost``), and ``shapley``: what its filter removes,
    summed over all orders.
    """
    orders = ["".join(o) for o in permutations(letters)]
    # n! orders of n filter bits: a constant of the plan that reaches every task
    bits = F.expr("array(" + ",".join(f"array({','.join(str(letters.index(c)) for c in o)})" for o in orders) + ")")

    def weighted(cell: Column) -> Column:
        return F.flatten(F.transform(bits, lambda order: _steps_of(cell, order)))

    def add(a: Column, b: Column) -> Column:
        return F.struct(*((a[n] + b[n]).alias(n) for n in _COUNTS))

    # a part has at most 2 ** filters cells, so its list is small whatever the input
    own = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "docs", "good", "toxic")).alias("cells"))
    nothing = weighted(F.struct(F.lit(0).alias("mask"), *(F.lit(0).cast("long").alias(n) for n in ("docs", "good", "toxic"))))
    merged = own.select("part", F.aggregate("cells", nothing, lambda acc, cell: F.zip_with(acc, weighted(cell), add)).alias("counts"))
    place, count = F.col("place"), len(letters)
    steps = merged.select("part", F.posexplode("counts").alias("place", "own")).select(
        "part",
        F.element_at(F.lit(orders), (F.floor(place / count) + 1).cast("int")).alias("filter_order"),
        (place % count + 1).alias("step"),
        "own.*",
    )
    own_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return steps.withColumn("shapley", F.sum("removed").over(own_filter))


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Audit the filters of :func:`text_failures`, and E against copies, on ``docs``.

    E fails every document whose text another with a smaller id has, whether
    or not that one stays. A NULL text counts as empty and a NULL part as
    ``''``. ``labels`` has the id column, ``quality`` and ``toxic``; repeated
    labels of an id count once, as 1 if any of them is 1. Rows with the same id
    and text count as copies but for one. No documents give no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    checks = text_failures(text)
    mask = reduce(lambda a, b: a + b, (c.cast("int") * (1 << k) for k, c in enumerate(checks.values())))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(part_col).alias("part")).select(
        "id", F.coalesce("part", F.lit("")).alias("part"), mask.alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest")
    )
    known = labels.groupBy(F.col(id_col).alias("labelled")).agg(
        *(F.max((F.col(c) == 1).cast("int")).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic")))
    )
    marked = rows.join(known, F.col("id") == F.col("labelled"), "left").select(
        "id", "part", "mask", "digest", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("good", "toxic"))
    )
    return audit_orders(failure_cells(marked, len(checks)), "".join(checks) + "E")
