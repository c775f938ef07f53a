"""Mix sources to target weights by weighted fair queueing.

The documents of each source stand in a shuffled queue that may run through
the source several times. A copy's virtual finish time is the number of words
its source has sent up to and including it, divided by the source's target.
Sorting all copies by finish time interleaves the sources in proportion to
their targets, wherever the mix is cut; it is cut at the total budget.

No queue is ever gathered: copies are summed per slice of the shuffle order
and of the finish times, the slice sums are accumulated, and only then are
rows accumulated inside their own slice. The outcome per source is one cut
point in its queue, so applying the mix to the documents moves no text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metaharvest.workspace import store

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_SLICE = 20_000
_SHUFFLE_SEED = 20240301


def word_count(text: str | Column) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Add ``target`` to (``source``, ``source_size``, ``weight``): words to take from each source.

    The sources share the total size by weight. No target exceeds
    ``max_repeats`` times its source; what a full source cannot take is shared
    by weight among the others until none is above. A source is full exactly
    if its limit per unit of weight lies below the level that the others
    reach, so one pass in that order finds them all.
    """
    limit = F.col("source_size") * max_repeats
    everything = Window.partitionBy()
    before = Window.orderBy("fills_at", F.col("source").isNotNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("total") - F.coalesce(F.sum(limit).over(before), F.lit(0))) / (
        F.col("weights") - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    ranked = (
        sizes.withColumn("fills_at", limit / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("weights", F.sum("weight").over(everything))
        .withColumn("level", level)
    )
    # the level of the first source that is not full holds for all after it
    final = F.min(F.when(F.col("fills_at") >= F.col("level"), F.struct("fills_at", "level"))).over(everything)["level"]
    return ranked.withColumn("final", final).select(
        "source", "source_size", F.least(limit, F.col("weight") * F.coalesce("final", "fills_at")).cast("double").alias("target")
    )


def _queue_order(id_col: str, text_col: str) -> Column:
    """Place of a document in the shuffled queue of its source."""
    return F.xxhash64(F.lit(_SHUFFLE_SEED), id_col, F.when(F.col(id_col).isNull(), F.col(text_col)))


def _slice(value: Column, slices: int) -> Column:
    """Slice number of a signed 64-bit hash, in the order of the hash."""
    return F.floor((value.cast("double") / float(1 << 63) + 1) / 2 * slices)


def source_cuts(queue: DataFrame, targets: DataFrame, budget: Column, max_repeats: int = 3) -> DataFrame:
    """(``source``, ``turn``, ``place``): the last copy of each source inside the budget.

    ``queue`` has ``source``, ``place`` (order within the source) and
    ``size``; equal places are taken together or not at all. ``budget`` is an
    expression over ``targets``, summed over all sources.
    """
    count = queue.count()
    slices = max(1, math.ceil(count / ROWS_PER_SLICE))
    queue = queue.withColumn("slice", _slice(F.col("place"), slices))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = queue.groupBy("source", "slice").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("of"), F.col("slice").alias("at"), F.coalesce(F.sum("words").over(earlier.partitionBy("source")), F.lit(0)).alias("start")
    )
    inside = Window.partitionBy("source", "slice").orderBy("place")
    sent = (
        queue.groupBy("source", "slice", "place").agg(F.sum("size").alias("size"))
        .withColumn("sent", F.sum("size").over(inside))
        .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
    )
    of = targets.select(F.col("source").alias("owner"), "source_size", "target").filter("target > 0")
    turns = F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("turn")
    copies = (
        sent.select("source", "place", "size", (F.col("sent") + F.col("start")).alias("sent"), turns)
        .join(of, F.col("source").eqNullSafe(F.col("owner")))
        .withColumn("finish", (F.col("sent") + F.col("turn") * F.col("source_size")) / F.col("target"))
    )
    copies = store(
        copies.filter("finish <= 2")  # the targets sum to the budget, so the cut lies near 1
        .withColumn("slice", F.floor(F.col("finish") * slices))
        .select("source", "turn", "place", "size", "finish", "slice"),
        "mix-queue",
    )
    limit = targets.agg(F.sum(budget)).first()[0] or 0
    running = Window.orderBy("slice")
    sums = copies.groupBy("slice").agg(F.sum("size").alias("words")).withColumn("upto", F.sum("words").over(running))
    cut = sums.filter(F.col("upto") > limit).orderBy("slice").select("slice", F.col("upto") - F.col("words")).first()
    taken = copies
    if cut:
        within = copies.filter(F.col("slice") == cut[0]).withColumn(
            "upto", F.sum("size").over(Window.orderBy("finish")) + F.lit(cut[1])
        )
        taken = copies.filter(F.col("slice") < cut[0]).unionByName(within.filter(F.col("upto") <= limit).drop("upto"))
    return taken.groupBy("source").agg(F.max(F.struct("turn", "place")).alias("last")).select("source", "last.*")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    max_repeats: int = 3,
) -> DataFrame:
    """Each row of ``docs`` as struct ``row``, with how often the mix takes it.

    ``weights`` has ``source`` and ``weight`` (above 0) for every source; NULL
    is a source like any other. Adds ``size`` (words), ``source_size``,
    ``target`` (words wanted of the source) and ``copies`` (0 to
    ``max_repeats``). The budget is the total size. Documents without words
    have size 0 and follow their place in the queue; a source without words
    has target 0 and none of its documents is taken. Repeated rows share one
    place and are taken alike. Reruns agree.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    rows = rows.select(
        "row",
        F.col(f"row.`{source_col}`").alias("source"),
        _queue_order(f"row.`{id_col}`", f"row.`{text_col}`").alias("place"),
        word_count(F.col(f"row.`{text_col}`")).alias("size"),
    )
    queue = store(rows.select("source", "place", "size"), "mix-sizes")
    totals = queue.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = totals.join(
        weights.select(F.col("source").alias("of"), "weight"), F.col("source").eqNullSafe(F.col("of"))
    ).drop("of")
    targets = store(source_targets(weighted, max_repeats), "mix-targets")
    cuts = source_cuts(queue, targets, F.col("source_size"), max_repeats)
    per_source = targets.join(
        cuts.select(F.col("source").alias("cut_source"), "turn", F.col("place").alias("cut_place")),
        F.col("source").eqNullSafe(F.col("cut_source")),
        "left",
    ).select(F.col("source").alias("owner"), "source_size", "target", "turn", "cut_place")
    copies = F.when(F.col("turn").isNull(), 0).otherwise(
        F.col("turn") + (F.col("place") <= F.col("cut_place")).cast("int")
    )
    return rows.join(store(per_source, "mix-cuts"), F.col("source").eqNullSafe(F.col("owner"))).select(
        "row", "size", "source_size", "target", copies.alias("copies")
    )


def cyclic_weights(docs: DataFrame, weights: list[int], source_col: str = "source") -> DataFrame:
    """(``source``, ``weight``): ``weights`` dealt in turn to the sources in code-point order, NULL last."""
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    return docs.select(F.col(source_col).alias("source")).distinct().select(
        "source", F.element_at(F.lit(weights), (turn % len(weights) + 1).cast("int")).alias("weight")
    )


def take_mix(mixed: DataFrame) -> DataFrame:
    """The documents of a mix, each as often as it is taken."""
    return mixed.filter("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
