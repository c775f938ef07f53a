"""Approximate nearest neighbours by NN-descent and greedy graph search.

NN-descent starts from random links and improves them by comparing the
neighbours of each vector with one another: neighbours of neighbours tend to
be neighbours. A round is a handful of Spark joins. Rows (pivot, member) are
dealt into blocks of pivots, each with the vector of its member; a task
compares the members of its pivots with small matrix products and returns only
links that beat the worst one their owner has. Work and traffic per round grow
with ``vectors * links``, whatever the number of blocks.

Searches walk the finished graph greedily: from the query's own links, expand
the best vectors seen, score their links, keep the best ``beam``, and stop
when the beam has nothing left to expand. Found pairs are scored once more
in double precision on the original vectors.

Vectors that are equal bit by bit share one graph node, so a vector with
millions of copies costs one node; its smallest ids are put back at the end.
"""

from __future__ import annotations

import math
from itertools import count as count_up

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metaharvest.workspace import store

PIVOTS_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 256


def _blocks(rows: int, per_block: int) -> int:
    return max(1, math.ceil(rows / per_block))


def _block_of(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _needed_columns() -> list[Column]:
    """The vectors a block needs, under names of their own beside the block's rows."""
    return [F.col("block").alias("home"), F.col("node").alias("id"), "unit"]


def _matrix(packed: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.float32).reshape(len(packed), -1)


def _unit_bytes(vectors: pd.Series) -> pd.Series:
    return pd.Series([(v / np.linalg.norm(v)).astype(np.float32).tobytes() for v in vectors])


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(``id``, ``vector`` as doubles) of rows that can have a cosine.

    Left out: NULL ids, NULL, empty or all-zero vectors and vectors with a
    NULL or non-finite component. Repeated rows of an id count once.
    """
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        .filter(F.col("id").isNotNull() & (F.size(v) > 0) & finite & F.exists(v, lambda x: x != 0))
        .distinct()
    )


def _best_links(links: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` best distinct links of each node, with their rank from 1."""
    best = Window.partitionBy("node").orderBy(F.desc("score"), "link")
    return (
        links.groupBy("node", "link")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= keep)
    )


def _compare_members(keep: int):
    """Per block: links between members of one pivot that beat their owner's worst."""

    def compare(members: pd.DataFrame) -> pd.DataFrame:
        ids, first, member = np.unique(members["node"].to_numpy(), return_index=True, return_inverse=True)
        unit, worst = _matrix(members["unit"].iloc[first]), members["worst"].to_numpy()[first]
        pivot = members["pivot"].to_numpy()
        order = np.argsort(pivot, kind="stable")
        member = member[order]
        cuts = np.flatnonzero(np.diff(pivot[order])) + 1
        found: list[np.ndarray] = []
        held = 0

        def settle() -> None:
            """Keep each owner's best so far, so a block never holds more than that."""
            a, b, s = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found]), np.concatenate([f[2] for f in found])
            _, once = np.unique(a * len(ids) + b, return_index=True)
            a, b, s = a[once], b[once], s[once]
            by = np.lexsort((b, -s, a))
            a, b, s = a[by], b[by], s[by]
            first = np.arange(len(a)) - np.searchsorted(a, a) < keep
            found[:] = [(a[first], b[first], s[first])]

        for group in np.split(member, cuts):
            group = np.unique(group)
            near = unit[group] @ unit[group].T
            np.fill_diagonal(near, -2)
            i, j = np.nonzero(near > worst[group][:, None])
            found.append((group[i], group[j], near[i, j]))
            held += len(i)
            if held > 4_000_000:
                settle()
                held = len(found[0][0])
        settle()
        a, b, s = found[0]
        return pd.DataFrame({"node": ids[a], "link": ids[b], "score": s})

    return compare


def _dealt_members(members: DataFrame, units: DataFrame, worst: DataFrame | None, blocks: int) -> DataFrame:
    """Every member with its block, its vector and the score that its links must beat."""
    if worst is None:
        known = units.withColumn("worst", F.lit(-2.0))
    else:
        known = units.join(worst, "node", "left").fillna(-2.0, ["worst"])
    return members.join(known, "node").withColumn("block", _block_of("pivot", blocks))


def _local_join(members: DataFrame, units: DataFrame, worst: DataFrame | None, blocks: int, keep: int) -> DataFrame:
    """Compare the members (``pivot``, ``node``) of every pivot with one another."""
    dealt = _dealt_members(members, units, worst, blocks)
    return dealt.groupBy("block").applyInPandas(_compare_members(keep), "node long, link long, score float")


def neighbour_graph(units: DataFrame, links: int = 24, sample: int = 16) -> DataFrame:
    """(``node``, ``link``, ``score``, ``rank``): about the ``links`` nearest of each node.

    ``units`` has ``node`` and ``unit`` (packed float32 unit vector). Each
    round compares up to ``sample`` best links of a node and about as many of
    the nodes that link to it. Rounds go on until at most 1 % of the
    links change; larger tables need more of them.
    """
    spark = units.sparkSession
    count = units.count()
    blocks = _blocks(count, PIVOTS_PER_BLOCK)
    buckets = max(1, count // 12)
    # two random groupings, so that their groups hang together
    seeds = units.select(
        "node", F.explode(F.array(F.lit(0), F.lit(1))).alias("salt")
    ).select((F.pmod(F.xxhash64("node", "salt"), F.lit(buckets)) * 2 + F.col("salt")).alias("pivot"), "node")
    graph = store(_best_links(_local_join(seeds, units, None, blocks, links), links), "neighbour-graph")
    for turn in count_up():
        degree = graph.groupBy("link").agg(F.count("*").alias("links_in"))
        chance = F.pmod(F.xxhash64("node", "link", F.lit(turn)), F.lit(1 << 20)) / float(1 << 20)
        back = (
            graph.join(degree, "link")
            .filter(chance * F.col("links_in") < sample)
            .select(F.col("link").alias("pivot"), "node")
        )
        forward = graph.filter(F.col("rank") <= sample).select(F.col("node").alias("pivot"), F.col("link").alias("node"))
        worst = graph.filter(F.col("rank") == links).select("node", F.col("score").alias("worst"))
        better = _local_join(forward.unionByName(back), units, worst, blocks, links)
        merged = graph.select("node", "link", "score", F.lit(0).alias("new")).unionByName(
            better.withColumn("new", F.lit(1))
        )
        best = Window.partitionBy("node").orderBy(F.desc("score"), "link")
        merged = (
            merged.groupBy("node", "link")
            .agg(F.max("score").alias("score"), F.min("new").alias("new"))
            .withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= links)
        )
        graph = store(merged, "neighbour-graph")
        if graph.filter("new = 1").count() <= 0.01 * graph.count():
            return graph.select("node", "link", "score", "rank")


def _advance(beam: int):
    """Per block of queries: score new candidates and keep the best ``beam`` of each."""

    def advance(pairs: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("id")
        ids, unit = nodes["id"].to_numpy(), _matrix(nodes["unit"])
        done = []
        for query, own in pairs.groupby("query"):
            old = own[own["score"].notna()]
            fresh = np.setdiff1d(own["node"].to_numpy(), np.append(old["node"].to_numpy(), query))
            score = unit[np.searchsorted(ids, fresh)] @ unit[np.searchsorted(ids, query)]
            both = pd.DataFrame({
                "query": query,
                "node": np.concatenate([old["node"].to_numpy(), fresh]),
                "score": np.concatenate([old["score"].to_numpy(np.float32), score]),
                "open": np.concatenate([np.zeros(len(old), bool), np.ones(len(fresh), bool)]),
            })
            done.append(both.sort_values(["score", "node"], ascending=[False, True]).head(beam))
        return pd.concat(done)

    return advance


def search_graph(graph: DataFrame, units: DataFrame, queries: DataFrame, beam: int = 256) -> DataFrame:
    """(``query``, ``node``, ``score``): the best ``beam`` nodes a greedy walk finds.

    ``queries`` holds the nodes to search for in its column ``query``. Links
    are walked in both directions.
    """
    edges = store(
        graph.select("node", "link").unionByName(
            graph.select(F.col("link").alias("node"), F.col("node").alias("link"))
        ).distinct(),
        "neighbour-edges",
    )
    blocks = _blocks(queries.count(), QUERIES_PER_BLOCK)
    none = F.lit(None).cast("float")
    found = queries.select("query", F.col("query").alias("node"), none.alias("score"), F.lit(True).alias("open"))
    kept = found.limit(0)
    while True:
        fresh = (
            found.filter("open").select("query", "node").join(edges, "node")
            .select("query", F.col("link").alias("node"), none.alias("score"))
        )
        pairs = store(
            fresh.distinct().unionByName(kept.select("query", "node", "score")).withColumn(
                "block", _block_of("query", blocks)
            ),
            "neighbour-candidates",
        )
        needed = (
            pairs.select("block", "node").unionByName(pairs.select("block", F.col("query").alias("node")))
            .distinct().join(units, "node")
        )
        found = kept = store(
            pairs.groupBy("block").cogroup(needed.select(*_needed_columns()).groupBy("home")).applyInPandas(
                _advance(beam), "query long, node long, score float, open boolean"
            ),
            "neighbour-beam",
        )
        if not found.filter("open").limit(1).count():
            return found.select("query", "node", "score")


def nearest_neighbours(
    vectors: DataFrame,
    queries: Column,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    links: int = 24,
    beam: int = 256,
) -> DataFrame:
    """The ``k`` nearest rows by cosine of each row that ``queries`` selects.

    ``queries`` is a condition on the column ``id``. Returns ``query_id``,
    ``rank`` (from 1), the neighbour's id under its own name ``id_col`` and
    ``score`` (cosine in double precision); ties go to the smaller id and a
    row is never its own neighbour. Rows without a usable vector take no part
    (see :func:`usable_vectors`); an empty table gives no rows, a table with
    fewer than ``k`` other rows gives them all. All vectors must have one
    length. The result is approximate: ``links`` and ``beam`` trade time
    for recall.
    """
    rows = store(usable_vectors(vectors, id_col, vector_col), "usable-vectors")
    # one node per distinct vector, named by its smallest id
    nodes = store(rows.groupBy("vector").agg(F.min("id").alias("node")), "vector-nodes")
    members = rows.join(nodes, "vector").select("node", "id")
    pack = F.pandas_udf(_unit_bytes, "binary")
    units = store(nodes.select("node", pack("vector").alias("unit")), "vector-units")
    graph = neighbour_graph(units, links)
    asked = members.filter(queries).select(F.col("id").alias("query_id"), F.col("node").alias("query"))
    reached = search_graph(graph, units, asked.select("query").distinct(), beam)
    # exact cosine of the best candidates; near ties in float32 are settled here
    near = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    best = reached.withColumn("place", F.row_number().over(near)).filter(F.col("place") <= 4 * k + 12)
    best = best.select("query", "node").unionByName(
        asked.select("query", F.col("query").alias("node")).distinct()
    )
    exact = (
        best.join(nodes.withColumnRenamed("vector", "b"), "node")
        .join(nodes.select(F.col("node").alias("query"), F.col("vector").alias("a")), "query")
        .select("query", "node", F.pandas_udf(_cosines, "double")("a", "b").alias("score"))
    )
    first = Window.partitionBy("node").orderBy("id")
    copies = members.withColumn("copy", F.row_number().over(first)).filter(F.col("copy") <= k + 1).select("node", "id")
    last = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        asked.join(exact, "query")
        .join(copies, "node")
        .filter(F.col("id") != F.col("query_id"))
        .withColumn("rank", F.row_number().over(last))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )


def _cosines(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([float(x @ y / (np.linalg.norm(x) * np.linalg.norm(y))) for x, y in zip(a, b)], dtype="float64")
