"""Graph search against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from metaharvest.llm import neighbours
from metaharvest.llm.neighbours import nearest_neighbours, neighbour_graph

SCHEMA = "vec_id long, embedding array<float>, query_id string"


def brute(rows, asked, k=5):
    keep = {i: np.array(v, np.float64) for i, v, _ in rows
            if i is not None and v and None not in v and np.all(np.isfinite(v)) and np.any(v)}
    out = {}
    for q in filter(asked, keep):
        x = keep[q]
        near = sorted((-(x @ y) / np.linalg.norm(x) / np.linalg.norm(y), i) for i, y in keep.items() if i != q)
        out[q] = [(i, -s) for s, i in near[:k]]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect()):
        assert r.rank == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, r.score))
    return out


def test_recall_on_random_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=24).astype("float32").tolist(), "x") for i in range(1500)]
    got = found(nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("id") % 50 == 0))
    want = brute(rows, lambda i: i % 50 == 0)
    assert got.keys() == want.keys()
    hits = [len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 5 for q in want]
    assert np.mean(hits) >= 0.9


def test_copies_odd_vectors_and_repeated_rows(spark):
    same = [1.0, 2.0, 0.5]
    rows = [(i, same, None) for i in range(40)] + [(50, [1.0, 2.0, 0.6], None), (51, [2.0, 4.0, 1.0], None)] * 2
    rows += [(60, None, None), (61, [0.0, 0.0, 0.0], None), (62, [None, 1.0, 0.0], None),
             (63, [float("nan"), 1.0, 0.0], None), (64, [float("inf"), 1.0, 0.0], None), (None, same, None), (65, [], None)]
    got = found(nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("id") % 10 == 0))
    assert got.keys() == {0, 10, 20, 30, 50}
    assert [i for i, _ in got[0]] == [1, 2, 3, 4, 5]
    assert [i for i, _ in got[10]] == [0, 1, 2, 3, 4]
    assert len(got[50]) == 5


def test_few_and_no_rows(spark):
    few = [(0, [1.0, 0.0], None), (1, [1.0, 1.0], None), (2, [0.0, 1.0], None)]
    got = found(nearest_neighbours(spark.createDataFrame(few, SCHEMA), F.col("id") == 0))
    assert [i for i, _ in got[0]] == [1, 2]
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA), F.col("id") == 0).count() == 0
    alone = spark.createDataFrame(few[:1], SCHEMA)
    assert nearest_neighbours(alone, F.col("id") == 0).count() == 0


def test_graph_grows_until_it_settles(spark):
    """On a ring with few links each, good links spread slowly."""
    n = 1000
    turns = np.arange(n) * 2 * np.pi / n
    ring = np.stack([np.cos(turns), np.sin(turns)], axis=1).astype(np.float32)
    units = spark.createDataFrame([(i, bytearray(x.tobytes())) for i, x in enumerate(ring)], "node long, unit binary")
    graph = neighbour_graph(units, links=6, sample=3).filter("rank <= 2").collect()
    assert np.mean([min((r.node - r.link) % n, (r.link - r.node) % n) <= 2 for r in graph]) > 0.9


@pytest.mark.parametrize("blocks", [1, 40])
def test_vectors_sent_to_blocks_do_not_depend_on_their_number(spark, blocks):
    units = spark.range(100).select(F.col("id").alias("node"), F.lit(b"\0\0\0\0").alias("unit"))
    members = spark.range(700).select((F.col("id") % 70).alias("pivot"), (F.col("id") % 99).alias("node"))
    worst = units.filter("node < 50").select("node", F.lit(0.5).alias("worst"))
    dealt = neighbours._dealt_members(members, units, worst, blocks)
    assert dealt.count() == 700
    assert dealt.filter("(node < 50) = (worst = 0.5)").count() == 700
