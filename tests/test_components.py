"""Connected components against a union-find, on shapes that take many hops."""

import random

from metaharvest.operators.components import connected_components


def smallest_reachable(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            a, b = sorted((find(a), find(b)))
            parent[b] = a
    return {x: find(x) for x in parent}


def found(spark, links):
    edges = spark.createDataFrame(links, "a long, b long")
    rows = connected_components(edges).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_long_chain_with_shuffled_ids(spark):
    ids = list(range(3000))
    random.Random(3).shuffle(ids)
    links = list(zip(ids, ids[1:]))
    assert found(spark, links) == smallest_reachable(links)


def test_random_graph_hub_repeats_self_links_and_nulls(spark):
    rng = random.Random(5)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(250)]
    links += [(1000, 1001 + i) for i in range(300)] * 2 + [(7, 7), (None, 3), (5000, None)]
    assert found(spark, links) == smallest_reachable(links)


def test_no_links(spark):
    assert found(spark, []) == {}
