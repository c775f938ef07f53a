"""Weighted mixing: targets against resharing step by step, the mix against its promises."""

import random
import re

import pytest

from metaharvest.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, copies int"


def reshared(sizes, weights, cap=3):
    """Targets by handing out the excess again and again."""
    target, left, open_ = {}, float(sum(sizes.values())), set(sizes)
    while open_:
        share = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > cap * sizes[s]}
        if not full:
            return target | share
        for s in full:
            target[s] = float(cap * sizes[s])
            left -= target[s]
        open_ -= full
    return target


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    out = []
    for source, n in (("a", 300), ("b", 40), ("Z", 60), (None, 30), ("", 5), ("é", 1), ("empty", 3)):
        for _ in range(n):
            words = 0 if source == "empty" else rng.randrange(1, 80)
            out.append((len(out), "\t".join(["wörd\x85x"] * words) or None, source, "s", 1))
    return out + [out[0], out[0]] + [(None, "no id here", "a", None, None)]


def test_mix_keeps_its_promises(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix_sources(docs, mixing.cyclic_weights(docs, [5, 2, 1]))
    got = mixed.select("row.doc_id", "row.source", "size", "source_size", "target", "copies").collect()
    assert len(got) == len(rows)
    sizes, taken = {}, {}
    for _, text, source, *_ in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall(mixing.WORD, text or ""))
    order = sorted((s for s in sizes if s is not None)) + [None]
    want = reshared(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)})
    for r in got:
        assert 0 <= r.copies <= 3 and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
        taken[r.source] = taken.get(r.source, 0) + r.copies * r["size"]
    assert all(abs(taken[s] - want[s]) <= 3 * 80 for s in sizes)
    assert sum(taken.values()) <= sum(sizes.values())
    again = mixing.mix_sources(docs.repartition(5), mixing.cyclic_weights(docs, [5, 2, 1]))
    assert sorted(r.copies for r in again.collect()) == sorted(r.copies for r in got)
    kept = mixing.take_mix(mixed)
    assert kept.schema == docs.schema and kept.count() == sum(r.copies for r in got)


def test_one_source_and_no_rows(spark):
    docs = spark.createDataFrame([(i, "a b c", "x", None, None) for i in range(9)], SCHEMA)
    got = mixing.mix_sources(docs, mixing.cyclic_weights(docs, [1])).collect()
    assert [r.copies for r in got] == [1] * 9
    none = docs.limit(0)
    assert mixing.mix_sources(none, mixing.cyclic_weights(none, [1])).count() == 0
