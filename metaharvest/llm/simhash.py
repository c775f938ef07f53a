"""Near duplicates by SimHash, linked with the generalised pigeonhole principle.

Every text gets a 64-bit fingerprint from the hashes of its word shingles.
Two fingerprints that differ in at most ``d`` bits must, for any split of the
bits into groups with thresholds ``t`` that satisfy ``sum(t + 1) = d + 1``,
differ in at most ``t`` bits within some group. So each group is a join key:
one side asks with its own bits of the group and every variant within the
threshold, the other side answers, and the full distance is checked inside
the join.

The plan follows the data. Bits that tend to agree go into one group, which
leaves the other groups selective, and the number of groups and their
thresholds are chosen by dynamic programming on the expected number of probes
and candidates over all fingerprints. The plan only affects the cost, never
which pairs are found. Equal fingerprints are one node before any join, so
large sets of copies cost one row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metaharvest.operators.components import connected_components
from metaharvest.workspace import store

BITS = 64
SEED = 42
# Moving one probe through a shuffle costs about as much as comparing this many candidates.
PROBE_COST = 20.0
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """SimHash of a UTF-8 text as an unsigned number; 0 for a text without words.

    A-Z are lower-cased, words end at ASCII white space, and a bit is set if
    it is set in over half of the shingles' XXH64 values (repeats count).
    """
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    span = min(shingle, len(words))
    pieces = zip(starts[: len(words) - span + 1].tolist(), ends[span - 1 :].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in pieces], "<u8")
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """(``id``, ``text_hash``, ``bits``) of every row; ``bits`` is the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_hash"), pa.array(bits.view(np.int64))],
                ["id", "text_hash", "bits"],
            )

    rows = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).cast("binary").alias("text")
    )
    return rows.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, text_hash long, bits long")


def _bit_moments(distinct: DataFrame) -> np.ndarray:
    """64 x 64 counts of fingerprints that have both bits, over all fingerprints."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            raw = batch.column("bits").to_numpy().view(np.uint8)
            bits = np.unpackbits(raw, bitorder="little").reshape(-1, BITS).astype(np.float32)
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS)), pa.array(total.ravel())], ["cell", "n"])

    cells = distinct.select("bits").mapInArrow(run, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    out = np.zeros(BITS * BITS)
    for row in cells.collect():  # 4,096 rows whatever the input
        out[row.cell] = row.n
    return out.reshape(BITS, BITS)


def _group_bits(correlation: np.ndarray, groups: int) -> list[list[int]]:
    """Split the bits into groups of nearly equal size, correlated bits together."""
    left, out = set(range(BITS)), []
    for k in range(groups):
        room = len(left) // (groups - k)
        own = [max(left, key=lambda b: (correlation[b, list(left)].sum(), -b))]
        left.remove(own[0])
        while len(own) < room:
            own.append(max(left, key=lambda b: (correlation[b, own].sum(), -b)))
            left.remove(own[-1])
        out.append(sorted(own))
    return out


def _within(agree: np.ndarray, most: int) -> np.ndarray:
    """Chance that a random pair differs in at most 0, 1, ... ``most`` of some bits."""
    chance = np.zeros(most + 2)
    chance[0] = 1.0
    for p in agree:
        chance[1:] = chance[1:] * p + chance[:-1] * (1 - p)
        chance[0] *= p
    return np.cumsum(chance)[: most + 1]


def plan_probes(moments: np.ndarray, count: int, max_distance: int) -> list[tuple[list[int], int]]:
    """The (bits, threshold) groups that cost least for ``count`` fingerprints.

    For each number of groups, dynamic programming hands out the
    ``max_distance + 1`` units that the thresholds plus one must sum to; a
    group may get none and is then not probed.
    """
    count = max(count, 1)
    share = np.diag(moments) / count
    agree = share**2 + (1 - share) ** 2
    spread = np.sqrt(np.clip(share * (1 - share), 1e-9, None))
    correlation = np.abs(moments / count - np.outer(share, share)) / np.outer(spread, spread)
    units = max_distance + 1
    plans = []
    for groups in range(1, units + 1):
        split = _group_bits(correlation, groups)
        best: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for bits in split:
            near = _within(agree[bits], max_distance)
            grown = dict(best)  # the group gets no unit
            for used, (cost, chosen) in best.items():
                for t in range(units - used):
                    probes = 1 + sum(math.comb(len(bits), k) for k in range(t + 1))
                    total = cost + PROBE_COST * count * probes + near[t] * count * count / 2
                    if used + t + 1 not in grown or total < grown[used + t + 1][0]:
                        grown[used + t + 1] = (total, [*chosen, (bits, t)])
            best = grown
        plans.append(best[units])
    return min(plans, key=lambda p: p[0])[1]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _join_key(part: int, key: Column) -> Column:
    return F.struct(F.lit(part).alias("part"), key.alias("key"))


def _variants(part: int, own: Column, flips: list[int]) -> Column:
    """The keys that differ from ``own`` by one of ``flips``."""
    masks = F.array(*(F.lit(x).cast("long") for x in flips))
    return F.transform(masks, lambda mask: _join_key(part, own.bitwiseXOR(mask)))


def linked_fingerprints(distinct: DataFrame, max_distance: int = 4) -> DataFrame:
    """(``a``, ``b``): all pairs of different ``bits`` within ``max_distance`` (a pair may repeat)."""
    asks, answers = [], []
    for k, (bits, threshold) in enumerate(plan_probes(_bit_moments(distinct), distinct.count(), max_distance)):
        own = F.col("bits").bitwiseAND(F.lit(_signed(sum(1 << b for b in bits))))
        flips = [_signed(sum(1 << b for b in c)) for t in range(threshold + 1) for c in combinations(bits, t)]
        answers.append(_join_key(k, own))
        asks.append(_variants(k, own, flips))
    left = distinct.select(F.col("bits").alias("a"), F.explode(F.concat(*asks)).alias("at")).select("a", "at.*")
    right = distinct.select(F.col("bits").alias("b"), F.explode(F.array(*answers)).alias("at")).select("b", "at.*")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    return left.join(right, ["part", "key"]).filter(near).select("a", "b")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """One row per document: ``id``, ``text_hash``, ``bits``, ``component_id``, ``keep``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked, and ``component_id`` is the smallest id that links reach. ``keep``
    is true for one row of each group: the one with the smallest id, or the
    smallest ``text_hash`` where no id is known. NULL and empty texts share
    fingerprint 0 and are linked like any others; a NULL id never names a
    group (``component_id`` is NULL if the group has no id at all). Repeated
    rows stay in the result and share their ``keep``; :func:`drop_near_duplicates`
    leaves one of them.
    """
    rows = store(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = store(rows.groupBy("bits").agg(F.min("id").alias("least_id")), "distinct-fingerprints")
    found = connected_components(linked_fingerprints(distinct, max_distance))
    rooted = distinct.join(found.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "root", F.coalesce("component", "bits")
    )
    named = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    groups = rooted.join(named, "root").select("bits", "root", "component_id")
    members = rows.join(groups, "bits")
    # the chosen row of a group, found by a partial minimum rather than by sorting the group
    chosen = members.groupBy("root").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "text_hash")).alias("chosen")
    ).select(F.col("chosen.id").alias("id"), F.col("chosen.text_hash").alias("text_hash"), F.lit(True).alias("first"))
    same = members["id"].eqNullSafe(chosen["id"]) & (members["text_hash"] == chosen["text_hash"])
    return members.join(chosen, same, "left").select(
        members["id"], members["text_hash"], "bits", "component_id", F.coalesce("first", F.lit(False)).alias("keep")
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """The rows of ``docs`` with one document of each group of near duplicates left."""
    groups = near_duplicate_groups(docs, id_col, text_col, shingle, max_distance)
    kept = groups.filter("keep").select(F.col("id").alias("kept_id"), F.col("text_hash").alias("kept_hash")).distinct()
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    rows = rows.select("row", F.col(f"row.`{id_col}`").alias("id"), F.xxhash64(f"row.`{text_col}`").alias("text_hash"))
    same = F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash"))
    one = Window.partitionBy("id", "text_hash").orderBy(F.lit(0))
    return (
        rows.join(kept, same, "left_semi")
        .withColumn("copy", F.row_number().over(one))
        .filter("copy = 1")
        .select("row.*")
    )


def as_hex(bits: Column) -> Column:
    """A fingerprint held as a signed long, as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(bits), 16, "0"))
