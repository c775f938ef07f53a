"""Place rows on shards through a permutation-filled lookup table.

Every shard ranks all slots of a prime-sized table by a permutation of its
own. The shards take turns claiming the free slot they rank highest, so each
gets its equal share of slots, and adding or removing a shard moves few of the
others' slots. A row is placed by hashing its key to a slot: one lookup in a
table whose size does not depend on the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metaharvest.workspace import store


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % k for k in range(2, int(n**0.5) + 1))


def slot_table(spark: SparkSession, shards: list[str], table_size: int = 5003) -> DataFrame:
    """(``slot``, ``shard``) for slots 0 to ``table_size - 1``.

    ``table_size`` must be prime and should be about 100 times the number of
    shards or more. Filling takes time with its square (a few seconds for
    5,003 slots), once per table: it is written to the shared scratch folder. Shard names must be distinct; their order
    only decides who claims first.
    """
    if not _is_prime(table_size) or not 0 < len(shards) <= table_size:
        raise ValueError("table_size must be a prime no smaller than the number of shards, of which there must be one")
    if len(set(shards)) != len(shards):
        raise ValueError("shard names must be distinct")
    size = F.lit(table_size).cast("long")
    named = spark.range(1).select(F.array(*(F.lit(s) for s in shards)).alias("names"))
    # slot s has rank (s * step + start) mod size: a permutation, as size is prime
    ranked = named.select(
        "names",
        F.transform("names", lambda n: F.pmod(F.xxhash64(n, F.lit("step")), size - 1) + 1).alias("step"),
        F.transform("names", lambda n: F.pmod(F.xxhash64(n, F.lit("start")), size)).alias("start"),
        F.sequence(F.lit(0).cast("long"), size - 1).alias("slots"),
    )

    def claim(state: Column, turn: Column) -> Column:
        shard = (turn % len(shards)).cast("int")
        step, start = F.get("step", shard), F.get("start", shard)
        # rank and slot packed into one number, so the least one names the slot
        ranks = F.transform(state["free"], lambda s: (s * step + start) % size * size + s)
        return F.get(
            F.transform(
                F.array(F.array_min(ranks) % size),
                lambda slot: F.struct(
                    F.array_remove(state["free"], slot).alias("free"),
                    F.concat(state["claims"], F.array(slot)).alias("claims"),
                ),
            ),
            0,
        )

    begin = F.struct(F.col("slots").alias("free"), F.array().cast("array<bigint>").alias("claims"))
    claims = ranked.select("names", F.posexplode(F.aggregate("slots", begin, claim)["claims"]).alias("turn", "slot"))
    return store(claims.select("slot", F.get("names", F.col("turn") % len(shards)).alias("shard")), "slots")


def place_on_shards(rows: DataFrame, keys: list[str], slots: DataFrame) -> DataFrame:
    """Each row of ``rows`` as struct ``row``, with its ``slot`` and ``shard``.

    ``slots`` comes from :func:`slot_table`; its size depends on the shards
    only, so it is broadcast. Rows with equal ``keys`` share a shard; NULL is a
    key like any other.
    """
    slot = F.pmod(F.xxhash64(*(F.col(f"`{k}`") for k in keys)), F.lit(slots.count()).cast("long"))
    packed = rows.select(F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"), slot.alias("slot"))
    return packed.join(F.broadcast(slots), "slot").select("row", "slot", "shard")
