"""Pack documents into training sequences along a space-filling curve.

Every document becomes a vector of hashed token counts, projected to a few
dimensions and placed on a Hilbert curve, which keeps near points near. Laid
end to end in the order of the curve, the documents are cut into sequences of
full length, so that a sequence holds similar documents and no padding.

Only keys and lengths are sorted. The curve may hold any number of documents
at one point (copies); their rows are told apart by number and spread over
tasks like all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metaharvest.llm import word_ids
from metaharvest.workspace import store

BUCKETS = 512
DIMENSIONS = 6
BITS = 8
BLOCK_BYTES = 1_000_000
_SEED = 20240301


def document_points(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A point in ``DIMENSIONS`` for each document: its hashed token counts, damped, normalised and projected."""
    bucket = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(BUCKETS)
    doc = np.repeat(np.arange(len(lengths)), lengths)
    counts = np.bincount(doc * BUCKETS + bucket.astype(np.int64), minlength=len(lengths) * BUCKETS).reshape(-1, BUCKETS)
    vectors = np.sqrt(counts)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    return vectors @ np.random.default_rng(_SEED).normal(size=(BUCKETS, DIMENSIONS))


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of grid cells (one row each, ``bits`` per dimension).

    From the coarsest level down, a cell in the upper half of a dimension
    mirrors the finer levels of the first one, a cell in the lower half
    exchanges them with it. The Gray code of what remains is the place.
    """
    axes = [c.astype(np.int64) for c in cells.T]
    for level in range(bits - 1, 0, -1):
        finer = (1 << level) - 1
        for k in range(len(axes)):
            upper = (axes[k] >> level & 1).astype(bool)
            differ = np.where(upper, 0, (axes[0] ^ axes[k]) & finer)
            axes[0] = np.where(upper, axes[0] ^ finer, axes[0] ^ differ)
            axes[k] = axes[k] ^ differ if k else axes[0]
    gray = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            gray = gray << 1 | (axis >> level & 1)
    shift = 1
    while shift < bits * len(axes):
        gray ^= gray >> shift
        shift *= 2
    return gray


def encode_documents(docs: DataFrame, definition: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``ids`` (little-endian unsigned 32-bit, ``end_id`` last), ``tokens`` and ``point`` of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # a vocabulary file of a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_ids.encoder(shared.value), np.array([end_id], "<u4").tobytes()
        for block in word_ids.text_blocks(batches, "text", BLOCK_BYTES):
            ids = [i + end for i in encoder.encode([t or "" for t in block.column("text").to_pylist()])]
            lengths = np.array(list(map(len, ids)), np.int64) // 4
            points = document_points(np.frombuffer(b"".join(ids), "<u4"), lengths)
            upto = pa.array(np.arange(len(ids) + 1) * DIMENSIONS, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(ids, pa.binary()), pa.array(lengths), pa.ListArray.from_arrays(upto, pa.array(points.ravel()))],
                ["id", "ids", "tokens", "point"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, f"id {kind}, ids binary, tokens long, point array<double>")


def curve_key(points: DataFrame, column: str = "point") -> Column:
    """Place of each point on the curve; every dimension is scaled by its mean and spread over all ``points``."""
    parts = [F.col(column)[k] for k in range(DIMENSIONS)]
    moments = points.agg(*map(F.avg, parts), *map(F.stddev_pop, parts)).first()
    mean, spread = (np.array([v or 0.0 for v in moments[k : k + DIMENSIONS]]) for k in (0, DIMENSIONS))

    def key(batch: pd.Series) -> pd.Series:
        scaled = (np.stack(batch.to_list()) - mean) / np.where(spread > 0, spread, 1)
        share = 1 / (1 + np.exp(-1.702 * np.clip(scaled, -20, 20)))  # close to the normal distribution
        cells = np.minimum(share * (1 << BITS), (1 << BITS) - 1)
        return pd.Series(hilbert_keys(cells, BITS))

    key.__annotations__ = {"batch": pd.Series, "return": pd.Series}
    return F.pandas_udf(key, "long")(column)


def tail_sequences(total: int, length: int) -> list[tuple[int, int, int]]:
    """(number, first token, end) of sequences for what full ones leave: powers of two, the largest first."""
    number, start = total // length, total // length * length
    out = []
    for k in reversed(range(length.bit_length())):
        if (total - start) >> k:
            out.append((number + len(out), start, start + (1 << k)))
            start += 1 << k
    return out


def pack_documents(
    docs: DataFrame, definition: str, end_id: int, length: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut all documents into sequences of ``length`` tokens, similar documents together.

    ``definition`` is the text of a tokenizer file; ``end_id`` follows every
    document. One row per piece: ``id``, ``start`` (tokens of its document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. All
    sequences are full but the last few, whose lengths are different powers of
    two, so none needs padding. NULL and empty texts consist of ``end_id``
    alone. Repeated rows are packed as often as they occur.
    """
    encoded = encode_documents(docs, definition, end_id, id_col, text_col)
    rows = store(encoded.withColumn("row_no", F.monotonically_increasing_id()), "packing-ids")
    keyed = rows.select("row_no", "tokens", curve_key(rows).alias("key"))
    # range bounds are sampled, so the ranged rows are written once with their part
    ranged = store(keyed.repartitionByRange("key", "row_no").withColumn("part", F.spark_partition_id()), "packing-order")
    sums = ranged.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = F.broadcast(sums.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before")))  # one row per task
    within = Window.partitionBy("part").orderBy("key", "row_no").rowsBetween(Window.unboundedPreceding, 0)
    upto = ranged.withColumn("upto", F.sum("tokens").over(within)).join(parts, "part")
    placed = rows.select("row_no", "id", "ids", "tokens").join(
        upto.select("row_no", (F.col("upto") + F.col("before") - F.col("tokens")).alias("at")), "row_no"
    )
    total = sums.agg(F.sum("tokens")).first()[0] or 0
    return placed.select("id", F.col("tokens").alias("doc_tokens"), F.inline(_pieces(total, length))).select(
        "id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"
    )


def _pieces(total: int, length: int) -> Column:
    """The pieces of a document that lies from token ``at`` on, as an array of structs."""
    at, end = F.col("at"), F.col("at") + F.col("tokens")
    full = F.lit(total // length)

    def sequence(number: Column, start: Column, stop: Column) -> Column:
        return F.struct(number.cast("long").alias("number"), start.cast("long").alias("start"), stop.cast("long").alias("stop"))

    met = F.filter(F.sequence(F.floor(at / length), F.floor((end - 1) / length)), lambda k: k < full)
    sequences = F.transform(met, lambda k: sequence(k, k * length, (k + 1) * length))
    tail = tail_sequences(total, length)
    if tail:
        last = F.array(*(sequence(*map(F.lit, s)) for s in tail))
        sequences = F.concat(sequences, F.filter(last, lambda s: (s["start"] < end) & (s["stop"] > at)))

    def piece(s: Column) -> Column:
        first, size = F.greatest(s["start"], at), F.least(s["stop"], end) - F.greatest(s["start"], at)
        return F.struct(
            (first - at).alias("start"), size.alias("length"),
            F.substring("ids", ((first - at) * 4 + 1).cast("int"), (size * 4).cast("int")).alias("ids"),
            s["number"].alias("sequence_id"), (first - s["start"]).alias("offset"),
        )

    return F.transform(sequences, piece)
