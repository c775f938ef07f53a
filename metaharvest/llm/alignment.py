"""Align the tokens that two tokenizers make of the same text.

Both token rows cover the same bytes, so they are merged like two sorted lists
of ends. All documents of a block are merged in step: one NumPy vector per side
holds the token at which each document stands, every step links the two current
tokens, moves past the one that ends first (or past both, which closes a
group), and finished documents leave the vectors. Long documents are entered
as several stretches between places where both rows end.

How often two ids are linked over the whole corpus decides which links are
typical. Those counts grow with the vocabularies, not with the documents, but
they may still be many; the most frequent ones are broadcast and the others
meet their documents in a shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaharvest.llm import word_ids
from metaharvest.workspace import store

BLOCK_BYTES = 1_000_000
# Tokens after which a long document is cut into a further stretch.
STRETCH = 1_024
# Pairs of ids that are sent to every executor, of about 40 bytes each.
BROADCAST_PAIRS = 300_000


def byte_level_tokens(definition: str) -> list[bytes]:
    """Bytes of every id of a byte-level tokenizer file."""
    from tokenizers import Tokenizer

    alphabet = word_ids.byte_alphabet()
    vocabulary = Tokenizer.from_str(definition).get_vocab(with_added_tokens=False)
    out = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        out[number] = bytes(alphabet[c] for c in token)
    return out


def piece_tokens(model) -> list[bytes]:
    """Bytes of every id of a SentencePiece model; control pieces have none."""
    out = []
    for k in range(model.get_piece_size()):
        piece = model.id_to_piece(k)
        silent = model.is_control(k) or model.is_unknown(k)
        out.append(b"" if silent else bytes([int(piece[3:-1], 16)]) if model.is_byte(k) else piece.replace("▁", " ").encode())
    return out


class TokenPair:
    """Two tokenizers over the same texts: A byte-level, B SentencePiece."""

    def __init__(self, definition: str, model: bytes):
        import sentencepiece

        self.first = word_ids.encoder(definition)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_a, self.bytes_b = byte_level_tokens(definition), piece_tokens(self.second)
        self.len_a, self.len_b = (np.array(list(map(len, t)), np.int64) for t in (self.bytes_a, self.bytes_b))

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text, with a space before it, by A and by B.

        A text has none if it is empty or if either row does not spell it out.
        """
        none = np.zeros(0, np.int64)
        rows_a = [np.frombuffer(i, "<u4").astype(np.int64) for i in self.first.encode([" " + t for t in texts])]
        rows_b = self.second.encode(texts, num_threads=1)
        out: tuple[list[np.ndarray], list[np.ndarray]] = ([], [])
        for text, a, b in zip(texts, rows_a, rows_b):
            whole = b" " + text.encode()
            same = text and all(
                b"".join(map(spelt.__getitem__, ids)) == whole for spelt, ids in ((self.bytes_a, a.tolist()), (self.bytes_b, b))
            )
            out[0].append(a if same else none)
            out[1].append(np.array(b, np.int64) if same else none)
        return out


@lru_cache(maxsize=2)
def _token_pair(definition: str, model: bytes) -> TokenPair:
    return TokenPair(definition, model)


def stretches(ends_a: np.ndarray, ends_b: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Tokens of A at which a stretch starts: each document's first, and common ends within long ones."""
    starts = np.append(0, stops[:-1])
    out = [starts[stops > starts]]
    for start, stop in zip(starts.tolist(), stops.tolist()):
        if stop - start > STRETCH:
            own = ends_a[start : stop - 1]
            common = np.flatnonzero(ends_b[np.searchsorted(ends_b, own)] == own)
            # the first common end after each full stretch
            picked = np.searchsorted(common, np.arange(STRETCH, stop - start - 1, STRETCH))
            out.append(common[np.unique(picked[picked < len(common)])] + start + 1)
    return np.unique(np.concatenate(out))


def merge_in_step(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All links ``(a, b)`` between overlapping tokens, and the tokens of A and of B that close a group.

    The ends count the bytes of all documents together; ``starts`` are the
    tokens of A at which the stretches begin.
    """
    none = np.zeros(0, np.int64)
    if not len(starts):
        return none, none, none, none
    a, stop = starts.copy(), np.append(starts[1:], len(ends_a))
    before = np.where(a > 0, ends_a[a - 1], 0)
    b = np.searchsorted(ends_b, before, "right")
    links_a, links_b, cuts_a, cuts_b = [], [], [], []
    while len(a):
        links_a.append(a)
        links_b.append(b)
        end_a, end_b = ends_a[a], ends_b[b]
        both = end_a == end_b
        cuts_a.append(a[both])
        cuts_b.append(b[both])
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return tuple(map(np.concatenate, (links_a, links_b, cuts_a, cuts_b)))


def _group_digests(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray, stops_a: np.ndarray, stops_b: np.ndarray) -> list[str]:
    """SHA-256 of each document's groups as ``a1,a2|b1;a3|b2,b3``; ``''`` without tokens."""
    closes_a, closes_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    closes_a[cuts_a], closes_b[cuts_b] = True, True
    # a token's place in the text: its group first, A before B, then its own order
    group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
    order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
    numbers = np.concatenate([a, b])[order]
    closes, from_b = np.concatenate([closes_a, closes_b])[order], order >= len(a)
    marks = np.where(closes, np.where(from_b, ord(";"), ord("|")), ord(",")).astype(np.uint8)
    width = len(str(int(numbers.max(initial=0))))
    digits = np.zeros((len(numbers), width + 1), np.uint8)
    for k in range(width):
        power = 10 ** (width - 1 - k)
        digits[:, k] = np.where((numbers >= power) | (power == 1), numbers // power % 10 + ord("0"), 0)
    digits[:, width] = marks
    written = digits != 0
    text, ends = digits[written].tobytes(), np.append(0, np.cumsum(written.sum(axis=1)))
    out, start = [], 0
    for stop in ends[stops_a + stops_b].tolist():
        out.append(hashlib.sha256(text[start : stop - 1]).hexdigest() if stop > start else "")
        start = stop
    return out


def align_block(pair: TokenPair, texts: list[str]) -> dict[str, list | np.ndarray]:
    """Counts, group digest and linked pairs (``a * ids of B + b``, with how often) of each text."""
    rows_a, rows_b = pair.encode(texts)
    n_a, n_b = (np.array(list(map(len, r)), np.int64) for r in (rows_a, rows_b))
    a, b, stops_a, stops_b = np.concatenate(rows_a), np.concatenate(rows_b), np.cumsum(n_a), np.cumsum(n_b)
    ends_a, ends_b = np.cumsum(pair.len_a[a]), np.cumsum(pair.len_b[b])
    links_a, links_b, cuts_a, cuts_b = merge_in_step(ends_a, ends_b, stretches(ends_a, ends_b, stops_a))
    doc = np.searchsorted(stops_a, links_a, "right")
    size = len(pair.len_a) * len(pair.len_b)
    found, times = np.unique(doc * size + a[links_a] * len(pair.len_b) + b[links_b], return_counts=True)
    return {
        "n_a": n_a,
        "n_b": n_b,
        "n_groups": np.bincount(np.searchsorted(stops_a, cuts_a, "right"), minlength=len(texts)),
        "n_links": np.bincount(doc, minlength=len(texts)),
        "groups_sha256": _group_digests(a, b, cuts_a, cuts_b, stops_a, stops_b),
        "pairs": found % size,
        "times": times,
        "upto": np.searchsorted(found, np.arange(len(texts) + 1) * size),
    }


def align_documents(docs: DataFrame, definition: str, model: bytes, id_col: str, text_col: str) -> DataFrame:
    """``id``, counts, digest, and arrays ``pairs`` and ``times`` of every row."""
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))  # two vocabulary files, a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _token_pair(*shared.value)
        for block in word_ids.text_blocks(batches, "text", BLOCK_BYTES):
            done = align_block(pair, [t or "" for t in block.column("text").to_pylist()])
            upto = pa.array(done["upto"], pa.int32())
            counts = [pa.array(done[c], pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")]
            lists = [pa.ListArray.from_arrays(upto, pa.array(done["pairs"], pa.int64())), pa.ListArray.from_arrays(upto, pa.array(done["times"], pa.int64()))]
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), *counts, pa.array(done["groups_sha256"], pa.string()), *lists],
                ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run,
        f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>",
    )


def _frequent_from(counts: DataFrame, most: int) -> int:
    """The smallest power of two such that at most ``most`` pairs are linked that often."""
    levels = counts.groupBy(F.floor(F.log2("links")).cast("int").alias("level")).count().collect()  # 62 rows at most
    total, level = 0, 62
    for row in sorted(levels, reverse=True):
        total += row["count"]
        if total > most:
            break
        level = row.level
    return 1 << level


def align(docs: DataFrame, definition: str, model: bytes, ids_of_b: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every document.

    ``definition`` is the text of a byte-level tokenizer file (A), ``model``
    the bytes of a SentencePiece model (B) with ``ids_of_b`` pieces. Per row:
    ``id``, tokens ``n_a`` and ``n_b``, ``n_groups`` between common ends,
    ``n_links`` between overlapping tokens, ``groups_sha256``, ``count_sum``
    (for each link, how often its two ids are linked in all documents) and
    ``n_best`` (links whose count no other link of the same B id exceeds).
    NULL, empty and texts that a tokenizer cannot spell out have zeros and an
    empty digest. Repeated rows each count and each give a row.
    """
    found = align_documents(docs, definition, model, id_col, text_col)
    rows = store(found.withColumn("row_no", F.monotonically_increasing_id()), "token-links")
    entries = rows.select("row_no", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    counts = store(entries.groupBy("pair").agg(F.sum("times").alias("links")), "pair-counts")
    best = counts.groupBy((F.col("pair") % ids_of_b).alias("b")).agg(F.max("links").alias("most"))  # one row per piece
    judged = counts.join(F.broadcast(best), F.col("pair") % ids_of_b == F.col("b")).select(
        "pair", "links", (F.col("links") == F.col("most")).alias("best")
    )
    limit = _frequent_from(counts, BROADCAST_PAIRS)
    frequent, rare = F.broadcast(judged.filter(F.col("links") >= limit)), judged.filter(F.col("links") < limit)
    near = entries.join(frequent, "pair")
    far = entries.join(frequent, "pair", "left_anti").join(rare, "pair")

    def sums(linked: DataFrame) -> DataFrame:
        return linked.groupBy("row_no").agg(
            F.sum(F.col("times") * F.col("links")).alias("count_sum"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best")
        )

    both = sums(near).unionByName(sums(far)).groupBy("row_no").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    return rows.drop("pairs", "times").join(both, "row_no", "left").select(
        "id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256",
    )
