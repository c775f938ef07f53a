"""Encode texts to SentencePiece ids and back with a batched Viterbi search.

Texts are cut where no piece can cross (before each blank and around characters
that no longer piece holds), and every different word is encoded once. Words of
equal length advance together: the hashes of all their substrings are looked up
among the sorted hashes of the pieces, and at each position a maximum over the
pieces that end there stores the way back.

In a BPE vocabulary a path may only place two pieces side by side if merging
letter by letter would leave them apart. That is decided from the order in
which both were merged, and exactly one path obeys it everywhere, so the ids
equal those of the merge procedure.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = "▁"
NEVER = np.iinfo(np.int64).max
# Characters that are cut into words at once, and different words remembered by a task.
BLOCK_CHARS = 4_000_000
KNOWN_WORDS = 400_000
# Letters of a long word that are encoded together, and how many more are looked at behind them.
PART, OVERLAP = 512, 128
_BASE = 0x9E3779B97F4A7C15


def _letter_codes(letters: np.ndarray) -> np.ndarray:
    mixed = (letters.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(31))


def _prefix_hashes(words: list[str]) -> np.ndarray:
    """Hashes of all beginnings of words of equal length, one row per word."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
    codes = _letter_codes(letters)
    out = np.zeros((len(words), letters.shape[1] + 1), np.uint64)
    for k in range(letters.shape[1]):
        out[:, k + 1] = out[:, k] * np.uint64(_BASE) + codes[:, k]
    return out


def _find(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Place of each value in a sorted array, or -1."""
    at = np.searchsorted(ordered, values)
    at[at == len(ordered)] = 0
    return np.where(ordered[at] == values, at, -1)


class PieceVocabulary:
    """The pieces of a BPE model with byte fallback, prepared for batched search."""

    def __init__(self, pieces: list[str], scores: list[float], byte_ids: dict[int, int], silent: set[int]):
        """``byte_ids`` maps bytes to their ids; ``silent`` ids stand for no text."""
        plain = {p: k for k, p in enumerate(pieces) if k not in silent and k not in byte_ids.values()}
        self.bytes = [byte_ids[b] for b in range(256)]
        self.text = [b"" if k in silent else p.replace(BLANK, " ").encode() for k, p in enumerate(pieces)]
        for b, k in byte_ids.items():
            self.text[k] = bytes([b])
        self.blanks = {len(p): k for p, k in plain.items() if not p.strip(BLANK)}
        words = {p: k for p, k in plain.items() if len(p) == 1 or p.strip(BLANK)}
        long = [p for p in words if len(p) > 1]
        if any(BLANK in p[1:] for p in long) or min((scores[words[p]] for p in long), default=0) <= max(
            (scores[k] for n, k in self.blanks.items() if n > 1), default=-np.inf
        ):
            raise ValueError("only vocabularies whose words start at blanks and whose blanks merge last are supported")
        if BLANK not in words:
            raise ValueError("the vocabulary lacks the blank")
        letters = sorted(set("".join(long)) - {BLANK})
        if not words.keys() >= set(letters):
            raise ValueError("a letter of a longer piece is no piece itself")
        self.single = {p: k for p, k in words.items() if len(p) == 1}
        inner = "".join(map(re.escape, letters)) or BLANK
        self.cut = re.compile(f"{BLANK}[{inner}]*|[{inner}]+|.", re.DOTALL)
        self.size = len(pieces)
        self.letters = np.array([len(p) for p in pieces])
        self._prepare(words, {p: -scores[k] for p, k in words.items()})

    def _prepare(self, words: dict[str, int], rank: dict[str, float]) -> None:
        """Sorted piece hashes, mergeable pairs, and the outer edges of every piece's merges."""
        order = {p: k for k, p in enumerate(sorted(words, key=rank.__getitem__))}
        depth = max(map(len, words))
        edges = {side: (np.full((self.size, depth), -1), np.full((self.size, depth), NEVER)) for side in (0, 1)}
        parts: dict[str, tuple[str, str]] = {}
        usable: list[str] = []
        pairs: dict[int, int] = {}
        for piece, number in words.items():
            row, last = list(piece), None
            while len(row) > 1:
                merge = min(range(len(row) - 1), key=lambda k: (order.get(row[k] + row[k + 1], NEVER), k))
                if row[merge] + row[merge + 1] not in order:
                    break
                last = (row[merge], row[merge + 1])
                row[merge : merge + 2] = ["".join(last)]
            if len(row) == 1:
                usable.append(piece)
                if last:
                    parts[piece] = last
            for k in range(1, len(piece)):
                if piece[:k] in words and piece[k:] in words:
                    pairs[words[piece[:k]] * self.size + words[piece[k:]]] = order[piece]
        for piece in usable:
            for side, (ids, until) in edges.items():
                part, merged_at = piece, NEVER
                for level in range(depth):
                    ids[words[piece], level], until[words[piece], level] = words[part], merged_at
                    if part not in parts:
                        break
                    part, merged_at = parts[part][side], order[part]
        self.edges = edges
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_order = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        by_length: dict[int, list[str]] = {}
        for piece in usable:
            by_length.setdefault(len(piece), []).append(piece)
        self.lookup = {}
        for length, own in sorted(by_length.items()):
            hashes, ids = _prefix_hashes(own)[:, -1], np.array([words[p] for p in own])
            at = np.argsort(hashes)
            self.lookup[length] = (hashes[at], ids[at], np.uint64(pow(_BASE, length, 1 << 64)))

    def _apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves each pair of pieces apart.

        They join if the parts that meet at the border merge before either of
        them becomes part of its own piece; of equal merges the left one is first.
        """
        (left_ids, left_until), (right_ids, right_until) = self.edges[1], self.edges[0]
        apart = np.ones(len(left), bool)
        for i in range(left_ids.shape[1]):
            a = left_ids[left, i]
            if (a < 0).all():
                break
            for j in range(right_ids.shape[1]):
                b = right_ids[right, j]
                some = np.flatnonzero((a >= 0) & (b >= 0) & apart)
                if not len(some):
                    break
                at = _find(a[some] * self.size + b[some], self.pair_keys)
                merged = np.where(at >= 0, self.pair_order[at], NEVER)
                joins = (merged < left_until[left[some], i]) & (merged <= right_until[right[some], j]) & (at >= 0)
                apart[some[joins]] = False
        return apart

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of words of one length; each word as :attr:`cut` finds them."""
        prefix = _prefix_hashes(words)
        count, length = len(words), prefix.shape[1] - 1
        last = np.full((count, length + 1), -1, np.int64)
        back = np.zeros((count, length + 1), np.int64)
        memo = self.__dict__.setdefault("_memo", (np.full(1 << 21, -1, np.int64), np.zeros(1 << 21, bool)))
        for end in range(1, length + 1):
            best = np.zeros(count, np.int64)
            for size, (hashes, ids, power) in self.lookup.items():
                start = end - size
                if start < 0:
                    break
                at = _find(prefix[:, end] - prefix[:, start] * power, hashes)
                rows = np.flatnonzero((at >= 0) & ((last[:, start] >= 0) | (start == 0)))
                piece = ids[at[rows]]
                if start and len(rows):
                    before = last[rows, start]
                    pair = before * self.size + piece
                    slot = (pair * 0x9E3779B1 >> 12) & ((1 << 21) - 1)
                    new = np.flatnonzero(memo[0][slot] != pair)
                    fits = memo[1][slot]
                    if len(new):
                        _, one, back_to = np.unique(pair[new], return_index=True, return_inverse=True)
                        fits[new] = self._apart(before[new[one]], piece[new[one]])[back_to]
                        memo[0][slot[new]], memo[1][slot[new]] = pair[new], fits[new]
                    rows, piece = rows[fits], piece[fits]
                # one piece at most fits at each end; the maximum keeps it
                best[rows] = np.maximum(best[rows], size)
                last[rows, end] = piece
            back[:, end] = best
        out = np.full((count, length), -1, np.int64)
        at, column = np.full(count, length), length - 1
        while (at > 0).any():
            rows = np.flatnonzero(at > 0)
            out[rows, column] = last[rows, at[rows]]
            at[rows] -= back[rows, at[rows]]
            column -= 1
        starts = (out < 0).sum(axis=1).tolist()
        return [row[k:] for row, k in zip(out.tolist(), starts)]

    def _joint(self, left: list[int], right: list[int], shift: int) -> tuple[int, int] | None:
        """Pieces of ``left`` before, and of ``right`` up to, a border that both have and that merging leaves.

        ``right`` starts ``shift`` letters behind ``left``.
        """
        ends, starts = np.cumsum(self.letters[left]), np.cumsum(self.letters[right]) - self.letters[right] + shift
        _, i, j = np.intersect1d(ends, starts, assume_unique=True, return_indices=True)
        if not len(i):
            return None
        good = np.flatnonzero(self._apart(np.array(left)[i], np.array(right)[j]))
        return (int(i[good[-1]]) + 1, int(j[good[-1]])) if len(good) else None

    def encode_long_word(self, word: str) -> list[int]:
        """Ids of one word of many letters, from overlapping parts that are encoded together.

        Borders that merging leaves apart everywhere exist in one way only, so
        parts that meet at such a border give the ids of the whole word.
        """
        ids: list[int] = []
        at, many = 0, 1
        while len(word) - at > 2 * (PART + OVERLAP):
            many = min(many, (len(word) - at - OVERLAP) // PART)
            rows = self.encode_words([word[at + k * PART : at + (k + 1) * PART + OVERLAP] for k in range(many)])
            if ids and not self._apart(np.array(ids[-1:]), np.array(rows[0][:1]))[0]:
                return self.encode_words([word])[0]
            own, done = rows[0], 1
            skipped = 0
            for row in rows[1:]:
                joint = self._joint(own, row, PART - skipped)
                if not joint:
                    break
                ids += own[: joint[0]]
                own, done = row[joint[1] :], done + 1
                skipped = int(self.letters[row[: joint[1]]].sum())
            # the last part counts up to where enough of what follows was seen
            ends = np.cumsum(self.letters[own]) + skipped
            stop = int(np.searchsorted(ends, PART, "right"))
            ids += own[:stop]
            at += (done - 1) * PART + int(ends[stop - 1])
            many = many * 2 if done == many else 1
        if ids:
            last = self.encode_words([word[at:]])[0]
            if self._apart(np.array(ids[-1:]), np.array(last[:1]))[0]:
                return ids + last
        return self.encode_words([word])[0]

    def _blank_run(self, length: int) -> list[int]:
        """Ids of blanks that no word takes, merged from the left."""
        row: list[int] = []
        for _ in range(length):
            row.append(1)
            while len(row) > 1 and row[-2] + row[-1] in self.blanks:
                row[-2:] = [row[-2] + row[-1]]
        return [self.blanks[k] for k in row]

    def encode(self, texts: list[str | None], known: dict[str, list[int]]) -> list[list[int] | None]:
        """Ids of each text; ``known`` remembers words between calls."""
        marked = [BLANK + t.replace(" ", BLANK) if t else "" for t in texts]
        cut = [self.cut.findall(t) for t in marked]
        if len(known) > KNOWN_WORDS:
            known.clear()
        by_length: dict[int, list[str]] = {}
        for word in set(chain.from_iterable(cut)).difference(known):
            if len(word) > 1:
                by_length.setdefault(len(word), []).append(word)
            else:
                known[word] = [self.single[word]] if word in self.single else [self.bytes[b] for b in word.encode()]
        for length, words in by_length.items():
            if length > 4 * PART:
                known.update((word, self.encode_long_word(word)) for word in words)
                continue
            step = max(1, 1_000_000 // length)
            for k in range(0, len(words), step):
                known.update(zip(words[k : k + step], self.encode_words(words[k : k + step])))
        out: list[list[int] | None] = []
        blank = self.single[BLANK]
        for text, plain, words in zip(texts, marked, cut):
            ids = list(chain.from_iterable(map(known.__getitem__, words)))
            if BLANK * 2 in plain:
                runs = ((i, len(list(own))) for i, own in groupby(ids))
                ids = list(chain.from_iterable(self._blank_run(n) if i == blank else [i] * n for i, n in runs))
            out.append(None if text is None else ids)
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of some ids, without the blank that encoding puts first."""
        text = b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> PieceVocabulary:
    """Read a SentencePiece BPE model file on the machine that plans the job."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    every = range(model.get_piece_size())
    pieces = [model.id_to_piece(k) for k in every]
    byte_ids = {int(pieces[k][3:-1], 16): k for k in every if model.is_byte(k)}
    silent = {k for k in every if model.is_control(k) or model.is_unknown(k) or model.is_unused(k)}
    if len(byte_ids) != 256:
        raise ValueError("the model has no byte fallback")
    return PieceVocabulary(pieces, [model.get_score(k) for k in every], byte_ids, silent)


def _blocks(texts: pd.Series) -> Iterator[list[str | None]]:
    """Texts in runs of about ``BLOCK_CHARS`` characters."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text or "")
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def encode_pieces(text: Column, vocabulary: PieceVocabulary) -> Column:
    """Ids (``array<int>``) of a text; NULL stays NULL, an empty text has no ids."""
    shared = _shared(vocabulary)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, list[int]] = {}
        for texts in batches:
            for block in _blocks(texts):
                ids = shared.value.encode(block, known)
                yield pd.Series([None if i is None else np.array(i, np.int32) for i in ids], dtype=object)

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(run, "array<int>")(text)


def encode_exactly(text: Column, vocabulary: PieceVocabulary) -> Column:
    """``ids`` of a text and whether decoding them gives it back (``exact``), worked out in one go."""
    shared = _shared(vocabulary)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, list[int]] = {}
        for texts in batches:
            for block in _blocks(texts):
                ids = shared.value.encode(block, known)
                exact = [i is None or shared.value.decode(i) == t for i, t in zip(ids, block)]
                arrays = pd.Series([None if i is None else np.array(i, np.int32) for i in ids], dtype=object)
                yield pd.DataFrame({"ids": arrays, "exact": exact})

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    # Spark may otherwise repeat the function for each field
    return F.pandas_udf(run, "ids array<int>, exact boolean").asNondeterministic()(text)


def decode_pieces(ids: Column, vocabulary: PieceVocabulary) -> Column:
    """The text of an array of ids. A literal U+2581 comes back as a space; all else is exact."""
    shared = _shared(vocabulary)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([None if i is None else shared.value.decode(i.tolist()) for i in batch], dtype=object)

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(run, "string")(ids)


def _shared(vocabulary: PieceVocabulary):
    """The vocabulary (a few MB, whatever the input) sent to each executor once."""
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession().sparkContext.broadcast(vocabulary)


def tokenize(docs: DataFrame, vocabulary: PieceVocabulary, text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` as struct ``row``, with ``ids`` and ``n_ids`` (0 for NULL)."""
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    ids = packed.withColumn("ids", encode_pieces(F.col(f"row.`{text_col}`"), vocabulary))
    return ids.withColumn("n_ids", F.coalesce(F.array_size("ids"), F.lit(0)))
