"""Ids of texts by a tokenizer file, with every different word encoded once.

A tokenizer that splits its text at white space before it merges letters gives
a word the same ids wherever it stands. So texts are cut before each run of
white space, and only words not seen before go through the tokenizer library.
Plain texts are merged whole where the vocabulary allows it.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

# Different words remembered by a task.
KNOWN_WORDS = 600_000
# The characters with the Unicode property White_Space.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_WORD = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


def byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for bytes in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the others in order for
    the characters from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class WordEncoder:
    """Encodes texts with the tokenizer of a JSON file; special tokens are plain text."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks share out the cores
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        cut = [_WORD.findall(t) for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self.learn(list(set(chain.from_iterable(cut)).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, words)) for words in cut]

    def learn(self, words: list[str]) -> None:
        """Remember the ids of new words."""
        for k in range(0, len(words), 10_000):
            some = words[k : k + 10_000]
            for word, found in zip(some, self.tokenizer.encode_batch(some, add_special_tokens=False)):
                self.known[word] = np.array(found.ids, "<u4").tobytes()


def _kinds() -> np.ndarray:
    """Per Latin-1 byte: 1 letter, 2 digit, 3 punctuation, 0 blank, 4 anything that needs the tokenizer library."""
    letter, digit, blank = r"[A-Za-zÀ-ÖØ-öø-ÿ]", r"[0-9]", r"[ \t-\r]"
    kinds = np.full(256, 4, np.uint8)
    for kind, pattern in ((3, r"[!-~]"), (2, digit), (1, letter), (0, blank)):
        kinds[[b for b in range(256) if re.match(pattern, chr(b))]] = kind
    return kinds


class PlainWordEncoder(WordEncoder):
    """For tokenizers that lower-case, drop white space and mark the ends of words.

    Letters of Latin-1, digits and ASCII punctuation need no normalising but
    lower case. Texts of nothing else are cut into words by array operations
    and merged by a faster library, many texts at a time; one byte that no such
    text has stands for the end of a word. Other texts are encoded word by word.
    """

    END = "\0"
    KINDS = _kinds()
    PLAIN = bytes(np.flatnonzero(KINDS < 4).astype(np.uint8))
    # lower case, and an end of word for every blank
    FOLDED = bytes(0 if kind == 0 else ord(chr(b).lower()) if kind == 1 else b for b, kind in enumerate(KINDS))
    SUFFIX = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")

    def __init__(self, definition: str):
        import tiktoken

        super().__init__(definition)
        vocabulary = json.loads(definition)["model"]["vocab"]
        mark, alphabet = "</w>", byte_alphabet()
        ranks = {}
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that end a word
        for token, number in vocabulary.items():
            last = token.endswith(mark) and token != mark
            letters = token.removesuffix(mark) if last else token
            if letters and all(c in alphabet for c in letters):
                ranks[bytes(alphabet[c] for c in letters) + self.END.encode() * last] = number
                self.last[number] = last
        self.merger = tiktoken.Encoding("words", pat_str=f"[^{self.END}]+{self.END}", mergeable_ranks=ranks, special_tokens={})

    def plain_bytes(self, text: str) -> bytes | None:
        """The text in Latin-1 if it is plain."""
        try:
            raw = text.encode("latin-1")
        except UnicodeEncodeError:
            return None
        return None if raw.translate(None, self.PLAIN) else raw

    def word_starts(self, text: bytes) -> np.ndarray:
        """Whether a word begins at each byte: a run of letters or punctuation, a digit, or a suffix like ``'s``."""
        kinds = self.KINDS[np.frombuffer(text, np.uint8)]
        starts = kinds > 0
        starts[1:] &= (kinds[1:] != kinds[:-1]) | (kinds[1:] == 2)
        if b"'" in text:
            for found in self.SUFFIX.finditer(text):
                at, end = found.span()
                if starts[at]:  # not inside a run of punctuation
                    starts[at + 1] = False
                    if end < len(text) and kinds[end]:
                        starts[end] = True
        return starts

    def merge(self, texts: list[bytes]) -> list[bytes]:
        """Ids of plain texts."""
        text = b" ".join([*texts, b""]).translate(self.FOLDED)
        starts = self.word_starts(text.replace(b"\0", b" "))
        letters = np.frombuffer(text, np.uint8)
        touching = np.flatnonzero(starts[1:] & (letters[:-1] != 0)) + 1  # words with no blank before them
        marked = np.insert(letters, touching, 0).tobytes().decode("latin-1")
        ids = self.merger.encode_to_numpy(marked).astype("<u4", copy=False)
        word_ends = np.append(0, np.flatnonzero(self.last[ids]) + 1)
        text_ends = np.cumsum(np.array([len(t) + 1 for t in texts], np.int64)) - 1
        stops = (word_ends[np.cumsum(starts)[text_ends]] * 4).tolist()
        packed = ids.tobytes()
        return [packed[a:b] for a, b in zip([0, *stops], stops)]

    def encode(self, texts: list[str]) -> list[bytes]:
        plain = list(map(self.plain_bytes, texts))
        merged = iter(self.merge([t for t in plain if t is not None]))
        others = iter(super().encode([t for t, raw in zip(texts, plain) if raw is None]))
        return [next(others if raw is None else merged) for raw in plain]

    def learn(self, words: list[str]) -> None:
        plain = {word: raw for word in words if (raw := self.plain_bytes(word)) is not None}
        self.known.update(zip(plain, self.merge(list(plain.values()))))
        super().learn([w for w in words if w not in plain])


@lru_cache(maxsize=4)
def encoder(definition: str) -> WordEncoder:
    """One encoder per process and tokenizer, so that its words last from batch to batch."""
    model = json.loads(definition)["model"]
    return (PlainWordEncoder if model.get("end_of_word_suffix") == "</w>" else WordEncoder)(definition)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str, chars: int) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in blocks whose texts hold about ``chars`` bytes; a longer text is a block of its own."""
    for batch in batches:
        ends = np.cumsum([len(t.as_buffer() or b"") if t.is_valid else 0 for t in batch.column(column).cast(pa.binary())])
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(int(np.searchsorted(ends, before + chars, "right")), start + 1)
            yield batch.slice(start, stop - start)
            start = stop
