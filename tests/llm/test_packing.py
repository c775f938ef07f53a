"""Packing against its promises, and the curve against its definition."""

import os
import random
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from metaharvest.llm import packing, word_ids

COLUMNS = "doc_id long, text string, ids string, tokens int"


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        return file.read()


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (6, 2), (4, 1)])
def test_neighbours_on_the_curve_touch_in_space(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = packing.hilbert_keys(cells, bits)
    assert sorted(keys.tolist()) == list(range(len(cells)))
    steps = np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def check(rows, texts, definition, length):
    """Every document comes back from its pieces and every sequence is full or a power of two."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    documents, sequences = {}, {}
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        documents.setdefault(r.id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for number, text in enumerate(texts):
        own = sorted(documents[number], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert {r.doc_tokens for r in own} == {len(ids)}
    assert sorted(sequences) == list(range(len(sequences)))
    sizes = []
    for number in sorted(sequences):
        at = 0
        for offset, size in sorted(sequences[number]):
            assert offset == at
            at += size
        sizes.append(at)
    assert all(s == length or s & (s - 1) == 0 for s in sizes) and max(sizes) <= length
    assert sum(s < length for s in sizes) <= length.bit_length()


def test_whole_documents_without_padding(spark, definition):
    rng = random.Random(5)
    topics = [[f"{a}{b}" for b in ("stone", "field", "water", "light", "smith")] for a in ("black", "green", "north", "under")]
    texts = [" ".join(rng.choices(topics[k % 4], k=rng.randrange(5, 60))) for k in range(200)]
    texts += [None, "", "\n", "<|endoftext|>", "É日本 it's", "word " * 5000] + ["the same text"] * 100
    docs = spark.createDataFrame([(k, t, "own", 3) for k, t in enumerate(texts)], COLUMNS)
    got = packing.pack_documents(docs.repartition(6), definition, 1, 128).collect()
    check(got, texts, definition, 128)
    topic_of = {}
    for r in got:
        if r.id < 200:
            topic_of.setdefault(r.sequence_id, []).append(r.id % 4)
    together = sum(max(map(own.count, own)) for own in topic_of.values()) / sum(map(len, topic_of.values()))
    assert together > 0.6  # about 0.4 when packed in any order


def test_few_and_no_rows(spark, definition):
    docs = spark.createDataFrame([(0, None, None, None)], COLUMNS)
    (only,) = packing.pack_documents(docs, definition, 1).collect()
    assert (only.start, only.length, only.doc_tokens, only.sequence_id, only.offset) == (0, 1, 1, 0, 0)
    assert packing.pack_documents(docs.limit(0), definition, 1).count() == 0
    again = packing.pack_documents(docs.union(docs), definition, 1).collect()
    assert sorted((r.id, r.sequence_id, r.offset) for r in again) == [(0, 0, 0), (0, 0, 1)]


def test_plain_words_have_the_library_ids(definition):
    rng = random.Random(6)
    words = ["".join(rng.choices("etaoinshrdlucmfwypvbgkjqxzEÉéßÿØ", k=rng.randrange(1, 14))) for _ in range(20_000)]
    words += [w + end for w in words[:500] for end in (".", ",", "'s", "...!", "'", "\x00", "²", "_(")]
    plain = word_ids.PlainWordEncoder(definition)
    plain.learn(["\n" + w for w in set(words)])
    library = word_ids.WordEncoder(definition)
    library.learn(["\n" + w for w in set(words)])
    assert plain.known.items() >= library.known.items()


def test_plain_texts_are_merged_without_remembering_words(definition):
    """Random letters, digits, blanks and punctuation, made up for the test, next to suffixes like 's."""
    rng = random.Random(7)
    texts = ["".join(rng.choices("aestrvmld'''  \n\t.,!-_0129É ßÿø$<|>", k=rng.randrange(60))) for _ in range(5_000)]
    texts += ["", " ", "'", "x's's", "''s", "'restful", "9's it'll'd!'t", "<|endoftext|>", "x" * 3000]
    encoder = word_ids.PlainWordEncoder(definition)
    library = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [t.ids for t in library]
    assert not encoder.known
