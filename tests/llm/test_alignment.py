"""Alignment against comparing every token of one row with every token of the other."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from metaharvest.llm import alignment, word_ids

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def files():
    with open(os.path.join(FOLDER, "byte_bpe_50k.json")) as a, open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def odd_texts(count, seed):
    rng = random.Random(seed)
    parts = ["the", "It's", " ", "  ", "\n", "\x1c", "\x85", "\xa0", "​", " ", "!", "?'s", "'S", "é", "́", "ΑΣ", "日本", "12"]
    parts += ["<|endoftext|>", "<s>", "</w>", "İ", "\x00", "﻿", "\U0001f600", "_", "K", "\r\n", "ation", "unhappiness"]
    return ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(count)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_have_the_ids_of_whole_texts(name):
    with open(os.path.join(FOLDER, name)) as file:
        encoder = word_ids.WordEncoder(file.read())
    texts = [*odd_texts(4000, 1), "", " ", "x" * 5000]
    want = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [list(memoryview(i).cast("I")) for i in encoder.encode(texts)] == [e.ids for e in want]


def brute_force(files, texts):
    first, second = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    first.encode_special_tokens = True
    spelt_a, spelt_b = alignment.byte_level_tokens(files[0]), alignment.piece_tokens(second)
    linked, rows, total = [], [], Counter()
    for text in texts:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        whole = b" " + (text or "").encode()
        if b"".join(spelt_a[i] for i in a) != whole or b"".join(spelt_b[i] for i in b) != whole:
            a, b = [], []
        spans = []
        for ids, spelt in ((a, spelt_a), (b, spelt_b)):
            at, own = 0, []
            for i in ids:
                own.append((at, at + len(spelt[i]), i))
                at += len(spelt[i])
            spans.append(own)
        links = [(x[2], y[2]) for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]]
        cuts = sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]})
        groups = [
            "|".join(",".join(str(x[2]) for x in own if start < x[1] <= stop) for own in spans)
            for start, stop in zip([0, *cuts], cuts)
        ]
        linked.append(links)
        total.update(links)
        rows.append([len(a), len(b), len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""])
    most = {}
    for (_, b), n in total.items():
        most[b] = max(most.get(b, 0), n)
    return [
        (*r[:4], sum(total[x] == most[x[1]] for x in links), sum(total[x] for x in links), r[4]) for r, links in zip(rows, linked)
    ]


def test_links_groups_and_counts(spark, files, monkeypatch):
    texts = [None, "", " ", "a▁b", "▁", "x", *odd_texts(150, 2), " ".join(odd_texts(60, 3))] * 2
    docs = spark.createDataFrame([(k, t, 0, "own") for k, t in enumerate(texts)], "doc_id long, text string, pairs int, row_no string")
    want = brute_force(files, texts)
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", 40)  # most pairs take the way through the shuffle
    got = alignment.align(docs.repartition(3), *files, 32_000).collect()
    assert len(got) == len(texts)
    for r in got:
        assert tuple(r)[1:] == want[r.id], texts[r.id]
    assert alignment.align(docs.limit(0), *files, 32_000).count() == 0


def test_stretches_change_nothing(files, monkeypatch):
    pair = alignment.TokenPair(*files)
    texts = ["", *odd_texts(40, 4), " ".join(odd_texts(400, 5)), "=" * 3000, "x"]
    whole = alignment.align_block(pair, texts)
    monkeypatch.setattr(alignment, "STRETCH", 3)
    parts = alignment.align_block(pair, texts)
    for name, value in whole.items():
        assert list(parts[name]) == list(value), name
