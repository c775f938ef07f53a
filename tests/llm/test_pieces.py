"""Ids against the SentencePiece library, and exact round trips."""

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from conftest import data_dir
from metaharvest.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary(MODEL)


def odd_texts():
    rng = random.Random(1)
    parts = ["the", "Ing", "ation", "  ", " ", "\n", "\t", "é", "日本", "\U0001f600", "ß", "12", "3.5", "aaaa", "''", "==", "\x00", "http://", "ое", "́", "s"]
    out = ["", " ", "  ", "   x", "x   ", "a" * 3000, " " * 47, "=" * 70, "-" * 33 + " " * 15 + "\n" * 5, "é"]
    return out + ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(3000)]


def test_ids_equal_the_merge_procedure(vocabulary):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = odd_texts()
    got = vocabulary.encode(texts, {})
    for text, ids in zip(texts, got):
        assert ids == library.encode(text), text
        assert vocabulary.decode(ids) == text


def test_documents_come_back(spark, vocabulary):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").withColumn("ids", F.lit("own"))
    done = pieces.tokenize(docs, vocabulary)
    got = done.select("row.text", "row.ids", F.col("ids").alias("found"), "n_ids", pieces.decode_pieces(F.col("ids"), vocabulary).alias("back")).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert len(got) == docs.count()
    for text, own, ids, n, back in got:
        assert own == "own" and back == text and n == len(ids or [])
        assert ids == (None if text is None else library.encode(text))
    assert pieces.tokenize(docs.limit(0), vocabulary).count() == 0


def test_long_words_in_parts(vocabulary):
    rng = random.Random(3)
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    kinds = ["abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/", "acgt", "a", "=", "ab", "ether", "лоренипсум"]
    for letters in kinds:
        for length in (3000, 20_011):
            word = "".join(rng.choices(letters, k=length))
            assert vocabulary.encode([word], {}) == [library.encode(word)], letters
    repeated = "lorem-ipsum/" * 3000
    assert vocabulary.encode([repeated], {}) == [library.encode(repeated)]


def test_encoding_reports_exact_round_trips(spark, vocabulary):
    rows = [(1, None), (2, ""), (3, "a b"), (4, "a\u2581b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    done = docs.select("doc_id", pieces.encode_exactly(F.col("text"), vocabulary).alias("done")).select("doc_id", "done.*")
    got = {r.doc_id: (r.ids, r.exact) for r in done.collect()}
    assert got[1] == (None, True) and got[2] == ([], True) and got[3][1] and not got[4][1]
