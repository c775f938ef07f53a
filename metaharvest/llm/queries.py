"""The training-data operators applied to a folder of tables.

Each job takes ``(spark, folder)`` and reads ``<folder>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metaharvest.llm import alignment, filter_audit, licenses, mixing, neighbours, packing, pieces, quality, sharding, simhash, toxicity, url_filter
from metaharvest.sources.tables import load_table

URL_RULES = [
    url_filter.Rule("net", "/", "block"),
    url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"),
    url_filter.Rule("org", "/fr/", "allow"),
]
SOURCE_WEIGHTS = [5, 2, 1]
SHARDS = [f"shard-{k:02d}" for k in range(32)]


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the documents, one row each, with their exact wording differences."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    return licenses.scan_licences(docs).select("row.doc_id", F.inline("notices"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix_sources(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))
    return mixed.select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken")
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the url of each page."""
    pages = load_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select(
        "row.page_id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document and whether the quality rules keep it."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text", "source")
    return quality.judge_quality(docs).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.col("failed").alias("base_failed"), "kept", "n_left",
    )


def piece_vocabulary() -> pieces.PieceVocabulary:
    """The SentencePiece vocabulary in the folder that TOKENIZER_DIR names."""
    return pieces.load_vocabulary(_vocabulary_file("piece_bpe_32k.model"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each document, and whether decoding them gives the text back."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    done = docs.select("doc_id", pieces.encode_exactly(F.col("text"), piece_vocabulary()).alias("done"))
    return done.select("doc_id", F.coalesce(F.array_size("done.ids"), F.lit(0)).alias("n_ids"), "done.ids", "done.exact")


def training_fold(column: str = "doc_id") -> Column:
    """Whether a row's labels may be learnt from; the others are held out."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 5 != 0


def toxicity_model(spark: SparkSession, folder: str, docs: DataFrame) -> toxicity.Model:
    """A classifier trained on the labelled documents outside the held-out fold."""
    labels = load_table(spark, folder, "labels").filter(training_fold()).select("doc_id", "toxic")
    return toxicity.train(docs.select("doc_id", "text"), labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document, with the held-out fold marked."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    score = toxicity.toxicity_score(F.col("text"), toxicity_model(spark, folder, docs))
    return docs.select("doc_id", F.coalesce(~training_fold(), F.lit(False)).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document."""
    docs = load_table(spark, folder, "documents").select("doc_id")
    placed = sharding.place_on_shards(docs, ["doc_id"], sharding.slot_table(spark, SHARDS))
    return placed.select("row.doc_id", "slot", "shard")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of each document and the smallest id among its near duplicates."""
    groups = simhash.near_duplicate_groups(load_table(spark, folder, "documents"))
    return groups.select(F.col("id").alias("doc_id"), simhash.as_hex(F.col("bits")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = load_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, F.col("id") % 50 == 0)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove in every order, per language."""
    return filter_audit.audit_filters(load_table(spark, folder, "documents"), load_table(spark, folder, "labels"))


def _vocabulary_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError("set TOKENIZER_DIR to the folder that holds the vocabulary files")
    return os.path.join(folder, name)


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How byte-level tokens and SentencePiece tokens lie over each other in each document."""
    with open(_vocabulary_file("byte_bpe_50k.json")) as a, open(_vocabulary_file("piece_bpe_32k.model"), "rb") as b:
        definition, model = a.read(), b.read()
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    return alignment.align(docs, definition, model, ids_of_b=32_000).withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences of 2,048 tokens, each document ended by id 1."""
    with open(_vocabulary_file("word_bpe_49k.json")) as file:
        definition = file.read()
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, definition, end_id=1, length=2048).select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
