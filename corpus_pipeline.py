"""Turn raw documents into training tokens, stage by stage.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, folder)``; all
but the last return the columns of the documents. :func:`run` writes what each
stage returns to the shared scratch folder and reads it back for the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaharvest.llm import mixing, pieces, quality, queries, simhash, toxicity
from metaharvest.sources.tables import load_table
from metaharvest.workspace import store


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject, and boilerplate lines from the others."""
    kept = quality.keep_good(quality.judge_quality(docs), docs.columns)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier, trained on the labelled ones, finds toxic."""
    score = toxicity.toxicity_score(F.col("text"), queries.toxicity_model(spark, folder, docs))
    return docs.filter(score < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take or repeat documents so that the sources meet their target weights."""
    weights = mixing.cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.take_mix(mixing.mix_sources(docs, weights))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts; returns ``doc_id``, ``source``, ``ids`` and ``n_ids``."""
    done = pieces.tokenize(docs, queries.piece_vocabulary())
    return done.select("row.doc_id", "row.source", "ids", "n_ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_documents),
    ("toxicity", drop_toxic_documents),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("pieces", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = load_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
