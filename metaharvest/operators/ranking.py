"""Full-text search over indexed documents, ranked by BM25."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metaharvest.schemas import DOCUMENT
from metaharvest.workspace import store

SATURATION = 1.2  # how soon repeats of a term stop adding to the score
LENGTH_WEIGHT = 0.75  # how much long documents are marked down


def terms(text: Column) -> Column:
    """Runs of letters and decimal digits, lower-cased, in order; repeats stay."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def document_terms(index: DataFrame) -> DataFrame:
    """``doc_id`` and the terms of title, tags and resource descriptions."""
    doc = F.from_json("source", DOCUMENT)
    fields = index.select("doc_id", doc.alias("doc"))
    text = F.concat_ws(" ", "doc.title", "doc.tags", "doc.resources.description")
    return fields.select("doc_id", terms(text).alias("terms"))


def asked_terms(spark: SparkSession, queries: list[str]) -> DataFrame:
    """``query`` and each of its different terms."""
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    return asked.select("query", F.explode(F.array_distinct(terms(F.col("query")))).alias("term"))


def score_matches(found: DataFrame, asked: DataFrame, docs: int, mean: float | None) -> DataFrame:
    """BM25 score of every query and document that share a term.

    ``found`` has a row per asked term and document with it: ``term``,
    ``doc_id``, ``times`` and ``length`` (terms of the document); ``docs`` and
    ``mean`` are the number of all documents and their mean length.
    """
    spread = found.groupBy("term").agg(F.count("*").alias("n"))
    rarity = F.log(1 + (docs - F.col("n") + 0.5) / (F.col("n") + 0.5))
    # no document has a term when the mean is 0 or missing, so any value does then
    relative = F.col("length") / F.lit(mean or 1.0)
    damped = F.col("times") + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative)
    weight = rarity * (SATURATION + 1) * F.col("times") / damped
    return (
        found.join(F.broadcast(asked.join(spread, "term")), "term")
        .groupBy("query", "doc_id")
        .agg(F.count("*").cast("int").alias("matched"), F.sum(weight).alias("score"))
    )


def rank_documents(index: DataFrame, queries: list[str]) -> DataFrame:
    """Every document that shares a term with a query, with its BM25 score.

    ``index`` has ``doc_id`` (one row each) and the JSON ``source``. Only terms
    of the queries leave the documents' rows, so what is shuffled grows with the
    matches, not with the texts.
    """
    docs = store(document_terms(index), "index-terms")
    size = docs.agg(F.count("*").alias("docs"), F.avg(F.size("terms")).alias("mean")).first()
    asked = asked_terms(index.sparkSession, queries)
    found = (
        docs.select("doc_id", F.size("terms").alias("length"), F.explode("terms").alias("term"))
        .join(F.broadcast(asked.select("term").distinct()), "term")
        .groupBy("term", "doc_id", "length")
        .agg(F.count("*").alias("times"))
    )
    return score_matches(found, asked, size.docs, size.mean)
