"""A stored index of terms and documents for text search, updated batch by batch.

Each batch of document writes adds the terms of its documents, parted by a hash
of the term, and the length of each document. A document's terms count only in
the newest batch that wrote it, so terms of replaced documents are never looked
for and deleted. A search reads the parts of its own terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metaharvest.operators.ranking import asked_terms, document_terms, score_matches
from metaharvest.operators.search import upsert_documents
from metaharvest.plans.change_log import BATCH, latest_rows, read_changes, write_changes
from metaharvest.workspace import store

PARTS = 32
POSTINGS = "doc_id string, term string, occurrences long, part int"
LENGTHS = "doc_id string, doc_terms long"


def _part(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(PARTS)).cast("int")


def add_batch(writes: DataFrame, folder: str, batch: int) -> None:
    """Bring a whole batch of index writes into the index; doing it again changes nothing."""
    found = store(document_terms(upsert_documents(writes)), "batch-terms")
    words = found.select("doc_id", F.explode("terms").alias("term")).withColumn("part", _part(F.col("term")))
    # counted where its part is written, so that each part is one file however many tasks there are
    postings = words.repartition("part").groupBy("doc_id", "term", "part").agg(F.count("*").alias("occurrences"))
    write_changes(postings, f"{folder}/postings", batch, ("part",))
    lengths = found.select("doc_id", F.coalesce(F.size("terms"), F.lit(0)).cast("long").alias("doc_terms"))
    # last, so that a stopped batch doesn't count yet
    write_changes(lengths, f"{folder}/lengths", batch)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    """The newest ``batch`` and the length of every document."""
    lengths = read_changes(spark, f"{folder}/lengths", LENGTHS)
    return latest_rows(lengths.withColumn("newest", F.col(BATCH)), ["doc_id"])


def _postings(spark: SparkSession, folder: str, documents: DataFrame) -> DataFrame:
    postings = read_changes(spark, f"{folder}/postings", POSTINGS)
    return postings.join(documents.withColumnRenamed("newest", BATCH), ["doc_id", BATCH])


def read_term_index(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``term``, its ``occurrences`` and ``doc_terms``; a document without terms has one row with NULL."""
    documents = _documents(spark, folder)
    columns = ["doc_id", "term", "occurrences", "doc_terms"]
    silent = documents.filter("doc_terms = 0").select("doc_id", F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("occurrences"), "doc_terms")
    return _postings(spark, folder, documents).select(*columns).unionByName(silent)


def search_term_index(spark: SparkSession, folder: str, queries: list[str]) -> DataFrame:
    """Every document that shares a term with a query, scored as :func:`~metaharvest.operators.ranking.rank_documents` does."""
    documents = _documents(spark, folder)
    size = documents.agg(F.count("*").alias("docs"), F.avg("doc_terms").alias("mean")).first()
    asked = asked_terms(spark, queries)
    parts = [r.part for r in asked.select(_part(F.col("term")).alias("part")).distinct().collect()]
    found = _postings(spark, folder, documents).filter(F.col("part").isin(parts)).join(F.broadcast(asked.select("term").distinct()), "term")
    rows = found.select("term", "doc_id", F.col("occurrences").alias("times"), F.col("doc_terms").alias("length"))
    return score_matches(rows, asked, size.docs, size.mean)
