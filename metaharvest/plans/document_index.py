"""The search index as a log of document writes, and keeping it in line with the portals.

A write replaces the whole earlier document of its id; a deletion is a write
too. What the index holds is the latest write of each id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaharvest.operators.current import current_portal_catalog, newest_whole_runs
from metaharvest.operators.search import document_json, to_search_documents
from metaharvest.plans.change_log import BATCH, latest_rows, read_changes, write_changes
from metaharvest.schemas import DOCUMENT, DOCUMENT_FIELDS
from metaharvest.sources.calls import SHOW, parse_records
from metaharvest.sources.replies import read_records
from metaharvest.workspace import store

WRITES = "doc_id string, line_no int, pos int, write_id long, source string, deleted boolean"
ORDER = [BATCH, "line_no", "pos", "write_id"]


def log_writes(writes: DataFrame, folder: str) -> None:
    """Add whole batches of index writes (``batch_id``, ``line_no``, ``pos``, ``write_id``, ``doc_id``, ``source``)."""
    rows = writes.select(F.col("batch_id").alias(BATCH), "doc_id", "line_no", "pos", "write_id", "source", F.lit(False).alias("deleted"))
    write_changes(rows, folder, F.col(BATCH))


def indexed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id`` and JSON ``source`` of every document in the index."""
    latest = latest_rows(read_changes(spark, folder, WRITES), ["doc_id"], ORDER)
    return latest.filter(~F.col("deleted")).select("doc_id", "source")


def wanted_documents(calls: DataFrame) -> DataFrame:
    """``doc_id``, ``call_id`` and the fields of the document that each current record should have.

    Several records with one id: the one of the greatest call counts.
    """
    current = current_portal_catalog(calls).filter(F.col("id").isNotNull())
    chosen = current.groupBy(F.col("id").alias("key")).agg(F.max("call_id").alias("call_id"))
    records = parse_records(calls.filter(F.col("action") == SHOW).dropDuplicates(["call_id"]).join(chosen, "call_id", "left_semi"))
    return to_search_documents(records).join(chosen, "call_id").select(F.col("key").alias("doc_id"), "call_id", *DOCUMENT_FIELDS)


def withdrawn_ids(calls: DataFrame) -> DataFrame:
    """``doc_id`` of records that were offered once, by portals whose present listing is known."""
    offered = read_records(calls.filter(F.col("action") == SHOW), ["call_id", "portal_url"]).filter(F.col("id").isNotNull())
    known = newest_whole_runs(calls).select("portal_url", F.lit(True).alias("known"))
    by_id = offered.select(F.col("id").alias("doc_id"), "portal_url").distinct().join(known, "portal_url", "left")
    return by_id.groupBy("doc_id").agg(F.bool_and(F.coalesce("known", F.lit(False))).alias("known")).filter("known").select("doc_id")


def index_changes(index: DataFrame, calls: DataFrame) -> DataFrame:
    """What must change for ``index`` to hold the portals' current records.

    One row per ``doc_id`` with ``action`` (``add``, ``replace`` or
    ``delete``), the record's ``call_id`` and the new ``source``. Documents are
    compared by value: the order of JSON keys doesn't matter and a missing field
    is NULL. Documents that no portal is known to have withdrawn stay.
    """

    documents = wanted_documents(calls)
    wanted = documents.select(
        "doc_id", "call_id", F.struct(*DOCUMENT_FIELDS).cast(DOCUMENT).alias("wanted"), document_json(documents).alias("source")
    )
    stored = index.select("doc_id", F.from_json("source", DOCUMENT).alias("stored"), F.lit(True).alias("indexed"))
    gone = withdrawn_ids(calls).withColumn("gone", F.lit(True))
    both = stored.join(wanted, "doc_id", "full").join(gone, "doc_id", "left")
    action = (
        F.when(F.col("indexed").isNull(), "add")
        .when(F.col("call_id").isNull(), F.when(F.col("gone"), "delete"))
        .when(~F.col("stored").eqNullSafe(F.col("wanted")), "replace")
    )
    return both.select("doc_id", action.alias("action"), "call_id", "source").filter("action IS NOT NULL")


def sync_search_index(spark: SparkSession, folder: str, calls: DataFrame) -> DataFrame:
    """Bring the index in ``folder`` in line with the portals; the changes made.

    A repeated job finds nothing to change. One that stopped before its batch
    was written has changed nothing.
    """
    changes = store(index_changes(indexed_documents(spark, folder), calls), "index-changes")
    last = read_changes(spark, folder, WRITES).agg(F.max(BATCH)).first()[0]
    nothing = F.lit(0)
    rows = changes.select(
        "doc_id", nothing.alias("line_no"), nothing.alias("pos"), nothing.cast("long").alias("write_id"),
        "source", (F.col("action") == "delete").alias("deleted"),
    )
    write_changes(rows, folder, (last or 0) + 1)
    return changes.select("doc_id", "action", "call_id")
