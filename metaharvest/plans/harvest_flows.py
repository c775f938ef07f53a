"""The harvest flows: portal list -> recorded calls -> failure isolation ->
staging and catalog loads, and the search index.

Exactly-once loads. The flattened batch of every run is landed once under
the job's work folder. Staging and catalog tables are partitioned by
``run_id``; each run's batch is written with dynamic partition overwrite,
which replaces that run's partition instead of adding to it, and a ledger
records the committed runs. A restart skips committed runs, and a run that
was interrupted after a partial write is written again: no batch is ever
appended twice and none is lost.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from metaharvest.operators import flatten, harvest, promote, search
from metaharvest.plans.change_log import latest_rows, read_changes, write_changes
from metaharvest.plans.search_index import send_bulk
from metaharvest.schemas import CATALOG, CATALOG_COLUMNS, DOCUMENT, DOCUMENT_FIELDS, STAGING, STAGING_COLUMNS
from metaharvest.sources import live
from metaharvest.sources.calls import land_parsed_calls
from metaharvest.sources.lines import lines_under
from metaharvest.workspace import store

BATCH_KEYS = ["run_id", "call_id"]


class HarvestStopped(RuntimeError):
    """Raised when a load is stopped on purpose after a number of batch writes."""


HARVEST_LISTS = "lists/harvest-"


def harvest_portals(source_lines: DataFrame, prefix: str | None = HARVEST_LISTS) -> DataFrame:
    """Portal lines of the harvest lists, exactly as written.

    ``prefix`` selects the list files by path; ``None`` takes every line given.
    """
    lines = source_lines if prefix is None else lines_under(source_lines, prefix)
    return lines.select("path", "line_no", F.col("line").alias("portal_url"))


def replay_calls(portals: DataFrame, api_calls: DataFrame) -> DataFrame:
    """Recorded calls of the listed portals (exact match of the list line)."""
    return api_calls.join(portals.select("portal_url").distinct(), "portal_url", "left_semi")


def kept_records(
    portals: DataFrame | None, api_calls: DataFrame, limit: int | None
) -> tuple[DataFrame, DataFrame]:
    """Fetches kept by failure isolation (for the listed portals), and failures."""
    calls = api_calls if portals is None else replay_calls(portals, api_calls)
    return harvest.isolate_portal_failures(land_parsed_calls(calls), limit)


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_run_partitioned_table(
    spark: SparkSession, name: str, schema: StructType, location: str
) -> None:
    """Create ``name`` (the columns of ``schema`` plus partition ``run_id``) if absent."""
    if spark.catalog.tableExists(name):
        return
    spark.sql(
        f"CREATE TABLE {name} ({_ddl(schema)}, run_id BIGINT) USING parquet "
        f"PARTITIONED BY (run_id) LOCATION '{location}'"
    )


def write_run_partition(df: DataFrame, name: str, run_id: int) -> None:
    """Replace partition ``run_id`` of ``name`` with ``df`` (idempotent per run).

    A static partition overwrite touches only that run's folder, without any
    session setting.
    """
    view = f"_batch_{abs(hash((name, run_id))) % 10**12}"
    df.createOrReplaceTempView(view)
    try:
        cols = ", ".join(f"`{c}`" for c in df.columns if c != "run_id")
        df.sparkSession.sql(
            f"INSERT OVERWRITE TABLE {name} PARTITION (run_id = {int(run_id)}) "
            f"SELECT {cols} FROM {view}"
        )
    finally:
        df.sparkSession.catalog.dropTempView(view)


@dataclass
class LoadTables:
    """Names of the staging and catalog tables and the load's work folder."""

    staging: str
    catalog: str
    work: str

    @property
    def batches(self) -> str:
        return f"{self.work}/batches"

    @property
    def ledger(self) -> str:
        return f"{self.work}/ledger"

    def create(self, spark: SparkSession) -> None:
        create_run_partitioned_table(spark, self.staging, STAGING, f"{self.work}/staging")
        create_run_partitioned_table(spark, self.catalog, CATALOG, f"{self.work}/catalog")


LEDGER = StructType([StructField("run_id", LongType())])


def committed_runs(spark: SparkSession, tables: LoadTables) -> set[int]:
    """Runs recorded in the ledger (empty before the first commit)."""
    try:
        rows = spark.read.schema(LEDGER).parquet(tables.ledger).collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()
    return {r.run_id for r in rows}


def land_batches(batches: DataFrame, tables: LoadTables) -> DataFrame:
    """Land the batches of uncommitted runs, partitioned by run.

    Committed runs keep the batch they were loaded from (dynamic partition
    overwrite leaves their folders alone); an uncommitted run's batch is
    replaced, so landing again is idempotent.
    """
    spark = batches.sparkSession
    done = sorted(committed_runs(spark, tables))
    if done:
        batches = batches.filter(~F.col("run_id").isin(done))
    (
        batches.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(tables.batches)
    )
    return spark.read.schema(batches.schema).parquet(tables.batches)


def load_batches(
    spark: SparkSession,
    landed: DataFrame,
    tables: LoadTables,
    promote_fn=promote.promote_staging,
    stop_after: int | None = None,
) -> None:
    """Write each uncommitted run's batch to staging and catalog, then commit it.

    Runs are processed one batch at a time in run order (the driver only
    holds the list of run ids). ``stop_after`` raises :class:`HarvestStopped`
    after that many table writes, to exercise restarts.
    """
    done = committed_runs(spark, tables)
    runs = sorted(r.run_id for r in landed.select("run_id").distinct().collect())
    writes = 0
    for run in runs:
        if run in done:
            continue
        batch = landed.filter(F.col("run_id") == run)
        steps = (
            (tables.staging, batch.select(*STAGING_COLUMNS, "run_id")),
            (tables.catalog, promote_fn(batch, ["run_id"]).select(*CATALOG_COLUMNS, "run_id")),
        )
        for target, rows in steps:
            if stop_after is not None and writes >= stop_after:
                raise HarvestStopped(f"stopped after {writes} batch writes")
            write_run_partition(rows, target, run)
            writes += 1
        spark.createDataFrame([(run,)], LEDGER).write.mode("append").parquet(tables.ledger)


def committed_rows(
    spark: SparkSession, landed: DataFrame, tables: LoadTables, promote_fn=promote.promote_staging
) -> DataFrame:
    """Catalog rows of the committed runs with ``run_id`` and ``call_id``."""
    done = sorted(committed_runs(spark, tables))
    rows = landed.filter(F.col("run_id").isin(done)).withColumn("run_id", F.col("run_id").cast("bigint"))
    return promote_fn(rows, BATCH_KEYS)


def _load(
    spark: SparkSession,
    kept: DataFrame,
    flatten_fn,
    tables: LoadTables,
    stop_after: int | None,
) -> DataFrame:
    batches = flatten_fn(kept, keep=BATCH_KEYS)
    tables.create(spark)
    landed = land_batches(batches, tables)
    load_batches(spark, landed, tables, stop_after=stop_after)
    return committed_rows(spark, landed, tables)


def harvest_catalog_load(
    spark: SparkSession,
    source_lines: DataFrame,
    api_calls: DataFrame,
    tables: LoadTables,
    limit: int | None = 1,
    stop_after: int | None = None,
    list_prefix: str | None = HARVEST_LISTS,
) -> tuple[DataFrame, DataFrame]:
    """Many-portal load; returns (appended catalog rows, portal failures).

    Portals come from the harvest lists, calls are replayed from the
    landing table, each portal keeps its first ``limit`` records before
    any failure, batches are flattened with full cleaning and the id filter.
    """
    kept, failures = kept_records(harvest_portals(source_lines, list_prefix), api_calls, limit)
    return _load(spark, kept, flatten.flatten_dataset, tables, stop_after), failures


def live_harvest_catalog_load(
    spark: SparkSession,
    source_lines: DataFrame,
    tables: LoadTables,
    run_id: int,
    transport=None,
    limit: int | None = 1,
    page_limit: int = 1000,
    list_prefix: str | None = HARVEST_LISTS,
) -> tuple[DataFrame, DataFrame]:
    """Harvest the listed portals over HTTP, land the responses, then load them.

    The responses are landed under the load's work folder with the columns of
    the recorded-calls table, so the load that follows is exactly the replayed
    one. A restart asks only for responses that have not landed.
    """
    api = live.PortalApi(transport) if transport else live.PortalApi()
    portals = harvest_portals(source_lines, list_prefix).withColumn("run_id", F.lit(run_id).cast("long"))
    responses = live.harvest_portals(portals, api, f"{tables.work}/responses", page_limit, limit)
    return harvest_catalog_load(spark, source_lines, responses, tables, limit, list_prefix=list_prefix)


def resume_harvest_catalog_load(
    spark: SparkSession,
    source_lines: DataFrame,
    api_calls: DataFrame,
    tables: LoadTables,
    limit: int | None = 1,
    stops: list[int] | None = None,
) -> DataFrame:
    """Run the load, stopping after each count in ``stops``, restarting until done."""
    for stop in list(stops or []) + [None]:
        try:
            rows, _ = harvest_catalog_load(spark, source_lines, api_calls, tables, limit, stop)
            if stop is None:
                return rows
        except HarvestStopped:
            continue
    raise AssertionError("unreachable")


def harvest_single_portal_load(
    spark: SparkSession,
    api_calls: DataFrame,
    portal_url: str,
    tables: LoadTables,
    limit: int = 5,
) -> DataFrame:
    """One-portal load: first ``limit`` records, light cleaning, no id filter."""
    calls = api_calls.filter(F.col("portal_url") == portal_url)
    kept, _ = kept_records(None, calls, limit)
    return _load(spark, kept, flatten.flatten_single_portal, tables, None)


def insert_staging_into_catalog(
    spark: SparkSession, staging: DataFrame, catalog_table: str, location: str
) -> DataFrame:
    """Guarded promotion of the whole staging table, appended to the catalog.

    Staging is not cleared, so running the job again appends the rows again.
    """
    from metaharvest.plans.tables import append_catalog

    batch = promote.promote_staging_guarded(staging)
    append_catalog(spark, batch, catalog_table, location)
    return batch


def harvest_into_tables(
    spark: SparkSession,
    source_lines: DataFrame,
    api_calls: DataFrame,
    staging: tuple[str, str],
    catalog: tuple[str, str],
    limit: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Many-portal load that appends to tables already in use; (catalog table, portal failures).

    ``staging`` and ``catalog`` are each a table's name and the folder it gets if
    it doesn't exist yet. Existing rows stay as they are and nothing is
    deduplicated, so loading the same calls again appends them again. Both tables
    get the same batch, which is computed once.
    """
    from metaharvest.plans.tables import append_catalog, append_staging

    kept, failures = kept_records(harvest_portals(source_lines), api_calls, limit)
    batch = store(flatten.flatten_dataset(kept).select(*STAGING_COLUMNS), "harvest-batch")
    append_staging(spark, batch, *staging)
    return append_catalog(spark, promote.promote_staging(batch), *catalog), failures


# ---- search index ---------------------------------------------------------------

INDEX_KEYS = ["doc_id", "run_id", "call_id", "fetched_at"]


def upsert_index(spark: SparkSession, incoming: DataFrame, index_dir: str) -> DataFrame:
    """Add ``incoming`` documents to the index stored at ``index_dir``; the index afterwards.

    The documents of a run are one batch of the index's change log: repeating a
    run replaces its own documents, and nothing else is read or rewritten.
    """
    write_changes(incoming, index_dir, F.col("run_id"))
    return read_index(spark, index_dir)


def read_index(spark: SparkSession, index_dir: str) -> DataFrame:
    """The current index: the latest document per id (by ``fetched_at``, then ``call_id``).

    Documents without an id replace none, and each keeps its row.
    """
    documents = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in DOCUMENT.fields)
    log = read_changes(spark, index_dir, f"doc_id string, run_id long, call_id long, fetched_at timestamp, {documents}")
    return latest_rows(log, ["doc_id"], ["fetched_at", "call_id"], apart="call_id")


def documents_of(kept: DataFrame) -> DataFrame:
    """Search documents of kept fetches with their run, call and fetch time."""
    return search.to_search_documents(kept, ("run_id", "fetched_at")).select(*INDEX_KEYS, *DOCUMENT_FIELDS)


def harvest_search_index(
    spark: SparkSession,
    source_lines: DataFrame,
    api_calls: DataFrame,
    index_dir: str,
    limit: int | None = 1,
) -> DataFrame:
    """Whole indexing job: the index after all runs, one row per document id."""
    kept, _ = kept_records(harvest_portals(source_lines), api_calls, limit)
    index = upsert_index(spark, documents_of(kept), index_dir)
    return index.select("doc_id", "run_id", "call_id", *DOCUMENT_FIELDS)


def harvest_to_catalog_and_index(
    spark: SparkSession,
    source_lines: DataFrame,
    api_calls: DataFrame,
    tables: LoadTables,
    index_dir: str,
    limit: int | None = 1,
) -> tuple[DataFrame, DataFrame]:
    """Harvest once and feed both sinks; returns (kept calls, portal failures).

    The kept fetches are landed once under the work folder; the catalog load
    and the index merge both read that landing, so the calls are replayed
    (or fetched) a single time.
    """
    kept, failures = kept_records(harvest_portals(source_lines), api_calls, limit)
    landing = f"{tables.work}/kept"
    kept.write.mode("overwrite").parquet(landing)
    landed = spark.read.parquet(landing)
    _load(spark, landed, flatten.flatten_dataset, tables, None)
    upsert_index(spark, documents_of(landed), index_dir)
    out = landed.select(
        "call_id",
        "run_id",
        F.col("dataset.id").alias("doc_id"),
        F.coalesce(F.col("dataset.id").contains("-"), F.lit(False)).alias("to_catalog"),
    )
    return out, failures


def live_harvest_search_index(
    portals: DataFrame, api: live.PortalApi, send: Callable[[str], str], work: str, **paging
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Harvest portals live into a search index; (index, portal failures, rejected documents).

    ``portals`` has ``run_id`` and ``portal_url``; ``send`` posts a bulk request
    (see :func:`~metaharvest.plans.search_index.send_bulk`). Responses and the
    index's own record of its documents are kept in folder ``work``. A repeated
    job calls no portal again and leaves the index as it is.
    """
    spark = portals.sparkSession
    responses = live.harvest_portals(portals, api, f"{work}/responses", **paging)
    kept, failures = kept_records(None, responses, None)
    documents = store(documents_of(kept), "live-documents")
    newest = latest_rows(documents.withColumn("of", F.col("call_id")), ["doc_id"], ["fetched_at", "of"], apart="call_id")
    rejected = send_bulk(newest, send)
    refused = F.broadcast(rejected.select("doc_id").distinct()) if rejected.limit(1).count() else None
    accepted = documents if refused is None else documents.join(refused, "doc_id", "left_anti")
    index = upsert_index(spark, accepted, f"{work}/index")
    return index.select("doc_id", "run_id", "call_id", *DOCUMENT_FIELDS), failures, rejected


def live_single_portal_load(
    portals: DataFrame, api: live.PortalApi, staging: tuple[str, str], catalog: tuple[str, str], work: str, **paging
) -> tuple[DataFrame, DataFrame]:
    """Harvest one portal live and append it to tables in use; (appended catalog rows, portal failures).

    ``portals`` has the portal's ``portal_url`` and the ``run_id`` of each
    harvest. Records are cleaned lightly and need no hyphen in their id.
    ``staging`` and ``catalog`` are as in :func:`harvest_into_tables`.
    """
    from metaharvest.plans.tables import append_catalog, append_staging

    spark = portals.sparkSession
    responses = live.harvest_portals(portals, api, f"{work}/responses", **paging)
    kept, failures = kept_records(None, responses, None)
    batch = store(flatten.flatten_single_portal(kept, keep=BATCH_KEYS), "portal-batch")
    promoted = promote.promote_staging(batch, BATCH_KEYS)
    append_staging(spark, batch, *staging)
    append_catalog(spark, promoted, *catalog)
    return promoted, failures
