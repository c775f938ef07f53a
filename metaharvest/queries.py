"""Named jobs over a folder of input tables.

Each function takes ``(spark, folder)``, reads the tables it needs from
``<folder>/<table>.parquet`` and returns the job's result DataFrame without
running it. They are thin compositions of the operators in
:mod:`metaharvest.operators`, :mod:`metaharvest.sources` and
:mod:`metaharvest.plans`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaharvest.operators import analytics, harvest
from metaharvest.sources import calls as calls_src
from metaharvest.sources import lines as lines_src
from metaharvest.sources.tables import load_table
from metaharvest.workspace import scratch_dir, unique_table_name

SEARCHES = ["air quality", "road works budget", "población"]


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "dataset_catalog")


def _parsed_calls(spark: SparkSession, folder: str) -> DataFrame:
    return calls_src.land_parsed_calls(load_table(spark, folder, "api_calls"))


def _kept_records(spark: SparkSession, folder: str, limit: int | None = None) -> DataFrame:
    kept, _ = harvest.isolate_portal_failures(_parsed_calls(spark, folder), limit)
    return kept


# ---- catalog analytics -------------------------------------------------------


def count_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Resource entries per country of their URL's last host label."""
    return analytics.count_by_country(_catalog(spark, folder))


def count_by_format(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows offering each format."""
    return analytics.count_by_format(_catalog(spark, folder))


def count_by_author(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows per author."""
    return analytics.count_by_author(_catalog(spark, folder))


def count_by_license(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows per license title."""
    return analytics.count_by_license(_catalog(spark, folder))


def count_by_organization(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows per organization."""
    return analytics.count_by_organization(_catalog(spark, folder))


def count_by_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows carrying each tag."""
    return analytics.count_by_tag(_catalog(spark, folder))


def count_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows carrying each group."""
    return analytics.count_by_group(_catalog(spark, folder))


def count_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """Resource entries per URL host."""
    return analytics.count_by_host(_catalog(spark, folder))


def count_by_first_format(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows under the first format of their resources."""
    return analytics.count_by_first_format(_catalog(spark, folder))


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Number of catalog rows."""
    return analytics.count_rows(_catalog(spark, folder))


def format_country_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Resource entries per (format, country)."""
    return analytics.format_country_matrix(_catalog(spark, folder))


def url_country_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Per resource entry: id, format, URL, host and country."""
    return analytics.url_country_lookup(_catalog(spark, folder))


def unresolvable_resource_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Resource entries without an http(s) host."""
    return analytics.unresolvable_resource_urls(_catalog(spark, folder))


def approx_distinct_hosts_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct hosts per country."""
    return analytics.approx_distinct_hosts_by_country(_catalog(spark, folder))


def first_resource_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog row, its first format and first ``format=URL`` entry."""
    return analytics.first_resource_pairs(_catalog(spark, folder))


def preview_country_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty largest country counts."""
    return analytics.preview(analytics.count_by_country(_catalog(spark, folder)), 20)


# ---- harvest -----------------------------------------------------------------


def isolate_portal_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Fetches kept before each portal's first failure (no limit)."""
    return _kept_records(spark, folder).select(
        "run_id", "portal_url", "pos", "call_id", "dataset_name"
    )


def portal_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and portal, the call that ended its harvest."""
    return harvest.portal_failures(_parsed_calls(spark, folder))


def portal_harvest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and portal: listed, fetched, failed and kept counts."""
    return harvest.portal_harvest_summary(_parsed_calls(spark, folder))


def portal_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Per portal across runs: dead, cut and clean harvests and records kept."""
    return harvest.portal_availability(_parsed_calls(spark, folder))


def paginate_dataset_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Complete dataset listings assembled from list pages."""
    return calls_src.paginate_dataset_lists(_parsed_calls(spark, folder))


# ---- search index --------------------------------------------------------------


# ---- text lines ----------------------------------------------------------------


def filter_link_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Resource-dump lines containing a link."""
    lines = lines_src.lines_under(load_table(spark, folder, "source_lines"), "links/")
    return lines_src.filter_link_lines(lines).select("path", "line_no", "line")


def filter_min_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Resource-dump lines with at least three comma fields."""
    lines = lines_src.lines_under(load_table(spark, folder, "source_lines"), "links/")
    return lines_src.filter_min_fields(lines, 3).select("path", "line_no", "line")


def read_portal_list(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the portal list files, as written."""
    lines = lines_src.lines_under(load_table(spark, folder, "source_lines"), "lists/")
    return lines.select("path", "line_no", F.col("line").alias("portal_url"))


def distinct_portals(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct portal lines with the first place each appears and its copies."""
    from metaharvest.sources.portals import distinct_portals as distinct

    return distinct(load_table(spark, folder, "source_lines"))


# ---- catalog hygiene -------------------------------------------------------------


def dedupe_catalog_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows collapsed into classes of identical copies."""
    from metaharvest.operators.quality import dedupe_catalog_copies as dedupe

    return dedupe(_catalog(spark, folder))


def duplicate_catalog_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids on several catalog rows, with their number of distinct versions."""
    from metaharvest.operators.quality import duplicate_catalog_ids as dupes

    return dupes(_catalog(spark, folder))


def mirror_dataset_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog records grouped by shared resource URLs (connected components)."""
    from metaharvest.operators.components import mirror_dataset_groups as mirrors

    return mirrors(_catalog(spark, folder))


# ---- dataset versions ------------------------------------------------------------


def latest_dataset_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Latest recorded version of each dataset per portal."""
    from metaharvest.operators.versions import latest_dataset_versions as latest

    return latest(_parsed_calls(spark, folder))


def dataset_changes_between_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Records added, removed or changed between successive harvests."""
    from metaharvest.operators.versions import dataset_changes_between_runs as changes

    return changes(_parsed_calls(spark, folder))


# ---- staging and catalog shapes --------------------------------------------------


def quarantine_invalid_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows with the reason promotion rejects them (NULL when accepted).

    Rejected rows are written to a quarantine folder, accepted ones promoted.
    """
    from metaharvest.plans.quality_jobs import quarantine_invalid_staging as quarantine

    out = scratch_dir(spark, "quarantine")
    rows, promoted = quarantine(spark, load_table(spark, folder, "catalog_staging"), out)
    promoted.write.parquet(f"{out}/promoted")
    return rows


def write_catalog_text(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows written in the delimited text layout; the written lines."""
    from metaharvest.plans import text_layout

    out = scratch_dir(spark, "catalog-text")
    text_layout.write_catalog_text(_catalog(spark, folder), out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def read_catalog_text(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows scanned back from the delimited text layout."""
    from metaharvest.plans import text_layout

    out = scratch_dir(spark, "catalog-text")
    text_layout.write_catalog_text(_catalog(spark, folder), out)
    return text_layout.read_catalog_text(spark, out)


def export_format_report(spark: SparkSession, folder: str) -> DataFrame:
    """Headerless ``format,count`` report written as text."""
    from metaharvest.plans import reports

    return reports.export_format_report(spark, _catalog(spark, folder), scratch_dir(spark, "formats"))


def export_author_report(spark: SparkSession, folder: str) -> DataFrame:
    """``Key: author, Value: count`` report written as text."""
    from metaharvest.plans import reports

    return reports.export_author_report(spark, _catalog(spark, folder), scratch_dir(spark, "authors"))


def catalog_country_report(spark: SparkSession, folder: str) -> DataFrame:
    """The analytics job: format counts, then entries per country (first 20 printed)."""
    from metaharvest.plans import reports

    _, countries = reports.catalog_country_report(_catalog(spark, folder))
    return countries


# ---- delimited tables ------------------------------------------------------------


def _first_path(source_lines: DataFrame, prefix: str) -> str:
    row = lines_src.lines_under(source_lines, prefix).agg(F.min("path").alias("p")).first()
    return row.p


def load_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """All ``loads/`` lines parsed into a (name, buyer, units) table, replacing it."""
    from metaharvest.plans import delimited_jobs

    lines = lines_src.lines_under(load_table(spark, folder, "source_lines"), "loads/")
    return delimited_jobs.load_delimited(spark, lines, scratch_dir(spark, "units"))


def delimited_table_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Recreate, describe, load one file and read the delimited table back."""
    from metaharvest.plans import delimited_jobs

    source = load_table(spark, folder, "source_lines")
    path = _first_path(source, "loads/")
    lines = source.filter(F.col("path") == path)
    rows, _ = delimited_jobs.delimited_table_roundtrip(spark, lines, scratch_dir(spark, "roundtrip"))
    return rows


def recreate_external_table(spark: SparkSession, folder: str) -> DataFrame:
    """Drop and recreate an external table over a folder of loaded units rows."""
    from metaharvest.plans import delimited_jobs

    lines = lines_src.lines_under(load_table(spark, folder, "source_lines"), "loads/")
    return delimited_jobs.recreate_units_table(spark, lines, scratch_dir(spark, "external"))


def overwrite_table_with_limit(spark: SparkSession, folder: str) -> DataFrame:
    """A table replaced by the first two loaded units rows in sorted order."""
    from metaharvest.plans import delimited_jobs

    lines = lines_src.lines_under(load_table(spark, folder, "source_lines"), "loads/")
    return delimited_jobs.overwrite_with_first_rows(spark, lines, scratch_dir(spark, "limit"), 2)


def resource_link_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of one resource dump that contain a link, written to a text file."""
    from metaharvest.plans import reports

    source = load_table(spark, folder, "source_lines")
    path = _first_path(source, "links/")
    lines = source.filter(F.col("path") == path)
    return reports.resource_link_filter(lines, scratch_dir(spark, "links"))


# ---- listings and landing --------------------------------------------------------


def busiest_portal(api_calls: DataFrame) -> str:
    """The portal with the most recorded calls (ties: smallest URL)."""
    row = (
        api_calls.groupBy("portal_url").count()
        .orderBy(F.col("count").desc(), F.col("portal_url")).first()
    )
    return row.portal_url


def portal_resource_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Resources of up to 1000 records of every candidate portal line."""
    from metaharvest.plans.listing_jobs import portal_resource_listing as listing

    return listing(load_table(spark, folder, "source_lines"), load_table(spark, folder, "api_calls"))


# ---- search index ----------------------------------------------------------------


def harvest_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Whole indexing job with limit 1 per portal."""
    from metaharvest.plans import harvest_flows

    return harvest_flows.harvest_search_index(
        spark, load_table(spark, folder, "source_lines"), load_table(spark, folder, "api_calls"),
        scratch_dir(spark, "index"), limit=1,
    )


# ---- loads -----------------------------------------------------------------------


def _load_tables(spark: SparkSession, label: str):
    from metaharvest.plans.harvest_flows import LoadTables

    return LoadTables(
        staging=unique_table_name(f"{label}_staging"),
        catalog=unique_table_name(f"{label}_catalog"),
        work=scratch_dir(spark, label),
    )


def harvest_catalog_load(spark: SparkSession, folder: str) -> DataFrame:
    """Whole many-portal load with limit 1 per portal."""
    from metaharvest.plans import harvest_flows

    rows, _ = harvest_flows.harvest_catalog_load(
        spark, load_table(spark, folder, "source_lines"), load_table(spark, folder, "api_calls"),
        _load_tables(spark, "load"), limit=1,
    )
    return rows


def resume_interrupted_harvest(spark: SparkSession, folder: str) -> DataFrame:
    """The many-portal load stopped after 1, then 2 more batch writes, then resumed."""
    from metaharvest.plans import harvest_flows

    return harvest_flows.resume_harvest_catalog_load(
        spark, load_table(spark, folder, "source_lines"), load_table(spark, folder, "api_calls"),
        _load_tables(spark, "resume"), limit=1, stops=[1, 2],
    )


def harvest_single_portal_load(spark: SparkSession, folder: str) -> DataFrame:
    """One-portal load (busiest portal, first five records)."""
    from metaharvest.plans import harvest_flows

    calls = load_table(spark, folder, "api_calls")
    return harvest_flows.harvest_single_portal_load(
        spark, calls, busiest_portal(calls), _load_tables(spark, "one_portal"), limit=5
    )


def harvest_to_catalog_and_index(spark: SparkSession, folder: str) -> DataFrame:
    """Harvest once (limit 1) and feed the catalog load and the search index."""
    from metaharvest.plans import harvest_flows

    tables = _load_tables(spark, "both")
    out, _ = harvest_flows.harvest_to_catalog_and_index(
        spark, load_table(spark, folder, "source_lines"), load_table(spark, folder, "api_calls"),
        tables, f"{tables.work}/index", limit=1,
    )
    return out


# ---- streams ---------------------------------------------------------------------


def _stream_of(spark: SparkSession, folder: str, name: str) -> DataFrame:
    from metaharvest.streaming.jobs import read_stream

    # a pattern may match one file or a folder of them; a plain path must be a folder
    return read_stream(spark, f"{folder.rstrip('/')}/{name}.parque[t]")


def stream_dedupe_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded calls read as a stream with replays dropped."""
    from metaharvest.streaming import jobs

    work = scratch_dir(spark, "stream-dedupe")
    jobs.run_to_end(jobs.stream_dedupe_calls(
        _stream_of(spark, folder, "api_calls"), f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out")


def stream_hourly_call_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Calls and failures per portal, action and hour, from a stream."""
    from metaharvest.streaming import jobs

    work = scratch_dir(spark, "stream-hourly")
    jobs.run_to_end(jobs.stream_hourly_call_counts(
        _stream_of(spark, folder, "api_calls"), f"{work}/out", f"{work}/checkpoint"))
    return jobs.read_keyed(spark, f"{work}/out", ["portal_url", "action", "window_start"])


def stream_country_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running entry counts per country over catalog rows read as a stream."""
    from metaharvest.streaming import jobs

    work = scratch_dir(spark, "stream-country")
    jobs.run_to_end(jobs.stream_country_counts(
        _stream_of(spark, folder, "dataset_catalog"), f"{work}/out", f"{work}/checkpoint"))
    return jobs.read_keyed(spark, f"{work}/out", ["country"])


def stream_index_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """The search index maintained from the write log read as a stream."""
    from metaharvest.streaming import jobs

    work = scratch_dir(spark, "stream-index")
    jobs.run_to_end(jobs.stream_index_upserts(
        _stream_of(spark, folder, "index_writes"), f"{work}/out", f"{work}/checkpoint"))
    return jobs.read_keyed(spark, f"{work}/out", ["doc_id"]).select("doc_id", "batch_id", "write_id", "source")


def stream_portal_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Portal failure report maintained from a stream of recorded calls."""
    from metaharvest.streaming import jobs

    work = scratch_dir(spark, "stream-failures")
    jobs.run_to_end(jobs.recompute_touched(
        _stream_of(spark, folder, "api_calls"), f"{work}/landing", f"{work}/out",
        f"{work}/checkpoint", jobs.portal_failures_of, calls_src.parse_outcomes))
    return jobs.read_recomputed(spark, f"{work}/out").select(
        "run_id", "portal_url", "action", "pos", "call_id", "status", "error", "dropped")


def stream_harvest_to_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows appended from a stream of recorded calls, each call once."""
    from metaharvest.schemas import STAGING_COLUMNS
    from metaharvest.streaming import jobs

    work = scratch_dir(spark, "stream-staging")
    jobs.run_to_end(jobs.recompute_touched(
        _stream_of(spark, folder, "api_calls"), f"{work}/landing", f"{work}/out",
        f"{work}/checkpoint", jobs.staging_rows_of))
    return jobs.read_recomputed(spark, f"{work}/out").select("call_id", *STAGING_COLUMNS)


def list_dataset_names(spark: SparkSession, folder: str) -> DataFrame:
    """Dataset names of every good list page, per run and portal, with positions."""
    return calls_src.list_dataset_names(_parsed_calls(spark, folder)).select(
        "run_id", "portal_url", "pos", "dataset_name"
    )


def parse_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed dataset rows of every good fetch (no failure isolation)."""
    parsed = calls_src.parse_records(_parsed_calls(spark, folder))
    return parsed.select(
        "call_id", "run_id", "portal_url", "dataset_name", "fetched_at",
        *[F.col(f"dataset.{c}").alias(c) for c in
          ["id", "name", "title", "author", "license_title", "organization", "groups", "tags", "resources"]],
    ).dropDuplicates(["call_id"])


def sync_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """What the search index needed to match the portals' current records, withdrawn ones removed."""
    from metaharvest.plans import document_index

    index = scratch_dir(spark, "document-index")
    document_index.log_writes(load_table(spark, folder, "index_writes"), index)
    return document_index.sync_search_index(spark, index, load_table(spark, folder, "api_calls"))


def update_term_index(spark: SparkSession, folder: str) -> DataFrame:
    """The stored term index after every batch of index writes has been brought in."""
    from metaharvest.plans import term_index

    index, writes = scratch_dir(spark, "term-index"), load_table(spark, folder, "index_writes")
    for row in writes.select("batch_id").distinct().orderBy("batch_id").collect():
        term_index.add_batch(writes.filter(F.col("batch_id") == row.batch_id), index, row.batch_id)
    return term_index.read_term_index(spark, index)
