"""Streaming versions of the harvest, index and analytics jobs.

Every job keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off. Sinks are idempotent per micro-batch: a
micro-batch replayed after a failure replaces its own output instead of
adding to it.

Running aggregates (counts, latest index writes) add only the keys that a
micro-batch changed to a change log, whose latest row per key counts.

Jobs whose result depends on a whole portal-run (failure reports, staging
rows) parse each micro-batch once, land it in a fixed number of parts, and
recompute only the portal-runs that batch touched, reading just their parts.
Late and replayed rows are therefore handled exactly as in the batch jobs.
The number of files grows with the micro-batches, not with the portals.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metaharvest.functions import country_of_url
from metaharvest.operators import flatten, harvest
from metaharvest.plans.change_log import BATCH, latest_rows, read_changes, write_changes
from metaharvest.sources.calls import PORTAL_RUN, parse_calls, spread_small_input
from metaharvest.workspace import store

# Parts of the landed calls; a portal-run lies in one.
PARTS = 32


def read_stream(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.parquet",
    schema=None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Parquet files in ``folder`` whose names match ``pattern``, as an append-only stream.

    New files landing in the folder are picked up by later micro-batches;
    the schema is taken from the files present when the stream starts.
    """
    schema = schema or spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to consume its input and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_dedupe_calls(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """First row per ``call_id`` (replays dropped, late rows kept) to a Parquet sink.

    No watermark: every call id is remembered in the state store (use the
    RocksDB provider for large streams), because late rows must be kept.
    """
    return (
        stream.dropDuplicates(["call_id"])
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def read_keyed(spark: SparkSession, sink: str, key: list[str]) -> DataFrame:
    """The latest row of each ``key`` that a keyed streaming sink has written."""
    return latest_rows(read_changes(spark, sink), key)


def _keyed_sink(counts: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Log the rows that each micro-batch changed under its number."""
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda batch, epoch: write_changes(batch, sink, epoch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_hourly_call_counts(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Calls and failures per portal, action and UTC hour of ``fetched_at``.

    Replays are removed first. Late rows count in their own hour, so there is
    no watermark; each micro-batch emits only the changed counts, which
    the sink logs.
    """
    calls = parse_calls(stream.dropDuplicates(["call_id"]))
    # window() aligns hours to the epoch, i.e. UTC, whatever the session time zone
    counts = calls.groupBy(
        "portal_url", "action", F.window("fetched_at", "1 hour").start.alias("window_start")
    ).agg(F.count("*").alias("calls"), F.count_if(~F.col("good")).alias("failed"))
    return _keyed_sink(counts, sink, checkpoint)


def stream_country_counts(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Running resource-entry counts per country over catalog rows."""
    urls = stream.select(F.explode(F.map_values("resources")).alias("url"))
    counts = urls.select(country_of_url("url").alias("country")).groupBy("country").count()
    return _keyed_sink(counts, sink, checkpoint)


INDEX_ORDER = ["batch_id", "line_no", "pos", "write_id"]


def stream_index_upserts(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Latest write per ``doc_id`` (by batch, line, position, then write id).

    The state keeps the running latest write of every id; each micro-batch
    emits the ids it changed, which the index logs.
    """
    latest = stream.groupBy("doc_id").agg(
        F.max_by(F.struct("batch_id", "write_id", "source"), F.struct(*INDEX_ORDER)).alias("w")
    ).select("doc_id", "w.*")
    return _keyed_sink(latest, sink, checkpoint)


def recompute_touched(
    stream: DataFrame,
    landing: str,
    sink: str,
    checkpoint: str,
    compute: Callable[[DataFrame], DataFrame],
    parse: Callable[[DataFrame], DataFrame] = parse_calls,
) -> StreamingQuery:
    """Land the calls of every micro-batch and recompute the portal-runs that it touched.

    ``parse`` reads the bodies; ``compute`` maps the landed (parsed) calls of some portal-runs to result rows
    holding ``run_id`` and ``portal_url``. Each micro-batch logs the whole new
    result of its portal-runs, and one marker row (``_row`` false) for each, so a
    result that became empty counts too; readers use :func:`read_recomputed`.
    """
    spark = stream.sparkSession

    def step(batch: DataFrame, epoch: int) -> None:
        # bodies are parsed once, here; recomputations read the compact rows
        parsed = parse(spread_small_input(batch))
        part = F.pmod(F.xxhash64(*PORTAL_RUN), F.lit(PARTS)).cast("int")
        write_changes(parsed.withColumn("part", part), landing, epoch, ("part",))
        landed = read_changes(spark, landing, f"{parsed.schema.toDDL()}, part int")
        touched = store(landed.filter(F.col(BATCH) == epoch).select(*PORTAL_RUN, "part").distinct(), "touched-portals")
        parts = [r.part for r in touched.select("part").distinct().collect()]
        calls = landed.filter(F.col("part").isin(parts)).join(touched, [*PORTAL_RUN, "part"], "left_semi")
        result = compute(calls.drop("part", BATCH)).withColumn("_row", F.lit(True))
        markers = touched.select(*PORTAL_RUN, F.lit(False).alias("_row"))
        write_changes(result.unionByName(markers, allowMissingColumns=True), sink, epoch)

    return (
        stream.writeStream.foreachBatch(step)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_recomputed(spark: SparkSession, sink: str) -> DataFrame:
    """The newest result rows of every portal-run in the log of :func:`recompute_touched`."""
    log = read_changes(spark, sink)
    newest = log.filter(~F.col("_row")).groupBy(*PORTAL_RUN).agg(F.max(BATCH).alias(BATCH))
    return log.filter("_row").join(newest, [*PORTAL_RUN, BATCH], "left_semi").drop("_row", BATCH)


def portal_failures_of(parsed: DataFrame) -> DataFrame:
    """Failure report rows of some portal-runs, from their parsed calls."""
    return harvest.portal_failures(parsed)


def staging_rows_of(parsed: DataFrame) -> DataFrame:
    """Staging rows of some portal-runs, from their parsed calls."""
    kept, _ = harvest.isolate_portal_failures(parsed)
    return flatten.flatten_dataset(kept, keep=["call_id", "run_id", "portal_url"])
