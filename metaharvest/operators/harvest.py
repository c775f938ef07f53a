"""Failure isolation over recorded harvests.

A harvest of one portal in one run lists dataset names, then fetches each
dataset in listing order. The first failure ends that portal: records
fetched before it are kept, later ones are skipped, other portals go on.
A failed listing keeps nothing for that portal.

Plan shape: show calls are hash-partitioned once on (run, portal, name) and
deduplicated inside that partitioning, so the join with the listing needs no
second exchange. The per-portal cut-offs are small aggregates (one row per
portal-run) that AQE broadcasts when they are small and skew-splits when a
portal is hot, so the big side is never regrouped by portal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaharvest.sources.calls import LIST, PORTAL_RUN, SHOW, dedupe_calls, list_dataset_names
from metaharvest.workspace import store

SHOW_KEY = PORTAL_RUN + ["dataset_name"]


def _positioned_shows(parsed: DataFrame, limit: int | None = None) -> DataFrame:
    """Show calls (one per call_id) with the listing position of their name.

    With ``limit``, only calls of names below that position. Those names are
    stored first: Spark then knows how few they are and shuffles no other record.
    """
    shows, listing, how = parsed.filter(F.col("action") == SHOW), list_dataset_names(parsed, limit), "left"
    if limit is not None:
        listing, how = store(listing, "first-names"), "inner"
        shows = shows.join(listing.select(*SHOW_KEY), SHOW_KEY, "left_semi")
    shows = shows.repartition(*SHOW_KEY).dropDuplicates(SHOW_KEY + ["call_id"])
    return shows.join(listing, SHOW_KEY, how)


def _failed_lists(parsed: DataFrame) -> DataFrame:
    return (
        parsed.filter((F.col("action") == LIST) & ~F.col("good"))
        .groupBy(*PORTAL_RUN)
        .agg(
            F.min_by(
                F.struct("call_id", "status", "error"), F.struct("page_offset", "call_id")
            ).alias("first")
        )
    )


def isolate_portal_failures(
    parsed: DataFrame, limit: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Kept dataset fetches and the portal failures, from parsed calls.

    ``parsed`` is the output of :func:`~metaharvest.sources.calls.parse_calls`
    (replayed rows allowed). For each (run, portal): a failed list call keeps
    nothing; otherwise ``f`` is the smallest position below ``limit`` of a
    failed fetch of a listed name, and good fetches of names with
    ``pos < min(limit, f)`` are kept.

    Returns ``(kept, failures)``: ``kept`` has ``run_id, portal_url, pos,
    call_id, dataset_name`` plus the parsed call columns (``dataset``,
    ``fetched_at``); ``failures`` is :func:`portal_failures` over the same
    input with the same limit.
    """
    shows = _positioned_shows(parsed, limit)
    kept = _kept_shows(shows, parsed)
    return kept, portal_failures(parsed, kept=kept, shows=shows if limit is None else None)


def _kept_shows(shows: DataFrame, parsed: DataFrame) -> DataFrame:
    """The good ones of ``shows`` that come before the first failure of their portal-run."""
    listed = F.col("pos").isNotNull()
    first_fail = (
        shows.filter(listed & ~F.col("good"))
        .groupBy(*PORTAL_RUN)
        .agg(F.min("pos").alias("cutoff"))
    )
    return (
        shows.filter(listed & F.col("good"))
        .join(first_fail, PORTAL_RUN, "left")
        .filter(F.col("cutoff").isNull() | (F.col("pos") < F.col("cutoff")))
        .join(_failed_lists(parsed).select(*PORTAL_RUN), PORTAL_RUN, "left_anti")
        .drop("cutoff")
    )


def portal_failures(
    parsed: DataFrame, kept: DataFrame | None = None, shows: DataFrame | None = None
) -> DataFrame:
    """Per (run, portal) with a failed call: the call that ended the harvest.

    A failed list call wins (smallest ``page_offset``, then ``call_id``, with
    ``pos`` NULL); otherwise the failed fetch with the smallest listing
    position, then ``call_id``. ``dropped`` counts good fetches that failure
    isolation (without a limit) does not keep.
    """
    if shows is None:
        shows = _positioned_shows(parsed)
    if kept is None:
        # read three times below, so matched with the listing and stored once, without the records
        shows = store(shows.select(*PORTAL_RUN, "pos", "call_id", "status", "error", "good"), "positioned-fetches")
        kept = _kept_shows(shows, parsed)
    list_fail = _failed_lists(parsed).select(
        *PORTAL_RUN,
        F.lit(LIST).alias("action"),
        F.lit(None).cast("int").alias("pos"),
        "first.call_id",
        "first.status",
        "first.error",
    )
    failed_show = ~F.col("good")
    show_stats = shows.groupBy(*PORTAL_RUN).agg(
        F.min_by(
            F.when(failed_show, F.struct("pos", "call_id", "status", "error")),
            F.when(failed_show, F.struct(F.col("pos").isNull(), "pos", "call_id")),
        ).alias("first"),
        F.count_if(F.col("good")).alias("good_shows"),
    )
    kept_counts = kept.groupBy(*PORTAL_RUN).agg(F.count("*").alias("kept"))
    show_fail = show_stats.filter(F.col("first").isNotNull()).select(
        *PORTAL_RUN,
        F.lit(SHOW).alias("action"),
        "first.pos",
        "first.call_id",
        "first.status",
        "first.error",
    )
    failed = list_fail.unionByName(
        show_fail.join(list_fail.select(*PORTAL_RUN), PORTAL_RUN, "left_anti")
    )
    return (
        failed.join(show_stats.select(*PORTAL_RUN, "good_shows"), PORTAL_RUN, "left")
        .join(kept_counts, PORTAL_RUN, "left")
        .select(
            *PORTAL_RUN,
            "action",
            F.col("pos").cast("int").alias("pos"),
            "call_id",
            "status",
            "error",
            (F.coalesce("good_shows", F.lit(0)) - F.coalesce("kept", F.lit(0)))
            .cast("bigint")
            .alias("dropped"),
        )
    )


def portal_harvest_summary(parsed: DataFrame) -> DataFrame:
    """Per (run, portal): calls by action, names listed, good and failed calls, kept."""
    calls = dedupe_calls(parsed)
    per_call = calls.groupBy(*PORTAL_RUN).agg(
        F.count_if(F.col("action") == LIST).alias("list_calls"),
        F.count_if(F.col("action") == SHOW).alias("show_calls"),
        F.count_if((F.col("action") == SHOW) & F.col("good")).alias("good_shows"),
        F.count_if(~F.col("good")).alias("failed_calls"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
    )
    listed = list_dataset_names(parsed).groupBy(*PORTAL_RUN).agg(F.count("*").alias("listed"))
    kept, _ = isolate_portal_failures(parsed)
    kept_counts = kept.groupBy(*PORTAL_RUN).agg(F.count("*").alias("kept"))
    return per_call.join(listed, PORTAL_RUN, "left").join(kept_counts, PORTAL_RUN, "left").select(
        *PORTAL_RUN,
        F.col("list_calls").cast("bigint"),
        F.col("show_calls").cast("bigint"),
        F.coalesce("listed", F.lit(0)).cast("bigint").alias("listed"),
        F.col("good_shows").cast("bigint"),
        F.col("failed_calls").cast("bigint"),
        F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"),
        "first_at",
        "last_at",
    )


def limit_per_portal(kept: DataFrame, limit: int, offset: int = 0) -> DataFrame:
    """The kept fetches at listing positions ``offset <= pos < offset + limit``."""
    return kept.filter((F.col("pos") >= offset) & (F.col("pos") < offset + limit))


def portal_availability(parsed: DataFrame) -> DataFrame:
    """Per portal across runs: how often its harvest worked.

    ``runs`` (runs with any call), ``dead_runs`` (a failed list call),
    ``cut_runs`` (listing fine, a fetch failed), ``clean_runs`` (no failed
    call), ``kept`` (fetches kept over all runs) and ``last_clean_run``.
    Built from the per-run summary and failure report, which hold one row
    per portal-run, so the final grouping is small.
    """
    summary = portal_harvest_summary(parsed)
    failures = portal_failures(parsed).select(*PORTAL_RUN, "action")
    runs = summary.join(failures, PORTAL_RUN, "left")
    return runs.groupBy("portal_url").agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("action") == LIST).alias("dead_runs"),
        F.count_if(F.col("action") == SHOW).alias("cut_runs"),
        F.count_if(F.col("action").isNull()).alias("clean_runs"),
        F.sum("kept").cast("bigint").alias("kept"),
        F.max(F.when(F.col("action").isNull(), F.col("run_id"))).alias("last_clean_run"),
    )
