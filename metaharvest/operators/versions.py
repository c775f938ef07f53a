"""Dataset versions across harvest runs: latest version and run-to-run changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metaharvest.operators.search import latest_per_key
from metaharvest.sources.calls import LIST, PORTAL_RUN, SHOW, list_dataset_names


def latest_dataset_versions(parsed: DataFrame) -> DataFrame:
    """Latest good fetch per (portal, dataset id), by ``fetched_at`` then ``call_id``."""
    shows = parsed.filter((F.col("action") == SHOW) & F.col("good") & F.col("dataset.id").isNotNull())
    rows = shows.select(
        "portal_url",
        F.col("dataset.id").alias("id"),
        "run_id",
        "call_id",
        "fetched_at",
        F.col("dataset.name").alias("name"),
        F.col("dataset.title").alias("title"),
        F.coalesce(F.size("dataset.resources"), F.lit(0)).alias("resource_count"),
    )
    # size(NULL) is -1 under the legacy setting and NULL otherwise; both mean none
    rows = rows.withColumn("resource_count", F.greatest("resource_count", F.lit(0)).cast("int"))
    return latest_per_key(rows, ["portal_url", "id"], ["fetched_at", "call_id"])


CONTENT = ["id", "title", "author", "license_title", "organization", "groups", "tags", "resources"]


def dataset_changes_between_runs(parsed: DataFrame) -> DataFrame:
    """Names added, removed or changed between successive harvests of each portal.

    A portal's harvests are its runs with a good list page, in run order;
    each is compared with the previous one. ``changed`` needs a good fetch
    of the name in both runs (greatest ``call_id`` when several) with a
    different id, title, author, license, organization, groups, tags or
    resources.
    """
    harvests = (
        parsed.filter((F.col("action") == LIST) & F.col("good"))
        .select(*PORTAL_RUN).distinct()
    )
    prev = harvests.withColumn(
        "prev_run", F.lag("run_id").over(Window.partitionBy("portal_url").orderBy("run_id"))
    ).filter(F.col("prev_run").isNotNull())
    names = list_dataset_names(parsed).select(*PORTAL_RUN, "dataset_name")
    key = ["portal_url", "run_id", "dataset_name"]
    now_k = names.join(prev, PORTAL_RUN).select(*key, "prev_run", F.lit(True).alias("in_now"))
    before_k = names.withColumnRenamed("run_id", "prev_run").join(
        prev, ["portal_url", "prev_run"]
    ).select(*key, F.lit(True).alias("in_before"))
    both = now_k.join(before_k, key, "full_outer")
    shows = parsed.filter((F.col("action") == SHOW) & F.col("good")).select(
        *PORTAL_RUN, "dataset_name", "call_id",
        F.struct(*[F.col(f"dataset.{c}") for c in CONTENT]).alias("content"),
    )
    latest = latest_per_key(shows, PORTAL_RUN + ["dataset_name"], ["call_id"]).select(
        *PORTAL_RUN, "dataset_name", F.to_json("content").alias("content")
    )
    cur = latest.withColumnRenamed("content", "cur")
    old = latest.select(
        "portal_url", F.col("run_id").alias("prev_run"), "dataset_name", F.col("content").alias("old")
    )
    common = both.filter(F.col("in_now") & F.col("in_before")).join(
        cur, ["portal_url", "run_id", "dataset_name"]
    ).join(old, ["portal_url", "prev_run", "dataset_name"])
    changed = common.filter(~F.col("cur").eqNullSafe(F.col("old"))).select(
        "portal_url", "run_id", "dataset_name", F.lit("changed").alias("change")
    )
    added = both.filter(F.col("in_now") & F.col("in_before").isNull()).select(
        "portal_url", "run_id", "dataset_name", F.lit("added").alias("change")
    )
    removed = both.filter(F.col("in_before") & F.col("in_now").isNull()).select(
        "portal_url", "run_id", "dataset_name", F.lit("removed").alias("change")
    )
    return added.unionByName(removed).unionByName(changed)
