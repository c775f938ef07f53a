"""Session settings the jobs are designed for.

The jobs never change settings of the session they are given; these are the
settings a deployment should start from. Adaptive execution re-plans joins
with the sizes seen at run time (broadcasting the small per-portal
aggregates, splitting a hot portal's partitions), the RocksDB state store
keeps large streaming state (call ids, index ids) off the JVM heap, and a
UTC session zone keeps timestamps printed as they are stored.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "metaharvest", master: str | None = None, **extra: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``extra`` settings.

    ``spark.checkpoint.dir`` must name a folder shared by all executors on a
    cluster; pass it in ``extra`` (with dots written as ``__``) or in the
    cluster's defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    for key, value in extra.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()
