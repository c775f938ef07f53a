"""Where jobs put the folders and tables they write.

Every job that writes (tables, reports, streaming checkpoints) works below
the shared folder the cluster names in ``spark.checkpoint.dir``. The setting
is read from the session; a local session without one gets a fresh folder
under the system temp directory, which is only acceptable because local mode
has a single machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (set on local sessions when absent)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        root = sc.getCheckpointDir()
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir must name a folder shared by all executors"
                )
            root = tempfile.mkdtemp(prefix="metaharvest-")
            sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """The path of a new, unique folder (made by its first writer) below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/metaharvest/{label}-{uuid.uuid4().hex[:12]}"


def unique_table_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:10]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable checkpoint)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared scratch folder and read it back.

    Unlike a checkpoint this computes the rows once, which matters when they
    come from an expensive map over raw text, and later scans prune columns.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
