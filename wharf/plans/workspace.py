"""Where jobs put intermediate and demonstration output.

Folders are created under the shared folder the cluster names in
``spark.checkpoint.dir`` (or the SparkContext's checkpoint directory), never
under a machine-local temporary folder, so every executor sees them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` or the SparkContext.  When neither is
    set and Spark runs in local mode (one machine, so a local folder is shared
    by every executor thread) a new temporary folder is created and set as the
    checkpoint directory; on a cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wharf-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root (not created until written)."""
    return f"{shared_root(spark)}/wharf-{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh Parquet folder under the shared root and read it back.

    Used to cut lineage in iterative jobs: the result is a plain file scan, so
    later rounds neither recompute earlier ones nor inherit stale partitioning.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
