"""Session defaults and the shared work folder.

Jobs that cut lineage (`DataFrame.checkpoint`) or keep streaming progress need a
folder every executor can reach.  The cluster names it in `spark.checkpoint.dir`;
jobs read it from the session and only fall back to a private temporary folder when
the session runs in local mode and nothing is configured.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for timestamp parsing and rendering,
# adaptive execution for partition coalescing and skew splitting, and Arrow batches small
# enough for long texts.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the library needs (idempotent)."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up on first use.

    On a cluster `spark.checkpoint.dir` must name shared storage; a machine-local
    folder would lose data when an executor goes away, so none is invented there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:  # remote clients: the server's configured folder is used as is
        if configured:
            return configured
        raise RuntimeError("spark.checkpoint.dir is not set for this session")
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage for this cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="aerolake-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared work folder for one job run."""
    base = work_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Path of a named Parquet table under a folder of tables."""
    return os.path.join(root, f"{name}.parquet")
