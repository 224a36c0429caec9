"""Where jobs keep intermediate and output files.

Lineage cuts, streaming checkpoints and job outputs go under the shared folder
that the cluster names in `spark.checkpoint.dir`.  Only a local-mode session
without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a new temporary folder only in local mode."""
    try:
        sc = spark.sparkContext
    except Exception:
        # A Spark Connect session has no local context; the server's setting is the only source.
        configured = spark.conf.get(_CONF_KEY, None)
        if not configured:
            raise RuntimeError(f"set {_CONF_KEY} to a folder that every executor shares")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CONF_KEY, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {_CONF_KEY} to a folder that every executor shares")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-checkpoints-"))
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/starmart-work/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` in the checkpoint folder so that later stages do not recompute it.

    A reliable checkpoint survives the loss of the executors that computed it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
