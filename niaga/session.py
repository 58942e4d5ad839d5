"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting must be given (a machine-local folder would not
    survive a lost executor). Only a local-mode session without the setting
    gets a fresh temporary folder, which is then recorded in the session.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running jobs that write")
        root = tempfile.mkdtemp(prefix="niaga-")
        spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared work folder for one run's output."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used before iterative passes (clustering) so each pass reads the small
    materialised table instead of recomputing it, and a lost executor does
    not force a recompute from the source tables."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
