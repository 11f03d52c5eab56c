"""Shared working folders for jobs that write layers.

Jobs write their layers under the cluster's shared checkpoint folder, named by
the ``spark.checkpoint.dir`` setting, never under a machine-local temporary
folder: every executor and a restarted driver must see the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share before running jobs"
        )
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run."""
    return f"{shared_root(spark)}/strata/{name}-{uuid.uuid4().hex[:12]}"
