"""Session-level helpers: where a job may write intermediate and output tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from the running session (``SparkContext.setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting); the library never invents a machine-local one.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint directory is configured: set spark.checkpoint.dir "
            "(or call SparkContext.setCheckpointDir) to a folder shared by the cluster"
        )
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tablework/{name}/{uuid.uuid4().hex}"
