"""Shared scratch storage that survives executor loss."""

import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Set the checkpoint directory from ``spark.checkpoint.dir`` if needed, and return the shared path.

    The setting is optional only in local mode, where all tasks share one disk.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="quartermill-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_store_path(spark: SparkSession) -> str:
    """Return a unique store path under the checkpoint directory, for jobs run without an explicit store."""
    return f"{ensure_checkpoint_dir(spark)}/store-{uuid.uuid4().hex}"
