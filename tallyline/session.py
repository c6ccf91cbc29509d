"""Session settings and the shared working folder of a job."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def workspace_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and stored tables.

    This is the folder named by ``spark.checkpoint.dir``, or else the one the context was given
    with ``setCheckpointDir``.  Only a local session that names neither gets a fresh temporary
    folder; on a cluster the executors could not reach it, so there a missing setting is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyline-"))
    return spark.sparkContext.getCheckpointDir()


def enable_adaptive_plans(spark: SparkSession) -> None:
    """Turn on the adaptive features the plans rely on: measured joins and skew splitting."""
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
